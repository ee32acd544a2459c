"""Jobs over the landed JSON responses (the ``deliveries`` table).

``Responses`` assembles, lazily, the DataFrames every delivery job shares:
routes, decoded records, header resolution, projections and verdicts.  Each
job function takes a session and the folder of landed tables and returns a
DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions import dates, numbers, text
from feedkeeper.functions.envelope import STATE_OK, read_body
from feedkeeper.operators import conform, validate
from feedkeeper.operators.timeline import last_before
from feedkeeper.session import fresh_location, materialize
from feedkeeper.sources.store import TableStore
from feedkeeper.sources import responses
from feedkeeper.sources.specs import alias_table, load_specs
from feedkeeper.sources.tables import Tables

SCAN_FIRST = dt.date(2026, 12, 24)
SCAN_LAST = dt.date(2026, 12, 30)
DONE_ROUTES = [responses.ROUTE_OK, responses.ROUTE_NO_KEY]


class Responses:
    """Shared, lazily built plans over one folder's landed responses."""

    def __init__(self, spark: SparkSession, tables_dir: str, deliveries: DataFrame | None = None,
                 exchanges: DataFrame | None = None, children: DataFrame | None = None,
                 baseline: DataFrame | None = None):
        """``baseline``: per feed, the ``payload_hash`` of its last good payload before these responses."""
        self.spark = spark
        self.baseline = baseline
        self.whole: Responses | None = None
        self._typed: dict[str, DataFrame] = {}
        self.t = Tables(spark, tables_dir)
        self.deliveries = deliveries if deliveries is not None else self.t.deliveries
        self.exchanges = exchanges if exchanges is not None else self.t.stockexchangemaster
        self.children = children if children is not None else self.t.monthlyprice

    def part(self, deliveries: DataFrame, **tables: DataFrame | None) -> Responses:
        """Some of these responses, against other ``tables``; what depends on the bodies alone is worked out once for all."""
        part = Responses(self.spark, self.t.tables_dir, deliveries, **tables)
        part.whole = self
        part.__dict__["specs"] = self.specs
        for name, found in self.findings.items():
            part.__dict__[name] = part.own(found)
        return part

    def own(self, found: DataFrame) -> DataFrame:
        """The rows of ``found`` that belong to these responses."""
        return found.join(self.deliveries.select("delivery_id"), "delivery_id", "left_semi")

    @cached_property
    def findings(self) -> dict[str, DataFrame]:
        """What the bodies alone decide, by the name of the property that holds it."""
        return {"bodies": self.bodies, "projection": self.projection, "verdicts": self.verdicts,
                "violations": materialize(self.violations), "listed_exchanges": materialize(self.listed_exchanges),
                "company_deletes": materialize(self.company_deletes)}

    def typed(self, table_name: str) -> DataFrame:
        """Typed rows of all the table's responses, whatever their verdict."""
        if self.whole is not None:
            return self.own(self.whole.typed_once(table_name))
        return conform.conform_rows(self.records_of(table_name), self.maps, self.specs[table_name])

    def typed_once(self, table_name: str) -> DataFrame:
        if table_name not in self._typed:
            self._typed[table_name] = materialize(self.typed(table_name))
        return self._typed[table_name]

    @cached_property
    def specs(self):
        return load_specs(self.t.feed_catalog, self.t.feed_columns)

    @cached_property
    def routes(self) -> DataFrame:
        return responses.feed_route(self.deliveries, self.t.feed_catalog)

    @cached_property
    def exploded(self) -> DataFrame:
        return responses.envelope_explode(self.deliveries)

    @cached_property
    def bodies(self) -> DataFrame:
        """Every body read once into records and fingerprint; all later steps start from these."""
        return materialize(self.deliveries.select("delivery_id", "http_status", read_body(F.col("body")).alias("read")))

    @cached_property
    def decoded(self) -> DataFrame:
        return responses.envelope_explode(self.bodies, F.col("read"))

    @cached_property
    def states(self) -> DataFrame:
        return self.decoded.select("delivery_id", "state").distinct()

    @cached_property
    def records(self) -> DataFrame:
        return responses.ok_records(self.decoded)

    @cached_property
    def appearance(self) -> DataFrame:
        return materialize(conform.key_appearance(responses.record_fields(self.records)))

    @cached_property
    def headers(self) -> DataFrame:
        return conform.normalize_headers(self.appearance)

    @cached_property
    def renames(self) -> DataFrame:
        return conform.rename_columns(self.appearance, self.routes,
                                      alias_table(self.t.feed_columns))

    @cached_property
    def resolved(self) -> DataFrame:
        return conform.resolved_names(self.appearance, self.renames)

    @cached_property
    def maps(self) -> DataFrame:
        return materialize(conform.name_maps(self.resolved))

    @cached_property
    def header_maps(self) -> DataFrame:
        """Name maps from header normalisation alone (no aliases)."""
        return materialize(conform.name_maps(
            self.headers.select("delivery_id", "column_name", "source_key")))

    @cached_property
    def upper_maps(self) -> DataFrame:
        return materialize(conform.upper_key_maps(self.appearance))

    def routed_to(self, table_name: str) -> DataFrame:
        return self.routes.where(F.col("table_name") == table_name).select("delivery_id")

    def records_of(self, table_name: str) -> DataFrame:
        return self.records.join(self.routed_to(table_name), "delivery_id", "left_semi")

    @cached_property
    def projection(self) -> DataFrame:
        ok_routes = self.routes.where(F.col("route").isin(*DONE_ROUTES))
        return materialize(conform.project_to_schema(self.resolved, ok_routes,
                                                     self.t.feed_columns))

    @cached_property
    def flag_stats(self) -> DataFrame:
        return validate.flag_stats(self.records, self.upper_maps)

    @cached_property
    def key_stats(self) -> DataFrame:
        ok = self.routes.where(F.col("route") == responses.ROUTE_OK)
        recs = self.records.join(ok.select("delivery_id"), "delivery_id", "left_semi")
        return validate.key_stats(recs, self.upper_maps, ok)

    @cached_property
    def verdicts(self) -> DataFrame:
        ok = self.routes.where(F.col("route") == responses.ROUTE_OK).select("delivery_id")
        flags = self.flag_stats.join(ok, "delivery_id", "left_semi")
        return materialize(validate.validate_batch(flags, self.key_stats))

    @cached_property
    def accepted(self) -> DataFrame:
        return self.verdicts.where("valid").select("delivery_id")

    @cached_property
    def violations(self) -> DataFrame:
        recs = self.records.join(self.accepted, "delivery_id", "left_semi")
        return validate.column_violations(recs, self.maps, self.projection, self.t.feed_columns)

    def listing_rows(self) -> DataFrame:
        spec = self.specs["complistings"]
        return conform.conform_rows(self.records_of("complistings"), self.header_maps, spec,
                                    integer_type="bigint")

    @cached_property
    def listed_exchanges(self) -> DataFrame:
        """The exchange that each listing upsert names."""
        rows = self.listing_rows().join(self.accepted, "delivery_id", "left_semi")
        return (rows.where(F.col("flag").isin("A", "O") & F.col("stk_id").isNotNull())
                .select("delivery_id", "row_pos", "stk_id"))

    @cached_property
    def fk_violations(self) -> DataFrame:
        exchanges = self.exchanges.select(F.col("stk_id").cast("bigint").alias("stk_id"))
        return (self.listed_exchanges.join(exchanges, "stk_id", "left_anti")
                .select("delivery_id", "row_pos", "stk_id"))

    @cached_property
    def company_deletes(self) -> DataFrame:
        """The companies that company responses delete."""
        spec = self.specs["company_master"]
        rows = (conform.conform_rows(self.records_of("company_master"), self.header_maps, spec)
                .join(self.accepted, "delivery_id", "left_semi"))
        return rows.where(F.col("flag") == "D").select("delivery_id", "row_pos", "fincode")

    @cached_property
    def parent_deletes(self) -> DataFrame:
        children = (self.children.groupBy("fincode")
                    .agg(F.count(F.lit(1)).alias("child_rows")))
        return (self.company_deletes.join(children, "fincode")
                .select("delivery_id", "row_pos", "fincode", "child_rows"))

    @cached_property
    def fingerprints(self) -> DataFrame:
        return self.bodies.select("delivery_id", "read.fingerprint").where(F.col("fingerprint").isNotNull())

    @cached_property
    def intrinsic_good(self) -> DataFrame:
        """Deliveries that would load: routed, ok envelope, a match, valid, no violations."""
        bad = (self.violations.select("delivery_id")
               .unionByName(self.fk_violations.select("delivery_id"))
               .unionByName(self.parent_deletes.select("delivery_id")))
        return (self.accepted
                .join(self.states.where(F.col("state") == STATE_OK), "delivery_id", "left_semi")
                .join(self.projection.where(~F.col("no_match")), "delivery_id", "left_semi")
                .join(bad, "delivery_id", "left_anti")
                .withColumn("good", F.lit(True)))

    @cached_property
    def eligible(self) -> DataFrame:
        """HTTP 200, routed to a table and a body that parses as JSON, with fingerprint."""
        return (self.deliveries.where(F.col("http_status") == responses.STATUS_OK)
                .select("delivery_id", "feed_name", "received_at")
                .join(self.routes.where(F.col("route").isin(*DONE_ROUTES)).select("delivery_id"),
                      "delivery_id", "left_semi")
                .join(self.fingerprints, "delivery_id"))

    @cached_property
    def skips(self) -> DataFrame:
        """Whether each eligible delivery repeats its feed's latest good payload.

        The baseline before a delivery is the fingerprint of the feed's latest
        earlier delivery that would load on its own merits; a skipped delivery
        carries the baseline's own fingerprint, so it never changes it.
        """
        marked = self.eligible.join(self.intrinsic_good, "delivery_id", "left")
        base = last_before(marked, ["feed_name"], F.to_date("received_at"), ["received_at", "delivery_id"],
                           F.when(F.col("good"), F.col("fingerprint")), "_baseline")
        if self.baseline is not None:
            base = (base.join(self.baseline.select("feed_name", F.col("payload_hash").alias("_stored")), "feed_name", "left")
                    .withColumn("_baseline", F.coalesce("_baseline", "_stored")))
        return materialize(base.select(
            "delivery_id", F.coalesce(F.col("fingerprint") == F.col("_baseline"),
                                      F.lit(False)).alias("skipped")))


# Jobs -----------------------------------------------------------------------

def delivery_scan(spark, tables_dir, first=SCAN_FIRST, last=SCAN_LAST) -> DataFrame:
    """Responses requested in the date range, read with the declared schema."""
    return responses.delivery_scan(Tables(spark, tables_dir).deliveries, first, last)


def response_classify(spark, tables_dir) -> DataFrame:
    return responses.response_classify(Tables(spark, tables_dir).deliveries)


def feed_route(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).routes


def envelope_explode(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).exploded


def normalize_headers(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).headers


def rename_columns(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).renames


def blank_to_null(spark, tables_dir) -> DataFrame:
    """Every delivered field with blank text turned into null."""
    fields = responses.record_fields(Responses(spark, tables_dir).records)
    return fields.select("delivery_id", "row_pos", "source_key",
                         text.blank_to_null(F.col("value")).alias("value"))


def project_to_schema(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).projection


def _board_dates(r: Responses) -> DataFrame:
    """Board records carrying an effective-date field, with the delivery's winning key read."""
    recs = r.records_of("board").join(r.header_maps, "delivery_id")
    raw = conform.field_value("effect_date")
    has_field = F.exists(F.map_keys("record"), lambda k: text.header_name(k) == "effect_date")
    return recs.where(has_field).select("delivery_id", "row_pos", raw.alias("raw"))


def epoch_date_decode(spark, tables_dir) -> DataFrame:
    d = _board_dates(Responses(spark, tables_dir))
    return d.select("delivery_id", "row_pos", "raw", dates.epoch_date_decode(F.col("raw"))
                    .alias("decoded"))


def coerce_timestamp(spark, tables_dir) -> DataFrame:
    d = _board_dates(Responses(spark, tables_dir))
    return d.select("delivery_id", "row_pos", dates.coerce_timestamp(F.col("raw"))
                    .alias("effect_date"))


def _typed_fields(r: Responses, table_name: str, types: tuple[str, ...], maps: DataFrame) -> DataFrame:
    """Present fields of a table's records whose resolved column has one of ``types``."""
    spec = r.specs[table_name]
    wanted = [c.name for c in spec.columns if c.data_type in types]
    recs = r.records_of(table_name).join(maps, "delivery_id")
    entries = F.filter(F.map_entries("names"), lambda e: e["key"].isin(*wanted))
    return (recs.select("delivery_id", "row_pos", "record", F.explode(entries).alias("_e"))
            .where(F.map_contains_key("record", F.col("_e.value")))
            .select("delivery_id", "row_pos", F.col("_e.key").alias("column_name"),
                    text.blank_to_null(F.element_at("record", F.col("_e.value"))).alias("v")))


def coerce_integer(spark, tables_dir) -> DataFrame:
    r = Responses(spark, tables_dir)
    f = _typed_fields(r, "board", ("int", "bigint"), r.header_maps)
    return f.select("delivery_id", "row_pos", "column_name",
                    numbers.to_integer(F.col("v")).alias("value"),
                    numbers.is_fraction(F.col("v")).alias("fraction"))


def coerce_numeric(spark, tables_dir) -> DataFrame:
    r = Responses(spark, tables_dir)
    f = _typed_fields(r, "resultsf_ind_ex1", ("double",), r.maps)
    return f.select("delivery_id", "row_pos", "column_name",
                    numbers.to_double(F.col("v")).alias("value"))


def normalize_flag(spark, tables_dir) -> DataFrame:
    r = Responses(spark, tables_dir)
    recs = r.records.join(r.header_maps, "delivery_id")
    has_flag = F.array_contains(F.map_keys("names"), F.lit("flag"))
    return recs.select("delivery_id", "row_pos",
                       conform.flag_value(has_flag, conform.field_value("flag")).alias("flag"))


def conform_board_rows(spark, tables_dir) -> DataFrame:
    r = Responses(spark, tables_dir)
    return conform.conform_rows(r.records_of("board"), r.header_maps, r.specs["board"])


def conform_listing_rows(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).listing_rows().drop("delivered")


def check_flags(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).flag_stats.select("delivery_id", "has_flag", "bad_flags")


def check_primary_key(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).key_stats.select("delivery_id", "key_column", "present",
                                                         "null_rows")


def validate_batch(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).verdicts


def check_column_constraints(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).violations


def check_foreign_keys(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).fk_violations


def check_parent_delete(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).parent_deletes


def payload_fingerprint_job(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).fingerprints


NULL_TOKEN_COLUMNS = ["compname", "industry", "house", "chairman", "mdir"]


def null_token_clean(spark, tables_dir) -> DataFrame:
    """Company text fields trimmed, with null and null-like tokens as empty text."""
    c = Tables(spark, tables_dir).company_master
    return c.select("fincode", *[text.null_token_clean(F.col(n)).alias(n) for n in NULL_TOKEN_COLUMNS])


def run_key(spark, tables_dir) -> DataFrame:
    d = Tables(spark, tables_dir).deliveries
    dt_text = dates.date_text(F.col("requested_date"))
    return d.select("delivery_id", dt_text.alias("date_text"),
                    F.concat_ws("|", "feed_name", dt_text, "execution_context", "execution_window")
                    .alias("run_key"))


def skip_unchanged(spark, tables_dir) -> DataFrame:
    return Responses(spark, tables_dir).skips


def archived(r: Responses) -> DataFrame:
    """Responses the archive takes: eligible and not a repeat."""
    keep = r.skips.where(~F.col("skipped")).select("delivery_id")
    return responses.archive_rows(r.deliveries.join(keep, "delivery_id", "left_semi"))


def raw_archive(spark, tables_dir, enabled: bool = True) -> DataFrame:
    """Accepted payloads appended to the raw archive, partitioned by arrival date.

    Turned off, nothing is written and no payload is returned.
    """
    rows = archived(Responses(spark, tables_dir))
    if not enabled:
        return rows.limit(0)
    store = TableStore(spark, fresh_location(spark, "raw_archive"))
    store.append("raw_api_payloads", rows.withColumn("received_date", F.to_date("received_at")),
                 partition_by=["received_date"])
    return (spark.read.parquet(store.path("raw_api_payloads"))
            .select("delivery_id", "feed_name", "requested_date", "payload", "received_at"))


RETENTION_AS_OF = dt.datetime(2026, 12, 31)


def raw_retention(spark, tables_dir, as_of: dt.datetime = RETENTION_AS_OF,
                  days: int = responses.RETENTION_DAYS, enabled: bool = True) -> DataFrame:
    """The archive after retention, written as a new version; the drop count is logged.

    The kept rows go to a fresh archive version partitioned by arrival date (so
    later retention runs prune whole days), and one row with the number of
    rows dropped is appended to the retention log.  Turned off, nothing is
    dropped or written.
    """
    archive = Tables(spark, tables_dir).raw_api_payloads
    kept = responses.raw_retention(archive, as_of, days, enabled)
    if not enabled:
        return kept
    store = TableStore(spark, fresh_location(spark, "raw_retention"))
    dropped = responses.retention_dropped(archive, as_of, days)
    store.append("retention_runs", dropped.select(dates.timestamp_literal(as_of).alias("as_of"),
                                                  F.lit(days).alias("days"), "rows_dropped"))
    path = store.write_version("raw_api_payloads",
                               kept.withColumn("received_date", F.to_date("received_at")),
                               partition_by=["received_date"])
    return spark.read.parquet(path).select(*archive.columns)


# Reference SQL (DuckDB) for the jobs that need no JSON decoding.

RESPONSE_CLASSIFY_SQL = """
SELECT delivery_id,
  CASE WHEN http_status = 200 THEN 'PROCEED' WHEN http_status = 204 THEN 'NO_CONTENT'
       WHEN http_status IN (403, 404) THEN 'API_ERROR' ELSE 'FAILED' END AS outcome,
  http_status IN (429, 500, 502, 503, 504) AS retryable
FROM deliveries
"""

RUN_KEY_SQL = """
SELECT delivery_id, strftime(requested_date, '%d%m%Y') AS date_text,
  feed_name || '|' || strftime(requested_date, '%d%m%Y') || '|' || execution_context || '|'
    || execution_window AS run_key
FROM deliveries
"""

DELIVERY_SCAN_SQL = """
SELECT *, CAST(length(body) AS BIGINT) AS body_chars FROM deliveries
WHERE requested_date BETWEEN DATE '2026-12-24' AND DATE '2026-12-30'
"""

FEED_ROUTE_SQL = """
SELECT d.delivery_id, c.table_name, c.key_columns,
  CASE WHEN c.table_name IS NULL THEN 'TABLE_NOT_FOUND' WHEN len(c.key_columns) = 0 THEN 'NO_KEY'
       ELSE 'OK' END AS route
FROM deliveries d LEFT JOIN feed_catalog c ON lower(d.feed_name) = lower(c.table_name)
"""

NULL_TOKEN_CLEAN_SQL = """
SELECT fincode, """ + ",\n  ".join(
    f"CASE WHEN {c} IS NULL OR lower(trim({c})) IN ('<na>', 'nan', 'none') THEN '' ELSE trim({c}) END"
    f" AS {c}" for c in NULL_TOKEN_COLUMNS) + """
FROM company_master
"""

RAW_RETENTION_SQL = """
SELECT * FROM raw_api_payloads WHERE received_at >= TIMESTAMP '2026-12-17 00:00:00'
"""
