"""Jobs over the monthly price feed: the typed change feed ``price_changes``.

Each job takes a Spark session and the folder holding the landed tables, and
returns a DataFrame.  ``monthly_price_load`` and ``table_sink`` also persist
their results (quarantine entries, the new table version, ledger rows) below
the session's work folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.fingerprint import row_fingerprint
from feedkeeper.operators import merge, ordered_load, quarantine
from feedkeeper.operators.ordered_load import FeedLayout
from feedkeeper.session import fresh_location, materialize
from feedkeeper.sources.store import TableStore
from feedkeeper.sources.tables import PRICE_COLUMNS, PRICE_KEY, SCHEMAS, Tables

PRICES = FeedLayout(key=PRICE_KEY, columns=PRICE_COLUMNS)
BATCH_ORDER = ["received_at", "delivery_id", "row_pos"]


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed price change rows.

    A row landed twice is an exact copy (same delivery and position).  The
    per-key steps (delete marker, winning upsert) give the same result with or
    without copies, so whole rows are never deduplicated; jobs that count rows
    collapse copies on thin projections instead.
    """
    return Tables(spark, tables_dir).price_changes


def _distinct_rows(changes: DataFrame, *cols: str) -> DataFrame:
    """One row per landed (delivery, position), keeping only ``cols``."""
    return changes.select("delivery_id", "row_pos", *cols).distinct()


def apply_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prices left after removing every key a ``D`` row names."""
    t = Tables(spark, tables_dir)
    return merge.apply_deletes(t.monthlyprice, t.price_changes, PRICE_KEY)


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prices plus upserted keys that were missing, other columns null."""
    t = Tables(spark, tables_dir)
    return merge.insert_if_absent(t.monthlyprice, t.price_changes, PRICE_KEY)


def upsert_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All price changes as one upsert batch: every key with its action."""
    t = Tables(spark, tables_dir)
    return merge.upsert_changed(t.monthlyprice, _changes(spark, tables_dir), PRICE_KEY,
                                PRICE_COLUMNS, BATCH_ORDER)


def cdc_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All price changes as one batch: park orphans, delete, then upsert; every key's action.

    Rejected rows (no company) are appended to the quarantine first; the
    merged table is then written as one new version, so the batch applies
    whole or not at all.  The result is read back from that version.
    """
    t = Tables(spark, tables_dir)
    batch = _changes(spark, tables_dir)
    store = TableStore(spark, fresh_location(spark, "cdc_merge"))
    orphans = (merge.mark_parent(batch, t.company_master).where(~F.col("has_parent"))
               .select("delivery_id", "row_pos", "feed_name", "requested_date", *PRICE_COLUMNS)
               .distinct().drop("delivery_id", "row_pos").distinct())
    entries = quarantine.new_entries(orphans, PRICE_COLUMNS, t.rejected_ingestion_rows)
    store.append("rejected_ingestion_rows", queue_rows(entries))
    merged = merge.cdc_merge(t.monthlyprice, batch, PRICE_KEY, PRICE_COLUMNS, BATCH_ORDER,
                             parent_keys=t.company_master)
    path = store.write_version("monthlyprice", merged)
    return spark.read.schema(SCHEMAS["monthlyprice"] + ", action string").parquet(path)


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserted keys, admitted delete rows and rejected orphan rows of the one-batch merge."""
    t = Tables(spark, tables_dir)
    batch = _changes(spark, tables_dir)
    merged = merge.cdc_merge(t.monthlyprice, batch, PRICE_KEY, PRICE_COLUMNS, BATCH_ORDER,
                             parent_keys=t.company_master)
    counted = _distinct_rows(batch, *PRICE_KEY, "flag")
    return merge.merge_counts(merged, counted, PRICE_KEY, t.company_master)


def dedupe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning upsert row per (delivery, key)."""
    return merge.dedupe_changes(_changes(spark, tables_dir), PRICE_KEY, ["delivery_id"],
                                ["row_pos"])


def fk_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each change row's company exists."""
    t = Tables(spark, tables_dir)
    marked = merge.mark_parent(_distinct_rows(_changes(spark, tables_dir), "fincode"),
                               t.company_master)
    return marked.select("delivery_id", "row_pos", "has_parent")


def check_mass_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: rows, deletes and the mass-delete verdict."""
    return ordered_load.check_mass_delete(_changes(spark, tables_dir), PRICES)


def row_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A digest of each change row's eleven record columns."""
    return (_changes(spark, tables_dir)
            .select("delivery_id", "row_pos", row_fingerprint(PRICE_COLUMNS).alias("fingerprint"))
            .distinct())


def price_window(delivery_id: Column) -> Column:
    """The run window of a price delivery, which gives each delivery a run of its own."""
    return F.concat(F.lit("delivery_"), delivery_id.cast("string"))


class PriceLoad:
    """The ordered load of price deliveries, as lazy DataFrames.

    By default it takes every landed delivery and starts from the landed tables.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, rows: DataFrame | None = None,
                 target: DataFrame | None = None, parents: DataFrame | None = None):
        t = Tables(spark, tables_dir)
        self.tables = t
        self.target = t.monthlyprice if target is None else target
        parents = t.company_master if parents is None else parents
        # Copies of a landed row need no collapsing for the per-key events
        # (winner and delete marker ignore repeats); counts use the thin
        # per-row marks, where copies collapse.
        self.rows = t.price_changes if rows is None else rows
        self.verdicts = materialize(ordered_load.delivery_verdicts(self.rows, PRICES, parents))
        self.admitted = ordered_load.admitted_rows(self.rows, self.verdicts, parents, PRICES)

    @cached_property
    def events(self) -> DataFrame:
        return materialize(ordered_load.delivery_key_events(self.admitted, PRICES))

    def final(self) -> DataFrame:
        return ordered_load.final_table(self.target, self.events, PRICES)

    def counts(self) -> DataFrame:
        return ordered_load.delivery_counts(self.target, self.verdicts, self.events, PRICES)

    def orphans(self) -> DataFrame:
        return ordered_load.orphan_groups(self.admitted, PRICES)

    def ledger_rows(self, context: str = "manual") -> DataFrame:
        """One finish event per delivery; the delivery names the window, so each has a ledger row of its own."""
        firsts = (self.rows.select("delivery_id", "feed_name", "requested_date", "received_at")
                  .distinct())
        c = self.counts().join(firsts, "delivery_id")
        return c.select(
            F.col("delivery_id").alias("event_id"), "feed_name", "requested_date",
            F.lit(context).alias("execution_context"),
            price_window(F.col("delivery_id")).alias("execution_window"),
            F.lit("finish").alias("event"),
            F.when(F.col("applied"), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
            F.lit(200).alias("http_status"), "rows_received", "rows_upserted", "rows_deleted",
            "rows_rejected", F.lit(0).cast("long").alias("duration_seconds"),
            F.when(~F.col("applied"), F.lit("Validation failed")).alias("error_message"),
            F.lit(None).cast("string").alias("payload_hash"),
            F.col("received_at").alias("event_at"))


def monthly_price_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphans of the applied price deliveries, once per feed, date and content."""
    return PriceLoad(spark, tables_dir).orphans()


QUEUE_ENTRY_COLUMNS = ["feed_name", "requested_date", *PRICE_COLUMNS, "reason", "retry_count",
                       "resolved"]


def queue_rows(entries: DataFrame) -> DataFrame:
    """New quarantine entries in the stored layout, with a stable id from their identity."""
    return entries.select(
        F.xxhash64("feed_name", "requested_date", "payload_hash").alias("reject_id"),
        "feed_name", "requested_date", "reason", "row_payload", "created_at",
        "retry_count", "resolved", F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_retry_at"), "payload_hash")


def quarantine_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Park new price orphans: append entries not yet queued, return them as appended.

    The landed quarantine is only read; entries go to an append-only log in
    the session's work folder, each with its payload and payload hash.
    """
    load = PriceLoad(spark, tables_dir)
    entries = quarantine.new_entries(load.orphans().drop("rows_rejected", "reason"),
                                     PRICE_COLUMNS, load.tables.rejected_ingestion_rows)
    store = TableStore(spark, fresh_location(spark, "quarantine_append"))
    store.append("entries", entries)
    appended = spark.read.parquet(store.path("entries"))
    return appended.select(*QUEUE_ENTRY_COLUMNS)


def price_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price delivery: received rows, applied, upserted, deleted, rejected."""
    return PriceLoad(spark, tables_dir).counts()


def persist_price_load(load: PriceLoad, store: TableStore, version: int | None = None,
                       context: str = "manual") -> str:
    """Persist an ordered load: quarantine, then table, then ledger.

    The order makes a crash safe to rerun: a rerun computes the same table and
    queues no entry twice.  Returns the folder of the new table version.
    """
    queue = load.tables.rejected_ingestion_rows.unionByName(
        store.read("rejected_ingestion_rows", SCHEMAS["rejected_ingestion_rows"]),
        allowMissingColumns=True)
    entries = quarantine.new_entries(load.orphans().drop("rows_rejected", "reason"),
                                     PRICE_COLUMNS, queue)
    store.append("rejected_ingestion_rows", queue_rows(entries))
    path = store.write_version("monthlyprice", load.final(), version=version)
    store.append("run_attempts", load.ledger_rows(context))
    return path


def monthly_price_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every landed price delivery in arrival order; the final table, read back."""
    store = TableStore(spark, fresh_location(spark, "monthly_price_load"))
    path = persist_price_load(PriceLoad(spark, tables_dir), store)
    return spark.read.schema(SCHEMAS["monthlyprice"]).parquet(path)


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each monthly price row has had, written to a fresh location and read back.

    Prices as they stood at a moment are the rows with ``valid_from`` (or null) up to it and
    ``valid_to`` (or null) after it.
    """
    load = PriceLoad(spark, tables_dir)
    store = TableStore(spark, fresh_location(spark, "price_history"))
    versions = ordered_load.key_versions(load.target, load.events, PRICES)
    return spark.read.schema(versions.schema).parquet(store.write_version("price_history", versions))


def _contents(table: DataFrame) -> tuple:
    """Rows and a digest of a keyed table's contents, whatever their order."""
    return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64(*PRICE_COLUMNS))).first())


def table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the loaded price table as a new version and return it as read back.

    Nothing is written when no stored row would change; the stored table is
    then returned as it is.
    """
    load = PriceLoad(spark, tables_dir)
    final = materialize(load.final())
    if _contents(final) == _contents(load.target):
        return load.target
    store = TableStore(spark, fresh_location(spark, "table_sink"))
    path = store.write_version("monthlyprice", final)
    return spark.read.schema(SCHEMAS["monthlyprice"]).parquet(path)


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the one-batch price jobs return; the test suite compares them.

_PK = "fincode, month, year"
_REC = "fincode, month, year, scripcode, open, high, low, close, volume, value, flag"
_DISTINCT_CHANGES = "(SELECT DISTINCT * FROM price_changes)"

APPLY_DELETES_SQL = """
SELECT m.* FROM monthlyprice m WHERE NOT EXISTS (
  SELECT 1 FROM price_changes p WHERE p.flag = 'D' AND p.fincode = m.fincode
  AND p.month = m.month AND p.year = m.year)
"""

INSERT_IF_ABSENT_SQL = """
SELECT * FROM monthlyprice
UNION ALL
SELECT k.fincode, k.month, k.year, NULL::INTEGER, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
  NULL::DOUBLE, NULL::DECIMAL(38,10), NULL::DOUBLE, NULL::VARCHAR
FROM (SELECT DISTINCT fincode, month, year FROM price_changes
      WHERE flag IN ('A', 'O') AND fincode IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL) k
WHERE NOT EXISTS (SELECT 1 FROM monthlyprice m WHERE m.fincode = k.fincode AND m.month = k.month
                  AND m.year = k.year)
"""

FK_SPLIT_SQL = f"""
SELECT delivery_id, row_pos,
  fincode IS NOT NULL AND EXISTS (SELECT 1 FROM company_master c WHERE c.fincode = p.fincode)
    AS has_parent
FROM {_DISTINCT_CHANGES} p
"""

DEDUPE_CHANGES_SQL = f"""
SELECT delivery_id, {_PK}, row_pos, flag FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id, {_PK}
    ORDER BY (flag = 'O') DESC, row_pos DESC) AS rn
  FROM {_DISTINCT_CHANGES} WHERE flag IN ('A', 'O')) WHERE rn = 1
"""

CHECK_MASS_DELETE_SQL = f"""
SELECT delivery_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE flag = 'D') AS BIGINT) AS deletes,
  CASE WHEN count(*) FILTER (WHERE flag = 'D') > 0.4 * count(*) AND count(*) > 50 THEN 'error'
       WHEN count(*) FILTER (WHERE flag = 'D') > 0.4 * count(*) THEN 'warning'
       ELSE 'ok' END AS verdict
FROM {_DISTINCT_CHANGES} GROUP BY delivery_id
"""



_ADMITTED = f"""
  SELECT * FROM {_DISTINCT_CHANGES} p
  WHERE p.fincode IS NOT NULL AND EXISTS (SELECT 1 FROM company_master c WHERE c.fincode = p.fincode)
    AND p.month IS NOT NULL AND p.year IS NOT NULL AND p.flag IN ('A', 'O', 'D')
"""


def _merge_sql(admitted: str, with_deletes: bool) -> str:
    deletes = "bool_or(flag = 'D')" if with_deletes else "false"
    return f"""
WITH adm AS ({admitted}),
per_key AS (SELECT {_PK}, {deletes} AS has_delete FROM adm GROUP BY {_PK}),
win AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {_PK}
    ORDER BY (flag = 'O') DESC, received_at DESC, delivery_id DESC, row_pos DESC) AS rn
  FROM adm WHERE flag IN ('A', 'O')) WHERE rn = 1),
j AS (
  SELECT coalesce(m.fincode, k.fincode) AS k_fincode, coalesce(m.month, k.month) AS k_month,
    coalesce(m.year, k.year) AS k_year, m.fincode IS NOT NULL AS stored, k.fincode IS NOT NULL AS touched,
    k.has_delete, w.fincode IS NOT NULL AS has_winner,
    m.scripcode AS s_scripcode, m.open AS s_open, m.high AS s_high, m.low AS s_low, m.close AS s_close,
    m.volume AS s_volume, m.value AS s_value, m.flag AS s_flag,
    w.scripcode, w.open, w.high, w.low, w.close, w.volume, w.value, w.flag
  FROM monthlyprice m
  FULL OUTER JOIN per_key k ON m.fincode = k.fincode AND m.month = k.month AND m.year = k.year
  LEFT JOIN win w ON w.fincode = k.fincode AND w.month = k.month AND w.year = k.year),
a AS (
  SELECT *, CASE
    WHEN NOT touched THEN 'untouched'
    WHEN has_delete AND NOT has_winner THEN 'deleted'
    WHEN has_delete THEN CASE WHEN stored THEN 'reinserted' ELSE 'inserted' END
    WHEN NOT stored THEN 'inserted'
    WHEN s_scripcode IS DISTINCT FROM scripcode OR s_open IS DISTINCT FROM open
      OR s_high IS DISTINCT FROM high OR s_low IS DISTINCT FROM low
      OR s_close IS DISTINCT FROM close OR s_volume IS DISTINCT FROM volume
      OR s_value IS DISTINCT FROM value OR s_flag IS DISTINCT FROM flag THEN 'updated'
    ELSE 'unchanged' END AS action
  FROM j)
SELECT k_fincode AS fincode, k_month AS month, k_year AS year,
  CASE WHEN action IN ('inserted', 'reinserted', 'updated') THEN scripcode ELSE s_scripcode END AS scripcode,
  CASE WHEN action IN ('inserted', 'reinserted', 'updated') THEN open ELSE s_open END AS open,
  CASE WHEN action IN ('inserted', 'reinserted', 'updated') THEN high ELSE s_high END AS high,
  CASE WHEN action IN ('inserted', 'reinserted', 'updated') THEN low ELSE s_low END AS low,
  CASE WHEN action IN ('inserted', 'reinserted', 'updated') THEN close ELSE s_close END AS close,
  CASE WHEN action IN ('inserted', 'reinserted', 'updated') THEN volume ELSE s_volume END AS volume,
  CASE WHEN action IN ('inserted', 'reinserted', 'updated') THEN value ELSE s_value END AS value,
  CASE WHEN action IN ('inserted', 'reinserted', 'updated') THEN flag ELSE s_flag END AS flag,
  action
FROM a WHERE action <> 'deleted'
"""


CDC_MERGE_SQL = _merge_sql(_ADMITTED, True)

UPSERT_CHANGED_SQL = _merge_sql(f"""
  SELECT * FROM {_DISTINCT_CHANGES}
  WHERE flag IN ('A', 'O') AND fincode IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL""",
                                False)

MERGE_COUNTS_SQL = f"""
WITH m AS ({CDC_MERGE_SQL}), b AS (SELECT * FROM {_DISTINCT_CHANGES})
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM m WHERE action IN ('inserted', 'reinserted', 'updated'))
    AS upserted,
  (SELECT CAST(count(*) AS BIGINT) FROM b WHERE flag = 'D' AND month IS NOT NULL AND year IS NOT NULL
     AND fincode IS NOT NULL AND EXISTS (SELECT 1 FROM company_master c WHERE c.fincode = b.fincode))
    AS deleted,
  (SELECT CAST(count(*) AS BIGINT) FROM b WHERE fincode IS NULL
     OR NOT EXISTS (SELECT 1 FROM company_master c WHERE c.fincode = b.fincode)) AS rejected
"""

_APPLIED = f"""
  SELECT delivery_id FROM {_DISTINCT_CHANGES} GROUP BY delivery_id
  HAVING count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('A', 'O', 'D')) = 0
    AND count(*) FILTER (WHERE fincode IS NULL OR month IS NULL OR year IS NULL) = 0
    AND NOT (count(*) > 50 AND count(*) FILTER (WHERE flag = 'D') > 0.4 * count(*))
"""

MONTHLY_PRICE_QUARANTINE_SQL = f"""
SELECT feed_name, requested_date, {_REC}, 'Missing fincode in company_master' AS reason,
  CAST(count(*) AS BIGINT) AS rows_rejected
FROM {_DISTINCT_CHANGES} p
WHERE delivery_id IN ({_APPLIED})
  AND NOT EXISTS (SELECT 1 FROM company_master c WHERE c.fincode = p.fincode)
GROUP BY feed_name, requested_date, {_REC}
"""
