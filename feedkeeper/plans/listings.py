"""The table of exchange listings, built together with the exchanges that it names.

Responses of both feeds apply one after another: a listing response fails if it names an
exchange that does not exist at that point, and an exchange response fails if it deletes one that
stored listings name.  So one response's outcome decides later ones.

The outcomes are settled by repeated passes over all responses at once.  A pass takes the last
pass's outcomes as given and checks every response against the exchanges and listings as these
leave them.  The first response is right after the first pass, and each further pass settles at
least one more; most settle together in two or three.  Passes work on one thin row per response
and key, never on whole records.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.functions.envelope import STATE_OK
from feedkeeper.functions.rows import UPSERT_FLAGS, flag_is
from feedkeeper.operators import column_merge, quarantine
from feedkeeper.operators.merge import mark_parent
from feedkeeper.operators.timeline import last_before
from feedkeeper.plans.loads import EXCHANGES, PARENT, FeedLoadJob, archive_rows
from feedkeeper.plans.table_loads import FittedRun, all_responses
from feedkeeper.session import fresh_location, materialize
from feedkeeper.sources import responses as S
from feedkeeper.sources.store import TableStore
from feedkeeper.sources.tables import SCHEMAS, Tables

LISTINGS = "complistings"
#: Exchanges of a requested date come before its listings.
TURN = ["requested_date", "is_listing", "received_at", "delivery_id"]


class ListingRun(FittedRun):
    """Outcomes and merges of exchange and listing responses that depend on each other."""

    order_by = ["requested_date", "received_at", "delivery_id"]

    @cached_property
    def sound(self) -> DataFrame:
        """Responses without a fault of their own, with their place in the order and fingerprint."""
        r = self.r
        return materialize(
            r.deliveries.where(F.col("http_status") == S.STATUS_OK)
            .join(r.routes.where(F.col("route") == S.ROUTE_OK).select("delivery_id", (F.col("table_name") == LISTINGS).alias("is_listing")),
                  "delivery_id")
            .join(r.accepted, "delivery_id", "left_semi")
            .join(r.states.where(F.col("state") == STATE_OK), "delivery_id", "left_semi")
            .join(r.projection.where(~F.col("no_match")), "delivery_id", "left_semi")
            .join(r.violations, "delivery_id", "left_anti")
            .join(r.fingerprints, "delivery_id").select(*TURN, "feed_name", "fingerprint"))

    def key_changes(self, name: str, keys_known: DataFrame | None = None) -> DataFrame:
        """Per sound response and key of table ``name``: whether it deletes the key and whether it then writes it."""
        spec = self.r.specs[name]
        rows = self.typed(spec).join(self.sound, "delivery_id")
        if keys_known is not None:
            rows = mark_parent(rows, keys_known).where("has_parent")
        events = column_merge.delivery_events(rows, list(spec.key), spec.names, order_by=TURN)
        return materialize(events.select(*TURN, *spec.key, "_has_delete", F.col("_w").isNotNull().alias("written")))

    @cached_property
    def settled(self) -> DataFrame:
        """Per sound response: ``skipped`` as a repeat, ``unknown`` exchange, ``in_use`` exchange deleted."""
        exchanges = self.key_changes(EXCHANGES)
        listings = self.key_changes(LISTINGS, self.tables[PARENT])
        named = materialize(self.typed(self.r.specs[LISTINGS]).where(flag_is("flag", UPSERT_FLAGS) & F.col("stk_id").isNotNull())
                            .select("delivery_id", "stk_id").distinct().join(self.sound.select(*TURN), "delivery_id"))
        outcomes = materialize(self.sound.select("delivery_id", *[F.lit(False).alias(fault) for fault in ("skipped", "unknown", "in_use")]))
        while True:
            applied = outcomes.where("not (skipped or unknown or in_use)").select("delivery_id")
            checked = materialize(self._checked(applied, exchanges, listings, named))
            if checked.exceptAll(outcomes).isEmpty():
                return checked
            outcomes = checked

    def _checked(self, applied: DataFrame, exchanges: DataFrame, listings: DataFrame, named: DataFrame) -> DataFrame:
        """Every sound response checked against what the ``applied`` ones before it leave."""
        day = F.col("requested_date")
        loaded = self.sound.join(applied.withColumn("loads", F.lit(True)), "delivery_id", "left")
        repeats = (last_before(loaded, ["feed_name"], day, TURN, F.when(F.col("loads"), F.col("fingerprint")), "baseline")
                   .where("fingerprint = baseline").select("delivery_id"))

        stored = self.tables[EXCHANGES].select(F.col("stk_id"), F.lit(True).alias("stored")).distinct()
        changes = exchanges.join(applied, "delivery_id", "left_semi")
        both = changes.select(*TURN, "stk_id", "written").unionByName(named.select(*TURN, "stk_id", F.lit(None).cast("boolean").alias("written")))
        unknown = (last_before(both, ["stk_id"], day, TURN, F.col("written"), "exists").where("is_listing").join(stored, "stk_id", "left")
                   .where(~F.coalesce("exists", "stored", F.lit(False))).select("delivery_id").distinct())

        kept = last_before(listings.join(applied, "delivery_id", "left_semi"), ["fincode", "stk_id"], day, TURN, F.col("written"), "was")
        change = F.col("written").cast("int") - F.coalesce(F.col("was"), F.lit(False)).cast("int")
        sizes = kept.groupBy(*TURN, "stk_id").agg(F.sum(change).alias("change"))
        deletes = exchanges.where("_has_delete").select(*TURN, "stk_id", F.lit(0).cast("long").alias("change"))
        so_far = F.sum("change").over(Window.partitionBy("stk_id").orderBy(*TURN))
        in_use = (sizes.unionByName(deletes).withColumn("listed", so_far).where("not is_listing and listed > 0")
                  .select("delivery_id").distinct())

        found = self.sound.select("delivery_id")
        for fault, ids in (("skipped", repeats), ("unknown", unknown), ("in_use", in_use)):
            found = found.join(ids.withColumn(fault, F.lit(True)), "delivery_id", "left")
        return found.fillna(False)

    @cached_property
    def problems(self) -> DataFrame:
        own = self.own_problems()
        marks = self.settled.select("delivery_id", F.when(F.col("unknown"), 1).alias("_fk"), F.when(F.col("in_use"), 1).alias("_pd"))
        return own.join(marks, "delivery_id", "left")


def listing_load(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The listings after every landed response of both feeds, each with its exchange's name.

    Both tables, the accepted payloads, the listings parked for a missing company and one finish
    event per response go to ``store`` (default: a fresh location).
    """
    store = store or TableStore(spark, fresh_location(spark, "listing_load"))
    responses = all_responses(Tables(spark, tables_dir)).where(F.lower("feed_name").isin(EXCHANGES, LISTINGS))
    run = ListingRun(spark, tables_dir, responses, events=spark.createDataFrame([], SCHEMAS["run_attempts"]))
    run.r.skips = run.settled.select("delivery_id", "skipped")
    run.outcomes = outcomes = materialize(run.outcomes)
    job = FeedLoadJob(spark, tables_dir, store)
    store.append("raw_api_payloads", archive_rows(run.r.deliveries, outcomes), partition_by=["received_date"])
    tables, counted = {}, []
    for name in (EXCHANGES, LISTINGS):
        spec = run.r.specs[name]
        table, counts, orphans = run.merge_table(spec, run.tables[PARENT])
        if spec.parent_company:
            job.park(orphans, spec, outcomes, quarantine.queued_hashes(run.t.rejected_ingestion_rows))
        tables[name] = spark.read.schema(spec.ddl).parquet(store.write_version(name, table))
        counted.append(counts.withColumn("_error", F.lit(None).cast("string")))
    job.record(job.finish_events(outcomes, counted))
    names = tables[EXCHANGES].select("stk_id", "stk_name")
    return tables[LISTINGS].join(names, "stk_id", "left").select("fincode", "stk_id", "flag", "stk_name")
