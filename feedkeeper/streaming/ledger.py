"""The run ledger and daily summaries kept current from run events read as a stream.

The ledger's fold pieces (last event, first event, last start, last finish,
each with its order) combine with max/min, so a micro-batch folds into the
stored pieces of the run keys it touches and a replayed batch changes nothing.
Events of one run key may arrive in any micro-batch and in any order.  After
the ledger version is written, the summary rows of the dates the batch touched
are recomputed from the ledger and replace the stored ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.operators import ledger as L
from feedkeeper.plans.ledger import SUMMARY_FIRST, SUMMARY_LAST
from feedkeeper.sources.store import TableStore, job_store
from feedkeeper.sources.tables import read_stream

PIECES = "ledger_pieces"
SUMMARY = "daily_summary"
_ORDER = "struct<event_at: timestamp_ntz, event_id: bigint>"
_METRICS = ("struct<http_status: int, rows_received: bigint, rows_upserted: bigint, "
            "rows_deleted: bigint, rows_rejected: bigint, duration_seconds: bigint, "
            "error_message: string, payload_hash: string>")
PIECES_DDL = ("feed_name string, requested_date date, execution_context string, "
              "execution_window string, "
              "last struct<status: string, is_finish: boolean, event_at: timestamp_ntz>, "
              f"last_order {_ORDER}, first_order {_ORDER}, last_start {_ORDER}, "
              f"finish {_METRICS}, finish_order {_ORDER}")
SUMMARY_DDL = ("summary_date date, feeds_success bigint, feeds_failed bigint, rows_received bigint, "
               "rows_upserted bigint, rows_deleted bigint, rows_rejected bigint, "
               "total_duration_seconds bigint")


class LedgerStreamStep:
    """The foreachBatch step: fold events into the ledger, then refresh touched dates."""

    def __init__(self, spark: SparkSession, store: TableStore, first: dt.date, last: dt.date):
        self.spark = spark
        self.store = store
        self.first, self.last = first, last

    def pieces_before(self, batch_id: int) -> DataFrame:
        prev = self.store.read_latest(PIECES, PIECES_DDL, before=batch_id)
        return prev if prev is not None else self.spark.createDataFrame([], PIECES_DDL)

    def summary_before(self, batch_id: int) -> DataFrame:
        prev = self.store.read_latest(SUMMARY, SUMMARY_DDL, before=batch_id)
        if prev is not None:
            return prev
        return L.daily_summary(self.spark.createDataFrame([], L.ledger_from_partials(
            self.spark.createDataFrame([], PIECES_DDL)).schema),
            L.date_spine(self.spark, self.first, self.last))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = L.ledger_partials(batch.dropDuplicates(["event_id"]))
        touched = new.select(*L.RUN_KEY)
        stored = self.pieces_before(batch_id)
        kept = stored.join(touched, L.RUN_KEY, "left_anti")
        changed = L.combine_partials(
            stored.join(touched, L.RUN_KEY, "left_semi").unionByName(new))
        pieces = kept.unionByName(changed.select(*kept.columns))
        path = self.store.write_version(PIECES, pieces, version=batch_id)
        ledger = L.ledger_from_partials(self.spark.read.schema(PIECES_DDL).parquet(path))
        dates = touched.select(F.col("requested_date").alias("summary_date")).distinct()
        in_range = dates.where((F.col("summary_date") >= F.lit(self.first))
                               & (F.col("summary_date") <= F.lit(self.last)))
        fresh = L.daily_summary(ledger.join(
            dates.withColumnRenamed("summary_date", "requested_date"), "requested_date", "left_semi"),
            in_range)
        summary = (self.summary_before(batch_id).join(in_range, "summary_date", "left_anti")
                   .unionByName(fresh))
        self.store.write_version(SUMMARY, summary, version=batch_id)

    def ledger(self) -> DataFrame:
        pieces = self.store.read_latest(PIECES, PIECES_DDL)
        if pieces is None:
            pieces = self.spark.createDataFrame([], PIECES_DDL)
        return L.ledger_from_partials(pieces)

    def summary(self) -> DataFrame:
        s = self.store.read_latest(SUMMARY, SUMMARY_DDL)
        return s if s is not None else self.summary_before(1 << 62)


def run_ledger_stream_job(spark: SparkSession, tables_dir: str, store: TableStore, checkpoint: str,
                          first: dt.date = SUMMARY_FIRST, last: dt.date = SUMMARY_LAST,
                          max_files_per_trigger: int | None = None) -> LedgerStreamStep:
    step = LedgerStreamStep(spark, store, first, last)
    events = read_stream(spark, tables_dir, "run_attempts", max_files_per_trigger)
    q = (events.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return step


def run_ledger_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = job_store(spark, "run_ledger_stream")
    step = run_ledger_stream_job(spark, tables_dir, store, f"{store.root}/checkpoint")
    return step.ledger()


def daily_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = job_store(spark, "daily_summary_stream")
    step = run_ledger_stream_job(spark, tables_dir, store, f"{store.root}/checkpoint")
    return step.summary()
