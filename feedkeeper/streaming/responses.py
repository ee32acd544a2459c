"""Continuous ingestion: newly landed responses for all feeds, then a quarantine replay.

Each micro-batch of responses is loaded like a daily run (ledger gate,
statuses, archive, parent-first merges, parking orphans), then one replay
pass runs over the quarantine: resolved rows merge into their tables (the
tables are written before the rows are marked resolved) and every other due
row spends one try.  All state lives in versioned tables named by the batch
id, so a replayed micro-batch rewrites its own versions and Spark's
checkpoint makes a restart resume with the first unfinished batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.plans import queue as queue_jobs
from feedkeeper.plans.loads import EXCHANGES, PARENT, FeedLoadJob
from feedkeeper.sources.store import TableStore, job_store
from feedkeeper.sources.tables import SCHEMAS, Tables, read_stream


class ResponseStep:
    def __init__(self, spark: SparkSession, tables_dir: str, store: TableStore,
                 replay: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = store
        self.replay = replay
        self.t = Tables(spark, tables_dir)
        self.job = FeedLoadJob(spark, tables_dir, store)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.job.run(batch, version=batch_id)
        if not self.replay:
            return
        queue = queue_jobs.stored_queue(self.store, self.t.rejected_ingestion_rows, before=batch_id)
        p = queue_jobs.ReplayPass(self.spark, self.tables_dir, queue, self.job.current(PARENT),
                                  exchanges=self.job.current(EXCHANGES))
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        queue_jobs.run_replay_pass(p, self.store, at, version=batch_id)


def run_response_stream(spark: SparkSession, tables_dir: str, store: TableStore, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> ResponseStep:
    step = ResponseStep(spark, tables_dir, store)
    responses = read_stream(spark, tables_dir, "deliveries", max_files_per_trigger)
    q = (responses.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return step


def response_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed response as a stream; the finish events it recorded."""
    store = job_store(spark, "response_stream")
    run_response_stream(spark, tables_dir, store, f"{store.root}/checkpoint")
    return (store.read("run_attempts", SCHEMAS["run_attempts"])
            .where(F.col("event") == "finish"))
