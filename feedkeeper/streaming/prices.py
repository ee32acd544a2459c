"""The monthly price table kept current from the price change feed read as a stream.

Each micro-batch may hold several deliveries; they are validated one by one
and folded into the stored fold state (rows plus tombstones, each with the
order of the delivery that last touched it).  Because the fold is idempotent
and order-aware, a replayed micro-batch, a delivery landed twice, or a late
delivery arriving after newer ones all give the table the batch load gives.

Per micro-batch: orphans go to the quarantine log, then the new state version
is written under the batch id, and only then does Spark record the batch's
progress in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.operators import ordered_load, quarantine
from feedkeeper.plans.prices import PRICES, queue_rows
from feedkeeper.sources.store import TableStore, job_store
from feedkeeper.sources.tables import PRICE_COLUMNS, SCHEMAS, Tables, read_stream

STATE = "monthlyprice_state"
QUEUE = "rejected_ingestion_rows"
STATE_DDL = ("fincode bigint, month int, year int, "
             "_order struct<rank: int, at: timestamp_ntz, delivery: bigint>, "
             f"_row struct<{', '.join(f'{n}: {t}' for n, t in (c.split(' ', 1) for c in SCHEMAS['monthlyprice'].split(', ')))}>")


class PriceStreamLoad:
    """The foreachBatch step of the price stream, bound to its store and inputs."""

    def __init__(self, spark: SparkSession, tables_dir: str, store: TableStore):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.store = store

    def base_state(self, batch_id: int) -> DataFrame:
        prev = self.store.read_latest(STATE, STATE_DDL, before=batch_id)
        return prev if prev is not None else ordered_load.key_state(self.t.monthlyprice, PRICES)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch
        verdicts = ordered_load.delivery_verdicts(rows, PRICES, self.t.company_master)
        admitted = ordered_load.admitted_rows(rows, verdicts, self.t.company_master, PRICES)
        queue = self.t.rejected_ingestion_rows.unionByName(
            self.store.read(QUEUE, SCHEMAS[QUEUE]))
        orphans = ordered_load.orphan_groups(admitted, PRICES).drop("rows_rejected", "reason")
        self.store.append(QUEUE, queue_rows(quarantine.new_entries(orphans, PRICE_COLUMNS, queue)))
        events = ordered_load.event_state(ordered_load.delivery_key_events(admitted, PRICES), PRICES)
        state = ordered_load.fold(self.base_state(batch_id), events, PRICES)
        self.store.write_version(STATE, state, version=batch_id)

    def table(self) -> DataFrame:
        state = self.store.read_latest(STATE, STATE_DDL)
        if state is None:
            return self.t.monthlyprice
        return ordered_load.state_rows(state, PRICES)


def run_price_stream(spark: SparkSession, tables_dir: str, store: TableStore, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> PriceStreamLoad:
    """Process every price change file not yet processed, then stop."""
    step = PriceStreamLoad(spark, tables_dir, store)
    changes = read_stream(spark, tables_dir, "price_changes", max_files_per_trigger)
    q = (changes.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return step


def price_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price stream over the landed changes and return the table it keeps."""
    store = job_store(spark, "price_change_stream")
    return run_price_stream(spark, tables_dir, store, f"{store.root}/checkpoint").table()
