"""Diagnostic and health reports over the ledger, the quarantine and the archive.

Every top-k sorts on the whole run key as a tie-breaker, so results are
deterministic; ``orderBy(...).limit(k)`` plans as a per-partition top-k
(``TakeOrderedAndProject``), never a global sort of the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.operators.ledger import DONE, RUN_KEY, STARTED

FAILURES_SHOWN = 10
WARNINGS_SHOWN = 5
RECENT_SHOWN = 10
ERROR_SHOWN_CHARS = 50
NO_ERROR_TEXT = "No error message"
HANDLED_TEXT = "Handled Gracefully"
HEALTHY, WARNING, NO_DATA, UNHEALTHY = "healthy", "warning", "no_data", "unhealthy"


def _newest_first():
    return [F.col("finished_at").desc_nulls_first()] + [F.col(c).asc() for c in RUN_KEY]


def status_histogram(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("status").agg(F.count(F.lit(1)).alias("runs"))
            .orderBy(F.col("runs").desc(), F.col("status").asc()))


def failed_runs(ledger: DataFrame) -> DataFrame:
    return ledger.where(~F.col("status").isin(*DONE, STARTED))


def recent_failures(ledger: DataFrame, k: int = FAILURES_SHOWN) -> DataFrame:
    return (failed_runs(ledger).orderBy(*_newest_first()).limit(k)
            .select(*RUN_KEY, "status",
                    F.coalesce("error_message", F.lit(NO_ERROR_TEXT)).alias("error_message"),
                    "finished_at"))


def integrity_warnings(ledger: DataFrame, k: int = WARNINGS_SHOWN, share: float = 0.4,
                       size: int = 50) -> DataFrame:
    cond = ((F.col("rows_rejected") > 0)
            | ((F.col("rows_deleted") > F.lit(share) * F.col("rows_received"))
               & (F.col("rows_received") > size)))
    return (ledger.where(cond).orderBy(*_newest_first()).limit(k)
            .select(*RUN_KEY, "rows_received", "rows_rejected", "rows_deleted", "finished_at"))


def missing_feeds(events: DataFrame, catalog: DataFrame, today: dt.date) -> DataFrame:
    """Expected feeds with no run event of any status for ``today`` (exact names)."""
    ran = events.where(F.col("requested_date") == F.lit(today)).select("feed_name").distinct()
    return (catalog.where(F.col("expected")).select("feed_name")
            .join(ran, "feed_name", "left_anti"))


def recent_runs(ledger: DataFrame, k: int = RECENT_SHOWN) -> DataFrame:
    e = F.col("error_message")
    short = F.when(e.isNull() | (e == ""), F.lit("-")).otherwise(
        F.concat(F.substring(e, 1, ERROR_SHOWN_CHARS), F.lit("...")))
    return (ledger.orderBy(*_newest_first()).limit(k)
            .select(*RUN_KEY, "status", "rows_received", "rows_rejected", short.alias("error")))


def runs_by_prefix(ledger: DataFrame, pattern: str) -> DataFrame:
    return (ledger.where(F.col("feed_name").like(pattern))
            .select(*RUN_KEY, "status",
                    F.coalesce("error_message", F.lit(HANDLED_TEXT)).alias("observation"))
            .orderBy("feed_name", *RUN_KEY[1:]))


def non_success_runs(ledger: DataFrame, today: dt.date) -> DataFrame:
    return (ledger.where((F.col("requested_date") == F.lit(today)) & (F.col("status") != "SUCCESS"))
            .select(*RUN_KEY, "status", "http_status", "rows_received", "rows_rejected",
                    "error_message", "finished_at"))


def ingestion_health(ledger: DataFrame, summary: DataFrame, today: dt.date) -> DataFrame:
    """One row: today's summary as healthy, or no_data with null figures."""
    ran = (ledger.where(F.col("requested_date") == F.lit(today))
           .agg((F.count(F.lit(1)) > 0).alias("ran")).withColumn("_one", F.lit(1)))
    today_row = (summary.where(F.col("summary_date") == F.lit(today)).drop("summary_date"))
    figures = today_row.columns
    j = ran.join(today_row.withColumn("_one", F.lit(1)), "_one", "left")
    return j.select(F.when(F.col("ran"), F.lit(HEALTHY)).otherwise(F.lit(NO_DATA)).alias("status"),
                    F.lit(today).alias("summary_date"),
                    *[F.when(F.col("ran"), F.col(c)).alias(c) for c in figures])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def health_report(queue: DataFrame, ingestion: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """One row combining the checks; overall fails only when a check cannot run."""
    q = queue.select(F.col("status").alias("queue_status"), "unresolved_rows", "exhausted_rows")
    i = ingestion.select(F.col("status").alias("ingestion_status"))
    r = raw_rows.select(F.lit(HEALTHY).alias("raw_status"),
                        F.col("row_count").alias("raw_payload_rows"))
    # Each check is a one-row result; they are put side by side on a constant key.
    j = (q.withColumn("_one", F.lit(1)).join(i.withColumn("_one", F.lit(1)), "_one")
         .join(r.withColumn("_one", F.lit(1)), "_one"))
    ok = [HEALTHY, WARNING, NO_DATA]
    overall = F.when(F.col("queue_status").isin(*ok) & F.col("ingestion_status").isin(*ok)
                     & F.col("raw_status").isin(*ok), F.lit(HEALTHY)).otherwise(F.lit(UNHEALTHY))
    return j.select(overall.alias("overall_status"), "queue_status", "unresolved_rows",
                    "exhausted_rows", "ingestion_status", "raw_status", "raw_payload_rows")
