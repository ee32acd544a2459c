"""The run ledger and what is derived from it.

Run events (``start`` and ``finish``) are appended, never updated.  The ledger
is their fold: one row per run key with the latest status, times and metrics.
The fold is a set of order-based aggregates (``max_by``/``min_by`` on
(event_at, event_id)), so it is partially aggregated before the shuffle, can
be re-folded from partial states, and runs as a streaming aggregation too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_KEY = ["feed_name", "requested_date", "execution_context", "execution_window"]
DONE = ["SUCCESS", "NO_CONTENT", "EMPTY", "SKIPPED_SAME_DATA"]
FAILED = ["API_ERROR", "FAILED", "TABLE_NOT_FOUND", "SKIPPED_CIRCUIT_BREAKER"]
STARTED = "STARTED"
BASELINE_STATUSES = ["SUCCESS", "SKIPPED_SAME_DATA"]
STREAK_FAILURES = ["API_ERROR", "FAILED", "TABLE_NOT_FOUND"]
BREAKER_THRESHOLD = 3
ERROR_MAX_CHARS = 1000
COUNTERS = ["rows_received", "rows_upserted", "rows_deleted", "rows_rejected", "duration_seconds"]
METRICS = ["http_status"] + COUNTERS + ["error_message", "payload_hash"]

LEDGER_COLUMNS = RUN_KEY + ["status"] + METRICS + ["started_at", "finished_at"]


def _order() -> Column:
    return F.struct("event_at", "event_id")


def ledger_partials(events: DataFrame) -> DataFrame:
    """Per run key, the order-based pieces the ledger is folded from.

    Pieces of two event sets combine with the same aggregates, which is how a
    stream folds new events into stored state.
    """
    is_start = F.col("event") == "start"
    is_finish = F.col("event") == "finish"
    metrics = F.struct(*[F.col(c) for c in METRICS])
    return (events.groupBy(*RUN_KEY)
            .agg(F.max_by(F.struct(F.col("status"), is_finish.alias("is_finish"),
                                   F.col("event_at")), _order()).alias("last"),
                 F.max(_order()).alias("last_order"),
                 F.min(_order()).alias("first_order"),
                 F.max(F.when(is_start, _order())).alias("last_start"),
                 F.max_by(F.when(is_finish, metrics), F.when(is_finish, _order())).alias("finish"),
                 F.max(F.when(is_finish, _order())).alias("finish_order")))


def combine_partials(partials: DataFrame) -> DataFrame:
    """Fold several partial rows per run key into one."""
    return (partials.groupBy(*RUN_KEY)
            .agg(F.max_by("last", "last_order").alias("last"),
                 F.max("last_order").alias("last_order"),
                 F.min("first_order").alias("first_order"),
                 F.max("last_start").alias("last_start"),
                 F.max_by("finish", "finish_order").alias("finish"),
                 F.max("finish_order").alias("finish_order")))


def ledger_from_partials(partials: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    f = F.col("finish")
    err = F.substring(f["error_message"], 1, ERROR_MAX_CHARS)
    cols = [F.col(k) for k in RUN_KEY] + [F.col("last.status").alias("status"),
                                          f["http_status"].alias("http_status")]
    cols += [F.when(f.isNull(), zero).otherwise(f[c]).alias(c) for c in COUNTERS]
    cols += [F.nullif(err, F.lit("")).alias("error_message"), f["payload_hash"].alias("payload_hash"),
             F.coalesce(F.col("last_start.event_at"), F.col("first_order.event_at")).alias("started_at"),
             F.when(F.col("last.is_finish"), F.col("last.event_at")).alias("finished_at")]
    return partials.select(*cols)


def run_ledger(events: DataFrame) -> DataFrame:
    """One row per run key: latest status, start and finish times, last finish's metrics."""
    return ledger_from_partials(ledger_partials(events))


def is_done(status: Column) -> Column:
    return status.isin(*DONE)


def idempotency_gate(requests: DataFrame, ledger: DataFrame, force: bool = False) -> DataFrame:
    """Requests whose exact run key has no done ledger row; all of them with ``force``."""
    if force:
        return requests
    done = ledger.where(is_done(F.col("status"))).select(*RUN_KEY)
    return requests.join(done, RUN_KEY, "left_anti").select(requests.columns)


def started_events(admitted: DataFrame, at: Column, id_col: str = "delivery_id") -> DataFrame:
    """``start`` events registering admitted runs as STARTED."""
    return admitted.select(
        F.col(id_col).alias("event_id"), *RUN_KEY, F.lit("start").alias("event"),
        F.lit(STARTED).alias("status"), F.lit(None).cast("int").alias("http_status"),
        *[F.lit(None).cast("bigint").alias(c) for c in COUNTERS],
        F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("string").alias("payload_hash"), at.cast("timestamp_ntz").alias("event_at"))


def has_successful_run(ledger: DataFrame, context: str = "scheduled") -> DataFrame:
    """Per (feed, date): any done run, and a done run in ``context``."""
    done = is_done(F.col("status"))
    return (ledger.groupBy("feed_name", "requested_date")
            .agg(F.bool_or(done).alias("done_any"),
                 F.bool_or(done & (F.col("execution_context") == context)).alias("done_scheduled")))


def last_success_hash(ledger: DataFrame) -> DataFrame:
    """Per feed: the newest non-null hash of a SUCCESS or SKIPPED_SAME_DATA run."""
    good = ledger.where(F.col("status").isin(*BASELINE_STATUSES) & F.col("payload_hash").isNotNull())
    order = F.struct("finished_at", "requested_date", "execution_context", "execution_window")
    return (good.groupBy("feed_name")
            .agg(F.max_by(F.struct("payload_hash", "finished_at"), order).alias("_b"))
            .select("feed_name", "_b.payload_hash", "_b.finished_at"))


def failure_streak(events: DataFrame, scope: list[str] | None = None,
                   threshold: int = BREAKER_THRESHOLD) -> DataFrame:
    """Per finish event: failures in a row before it within its scope, and the breaker state.

    A done status resets the count, a failure adds one and a breaker skip
    leaves it.  Segments between resets are numbered by a running count of
    done events, and the failures are a running sum within a segment.
    """
    scope = scope or ["feed_name", "requested_date"]
    fin = events.where(F.col("event") == "finish")
    done = is_done(F.col("status")).cast("long")
    fail = F.col("status").isin(*STREAK_FAILURES).cast("long")
    w = Window.partitionBy(*scope).orderBy("event_at", "event_id")
    seg = (fin.withColumn("_done", done).withColumn("_fail", fail)
           .withColumn("_seg", F.sum("_done").over(w.rowsBetween(Window.unboundedPreceding, -1))))
    seg = seg.withColumn("_seg", F.coalesce("_seg", F.lit(0)))
    ws = (Window.partitionBy(*scope, "_seg").orderBy("event_at", "event_id")
          .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("_fail").over(ws), F.lit(0)).cast("long")
    return (seg.withColumn("failures_before", before)
            .select("event_id", "failures_before",
                    (F.col("failures_before") >= threshold).alias("breaker_open")))


def given_up(outcomes: DataFrame, threshold: int = BREAKER_THRESHOLD) -> DataFrame:
    """``outcomes`` with ``breaker_open``: whether the run had given up the row's feed before it.

    ``outcomes`` are one run's responses with their ``status``.  After ``threshold`` failures in
    a row a feed stays given up for the rest of the run; a done status starts the count afresh.
    """
    order = ["received_at", "delivery_id"]
    feed = Window.partitionBy("feed_name").orderBy(*order)
    since_done = Window.partitionBy("feed_name", "_seg").orderBy(*order)
    counted = (outcomes.withColumn("_seg", F.sum(is_done(F.col("status")).cast("int")).over(feed))
               .withColumn("_streak", F.sum(F.col("status").isin(*STREAK_FAILURES).cast("int")).over(since_done)))
    reached = F.max(F.col("_streak") >= threshold).over(feed.rowsBetween(Window.unboundedPreceding, -1))
    return counted.withColumn("breaker_open", F.coalesce(reached, F.lit(False))).drop("_seg", "_streak")


def later_baseline(baseline: DataFrame, finishes: DataFrame) -> DataFrame:
    """``baseline`` (feed, payload hash) after one run's ``finishes``: a feed's last loaded or repeated payload counts."""
    good = finishes.where(F.col("status").isin(*BASELINE_STATUSES) & F.col("payload_hash").isNotNull())
    newest = good.groupBy("feed_name").agg(F.max_by("payload_hash", F.struct("event_at", "delivery_id")).alias("payload_hash"))
    return baseline.join(newest.select("feed_name"), "feed_name", "left_anti").unionByName(newest)


def date_spine(spark, first: dt.date, last: dt.date, name: str = "summary_date") -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


def summarise(ledger: DataFrame) -> DataFrame:
    """Per requested date: done and failed runs and the sums of counters (nulls as 0)."""
    status = F.col("status")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(
        "total_duration_seconds" if c == "duration_seconds" else c) for c in COUNTERS]
    return (ledger.groupBy(F.col("requested_date").alias("summary_date"))
            .agg(F.count_if(is_done(status)).alias("feeds_success"),
                 F.count_if(~is_done(status) & (status != STARTED)).alias("feeds_failed"),
                 *sums))


SUMMARY_COLUMNS = ["summary_date", "feeds_success", "feeds_failed", "rows_received",
                   "rows_upserted", "rows_deleted", "rows_rejected", "total_duration_seconds"]


def daily_summary(ledger: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per date of ``dates``; a date without runs gets zeros."""
    s = summarise(ledger)
    j = dates.join(s, "summary_date", "left")
    return j.select("summary_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in SUMMARY_COLUMNS[1:]])


def run_alerts(events: DataFrame) -> DataFrame:
    """Alert rows for run finishes: API errors, failures, rejected rows."""
    fin = events.where(F.col("event") == "finish")
    s, f, h = F.col("status"), F.col("feed_name"), F.col("http_status").cast("string")
    e = F.coalesce(F.col("error_message"), F.lit(""))
    has_hash = F.col("payload_hash").isNotNull()
    title = (F.when(s == "API_ERROR", F.concat(F.lit("API Error "), h))
             .when((s == "FAILED") & has_hash, F.lit("Validation Failed"))
             .when(s == "FAILED", F.lit("Feed Failure"))
             .when((s == "SUCCESS") & (F.col("rows_rejected") > 0), F.lit("Rows Rejected")))
    message = (F.when(s == "API_ERROR", F.concat(f, F.lit(" returned "), h))
               .when((s == "FAILED") & has_hash, F.concat(f, F.lit(": "), e))
               .when(s == "FAILED", F.concat(f, F.lit(" failed: "), e))
               .otherwise(F.concat(f, F.lit(" had "), F.col("rows_rejected").cast("string"),
                                   F.lit(" rows rejected"))))
    return (fin.select(F.lit("run").alias("source"), F.col("event_id").alias("ref_id"),
                       title.alias("title"), message.alias("message"))
            .where(F.col("title").isNotNull()))


def replace_summary_rows(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """The stored summary with the rows of ``fresh``'s dates replaced by ``fresh``."""
    if stored is None:
        return fresh
    return stored.join(fresh.select("summary_date"), "summary_date", "left_anti").unionByName(fresh)
