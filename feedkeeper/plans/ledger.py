"""Jobs over the run events (``run_attempts``): the ledger, gates, summaries, reports.

Report parameters (the report day, the summary's date range, the name
pattern) are keyword arguments; the defaults describe the landed data's
calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.operators import ledger as L
from feedkeeper.operators import quarantine as Q
from feedkeeper.operators import reports as R
from feedkeeper.session import fresh_location
from feedkeeper.sources.store import TableStore, job_store
from feedkeeper.sources.tables import Tables

TODAY = dt.date(2026, 12, 30)
SUMMARY_FIRST = dt.date(2026, 11, 1)
SUMMARY_LAST = dt.date(2026, 12, 30)
FEED_PATTERN = "Resultsf_%"


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.run_ledger(Tables(spark, tables_dir).run_attempts)


def run_ledger(spark, tables_dir) -> DataFrame:
    return _ledger(spark, tables_dir)


def idempotency_gate(spark, tables_dir, force: bool = False, register: bool = True) -> DataFrame:
    """Responses whose run key is not done yet; each admitted run is registered as STARTED.

    The start events are appended to a run-event log in the session's work
    folder before the admitted responses are returned.
    """
    t = Tables(spark, tables_dir)
    requests = t.deliveries.select("delivery_id", *L.RUN_KEY)
    admitted = L.idempotency_gate(requests, _ledger(spark, tables_dir), force)
    if register:
        store = TableStore(spark, fresh_location(spark, "idempotency_gate"))
        store.append("run_attempts", L.started_events(admitted, F.localtimestamp()))
    return admitted


def has_successful_run(spark, tables_dir) -> DataFrame:
    return L.has_successful_run(_ledger(spark, tables_dir))


def last_success_hash(spark, tables_dir) -> DataFrame:
    return L.last_success_hash(_ledger(spark, tables_dir))


def failure_streak(spark, tables_dir) -> DataFrame:
    return L.failure_streak(Tables(spark, tables_dir).run_attempts)


def daily_summary(spark, tables_dir, first=SUMMARY_FIRST, last=SUMMARY_LAST,
                  store: TableStore | None = None) -> DataFrame:
    """Per requested date in the range: done and failed runs and summed counters.

    The recomputed dates replace their rows in the summary that ``store`` holds, written as a new
    version.  Returns the recomputed dates.
    """
    summary = L.daily_summary(_ledger(spark, tables_dir), L.date_spine(spark, first, last))
    store = store or job_store(spark, "summaries")
    stored = store.read_latest("daily_summary", SUMMARY_DDL)
    path = store.write_version("daily_summary", L.replace_summary_rows(stored, summary))
    return spark.read.schema(SUMMARY_DDL).parquet(path).where(F.col("summary_date").between(first, last))


SUMMARY_DDL = ("summary_date date, feeds_success bigint, feeds_failed bigint, rows_received bigint, "
               "rows_upserted bigint, rows_deleted bigint, rows_rejected bigint, "
               "total_duration_seconds bigint")


def summary_history(spark, tables_dir) -> DataFrame:
    return daily_summary(spark, tables_dir).orderBy(F.col("summary_date").desc())


def status_histogram(spark, tables_dir) -> DataFrame:
    return R.status_histogram(_ledger(spark, tables_dir))


def recent_failures(spark, tables_dir) -> DataFrame:
    return R.recent_failures(_ledger(spark, tables_dir))


def integrity_warnings(spark, tables_dir) -> DataFrame:
    return R.integrity_warnings(_ledger(spark, tables_dir))


def missing_feeds(spark, tables_dir, today=TODAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.missing_feeds(t.run_attempts, t.feed_catalog, today)


def recent_runs(spark, tables_dir) -> DataFrame:
    return R.recent_runs(_ledger(spark, tables_dir))


def runs_by_prefix(spark, tables_dir, pattern=FEED_PATTERN) -> DataFrame:
    return R.runs_by_prefix(_ledger(spark, tables_dir), pattern)


def non_success_runs(spark, tables_dir, today=TODAY) -> DataFrame:
    return R.non_success_runs(_ledger(spark, tables_dir), today)


def ingestion_health(spark, tables_dir, today=TODAY) -> DataFrame:
    led = _ledger(spark, tables_dir)
    summary = L.daily_summary(led, L.date_spine(spark, today, today))
    return R.ingestion_health(led, summary, today)


def table_row_counts(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.table_row_counts({"raw_api_payloads": t.raw_api_payloads,
                               "company_master": t.company_master,
                               "monthlyprice": t.monthlyprice})


def health_report(spark, tables_dir, today=TODAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    raw = R.table_row_counts({"raw_api_payloads": t.raw_api_payloads})
    return R.health_report(Q.queue_health(t.rejected_ingestion_rows),
                           ingestion_health(spark, tables_dir, today), raw)


def troubleshooting_report(spark, tables_dir, today=TODAY) -> DataFrame:
    """One table holding the four diagnostic sections, each row tagged with its section.

    Sections: runs per status, ten newest failures, five newest integrity
    warnings and expected feeds missing today; ``rank`` orders rows within a
    section and ``detail`` carries the section's figures as text.
    """
    led = _ledger(spark, tables_dir)
    hist = R.status_histogram(led).select(
        F.lit("status_histogram").alias("section"),
        F.row_number().over(_rank_window("runs", "status")).alias("rank"),
        F.lit(None).cast("string").alias("feed_name"),
        F.lit(None).cast("date").alias("requested_date"),
        F.col("status"), F.concat(F.col("runs").cast("string"), F.lit(" runs")).alias("detail"))
    fails = R.recent_failures(led).select(
        F.lit("recent_failures").alias("section"), F.lit(0).alias("rank"), "feed_name",
        "requested_date", "status", F.col("error_message").alias("detail"), "finished_at",
        "execution_context", "execution_window")
    warns = R.integrity_warnings(led).select(
        F.lit("integrity_warnings").alias("section"), F.lit(0).alias("rank"), "feed_name",
        "requested_date", F.lit(None).cast("string").alias("status"),
        F.format_string("received %d, rejected %d, deleted %d", "rows_received", "rows_rejected",
                        "rows_deleted").alias("detail"), "finished_at",
        "execution_context", "execution_window")
    miss = missing_feeds(spark, tables_dir, today).select(
        F.lit("missing_feeds").alias("section"), F.lit(0).alias("rank"), "feed_name",
        F.lit(today).alias("requested_date"), F.lit(None).cast("string").alias("status"),
        F.lit("no run today").alias("detail"))
    ranked = [_rank(fails), _rank(warns), _rank_missing(miss)]
    out = hist
    for part in ranked:
        out = out.unionByName(part)
    return out


def _rank_window(*cols):
    from pyspark.sql import Window
    return Window.orderBy(F.col(cols[0]).desc(), *[F.col(c) for c in cols[1:]])


def _rank(df: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    w = Window.orderBy(F.col("finished_at").desc_nulls_first(), "feed_name", "requested_date",
                       "execution_context", "execution_window")
    return (df.withColumn("rank", F.row_number().over(w))
            .select("section", "rank", "feed_name", "requested_date", "status", "detail"))


def _rank_missing(df: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    return df.withColumn("rank", F.row_number().over(Window.orderBy("feed_name")))


def alert_events(spark, tables_dir, enabled: bool = True) -> DataFrame:
    """Run alerts from finish events and queue alerts from one replay pass."""
    from feedkeeper.plans import queue as queue_jobs
    t = Tables(spark, tables_dir)
    runs = L.run_alerts(t.run_attempts)
    replay = queue_jobs.ReplayPass(spark, tables_dir)
    out = runs.unionByName(Q.queue_alerts(replay.candidates, replay.outcomes))
    return out if enabled else out.limit(0)


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return; the test suite compares the two.

_KEY = "feed_name, requested_date, execution_context, execution_window"
_DONE = "('SUCCESS', 'NO_CONTENT', 'EMPTY', 'SKIPPED_SAME_DATA')"

RUN_LEDGER_SQL = f"""
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY {_KEY} ORDER BY event_at DESC, event_id DESC) AS rn_last,
    row_number() OVER (PARTITION BY {_KEY} ORDER BY event_at, event_id) AS rn_first
  FROM run_attempts),
fin AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY event_at DESC, event_id DESC) AS r
  FROM run_attempts WHERE event = 'finish'),
st AS (
  SELECT {_KEY}, event_at,
    row_number() OVER (PARTITION BY {_KEY} ORDER BY event_at DESC, event_id DESC) AS r
  FROM run_attempts WHERE event = 'start')
SELECT l.feed_name, l.requested_date, l.execution_context, l.execution_window, l.status,
  f.http_status,
  CASE WHEN f.event_id IS NULL THEN 0 ELSE f.rows_received END AS rows_received,
  CASE WHEN f.event_id IS NULL THEN 0 ELSE f.rows_upserted END AS rows_upserted,
  CASE WHEN f.event_id IS NULL THEN 0 ELSE f.rows_deleted END AS rows_deleted,
  CASE WHEN f.event_id IS NULL THEN 0 ELSE f.rows_rejected END AS rows_rejected,
  CASE WHEN f.event_id IS NULL THEN 0 ELSE f.duration_seconds END AS duration_seconds,
  nullif(substr(f.error_message, 1, 1000), '') AS error_message,
  f.payload_hash,
  coalesce(s.event_at, fst.event_at) AS started_at,
  CASE WHEN l.event = 'finish' THEN l.event_at END AS finished_at
FROM ranked l
JOIN ranked fst USING ({_KEY})
LEFT JOIN (SELECT * FROM fin WHERE r = 1) f USING ({_KEY})
LEFT JOIN (SELECT * FROM st WHERE r = 1) s USING ({_KEY})
WHERE l.rn_last = 1 AND fst.rn_first = 1
"""

DAILY_SUMMARY_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2026-11-01', DATE '2026-12-30', INTERVAL 1 DAY))
              AS DATE) AS summary_date)
SELECT d.summary_date,
  CAST(count(l.status) FILTER (WHERE l.status IN {_DONE}) AS BIGINT) AS feeds_success,
  CAST(count(l.status) FILTER (WHERE l.status NOT IN {_DONE} AND l.status <> 'STARTED') AS BIGINT)
    AS feeds_failed,
  CAST(coalesce(sum(l.rows_received), 0) AS BIGINT) AS rows_received,
  CAST(coalesce(sum(l.rows_upserted), 0) AS BIGINT) AS rows_upserted,
  CAST(coalesce(sum(l.rows_deleted), 0) AS BIGINT) AS rows_deleted,
  CAST(coalesce(sum(l.rows_rejected), 0) AS BIGINT) AS rows_rejected,
  CAST(coalesce(sum(l.duration_seconds), 0) AS BIGINT) AS total_duration_seconds
FROM d LEFT JOIN ledger l ON l.requested_date = d.summary_date
GROUP BY d.summary_date
"""

STATUS_HISTOGRAM_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT status, CAST(count(*) AS BIGINT) AS runs FROM ledger GROUP BY status
ORDER BY runs DESC, status
"""

RECENT_FAILURES_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT {_KEY}, status, coalesce(error_message, 'No error message') AS error_message, finished_at
FROM ledger WHERE status NOT IN {_DONE} AND status <> 'STARTED'
ORDER BY finished_at DESC NULLS FIRST, {_KEY} LIMIT 10
"""

INTEGRITY_WARNINGS_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT {_KEY}, rows_received, rows_rejected, rows_deleted, finished_at
FROM ledger WHERE rows_rejected > 0 OR (rows_deleted > 0.4 * rows_received AND rows_received > 50)
ORDER BY finished_at DESC NULLS FIRST, {_KEY} LIMIT 5
"""

MISSING_FEEDS_SQL = """
SELECT feed_name FROM feed_catalog c WHERE expected AND NOT EXISTS (
  SELECT 1 FROM run_attempts a WHERE a.feed_name = c.feed_name
  AND a.requested_date = DATE '2026-12-30')
"""

RECENT_RUNS_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT {_KEY}, status, rows_received, rows_rejected,
  CASE WHEN error_message IS NULL OR error_message = '' THEN '-'
       ELSE substr(error_message, 1, 50) || '...' END AS error
FROM ledger ORDER BY finished_at DESC NULLS FIRST, {_KEY} LIMIT 10
"""

RUNS_BY_PREFIX_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT {_KEY}, status, coalesce(error_message, 'Handled Gracefully') AS observation
FROM ledger WHERE feed_name LIKE 'Resultsf_%' ORDER BY {_KEY}
"""

NON_SUCCESS_RUNS_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT {_KEY}, status, http_status, rows_received, rows_rejected, error_message, finished_at
FROM ledger WHERE requested_date = DATE '2026-12-30' AND status <> 'SUCCESS'
"""

HAS_SUCCESSFUL_RUN_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT feed_name, requested_date, bool_or(status IN {_DONE}) AS done_any,
  bool_or(status IN {_DONE} AND execution_context = 'scheduled') AS done_scheduled
FROM ledger GROUP BY feed_name, requested_date
"""

LAST_SUCCESS_HASH_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL}),
r AS (SELECT feed_name, payload_hash, finished_at, row_number() OVER (PARTITION BY feed_name
        ORDER BY finished_at DESC, requested_date DESC, execution_context DESC,
        execution_window DESC) AS rn
      FROM ledger WHERE status IN ('SUCCESS', 'SKIPPED_SAME_DATA') AND payload_hash IS NOT NULL)
SELECT feed_name, payload_hash, finished_at FROM r WHERE rn = 1
"""

IDEMPOTENCY_GATE_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL})
SELECT delivery_id, {_KEY} FROM deliveries d WHERE NOT EXISTS (
  SELECT 1 FROM ledger l WHERE l.status IN {_DONE} AND l.feed_name = d.feed_name
  AND l.requested_date = d.requested_date AND l.execution_context = d.execution_context
  AND l.execution_window = d.execution_window)
"""

INGESTION_HEALTH_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL}),
s AS ({DAILY_SUMMARY_SQL}),
ran AS (SELECT count(*) > 0 AS ran FROM ledger WHERE requested_date = DATE '2026-12-30')
SELECT CASE WHEN ran THEN 'healthy' ELSE 'no_data' END AS status, DATE '2026-12-30' AS summary_date,
  CASE WHEN ran THEN feeds_success END AS feeds_success,
  CASE WHEN ran THEN feeds_failed END AS feeds_failed,
  CASE WHEN ran THEN rows_received END AS rows_received,
  CASE WHEN ran THEN rows_upserted END AS rows_upserted,
  CASE WHEN ran THEN rows_deleted END AS rows_deleted,
  CASE WHEN ran THEN rows_rejected END AS rows_rejected,
  CASE WHEN ran THEN total_duration_seconds END AS total_duration_seconds
FROM ran LEFT JOIN s ON s.summary_date = DATE '2026-12-30'
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'raw_api_payloads' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_api_payloads
UNION ALL SELECT 'company_master', CAST(count(*) AS BIGINT) FROM company_master
UNION ALL SELECT 'monthlyprice', CAST(count(*) AS BIGINT) FROM monthlyprice
"""

FAILURE_STREAK_SQL = """
WITH f AS (
  SELECT event_id, feed_name, requested_date, event_at, status,
    CASE WHEN status IN ('SUCCESS', 'NO_CONTENT', 'EMPTY', 'SKIPPED_SAME_DATA') THEN 1 ELSE 0 END AS d,
    CASE WHEN status IN ('API_ERROR', 'FAILED', 'TABLE_NOT_FOUND') THEN 1 ELSE 0 END AS x
  FROM run_attempts WHERE event = 'finish'),
g AS (
  SELECT *, coalesce(sum(d) OVER (PARTITION BY feed_name, requested_date ORDER BY event_at, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM f)
SELECT event_id,
  CAST(coalesce(sum(x) OVER (PARTITION BY feed_name, requested_date, seg ORDER BY event_at, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS failures_before,
  coalesce(sum(x) OVER (PARTITION BY feed_name, requested_date, seg ORDER BY event_at, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) >= 3 AS breaker_open
FROM g
"""
