"""The quarantine: child rows parked until their parent company arrives.

Entries are keyed by (feed, requested date, payload hash) and only appended;
an entry already queued keeps its retry state, even when resolved.  Replay is
a set of joins over the whole queue (parents, exchanges, column rules) rather
than one merge per parked row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions import numbers, text
from feedkeeper.functions.dates import timestamp_literal
from feedkeeper.functions.fingerprint import flat_payload_hash, row_json
from feedkeeper.sources.specs import INTEGER_TYPES

MAX_RETRIES = 5
ORPHAN_REASON = "Missing fincode in company_master"
PARENT_KEY = "fincode"
RESOLVED, PENDING, FAILED = "resolved", "pending", "failed"
MAX_RETRIES_TITLE = "Max Retries Exceeded"


def upgrade_queue(queue: DataFrame) -> DataFrame:
    """Give older rows default retry columns and fill missing payload hashes.

    A null hash is filled from the payload in the one canonical form used for
    new entries (sorted keys, lower-case top-level names), so equal payload
    objects get equal hashes whatever their key order or key case; the
    hash is computed on the JVM, with no Python in the plan.
    """
    return (queue
            .withColumn("retry_count", F.coalesce(F.col("retry_count"), F.lit(0)))
            .withColumn("resolved", F.coalesce(F.col("resolved"), F.lit(False)))
            .withColumn("payload_hash",
                        F.coalesce(F.col("payload_hash"), flat_payload_hash(F.col("row_payload")))))


def queued_hashes(queue: DataFrame) -> DataFrame:
    """(feed, date, hash) of every queued entry, by stored and by canonical hash."""
    canonical = flat_payload_hash(F.col("row_payload"))
    return (queue.select("feed_name", "requested_date",
                         F.explode(F.array_compact(F.array(F.col("payload_hash"), canonical)))
                         .alias("payload_hash"))
            .distinct())


def new_entries(orphans: DataFrame, columns: list[str], queue: DataFrame,
                created_at: Column | None = None, reason: str = ORPHAN_REASON,
                hashes_given: bool = False) -> DataFrame:
    """Orphans not yet queued for the same feed, date and payload hash, as queue rows.

    ``orphans`` holds one row per distinct (feed, date, record).  The payload
    is a JSON object of the record columns under lower-case names, nulls
    included.  ``queue`` is the quarantine, or with ``hashes_given`` its
    (feed, date, hash) rows as :func:`queued_hashes` gives them.
    """
    entries = (orphans
               .withColumn("row_payload", row_json(columns))
               .withColumn("payload_hash", flat_payload_hash(F.col("row_payload"))))
    known = queue if hashes_given else queued_hashes(queue)
    fresh = entries.join(known, ["feed_name", "requested_date", "payload_hash"],
                         "left_anti")
    created = created_at if created_at is not None else F.localtimestamp()
    return fresh.select("feed_name", "requested_date", *columns,
                        F.lit(reason).alias("reason"),
                        F.lit(0).alias("retry_count"), F.lit(False).alias("resolved"),
                        "row_payload", "payload_hash",
                        created.cast("timestamp_ntz").alias("created_at"))


def retry_candidates(queue: DataFrame, max_retries: int = MAX_RETRIES,
                     enabled: bool = True) -> DataFrame:
    """Unresolved rows with fewer than ``max_retries`` tries, across all feeds."""
    up = upgrade_queue(queue)
    return up.where((~F.col("resolved")) & (F.col("retry_count") < max_retries) & F.lit(enabled))


def pending_rejects(queue: DataFrame) -> DataFrame:
    up = upgrade_queue(queue)
    return up.where(~F.col("resolved")).select("reject_id", "feed_name", "retry_count", "reason")


def queue_health(queue: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """One row: unresolved and exhausted counts; ``healthy`` when nothing is unresolved."""
    up = upgrade_queue(queue)
    return (up.agg(F.count_if(~F.col("resolved")).alias("unresolved_rows"),
                   F.count_if(~F.col("resolved") & (F.col("retry_count") >= max_retries))
                   .alias("exhausted_rows"))
            .select(F.when(F.col("unresolved_rows") == 0, F.lit("healthy"))
                    .otherwise(F.lit("warning")).alias("status"),
                    "unresolved_rows", "exhausted_rows"))


def payload_map(payload: Column) -> Column:
    """A parked JSON object as a map from key (as written) to value text."""
    return F.from_json(payload, "map<string,string>")


def json_key_lookup(payload: Column, key: str = PARENT_KEY) -> Column:
    """The first top-level value whose key equals ``key`` ignoring case, as text."""
    entries = F.filter(F.map_entries(payload_map(payload)), lambda e: F.lower(e["key"]) == key)
    return F.try_element_at(entries, F.lit(1))["value"]


def parked_fincode(payload: Column) -> Column:
    """The parked row's company code: a whole number, else null (0 is a real code)."""
    return numbers.to_integer(json_key_lookup(payload))


def lower_keys(payload: Column) -> Column:
    """The payload map with lower-case keys, the first spelling of a key winning."""
    entries = F.map_entries(payload_map(payload))
    lowered = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"),
                                                      e["value"].alias("value")))
    return F.map_from_entries(F.aggregate(
        lowered, F.array().cast("array<struct<key:string,value:string>>"),
        lambda acc, e: F.when(F.exists(acc, lambda p: p["key"] == e["key"]), acc)
        .otherwise(F.concat(acc, F.array(e)))))


def payload_violations(candidates: DataFrame, routes: DataFrame, table_columns: DataFrame,
                       exchanges: DataFrame) -> DataFrame:
    """Candidates whose payload would break a column rule or the exchange check.

    Column rules are those of the delivery check: key columns must convert to
    a non-null value, varchar values fit their length (trailing spaces aside),
    int values fit 32 bits and integer columns hold whole numbers.  Listing
    upserts must name an existing exchange.
    """
    cols = F.broadcast(table_columns.select("table_name", "column_name", "data_type",
                                            "max_length", "is_key").distinct())
    rows = (candidates.select("reject_id", "row_payload")
            .join(routes, "reject_id")
            .withColumn("_m", lower_keys(F.col("row_payload"))))
    per_col = rows.join(cols, "table_name")
    v = text.blank_to_null(F.try_element_at(F.col("_m"), F.col("column_name")))
    is_int = F.col("data_type").isin(*INTEGER_TYPES)
    converted_null = F.when(is_int, numbers.to_integer(v).isNull()).otherwise(v.isNull())
    broken = ((F.col("is_key") & converted_null)
              | ((F.col("data_type") == "varchar") & v.isNotNull()
                 & ~text.within_length_col(v, F.col("max_length")))
              | ((F.col("data_type") == "int") & numbers.int_out_of_range(v))
              | (is_int & numbers.is_fraction(v)))
    col_bad = per_col.where(broken).select("reject_id")
    stk = numbers.to_integer(F.try_element_at(F.col("_m"), F.lit("stk_id")))
    flag = text.normalize_flag_value(F.try_element_at(F.col("_m"), F.lit("flag")))
    listing = (rows.where(F.col("table_name") == "complistings")
               .select("reject_id", stk.alias("stk_id"), flag.alias("flag"))
               .where(F.col("flag").isin("A", "O") & F.col("stk_id").isNotNull())
               .join(exchanges.select(F.col("stk_id").cast("bigint").alias("stk_id")), "stk_id",
                     "left_anti")
               .select("reject_id"))
    return col_bad.unionByName(listing).distinct()


def replay_outcomes(candidates: DataFrame, parents: DataFrame, routes: DataFrame,
                    table_columns: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per candidate: fincode and outcome (resolved, pending or failed)."""
    c = candidates.withColumn("fincode", parked_fincode(F.col("row_payload")))
    known = parents.select(F.col(PARENT_KEY).alias("fincode")).distinct().withColumn("_p", F.lit(True))
    bad = payload_violations(candidates, routes, table_columns, exchanges).withColumn("_bad", F.lit(True))
    routed = routes.select("reject_id", F.lit(True).alias("_routed"))
    j = (c.join(known, "fincode", "left").join(bad, "reject_id", "left")
         .join(routed, "reject_id", "left"))
    outcome = (F.when(F.col("fincode").isNull(), F.lit(FAILED))
               .when(F.col("_p").isNull(), F.lit(PENDING))
               .when(F.col("_bad").isNotNull() | F.col("_routed").isNull(), F.lit(FAILED))
               .otherwise(F.lit(RESOLVED)))
    return j.select("reject_id", "fincode", outcome.alias("outcome"))


def retry_bookkeeping(queue: DataFrame, outcomes: DataFrame, at: dt.datetime) -> DataFrame:
    """The queue after one pass at ``at``: resolved rows closed, other candidates +1 try."""
    t = timestamp_literal(at)
    j = queue.join(outcomes.select("reject_id", "outcome"), "reject_id", "left")
    cand = F.col("outcome").isNotNull()
    res = F.col("outcome") == RESOLVED
    rc = F.coalesce(F.col("retry_count"), F.lit(0))
    return j.select(
        "reject_id",
        F.when(cand & res, rc).when(cand, rc + 1).otherwise(F.col("retry_count")).alias("retry_count"),
        F.when(cand, res).otherwise(F.col("resolved")).alias("resolved"),
        F.when(cand & res, t).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(cand, t).otherwise(F.col("last_retry_at")).alias("last_retry_at"))


def outcome_counts() -> list[Column]:
    """Aggregates over a pass's outcomes: rows retried, and how many of them ended in which way."""
    o = F.col("outcome")
    return [F.count(F.lit(1)).alias("retried"), F.count_if(o == RESOLVED).alias("resolved"),
            F.count_if(o == PENDING).alias("still_pending"), F.count_if(o == FAILED).alias("failed")]


def retry_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(*outcome_counts())


def settle(queue: DataFrame, outcomes: DataFrame, first_pass: dt.datetime,
           max_retries: int = MAX_RETRIES, pass_every: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Each parked row's state once replay passes stop finding candidates.

    With parents unchanged between passes a candidate's outcome is the same
    in every pass: a resolving row closes in the first pass; any other spends
    one try per pass until it reaches ``max_retries``, its last try falling
    in pass ``max_retries - retry_count``.  So the fixed point has a closed
    form and needs no loop of jobs.
    """
    t0 = timestamp_literal(first_pass)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(pass_every.total_seconds()))
    j = queue.join(outcomes.select("reject_id", "outcome"), "reject_id", "left")
    cand, res = F.col("outcome").isNotNull(), F.col("outcome") == RESOLVED
    rc = F.coalesce(F.col("retry_count"), F.lit(0))
    last_pass = t0 + step * (F.lit(max_retries) - rc - 1)
    return j.select(
        "reject_id",
        F.when(cand & res, rc).when(cand, F.lit(max_retries)).otherwise(F.col("retry_count"))
        .alias("retry_count"),
        F.when(cand, res).otherwise(F.col("resolved")).alias("resolved"),
        F.when(cand & res, t0).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(cand & res, t0).when(cand, last_pass).otherwise(F.col("last_retry_at"))
        .alias("last_retry_at"))


def queue_alerts(candidates: DataFrame, outcomes: DataFrame,
                 max_retries: int = MAX_RETRIES) -> DataFrame:
    """Alerts for candidates a pass leaves unresolved with their last try spent."""
    j = candidates.join(outcomes.select("reject_id", "outcome"), "reject_id")
    hit = (F.col("outcome") != RESOLVED) & (F.col("retry_count") + 1 >= max_retries)
    msg = F.format_string(
        "Rejected row %d for %s has exhausted all %d retries and remains unresolved.",
        F.col("reject_id"), F.col("feed_name"), F.lit(max_retries))
    return j.where(hit).select(F.lit("queue").alias("source"), F.col("reject_id").alias("ref_id"),
                               F.lit(MAX_RETRIES_TITLE).alias("title"), msg.alias("message"))
