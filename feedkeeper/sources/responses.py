"""Landed vendor responses: scan, classify, route, decode, archive, retention.

A response is one row of a ``deliveries`` table (or stream): feed name,
requested date, run context and window, HTTP status, body and arrival time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.dates import timestamp_literal
from feedkeeper.functions.envelope import STATE_OK, decode_envelope, record_map

RETENTION_DAYS = 14

# HTTP statuses and what they mean for a run.
STATUS_OK = 200
STATUS_NO_CONTENT = 204
STATUS_API_ERROR = [403, 404]
STATUS_RETRYABLE = [429, 500, 502, 503, 504]

ROUTE_OK, ROUTE_NO_KEY, ROUTE_NOT_FOUND = "OK", "NO_KEY", "TABLE_NOT_FOUND"


def delivery_scan(deliveries: DataFrame, first_date: dt.date, last_date: dt.date) -> DataFrame:
    """Responses requested within ``[first_date, last_date]``, bodies unchanged.

    The date range is a plain filter on ``requested_date`` so that it reaches
    the Parquet scan (row-group statistics, or partition pruning when the
    landed table is partitioned by date).
    """
    rng = (F.col("requested_date") >= F.lit(first_date)) & (F.col("requested_date") <= F.lit(last_date))
    return (deliveries.where(rng)
            .withColumn("body_chars", F.char_length("body").cast("bigint")))


def response_classify(deliveries: DataFrame) -> DataFrame:
    """``outcome`` (PROCEED, NO_CONTENT, API_ERROR, FAILED) and ``retryable`` per response."""
    s = F.col("http_status")
    outcome = (F.when(s == STATUS_OK, F.lit("PROCEED"))
               .when(s == STATUS_NO_CONTENT, F.lit("NO_CONTENT"))
               .when(s.isin(*STATUS_API_ERROR), F.lit("API_ERROR"))
               .otherwise(F.lit("FAILED")))
    return deliveries.select("delivery_id", outcome.alias("outcome"),
                             F.coalesce(s.isin(*STATUS_RETRYABLE), F.lit(False)).alias("retryable"))


def feed_route(deliveries: DataFrame, catalog: DataFrame, keep: tuple[str, ...] | list[str] = ("delivery_id",)) -> DataFrame:
    """Match each response to its table by lower-cased name; ``route`` tells the outcome.

    ``keep`` lists the responses' own columns to return.

    The catalog is configuration (one row per feed the service knows), so it
    is broadcast; the responses are never shuffled for this join.
    """
    specs = F.broadcast(catalog.select(F.lower("table_name").alias("_match"), "table_name",
                                       "key_columns"))
    joined = deliveries.join(specs, F.lower(deliveries["feed_name"]) == specs["_match"], "left")
    route = (F.when(F.col("_match").isNull(), F.lit(ROUTE_NOT_FOUND))
             .when(F.size("key_columns") == 0, F.lit(ROUTE_NO_KEY))
             .otherwise(F.lit(ROUTE_OK)))
    return joined.select(*keep, "table_name", "key_columns", route.alias("route"))


def envelope_explode(deliveries: DataFrame, envelope: Column | None = None) -> DataFrame:
    """One row per record of each HTTP-200 body; a non-ok body gives one row of nulls.

    ``envelope`` is the decoded body where it is at hand.

    ``state`` is ok, empty or bad; ``record`` maps each key as written to its
    value as text (numbers as written, JSON null as null).
    """
    decoded = (deliveries.where(F.col("http_status") == STATUS_OK)
               .select("delivery_id", (decode_envelope(F.col("body")) if envelope is None else envelope).alias("_e")))
    ok_records = F.when(F.col("_e.state") == STATE_OK, F.col("_e.records"))
    return (decoded.select("delivery_id", F.col("_e.state").alias("state"),
                           F.posexplode_outer(ok_records).alias("row_pos", "_pairs"))
            .select("delivery_id", "state", "row_pos",
                    F.when(F.col("_pairs").isNotNull(), record_map(F.col("_pairs")))
                    .alias("record")))


def ok_records(exploded: DataFrame) -> DataFrame:
    """Records of ok envelopes: delivery_id, row_pos, record."""
    return exploded.where(F.col("state") == STATE_OK).select("delivery_id", "row_pos", "record")


def record_fields(records: DataFrame) -> DataFrame:
    """One row per (record, key): key position, key as written and value text."""
    return records.select("delivery_id", "row_pos",
                          F.posexplode("record").alias("key_pos", "source_key", "value"))


def archive_rows(deliveries: DataFrame) -> DataFrame:
    """Responses as raw archive rows: feed, date, payload and arrival time."""
    return deliveries.select("delivery_id", "feed_name", "requested_date",
                             F.col("body").alias("payload"), "received_at")


def raw_retention(archive: DataFrame, as_of: dt.datetime, days: int = RETENTION_DAYS,
                  enabled: bool = True) -> DataFrame:
    """Archive rows received at or after ``as_of - days``; all rows when turned off."""
    if not enabled:
        return archive
    cutoff = timestamp_literal(as_of) - F.make_dt_interval(F.lit(days))
    return archive.where(F.col("received_at") >= cutoff)


def retention_dropped(archive: DataFrame, as_of: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """One row: how many archive rows the retention window drops."""
    cutoff = timestamp_literal(as_of) - F.make_dt_interval(F.lit(days))
    return archive.agg(F.count_if(F.col("received_at") < cutoff).alias("rows_dropped"))
