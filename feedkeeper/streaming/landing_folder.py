"""Vendor responses that land as JSON files in a folder, picked up as a stream.

A file holds one response's body.  Its path tells the rest:
``<folder>/<requested date>/<feed name>/<delivery id>.json``, with the feed name URL-encoded, so
that blanks and slashes in it survive.  Files are read whole, so line breaks never split a
response, and an empty or malformed file is a row like any other.  Files must appear under their
final name only when complete, as a rename does.

The stream's checkpoint remembers the files taken.  A restart goes on after them, and files that
landed in between are picked up, however old they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions.envelope import STATE_OK, decode_envelope
from feedkeeper.sources.responses import feed_route
from feedkeeper.sources.store import TableStore

FILES = "*/*/*.json"
FILE_PATH = r"([^/]+)/([^/]+)/([^/]+)\.json$"
FOREVER = "36500d"


def file_path(requested_date: Column, feed_name: Column, delivery_id: Column) -> Column:
    """Where a response's file lies below the landing folder."""
    return F.concat(F.date_format(requested_date, "yyyy-MM-dd"), F.lit("/"), F.url_encode(feed_name), F.lit("/"),
                    delivery_id.cast("string"), F.lit(".json"))


def _response(path: Column) -> list[Column]:
    """What a file's path tells."""
    part = lambda k: F.regexp_extract(path, FILE_PATH, k)
    return [part(3).cast("bigint").alias("delivery_id"), F.url_decode(part(2)).alias("feed_name"),
            part(1).cast("date").alias("requested_date")]


def response_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's files as a stream: ``delivery_id``, ``feed_name``, ``requested_date`` and ``body``."""
    files = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("maxFileAge", FOREVER).load(f"{folder.rstrip('/')}/{FILES}"))
    return files.select(*_response(F.col("path")), F.decode("content", "UTF-8").alias("body"))


def _classified(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """``responses`` with their table, envelope state and record count."""
    routed = feed_route(responses, catalog, responses.columns).withColumn("envelope", decode_envelope(F.col("body")))
    state = F.col("envelope.state")
    return routed.select(*responses.columns, "table_name", state.alias("state"),
                         F.when(state == STATE_OK, F.size("envelope.records")).otherwise(0).cast("bigint").alias("records"))


def _files_seen(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The files that the stream has taken, empty ones too, by the log in its checkpoint."""
    try:
        entries = spark.read.text(f"{checkpoint}/sources/0").where(F.col("value").startswith("{"))
    except AnalysisException:  # no file has landed yet
        entries = spark.createDataFrame([], "value string")
    path = F.replace(F.get_json_object("value", "$.path"), F.lit("%25"), F.lit("%"))
    return entries.select(*_response(path)).distinct()


def take_files(spark: SparkSession, folder: str, catalog: DataFrame, root: str) -> DataFrame:
    """Take the files not taken before; all files taken so far with their table, envelope state and record count.

    ``root`` is a folder on shared storage that keeps the checkpoint and the rows between calls.
    Spark reads no row from an empty file, so those come from the stream's log of files.
    """
    rows = _classified(response_files(spark, folder), catalog)
    query = (rows.writeStream.format("parquet").option("path", f"{root}/responses")
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    taken = TableStore(spark, root).read("responses", rows.schema)
    empty = _files_seen(spark, f"{root}/checkpoint").join(taken, ["delivery_id", "feed_name", "requested_date"], "left_anti")
    return taken.unionByName(_classified(empty.withColumn("body", F.lit("")), catalog))
