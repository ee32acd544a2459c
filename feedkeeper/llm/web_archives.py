"""WARC archives with one gzip member per record and a sidecar index of offsets.

A WARC file compressed as a single gzip stream can only be read from its start.  The
normaliser inflates such a stream once, piece by piece, writes every record again as a gzip
member of its own, and lists where each member lies, so later readers can fetch a record
by its offset.

Files are written by Spark's text writer, which works in any store and leaves nothing
half-written when an executor is lost.  It puts a separator after each value, which the
formats here absorb: a record of the single stream ends with the blank lines that WARC
asks for, and a gzip member ends with a zero byte (the highest byte of its length).

Repeated payloads are stored once.  Defined results: a null page has an empty payload;
payloads under ``MIN_REPEAT`` bytes are always stored; rows that repeat an id and a payload
are all responses; line breaks in addresses are written as blanks; an empty table gives
empty archives and no rows; other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.text import filled, read_table
from feedkeeper.session import fresh_location, share_library

MIN_REPEAT = 100
RECORD_END = "\r\n\r\n"
#: Records per archive file; bounds what a task holds when it reads one.
FILE_RECORDS = 20_000
PIECE = 1 << 20
ID = "<urn:page:{}>"
#: A member whose last byte is zero; it follows members of 16 MB and more, whose own is not.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest`` and, for a repeated payload, ``first`` (the page that stores it)."""
    rows = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"), filled(pages["html"]).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    repeated = (rows.where(F.octet_length("html") >= MIN_REPEAT).groupBy(F.col("digest").alias("repeated"))
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return rows.join(repeated, rows["digest"] == repeated["repeated"], "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))


def write_single_streams(pages: DataFrame, path: str) -> None:
    """Write WARC files, each compressed as one gzip stream."""
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    rows = with_revisits(pages)
    revisit = F.col("first").isNotNull()
    content = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(name(F.col("page_id")), F.lit("<urn:page:>"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        F.concat(F.lit("WARC-Refers-To: "), name(F.col("first"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("html").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n"), F.lit("\r\n"), content))
    (rows.select(record.alias("record")).write.option("compression", "gzip").option("lineSep", RECORD_END)
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def inflated(stream: bytes) -> Iterator[bytes]:
    """The content of a gzip stream of one or more members, piece by piece."""
    while stream:
        reader = zlib.decompressobj(wbits=31)
        piece = reader.decompress(stream, PIECE)
        while piece or reader.unconsumed_tail:
            yield piece
            piece = reader.decompress(reader.unconsumed_tail, PIECE)
        stream = reader.unused_data


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Each WARC record, from its version line to the blank lines that end it."""
    held = bytearray()
    need = 0
    for piece in pieces:
        held += piece
        while True:
            if not need:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                need = head + 4 + int(fields(bytes(held[:head]))["content-length"]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0


def fields(head: bytes) -> dict[str, str]:
    """A record's header fields by lower-case name."""
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive, offset, rows = path.rsplit("/", 1)[-1].split(".")[0], 0, []
            for place, record in enumerate(records(inflated(content))):
                member = gzip.compress(record, 6, mtime=0)
                if member[-1]:
                    member += EMPTY_MEMBER
                rows.append((archive, "records", place, member[:-1]))
                rows.append((archive, "offsets", place, f"{offset} {len(member)}".encode()))
                offset += len(member)
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=["archive", "part", "place", "value"])
                    rows = []
            yield pd.DataFrame(rows, columns=["archive", "part", "place", "value"])


def normalise(spark: SparkSession, source: str, path: str) -> None:
    """Rewrite the archives in ``source`` record by record.

    Below ``path`` each archive has a folder with two parts: ``records``, a gzip file with a
    member per record, and ``offsets``, its index: offset and length of each member, each
    entry followed by a zero byte.
    """
    share_library(spark)
    streams = spark.read.format("binaryFile").load(source).select("path", "content")
    rows = streams.mapInPandas(_members, "archive string, part string, place long, value binary")
    (rows.sortWithinPartitions("archive", "part", "place").select("archive", "part", F.col("value").cast("string").alias("value"))
     .write.partitionBy("archive", "part").option("lineSep", "\0").text(path))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content, offsets in zip(batch["content"], batch["offsets"]):
            rows = []
            for entry in bytes(offsets).split(b"\0")[:-1]:
                offset, length = map(int, entry.split())
                head, _, body = gzip.decompress(content[offset:offset + length]).partition(b"\r\n\r\n")
                found = fields(head)
                payload = body[:-4].partition(b"\r\n\r\n")[2]
                stored = found["warc-type"] == "response"
                page = lambda key: int(found[key][10:-1]) if found.get(key, "<urn:page:>") != "<urn:page:>" else None
                rows.append((page("warc-record-id"), found.get("warc-target-uri"),
                             len(payload) if stored else int(found["warc-payload-length"]),
                             hashlib.sha256(payload).hexdigest() if stored else found["warc-payload-digest"][7:],
                             found["warc-type"], page("warc-refers-to")))
            frame = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of normalised archives, each fetched by its offset in the index."""
    share_library(spark)
    def part(name: str) -> DataFrame:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return files.where(F.col("path").contains(f"/part={name}/")).select(
            F.regexp_extract("path", "/archive=([^/]*)/", 1).alias("archive"), F.col("content").alias(name))
    both = part("records").join(part("offsets"), "archive").select(F.col("records").alias("content"), "offsets")
    return both.mapInPandas(_read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from normalised archives of the whole table."""
    streams, archives = fresh_location(spark, "warc-streams"), fresh_location(spark, "warc-archives")
    write_single_streams(read_table(spark, tables_dir, "pages"), streams)
    normalise(spark, streams, archives)
    return read_archives(spark, archives).drop("url")
