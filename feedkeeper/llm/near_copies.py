"""Near-duplicate texts by SimHash fingerprints linked at a few differing bits.

A text's fingerprint has a bit set where over half of its shingle hashes have it set.
Texts with equal fingerprints form one class, so thousands of copies cost one row in the
search.  Classes are linked when their fingerprints differ in at most ``DISTANCE`` bits.

The search cuts the 64 bits into so few segments that in one of them a linked pair differs
by at most one bit.  Each fingerprint is indexed under every segment with every single bit
blanked out; a linked pair shares such a key, so one equality join finds all candidates.
Each pair is accepted under one agreed key only and verified by counting differing bits.

Defined results: null and empty texts have fingerprint zero and link like any other;
rows without an id get a fingerprint but no component; an empty table gives no rows;
columns other than id and text are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.components import connected
from feedkeeper.llm.text import read_table
from feedkeeper.session import materialize, share_library

SHINGLE = 4
DISTANCE = 4
HASH_SEED = 42
#: Hashes whose bits are counted at a time, which bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, length: int = SHINGLE) -> int:
    """The SimHash of a text as a signed 64-bit integer; A to Z count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:max(1, len(words) - length + 1)]
    ends = ends[min(length, len(words)) - 1:]
    total, counts = len(starts), np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, length: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of the text) and ``fingerprint`` of every row."""
    share_library(docs.sparkSession)
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, length) for text in texts], dtype="int64")
    return docs.select(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_id"),
                       simhash(docs["text"]).alias("fingerprint"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """Start and width of the fewest segments of which one has at most one differing bit."""
    count = distance // 2 + 1
    edges = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _keys(mark: Column, distance: int) -> Column:
    """One number per segment and blanked bit: the bit's place in the fingerprint, then the segment's other bits."""
    keys = []
    for start, width in _segments(distance):
        part = F.shiftrightunsigned(mark, start).bitwiseAND(F.lit((1 << width) - 1))
        for bit in range(width):
            others = part.bitwiseAND(F.lit((1 << width) - 1 - (1 << bit)))
            keys.append(F.shiftleft(others, 6).bitwiseOR(F.lit(start + bit)))
    return F.array(*keys)


def _agreed_bit(differing: Column, distance: int) -> Column:
    """The blanked bit under which a pair is accepted: in the first segment with at most one differing bit."""
    chosen = F.lit(None).cast("int")
    for start, width in reversed(_segments(distance)):
        part = F.shiftrightunsigned(differing, start).bitwiseAND(F.lit((1 << width) - 1))
        bit = F.when(part == 0, F.lit(0)).otherwise(F.bit_count(part - 1))
        chosen = F.when(F.bit_count(part) <= 1, bit + F.lit(start)).otherwise(chosen)
    return chosen


def close_pairs(marks: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``left`` and ``right`` id of every two rows of ``marks`` (distinct fingerprints) that link."""
    index = marks.select("id", "fingerprint", F.explode_outer(_keys(F.col("fingerprint"), distance)).alias("key"))
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    linked = ((F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
              & (F.bit_count(differing) <= distance)
              & (F.col("a.key").bitwiseAND(F.lit(63)) == _agreed_bit(differing, distance)))
    return a.join(b, linked).select(F.col("a.id").alias("left"), F.col("b.id").alias("right"))


def grouped(docs: DataFrame, length: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``text_id``, ``fingerprint`` and the ``first`` row of its group, by id and text.

    Groups are built from fingerprints, so rows that share an id need not share a group.
    """
    rows = materialize(fingerprints(docs, length))
    classes = materialize(rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min(F.struct("doc_id", "text_id")).alias("first")))
    found = materialize(connected(close_pairs(classes.select(F.col("fingerprint").alias("id"), "fingerprint"), distance)))
    joined = classes.join(found, classes["fingerprint"] == found["node"])
    firsts = joined.groupBy("component").agg(F.min("first").alias("group_first"))
    linked = found.join(firsts, "component").select("node", "group_first")
    classes = classes.join(linked, classes["fingerprint"] == linked["node"], "left").select(
        F.col("fingerprint").alias("mark"), F.coalesce("group_first", "first").alias("first"))
    return rows.join(classes, (rows["fingerprint"] == classes["mark"]) & rows["doc_id"].isNotNull(), "left").select(
        "doc_id", "text_id", "fingerprint", "first")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and its group of near copies."""
    return grouped(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group only; rows without an id stay.

    Rows that repeat an id are told apart by their text, so a text that is no copy stays.  Of rows
    that repeat both, one stays.
    """
    copies = (grouped(docs).where(F.col("first") != F.struct("doc_id", "text_id"))
              .select(F.col("doc_id").alias("copy_id"), "text_id").distinct())
    single = docs.join(copies, (docs["doc_id"] == copies["copy_id"]) & (F.xxhash64(docs["text"]) == copies["text_id"]), "left_anti")
    repeated = materialize(docs.select(docs["doc_id"].alias("repeated_id")).where("repeated_id is not null")
                           .groupBy("repeated_id").agg(F.count("*").alias("n")).where("n > 1").select("repeated_id"))
    if repeated.isEmpty():
        return single
    again = docs["doc_id"] == repeated["repeated_id"]
    return single.join(repeated, again, "left_anti").unionAll(
        single.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
