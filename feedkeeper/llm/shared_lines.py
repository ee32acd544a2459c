"""Lines repeated across documents, returned as keep bitmaps.

A line's key is the line without white space at its ends, A to Z in lower case.  Keys are
hashed to 64 bits.  Documents are counted per key in two steps: within salted groups, so
that a line found in a third of all documents is never one task's work, and then over the
few rows per key that are left.  Those are range-partitioned by hash with document and
position as secondary sort, and one pass over the sorted stream finds each key's first
occurrence and its number of documents.

The result per document is a bitmap with one bit per line, 64 lines to a word, a set bit
for a line that stays.  Documents that keep every line have no row.  Texts are not moved
until someone applies the bitmaps.

Defined results: a null or empty text is one empty line, which has no key and stays; rows
that repeat an id are told apart by their text; equal rows get equal bitmaps and count as
one document; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.llm.text import filled, lower_ascii, read_table, strip

MIN_DOCUMENTS = 10
SALTS = 32


def split_lines(text: Column) -> Column:
    return F.split(filled(text), "\n")


def _keys(text: Column) -> Column:
    """The hash of each line's key; null for lines without one."""
    def key(line: Column) -> Column:
        plain = lower_ascii(strip(line))
        return F.when(plain != "", F.xxhash64(plain))
    return F.transform(split_lines(text), key)


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].alias("doc_id"), F.xxhash64(filled(docs["text"])).alias("text_id"),
                       docs["text"].alias("text"))


def repeated_keys(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``key``, ``documents`` and the ``first`` document and line of keys found in enough documents."""
    lines = (_identified(docs).select("doc_id", "text_id", F.posexplode_outer(_keys(F.col("text"))).alias("line", "key"))
             .where("key is not null"))
    once = lines.groupBy("key", F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(SALTS)).cast("short").alias("salt")).agg(
        F.min(F.struct("doc_id", "line")).alias("first"),
        F.count_distinct(F.xxhash64("doc_id", "text_id")).alias("documents"))
    return _first_occurrences(once).where(F.col("documents") >= min_documents)


def _first_occurrences(partial: DataFrame) -> DataFrame:
    stream = partial.repartitionByRange("key").sortWithinPartitions("key", "first")
    key = Window.partitionBy("key").orderBy("first")
    whole = key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (stream.withColumns({"place": F.row_number().over(key), "documents": F.sum("documents").over(whole)})
            .where("place = 1").select("key", "documents", "first"))


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``text_id`` and ``keep`` for each document that loses a line.

    Keys found in ``min_documents`` documents lose all their lines, or with ``keep_first``
    all but the first occurrence.
    """
    repeated = repeated_keys(docs, min_documents).select(F.col("key").alias("repeated"), "first")
    lines = _identified(docs).select("doc_id", "text_id", F.posexplode_outer(_keys(F.col("text"))).alias("line", "key"))
    stays = F.col("repeated").isNull()
    if keep_first:
        stays = stays | F.struct("doc_id", "line").eqNullSafe(F.col("first"))
    bit = F.when(stays, F.expr("shiftleft(1L, line % 64)")).otherwise(F.lit(0).cast("long"))
    words = (lines.join(repeated, lines["key"] == repeated["repeated"], "left")
             .groupBy("doc_id", "text_id", F.expr("line div 64").cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("bits"), F.min(stays).alias("all_stay")))
    return (words.groupBy("doc_id", "text_id")
            .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"), F.min("all_stay").alias("all_stay"))
            .where(~F.col("all_stay")).select("doc_id", "text_id", F.col("words.bits").alias("keep")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id``, the kept ``text``, and how many lines there were and were dropped."""
    texts, marks = _identified(docs), bitmaps.toDF("marked_id", "marked_text", "keep")
    rows = (texts.join(marks, texts["doc_id"].eqNullSafe(marks["marked_id"]) & (texts["text_id"] == marks["marked_text"]), "left")
            .select("doc_id", "keep", split_lines(F.col("text")).alias("lines")))
    keep = F.col("keep")
    stays = lambda _, i: keep.isNull() | (F.getbit(F.get(keep, F.floor(i / 64).cast("int")), i % 64) == 1)
    rows = rows.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.filter("lines", stays).alias("kept"))
    return rows.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                       F.array_join("kept", "\n").alias("text"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its lines, those dropped as shared by ten or more, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents")
    rows = apply_bitmaps(docs, keep_bitmaps(docs))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
