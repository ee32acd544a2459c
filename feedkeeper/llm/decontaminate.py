"""Benchmark items found inside documents by minwise containment sketches.

An item is contained in a document when at least 80 % of its distinct five-word shingles
occur there, however long the document is.  Similarity of whole sets says little about a
30-word item in a 20,000-word text, so the search works on containment.  Items are grouped
by size, and each size has its own sketch length: the smallest hashes of an item's
shingles, one more than the number of shingles that a match may lack.  A document that
holds the item therefore always holds at least one sketched shingle, so no match is lost.
Candidates found that way are verified on the exact shingle texts.  Only the texts of documents
with a candidate are cut into shingles for that, once each, however many candidates they have.

Words are runs of letters and digits in lower case, so punctuation and line breaks do not
hide a copy.  Defined results: items under five words identify nothing and never match;
null and empty texts match nothing; items count by their text, so items without an id are found,
too; documents are told apart by id and text, so a row without an id can match, and of rows that
repeat an id only those that hold an item do; equal rows give one match; empty tables give an
empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.text import filled, let, read_table, word_hashes
from feedkeeper.session import materialize

SHINGLE = 5
CONTAINMENT = 0.8
#: Sketches of up to this many rows (16 bytes each) are sent to every executor; longer ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def plain_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(filled(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _hashes(text: Column) -> Column:
    return let(plain_words(text), lambda words: word_hashes(words, SHINGLE))


def _shingles(text: Column) -> Column:
    """The distinct shingles as text."""
    def runs(words: Column) -> Column:
        every = F.transform(words, lambda w, i: F.concat_ws(" ", w, *[F.get(words, i + k) for k in range(1, SHINGLE)]))
        return F.slice(every, F.lit(1), F.greatest(F.size(words) - F.lit(SHINGLE - 1), F.lit(0)))
    return F.array_distinct(let(plain_words(text), runs))


def sketches(items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """``item`` and ``hash``: of each item, as many smallest hashes as its size asks for."""
    hashes = items.select("item", F.sort_array(F.array_distinct(_hashes(F.col("text")))).alias("hashes"))
    length = F.size("hashes") - F.ceil(F.size("hashes") * F.lit(threshold)).cast("int") + 1
    return (hashes.where(F.size("hashes") > 0)
            .select("item", F.explode_outer(F.slice("hashes", F.lit(1), length)).alias("hash")))


def matches(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of the text), ``item`` (a hash of the item) and ``containment`` of every match."""
    items = items.select(F.xxhash64("text").alias("item"), "text").distinct()
    sketch = materialize(sketches(items, threshold).distinct())
    if sketch.count() <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)
    texts = docs.select(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_id"), docs["text"].alias("text"))
    hashed = texts.select("doc_id", "text_id", F.explode_outer(_hashes(F.col("text"))).alias("hash"))
    candidates = materialize(hashed.join(sketch, "hash").select("text_id", "item").distinct())
    found = candidates.select("text_id").distinct()
    shingles = texts.join(found, "text_id", "left_semi").select("doc_id", "text_id", F.explode(_shingles(F.col("text"))).alias("shingle"))
    parts = items.select("item", _shingles(F.col("text")).alias("all")).select("item", F.size("all").alias("size"), F.explode("all").alias("shingle"))
    shared = (shingles.distinct().join(parts.join(candidates.select("item").distinct(), "item", "left_semi"), "shingle")
              .groupBy("doc_id", "text_id", "item").agg((F.count("*") / F.first("size")).alias("containment")))
    return shared.where(F.col("containment") >= threshold)


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item that a document contains."""
    named = items.select(F.xxhash64("text").alias("item"), "item_id").distinct()
    return (matches(docs, items, threshold).join(named, "item").groupBy("doc_id", "item_id")
            .agg(F.max("containment").alias("containment")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains an item."""
    found = matches(docs, items).select(F.col("text_id").alias("found_id")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["found_id"], "left_anti")
