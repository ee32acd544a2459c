"""The corpus pipeline: from landed documents to packed token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  Every stage works on all that its
predecessor kept and keeps the columns of the documents; the last returns the packed
documents' places and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.llm import decontaminate, mixing, near_copies, quality, token_files
from feedkeeper.llm.text import read_table
from feedkeeper.session import fresh_location


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the standard policy keeps."""
    return quality.passing(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return near_copies.one_of_each(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents by the token budgets of their sources; a row per epoch that takes one."""
    return mixing.mix(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each row's place, number of ids and checksum in the written token files."""
    return token_files.encoded(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near copies", keep_one_near_copy),
    ("benchmark items", remove_benchmark_items),
    ("source mix", mix_sources),
    ("token files", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = fresh_location(spark, "corpus-pipeline")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
