"""Column expressions over texts that several operators share; all run on the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that separate words: space and the ASCII controls tab to carriage return.
WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def filled(text: Column) -> Column:
    """``text``, or an empty text for null."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE))


def split_words(text: Column) -> Column:
    """The words of a text in order; none for null or blank texts."""
    inner = strip(filled(text))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WHITE_RUN))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; every other letter keeps its case."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once per row however often ``body`` uses it.

    The optimizer may copy a column's definition to each place that names the column, also
    into loops over words.  A value bound here is safe from that.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_hashes(words: Column, length: int) -> Column:
    """One 64-bit hash per run of ``length`` neighbouring words; none for shorter texts.

    ``words`` is read once per word, so bind it with ``let``.
    """
    hashes = F.transform(words, lambda x, i: F.xxhash64(x, *[F.get(words, i + k) for k in range(1, length)]))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - F.lit(length - 1), F.lit(0)))
