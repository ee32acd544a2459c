"""Text column expressions: header names, blanks and null-like tokens.

All of them are native Spark expressions.  ``(?U)`` makes ``\\s`` match
Unicode white space (the no-break space included), which ``trim`` alone does
not remove.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value" once trimmed, compared without regard to case.
NULL_TOKENS = ["<na>", "nan", "none"]

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ONLY_SPACE = r"(?U)^\s*$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def header_name(c: Column) -> Column:
    """A raw header as a column name: white space stripped at both ends, lower case."""
    return F.lower(strip_space(c))


def blank_to_null(c: Column) -> Column:
    """Null for empty or white-space-only text; any other text unchanged."""
    return F.when(~c.rlike(_ONLY_SPACE), c)


def null_token_clean(c: Column) -> Column:
    """Trimmed text, with null and the null-like tokens mapped to ``""``."""
    s = strip_space(c)
    return F.when(c.isNull() | F.lower(s).isin(*NULL_TOKENS), F.lit("")).otherwise(s)


def normalize_flag_value(c: Column) -> Column:
    """Upper-case trimmed flag; a null or blank value becomes the text ``NONE``."""
    return F.when(blank_to_null(c).isNull(), F.lit("NONE")).otherwise(F.upper(strip_space(c)))


def within_length(c: Column, max_length: int) -> Column:
    """True when ``c`` fits ``max_length`` characters, trailing spaces beyond it allowed."""
    return (F.length(c) <= max_length) | (F.substring(c, max_length + 1, 1 << 30).rlike("^ *$"))


def within_length_col(c: Column, max_length: Column) -> Column:
    """Like :func:`within_length` with the limit taken from a column."""
    return (F.length(c) <= max_length) | F.substring(c, max_length + 1, 1 << 30).rlike("^ *$")
