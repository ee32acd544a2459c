"""Numeric coercion of delivered text.

Vendor values arrive as JSON numbers or as text.  A value is numeric only when
it reads as a plain decimal number: optional sign, digits, optional fraction,
optional exponent.  Anything else (junk, ``NaN``, ``Infinity``, padded text)
becomes null rather than failing the job, since ANSI casts would raise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``\\z`` is the very end of a text; ``$`` would also match before a final line break.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
PARTS = r"^([+-]?)0*([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
#: An exponent beyond this decides by its sign alone.
FAR = 1_000_000_000
INTEGER_DIGITS = 19


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def _bound(c: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``c``, worked out once.

    Wide tables repeat these expressions for every column; bound like this they add little
    to the code that Spark generates, which has a size limit.
    """
    return F.get(F.transform(F.array(c), body), F.lit(0))


def _part(c: Column, k: int) -> Column:
    return F.regexp_extract(c, PARTS, k)


def _digits(c: Column) -> Column:
    """The digits from the first to the last that is not zero; empty for zero."""
    return F.regexp_replace(F.concat(_part(c, 2), _part(c, 3)), "^0+|0+$", "")


def _zeros_after(c: Column) -> Column:
    """How many zeros follow the digits in full notation; negative when some are a fraction."""
    written = F.concat(_part(c, 2), _part(c, 3))
    trailing = F.length(written) - F.length(F.regexp_replace(written, "0+$", ""))
    power = _part(c, 4)
    exponent = F.when(power == "", F.lit(0).cast("bigint")).otherwise(F.coalesce(
        power.try_cast("int").cast("bigint"), F.when(power.startswith("-"), -FAR).otherwise(FAR).cast("bigint")))
    return exponent - F.length(_part(c, 3)) + trailing


def _is_whole(c: Column) -> Column:
    """Whether decimal text is a whole number, decided on its digits and exponent, however many."""
    return is_decimal_text(c) & ((_digits(c) == "") | (_zeros_after(c) >= 0))


def is_fraction(c: Column) -> Column:
    """True when the text is a number that is not whole (``12.5``); false otherwise."""
    return _bound(c, lambda v: F.coalesce(is_decimal_text(v) & ~_is_whole(v), F.lit(False)))


def to_integer(c: Column, type_name: str = "bigint") -> Column:
    """Whole numbers (``12``, ``12.0``, ``1e3``) as integers; fractions, junk and overflows as null."""
    def whole(v: Column) -> Column:
        zeros = F.least(_zeros_after(v), F.lit(INTEGER_DIGITS + 1)).cast("int")
        text = F.when(_digits(v) == "", F.lit("0")).otherwise(
            F.concat(F.regexp_replace(_part(v, 1), "[+]", ""), _digits(v), F.repeat(F.lit("0"), zeros)))
        return F.when(_is_whole(v), text.try_cast(type_name))
    return _bound(c, whole)


def to_double(c: Column) -> Column:
    """The nearest double of a decimal-number text; null for anything else."""
    return F.when(is_decimal_text(c), c.try_cast("double"))


def int_out_of_range(c: Column) -> Column:
    """True when a whole number lies outside the 32-bit integer range."""
    return _bound(c, lambda v: F.coalesce(_is_whole(v) & to_integer(v, "int").isNull(), F.lit(False)))
