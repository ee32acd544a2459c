"""Row-level column helpers: null-safe comparison and flag tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UPSERT_FLAGS = ["A", "O"]
VALID_FLAGS = ["A", "O", "D"]


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def all_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def rows_differ(left: Column, right: Column, fields: list[str]) -> Column:
    """True when two struct columns differ in any field; null equals null."""
    return any_of([~left[f].eqNullSafe(right[f]) for f in fields])


def keys_present(key: list[str]) -> Column:
    return all_of([F.col(k).isNotNull() for k in key])


def flag_is(flag_col: str, values: list[str]) -> Column:
    """Exact, case-sensitive flag test that is false (not null) for null flags."""
    c = F.col(flag_col)
    return c.isNotNull() & c.isin(*values)
