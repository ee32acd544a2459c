"""Bodies and values at the edges of what JSON allows, all made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedkeeper.functions import dates, numbers


def test_whole_numbers_are_told_from_fractions_exactly(spark):
    cases = {"12": (12, False, False), "12.0": (12, False, False), "1e3": (1000, False, False), "-1.50e1": (-15, False, False),
             "12.00000000001": (None, True, False), "1e-99999999999": (None, True, False), "1e30": (None, False, True),
             "1e99999999999": (None, False, True), "0.000e5": (0, False, False), "+007": (7, False, False),
             "-2147483648": (-2147483648, False, False), "2147483648": (2147483648, False, True), "0e-5": (0, False, False),
             "9223372036854775808": (None, False, True), "100e-2": (1, False, False), "1e-1": (None, True, False),
             "abc": (None, False, False), " 1": (None, False, False)}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    v = F.col("v")
    got = {r.v: (r.i, r.f, r.o) for r in df.select(v, numbers.to_integer(v).alias("i"), numbers.is_fraction(v).alias("f"),
                                                   numbers.int_out_of_range(v).alias("o")).collect()}
    assert got == cases


def test_epoch_dates_of_any_length(spark):
    cases = {"/Date(0001565827200000)/": dt.datetime(2019, 8, 15), "/Date(1565827200123)/": dt.datetime(2019, 8, 15, 0, 0, 0, 123000),
             "/Date(99999999999999999999)/": None, "/Date(-5)/": None, "/Date(0)/": dt.datetime(1970, 1, 1)}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    assert {r.v: r.d for r in df.select("v", dates.epoch_date_decode(F.col("v")).alias("d")).collect()} == cases
