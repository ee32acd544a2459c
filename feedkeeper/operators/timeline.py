"""What was last known before each entry of a timeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, key: list[str], day: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the latest non-null ``value`` among earlier rows of the same key.

    ``day`` must not fall as ``order`` rises.  A scan per key would put all entries of a busy key
    in one task, so each (key, day) scans its own rows, and one row per key and day tells what
    carries over into later days.
    """
    dated = rows.withColumns({"_day": day, "_value": value})
    earlier = Window.partitionBy(*key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same_day = dated.withColumn("_same_day", F.last("_value", ignorenulls=True).over(earlier))
    place = F.struct(*order)
    last = dated.groupBy(*key, "_day").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), place)).alias("_last"))
    days_before = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*key, "_day", F.last("_last", ignorenulls=True).over(days_before).alias("_carried"))
    return (same_day.join(carried, [*key, "_day"], "left").withColumn(name, F.coalesce("_same_day", "_carried"))
            .drop("_day", "_value", "_same_day", "_carried"))
