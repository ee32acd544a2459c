"""Whole-delivery validation.

Batch checks look at raw values before conforming; one error rejects the whole
delivery.  Each check is one aggregation grouped by delivery (partially
aggregated before the shuffle, so a large delivery is combined map-side).
Constraint checks run on conformed values and list one row per violation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions import numbers, text
from feedkeeper.functions.rows import VALID_FLAGS
from feedkeeper.operators.conform import field_value
from feedkeeper.sources.specs import INTEGER_TYPES

MASS_DELETE_SHARE = 0.4
MASS_DELETE_MIN_ROWS = 50

# Error and warning texts of the batch verdict.
MSG_MISSING_FLAG = "Missing FLAG column"
MSG_INVALID_FLAG = "Invalid FLAG values found. Only A/O/D allowed."
MSG_MISSING_KEY = "Missing primary key column: "
MSG_NULL_KEY = "Null values found in primary key column: "
FLAG_HEADER = "FLAG"


def _upper_field(name: Column | str) -> Column:
    return field_value(F.upper(F.lit(name) if isinstance(name, str) else name),
                       names="upper_names")


def flag_stats(records: DataFrame, upper_maps: DataFrame) -> DataFrame:
    """Per delivery: has_flag, bad_flags (null without a flag column), rows and deletes."""
    j = records.join(upper_maps, "delivery_id")
    has_flag = F.array_contains(F.map_keys("upper_names"), F.lit(FLAG_HEADER))
    flag = _upper_field(FLAG_HEADER)
    good = flag.isNotNull() & flag.isin(*VALID_FLAGS)
    return (j.groupBy("delivery_id")
            .agg(F.bool_or(has_flag).alias("has_flag"),
                 F.count_if(~good).alias("_bad"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(flag.isNotNull() & (flag == "D")).alias("deletes"))
            .withColumn("bad_flags", F.when(F.col("has_flag"), F.col("_bad")))
            .drop("_bad"))


def key_stats(records: DataFrame, upper_maps: DataFrame, routes: DataFrame) -> DataFrame:
    """Per (delivery, key column): present and null_rows (null when absent)."""
    keyed = (records.join(upper_maps, "delivery_id")
             .join(routes.select("delivery_id", "key_columns"), "delivery_id")
             .select("delivery_id", "record", "upper_names",
                     F.posexplode("key_columns").alias("key_index", "key_column")))
    present = F.array_contains(F.map_keys("upper_names"), F.upper("key_column"))
    value = _upper_field(F.col("key_column"))
    return (keyed.groupBy("delivery_id", "key_index", "key_column")
            .agg(F.bool_or(present).alias("present"), F.count_if(value.isNull()).alias("_nulls"))
            .withColumn("null_rows", F.when(F.col("present"), F.col("_nulls")))
            .drop("_nulls"))


def _percent(d: Column, n: Column) -> Column:
    return F.bround(F.lit(100.0) * d / n, 0).cast("int")


def mass_delete_verdict(rows: Column, deletes: Column, share: float = MASS_DELETE_SHARE,
                        size: int = MASS_DELETE_MIN_ROWS, allow_mass_delete: bool = False) -> Column:
    """``error``, ``warning`` or ``ok`` for a batch's delete share (of the batch, not the table)."""
    high = deletes > F.lit(share) * rows
    big = F.lit("warning") if allow_mass_delete else F.lit("error")
    return F.when(high & (rows > size), big).when(high, F.lit("warning")).otherwise(F.lit("ok"))


def validate_batch(flags: DataFrame, keys: DataFrame, share: float = MASS_DELETE_SHARE,
                   size: int = MASS_DELETE_MIN_ROWS, allow_mass_delete: bool = False) -> DataFrame:
    """Per delivery: valid, errors and warnings in the fixed order, joined with ``"; "``."""
    key_errors = (keys.groupBy("delivery_id")
                  .agg(F.sort_array(F.collect_list(F.struct(
                      "key_index",
                      F.when(~F.col("present"), F.concat(F.lit(MSG_MISSING_KEY), "key_column"))
                      .when(F.col("null_rows") > 0, F.concat(F.lit(MSG_NULL_KEY), "key_column"))
                      .alias("msg")))).alias("_k")))
    j = flags.join(key_errors, "delivery_id", "left")
    d, n = F.col("deletes"), F.col("rows")
    verdict = mass_delete_verdict(n, d, share, size, allow_mass_delete)
    ratio = F.format_string("%d/%d rows (%d%%)", d, n, _percent(d, n))
    flag_error = (F.when(~F.col("has_flag"), F.lit(MSG_MISSING_FLAG))
                  .when(F.col("bad_flags") > 0, F.lit(MSG_INVALID_FLAG)))
    mass_error = F.when(F.col("has_flag") & (verdict == "error"),
                        F.concat(F.lit("Mass delete blocked: "), ratio))
    warning = F.when(F.col("has_flag") & (d > F.lit(share) * n),
                     F.when(n <= size, F.concat(F.lit("High delete ratio in small batch: "), ratio))
                     .when(F.lit(allow_mass_delete), F.concat(F.lit("Mass delete allowed: "), ratio)))
    errors = F.concat(F.array_compact(F.array(flag_error, mass_error)),
                      F.coalesce(F.array_compact(F.transform("_k", lambda s: s["msg"])),
                                 F.array().cast("array<string>")))
    return j.select("delivery_id", (F.size(errors) == 0).alias("valid"),
                    F.when(F.size(errors) > 0, F.array_join(errors, "; ")).alias("errors"),
                    warning.alias("warnings"))


def column_violations(records: DataFrame, maps: DataFrame, kept: DataFrame,
                      table_columns: DataFrame) -> DataFrame:
    """One row per (record, column, rule) breaking a column constraint.

    Rules: null_key (key column converted to null), too_long (varchar over its
    length, trailing spaces excepted), out_of_range (int outside 32 bits) and
    fraction (a non-whole number in an integer column).
    """
    cols = F.broadcast(table_columns.select("table_name", "column_name", "data_type",
                                            "max_length", "is_key").distinct())
    kept_cols = (kept.select("delivery_id", "table_name", F.explode("kept").alias("column_name"))
                 .join(cols, ["table_name", "column_name"]))
    j = records.join(maps, "delivery_id").join(kept_cols, "delivery_id")
    v = text.blank_to_null(field_value(F.col("column_name")))
    is_int = F.col("data_type").isin(*INTEGER_TYPES)
    converted_null = (F.when(is_int, numbers.to_integer(v).isNull())
                      .when(F.col("data_type") == "double", numbers.to_double(v).isNull())
                      .otherwise(v.isNull()))
    too_long = ((F.col("data_type") == "varchar") & v.isNotNull()
                & ~text.within_length_col(v, F.col("max_length")))
    rules = F.array_compact(F.array(
        F.when(F.col("is_key") & converted_null, F.lit("null_key")),
        F.when(too_long, F.lit("too_long")),
        F.when((F.col("data_type") == "int") & numbers.int_out_of_range(v), F.lit("out_of_range")),
        F.when(is_int & numbers.is_fraction(v), F.lit("fraction"))))
    return (j.select("delivery_id", "row_pos", "column_name", F.explode(rules).alias("rule")))
