"""Conforming decoded records to a target table.

Records arrive as maps from raw header to value text.  Header resolution is a
per-delivery decision (the first raw key giving a name wins for the whole
delivery), so it is computed once per delivery as a small map from column name
to raw key and joined back to the records; the records themselves are never
pivoted or exploded for typing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions import dates, numbers, text
from feedkeeper.sources.specs import INTEGER_TYPES, TableSpec

FIRST = "first_seen"


def key_appearance(fields: DataFrame) -> DataFrame:
    """Each raw key of each delivery with its first appearance (row_pos, key_pos)."""
    return (fields.groupBy("delivery_id", "source_key")
            .agg(F.min(F.struct("row_pos", "key_pos")).alias(FIRST)))


def normalize_headers(appearance: DataFrame) -> DataFrame:
    """Per (delivery, column_name): the first raw key giving the name and the variant count."""
    return (appearance.withColumn("column_name", text.header_name(F.col("source_key")))
            .groupBy("delivery_id", "column_name")
            .agg(F.min_by("source_key", FIRST).alias("source_key"),
                 F.count(F.lit(1)).alias("variants")))


def rename_columns(appearance: DataFrame, routes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw keys renamed by a configured alias of the delivery's table.

    When several raw keys share a trimmed lower-case form, only the one whose
    first appearance comes last is renamed.
    """
    keyed = (appearance.join(routes.select("delivery_id", "table_name"), "delivery_id")
             .withColumn("alias", text.header_name(F.col("source_key"))))
    matched = keyed.join(F.broadcast(aliases), ["table_name", "alias"])
    return (matched.groupBy("delivery_id", "alias")
            .agg(F.max_by(F.struct("source_key", "target_name"), FIRST).alias("_r"))
            .select("delivery_id", "_r.source_key", "_r.target_name"))


def resolved_names(appearance: DataFrame, renames: DataFrame | None = None) -> DataFrame:
    """Per (delivery, column name): the raw key read for it.

    A raw key's name is its alias target when renamed, else its trimmed
    lower-case form; when several keys give one name the first to appear wins.
    """
    named = appearance.withColumn("column_name", text.header_name(F.col("source_key")))
    if renames is not None:
        named = (named.join(renames.withColumnRenamed("target_name", "_target"),
                            ["delivery_id", "source_key"], "left")
                 .withColumn("column_name", F.coalesce("_target", "column_name")).drop("_target"))
    return (named.groupBy("delivery_id", "column_name")
            .agg(F.min_by("source_key", FIRST).alias("source_key")))


def name_maps(resolved: DataFrame) -> DataFrame:
    """One row per delivery: ``names`` maps each column name to its raw key.

    Its size is bounded by the number of distinct headers in a delivery.
    """
    return (resolved.groupBy("delivery_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "source_key")))
                 .alias("names")))


def upper_key_maps(appearance: DataFrame) -> DataFrame:
    """One row per delivery: ``upper_names`` maps each upper-cased raw key to the first such key.

    Validation finds the flag and key columns this way, without trimming.
    """
    firsts = (appearance.withColumn("_u", F.upper("source_key"))
              .groupBy("delivery_id", "_u").agg(F.min_by("source_key", FIRST).alias("_k")))
    return (firsts.groupBy("delivery_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("_u", "_k"))).alias("upper_names")))


def field_value(name: str | Column, names: str = "names", record: str = "record") -> Column:
    """The record's value for a resolved column name; null when absent."""
    n = F.lit(name) if isinstance(name, str) else name
    raw = F.try_element_at(F.col(names), n)
    return F.when(raw.isNotNull(), F.try_element_at(F.col(record), raw))


def project_to_schema(resolved: DataFrame, routes: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Per delivery: table columns it keeps (table order), unknown names it drops, no_match."""
    cols = F.broadcast(table_columns.select("table_name", "column_name", "position").distinct())
    names = resolved.select("delivery_id", "column_name").join(
        routes.select("delivery_id", "table_name"), "delivery_id")
    marked = names.join(cols, ["table_name", "column_name"], "left")
    out = (marked.groupBy("delivery_id", "table_name")
           .agg(F.sort_array(F.collect_set(F.when(F.col("position").isNotNull(),
                                                  F.struct("position", "column_name"))))
                .alias("_kept"),
                F.sort_array(F.collect_set(F.when(F.col("position").isNull(), F.col("column_name"))))
                .alias("dropped")))
    return out.select("delivery_id", "table_name",
                      F.transform("_kept", lambda s: s["column_name"]).alias("kept"),
                      "dropped", (F.size("_kept") == 0).alias("no_match"))


def typed_value(raw: Column, data_type: str, fraction_as_null: bool = True) -> Column:
    """Convert a conformed value text to the column's type."""
    v = text.blank_to_null(raw)
    if data_type in INTEGER_TYPES:
        return numbers.to_integer(v, data_type)
    if data_type == "double":
        return numbers.to_double(v)
    if data_type.startswith("decimal"):
        return F.when(numbers.is_decimal_text(v), v.try_cast(data_type))
    if data_type == "timestamp":
        return dates.coerce_timestamp(raw)
    return v


def flag_value(has_flag: Column, raw: Column) -> Column:
    """The record flag: ``O`` when the delivery has no flag column, else normalised."""
    return F.when(~has_flag, F.lit("O")).otherwise(text.normalize_flag_value(raw))


def conform_rows(records: DataFrame, maps: DataFrame, spec: TableSpec,
                 integer_type: str | None = None) -> DataFrame:
    """Typed rows of ``spec``'s table, one per record, plus ``delivered`` columns.

    ``records`` holds delivery_id, row_pos and record; ``maps`` the per-delivery
    ``names`` map.  Unknown fields are dropped; a record lacking a field gives
    null.  ``delivered`` lists the table columns the delivery carries in any
    record, in table order.
    """
    joined = records.join(maps, "delivery_id")
    has_flag = F.array_contains(F.map_keys("names"), F.lit("flag"))
    out = [F.col("delivery_id"), F.col("row_pos")]
    for c in spec.columns:
        raw = field_value(c.name)
        if c.name == "flag":
            value = flag_value(has_flag, raw)
        else:
            t = integer_type if (integer_type and c.data_type in INTEGER_TYPES) else c.data_type
            value = typed_value(raw, t)
            value = value.cast(c.spark_type if t == c.data_type else t)
        out.append(value.alias(c.name))
    present = F.map_keys("names")
    delivered = F.filter(F.array(*[F.lit(n) for n in spec.names]),
                         lambda n: F.array_contains(present, n))
    out.append(delivered.alias("delivered"))
    return joined.select(*out)
