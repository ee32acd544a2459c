"""Merging a change batch into a keyed table.

A change batch holds records flagged ``A`` or ``O`` (upsert) and ``D``
(delete).  Within a batch the flag decides, not the order: deletes run before
upserts, and per key the winning upsert is the latest ``O`` row, else the latest
``A`` row.  Only the columns a batch delivers are set; a delivered null
overwrites the stored value.

Parquet has no row-level writes, so a merge computes the whole new table: one
aggregation of the batch by key (with map-side partial aggregation, so a hot key
is combined before the shuffle) and one full outer join against the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions.rows import (UPSERT_FLAGS, VALID_FLAGS, flag_is, keys_present,
                                       rows_differ)

ACTIONS_CHANGED = ["inserted", "reinserted", "updated"]


def mark_parent(batch: DataFrame, parent_keys: DataFrame, fk: str = "fincode",
                parent_key: str | None = None) -> DataFrame:
    """Add ``has_parent``: the row's foreign key exists among the parent keys.

    A null key never has a parent.  The parent side is reduced to its distinct
    keys; adaptive execution broadcasts it when its measured size is small and
    falls back to a shuffled join otherwise.
    """
    parent_key = parent_key or fk
    parents = (parent_keys.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
               .distinct().withColumn("_has_parent", F.lit(True)))
    return (batch.join(parents, batch[fk] == parents["_pk"], "left")
            .withColumn("has_parent", F.coalesce(F.col("_has_parent"), F.lit(False)))
            .drop("_pk", "_has_parent"))


def winner_order(order: list[str], flag: str = "flag"):
    """Ordering of upsert rows: any ``O`` beats any ``A``, then the latest position."""
    return F.struct((F.col(flag) == "O").alias("_is_o"), *[F.col(c) for c in order])


def per_key_changes(batch: DataFrame, key: list[str], columns: list[str], order: list[str],
                    group_extra: list[str] | None = None, flag: str = "flag") -> DataFrame:
    """Collapse a batch to one row per key: ``_has_delete`` and the winning upsert ``_w``.

    Rows with a flag other than exactly A, O or D take no part.  ``max_by`` with
    a null ordering for non-upserts ignores them, so the winner is null when
    the key has deletes only.
    """
    group = (group_extra or []) + key
    upsert = flag_is(flag, UPSERT_FLAGS)
    return (batch.where(flag_is(flag, VALID_FLAGS))
            .groupBy(*group)
            .agg(F.max(F.col(flag) == "D").alias("_has_delete"),
                 F.max_by(F.when(upsert, F.struct(*[F.col(c) for c in columns])),
                          F.when(upsert, winner_order(order, flag))).alias("_w")))


def _resolve(joined: DataFrame, key: list[str], columns: list[str],
             delivered: list[str]) -> DataFrame:
    """Label each key's action and pick its values after a per-key outer join."""
    non_key = [c for c in columns if c not in key]
    compared = [c for c in non_key if c in delivered]
    stored, w = F.col("_s"), F.col("_w")
    action = (F.when(F.col("_has_delete").isNull(), F.lit("untouched"))
              .when(F.col("_has_delete") & w.isNull(), F.lit("deleted"))
              .when(F.col("_has_delete"),
                    F.when(F.col("_t").isNotNull(), F.lit("reinserted")).otherwise(F.lit("inserted")))
              .when(F.col("_t").isNull(), F.lit("inserted"))
              .when(rows_differ(w, stored, compared), F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    out = joined.withColumn("action", action).where(F.col("action") != "deleted")
    takes_winner = F.col("action").isin("inserted", "reinserted", "updated")
    fresh = F.col("action").isin("inserted", "reinserted")
    cols = []
    for c in columns:
        if c in key:
            cols.append(F.col(c))
        elif c in delivered:
            cols.append(F.when(takes_winner, w[c]).otherwise(stored[c]).alias(c))
        else:
            cols.append(F.when(fresh, F.lit(None)).otherwise(stored[c]).cast(
                joined.schema["_s"].dataType[c].dataType).alias(c))
    return out.select(*cols, "action")


def merge_per_key(target: DataFrame, per_key: DataFrame, key: list[str], columns: list[str],
                  delivered: list[str] | None = None) -> DataFrame:
    """Join per-key changes to the target and resolve every key's final row and action."""
    delivered = columns if delivered is None else delivered
    t = target.select(*key, F.struct(*[F.col(c) for c in columns]).alias("_s"),
                      F.lit(True).alias("_t"))
    joined = t.join(per_key.select(*key, "_has_delete", "_w"), on=key, how="full_outer")
    return _resolve(joined, key, columns, delivered)


def cdc_merge(target: DataFrame, batch: DataFrame, key: list[str], columns: list[str],
              order: list[str], parent_keys: DataFrame | None = None, fk: str = "fincode",
              delivered: list[str] | None = None, flag: str = "flag") -> DataFrame:
    """Merge one change batch into ``target``; returns every surviving key with ``action``.

    Actions: ``untouched`` (batch lacks the key), ``inserted``, ``reinserted``
    (deleted then upserted), ``updated``, ``unchanged``.  Deleted keys give no
    row.  Orphans (no parent) and rows with a null key part or an invalid flag
    change nothing.
    """
    b = batch
    if parent_keys is not None:
        b = mark_parent(b, parent_keys, fk).where(F.col("has_parent"))
    b = b.where(keys_present(key))
    changes = per_key_changes(b, key, columns, order, flag=flag)
    return merge_per_key(target, changes, key, columns, delivered)


def upsert_changed(target: DataFrame, batch: DataFrame, key: list[str], columns: list[str],
                   order: list[str], flag: str = "flag") -> DataFrame:
    """Insert new keys, update stored keys only where a column really differs."""
    upserts = batch.where(flag_is(flag, UPSERT_FLAGS))
    return cdc_merge(target, upserts, key, columns, order, flag=flag)


def apply_deletes(target: DataFrame, batch: DataFrame, key: list[str],
                  flag: str = "flag") -> DataFrame:
    """Remove target rows whose whole, non-null key matches a ``D`` row."""
    deletes = batch.where(flag_is(flag, ["D"]) & keys_present(key)).select(*key).distinct()
    return target.join(deletes, on=key, how="left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, key: list[str],
                     flag: str = "flag") -> DataFrame:
    """For a key-only batch: add missing keys with every other column null."""
    keys = (batch.where(flag_is(flag, UPSERT_FLAGS) & keys_present(key))
            .select(*key).distinct())
    new = keys.join(target.select(*key), on=key, how="left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def dedupe_changes(batch: DataFrame, key: list[str], group: list[str],
                   order: list[str], flag: str = "flag") -> DataFrame:
    """One upsert row per (group, key): the latest ``O`` row, else the latest ``A`` row."""
    upsert = flag_is(flag, UPSERT_FLAGS)
    return (batch.where(upsert)
            .groupBy(*group, *key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in order], F.col(flag).alias("_flag")),
                          winner_order(order, flag)).alias("_w"))
            .select(*group, *key, *[F.col("_w")[c].alias(c) for c in order],
                    F.col("_w._flag").alias(flag)))


def merge_counts(merged: DataFrame, batch: DataFrame, key: list[str],
                 parent_keys: DataFrame, fk: str = "fincode", flag: str = "flag") -> DataFrame:
    """One row: keys upserted, delete rows admitted and orphan rows rejected.

    Both inputs become indicator rows of one union, so a single aggregation
    gives the three counts without joining one-row results.
    """
    marked = mark_parent(batch, parent_keys, fk)
    from_merge = merged.select(F.col("action").isin(*ACTIONS_CHANGED).cast("long").alias("u"),
                               F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("r"))
    from_batch = marked.select(
        F.lit(0).cast("long").alias("u"),
        (F.col("has_parent") & keys_present(key) & flag_is(flag, ["D"])).cast("long").alias("d"),
        (~F.col("has_parent")).cast("long").alias("r"))
    return (from_merge.unionByName(from_batch)
            .agg(F.coalesce(F.sum("u"), F.lit(0)).alias("upserted"),
                 F.coalesce(F.sum("d"), F.lit(0)).alias("deleted"),
                 F.coalesce(F.sum("r"), F.lit(0)).alias("rejected")))
