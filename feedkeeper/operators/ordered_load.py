"""Applying many deliveries of one feed, in arrival order, as one set-based job.

Applying deliveries one after another would be a driver loop with one merge per
delivery.  For a feed whose deliveries carry whole rows the sequential result
has a closed form: per key, the last delivery that touches it decides.  If
that delivery has a winning upsert, the key's row is that winner; if it only
deletes, the key is gone; untouched keys keep their stored row.  So the whole
history is one aggregation by (delivery, key), one by key (both partially
aggregated before the shuffle) and one outer join with the stored table.

Per-delivery counts need the state just before each delivery, which is a
``lag`` over each key's deliveries in arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.functions.rows import VALID_FLAGS, flag_is, keys_present, rows_differ
from feedkeeper.operators.merge import mark_parent, per_key_changes
from feedkeeper.operators.validate import MASS_DELETE_MIN_ROWS, MASS_DELETE_SHARE, mass_delete_verdict



@dataclass(frozen=True)
class FeedLayout:
    """Key, record columns and ordering of a typed change feed."""

    key: list[str]
    columns: list[str]
    delivery: str = "delivery_id"
    position: str = "row_pos"
    arrival: str = "received_at"
    flag: str = "flag"
    fk: str = "fincode"

    @property
    def delivery_order(self) -> list[str]:
        return [self.arrival, self.delivery]


def row_marks(rows: DataFrame, layout: FeedLayout, parent_keys: DataFrame | None = None) -> DataFrame:
    """One thin row per distinct (delivery, position) with validity marks and ``has_parent``.

    Copies of a row (a delivery landed twice) collapse here.  Only fixed-width
    marks are aggregated, so this is a hash aggregation combined map-side,
    never a sort of whole rows.
    """
    marks = rows.select(
        layout.delivery, layout.position,
        (~flag_is(layout.flag, VALID_FLAGS)).cast("int").alias("_bad"),
        (~keys_present(layout.key)).cast("int").alias("_null_key"),
        flag_is(layout.flag, ["D"]).cast("int").alias("_d"),
        F.col(layout.fk).alias("_fk"))
    thin = (marks.groupBy(layout.delivery, layout.position)
            .agg(F.max("_bad").alias("_bad"), F.max("_null_key").alias("_null_key"),
                 F.max("_d").alias("_d"), F.max("_fk").alias(layout.fk)))
    if parent_keys is None:
        return thin.withColumn("has_parent", F.lit(True))
    return mark_parent(thin, parent_keys, layout.fk)


def check_mass_delete(rows: DataFrame, layout: FeedLayout, share: float = MASS_DELETE_SHARE,
                      size: int = MASS_DELETE_MIN_ROWS, allow_mass_delete: bool = False) -> DataFrame:
    """Per delivery: distinct rows, exact-``D`` rows and the mass-delete verdict."""
    return (row_marks(rows, layout).groupBy(layout.delivery)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("_d").cast("long").alias("deletes"))
            .withColumn("verdict", mass_delete_verdict(F.col("rows"), F.col("deletes"),
                                                       share, size, allow_mass_delete)))


def delivery_verdicts(rows: DataFrame, layout: FeedLayout, parent_keys: DataFrame | None = None,
                      share: float = MASS_DELETE_SHARE, size: int = MASS_DELETE_MIN_ROWS) -> DataFrame:
    """Whole-batch validation of typed deliveries: one row per delivery.

    A delivery is skipped when any flag is not exactly A, O or D (null
    included), any key part is null, or it is a large batch of mostly deletes.
    Besides ``applied`` it carries the distinct rows received and, for
    applied deliveries, the delete rows admitted and the orphan rows
    rejected (zero otherwise).
    """
    zero = F.lit(0).cast("long")
    v = (row_marks(rows, layout, parent_keys).groupBy(layout.delivery)
         .agg(F.count(F.lit(1)).alias("rows_received"),
              F.sum("_bad").alias("_bad_flags"), F.sum("_null_key").alias("_null_keys"),
              F.sum("_d").alias("_deletes"),
              F.count_if(F.col("has_parent") & (F.col("_d") == 1)).alias("_deleted"),
              F.count_if(~F.col("has_parent")).alias("_rejected"))
         .withColumn("applied",
                     (F.col("_bad_flags") == 0) & (F.col("_null_keys") == 0)
                     & (mass_delete_verdict(F.col("rows_received"), F.col("_deletes"),
                                            share, size) != "error")))
    return v.select(layout.delivery, "rows_received", "applied",
                    F.when(F.col("applied"), F.col("_deleted")).otherwise(zero).alias("rows_deleted"),
                    F.when(F.col("applied"), F.col("_rejected")).otherwise(zero).alias("rows_rejected"))


def admitted_rows(rows: DataFrame, verdicts: DataFrame, parent_keys: DataFrame,
                  layout: FeedLayout) -> DataFrame:
    """Rows of applied deliveries, marked with ``has_parent`` (copies not yet collapsed)."""
    applied = verdicts.where("applied").select(layout.delivery)
    kept = rows.join(applied, on=layout.delivery, how="left_semi")
    return mark_parent(kept, parent_keys, layout.fk)


def delivery_key_events(admitted: DataFrame, layout: FeedLayout) -> DataFrame:
    """One row per (delivery, key) touched by rows with a parent: delete marker and winner."""
    with_parent = admitted.where(F.col("has_parent"))
    return per_key_changes(with_parent, layout.key, layout.columns, [layout.position],
                           group_extra=[layout.arrival, layout.delivery], flag=layout.flag)


def key_state(target: DataFrame, layout: FeedLayout) -> DataFrame:
    """A table as fold state: per key, an order that loses to every event, and the row."""
    order = F.struct(F.lit(0).alias("rank"), F.lit(None).cast("timestamp_ntz").alias("at"),
                     F.lit(None).cast("bigint").alias("delivery"))
    return target.select(*layout.key, order.alias("_order"),
                         F.struct(*[F.col(c) for c in layout.columns]).alias("_row"))


def event_state(events: DataFrame, layout: FeedLayout) -> DataFrame:
    """Per (delivery, key) events as fold state: the delivery's order and its outcome row.

    The row is the winning upsert, or null when the delivery only deletes the
    key (a tombstone, so a late, older delivery cannot bring the key back).
    """
    order = F.struct(F.lit(1).alias("rank"), F.col(layout.arrival).cast("timestamp_ntz").alias("at"),
                     F.col(layout.delivery).cast("bigint").alias("delivery"))
    return events.select(*layout.key, order.alias("_order"), F.col("_w").alias("_row"))


def fold(state: DataFrame, events: DataFrame, layout: FeedLayout) -> DataFrame:
    """Combine fold states: per key, the entry with the greatest order wins.

    Applying deliveries one after another leaves each key as the last
    delivery touching it made it, so the fold is associative and idempotent:
    folding the same delivery twice, or deliveries in any grouping, gives the
    same state.  One aggregation by key, partially aggregated before the
    shuffle.
    """
    both = state.unionByName(events)
    return (both.groupBy(*layout.key)
            .agg(F.max_by(F.struct("_order", "_row"), "_order").alias("_s"))
            .select(*layout.key, F.col("_s._order").alias("_order"), F.col("_s._row").alias("_row")))


def state_rows(state: DataFrame, layout: FeedLayout) -> DataFrame:
    """The table a fold state describes: live rows only, in column order."""
    return (state.where(F.col("_row").isNotNull())
            .select(*[F.col("_row")[c].alias(c) for c in layout.columns]))


def final_table(target: DataFrame, events: DataFrame, layout: FeedLayout) -> DataFrame:
    """The table after every event: per key, the last touching delivery decides."""
    return state_rows(fold(key_state(target, layout), event_state(events, layout), layout), layout)


def delivery_counts(target: DataFrame, verdicts: DataFrame, events: DataFrame,
                    layout: FeedLayout) -> DataFrame:
    """Per delivery: received, applied, upserted, deleted and rejected rows.

    A key counts as upserted when its winner finds the key absent after the
    delivery's own deletes, or stored with different values (nulls equal).
    The state before each delivery is the previous event of the key in
    delivery order (a ``lag``), or the stored row for its first event.
    """
    key, cols = layout.key, layout.columns
    non_key = [c for c in cols if c not in key]
    t = target.select(*key, F.struct(*[F.col(c) for c in cols]).alias("_s"))
    w = Window.partitionBy(*key).orderBy(*layout.delivery_order)
    after = F.struct(F.col("_w").isNotNull().alias("present"), F.col("_w").alias("row"))
    initial = F.struct(F.col("_s").isNotNull().alias("present"), F.col("_s").alias("row"))
    with_state = (events.join(t, on=key, how="left")
                  .withColumn("_before", F.coalesce(F.lag(after).over(w), initial)))
    upserted = (F.col("_w").isNotNull()
                & (F.col("_has_delete") | ~F.col("_before.present")
                   | rows_differ(F.col("_w"), F.col("_before.row"), non_key)))
    ups = (with_state.groupBy(layout.delivery)
           .agg(F.count_if(upserted).alias("rows_upserted")))
    zero = F.lit(0).cast("long")
    return (verdicts.join(ups, on=layout.delivery, how="left")
            .select(layout.delivery, "rows_received", "applied",
                    F.when(F.col("applied"), F.coalesce("rows_upserted", zero)).otherwise(zero)
                    .alias("rows_upserted"), "rows_deleted", "rows_rejected"))


def orphan_groups(admitted: DataFrame, layout: FeedLayout, feed_col: str = "feed_name",
                  date_col: str = "requested_date",
                  reason: str = "Missing fincode in company_master") -> DataFrame:
    """Orphans of applied deliveries, once per (feed, date, row content), with their count."""
    group = [feed_col, date_col] + layout.columns
    return (admitted.where(~F.col("has_parent"))
            .select(layout.delivery, layout.position, *group).distinct()
            .groupBy(*group)
            .agg(F.count(F.lit(1)).alias("rows_rejected"))
            .select(*group, F.lit(reason).alias("reason"), "rows_rejected"))



def key_versions(target: DataFrame, events: DataFrame, layout: FeedLayout) -> DataFrame:
    """Every row that each key has had: the stored one, then each that a delivery left different.

    ``version`` counts a key's rows from 1 and goes on after a removal.  ``valid_from`` and the
    delivery tell what wrote the row (null for stored rows), ``valid_to`` when it was replaced or
    removed (null while it stands).
    """
    key, columns = layout.key, layout.columns
    row = F.struct(*[F.col(c) for c in columns])
    stored = target.select(*key, row.alias("_row")).distinct().select(
        *key, F.lit(0).alias("_place"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("bigint").alias(layout.delivery), "_row")
    left = events.select(*key, F.lit(1).alias("_place"), F.col(layout.arrival).cast("timestamp_ntz").alias("valid_from"),
                         layout.delivery, F.col("_w").alias("_row"))
    in_order = Window.partitionBy(*key).orderBy("_place", "valid_from", layout.delivery)
    changes = (stored.unionByName(left).withColumn("_before", F.lag("_row").over(in_order))
               .where(~F.col("_row").eqNullSafe(F.col("_before"))))
    present = F.col("_row").isNotNull()
    numbered = changes.withColumns({"valid_to": F.lead("valid_from").over(in_order),
                                    "version": F.sum(present.cast("int")).over(in_order).cast("int")}).where(present)
    return numbered.select(*key, "version", *[F.col("_row")[c].alias(c) for c in columns if c not in key],
                           layout.delivery, "valid_from", "valid_to")
