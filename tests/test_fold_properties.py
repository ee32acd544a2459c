"""Properties of the ordered load on small generated batches (all values made up).

The set-based load must equal applying deliveries one by one; applying the
same deliveries twice, or in a different grouping, must change nothing.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from feedkeeper.operators import ordered_load
from feedkeeper.operators.ordered_load import FeedLayout

LAYOUT = FeedLayout(key=["k"], columns=["k", "v", "flag"], fk="k")
T0 = dt.datetime(2026, 1, 1)

row = st.tuples(st.integers(0, 3), st.sampled_from(["A", "O", "D"]), st.integers(0, 9))
delivery = st.lists(row, min_size=1, max_size=6)
history = st.lists(delivery, min_size=1, max_size=5)
stored = st.dictionaries(st.integers(0, 3), st.integers(0, 9), max_size=4)


def model(table: dict, deliveries: list) -> dict:
    t = {k: (v, "O") for k, v in table.items()}
    for rows in deliveries:
        per_key = {}
        for pos, (k, f, v) in enumerate(rows):
            per_key.setdefault(k, []).append((pos, f, v))
        for k, rs in per_key.items():
            if any(f == "D" for _, f, _ in rs):
                t.pop(k, None)
            ups = [(f == "O", pos, v, f) for pos, f, v in rs if f in ("A", "O")]
            if ups:
                _, _, v, f = max(ups)
                t[k] = (v, f)
    return t


def frames(spark, table: dict, deliveries: list):
    target = spark.createDataFrame([(k, v, "O") for k, v in table.items()], "k int, v int, flag string")
    rows = [(i, pos, T0 + dt.timedelta(minutes=i), k, v, f)
            for i, rs in enumerate(deliveries) for pos, (k, f, v) in enumerate(rs)]
    changes = spark.createDataFrame(
        rows, "delivery_id bigint, row_pos int, received_at timestamp_ntz, k int, v int, flag string")
    return target, changes


def load(spark, target, changes, parents=None):
    parents = parents if parents is not None else changes.select("k").distinct()
    verdicts = ordered_load.delivery_verdicts(changes, LAYOUT, parents, size=10 ** 6)
    admitted = ordered_load.admitted_rows(changes, verdicts, parents, LAYOUT)
    return ordered_load.delivery_key_events(admitted, LAYOUT)


def as_dict(df) -> dict:
    return {r["k"]: (r["v"], r["flag"]) for r in df.collect()}


@settings(max_examples=12, deadline=None)
@given(stored, history)
def test_fold_equals_step_by_step(spark, table, deliveries):
    target, changes = frames(spark, table, deliveries)
    events = load(spark, target, changes)
    got = as_dict(ordered_load.final_table(target, events, LAYOUT))
    assert got == model(table, deliveries)


@settings(max_examples=8, deadline=None)
@given(stored, history)
def test_fold_twice_and_split_change_nothing(spark, table, deliveries):
    target, changes = frames(spark, table, deliveries)
    events = ordered_load.event_state(load(spark, target, changes), LAYOUT)
    once = ordered_load.fold(ordered_load.key_state(target, LAYOUT), events, LAYOUT)
    twice = ordered_load.fold(once, events, LAYOUT)
    late_first = ordered_load.fold(
        ordered_load.fold(ordered_load.key_state(target, LAYOUT),
                          events.where("_order.delivery >= 1"), LAYOUT),
        events.where("_order.delivery < 1"), LAYOUT)
    want = as_dict(ordered_load.state_rows(once, LAYOUT))
    assert as_dict(ordered_load.state_rows(twice, LAYOUT)) == want
    assert as_dict(ordered_load.state_rows(late_first, LAYOUT)) == want


def st_all():
    from pyspark.sql import functions as F
    return F.array(F.lit("k"), F.lit("v"), F.lit("flag"))


def partial_model(table: dict, deliveries: list, carries_v: list) -> dict:
    t = {k: (v, "O") for k, v in table.items()}
    for rows, has_v in zip(deliveries, carries_v):
        per_key = {}
        for pos, (k, f, v) in enumerate(rows):
            per_key.setdefault(k, []).append((pos, f, v))
        for k, rs in per_key.items():
            if any(f == "D" for _, f, _ in rs):
                t.pop(k, None)
            ups = [(f == "O", pos, v, f) for pos, f, v in rs if f in ("A", "O")]
            if ups:
                _, _, v, f = max(ups)
                old = t.get(k, (None, None))[0]
                t[k] = (v if has_v else old, f)
    return t
