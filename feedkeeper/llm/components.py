"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``.

    ``links`` has two columns of comparable ids.  Alternates two steps until nothing changes:
    each node hands its larger neighbours to the smallest one it knows, then its smaller
    neighbours and itself.  Links never grow in number, and the steps needed grow with the
    logarithm of a component's size.  Each round is checkpointed to shared storage.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where("high != low").distinct())
    state = _state(edges)
    while True:
        edges = materialize(_hand_down(_hand_up(edges)))
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))\
                .union(edges.select("low", "low")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _hand_up(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _hand_down(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    smaller = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.union(least).where("high != low").distinct()
