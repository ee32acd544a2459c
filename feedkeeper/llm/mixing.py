"""Mixing sources to target weights by hierarchical token budgets.

Sources form a tree, by default domain, language, source.  A token budget flows from the
root to the leaves by the weights of siblings.  A node cannot take more than its capacity,
its tokens times the allowed epochs; what it cannot take goes to its siblings by their
weights, and leaves the parent only when all of them are full.  Each leaf then takes whole
epochs of its documents and, from a last epoch in seeded order, the prefix that fits.

The prefix is found without sorting a source in one task: token sums over hash ranges
locate the range in which the budget ends, and only that range is put in order.

Defined results: null and empty labels are one leaf; a null or empty text has no tokens
and is taken whenever its place in the order is inside the prefix; rows that repeat an id
are taken together; weights of zero or less take nothing; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.llm.text import filled, read_table, split_words
from feedkeeper.session import fresh_location, materialize

#: Weights of siblings; labels that are not listed count 1.
WEIGHTS: dict[str, dict[str, float]] = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
EPOCHS = 4
SEED = 20
#: The ranges of the seeded order in which tokens are summed, as bits of the hash.
RANGE_BITS = 10


def source_tree(docs: DataFrame) -> dict[str, Column]:
    """Domain (the source's name without its number), language and source of a document."""
    source = filled(docs["source"])
    return {"domain": F.regexp_replace(source, r"[0-9]+$", ""), "lang": filled(docs["lang"]), "source": source}


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    chosen = F.lit(1.0)
    for label, weight in weights.get(level, {}).items():
        chosen = F.when(F.col(level) == label, F.lit(float(weight))).otherwise(chosen)
    return chosen


def share_out(nodes: DataFrame, parent: list[str], level: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above ``capacity``.

    Children are ordered by how soon they fill up; those that fill before the common level
    is reached take their capacity, and the rest share what is left by weight.
    """
    family = Window.partitionBy(*parent)
    before = family.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    lifted = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    nodes = nodes.withColumn("full", F.col("capacity") * lifted <= F.col("weight") * (F.col("budget") - taken))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity"))
                            .otherwise(rest * F.col("weight") / open_weight)).drop("full")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
                 budget: float | None = None, epochs: int = EPOCHS) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with ``budget``; the total defaults to all tokens."""
    allowed = F.lit(1).cast("boolean")
    for level in levels:
        allowed = allowed & (_weight(level, weights) > 0)
    leaves = leaves.withColumn("capacity", F.when(allowed, F.col("tokens") * F.lit(float(epochs))).otherwise(0.0))
    total = F.sum("tokens").cast("double") if budget is None else F.lit(float(budget))
    parents = leaves.groupBy().agg(total.alias("budget")).withColumn("root", F.lit(0))
    leaves = leaves.withColumn("root", F.lit(0))
    path = ["root"]
    for level in levels:
        nodes = leaves.groupBy(*path, level).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", F.greatest(_weight(level, weights), F.lit(1e-9))).join(parents, path)
        path = [*path, level]
        parents = share_out(nodes, path[:-1], level).select(*path, "budget")
    return leaves.join(parents, path).select(*levels, "tokens", "budget")


def _stored(leaves: DataFrame) -> DataFrame:
    """``leaves`` written and read again: the planner then knows their size, and documents stay where they are."""
    path = fresh_location(leaves.sparkSession, "source-mix")
    leaves.write.parquet(path)
    return leaves.sparkSession.read.parquet(path)


def plan_mix(docs: DataFrame, tree: Mapping[str, Column], doc_id: str = "doc_id", text: str = "text",
             weights: Mapping[str, Mapping[str, float]] = WEIGHTS, budget: float | None = None,
             epochs: int = EPOCHS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """A thin table of documents and, per leaf, the whole epochs and where the last one ends."""
    levels = list(tree)
    thin = materialize(docs.select(
        docs[doc_id].alias("doc_id"), *[column.alias(level) for level, column in tree.items()],
        F.size(split_words(docs[text])).cast("long").alias("n_tokens")))
    leaves = leaf_budgets(thin.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")), levels, weights, budget, epochs)
    leaves = _stored(leaves.withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens")))
                                           .otherwise(F.lit(0)).cast("int"))
                     .withColumn("rest", F.floor(F.col("budget") - F.col("whole") * F.col("tokens")).cast("long")))
    ordered = thin.join(leaves, levels).withColumns(_place(seed))
    sums = ordered.groupBy(*levels, "rest", "range").agg(F.sum("n_tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("range"))
    ends = (sums.withColumn("after", so_far).where(F.col("after") > F.col("rest"))
            .groupBy(*levels).agg(F.min_by(F.struct("range", (F.col("rest") - F.col("after") + F.col("tokens")).alias("room")),
                                           "range").alias("end"))
            .select(*levels, "end.range", "end.room"))
    last = ordered.join(ends, [*levels, "range"])
    fits = F.sum("n_tokens").over(Window.partitionBy(*levels).orderBy("place", "doc_id")) <= F.col("room")
    cuts = last.withColumn("fits", fits).where("fits").groupBy(*levels).agg(F.max(F.struct("place", "doc_id")).alias("cut"))
    return thin, _stored(leaves.join(ends, levels, "left").join(cuts, levels, "left")
                         .select(*levels, "whole", F.col("range").alias("end_range"), "cut"))


def _place(seed: int) -> dict[str, Column]:
    """A document's place in the order of its leaf's last epoch, and the range that holds it."""
    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id"))
    return {"place": place, "range": F.shiftright(place, 64 - RANGE_BITS)}


def taken_epochs(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """``rows`` (with ``doc_id`` and their leaf's plan) once for each epoch that takes them."""
    rows = rows.withColumns(_place(seed))
    inside = (F.col("end_range").isNull() | (F.col("range") < F.col("end_range"))
              | ((F.col("range") == F.col("end_range")) & F.coalesce(F.struct("place", "doc_id") <= F.col("cut"), F.lit(False))))
    count = F.col("whole") + F.when(inside, 1).otherwise(0)
    return (rows.withColumn("count", count).where("count > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
            .drop("place", "range", "count", "whole", "end_range", "cut"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document once per epoch that takes it: id, domain, language, source, tokens, epoch."""
    docs = read_table(spark, tables_dir, "documents")
    tree = source_tree(docs)
    thin, leaves = plan_mix(docs, tree)
    return taken_epochs(thin.join(leaves, list(tree)))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the standard weights, with their own columns; repeats are further epochs."""
    tree = source_tree(docs)
    _, leaves = plan_mix(docs, tree)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("doc_id"),
                       *[column.alias(level) for level, column in tree.items()])
    return taken_epochs(rows.join(leaves, list(tree))).select("row.*")
