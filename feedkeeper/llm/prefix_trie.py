"""The trie of conversation beginnings: which turns many conversations share, and what that saves.

A node is a distinct sequence of first turns; conversations that start with it are its members.
A model that reads shared beginnings once saves the words of every further member.

Conversations are sorted by their turns and cut into shards at splitters, which come from a
sample.  Members of a node are neighbours in that order, so a node lies in one shard unless it
is the beginning of a splitter.  The splitters' own trie, the skeleton, is small and goes to
every executor.  Each shard is read once in order, with only the nodes of the current path open.
It finishes all nodes outside the skeleton; of those inside it gives partial figures, which are
added up over the shards and then along the skeleton.

A turn counts by a 128-bit hash of its role and text, so texts are not moved.  Splitters also
cut between copies of a conversation, by their ids, so a third of all conversations may be alike.
Only the digest of a node's ids is taken in one task, as the hash of one long text must be, and
that task streams pieces of it.

Defined results: turns without a number come first, turns with equal numbers are in order of
role and hash; a null role or text is empty; turns without a conversation's id are left out;
a conversation without turns is a member of the root; an empty table gives no nodes; other
columns are ignored.  A conversation's 16 bytes per turn are held in memory together.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.text import filled, read_table, split_words
from feedkeeper.session import materialize, share_library

KEY = 16
#: Conversations per shard, on average, as long as there are at most ``SHARDS`` of them.
SHARD_CONVERSATIONS = 4000
SHARDS = 4096
#: Sampled conversations per splitter, and the turns of a splitter; both bound what the driver holds.
SAMPLED = 8
SPLITTER_TURNS = 128
#: Ids per piece of a digest's text.
PIECE_IDS = 1 << 16

FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string")
#: ``part`` is the number of a node of the skeleton, ``above`` that of a node's parent; ``ids`` is a piece of a digest's text.
FOUND = f"{NODES}, part int, above int, words long, shard int, piece int, ids string"
COLUMNS = [column.split()[0] for column in FOUND.split(", ")]


def folded(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``steps`` in order, each the ``key`` of a turn and its number of ``words``."""
    role, text = filled(turns["role"]), filled(turns["text"])
    step = F.struct(turns["turn"].alias("turn"), role.alias("role"), F.md5(F.concat_ws(" ", F.length(role), role, text)).alias("key"),
                    F.size(split_words(text)).alias("words"))
    return (turns.select(turns["conv_id"].alias("conv_id"), step.alias("step")).where("conv_id is not null")
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
            .select("conv_id", F.transform("steps", lambda s: F.struct(s["key"], s["words"])).alias("steps")))


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    if a == b:
        return len(a) // KEY
    at = 0
    while at < len(a) and a[at:at + KEY] == b[at:at + KEY]:
        at += KEY
    return at // KEY


class Skeleton(NamedTuple):
    """Splitters in order, the numbers of the nodes on each one's path, and each node's parent."""
    splitters: list[tuple[bytes, int]]
    numbers: list[list[int]]
    parents: list[int | None]

    @classmethod
    def of(cls, splitters: list[tuple[bytes, int]]) -> Skeleton:
        numbers: list[list[int]] = []
        parents: list[int | None] = [None]
        before = b""
        for path, _ in splitters:
            own = numbers[-1][:_shared(path, before) + 1] if numbers else [0]
            for _ in range(len(path) // KEY + 1 - len(own)):
                parents.append(own[-1])
                own.append(len(parents) - 1)
            numbers.append(own)
            before = path
        return cls(splitters, numbers, parents)

    def on_path(self, path: bytes, shard: int) -> list[int]:
        """The numbers of the skeleton's nodes on a path of the shard, from the root on."""
        near = [self.numbers[k][:_shared(path, self.splitters[k][0]) + 1]
                for k in (shard - 1, shard) if 0 <= k < len(self.splitters)]
        return max(near, key=len, default=[])


def _splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    total = paths.count()
    shards = min(SHARDS, -(-total // SHARD_CONVERSATIONS))
    if shards < 2:
        return []
    sample = paths.sample(min(1.0, SAMPLED * shards / total), seed=7).select(
        F.substring("path", 1, KEY * SPLITTER_TURNS).alias("path"), "conv_id")
    found = sorted((bytes(path), conv_id) for path, conv_id in sample.toPandas().itertuples(index=False))
    return [found[k * len(found) // shards] for k in range(1, shards)] if found else []


class _Node:
    """An open node of the current path, with the figures of what is closed below it."""
    __slots__ = ("part", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "digest", "ids", "pieces", "waiting")

    def __init__(self, part: int | None, words: int):
        self.part, self.words = part, words
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = self.pieces = 0
        self.digest = None
        self.ids: list[str] = []
        self.waiting: list[tuple] = []

    def add(self, conv_id: int, members: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += members


class _Shard:
    """One pass over a shard's sorted conversations; ``rows`` collects what is finished."""

    def __init__(self, shard: int, skeleton: Skeleton):
        self.shard, self.skeleton = shard, skeleton
        self.rows: list[tuple] = []
        self.path = b""
        self.open = [_Node(0 if skeleton.splitters else None, 0)]

    def read(self, path: bytes, conv_id: int, words: Iterable[int]) -> None:
        self.close(_shared(path, self.path) + 1)
        if len(self.open) <= len(path) // KEY:
            parts = self.skeleton.on_path(path, self.shard)
            for depth in range(len(self.open), len(path) // KEY + 1):
                self.open.append(_Node(parts[depth] if depth < len(parts) else None, int(words[depth - 1])))
        self.path = path
        node = self.open[-1]
        node.add(conv_id, 1)
        node.ids.append(str(conv_id))
        if len(node.ids) == PIECE_IDS:
            self.pass_ids(node)

    def pass_ids(self, node: _Node) -> None:
        """Hash the gathered ids of a node, or hand them on if other shards may hold more of them."""
        if not node.ids:
            return
        text = ("," if node.pieces and node.part is None else "") + ",".join(node.ids)
        if node.part is None:
            node.digest = node.digest or hashlib.sha256()
            node.digest.update(text.encode())
        else:
            self.rows.append((*[None] * 8, node.part, None, None, self.shard, node.pieces, text))
        node.pieces += 1
        node.ids = []

    def close(self, depth: int = 0) -> None:
        """Finish the open nodes from ``depth`` on."""
        while len(self.open) > depth:
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            self.pass_ids(node)
            if node.part is None:
                node.n_leaves = node.n_leaves or 1
                node.saved += (node.n_convs - 1) * node.words
            figures = (node.n_convs, node.n_children, node.n_leaves, node.saved)
            if node.part is not None:
                self.rows.append((node.conv_id, len(self.open), None, *figures, None, node.part, None, node.words, None, None, None))
            else:
                digest = (node.digest or hashlib.sha256()).hexdigest()
                self.rows += [(*row[:2], node.conv_id, *row[2:], *[None] * 6) for row in node.waiting]
                row = (node.conv_id, len(self.open), *figures, digest)
                if above and above.part is None:
                    above.waiting.append(row)
                else:
                    self.rows.append((*row[:2], None, *row[2:], None, above and above.part, None, None, None, None))
            if above:
                above.add(node.conv_id, node.n_convs)
                above.n_children += node.part is None
                above.n_leaves += node.n_leaves
                above.saved += node.saved


def _sharded(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Finished nodes, partial figures of the skeleton's nodes, and pieces of their ids (see ``FOUND``)."""
    known = paths.sparkSession.sparkContext.broadcast(skeleton)

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        splitters = known.value.splitters
        return pd.Series([bisect_right(splitters, (bytes(p), c)) for p, c in zip(path, conv_id)], dtype="int32")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = None
        for batch in batches:
            rows = []
            for at, path, conv_id, words in batch.itertuples(index=False):
                if shard is None or shard.shard != at:
                    if shard:
                        shard.close()
                        rows += shard.rows
                    shard = _Shard(at, known.value)
                shard.read(bytes(path), conv_id, words)
            rows += shard.rows
            shard.rows = []
            yield _frame(rows)
        if shard:
            shard.close()
            yield _frame(shard.rows)

    rows = paths.select(shard_of("path", "conv_id").alias("shard"), "path", "conv_id", "words")
    return (rows.repartitionById(len(skeleton.splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
            .mapInPandas(walk, FOUND))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=COLUMNS, dtype=object)


def _digests(pieces: DataFrame) -> DataFrame:
    """``part`` and the digest of its ids, from their pieces in order."""
    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = digest = None
        for batch in batches:
            done = []
            for at, ids in zip(batch["part"], batch["ids"]):
                if at == part:
                    digest.update(b",")
                else:
                    done += [(part, digest.hexdigest())] if digest else []
                    part, digest = at, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["part", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(part, digest.hexdigest())], columns=["part", "ends_sha256"])

    return (pieces.select("part", "shard", "piece", "ids").repartition("part").sortWithinPartitions("part", "shard", "piece")
            .mapInPandas(stream, "part int, ends_sha256 string"))


def _joined_skeleton(partial: DataFrame, parents: list[int | None]) -> DataFrame:
    """The skeleton's nodes: partial figures added up over shards, then along the skeleton.

    Partial figures hold all finished nodes below, so only the skeleton's own words and leaves are missing.
    """
    sums = partial.groupBy("part").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                       *[F.sum(name).alias(name) for name in FIGURES], F.max("words").alias("words"))
    nodes = {row.part: row.asDict() for row in sums.collect()}
    own = {part: [0, 0] for part in nodes}  # leaves and words of the skeleton's nodes below, then with the node
    for part in sorted(nodes, reverse=True):  # a parent's number is less than its children's
        node, above = nodes[part], parents[part]
        own[part][0] += not node["n_children"]
        own[part][1] += (node["n_convs"] - 1) * node["words"]
        node["n_leaves"] += own[part][0]
        node["saved_tokens"] += own[part][1]
        if above is not None:
            nodes[above]["n_children"] += 1
            own[above][0] += own[part][0]
            own[above][1] += own[part][1]
            node["parent_conv_id"] = nodes[above]["conv_id"]
    rows = [(n["part"], n["conv_id"], n["depth"], n.get("parent_conv_id"), *[n[name] for name in FIGURES]) for n in nodes.values()]
    return partial.sparkSession.createDataFrame(
        rows, "part int, conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{name} long" for name in FIGURES))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations``, given as ``conv_id`` and ``steps`` (see ``folded``).

    A node's ``conv_id`` is its smallest member; ``n_leaves`` and ``saved_tokens`` cover all below
    it; ``ends_sha256`` digests the ids of the conversations that end there.
    """
    share_library(conversations.sparkSession)
    paths = materialize(conversations.select(
        "conv_id", F.unhex(F.array_join("steps.key", "")).alias("path"), F.col("steps.words").alias("words")))
    skeleton = Skeleton.of(_splitters(paths))
    found = materialize(_sharded(paths, skeleton))
    columns = [column.split()[0] for column in NODES.split(", ")]
    finished = found.where("part is null")
    if not skeleton.splitters:
        return finished.select(columns)
    upper = materialize(_joined_skeleton(found.where("part is not null and ids is null"), skeleton.parents))
    names = F.broadcast(upper.select(F.col("part").alias("above"), F.col("conv_id").alias("above_id")))
    finished = finished.join(names, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id"))
    upper = upper.join(_digests(found.where("ids is not null")), "part", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return finished.select(columns).unionAll(upper.select(columns))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nodes of the landed conversations' trie."""
    return prefix_nodes(folded(read_table(spark, tables_dir, "conversations")))
