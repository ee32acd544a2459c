"""Periodic runs of words inside texts, found with string synchronising sets.

A run is a stretch of neighbouring words that repeats with a smallest period of ``period``
words, at least ``REPEATS`` times over, and that no word at its ends prolongs.

Texts are searched at dyadic scales 1, 2, 4 and so on.  At scale ``t`` every stretch of
``t`` words has a name, and a hash puts the names in a random order.  A position is
synchronising if the least name among the stretches starting at it and up to ``t`` words
later is that of the first or the last of them.  Whether it is depends on the ``2 * t``
words from there on only, its context, so repeated text has repeated positions, and few of
them.  Two near positions with equal contexts propose their distance as a period; direct
comparison then prolongs the stretch to both sides.  Each scale answers for the periods from
``1.5 * t`` to ``3 * t`` words, which together are all of them.

Stretches that themselves have a period of at most ``t / 3`` have no useful least name.
These highly periodic regions are known from the runs of smaller scales.  They are left out
of the order, and the runs found there supply their periods.

The hash only selects positions; names are exact, so no run is missed or invented.  The work
grows with the number of words times the scales, whatever the texts repeat.

Defined results: null, empty and short texts have no runs and keep all words; a text is
worked on as a whole, however long; equal texts give equal runs; rows are kept one by one,
also those without an id; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.batches import word_groups
from feedkeeper.session import share_library

REPEATS = 3
MIN_WORDS = 24
#: Words compared at a time when a stretch is prolonged.
COMPARED = 32
#: Equal contexts lie over a third of the scale apart, so a position has at most this many within reach.
NEIGHBOURS = 8
RUN = "struct<start: long, length: long, period: long>"
FOUND = f"doc_id long, runs array<{RUN}>, text string"
BIG = np.uint64(0xFFFFFFFFFFFFFFFF)


def _order(names: np.ndarray) -> np.ndarray:
    """A random but fixed order of the names: different names get different numbers below ``BIG``."""
    mixed = (names.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.minimum(mixed ^ (mixed >> np.uint64(32)), BIG - np.uint64(1))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _synchronising(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose stretch, or the one ``scale`` later, has the least name of those between."""
    order = _order(names)
    regions = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] >= scale)]
    if len(regions):
        edges = np.zeros(len(order) + 1, np.int64)
        np.add.at(edges, regions[:, 0], 1)
        np.add.at(edges, regions[:, 0] + regions[:, 1] - scale + 1, -1)
        order[np.cumsum(edges[:-1]) > 0] = BIG
    least = _least(order, scale + 1)
    return np.flatnonzero((least < BIG) & ((least == order[:len(least)]) | (least == order[scale:])))


def _proposals(positions: np.ndarray, contexts: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of near positions with equal contexts."""
    by_context = np.argsort(contexts, kind="stable")
    positions, contexts = positions[by_context], contexts[by_context]
    starts, periods = [], []
    for step in range(1, NEIGHBOURS + 1):
        distance = positions[step:] - positions[:-step]
        near = np.flatnonzero((contexts[step:] == contexts[:-step]) & (distance < 3 * scale))
        if not len(near):
            break
        near = near[2 * distance[near] >= 3 * scale - 1]
        starts.append(positions[near])
        periods.append(distance[near])
    return np.concatenate(starts or [positions[:0]]), np.concatenate(periods or [positions[:0]])


def _prolonged(words: np.ndarray, at: np.ndarray, periods: np.ndarray, step: int) -> np.ndarray:
    """The first place from ``at`` on, going by ``step``, whose word differs from the one a period later."""
    at, going = at.copy(), np.arange(len(at))
    reach = step * np.arange(COMPARED)
    while len(going):
        places = np.clip(at[going, None] + reach, 0, len(words) - 1)
        later = np.minimum(places + periods[going, None], len(words) - 1)
        differs = words[places] != words[later]
        stops = differs.any(axis=1)
        at[going] += step * np.where(stops, differs.argmax(axis=1), COMPARED)
        going = going[~stops]
    return at


def _stretches(words: np.ndarray, starts: np.ndarray, periods: np.ndarray, scale: int) -> np.ndarray:
    """Start, length and period of the longest stretches around the proposed ones that repeat often enough."""
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    first = np.ones(len(starts), bool)
    first[1:] = (periods[1:] != periods[:-1]) | (starts[1:] > starts[:-1] + 2 * scale)
    last = np.append(first[1:], True)
    low, high, periods = starts[first], starts[last] + 2 * scale, periods[first]
    low = _prolonged(words, low - 1, periods, -1) + 1
    high = _prolonged(words, high, periods, 1)
    found = np.stack([low, high - low + periods, periods], axis=1)
    return found[found[:, 1] >= REPEATS * periods]


def word_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of all runs in ``words``, in order of start and period.

    ``words`` are numbers from 0 on, at least one of them, that stand for words.  The first and
    the last must occur only once.  Runs are at most ``longest`` words long.
    """
    runs = np.zeros((0, 3), np.int64)
    names, scale = words, 1
    while REPEATS * (3 * scale - 1) <= 2 * longest and len(names) > scale:
        contexts = pd.factorize(names[:-scale] * np.int64(len(words) + 1) + names[scale:])[0]
        positions = _synchronising(names, scale, runs)
        starts, periods = _proposals(positions, contexts[positions], scale)
        if len(starts):
            runs = np.concatenate([runs, _stretches(words, starts, periods, scale)])
        names, scale = contexts, 2 * scale
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)  # also found with a multiple of its period
    runs = runs[np.append(True, ~same)[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]], min_words: int) -> Iterator[tuple[np.ndarray, str]]:
    """Runs and text without repeats for each of ``texts``, which are searched as one sequence."""
    sizes = np.array([len(words) for words in texts])
    known: dict[bytes, int] = {}
    numbered = np.fromiter((known.setdefault(word, len(known)) for words in texts for word in words),
                           np.int64, int(sizes.sum()))
    borders = np.append(0, np.cumsum(sizes + 1))  # a word of its own before each text and after the last
    sequence = np.empty(borders[-1] + 1, np.int64)
    inside = np.ones(len(sequence), bool)
    inside[borders] = False
    sequence[inside] = numbered
    sequence[borders] = len(known) + np.arange(len(borders))
    runs = word_runs(pd.factorize(sequence)[0], int(sizes.max()))
    runs = runs[runs[:, 1] >= min_words]
    edges = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(edges) > 0
    firsts = np.searchsorted(runs[:, 0], borders)
    for k, words in enumerate(texts):
        mine = runs[firsts[k]:firsts[k + 1]]
        if len(mine):
            drop = repeated[borders[k] + 1:borders[k + 1]]
            words = [words[i] for i in np.flatnonzero(~drop).tolist()]
            mine = mine - [borders[k] + 1, 0, 0]
        yield mine, b" ".join(words).decode()


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, the ``runs`` of at least ``min_words`` words, and the ``text`` without their repeats.

    Runs are in order of start and period.  Of each run the text keeps the first period, unless
    another run drops it; its words are joined by single spaces.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for group in word_groups(batch["text"]):
                found = [(list(map(tuple, runs.tolist())), text) for runs, text in _search(group, min_words)]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[at:at + len(group)].astype("Int64").array,
                                    "runs": [runs for runs, _ in found], "text": [text for _, text in found]})
                at += len(group)

    share_library(docs.sparkSession)
    return docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).mapInPandas(search, FOUND)


def _strongest(runs: Column) -> Column:
    """The run that repeats most often; of equal ones the first, then the one of the smallest period."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)
    return F.aggregate(runs, F.lit(None).cast(RUN), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the text without repeats."""
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    rows = without_repeats(docs).withColumn("best", _strongest(F.col("runs")))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2(F.col("text"), 256).alias("collapsed_sha256"))
