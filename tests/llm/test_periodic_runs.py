"""Periodic runs against a comparison of all periods, on small made-up texts with odd ones among them."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from feedkeeper.llm import periodic_runs
from feedkeeper.llm.batches import word_groups

#: The extra columns carry names that the operator uses itself.
DOCS = "doc_id long, text string, runs string, best string, start int"


def all_runs(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, found by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((*place, period) for place, period in found.items()), key=lambda run: (run[0], run[2]))


def without(words: list[str], runs) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_text(rng: random.Random, size: int) -> list[str]:
    words = rng.choices("abcdefghij"[:rng.choice([1, 2, 3, 10])], k=size)
    for _ in range(rng.randint(0, 4)):
        start, period = rng.randrange(size), rng.randint(1, size // 3)
        for i in range(start + period, min(size, start + rng.randint(3 * period - 1, 4 * period + 3))):
            words[i] = words[i - period]
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    rows = [" ".join(made_text(rng, rng.randint(3, 260))) for _ in range(150)]
    long = [f"w{k}" for k in range(3000)]
    long[500:2500] = [long[500 + k % 640] for k in range(2000)]
    rows += [None, "", " \t\n", "one", "Be be\tBe\n" * 9, "ä ö " * 24, " ".join(["x"] * 23), " ".join(["x"] * 24), " ".join(long), rows[0]]
    return rows


def test_runs_and_texts_equal_those_of_trying_all_periods(spark, texts):
    docs = spark.createDataFrame([(k, text, "x", "x", 1) for k, text in enumerate(texts)], DOCS).repartition(3)
    for min_words in (1, 24):
        got = {r.doc_id: r for r in periodic_runs.without_repeats(docs, min_words).collect()}
        assert len(got) == len(texts)
        for k, text in enumerate(texts):
            words = [w.decode() for w in (text or "").encode().split()]
            runs = all_runs(words, min_words)
            assert list(map(tuple, got[k].runs)) == runs
            assert got[k].text == without(words, runs)


def test_report(spark, texts):
    docs = spark.createDataFrame([(k, text, "x", "x", 1) for k, text in enumerate(texts)], DOCS)
    for row in periodic_runs.run_report(docs).collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = all_runs(words, 24)
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(without(words, runs).encode()).hexdigest()


def test_odd_tables(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a " * 30, None, None, None), (None, None, None, None, None), (4, "b " * 30, "", "", 2), (4, "b " * 30, "", "", 2)]
    got = periodic_runs.run_report(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.n_runs) for r in got) == [(0, 0), (0, 1), (4, 1), (4, 1)]


def test_groups_of_texts_are_cut_by_words():
    assert [len(group) for group in word_groups(["a b c", None, "a b", "a " * 9, "c"], 5)] == [3, 1, 1]


def test_equal_names_hide_no_run():
    words = np.array([0, *[1, 2] * 40, 3, *[1] * 50, 4])
    assert periodic_runs.word_runs(words, 80).tolist() == [[1, 80, 2], [82, 50, 1]]
