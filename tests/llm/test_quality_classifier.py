"""The quality classifier on made-up texts: held-out accuracy, features against a plain count, odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from feedkeeper.llm import quality_classifier
from feedkeeper.llm.batches import word_groups

#: The extra columns carry names that the operator uses itself.
DOCS = "doc_id long, text string, score string, label string, labelled_id string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents; bad ones shout, repeat one word or carry symbols, in words that no other text has."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäß", k=rng.randint(3, 9)))

    def text(good: int) -> str:
        words = [rng.choice([word(), "the", "of", "and"]) for _ in range(rng.randint(20, 120))]
        spoil = [lambda ws: [w.upper() + "!!" for w in ws], lambda ws: [word()] * len(ws), lambda ws: [w + "%%%" for w in ws]]
        return " ".join(words if good else rng.choice(spoil)(words))
    return [(k, text(k % 3 > 0), k % 3 > 0) for k in range(900)]


def _save(spark, folder, docs, labels) -> str:
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, text string").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_held_out_texts_and_odd_rows(spark, tmp_path, rows):
    odd = [(None, "the and of", "x", "x", "x"), (2000, None, None, None, None), (2001, "", "", "", ""), (2002, "ok " * 9000, "", "", ""),
           (2003, "x" * 200_000, "", "", ""), (3, rows[3][1], "x", "x", "x")]
    labels = [(k, int(good), "x") for k, _, good in rows] + [(2000, None, None), (None, 1, None), (2001, 1, "x"), (2002, 7, "x")]
    tables = _save(spark, tmp_path, [(k, text, "x", "x", "x") for k, text, _ in rows] + odd, labels)
    got = quality_classifier.judged_texts(spark, tables).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert len({r.score for r in got if r.doc_id == 3}) == 1
    held_out = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert len(held_out) > 150
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held_out]) > 0.95


def test_nothing_to_learn_from_and_nothing_to_score(spark, tmp_path):
    tables = _save(spark, tmp_path / "a", [(1, "some text", "x", "x", "x")], [])
    assert [r.score for r in quality_classifier.judged_texts(spark, tables).collect()] == [0.5]
    assert quality_classifier.judged_texts(spark, _save(spark, tmp_path / "b", [], [])).count() == 0


def test_features_are_words_their_parts_and_pairs():
    texts = [["aa", "bäb", "aa", "aa"], [], ["bäb"]]
    (group,) = word_groups([" ".join(words) for words in texts])
    for words, (buckets, shares) in zip(texts, quality_classifier.text_features(group)):
        parts = Counter(f"<{w}>"[i:i + n] for w in words for n in range(3, 6) for i in range(len(w) + 3 - n))
        pairs = Counter((a, b) if a != b else "twice" for a, b in zip(words, words[1:]))
        counts = sorted([*Counter(words).values(), *parts.values(), *pairs.values()])
        assert sorted(np.round(shares * sum(counts)).astype(int)) == counts
        assert len(set(buckets.tolist())) == len(buckets)


def test_folded_model_scores_like_its_features():
    random_model = quality_classifier.Model(np.random.default_rng(1).normal(size=quality_classifier.BUCKETS), 0.25)
    (group,) = word_groups(["one two two three", None, "two"])
    odds = [0.25 + shares @ random_model.features[buckets] for buckets, shares in quality_classifier.text_features(group)]
    assert quality_classifier._scores(group, random_model) == pytest.approx(1 / (1 + np.exp(-np.array(odds))))
