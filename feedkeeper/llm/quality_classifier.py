"""A quality classifier with learned vectors for words and their parts.

Every word, every run of three to five characters in it, and every pair of neighbouring words is
hashed to one of ``BUCKETS`` vectors.  A text is the mean of its features' vectors, and a softmax
over two outputs gives its probability of either label.  Vectors and outputs are learned together
by stochastic gradient descent, one text at a time.  Parts of words let the model judge words
that it has never seen.  A pair is hashed by the difference of its words' hashes, so a word that
follows itself is the same feature whichever word it is.

The model learns in one task from a bounded random sample of the labelled texts.  For scoring, a
feature's vector is folded with the outputs into one number, so the model sent to the executors
takes one megabyte, and each distinct word of a batch is cut into its parts once.

Defined results: null and empty texts have no features and get the labels' mean, as learned;
without labelled texts every score is one half; rows without a label teach nothing; equal texts
get equal scores; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.batches import word_groups
from feedkeeper.llm.text import read_table
from feedkeeper.session import share_library

#: Labelled texts that the model learns from, and the most features that they may have together.
TRAINING_TEXTS = 4000
TRAINING_FEATURES = 30_000_000
BITS = 18
BUCKETS = 1 << BITS
PARTS = range(3, 6)
DIMENSIONS = 10
EPOCHS = 8
RATE = 0.5
#: Texts with a score of at least this are taken for good.
THRESHOLD = 0.7
BASE, SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """Log-odds of label 1: one number per feature, of which a text has the mean, and a constant."""
    features: np.ndarray
    constant: float


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * SPREAD
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def _word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, the buckets of all words and their parts, and the number of the word that each belongs to."""
    marked = (b"<" + b"><".join(words) + b">").decode()  # marks tell parts at a word's ends from those inside
    codes = np.frombuffer(marked.encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.array([len(word.decode()) + 2 for word in words])
    word = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), BASE))
    whole = np.add.reduceat(codes * powers[np.arange(len(codes)) - starts[word]], starts)
    buckets, owners = [_bucket(whole)], [np.arange(len(words))]
    part = codes
    for size in range(2, PARTS.stop):
        part = part[:-1] * BASE + codes[size - 1:]
        if size in PARTS:
            inside = word[size - 1:] == word[:len(part)]
            buckets.append(_bucket(part[inside] + np.uint64(size)))
            owners.append(word[:len(part)][inside])
    return whole, np.concatenate(buckets), np.concatenate(owners)


class _Numbered(NamedTuple):
    """A group of texts: distinct words, the number of each text's words in order, and the texts' sizes."""
    distinct: list[bytes]
    words: np.ndarray
    sizes: np.ndarray


def _numbered(texts: list[list[bytes]]) -> _Numbered:
    known: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts])
    words = np.fromiter((known.setdefault(word, len(known)) for words in texts for word in words), np.int64, int(sizes.sum()))
    return _Numbered(list(known), words, sizes)


def _pairs(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of neighbouring words, and the text that each pair lies in."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = text[1:] == text[:-1]
    return _bucket((hashes[1:] - hashes[:-1])[inside] + BASE), text[1:][inside]


def text_features(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of each text's features and their shares of all its features."""
    group = _numbered(texts)
    if not group.distinct:
        yield from [(np.zeros(0, np.int64), np.zeros(0))] * len(texts)
        return
    hashes, buckets, owners = _word_features(group.distinct)
    order = np.argsort(owners, kind="stable")
    parts = np.split(buckets[order], np.cumsum(np.bincount(owners))[:-1])
    pairs, text = _pairs(hashes[group.words], group.sizes)
    pairs = np.split(pairs, np.searchsorted(text, np.arange(1, len(texts))))
    for words, own in zip(np.split(group.words, np.cumsum(group.sizes)[:-1]), pairs):
        found = np.concatenate([own, *[parts[word] for word in words.tolist()]])
        distinct, counts = np.unique(found, return_counts=True)
        yield distinct, counts / max(1, len(found))


def learned(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Model:
    """Vectors and outputs learned from the features of ``texts``, folded into a model."""
    if not len(texts):
        return Model(np.zeros(BUCKETS, np.float32), 0.0)
    random = np.random.default_rng(17)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    outputs, constants = np.zeros((DIMENSIONS, 2)), np.log(np.bincount(labels, minlength=2) + 1.0)
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for k in random.permutation(len(texts)):
            buckets, shares = texts[k]
            rate = RATE * (1 - done / steps)
            done += 1
            if not len(buckets):
                continue
            hidden = shares @ vectors[buckets]
            odds = hidden @ outputs + constants
            chances = np.exp(odds - odds.max())
            error = chances / chances.sum()
            error[labels[k]] -= 1
            back = outputs @ error
            outputs -= rate * np.outer(hidden, error)
            constants -= rate * 0.1 * error
            vectors[buckets] -= rate * len(buckets) ** 0.5 * np.outer(shares, back)
    return Model((vectors @ (outputs[:, 1] - outputs[:, 0])).astype(np.float32), float(constants[1] - constants[0]))


def trained(labelled: DataFrame) -> Model:
    """The model learned from ``labelled`` rows with ``text`` and ``label`` (0 or 1), at most ``TRAINING_TEXTS``."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, labels, room = [], [], TRAINING_FEATURES
        for batch in batches:
            taken = len(texts)
            for group in word_groups(batch["text"]):
                for features in text_features(group):
                    room -= len(features[0])
                    if room >= 0 or not texts:
                        texts.append(features)
            labels += batch["label"].tolist()[:len(texts) - taken]
            if room < 0:
                break
        model = learned(texts, np.array(labels, np.int64))
        yield pd.DataFrame({"features": [model.features.tobytes()], "constant": [model.constant]})

    share_library(labelled.sparkSession)
    rows = labelled.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label").mapInPandas(learn, "features binary, constant double")
    found = rows.first()  # an empty input may have no task at all
    return Model(np.frombuffer(found["features"], np.float32), found["constant"]) if found else learned([], np.zeros(0, np.int64))


def _scores(texts: list[list[bytes]], model: Model) -> np.ndarray:
    """The probability of label 1 for each text."""
    group = _numbered(texts)
    odds = np.full(len(texts), model.constant)
    if group.distinct:
        hashes, buckets, owners = _word_features(group.distinct)
        text = np.repeat(np.arange(len(texts)), group.sizes)
        pairs, pair_text = _pairs(hashes[group.words], group.sizes)
        amounts = np.bincount(owners)[group.words]
        weights = np.bincount(owners, model.features[buckets])[group.words]
        totals = (np.bincount(text, weights, len(texts)) + np.bincount(pair_text, model.features[pairs], len(texts)))
        odds += totals / np.maximum(1, np.bincount(text, amounts, len(texts)) + np.bincount(pair_text, minlength=len(texts)))
    return 1 / (1 + np.exp(-odds))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_scores(group, known.value) for group in word_groups(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": np.concatenate(found or [np.zeros(0)])})

    share_library(docs.sparkSession)
    return docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).mapInPandas(score, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """One in four documents, by checksum of the id; rows without an id are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def judged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score and predicted label; three in four labelled documents may teach the model."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    chosen = (labels.where(~is_held_out(labels["doc_id"]) & labels["quality"].isin(0, 1))
              .select(labels["doc_id"].alias("labelled_id"), labels["quality"].cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "label").limit(TRAINING_TEXTS))
    labelled = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled_id"]).select(
        docs["text"].alias("text"), chosen["label"].alias("label"))
    rows = scored(docs, trained(labelled))
    return rows.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                       (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
