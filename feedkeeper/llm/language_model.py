"""Texts scored by a smoothed n-gram model held as a weighted backoff automaton.

The automaton's states are the last two words, the last word, or none (the root).  From a state, a
word seen there in training has an arc with its smoothed probability.  Any other word takes the
state's failure arc, which costs the weight left for unseen words, to the state of one word less.
A text is one left-to-right walk that adds up the log10 weights and carries its state along.
The state after a word is the longest known run of words that ends there, so the walks of all
texts of a bucket are taken together, as vectors.

Each state is smoothed towards the one below it in proportion to how often it was seen; single
words give up an absolute discount, which pays for unknown words as one class.

The counts grow with the corpus, so no task holds them all.  Texts are dealt into buckets.
Each bucket sends the hashes of its distinct words, pairs and triples to the shards that count
them, and gets back just their totals: the part of the automaton that its texts can reach.
Buckets grow with the square root of the corpus.  So a bucket's request to a shard keeps its
size, and the number of requests grows in proportion to the corpus, not to its square.

Defined results: null and empty texts have only the end token; equal rows get equal
scores; without training texts every token is unknown and scores zero; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.text import filled, read_table
from feedkeeper.session import share_library

#: Least bytes of text in a bucket, on average, and least bytes of text per request to a shard.
BUCKET_BYTES = 8 << 20
REQUEST_BYTES = 2048
#: For states of one and of two words: how many sightings count as much as the state below.
PRIORS = (100.0, 4.0)
END = xxhash.xxh64_intdigest(b"\n")  # no word holds a line break
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Pairs and triples are known by 52 bits, which packs them well; words by all 64.
RUN_BITS = np.uint64(0xFFFFFFFFFFFFF000)
KINDS = ("words", "pairs", "triples")
REQUESTS = "shard int, bucket int, kind string, hashes binary, counts binary"
REPLIES = "shard int, bucket int, kind string, totals binary, tokens long, types long, once long, twice long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _Hashes(dict):
    """Hashes of words, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def _stream(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts in order, and the number of tokens of each text."""
    hashes, known, counts = [], _Hashes(), []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        hashes.append(np.array([END], np.uint64))
        counts.append(len(words) + 1)
    return np.concatenate(hashes), np.array(counts)


def _runs(tokens: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three tokens: their hashes and the place of each one's last token; none spans two texts."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    found, hashes = [(tokens, np.arange(len(tokens)))], tokens
    for before in range(1, len(KINDS)):
        mixed = (np.roll(hashes, 1) * SPREAD) ^ (tokens + SPREAD)
        hashes = mixed ^ (mixed >> np.uint64(29))
        at = np.flatnonzero(place >= before)
        found.append((hashes[at] & RUN_BITS, at))
    return found


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers with the bytes of equal rank together, so that the many zeros among them take no room."""
    ranks = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(ranks).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    ranks = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T
    return np.ascontiguousarray(ranks).view("<u8").ravel()


def _shard_edges(shards: int) -> np.ndarray:
    """The first hash of every shard but the first."""
    return np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)


def _request(shards: int):
    def request(texts: pd.DataFrame) -> pd.DataFrame:
        bucket = int(texts["bucket"].iloc[0])
        tokens, counts = _stream(texts["text"])
        trains = np.repeat(~texts["held_out"].to_numpy(bool), counts)
        rows = []
        for kind, (hashes, at) in zip(KINDS, _runs(tokens, counts)):
            distinct, which = np.unique(hashes, return_inverse=True)
            totals = np.bincount(which, weights=trains[at], minlength=len(distinct))
            cuts = [0, *np.searchsorted(distinct, _shard_edges(shards)).tolist(), len(distinct)]
            rows += [(shard, bucket, kind, _packed(np.diff(distinct[a:b], prepend=np.uint64(0))), _packed(totals[a:b]))
                     for shard, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        return pd.DataFrame(rows, columns=["shard", "bucket", "kind", "hashes", "counts"])
    return request


def _answer(requests: pd.DataFrame) -> pd.DataFrame:
    """Totals over all buckets for what each bucket asked, and this shard's part of the corpus figures.

    Every bucket asks every shard, if only for these figures.
    """
    hashes = [np.cumsum(_unpacked(h), dtype=np.uint64) for h in requests["hashes"]]
    distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.concatenate([_unpacked(c) for c in requests["counts"]])
    totals = np.bincount(which, weights=counts, minlength=len(distinct)).astype("<u8")
    ends = np.cumsum([len(h) for h in hashes])
    answers = [_packed(totals[which[end - len(h):end]]) for h, end in zip(hashes, ends)]
    return requests[["shard", "bucket", "kind"]].assign(
        totals=answers, tokens=int(totals.sum()), types=int((totals > 0).sum()),
        once=int((totals == 1).sum()), twice=int((totals == 2).sum()))


def _walk(seen: list[np.ndarray], firsts: np.ndarray, root: np.ndarray) -> np.ndarray:
    """The log10 weight of each token on its text's way through the automaton.

    ``seen`` tells how often each token was seen in training alone, after the token before it, and
    after the two before it; ``root`` is the probability of the root's arc for each token.
    """
    weights = root
    for shorter, longer, prior in zip(seen, seen[1:], PRIORS):
        state = np.roll(shorter, 1)
        state[firsts] = 0  # a text starts at the root
        # A state never seen does not exist; its failure arc is free.  An unseen word has no arc but the failure arc.
        weights = np.where(state > 0, (longer + prior * weights) / (state + prior), weights)
    return np.log10(weights)


def _score(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    tokens, counts = _stream(texts["text"])
    seen = []
    for kind, (hashes, at) in zip(KINDS, _runs(tokens, counts)):
        answers = replies[replies["kind"] == kind].sort_values("shard")["totals"]
        totals = np.concatenate([_unpacked(answer) for answer in answers])
        seen.append(np.zeros(len(tokens)))
        seen[-1][at] = totals[np.unique(hashes, return_inverse=True)[1]]
    figures = replies[replies["kind"] == "words"][["tokens", "types", "once", "twice"]].sum()
    total, types = int(figures["tokens"]), int(figures["types"])
    discount = (figures["once"] + 1) / (figures["once"] + 2 * figures["twice"] + 2)
    single = seen[0]
    root = np.where(single > 0, single - discount, discount * types) / total if total else np.ones(len(tokens))
    firsts = np.cumsum(counts) - counts
    weights = _walk(seen, firsts, root)
    base = np.log10((single + 1) / (total + types + 1))
    return pd.DataFrame({
        "doc_id": texts["doc_id"].astype("Int64"), "held_out": texts["held_out"].astype(bool), "n_tokens": counts,
        "n_known": np.add.reduceat((single > 0).astype(np.int64), firsts), "train_tokens": total,
        "base_score": np.add.reduceat(base, firsts), "score": np.add.reduceat(weights, firsts)})


def is_held_out(doc_id: Column) -> Column:
    """One in seven documents, by checksum of the id; rows without an id are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(True))


def scored(docs: DataFrame, held_out: Column, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Scores of all rows under a model of those that are not ``held_out``."""
    share_library(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(filled(docs["text"])) + 1)).first()[0] or 1
    buckets = math.ceil(size / max(bucket_bytes, math.sqrt(size * REQUEST_BYTES)))
    texts = docs.select(
        docs["doc_id"].alias("doc_id"), filled(docs["text"]).alias("text"), held_out.alias("held_out"),
        F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(buckets)).cast("int").alias("bucket")
    ).repartition(buckets, "bucket")
    requests = texts.groupBy("bucket").applyInPandas(_request(buckets), REQUESTS)
    replies = requests.groupBy("shard", "kind").applyInPandas(_answer, REPLIES)
    return texts.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInPandas(_score, SCORES)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's baseline and model scores; six in seven documents train the model."""
    docs = read_table(spark, tables_dir, "documents")
    return scored(docs, is_held_out(docs["doc_id"]))
