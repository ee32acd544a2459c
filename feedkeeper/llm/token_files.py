"""Token ids packed into 64-bit words, in files ordered by document id.

A word holds a 4-bit selector and 60 bits of ids.  The selector tells how many ids share
the word and how wide each is, from sixty 1-bit ids to a single one of 60 bits, the escape
for an id that is wider than its neighbours allow.  Every document starts on a new word and
a block stores where, so any document can be decoded alone, and all words with the same
selector are decoded in one vector operation.

A file is a Parquet table with one row per block: the words, and per document its id, its
first word and its number of ids.  Blocks hold whole documents.  Spark writes the files,
so they can lie in any store and a lost executor leaves nothing half-written.

Defined results: a null or empty text has the end id only; rows without an id come first;
rows that repeat an id lie next to each other; an empty table gives empty files; other
columns are ignored.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedkeeper.llm.text import filled, read_table
from feedkeeper.session import fresh_location, share_library

#: Ids per word and their width in bits, by selector.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: A block is closed when it has this many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 18
#: Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 700_000
DOCUMENTS = "shard int, doc_id long, before long, ids binary"
BLOCKS = ("shard int, before long, words binary, doc_ids array<long>, first_words array<long>, counts array<long>")


def pack(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of neighbouring documents, and where each document's words start.

    ``ids`` (each under 2^60) holds all documents, ``counts`` how many ids each has (one at
    least).  At each place the layout with the most ids that fit is taken; none crosses
    into the next document.
    """
    total = len(ids)
    if not total:
        return np.zeros(0, "<u8"), np.zeros(0, np.int64)
    firsts = np.cumsum(counts) - counts
    left = np.minimum(np.repeat(firsts + counts, counts) - np.arange(total), LAYOUTS[0][0]).astype(np.uint8)
    layout = np.full(total, len(LAYOUTS) - 1, np.int8)
    widest, covered = ids.astype(np.min_scalar_type(ids.max())), 1  # the largest of the next ``covered`` ids at each place
    for count, width in LAYOUTS[-2::-1]:
        if count > total:
            break
        while covered < count:
            step = min(covered, count - covered)
            widest, covered = np.maximum(widest[:-step], widest[step:]), covered + step
        fits = (widest >> width == 0) & (left[:len(widest)] >= count)
        if not fits.any():
            break
        layout[:len(fits)] -= fits  # what fits a layout fits all with fewer ids
    sizes = np.array([count for count, _ in LAYOUTS])
    following = (np.arange(total) + sizes[layout]).tolist()
    starts, at = [], 0
    while at < total:
        starts.append(at)
        at = following[at]
    places = np.array(starts)
    chosen = layout[places]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        count, width = LAYOUTS[selector]
        mine = np.flatnonzero(chosen == selector)
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
        words[mine] |= np.bitwise_or.reduce(ids[places[mine, None] + np.arange(count)].astype(np.uint64) << shifts, axis=1)
    return words.astype("<u8"), np.searchsorted(places, firsts)


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of ``words`` in order."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([count for count, _ in LAYOUTS])[selectors]
    ends = np.cumsum(counts)
    ids = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        count, width = LAYOUTS[selector]
        mine = selectors == selector
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
        ids[(ends[mine] - count)[:, None] + np.arange(count)] = (words[mine, None] >> shifts) & np.uint64((1 << width) - 1)
    return ids


@cache
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # its words are lower-cased, so none is a special token any more
    return tokenizer


@cache
def _special(definition: str) -> dict[str, bytes]:
    """The ids of the special tokens, which are texts of their own in any text and are matched with their case."""
    tokens = _tokenizer(definition).get_added_tokens_decoder()
    return {token.content: np.array([code], "<u4").tobytes() for code, token in tokens.items() if token.special}


@cache
def _ends(definition: str) -> tuple[np.ndarray, int]:
    """Per id, whether it ends a run of letters or of marks, and the id of ``MARK``."""
    tokenizer = _tokenizer(definition)
    last, suffix = np.zeros(tokenizer.get_vocab_size(), bool), tokenizer.model.end_of_word_suffix
    if suffix:
        last[[code for token, code in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    return last, tokenizer.encode(MARK.decode(), add_special_tokens=False).ids[0]


def _words(text: str, special: Iterable[str]) -> list[bytes | str]:
    """The lower-cased words of ``text``, with the special tokens between them as they are."""
    held = [token for token in special if token in text]
    if not held:
        return text.encode().lower().split()
    parts = re.split(f"({'|'.join(map(re.escape, sorted(held, key=len, reverse=True)))})", text)
    return [word for k, part in enumerate(parts) for word in ([part] if k % 2 else part.encode().lower().split())]


#: Ids by word, and by special token as a string.
_known: dict[bytes | str, bytes] = {}
#: Marks that may end a word; after a letter, the tokenizer always splits before them.
CLOSING = string.punctuation.encode()
#: A word of one id, put after each new word that is not all letters so that the ids of many can be cut apart.
MARK = b"0"
#: Texts split into words at a time, which bounds memory.
TEXTS = 256


def encode(texts: Sequence[str], definition: str) -> Iterator[bytes]:
    """The ids of each text as little-endian 32-bit numbers.

    The tokenizer ignores case and never joins characters across white space or special
    tokens, so each distinct word is encoded once and remembered.
    """
    special = _special(definition)
    for at in range(0, len(texts), TEXTS):
        split = [_words(text, special) for text in texts[at:at + TEXTS]]
        if len(_known) > KNOWN_WORDS:
            _known.clear()
        _known.update(special)
        _learn(set().union(*split).difference(_known), definition)
        for words in split:
            yield b"".join(map(_known.__getitem__, words))


def _encode_lines(words: list[bytes], gap: bytes, size: int, tokenizer: Tokenizer) -> Iterator[list[int]]:
    """The ids of each ``size`` words, all of which are followed by ``gap``."""
    lines = [(gap.join(words[at:at + size]) + gap).decode() for at in range(0, len(words), size)]
    return (codes.ids for codes in tokenizer.encode_batch_fast(lines, add_special_tokens=False))


def _learn(words: set[bytes], definition: str) -> None:
    """Encode ``words`` many at a time and cut the ids where each word ends."""
    tokenizer, (last, mark) = _tokenizer(definition), _ends(definition)
    closed = {word: len(stem) for word in words if (stem := word.rstrip(CLOSING)) != word and stem[-1:].isalpha()}
    parts = {part for word, cut in closed.items() for part in (word[:cut], word[cut:])}
    new = [word for word in (words - closed.keys()) | parts if word not in _known]
    letters = [word for word, text in zip(new, b" ".join(new).decode().split(" ")) if text.isalpha()]
    ids = np.fromiter(chain.from_iterable(_encode_lines(letters, b" ", 64, tokenizer)), "<u4")
    ends = np.flatnonzero(last[ids]) + 1
    if len(ends) == len(letters):  # else some letters are split off as marks
        ids, ends = ids.tobytes(), ends.tolist()
        _known.update((word, ids[4 * a:4 * b]) for word, a, b in zip(letters, [0, *ends], ends))
        new = [word for word in new if word not in _known]
    gap = b" " + MARK + b" "
    plain, marked = [word for word in new if MARK not in word], [word for word in new if MARK in word]
    ids = np.fromiter(chain.from_iterable(_encode_lines(plain, gap, 64, tokenizer)), "<u4")
    ends = np.flatnonzero(ids == mark)
    ids, starts = ids.tobytes(), [0, *(ends + 1).tolist()]
    _known.update((word, ids[4 * a:4 * b]) for word, a, b in zip(plain, starts, ends.tolist()))
    # The mark's own id may occur inside these: only the last one is the mark.
    _known.update((word, np.array(ids[:-1], "<u4").tobytes()) for word, ids in zip(marked, _encode_lines(marked, gap, 1, tokenizer)))
    _known.update((word, _known[word[:cut]] + _known[word[cut:]]) for word, cut in closed.items())


def _blocks(batches: Iterator[pd.DataFrame], definition: str) -> Iterator[pd.DataFrame]:
    shard, before, held = TaskContext.get().partitionId(), 0, 0
    doc_ids: list[int | None] = []
    codes: list[bytes] = []
    end = np.array([END_ID], "<u4").tobytes()

    def block() -> pd.DataFrame:
        nonlocal before, held
        counts = np.array([len(code) // 4 for code in codes])
        words, firsts = pack(np.frombuffer(b"".join(codes), "<u4"), counts)
        row = (shard, before, words.tobytes(), list(doc_ids), firsts, counts)
        before, held = before + int(counts.sum()), 0
        doc_ids.clear()
        codes.clear()
        return pd.DataFrame([row], columns=["shard", "before", "words", "doc_ids", "first_words", "counts"])

    for batch in batches:
        names = [None if pd.isna(x) else int(x) for x in batch["doc_id"]]
        for name, ids in zip(names, encode(batch["text"], definition)):
            doc_ids.append(name)
            codes.append(ids + end)
            held += len(ids) // 4 + 1
            if held >= BLOCK_IDS:
                yield block()
    if codes:
        yield block()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every text of ``docs`` and write the packed ids to ``path`` by ascending id."""
    share_library(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(docs["doc_id"].alias("doc_id"), filled(docs["text"]).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(lambda batches: _blocks(batches, definition), BLOCKS).write.parquet(path))


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in batch.itertuples():
            ids = unpack(np.frombuffer(block.words, "<u8")).astype("<u4").tobytes()
            ends = np.cumsum(block.counts)
            starts = ends - block.counts
            yield pd.DataFrame({"shard": block.shard, "doc_id": pd.array(block.doc_ids, "Int64"), "before": block.before + starts,
                                "ids": [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]})


def _with_starts(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` with ``start``: their place in their own file after all earlier files."""
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0).cast("long")).alias("shard_start"))
    return rows.join(starts, "shard").withColumn("start", F.col("shard_start") + F.col("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as little-endian 32-bit numbers."""
    share_library(spark)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    return _with_starts(blocks.mapInPandas(_documents, DOCUMENTS), blocks).select("doc_id", "start", "ids")


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to new token files and read back each document's place, number of ids and checksum."""
    spark = docs.sparkSession
    path = fresh_location(spark, "token-files")
    write_token_files(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    blocks = spark.read.schema(BLOCKS).parquet(path)
    read = blocks.mapInPandas(_documents, DOCUMENTS).select(  # ids are reduced before rows move
        "shard", "doc_id", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return _with_starts(read, blocks).select("doc_id", "start", "n_tokens", "ids_crc32")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed document's place, number of ids and checksum, read back from the written files."""
    return encoded(read_table(spark, tables_dir, "documents"))
