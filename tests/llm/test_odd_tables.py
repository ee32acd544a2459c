"""Every corpus operator and the pipeline on empty tables and on rows with odd values and extra columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedkeeper.llm import (decontaminate, language_model, main_text, mixing, near_copies, quality, secrets, shared_lines,
                            token_files, web_archives)

#: The extra columns carry names that the operators use themselves.
DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, fingerprint string, component_id string, "
             "hash string, tokens string, budget string, whole string, place string, epoch string, keep string, found_id string, "
             "copy_id string, item_id string, bucket string, row string")
PAGES = "page_id long, url string, html string, digest string, first string, host string, path string, text string"
ITEMS = "item_id long, text string, doc_id string, hash string"
JOBS = {
    "quality": quality.judged_documents, "mixing": mixing.mixed_documents, "contained": decontaminate.contaminated_documents,
    "near copies": near_copies.near_copy_groups, "main text": main_text.page_texts, "tokens": token_files.encoded_documents,
    "secrets": secrets.secret_findings, "archives": web_archives.archived_pages, "scores": language_model.scored_documents,
    "shared lines": shared_lines.documents_without_shared_lines, "pipeline": corpus_pipeline.run,
}
ONE_ROW_EACH = ("quality", "near copies", "tokens", "scores", "shared lines")


def _save(spark, folder, documents, pages, items) -> str:
    def wide(rows, schema):
        extra = schema.count(",") + 1
        return spark.createDataFrame([(*r, *["x"] * (extra - len(r))) for r in rows], schema)
    wide(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    wide(pages, PAGES).write.parquet(f"{folder}/pages.parquet")
    wide(items, ITEMS).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return _save(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(scope="module")
def words():
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]
    return lambda n: " ".join(rng.choices(vocabulary, k=n))


@pytest.fixture(scope="module")
def odd_rows(words):
    """Made-up documents, each odd in its own way; the credential in one of them is made up too."""
    plain = [words(120) for _ in range(30)]
    item = words(30)
    rows = [(k, text, "en", "web1", 1) for k, text in enumerate(plain)]
    rows += [(100, plain[0], "en", "web1", 1), (101, plain[1] + " token = a8f3e29c71b04d5566fe", None, None, None),
             (102, words(60) + " " + item + " " + words(60), "de", "web2", 1), (103, None, None, None, None), (104, "", "", "", 0), (105, words(20_000), "en", "books", 1),
             (None, words(80), "en", "web1", 1), (None, None, None, None, None), rows[4], rows[4]]
    return rows, item


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory, odd_rows):
    rows, item = odd_rows
    repeated = (3, "http://h/2", "<p>more text" * 30)
    pages = [(1, None, None), (2, "", ""), (None, "http://h/1", "<p>text"), repeated, repeated]
    items = [(1, item), (1, item), (2, None), (None, "one two three four five six")]
    return _save(spark, tmp_path_factory.mktemp("odd"), rows, pages, items)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert JOBS[job](spark, empty_tables).count() == 0


@pytest.mark.parametrize("job", JOBS)
def test_odd_rows_and_clashing_columns(spark, odd_tables, odd_rows, job):
    rows = JOBS[job](spark, odd_tables).collect()
    assert rows
    if job in ONE_ROW_EACH:
        key = lambda doc_id: (doc_id is None, doc_id or 0)
        assert sorted((r.doc_id for r in rows), key=key) == sorted((r[0] for r in odd_rows[0]), key=key)
    if job in ("main text", "archives"):
        assert len(rows) == 5


def test_pipeline_stages_take_effect_and_keep_columns(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd_tables)
        assert docs.columns == columns
        left.append([r.doc_id for r in docs.select("doc_id").collect()])
    assert (left[0].count(4), left[1].count(4)) == (3, 1)
    judged, single, clean = map(set, left)
    everything = set(range(30)) | {100, 101, 102, 105, None}
    assert judged == everything
    assert 100 in judged - single and 102 in single - clean
    assert clean >= set(range(30)) | {105, None}
    mixed = corpus_pipeline.STAGES[3][1](spark, docs, odd_tables)
    assert mixed.columns == columns and mixed.where(F.col("text").isNull()).count() == 0
