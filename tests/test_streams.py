"""Streams against their batch jobs, including a stop and restart between files."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from feedkeeper.operators import ledger as L
from feedkeeper.plans import prices
from feedkeeper.sources.store import TableStore
from feedkeeper.sources.tables import Tables
from feedkeeper.streaming import ledger as ledger_stream
from feedkeeper.streaming import prices as price_stream

STATIC = ["company_master", "monthlyprice", "rejected_ingestion_rows", "feed_catalog",
          "feed_columns", "stockexchangemaster"]


def _split_landing(src: str, name: str, parts: int, sort_by: str) -> tuple[str, list]:
    """A landing folder holding ``name`` as a folder of files, and the file pieces to drop in."""
    land = tempfile.mkdtemp(prefix="landing-")
    for t in STATIC:
        os.symlink(f"{src}/{t}.parquet", f"{land}/{t}.parquet")
    os.makedirs(f"{land}/{name}.parquet")
    table = pq.read_table(f"{src}/{name}.parquet").sort_by(sort_by)
    step = -(-table.num_rows // parts)
    pieces = [table.slice(i * step, step) for i in range(parts)]
    return land, pieces


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _delivery_pieces(src: str, parts: int) -> list:
    """Whole deliveries in ``parts`` files, newest deliveries first, so older ones land late."""
    df = pq.read_table(f"{src}/price_changes.parquet").to_pandas()
    order = (df.groupby("delivery_id")["received_at"].first().sort_values(ascending=False)
             .index.tolist())
    step = -(-len(order) // parts)
    groups = [set(order[i * step:(i + 1) * step]) for i in range(parts)]
    schema = pq.read_schema(f"{src}/price_changes.parquet")
    return [pa.Table.from_pandas(df[df["delivery_id"].isin(g)], schema=schema,
                                 preserve_index=False) for g in groups]


def test_price_stream_survives_restart(spark, small):
    land, _ = _split_landing(small, "price_changes", 1, "row_pos")
    pieces = _delivery_pieces(small, 3)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-"))
    checkpoint = f"{store.root}/checkpoint"
    pq.write_table(pieces[0], f"{land}/price_changes.parquet/part-0.parquet")
    price_stream.run_price_stream(spark, land, store, checkpoint)
    for i, piece in enumerate(pieces[1:], start=1):
        pq.write_table(piece, f"{land}/price_changes.parquet/part-{i}.parquet")
    step = price_stream.run_price_stream(spark, land, store, checkpoint, max_files_per_trigger=1)
    assert _rows(step.table()) == _rows(prices.monthly_price_load(spark, small))


def test_ledger_stream_survives_restart(spark, small):
    land, pieces = _split_landing(small, "run_attempts", 4, "event_id")
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-"))
    checkpoint = f"{store.root}/checkpoint"
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, f"{land}/run_attempts.parquet/part-{i}.parquet")
    ledger_stream.run_ledger_stream_job(spark, land, store, checkpoint, max_files_per_trigger=1)
    for i, piece in enumerate(pieces[2:], start=2):
        pq.write_table(piece, f"{land}/run_attempts.parquet/part-{i}.parquet")
    step = ledger_stream.run_ledger_stream_job(spark, land, store, checkpoint,
                                               max_files_per_trigger=1)
    events = Tables(spark, small).run_attempts
    want_ledger = L.run_ledger(events)
    assert _rows(step.ledger()) == _rows(want_ledger)
    from feedkeeper.plans.ledger import daily_summary
    assert _rows(step.summary()) == _rows(daily_summary(spark, small))
