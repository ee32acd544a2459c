"""Response files picked up from a folder in several rounds; names and bodies are made up."""

from __future__ import annotations

import datetime as dt
import os

from feedkeeper.sources.tables import Tables
from feedkeeper.streaming.landing_folder import take_files

BODIES = {1: '{"Table": [{"a": 1},\r\n {"a": "2\\n"}]}\n', 2: "", 3: '{"Table": [', 4: "{}", 5: "null\n\n", 6: '{"Table": [{"b": "ü"}]}'}
FEEDS = {1: "Board", 2: "board", 3: "Complistings ", 4: "A/b + c%20", 5: "BOARD", 6: "Board"}
PATHS = {1: "Board", 2: "board", 3: "Complistings+", 4: "A%2Fb+%2B+c%2520", 5: "BOARD", 6: "Board"}


def land(folder, numbers, age: int = 0) -> None:
    for k in numbers:
        path = folder / f"2026-12-0{k}" / PATHS[k] / f"{k}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(BODIES[k].encode())
        os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))


def test_files_are_taken_once_over_several_rounds(spark, small, tmp_path):
    catalog = Tables(spark, small).feed_catalog
    take = lambda: take_files(spark, str(tmp_path / "landing"), catalog, str(tmp_path / "taken")).collect()
    assert take() == []
    land(tmp_path / "landing", [1, 2, 3])
    assert len(take()) == 3
    assert len(take()) == 3
    land(tmp_path / "landing", [4, 5, 6], age=90 * 86_400)
    rows = {r.delivery_id: r for r in take()}
    assert len(rows) == 6
    for k, row in rows.items():
        assert (row.feed_name, row.requested_date, row.body) == (FEEDS[k], dt.date(2026, 12, k), BODIES[k])
    assert {k: (r.table_name, r.state, r.records) for k, r in rows.items()} == {
        1: ("board", "ok", 2), 2: ("board", "bad", 0), 3: (None, "bad", 0), 4: (None, "empty", 0), 5: ("board", "empty", 0), 6: ("board", "ok", 1)}
