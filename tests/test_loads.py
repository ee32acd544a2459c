"""Persisted loads on a few made-up responses: tables, ledger and repeats over several runs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from feedkeeper.operators import ledger
from feedkeeper.plans import deliveries
from feedkeeper.sources.store import TableStore
from feedkeeper.sources.tables import SCHEMAS


def responses(spark, rows):
    """Made-up responses of the exchange feed: id, day of December and records."""
    return spark.createDataFrame(
        [(i, "Stockexchangemaster", dt.date(2026, 12, day), "manual", "daily", 200, json.dumps({"Table": records}),
          dt.datetime(2026, 12, day, 9, i % 60)) for i, day, records in rows], SCHEMAS["deliveries"])


def test_a_version_written_again_keeps_what_is_being_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_version("t", spark.range(3), version=1)
    reading = store.read_latest("t", "id bigint")
    store.write_version("t", reading.where("id > 0"), version=1)
    assert (reading.count(), store.read_latest("t", "id bigint").count()) == (3, 2)
    assert store.latest("t", before=1) is None
