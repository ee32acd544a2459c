"""JSON response handling on small made-up responses with known answers.

All feed names, bodies and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from feedkeeper.plans import deliveries as D

SPEC_TABLES = ["feed_catalog", "feed_columns", "stockexchangemaster", "company_master",
               "monthlyprice", "rejected_ingestion_rows", "run_attempts", "raw_api_payloads",
               "price_changes"]
T0 = dt.datetime(2026, 12, 1, 8, 0, 0)


def landing(src: str, bodies: list[tuple]) -> str:
    """A folder with the spec tables of ``src`` and a deliveries table of the given rows.

    Each row is (delivery_id, feed_name, http_status, body) or with a received_at added.
    """
    d = tempfile.mkdtemp(prefix="responses-")
    for t in SPEC_TABLES:
        os.symlink(f"{src}/{t}.parquet", f"{d}/{t}.parquet")
    rows = []
    for i, b in enumerate(bodies):
        did, feed, status, body = b[:4]
        at = b[4] if len(b) > 4 else T0 + dt.timedelta(minutes=i)
        rows.append({"delivery_id": did, "feed_name": feed, "requested_date": dt.date(2026, 12, 1),
                     "execution_context": "manual", "execution_window": "daily",
                     "http_status": status, "body": body, "received_at": at})
    schema = pq.read_schema(f"{src}/deliveries.parquet")
    pq.write_table(pa.Table.from_pandas(pd.DataFrame(rows), schema=schema, preserve_index=False),
                   f"{d}/deliveries.parquet")
    return d


def env(records) -> str:
    return json.dumps({"Table": records})


@pytest.fixture(scope="module")
def made_up(small):
    board = [
        {" FINCODE ": "1", "fincode": "2", "YRC": "202503", "SERIALNO": 1, "DIRTYPE_ID": "2.0",
         "EFFECT_DATE": "/Date(1565827200000)/", "DIRNAME": " ", "DIRREM": "1e3",
         "REM_UNIT": "N/A", "FLAG": " a "},
        {"fincode": "2", "YRC": "202503.5", "SERIALNO": 2, "DIRTYPE_ID": 3,
         "EFFECT_DATE": "2024-01-02T03:04:05", "FLAG": "O"},
        {"FINCODE": "3", "YRC": "202503", "SERIALNO": 3, "DIRTYPE_ID": 3,
         "EFFECT_DATE": "/Date(-5)/", "FLAG": "D"},
    ]
    results = [{"Fincode": 7, "Result_Type": "Q", "Date_End": 202403, "Debt/Equity Ratio": "0.5",
                "debt_equity_ratio": "9", "Interest Coverage Ratio": "NaN", "flag": "O"}]
    return landing(small, [
        (1, "Board", 200, env(board)),
        (2, "RESULTSF_IND_EX1", 200, env(results)),
        (3, "board ", 200, env(board)),
        (4, "Board", 204, None),
        (5, "Board", 200, "{}"),
        (6, "Board", 200, '{"Table": [1'),
    ])


def test_routes_and_states(spark, made_up):
    routes = {r["delivery_id"]: r["route"] for r in D.feed_route(spark, made_up).collect()}
    assert routes == {1: "OK", 2: "OK", 3: "TABLE_NOT_FOUND", 4: "OK", 5: "OK", 6: "OK"}
    states = {r["delivery_id"]: r["state"] for r in D.envelope_explode(spark, made_up).collect()}
    assert states == {1: "ok", 2: "ok", 3: "ok", 5: "empty", 6: "bad"}


def test_headers_first_key_wins(spark, made_up):
    h = {(r["delivery_id"], r["column_name"]): (r["source_key"], r["variants"])
         for r in D.normalize_headers(spark, made_up).collect()}
    assert h[(1, "fincode")] == (" FINCODE ", 3)
    assert h[(1, "flag")] == ("FLAG", 1)


def test_renames_and_projection(spark, made_up):
    renamed = {(r["delivery_id"], r["source_key"]): r["target_name"]
               for r in D.rename_columns(spark, made_up).collect()}
    assert renamed == {(2, "Debt/Equity Ratio"): "debt_equity_ratio",
                       (2, "Interest Coverage Ratio"): "interest_coverage_ratio"}
    numeric = {(r["row_pos"], r["column_name"]): r["value"]
               for r in D.coerce_numeric(spark, made_up).collect() if r["delivery_id"] == 2}
    # The alias appears first, so it wins the name; NaN text is junk.
    assert numeric[(0, "debt_equity_ratio")] == 0.5
    assert numeric[(0, "interest_coverage_ratio")] is None


def test_board_conforming(spark, made_up):
    rows = {r["row_pos"]: r for r in D.conform_board_rows(spark, made_up).collect()
            if r["delivery_id"] == 1}
    assert rows[0]["fincode"] == 1 and rows[0]["dirtype_id"] == 2
    assert rows[0]["effect_date"] == dt.datetime(2019, 8, 15)
    assert rows[0]["dirname"] is None and rows[0]["dirrem"] == 1000.0
    assert rows[0]["rem_unit"] is None and rows[0]["flag"] == "A"
    assert rows[1]["fincode"] is None  # only the first spelling of a header is read
    assert rows[1]["yrc"] is None and rows[1]["effect_date"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[2]["effect_date"] is None
    ints = {(r["row_pos"], r["column_name"]): (r["value"], r["fraction"])
            for r in D.coerce_integer(spark, made_up).collect() if r["delivery_id"] == 1}
    assert ints[(1, "yrc")] == (None, True)
    assert ints[(0, "dirtype_id")] == (2, False)


def test_validation_messages(spark, made_up):
    v = {r["delivery_id"]: r for r in D.validate_batch(spark, made_up).collect()}
    assert not v[1]["valid"]
    # The key header is matched upper-cased without trimming: the first match is
    # "fincode", which the third record lacks, so its key counts as null.
    assert v[1]["errors"] == ("Invalid FLAG values found. Only A/O/D allowed.; "
                              "Null values found in primary key column: fincode")
    assert v[1]["warnings"] is None


def test_mass_delete_thresholds(spark, small):
    def batch(n, d):
        return env([{"STK_ID": i, "STK_NAME": "x", "FLAG": "D" if i < d else "O"} for i in range(n)])
    d = landing(small, [(1, "Stockexchangemaster", 200, batch(50, 50)),
                        (2, "Stockexchangemaster", 200, batch(51, 21)),
                        (3, "Stockexchangemaster", 200, batch(100, 40)),
                        (4, "Stockexchangemaster", 200, batch(5, 5))])
    v = {r["delivery_id"]: r for r in D.validate_batch(spark, d).collect()}
    assert v[1]["valid"] and v[1]["warnings"] == "High delete ratio in small batch: 50/50 rows (100%)"
    assert not v[2]["valid"] and v[2]["errors"] == "Mass delete blocked: 21/51 rows (41%)"
    assert v[3]["valid"] and v[3]["warnings"] is None
    assert v[4]["valid"]


def test_repeats_skip_only_against_latest_good(spark, small):
    x = env([{"STK_ID": 1, "STK_NAME": "a", "FLAG": "O"}])
    y = env([{"STK_ID": 2, "STK_NAME": "b", "FLAG": "O"}])
    x_reordered = env([{"FLAG": "O", "STK_NAME": "a", "STK_ID": 1}])
    d = landing(small, [(1, "Stockexchangemaster", 200, x), (2, "Stockexchangemaster", 200, y),
                        (3, "Stockexchangemaster", 200, x), (4, "Stockexchangemaster", 200, x_reordered)])
    skipped = {r["delivery_id"]: r["skipped"] for r in D.skip_unchanged(spark, d).collect()}
    assert skipped == {1: False, 2: False, 3: False, 4: True}


def test_repeats_across_days(spark, small):
    x = env([{"STK_ID": 1, "STK_NAME": "a", "FLAG": "O"}])
    y = env([{"STK_ID": 2, "STK_NAME": "b", "FLAG": "O"}])
    bad = env([{"STK_ID": 3, "STK_NAME": "c", "FLAG": "Z"}])
    day = dt.timedelta(days=1)
    d = landing(small, [(1, "Stockexchangemaster", 200, x, T0),
                        (2, "Stockexchangemaster", 200, bad, T0 + day),
                        (3, "Stockexchangemaster", 200, x, T0 + 2 * day),
                        (4, "Stockexchangemaster", 200, y, T0 + 2 * day + dt.timedelta(hours=1)),
                        (5, "Stockexchangemaster", 200, bad, T0 + 3 * day),
                        (6, "Stockexchangemaster", 200, y, T0 + 4 * day)])
    skipped = {r["delivery_id"]: r["skipped"] for r in D.skip_unchanged(spark, d).collect()}
    # An invalid delivery leaves the baseline; it carries over day boundaries.
    assert skipped == {1: False, 2: False, 3: True, 4: False, 5: False, 6: True}
