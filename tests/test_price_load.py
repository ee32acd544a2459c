"""The ordered price load against a step-by-step model of applying deliveries in turn."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from feedkeeper.plans import prices

KEY = ["fincode", "month", "year"]
COLS = ["fincode", "month", "year", "scripcode", "open", "high", "low", "close", "volume",
        "value", "flag"]


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _row(r) -> tuple:
    return tuple(_none(r[c]) for c in COLS)


def sequential_model(tables_dir: str):
    """Apply each delivery in turn, exactly as the load rule reads, with plain Python."""
    changes = pd.read_parquet(f"{tables_dir}/price_changes.parquet").drop_duplicates(
        ["delivery_id", "row_pos"])
    table = {}
    for r in pd.read_parquet(f"{tables_dir}/monthlyprice.parquet").to_dict("records"):
        row = _row(r)
        table[row[:3]] = row
    history = {key: [[row, None, None, None]] for key, row in table.items()}
    parents = set(pd.read_parquet(f"{tables_dir}/company_master.parquet")["fincode"].tolist())
    counts = {}
    order = (changes.groupby("delivery_id")["received_at"].first().reset_index()
             .sort_values(["received_at", "delivery_id"]))
    groups = {k: g for k, g in changes.groupby("delivery_id")}
    for did in order["delivery_id"]:
        g = groups[did].sort_values("row_pos")
        recs = g.to_dict("records")
        n = len(recs)
        flags = [_none(r["flag"]) for r in recs]
        d = sum(1 for f in flags if f == "D")
        applied = (all(f in ("A", "O", "D") for f in flags)
                   and all(_none(r[k]) is not None for r in recs for k in KEY)
                   and not (n > 50 and d > 0.4 * n))
        up = de = rej = 0
        if applied:
            per_key = {}
            for r in recs:
                if _none(r["fincode"]) not in parents:
                    rej += 1
                    continue
                if r["flag"] == "D":
                    de += 1
                row = _row(r)
                per_key.setdefault(row[:3], []).append((r["row_pos"], row))
            at = g["received_at"].iloc[0].to_pydatetime()
            for key, rows in per_key.items():
                before = table.get(key)
                if any(row[10] == "D" for _, row in rows):
                    table.pop(key, None)
                ups = [(row[10] == "O", pos, row) for pos, row in rows if row[10] in ("A", "O")]
                if ups:
                    winner = max(ups)[2]
                    if table.get(key) != winner:
                        up += 1
                    table[key] = winner
                if table.get(key) != before:
                    if before is not None:
                        history[key][-1][3] = at
                    if key in table:
                        history.setdefault(key, []).append([table[key], did, at, None])
        counts[did] = (n, applied, up, de, rej)
    return table, counts, history


def _spark_rows(df):
    out = {}
    for r in df.collect():
        row = tuple(float(v) if hasattr(v, "as_tuple") else v for v in r)
        out[row[:3]] = row
    return out


def _model_rows(table):
    return {k: tuple(float(v) if hasattr(v, "as_tuple") else v for v in row)
            for k, row in table.items()}


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_final_table_matches_step_by_step(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    table, _, _ = sequential_model(tables_dir)
    got = _spark_rows(prices.monthly_price_load(spark, tables_dir))
    assert got == _model_rows(table)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_delivery_counts_match_step_by_step(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    _, counts, _ = sequential_model(tables_dir)
    got = {r["delivery_id"]: (r["rows_received"], r["applied"], r["rows_upserted"],
                              r["rows_deleted"], r["rows_rejected"])
           for r in prices.price_load_counts(spark, tables_dir).collect()}
    want = {k: (n, a, u if a else 0, d if a else 0, j if a else 0)
            for k, (n, a, u, d, j) in counts.items()}
    assert got == want


def test_rerun_gives_same_table(spark, small):
    first = _spark_rows(prices.monthly_price_load(spark, small))
    second = _spark_rows(prices.monthly_price_load(spark, small))
    assert first == second


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_history_matches_step_by_step(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    table, _, history = sequential_model(tables_dir)
    rows = prices.price_history(spark, tables_dir).collect()
    got = {(r.fincode, r.month, r.year, r.version): (tuple(r[c] for c in COLS), r.delivery_id, r.valid_from, r.valid_to) for r in rows}
    assert len(got) == len(rows)
    assert got == {(*key, k + 1): tuple(version) for key, versions in history.items() for k, version in enumerate(versions)}
    assert {key[:3]: version[0] for key, version in got.items() if version[3] is None} == table
