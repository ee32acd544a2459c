"""Delivery and quarantine jobs against plain-Python versions over the landed tables."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest

from feedkeeper.plans import deliveries as D
from feedkeeper.plans import prices as P


def _pairs(text):
    return json.loads(text, object_pairs_hook=lambda p: ("obj", p),
                      parse_float=lambda x: ("num", x), parse_int=lambda x: ("num", x))


def _text(v):
    if v is None:
        return None
    if isinstance(v, tuple) and v[0] == "num":
        return v[1]
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else None


def decoded(tables_dir):
    """delivery_id -> (state, [ordered key/value lists]) for HTTP-200 responses."""
    d = pd.read_parquet(f"{tables_dir}/deliveries.parquet")
    out = {}
    for r in d[d.http_status == 200].itertuples():
        body = r.body
        if body is None:
            out[r.delivery_id] = ("empty", None)
            continue
        try:
            doc = _pairs(body)
        except ValueError:
            out[r.delivery_id] = ("bad", None)
            continue
        if doc is None or (isinstance(doc, tuple) and doc[0] == "obj" and not doc[1]):
            out[r.delivery_id] = ("empty", None)
            continue
        if not (isinstance(doc, tuple) and doc[0] == "obj"):
            out[r.delivery_id] = ("bad", None)
            continue
        table = [v for k, v in doc[1] if k == "Table"]
        if not table or not isinstance(table[-1], list):
            out[r.delivery_id] = ("bad", None)
            continue
        recs = [[(k, _text(v)) for k, v in e[1]] if isinstance(e, tuple) and e[0] == "obj" else []
                for e in table[-1]]
        if all(not x for x in recs):
            out[r.delivery_id] = ("empty", None)
        else:
            out[r.delivery_id] = ("ok", recs)
    return out


def first_keys(recs, norm):
    firsts = {}
    for rec in recs:
        for k, _ in rec:
            firsts.setdefault(norm(k), k)
    return firsts


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_envelope_and_headers(spark, scale, request):
    d = request.getfixturevalue(scale)
    want = decoded(d)
    got = {}
    for r in D.envelope_explode(spark, d).collect():
        got.setdefault(r["delivery_id"], [r["state"], 0])
        got[r["delivery_id"]][1] += r["record"] is not None
    assert {k: (s, n) for k, (s, n) in got.items()} == {
        k: (s, len(recs) if recs else 0) for k, (s, recs) in want.items()}
    heads = {(r["delivery_id"], r["column_name"]): (r["source_key"], r["variants"])
             for r in D.normalize_headers(spark, d).collect()}
    expect = {}
    for did, (state, recs) in want.items():
        if state != "ok":
            continue
        def norm(k):
            return k.strip().lower()
        firsts = first_keys(recs, norm)
        variants = {}
        for rec in recs:
            for k, _ in rec:
                variants.setdefault(norm(k), set()).add(k)
        for name, key in firsts.items():
            expect[(did, name)] = (key, len(variants[name]))
    assert heads == expect


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_flag_and_key_checks(spark, scale, request):
    d = request.getfixturevalue(scale)
    want = decoded(d)
    catalog = pd.read_parquet(f"{d}/feed_catalog.parquet")
    keys_of = {t.lower(): list(k) for t, k in zip(catalog.table_name, catalog.key_columns)}
    feeds = pd.read_parquet(f"{d}/deliveries.parquet").set_index("delivery_id").feed_name
    flags = {r["delivery_id"]: (r["has_flag"], r["bad_flags"])
             for r in D.check_flags(spark, d).collect()}
    verdicts = {r["delivery_id"]: (r["valid"], r["errors"], r["warnings"])
                for r in D.validate_batch(spark, d).collect()}
    exp_flags, exp_verdicts = {}, {}
    for did, (state, recs) in want.items():
        if state != "ok":
            continue
        firsts = first_keys(recs, str.upper)
        fk = firsts.get("FLAG")
        values = [dict(rec).get(fk) if fk else None for rec in recs]
        bad = sum(1 for v in values if v not in ("A", "O", "D")) if fk else None
        exp_flags[did] = (fk is not None, bad)
        table = feeds[did].lower()
        if table not in keys_of or not keys_of[table]:
            continue
        errors, warnings = [], []
        n, dd = len(recs), sum(1 for v in values if v == "D")
        if fk is None:
            errors.append("Missing FLAG column")
        elif bad:
            errors.append("Invalid FLAG values found. Only A/O/D allowed.")
        pct = round(100 * dd / n) if n else 0
        if fk is not None and dd > 0.4 * n and n > 50:
            errors.append(f"Mass delete blocked: {dd}/{n} rows ({pct}%)")
        if fk is not None and dd > 0.4 * n and n <= 50:
            warnings.append(f"High delete ratio in small batch: {dd}/{n} rows ({pct}%)")
        for k in keys_of[table]:
            key = firsts.get(k.upper())
            if key is None:
                errors.append(f"Missing primary key column: {k}")
            elif any(dict(rec).get(key) is None for rec in recs):
                errors.append(f"Null values found in primary key column: {k}")
        exp_verdicts[did] = (not errors, "; ".join(errors) or None, "; ".join(warnings) or None)
    assert flags == exp_flags
    assert verdicts == exp_verdicts


def test_row_fingerprints_partition_equal_rows(spark, small):
    rows = {(r["delivery_id"], r["row_pos"]): r["fingerprint"]
            for r in P.row_fingerprint_job(spark, small).collect()}
    changes = pd.read_parquet(f"{small}/price_changes.parquet").drop_duplicates(
        ["delivery_id", "row_pos"])
    cols = ["fincode", "month", "year", "scripcode", "open", "high", "low", "close", "volume",
            "value", "flag"]
    groups = {}
    for r in changes.itertuples():
        content = tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in cols)
        groups.setdefault(content, set()).add(rows[(r.delivery_id, r.row_pos)])
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == len(groups)
