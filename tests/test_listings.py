"""The listing load against a plain model that takes one response after another; all responses are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from feedkeeper.operators.timeline import last_before
from feedkeeper.plans import listings
from feedkeeper.sources.store import TableStore
from feedkeeper.sources.tables import SCHEMAS
from landing import STORED, landing, response
from pyspark.sql import functions as F


def made_up(seed: int) -> list[dict]:
    rng, found = random.Random(seed), []
    for number in range(1, 70):
        feed = rng.choice(["Stockexchangemaster", "Complistings", "COMPLISTINGS"])
        records = [{"stk_id": rng.randint(1, 5), "flag": rng.choice("AAOOD")} for _ in range(rng.randint(1, 2))]
        for row in records:
            row |= {"stk_name": rng.choice("xyz")} if feed == "Stockexchangemaster" else {"fincode": rng.randint(0, 5)}
        same = [r for r in found if r["feed_name"] == feed]
        if same and rng.random() < 0.25:
            records = json.loads(same[-1]["body"])["Table"]
        day = dt.date(2026, 12, rng.randint(1, 9))
        found.append({**response(number, feed, records), "requested_date": day})
    return found


def one_after_another(responses: list[dict]) -> tuple[set, dict]:
    exchanges = {row["stk_id"]: row["stk_name"] for row in STORED["stockexchangemaster"]}
    companies = {row["fincode"] for row in STORED["company_master"]}
    stored, last, statuses = {}, {}, {}
    for r in sorted(responses, key=lambda r: (r["requested_date"], r["feed_name"] != "Stockexchangemaster", r["received_at"])):
        feed, rows = r["feed_name"], json.loads(r["body"])["Table"]
        upserts = [row for flag in "AO" for row in rows if row["flag"] == flag]
        deletes = [row for row in rows if row["flag"] == "D"]
        if last.get(feed) == r["body"]:
            statuses[r["delivery_id"]] = "SKIPPED_SAME_DATA"
            continue
        if feed == "Stockexchangemaster":
            fails = {row["stk_id"] for row in deletes} & {exchange for _, exchange in stored}
        else:
            fails = {row["stk_id"] for row in upserts} - set(exchanges)
        statuses[r["delivery_id"]] = "FAILED" if fails else "SUCCESS"
        if fails:
            continue
        last[feed] = r["body"]
        if feed == "Stockexchangemaster":
            for row in deletes:
                exchanges.pop(row["stk_id"], None)
            exchanges |= {row["stk_id"]: row["stk_name"] for row in upserts}
        else:
            for row in deletes:
                stored.pop((row["fincode"], row["stk_id"]), None)
            stored |= {(row["fincode"], row["stk_id"]): row["flag"] for row in upserts if row["fincode"] in companies}
    return {(*key, flag, exchanges[key[1]]) for key, flag in stored.items()}, statuses


def test_listings_equal_loading_one_response_after_another(spark, small, tmp_path):
    responses = made_up(8)
    tables = landing(spark, tmp_path / "tables", small, responses[::2], responses[1::2])
    store = TableStore(spark, str(tmp_path / "store"))
    got = {tuple(r) for r in listings.listing_load(spark, tables, store).collect()}
    table, statuses = one_after_another(responses)
    assert got == table and len(table) > 3
    events = store.read("run_attempts", SCHEMAS["run_attempts"]).collect()
    assert {int(r.execution_window[1:]): r.status for r in events} == statuses
    assert sorted(statuses.values()).count("FAILED") > 5 and "SKIPPED_SAME_DATA" in statuses.values()
    parked = store.read("rejected_ingestion_rows", SCHEMAS["rejected_ingestion_rows"]).collect()
    assert parked and {json.loads(r.row_payload)["fincode"] for r in parked} <= {4, 5}


def test_last_value_before_carries_over_days(spark):
    rows = [("a", 1, 1, "x"), ("a", 1, 2, None), ("a", 2, 3, None), ("a", 4, 4, "y"), ("a", 4, 5, None), ("b", 4, 6, "z")]
    found = last_before(spark.createDataFrame(rows, "k string, day int, at int, v string"), ["k"], F.col("day"), ["at"], F.col("v"), "was")
    assert [r.was for r in found.orderBy("at").collect()] == [None, "x", "x", "x", "y", None]
