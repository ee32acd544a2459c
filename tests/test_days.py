"""Loads of whole days against a plain model that takes one response after another.

All responses, companies and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from feedkeeper.operators import ledger
from landing import DAY, STORED, response

KEYS = {"stockexchangemaster": ["stk_id"], "company_master": ["fincode"], "monthlyprice": ["fincode", "month", "year"]}


class PlainLoad:
    """Tables as dictionaries, changed by one response at a time."""

    def __init__(self):
        self.tables = {name: {tuple(r[k] for k in key): dict(r) for r in STORED[name]} for name, key in KEYS.items()}
        self.last: dict[str, str] = {}

    def run(self, responses: list[dict]) -> dict[int, tuple]:
        failures: dict[str, int] = {}
        children = {key[0] for key in self.tables["monthlyprice"]}
        found = {}
        for r in sorted(responses, key=lambda r: (list(KEYS).index(r["feed_name"].lower()), r["received_at"])):
            feed = r["feed_name"]
            if failures.get(feed, 0) >= 3:
                found[r["delivery_id"]] = ("SKIPPED_CIRCUIT_BREAKER", 0, 0, 0)
                continue
            found[r["delivery_id"]] = result = self.load(r, children)
            failures[feed] = failures.get(feed, 0) + 1 if result[0] == "FAILED" else 0
        return found

    def load(self, r: dict, children: set) -> tuple:
        name, feed = r["feed_name"].lower(), r["feed_name"]
        if r["http_status"] != 200:
            return "FAILED", 0, 0, 0
        if self.last.get(feed) == r["body"]:
            return "SKIPPED_SAME_DATA", 0, 0, 0
        rows, key, table = json.loads(r["body"])["Table"], KEYS[name], self.tables[name]
        deletes = [row for row in rows if row["flag"] == "D"]
        if any(row["flag"] not in "AOD" for row in rows) or (name == "company_master" and any(d["fincode"] in children for d in deletes)):
            return "FAILED", 0, 0, 0
        self.last[feed] = r["body"]
        known = [row for row in rows if name != "monthlyprice" or (row["fincode"],) in self.tables["company_master"]]
        deletes = [row for row in known if row["flag"] == "D"]
        for row in deletes:
            table.pop(tuple(row[k] for k in key), None)
        winners = {tuple(row[k] for k in key): row for flag in "AO" for row in known if row["flag"] == flag}
        delivered = {column for row in rows for column in row}
        changed = 0
        for place, row in winners.items():
            new = {**table.get(place, {}), **{c: row.get(c) for c in delivered}}
            old = table.get(place)
            changed += old is None or any(old.get(c) != new.get(c) for c in delivered)
            table[place] = new
        return "SUCCESS", changed, len(deletes), len(rows) - len(known)


def made_up_day(seed: int) -> list[dict]:
    rng = random.Random(seed)

    def record(feed: str, columns: list[str]) -> dict:
        row = {"flag": rng.choice("AAAOOD")}
        if feed == "Stockexchangemaster":
            row["stk_id"] = rng.randint(1, 4)
        else:
            row["fincode"] = rng.randint(0, 6)
        if feed == "Monthlyprice":
            row |= {"month": rng.randint(1, 2), "year": 2026}
        return row | {c: rng.choice([None, "x", "y"]) if feed != "Monthlyprice" else rng.choice([None, 1.5, 2.5]) for c in columns}
    extra = {"Stockexchangemaster": ["stk_name"], "Company_master": ["compname", "symbol"], "Monthlyprice": ["open", "close"]}
    found = []
    for number in range(1, 46):
        feed = rng.choice(list(extra))
        columns = [c for c in extra[feed] if rng.random() < 0.7]
        records = [record(feed, columns) for _ in range(rng.randint(1, 6))]
        if rng.random() < 0.12:
            records[0]["flag"] = "X"
        same = [r for r in found if r["feed_name"] == feed and r["http_status"] == 200]
        if same and rng.random() < 0.3:
            records = json.loads(same[-1]["body"])["Table"]
        found.append(response(number, feed, records, 500 if rng.random() < 0.1 else 200))
    return found


def test_a_feed_that_fails_three_times_is_given_up(spark):
    at = dt.datetime(2026, 12, 30)
    runs = [("a", "FAILED"), ("a", "FAILED"), ("b", "FAILED"), ("a", "EMPTY"), ("a", "FAILED"), ("a", "API_ERROR"), ("a", "FAILED"),
            ("a", "SUCCESS"), ("b", "SUCCESS"), ("a", "FAILED")]
    rows = [(k, feed, status, at + dt.timedelta(minutes=k)) for k, (feed, status) in enumerate(runs)]
    found = ledger.given_up(spark.createDataFrame(rows, "delivery_id long, feed_name string, status string, received_at timestamp_ntz"))
    assert sorted(r.delivery_id for r in found.where("breaker_open").collect()) == [7, 9]


def parked_price(number: int, fincode: int | None, tries: int = 0) -> dict:
    row = {"fincode": fincode, "month": 3, "year": 2026, "close": 9.5, "flag": "A"}
    return {"reject_id": number, "feed_name": "Monthlyprice", "requested_date": DAY, "reason": "no company", "row_payload": json.dumps(row),
            "created_at": dt.datetime(2026, 12, 1), "retry_count": tries, "resolved": False, "payload_hash": f"h{number}"}
