"""Folders of made-up landed tables for tests of whole loads."""

from __future__ import annotations

import datetime as dt
import json
import os

from feedkeeper.sources.tables import SCHEMAS

DAY = dt.date(2026, 12, 30)
STORED = {"stockexchangemaster": [{"stk_id": 1, "stk_name": "One", "flag": "A"}],
          "company_master": [{"fincode": k, "compname": f"C{k}", "symbol": f"S{k}", "flag": "A"} for k in range(4)],
          "monthlyprice": [{"fincode": 1, "month": 1, "year": 2026, "open": 1.0, "close": 2.0, "flag": "A"}]}


def landing(spark, folder, small, responses, more=(), parked=()) -> str:
    """A folder of tables: ``STORED``, the given responses in both landing tables, and parked rows."""
    folder.mkdir()
    own = {**STORED, "deliveries": responses, "feed_responses": list(more), "rejected_ingestion_rows": list(parked), "run_attempts": [],
           "price_changes": [], "raw_api_payloads": []}
    for name, rows in own.items():
        schema = spark.createDataFrame([], SCHEMAS["deliveries" if name == "feed_responses" else name]).schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    for name in ("feed_catalog.parquet", "feed_columns.parquet"):
        os.symlink(os.path.join(small, name), folder / name)
    return str(folder)


def response(number: int, feed: str, records, status: int = 200) -> dict:
    return {"delivery_id": number, "feed_name": feed, "requested_date": DAY, "execution_context": "manual",
            "execution_window": f"w{number}", "http_status": status, "body": json.dumps({"Table": records}) if status == 200 else None,
            "received_at": dt.datetime(2026, 12, 30, 9) + dt.timedelta(minutes=number)}
