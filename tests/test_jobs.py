"""Jobs over responses, the quarantine and the ledger, on small made-up tables with known answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedkeeper.plans import deliveries, ledger, prices
from feedkeeper.sources.store import TableStore
from feedkeeper.sources.tables import SCHEMAS
from feedkeeper.streaming.responses import run_response_stream
from landing import DAY, landing, response


def board(**fields) -> dict:
    return {"Fincode": 1, "Yrc": 2026, "Serialno": 1, "Dirtype_id": 1, "Flag": "A", **fields}


RESPONSES = [
    response(1, "Board", [board(Dirname="  ", Independent=" Y ", Colour="red"), board(Serialno="2.0", Dirname=" ")]),
    response(2, "Complistings", [{" FINCODE ": "1.0", "Stk_id": 1, "flag": "o"}, {" FINCODE ": 2.5, "Note": "x"}]),
    response(3, "Board", [board(Srno=1.5, Directorid=3_000_000_000), board(Yrc="abc\n"), board(Independent="x" * 101),
                          board(Independent="y" * 100 + "  ")]),
    response(4, "Unknown_feed", [{"a": 1}]),
    {**response(5, "Board", []), "body": "{cut"},
    {**response(6, "Board", []), "body": "{}"},
    response(7, "Board", [], 204), response(8, "Board", [], 404), response(9, "Complistings", [], 503),
    response(10, "Corporate_actions", [{"Fincode": 1, "Flag": "A"}]),
    response(11, "Companyaddress", [{"Fincode": 1, "Flag": "A"}]),
    response(12, "Companyaddress", [{"Flag": "A", "Fincode": 1}]),
    response(13, "Complistings", [{"Fincode": 1, "Stk_id": 77, "Flag": "A"}]),
]


def parked(number: int, fincode, tries: int | None = 0, resolved: bool | None = False, feed: str = "Monthlyprice", **more) -> dict:
    row = {"fincode": fincode, "month": 1, "year": 2026, "close": 5.5, "flag": "A"}
    return {"reject_id": number, "feed_name": feed, "requested_date": DAY, "reason": "no company", "row_payload": json.dumps(row),
            "created_at": dt.datetime(2026, 12, number), "retry_count": tries, "resolved": resolved, "payload_hash": f"h{number}", **more}


QUEUE = [parked(1, 2), parked(2, 99, 4), parked(3, None, None, None, payload_hash=None), parked(4, 2, 5), parked(5, 3, 1, True),
         parked(6, 3, payload_hash=None, row_payload='{"flag": "A", "FINCODE": 3, "month": 2, "year": 2026}'),
         parked(7, 98, payload_hash=None, row_payload='{"b": 1, "fincode": 98}'), parked(8, 98, payload_hash=None, row_payload='{"fincode":98,"b":1}')]


@pytest.fixture(scope="module")
def tables(spark, small, tmp_path_factory):
    return landing(spark, tmp_path_factory.mktemp("jobs") / "tables", small, RESPONSES, parked=QUEUE)


def test_blanks_become_null_and_nothing_else_changes(spark, tables):
    values = {(r.delivery_id, r.row_pos, r.source_key): r.value for r in deliveries.blank_to_null(spark, tables).collect()}
    assert [values[1, k, "Dirname"] for k in (0, 1)] == [None, None]
    assert (values[1, 0, "Independent"], values[1, 1, "Serialno"], values[1, 0, "Fincode"]) == (" Y ", "2.0", "1")


def test_known_columns_are_kept_in_table_order(spark, tables):
    rows = {r.delivery_id: r for r in deliveries.project_to_schema(spark, tables).collect()}
    assert rows[1].kept == ["fincode", "yrc", "serialno", "dirtype_id", "dirname", "independent", "flag"]
    assert (rows[1].dropped, rows[2].dropped, rows[1].no_match) == (["colour"], ["note"], False)
    assert set(rows) == {1, 2, 3, 10, 11, 12, 13}


def test_listing_rows_are_typed(spark, tables):
    rows = sorted(tuple(r) for r in deliveries.conform_listing_rows(spark, tables).where("delivery_id = 2").collect())
    assert rows == [(2, 0, 1, 1, "O"), (2, 1, None, None, "NONE")]


def test_column_rules_name_each_violation(spark, tables):
    found = {tuple(r) for r in deliveries.check_column_constraints(spark, tables).collect()}
    assert found == {(3, 0, "srno", "fraction"), (3, 0, "directorid", "out_of_range"), (3, 1, "yrc", "null_key"), (3, 2, "independent", "too_long")}


def test_archive_takes_what_parses_and_is_no_repeat(spark, tables):
    rows = deliveries.raw_archive(spark, tables).collect()
    assert {r.delivery_id for r in rows} == {1, 2, 3, 6, 10, 11, 13}
    assert {r.delivery_id: r.payload for r in rows}[1] == RESPONSES[0]["body"]
    assert deliveries.raw_archive(spark, tables, enabled=False).count() == 0


def event(number: int, feed: str, status: str, day: dt.date = DAY, **more) -> dict:
    return {"event_id": number, "feed_name": feed, "requested_date": day, "execution_context": "manual", "execution_window": "daily",
            "event": "finish", "status": status, "http_status": 200, "rows_received": 0, "rows_upserted": 0, "rows_deleted": 0,
            "rows_rejected": 0, "duration_seconds": 1, "event_at": dt.datetime(2026, 12, 30, 1, number), **more}


@pytest.fixture(scope="module")
def runs(spark, tables):
    """The tables of the other tests with run events."""
    events = [event(1, "Board", "API_ERROR", http_status=403), event(2, "Complistings", "FAILED", payload_hash="h", error_message="bad"),
              event(3, "Company_master", "FAILED", error_message=None), event(4, "Monthlyprice", "SUCCESS", rows_rejected=3, rows_received=9),
              event(5, "Housemaster", "SUCCESS", dt.date(2026, 12, 1))]
    schema = spark.createDataFrame([], SCHEMAS["run_attempts"]).schema
    spark.createDataFrame([tuple(e.get(c) for c in schema.names) for e in events], schema).write.mode("append").parquet(f"{tables}/run_attempts.parquet")
    return tables


def test_alerts(spark, runs):
    found = {(r.source, r.ref_id): (r.title, r.message) for r in ledger.alert_events(spark, runs).collect()}
    assert found == {
        ("run", 1): ("API Error 403", "Board returned 403"), ("run", 2): ("Validation Failed", "Complistings: bad"),
        ("run", 3): ("Feed Failure", "Company_master failed: "), ("run", 4): ("Rows Rejected", "Monthlyprice had 3 rows rejected"),
        ("queue", 2): ("Max Retries Exceeded", "Rejected row 2 for Monthlyprice has exhausted all 5 retries and remains unresolved.")}
    assert ledger.alert_events(spark, runs, enabled=False).count() == 0


def test_reports(spark, runs):
    health = ledger.health_report(spark, runs).first()
    assert (health.overall_status, health.queue_status, health.unresolved_rows, health.exhausted_rows) == ("healthy", "warning", 7, 1)
    assert (health.ingestion_status, health.raw_status) == ("healthy", "healthy")
    report = ledger.troubleshooting_report(spark, runs).collect()
    section = lambda name: [(r.feed_name or r.status) for r in sorted(report, key=lambda r: r["rank"]) if r.section == name]
    assert section("status_histogram") == ["FAILED", "SUCCESS", "API_ERROR"]
    assert section("recent_failures") == ["Company_master", "Complistings", "Board"] and section("integrity_warnings") == ["Monthlyprice"]
    assert {"Housemaster", "Companyaddress"} <= set(section("missing_feeds")) and "Board" not in section("missing_feeds")
    dates = [r.summary_date for r in ledger.summary_history(spark, runs).collect()]
    assert dates == sorted(dates, reverse=True) and len(dates) == 60


def test_a_table_version_is_written_only_for_changes(spark, small, tables):
    assert prices.table_sink(spark, tables).inputFiles()[0].startswith(f"file://{tables}/monthlyprice.parquet")
    changed = prices.table_sink(spark, small)
    assert "table_sink" in changed.inputFiles()[0]
    assert changed.exceptAll(prices.monthly_price_load(spark, small)).count() == 0


def test_a_queued_price_is_not_parked_again(spark, small):
    appended = prices.quarantine_append(spark, small)
    orphans = prices.monthly_price_quarantine(spark, small).count()
    assert 0 < appended.count() <= orphans
    assert appended.where(F.col("resolved") | (F.col("retry_count") != 0)).count() == 0


def test_a_stream_takes_each_response_once(spark, tables, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        run_response_stream(spark, tables, store, str(tmp_path / "checkpoint"))
    finishes = store.read("run_attempts", SCHEMAS["run_attempts"]).where(F.col("event") == "finish").collect()
    assert len(finishes) == len(RESPONSES)
    assert {r.execution_window: r.status for r in finishes}["w1"] == "SUCCESS"
    assert {r.fincode for r in store.read_latest("monthlyprice", SCHEMAS["monthlyprice"]).collect()} == {1, 2, 3}
