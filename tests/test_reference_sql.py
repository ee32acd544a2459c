"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import pytest

import oracle
from feedkeeper.plans import deliveries, ledger


def test_idempotency_gate_matches_sql(spark, small):
    con = oracle.duck(small)
    got = oracle.rows_of_spark(ledger.idempotency_gate(spark, small, register=False))
    assert got == oracle.rows_of_sql(con, ledger.IDEMPOTENCY_GATE_SQL)
