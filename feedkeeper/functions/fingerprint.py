"""Fingerprints of typed rows and of whole JSON payloads.

Row fingerprints stay on the JVM: ``sha2`` over ``to_json`` of the record
columns in sorted order, nulls written out, so rows equal in every column
(null equal to null) share a digest.  Payload fingerprints need a canonical
JSON form; see :mod:`feedkeeper.functions.envelope`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedkeeper.functions.envelope import json_fingerprint


def payload_fingerprint(text: Column, fold_key_case: bool = False) -> Column:
    """64-character hex SHA-256 of the canonical JSON; null when not valid JSON."""
    return json_fingerprint(text, fold_key_case)


def row_json(columns: list[str]) -> Column:
    """A JSON object of the columns under their names, in sorted order, nulls included."""
    return F.to_json(F.struct(*[F.col(c) for c in sorted(columns)]),
                     {"ignoreNullFields": "false"})


def row_fingerprint(columns: list[str]) -> Column:
    """64-character hex SHA-256 over the given columns; null equals null."""
    return F.sha2(row_json(columns), 256)


def flat_payload_hash(payload: Column) -> Column:
    """Hex SHA-256 of a flat JSON object in canonical form, computed on the JVM.

    Top-level keys are lower-cased (the first spelling of a key wins) and
    sorted; values are compared as Spark's JSON reader renders them, which
    keeps ``1`` apart from ``1.0`` and equates ``1e3`` with ``1000.0``.  Text
    and numbers with the same rendering share a digest, which is harmless for
    parked rows, whose columns each have one type.  Null when not a JSON object.
    """
    entries = F.map_entries(F.from_json(payload, "map<string,string>"))
    lowered = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"),
                                                      e["value"].alias("value")))
    firsts = F.aggregate(
        lowered, F.array().cast("array<struct<key:string,value:string>>"),
        lambda acc, e: F.when(F.exists(acc, lambda p: p["key"] == e["key"]), acc)
        .otherwise(F.concat(acc, F.array(e))))
    canonical = F.to_json(F.array_sort(firsts), {"ignoreNullFields": "false"})
    return F.when(entries.isNotNull(), F.sha2(canonical, 256))
