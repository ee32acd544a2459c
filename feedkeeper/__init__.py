"""feedkeeper: change-feed ingestion built on Spark DataFrames.

Vendor responses carry records flagged ``A``/``O`` (upsert) or ``D`` (delete).
The library decodes them, validates each delivery as a whole, conforms the
records to a target schema, merges them into keyed tables, parks rows whose
parent has not arrived yet, and keeps a run ledger for reruns, backfills and
health reports.

Sub-packages:

* ``sources``   -- reading landed tables and responses, archive and table sinks
* ``functions`` -- column expressions (text, numbers, dates, fingerprints)
* ``operators`` -- DataFrame-to-DataFrame steps (conform, validate, merge,
  quarantine, ledger, reports)
* ``plans``     -- jobs that compose operators over a folder of tables
* ``streaming`` -- Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
