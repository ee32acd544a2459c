"""Declared schemas of the landed and control tables, and a reader for them.

Every table is read with its declared schema, never an inferred one, so a
landed file with a missing or re-typed column fails loudly instead of silently
changing the plan.  Parquet scans keep column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Record columns of the monthly price feed, in table order.
PRICE_COLUMNS = ["fincode", "month", "year", "scripcode", "open", "high", "low",
                 "close", "volume", "value", "flag"]
PRICE_KEY = ["fincode", "month", "year"]

PRICE_RECORD_DDL = ("fincode bigint, month int, year int, scripcode int, open double, "
                    "high double, low double, close double, volume decimal(38,10), "
                    "value double, flag string")

SCHEMAS: dict[str, str] = {
    "feed_catalog": ("feed_name string, table_name string, key_columns array<string>, "
                     "parent_company boolean, other_parents array<string>, "
                     "load_order int, expected boolean"),
    "feed_columns": ("table_name string, position int, column_name string, "
                     "data_type string, max_length int, is_key boolean, "
                     "aliases array<string>"),
    "stockexchangemaster": "stk_id int, stk_name string, flag string",
    "company_master": (
        "fincode bigint, scripcode int, scrip_name string, scrip_group string, "
        "bse_scrip_id string, bse_sublisting string, compname string, s_name string, "
        "cin string, ind_code int, industry string, hse_code int, house string, "
        "symbol string, series string, securitytoken int, nse_sublisting string, "
        "isin string, fv double, rformat string, fformat string, chairman string, "
        "mdir string, cosec string, inc_month string, inc_year string, status string, "
        "sublisting string, flag string"),
    "monthlyprice": PRICE_RECORD_DDL,
    "price_changes": ("delivery_id bigint, row_pos int, feed_name string, "
                      "requested_date date, received_at timestamp_ntz, " + PRICE_RECORD_DDL),
    "deliveries": ("delivery_id bigint, feed_name string, requested_date date, "
                   "execution_context string, execution_window string, http_status int, "
                   "body string, received_at timestamp_ntz"),
    "feed_responses": ("delivery_id bigint, feed_name string, requested_date date, "
                       "execution_context string, execution_window string, http_status int, "
                       "body string, received_at timestamp_ntz"),
    "rejected_ingestion_rows": (
        "reject_id bigint, feed_name string, requested_date date, reason string, "
        "row_payload string, created_at timestamp_ntz, retry_count int, resolved boolean, "
        "resolved_at timestamp_ntz, last_retry_at timestamp_ntz, payload_hash string"),
    "run_attempts": (
        "event_id bigint, feed_name string, requested_date date, execution_context string, "
        "execution_window string, event string, status string, http_status int, "
        "rows_received bigint, rows_upserted bigint, rows_deleted bigint, "
        "rows_rejected bigint, duration_seconds bigint, error_message string, "
        "payload_hash string, event_at timestamp_ntz"),
    "raw_api_payloads": ("archive_id bigint, feed_name string, requested_date date, "
                         "payload string, received_at timestamp_ntz"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).deliveries``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def stream_path(tables_dir: str, name: str) -> str:
    """A path the file stream source accepts for a landed table.

    The last character becomes a one-character class, which makes the path a
    glob; the stream source then takes a single landed file as well as a
    folder of files under that name.
    """
    p = table_path(tables_dir, name)
    return f"{p[:-1]}[{p[-1]}]"


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(tables_dir, name))
