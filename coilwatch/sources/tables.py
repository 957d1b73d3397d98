"""Schemas and readers for the input tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coilwatch.functions.literals import create_literal_df
from coilwatch.sources import files

log = logging.getLogger(__name__)

PRICES = ("open_px", "high_px", "low_px", "close_px")
BAR_VALUES = (*PRICES, "volume")

RAW_BAR_SCHEMA = (
    "ingest_seq bigint, batch_id bigint, ticker string, bar_date date, open_px double, "
    "high_px double, low_px double, close_px double, adj_close double, volume double, "
    "fetched_at timestamp"
)

SCHEMAS = {
    "raw_bars": RAW_BAR_SCHEMA,
    "retry_bars": RAW_BAR_SCHEMA,
    "wide_downloads": "download_id bigint, run_id bigint, fetched_at timestamp, body string",
    "trade_ticks": (
        "trade_id bigint, ticker string, traded_at timestamp, price double, qty bigint, "
        "received_at timestamp"
    ),
    "symbol_lines": "line_id bigint, list_name string, line_text string",
    "bundled_symbols": "entry_id bigint, symbol string",
    "symbol_aliases": "symbol string, resolved string",
    "excluded_symbols": "symbol string",
    "constituent_files": (
        "file_id bigint, index_name string, fetched_at timestamp, http_status int, body string"
    ),
    "alert_targets": "target_id bigint, list_name string, bot_token string, chat_ids string",
    "delivery_log": (
        "attempt_id bigint, target_id bigint, run_date date, chat_id string, "
        "attempted_at timestamp, http_status int"
    ),
    "bot_messages": "update_id bigint, chat_id string, sent_at timestamp, body string",
    "quote_answers": (
        "answer_id bigint, ticker string, answered_at timestamp, http_status int, "
        "bars array<struct<bar_date: date, open_ticks: bigint, high_ticks: bigint, "
        "low_ticks: bigint, close_ticks: bigint, volume: bigint>>"
    ),
    "failed_batches": (
        "failure_id bigint, run_date date, list_name string, batch_no int, http_status int"
    ),
    "chat_answers": (
        "answer_id bigint, target_id bigint, run_date date, chat_id string, http_status int, "
        "wait_ms int"
    ),
}

_OPTIONAL_COLUMNS = {"adj_close"}
_OPTIONAL_TABLES = {
    "retry_bars",
    "symbol_lines",
    "bundled_symbols",
    "symbol_aliases",
    "excluded_symbols",
    "alert_targets",
    "delivery_log",
    "failed_batches",
    "chat_answers",
}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""

    def __init__(self, table: str, columns: list[str]) -> None:
        super().__init__(f"{table} lacks the columns {', '.join(columns)}")
        self.columns = columns


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema).limit(0)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's declared columns; values that fail to cast become null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    input_cols = {name.lower() for name in df.columns}
    missing_cols = [
        name for name in schema.names if name not in input_cols | _OPTIONAL_COLUMNS
    ]
    if missing_cols:
        raise MissingColumnsError(table, missing_cols)
    return df.selectExpr(
        *(
            f"try_cast({field.name if field.name in input_cols else 'null'} "
            f"as {field.dataType.simpleString()}) as {field.name}"
            for field in schema
        )
    )


def find_table_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Find ``<table>.parquet``, falling back to ``<table>.csv``; either may be a directory."""
    paths = (f"{data_dir}/{table}.{extension}" for extension in ("parquet", "csv"))
    return next((path for path in paths if files.exists(spark, path)), None)


def get_table_versions(spark: SparkSession, data_dir: str, *tables: str) -> list:
    """Return a fingerprint per table that changes whenever the table is written to."""
    paths = (find_table_path(spark, data_dir, table) for table in tables)
    return [path and files.fingerprint(spark, path) for path in paths]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory and enforce its declared schema.

    Optional tables, such as the symbol aliases, are treated as empty when missing.
    """
    path = find_table_path(spark, data_dir, table)
    if path is None:
        if table not in _OPTIONAL_TABLES or not files.exists(spark, data_dir):
            raise FileNotFoundError(f"{data_dir} has no table {table}")
        log.info("%s has no table %s, so it counts as empty", data_dir, table)
        return empty_table(spark, SCHEMAS[table])
    if path.endswith(".csv"):
        csv_df = spark.read.csv(
            path, header=True, escape='"', multiLine="body" in SCHEMAS[table]
        )
        return conform_to_schema(csv_df, table)
    return conform_to_schema(spark.read.parquet(path), table)


def read_downloaded_bars(
    spark: SparkSession, data_dir: str, table: str = "raw_bars"
) -> DataFrame:
    """Read downloaded bars. A source missing any OHLCV column yields an empty DataFrame."""
    try:
        return read_table(spark, data_dir, table)
    except MissingColumnsError as error:
        if not set(error.columns) <= set(BAR_VALUES):
            raise
        log.error("%s, so it gives no bars", error)
        return empty_table(spark, RAW_BAR_SCHEMA)


def append_downloaded_bars(df: DataFrame, data_dir: str, table: str) -> None:
    """Append downloaded bars to a table, offsetting ``ingest_seq`` past its current maximum."""
    spark = df.sparkSession
    path = f"{data_dir}/{table}.parquet"
    seq_offset = 0
    if existing := find_table_path(spark, data_dir, table):
        if not files.is_folder(spark, path):
            raise FileExistsError(
                f"{existing} is no Parquet folder, so nothing can be added to it"
            )
        stored_df = spark.read.schema(RAW_BAR_SCHEMA).parquet(path)
        (seq_offset,) = stored_df.selectExpr("nvl(max(ingest_seq) + 1, 0)").first()
    df.withColumn("ingest_seq", df["ingest_seq"] + seq_offset).write.parquet(
        path, "append"
    )
