"""Schemas and readers for the lake's raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.shaping import rebalance_small_scan

SCHEMAS = {
    "klines": (
        "row_id bigint, symbol string, bar_interval string, file_date date, open_time bigint, open double, "
        "high double, low double, close double, volume double, taker_buy_volume double"
    ),
    "kline_files": "object_key string, file_bytes binary",
    "kline_fixes": (
        "fix_id bigint, symbol string, bar_interval string, open_time bigint, close double, received_at timestamp_ntz"
    ),
    "agg_trades": (
        "agg_trade_id bigint, symbol string, file_date date, price double, quantity double, "
        "first_trade_id bigint, last_trade_id bigint, transact_time bigint, is_buyer_maker boolean, "
        "is_best_match boolean"
    ),
    "trade_lines": "line_id bigint, symbol string, file_date date, csv_line string",
    "trade_archives": "archive_id bigint, symbol string, file_date date, zip_bytes binary",
    "backfill_requests": "request_id bigint, symbol string, file_date date, force_overwrite boolean",
    "lake_objects": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "snapshot_pages": "fetch_id bigint, snapshot_date string, page_no bigint, status_code int, html string",
    "target_klines": (
        "row_id bigint, symbol string, bar_interval string, file_date date, open_time bigint, close double"
    ),
    "target_files": "object_key string, file_bytes binary",
    "mirror_objects": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
}

# Tables with one document per row, which take far longer to decode than their file size suggests.
_DOCUMENT_TABLES = {"kline_files", "trade_archives", "snapshot_pages", "target_files"}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table, which is a Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with :func:`scan_table`, repartitioning small document tables so decoding uses all cores."""
    df = scan_table(spark, data_dir, table_name)
    return rebalance_small_scan(df) if table_name in _DOCUMENT_TABLES else df


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, or raise ``ValueError`` listing all missing ones, even if ``df`` is empty."""
    columns = list(columns)
    missing_cols = sorted(name for name in columns if name not in df.columns)
    if missing_cols:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_cols)}")
    return df.select(columns)


def read_kline_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the candle table columns needed to compute returns.

    With an explicit schema, Spark reads missing columns as nulls, which would look like zero returns,
    so the file schema is validated first.
    """
    required_cols = [
        "row_id",
        "symbol",
        "bar_interval",
        "file_date",
        "open_time",
        "close",
    ]
    require_columns(spark.read.parquet(path), required_cols)
    return spark.read.schema(SCHEMAS["klines"]).parquet(path).select(required_cols)
