"""Readers for the cleaned inputs shared by most queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.keys import strip_key_prefix
from wickwork.operators.candles import clean_candles, minute_candles, minute_prices
from wickwork.operators.catalog import build_catalog
from wickwork.operators.pages import get_latest_pages, explode_listings
from wickwork.operators.trades import deduplicate_trades, filter_valid_trades
from wickwork.session import ScratchDirectory, new_scratch_path
from wickwork.sources.datasets import PartitionedDataset, TableLayout
from wickwork.sources.files import write_files
from wickwork.sources.tables import read_table


def read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned candles of every series."""
    return clean_candles(read_table(spark, data_dir, "klines"))


def read_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned one-minute candles, including those with an invalid close."""
    return minute_candles(read_table(spark, data_dir, "klines"))


def read_prices(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the cleaned one-minute candles that have a valid close, including any ``extra_columns``."""
    return minute_prices(read_table(spark, data_dir, "klines"), extra_columns)


def read_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid trades without deduplicating, for queries whose results are unaffected by duplicates."""
    return filter_valid_trades(read_table(spark, data_dir, "agg_trades"))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated trades."""
    return deduplicate_trades(read_table(spark, data_dir, "agg_trades"))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coin listings from the latest fetch of each ranking page."""
    return explode_listings(
        get_latest_pages(read_table(spark, data_dir, "snapshot_pages"))
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of data files from the bucket's object listing."""
    return build_catalog(read_table(spark, data_dir, "lake_objects"))


@contextmanager
def landed(
    spark: SparkSession, data_dir: str, table: str, prefix: str
) -> Iterator[str]:
    """Yield a temporary landing directory containing the raw table's files whose keys are under ``prefix``."""
    files = read_table(spark, data_dir, table).withColumn(
        "object_key", strip_key_prefix("object_key", prefix)
    )
    with ScratchDirectory(spark, "landing") as scratch:
        landing_dir = f"{scratch.new_path()}/{prefix.strip('/')}"
        write_files(files.dropna(subset="object_key"), landing_dir)
        yield landing_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of ``prefix`` in a new, empty scratch bucket under the shared directory."""
    return f"{new_scratch_path(spark, 'bucket')}/{prefix}"


def new_dataset(
    spark: SparkSession, prefix: str, layout: TableLayout
) -> PartitionedDataset:
    """Create an empty dataset at a path from :func:`new_folder`."""
    return PartitionedDataset(spark, new_folder(spark, prefix), layout)
