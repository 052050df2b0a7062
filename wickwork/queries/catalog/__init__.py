"""Queries over the data lake's object listing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.keys import SERIES_DAY_KEYS
from wickwork.operators import catalog
from wickwork.queries.shared import read_catalog
from wickwork.sources.tables import read_table

HISTORY = catalog.Selection(start_date=date(2020, 2, 1), end_date=date(2026, 2, 1))


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily partitions of each dataset and series."""
    return read_catalog(spark, data_dir).select(
        "object_key", "dataset", *SERIES_DAY_KEYS, "size_bytes"
    )


def pending_target_days(
    spark: SparkSession, data_dir: str, selection: catalog.Selection = HISTORY
) -> DataFrame:
    """Find the selected candle partitions that have no forward returns yet."""
    return catalog.pending_target_days(read_catalog(spark, data_dir), selection)


def missing_partition_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing partitions of each stored series, as date ranges to backfill."""
    return catalog.find_missing_ranges(read_catalog(spark, data_dir))


def stale_target_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target partitions whose sources have changed but that an incremental run would skip."""
    return catalog.stale_target_days(read_catalog(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, completeness and size of each stored series."""
    return catalog.series_coverage(read_catalog(spark, data_dir))


def undersized_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirror files far smaller than those of nearby days, which an incremental run would treat as complete."""
    return catalog.undersized_files(
        catalog.build_catalog(read_table(spark, data_dir, "mirror_objects"))
    )
