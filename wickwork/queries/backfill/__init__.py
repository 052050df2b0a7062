"""Queries that validate, read and load zipped trade archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.keys import TRADES_PREFIX
from wickwork.plans import backfill
from wickwork.queries.shared import new_dataset, new_folder, read_catalog
from wickwork.session import ScratchDirectory, new_scratch_path
from wickwork.sources import archives
from wickwork.sources.layouts import RAW_TRADES
from wickwork.sources.tables import read_table


def check_trade_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archive is readable and contains one CSV of valid trades for the requested day."""
    return archives.validate_archives(
        archives.parse_archive_lines(read_table(spark, data_dir, "trade_archives"))
    )


def read_trade_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed trades from the valid ZIP files in a landing directory, numbered in archive order."""
    with ScratchDirectory(spark, "landing") as scratch:
        landing_dir = scratch.new_path()
        archives.write_archives(
            read_table(spark, data_dir, "trade_archives"), landing_dir
        )
        loaded_archives = archives.read_archives(
            archives.list_archives(spark, landing_dir), landing_dir
        )
        return archives.unpack_archives(
            loaded_archives, new_scratch_path(spark, "lines")
        ).trades()


def archive_rejections(
    spark: SparkSession, data_dir: str, raw_prefix: str = "/research/raw/"
) -> DataFrame:
    """Report why each invalid archive is rejected, with its CSV members, first invalid line and UTC dates."""
    rejected = backfill.explain_rejections(
        read_table(spark, data_dir, "trade_archives"), raw_prefix
    )
    diagnostic_columns = ["csv_members", "first_bad_line", "line_status", "dates_seen"]
    return rejected.select(
        *archives.ARCHIVE_KEYS, "status", "object_key", *diagnostic_columns
    )


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run plan with the object key, source URL and action for each requested day."""
    return backfill.plan_backfill(
        read_table(spark, data_dir, "backfill_requests"),
        read_table(spark, data_dir, "trade_archives"),
        read_table(spark, data_dir, "lake_objects"),
    )


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested days that are missing or forced, and report on every requested day."""
    run = backfill.run_backfill(
        read_table(spark, data_dir, "backfill_requests"),
        read_table(spark, data_dir, "trade_archives"),
        new_folder(spark, TRADES_PREFIX),
        listing=read_table(spark, data_dir, "lake_objects"),
    )
    return run.report


def backfill_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force-reload every requested day whose latest archive is valid, and return the stored trades."""
    dataset = new_dataset(spark, TRADES_PREFIX, RAW_TRADES)
    dataset.replace(
        read_table(spark, data_dir, "agg_trades").withColumnRenamed(
            "agg_trade_id", "line_no"
        )
    )
    backfill.run_backfill(
        read_table(spark, data_dir, "backfill_requests"),
        read_table(spark, data_dir, "trade_archives"),
        dataset.root,
        force_overwrite=True,
    )
    return dataset.read()


def missing_trade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that have candles but no trades, and whether each is requested or downloaded."""
    return backfill.find_missing_days(
        read_catalog(spark, data_dir),
        read_table(spark, data_dir, "backfill_requests"),
        read_table(spark, data_dir, "trade_archives"),
    )


def reconcile_archives_with_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored trade day with its latest archive to identify the days that need reloading."""
    return backfill.audit_stored_days(
        read_table(spark, data_dir, "agg_trades"),
        read_table(spark, data_dir, "trade_archives"),
    )
