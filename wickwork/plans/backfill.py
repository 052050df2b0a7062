"""Backfill of requested trade days from ZIP archives: plan, validate, write and verify."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from wickwork.analytics.quality import reconcile_archived_trades
from wickwork.functions.keys import (
    ARCHIVE_BASE_URL,
    RAW_PREFIX,
    SYMBOL_DAY_KEYS,
    archive_url,
    trade_day_object_key,
)
from wickwork.operators.catalog import candle_days_without_trades, with_membership
from wickwork.operators.shaping import join_summary, prune_to_days
from wickwork.operators.trades import TRADE_COLUMNS
from wickwork.session import ScratchDirectory, checkpoint, create_local_dataframe
from wickwork.sources.archives import (
    ARCHIVE_KEYS,
    list_archives,
    read_archives,
    unpack_archives,
)
from wickwork.sources.datasets import PartitionedDataset, RunLog
from wickwork.sources.layouts import RAW_TRADES

logger = logging.getLogger(__name__)


class BackfillRun(NamedTuple):
    """Backfill result: the dataset, the plan made before writing, a per-day report and the rejected archives."""

    dataset: PartitionedDataset
    plan: DataFrame
    report: DataFrame
    rejected: DataFrame


def build_request_table(
    spark: SparkSession, days: Iterable[tuple[str, date]]
) -> DataFrame:
    """Build a DataFrame of backfill requests from explicit ``(symbol, date)`` pairs."""
    return create_local_dataframe(
        spark, "symbol string, file_date date", days
    ).withColumn("force_overwrite", lit(False))


def list_stored_keys(
    dataset: PartitionedDataset,
    listing: DataFrame | None = None,
    raw_prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Return the ``object_key`` of each existing partition in the dataset, plus any in ``listing``."""
    object_keys = dataset.partitions().select(
        trade_day_object_key(raw_prefix).alias("object_key")
    )
    return (
        object_keys
        if listing is None
        else object_keys.union(listing.select("object_key"))
    )


def find_missing_days(
    catalog: DataFrame, requests: DataFrame, archives: DataFrame
) -> DataFrame:
    """Return the days that have candles but no trades, and whether each is requested or downloaded."""
    return (
        candle_days_without_trades(catalog)
        .transform(with_membership, requests, SYMBOL_DAY_KEYS, "is_requested")
        .transform(with_membership, archives, SYMBOL_DAY_KEYS, "has_archive")
    )


def plan_backfill(
    requests: DataFrame,
    archives: DataFrame,
    listing: DataFrame,
    *,
    force_overwrite: bool = False,
    base_url: str = ARCHIVE_BASE_URL,
    raw_prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Build a dry-run plan that assigns each requested day a ``skip``, ``load`` or ``download`` action.

    A day is forced if any of its requests sets ``force_overwrite``. No archive is opened.
    """
    is_forced = bool_or(col("force_overwrite").eqNullSafe(True)) | force_overwrite
    requested_days = (
        requests.dropna(subset=SYMBOL_DAY_KEYS)
        .groupBy(SYMBOL_DAY_KEYS)
        .agg(count("*").alias("requests"), is_forced.alias("forced"))
        .withColumns(
            {
                "object_key": trade_day_object_key(raw_prefix),
                "source_url": archive_url(base_url),
            }
        )
        .transform(with_membership, listing, ["object_key"], "already_exists")
        .transform(with_membership, archives, SYMBOL_DAY_KEYS, "has_archive")
    )
    action = (
        when(col("already_exists") & ~col("forced"), "skip")
        .when(col("has_archive"), "load")
        .otherwise("download")
    )
    return requested_days.withColumn("action", action).drop("has_archive")


def run_backfill(
    requests: DataFrame,
    archives: DataFrame | str,
    trades_root: str,
    *,
    force_overwrite: bool = False,
    listing: DataFrame | None = None,
    base_url: str = ARCHIVE_BASE_URL,
    raw_prefix: str = RAW_PREFIX,
) -> BackfillRun:
    """Overwrite each requested partition that is missing or forced with the trades from its latest archive.

    ``archives`` is a DataFrame of archives or the path to their landing directory. Any invalid line
    rejects the whole archive, leaving its partition unchanged without blocking the others. A partition whose
    symbol is too long for a directory name fails the same way. ``listing`` is an optional bucket inventory
    whose partitions are treated as existing. Its keys and the reported ones start with ``raw_prefix``.
    """
    spark = requests.sparkSession
    landing_dir = archives if isinstance(archives, str) else None
    archives = list_archives(spark, landing_dir) if landing_dir else archives
    dataset = PartitionedDataset(spark, trades_root, RAW_TRADES)
    run_log = RunLog(trades_root)

    stored_keys = list_stored_keys(dataset, listing, raw_prefix)
    options = {
        "force_overwrite": force_overwrite,
        "base_url": base_url,
        "raw_prefix": raw_prefix,
    }
    plan = run_log.record(
        "plan", plan_backfill(requests, archives, stored_keys, **options)
    )

    archives_to_load = get_latest_archives(
        archives, plan.filter(col("action") == "load")
    )
    with ScratchDirectory(spark, "archive-lines") as scratch:
        unpacked = unpack_archives(
            (
                read_archives(archives_to_load, landing_dir)
                if landing_dir
                else archives_to_load
            ),
            scratch.new_path(),
        )
        written_partitions = dataset.replace(
            unpacked.lines.filter(col("status") == "ok"), unpacked.accepted
        )
        rejected = run_log.record(
            "rejected",
            unpacked.rejected.withColumn(
                "object_key", trade_day_object_key(raw_prefix)
            ),
        )

    report = run_log.record(
        "report",
        _build_report(
            plan, written_partitions, list_stored_keys(dataset, raw_prefix=raw_prefix)
        ),
    )
    if missing_partition := report.filter(
        (col("status") == "uploaded") & ~col("exists_after_run")
    ).first():
        raise OSError(
            f"{missing_partition.object_key} was written but is not listed; see {run_log.folder}"
        )
    logger.info("Backfilled %s; the report is in %s", dataset.root, run_log.folder)
    return BackfillRun(dataset, plan, report, rejected)


def audit_stored_days(raw_trades: DataFrame, archives: DataFrame) -> DataFrame:
    """Reconcile each stored trade day with its latest archive, if valid, to show what a forced reload would change."""
    stored_days = checkpoint(raw_trades.select(SYMBOL_DAY_KEYS).distinct())
    with ScratchDirectory(archives.sparkSession, "archive-lines") as scratch:
        unpacked = unpack_archives(
            get_latest_archives(archives, stored_days), scratch.new_path()
        )
        stored_trades = prune_to_days(
            raw_trades, unpacked.accepted.select(SYMBOL_DAY_KEYS)
        )
        return checkpoint(
            reconcile_archived_trades(
                unpacked.trades(), stored_trades.select(TRADE_COLUMNS).distinct()
            )
        )


def explain_rejections(archives: DataFrame, raw_prefix: str = RAW_PREFIX) -> DataFrame:
    """Return the rejection details a backfill would log for each invalid archive, without loading any."""
    with ScratchDirectory(archives.sparkSession, "archive-lines") as scratch:
        rejected = unpack_archives(archives, scratch.new_path()).rejected
        return checkpoint(
            rejected.withColumn("object_key", trade_day_object_key(raw_prefix))
        )


def get_latest_archives(archives: DataFrame, days: DataFrame) -> DataFrame:
    """Return the most recently downloaded archive for each of ``days``. Files for other days are not read."""
    days = days.select(SYMBOL_DAY_KEYS)
    archives = prune_to_days(archives, days)
    latest_ids = (
        archives.groupBy(SYMBOL_DAY_KEYS)
        .agg(F.max("archive_id").alias("archive_id"))
        .join(days, SYMBOL_DAY_KEYS)
    )
    return join_summary(archives, latest_ids, ARCHIVE_KEYS, spread_by="archive_id")


def _build_report(
    plan: DataFrame, written_partitions: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    status = (
        when(col("action") == "skip", "skipped_exists")
        .when(col("action") == "download", "no_archive")
        .when(col("row_count").isNotNull(), "uploaded")
        .otherwise("failed")
    )
    outcomes = plan.join(written_partitions, SYMBOL_DAY_KEYS, "left").withColumn(
        "status", status
    )
    is_uploaded = col("status") == "uploaded"
    return with_membership(outcomes, stored_keys, ["object_key"], "listed").select(
        *SYMBOL_DAY_KEYS,
        "object_key",
        "already_exists",
        "status",
        "row_count",
        (col("listed") | (col("already_exists") & ~is_uploaded)).alias(
            "exists_after_run"
        ),
    )
