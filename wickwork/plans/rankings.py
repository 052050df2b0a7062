"""Jobs that build CSV exports and a single-coin summary from fetched ranking pages."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, count, lit, sort_array

from wickwork.analytics.rankings import DEFAULT_COIN, rank_summary
from wickwork.operators.pages import (
    COIN_FIELDS,
    LISTING_ORDER,
    PAGE_KEY,
    SnapshotCalendar,
    get_latest_pages,
    explode_listings,
)
from wickwork.session import checkpoint
from wickwork.sources.csv_export import export_csv, read_export
from wickwork.sources.datasets import RunLog

logger = logging.getLogger(__name__)

EXPORTED_COLUMNS = ["snapshot_date", *COIN_FIELDS]
PREVIEW_ROWS = 5


class RankingsRun(NamedTuple):
    """Rankings result: the listings, skipped pages and unfetched dates with reasons, row counts and a preview."""

    listings: DataFrame
    skipped: DataFrame
    snapshot_rows: DataFrame
    total_rows: int
    preview: DataFrame


def run_rankings(
    pages: DataFrame, output_root: str, calendar: SnapshotCalendar = SnapshotCalendar()
) -> RankingsRun:
    """Export the listings for the calendar's dates to ``output_root/rankings`` and write a run log.

    An existing export is overwritten. If there are no listings, it is left unchanged and only the
    run log is written, recording why each page was skipped.
    """
    latest_pages = checkpoint(get_latest_pages(pages, calendar))
    listings = checkpoint(explode_listings(latest_pages).drop("fetch_id"))
    run_log = RunLog(output_root)
    skipped = run_log.record("skipped", skipped_pages(latest_pages, calendar))
    snapshot_rows = run_log.record("snapshot_rows", rows_per_snapshot(latest_pages))
    run = RankingsRun(
        listings, skipped, snapshot_rows, listings.count(), preview(listings)
    )
    if export_csv(listings, f"{output_root}/rankings", EXPORTED_COLUMNS, LISTING_ORDER):
        logger.info("Collected %d listings for %s", run.total_rows, output_root)
    else:
        logger.warning(
            "No page gave any listing, so nothing was exported; see %s", run_log.folder
        )
    return run


def refresh_exports(
    pages: DataFrame,
    output_root: str,
    symbol: str = DEFAULT_COIN,
    calendar: SnapshotCalendar = SnapshotCalendar(),
) -> DataFrame:
    """Refresh both exports and report each date's collected row count, skip reasons and exported row counts."""
    spark = pages.sparkSession
    run = run_rankings(pages, output_root, calendar)
    export_coin(run.listings, output_root, symbol)
    skip_reasons = array_join(sort_array(collect_set("status")), ",").alias(
        "skip_reasons"
    )
    summaries = [
        run.snapshot_rows.withColumnRenamed("listing_rows", "collected_rows"),
        run.skipped.groupBy("snapshot_date").agg(skip_reasons),
    ]
    for folder, count_column in (("rankings", "exported_rows"), ("coin", "coin_rows")):
        exported = read_export(spark, f"{output_root}/{folder}", run.preview.schema)
        summaries.append(
            exported.groupBy("snapshot_date").agg(count("*").alias(count_column))
        )
    report = calendar.dates(spark)
    for summary in summaries:
        report = report.join(summary, "snapshot_date", "left")
    return checkpoint(report.fillna(0).fillna(""))


def run_coin_summary(
    pages: DataFrame,
    output_root: str,
    symbol: str = DEFAULT_COIN,
    calendar: SnapshotCalendar = SnapshotCalendar(),
) -> DataFrame:
    """Extract listings from the pages and run :func:`export_coin`, without exporting the other coins."""
    return export_coin(
        explode_listings(get_latest_pages(pages, calendar)), output_root, symbol
    )


def export_coin(listings: DataFrame, output_root: str, symbol: str) -> DataFrame:
    """Export one symbol's listings to ``output_root/coin`` and return its rank summary.

    If the symbol has no listings, the summary is empty and any existing export is left unchanged.
    """
    history = checkpoint(coin_history(listings, symbol))
    export_csv(history, f"{output_root}/coin", EXPORTED_COLUMNS, LISTING_ORDER)
    return rank_summary(history)


def coin_history(listings: DataFrame, symbol: str) -> DataFrame:
    """Return the listings that match ``symbol`` exactly, including those of other coins that share it."""
    return listings.filter(col("symbol") == symbol).select(*LISTING_ORDER, *COIN_FIELDS)


def skipped_pages(latest_pages: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Return each invalid page with its ``status``, and each date that has no pages as ``not_fetched``."""
    fetched_dates = latest_pages.select("snapshot_date").distinct()
    unfetched_dates = calendar.dates(latest_pages.sparkSession).join(
        fetched_dates, "snapshot_date", "left_anti"
    )
    invalid_pages = latest_pages.filter(col("status") != "ok").select(
        *PAGE_KEY, "status"
    )
    return invalid_pages.unionByName(
        unfetched_dates.withColumn("status", lit("not_fetched")),
        allowMissingColumns=True,
    )


def rows_per_snapshot(latest_pages: DataFrame) -> DataFrame:
    """Count the listings collected for each snapshot that has a valid page. The count may be 0."""
    valid_pages = latest_pages.filter(col("status") == "ok")
    return valid_pages.groupBy("snapshot_date").agg(
        F.sum("collected").alias("listing_rows")
    )


def preview(listings: DataFrame) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows of the export."""
    return listings.orderBy(LISTING_ORDER).limit(PREVIEW_ROWS).select(EXPORTED_COLUMNS)
