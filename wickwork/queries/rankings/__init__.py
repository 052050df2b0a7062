"""Queries over the weekly coin ranking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wickwork.analytics import rankings
from wickwork.operators import pages
from wickwork.operators.shaping import join_lookup
from wickwork.plans import rankings as jobs
from wickwork.queries.shared import read_listings, read_prices
from wickwork.session import checkpoint, new_scratch_path
from wickwork.sources.tables import read_table


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched page's validation status, including any failure reason, and its coin count."""
    return pages.decode_pages(read_table(spark, data_dir, "snapshot_pages")).drop(
        "listing"
    )


def snapshot_fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each snapshot date with its URL and whether it needs to be refetched."""
    return pages.build_fetch_manifest(
        pages.get_latest_pages(read_table(spark, data_dir, "snapshot_pages"))
    )


def rankings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and quote of each coin on every valid page, and export them as CSV."""
    return jobs.run_rankings(
        read_table(spark, data_dir, "snapshot_pages"), new_scratch_path(spark, "export")
    ).listings


def coin_summary_job(
    spark: SparkSession, data_dir: str, symbol: str = rankings.DEFAULT_COIN
) -> DataFrame:
    """Return one coin's rank summary and export its weekly history as CSV."""
    return jobs.run_coin_summary(
        read_table(spark, data_dir, "snapshot_pages"),
        new_scratch_path(spark, "export"),
        symbol,
    )


def rankings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one directory's exports after each of three refreshes: first fetches, all fetches, then failed fetches."""
    fetches = read_table(spark, data_dir, "snapshot_pages")
    export_dir = new_scratch_path(spark, "export")
    first_ids = fetches.groupBy("snapshot_date", "page_no").agg(
        F.min("fetch_id").alias("fetch_id")
    )
    failed_ids = pages.decode_pages(fetches).filter(col("status") != "ok")
    first_df, failed_df = (
        join_lookup(fetches, checkpoint(ids[["fetch_id"]]), ["fetch_id"])
        for ids in (first_ids, failed_ids)
    )
    runs = [
        jobs.refresh_exports(run_fetches, export_dir).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, run_fetches in enumerate([first_df, fetches, failed_df], start=1)
    ]
    return reduce(DataFrame.union, runs)


def coin_history(
    spark: SparkSession, data_dir: str, symbol: str = rankings.DEFAULT_COIN
) -> DataFrame:
    """Return one coin's weekly ranks and quotes."""
    return jobs.coin_history(read_listings(spark, data_dir), symbol)


def listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coins collected for each snapshot that has a valid page."""
    return jobs.rows_per_snapshot(
        pages.get_latest_pages(read_table(spark, data_dir, "snapshot_pages"))
    )


def preview_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the ranking export."""
    return jobs.preview(read_listings(spark, data_dir))


def rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's best, worst and median rank, and its share of weeks in the top 10 and top 20."""
    return rankings.rank_summary(read_listings(spark, data_dir))


def weekly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's weekly rank change and its one-week and four-week forward returns."""
    return rankings.weekly_changes(read_listings(spark, data_dir))


def rank_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's contiguous periods in a rank band: top 10, top 20 or below."""
    return rankings.band_history(read_listings(spark, data_dir))


def rank_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-week and four-week transition probabilities between rank bands."""
    return rankings.band_transitions(read_listings(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly total market cap and the top coins' share of it."""
    return rankings.market_concentration(read_listings(spark, data_dir))


def symbol_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that map to multiple coin names and therefore distort per-symbol statistics."""
    return rankings.name_conflicts(read_listings(spark, data_dir))


def returns_by_rank_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize one-hour forward returns by rank band, using the ranking known before each day."""
    return rankings.returns_by_band(
        read_prices(spark, data_dir), read_listings(spark, data_dir)
    )


def top20_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted index of the top 20 coins, rebalanced weekly."""
    return rankings.value_weighted_index(read_listings(spark, data_dir))


def snapshot_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate ranks per snapshot, which indicate missing pages and duplicate coins."""
    return rankings.rank_coverage(read_listings(spark, data_dir))


def reconcile_ranking_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each coin's quoted price against its pair's range of closes that day, and report the deviation."""
    return rankings.reconcile_quotes(
        read_prices(spark, data_dir), read_listings(spark, data_dir)
    )
