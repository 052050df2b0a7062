"""Queries that clean, validate, repair and transform candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.analytics import prices, quality
from wickwork.functions.keys import KLINES_PREFIX
from wickwork.operators import candles
from wickwork.plans.corrections import apply_candle_fixes, with_change_type
from wickwork.queries.shared import (
    landed,
    new_dataset,
    read_candles,
    read_minute_candles,
    read_prices,
    read_valid_trades,
)
from wickwork.session import materialize
from wickwork.sources import kline_files
from wickwork.sources.files import with_file_contents
from wickwork.sources.layouts import CANDLES
from wickwork.sources.tables import read_table


def clean_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candles with valid timestamps, deduplicated to the first row per series and minute."""
    return read_candles(spark, data_dir)


def kline_time_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find candles whose timestamp is not minute-aligned or falls outside their partition date."""
    return candles.find_time_violations(
        read_table(spark, data_dir, "klines"), strict=strict
    ).drop("close")


def check_kline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the object key, required columns and timestamps of each landed candle file."""
    files = kline_files.with_day_columns(read_table(spark, data_dir, "kline_files"))
    return kline_files.validate_files(files).select(
        "object_key", "status", "missing", "raw_rows"
    )


def read_kline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid files in a candle directory, casting their columns to a common schema."""
    with landed(spark, data_dir, "kline_files", KLINES_PREFIX) as landing_dir:
        files = with_file_contents(
            kline_files.list_kline_files(spark, landing_dir), landing_dir
        )
        return materialize(
            kline_files.extract_valid_candles(kline_files.validate_files(files)),
            "candles",
        )


def upsert_kline_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected closes, and return the stored candles with their change type."""
    dataset = new_dataset(spark, "candles", CANDLES)
    dataset.replace(read_candles(spark, data_dir))
    changes = apply_candle_fixes(dataset, read_table(spark, data_dir, "kline_fixes"))
    return with_change_type(dataset.read(), changes, candles.CANDLE_KEY)


def kline_day_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, duplicate, conflicting and retained raw rows in each daily file."""
    return quality.kline_day_quality(read_table(spark, data_dir, "klines"))


def kline_shape_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles with inconsistent prices or volumes, with the reason for each violation."""
    return quality.find_invalid_candles(
        candles.clean_candles(
            read_table(spark, data_dir, "klines"), candles.CANDLE_VALUES
        )
    )


def kline_fix_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days late candle fixes arrive, to tell when a day's returns can be treated as final."""
    return quality.fix_delays(
        read_candles(spark, data_dir), read_table(spark, data_dir, "kline_fixes")
    )


def kline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each one-minute series."""
    return quality.candle_gaps(read_minute_candles(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale price runs, where the close is unchanged for at least ten minutes."""
    return quality.stale_price_runs(read_prices(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that deviate by more than 3% from the median of the surrounding closes."""
    return quality.price_spikes(read_prices(spark, data_dir))


def reconcile_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the close of each longer-interval source candle with the one-minute series."""
    return quality.reconcile_intervals(read_candles(spark, data_dir))


def reconcile_trades_with_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and mismatches between candles and trades per symbol and day."""
    return quality.reconcile_trades_with_prices(
        read_prices(spark, data_dir), read_valid_trades(spark, data_dir)
    )


def repair_klines_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute closes, falling back to the minute's last trade where no valid candle exists."""
    return quality.repair_prices(
        read_prices(spark, data_dir), read_valid_trades(spark, data_dir)
    )


def resample_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute candles to 15-minute and 4-hour intervals."""
    return prices.resample(
        read_prices(spark, data_dir, "open", "high", "low", "volume")
    )


def fill_kline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes on a regular one-minute grid for up to 120 minutes."""
    return prices.fill_gaps(read_prices(spark, data_dir))


def trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time trailing returns, mean close and volatility for each minute."""
    return prices.trailing_features(read_prices(spark, data_dir))


def smoothed_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each symbol's full history."""
    return prices.smoothed_close(read_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered."""
    return prices.max_drawdown(read_prices(spark, data_dir))
