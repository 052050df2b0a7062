"""Queries that parse, validate, compact and summarize trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.analytics import quality, sketches, trades
from wickwork.operators.trades import TRADE_KEY, parse_trade_lines
from wickwork.plans import corrections
from wickwork.queries.shared import new_dataset, read_trades, read_valid_trades
from wickwork.sources.layouts import SIZE_SKETCHES, TRADES
from wickwork.sources.tables import read_table


def normalize_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse captured CSV lines into typed columns, with a rejection reason for each invalid line."""
    return parse_trade_lines(read_table(spark, data_dir, "trade_lines"))


def check_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored trade's UTC date matches its partition date, and report the dates found."""
    return quality.check_trade_dates(read_table(spark, data_dir, "agg_trades"))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing trades from gaps in each symbol's trade ID sequence."""
    return quality.trade_id_gaps(read_table(spark, data_dir, "agg_trades"))


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored trades into sorted daily files, dropping duplicate and invalid rows."""
    dataset = new_dataset(spark, "trades", TRADES)
    corrections.compact_trades(dataset, read_table(spark, data_dir, "agg_trades"))
    return dataset.read()


def merge_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the captured lines into the cleaned trades, and return each trade with its change type."""
    dataset = new_dataset(spark, "trades", TRADES)
    dataset.replace(read_valid_trades(spark, data_dir), distinct=True)
    changes = corrections.merge_trade_lines(
        dataset, read_table(spark, data_dir, "trade_lines")
    )
    return corrections.with_change_type(dataset.read(), changes, TRADE_KEY)


def minute_trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into per-minute features: prices, volume, buying pressure and trade frequency."""
    return trades.minute_features(read_valid_trades(spark, data_dir))


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily turnover, typical trade size and market share."""
    return trades.daily_summary(read_valid_trades(spark, data_dir))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the taker's markouts one second, one minute and 15 minutes after each trade."""
    return trades.markouts(read_valid_trades(spark, data_dir))


def rolling_trade_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-minute volume-weighted average price (VWAP) at each trade."""
    return trades.rolling_vwap(read_valid_trades(spark, data_dir))


def notional_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each pair's trades into bars of roughly equal notional value rather than equal duration."""
    return trades.notional_bars(read_valid_trades(spark, data_dir))


def taker_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that swept multiple price levels, with the taker's slippage."""
    return trades.sweeps(read_valid_trades(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's trade-size quantiles using only stored daily sketches."""
    summaries = new_dataset(spark, "size-summaries", SIZE_SKETCHES)
    summaries.replace(sketches.daily_size_summaries(read_trades(spark, data_dir)))
    return sketches.size_quantiles(summaries.read())


def approx_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's distinct count of trade prices, per day and over the trailing week."""
    return sketches.price_levels(read_trades(spark, data_dir))


def frequent_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair's unusually frequent order sizes, a sign of automated trading."""
    return sketches.frequent_sizes(read_trades(spark, data_dir))
