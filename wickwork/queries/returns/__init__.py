"""Queries that summarize forward returns and compare them across symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.analytics import backtests, comovement, prices, quality, signals
from wickwork.analytics import returns as statistics
from wickwork.operators import returns
from wickwork.queries.shared import read_minute_candles, read_prices, read_trades


def observed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed returns only, so that 0 always means an unchanged price rather than missing data."""
    observed = returns.observed_returns(
        read_prices(spark, data_dir), [1, 5, 15, 30, 60, 120]
    )
    return observed.select("symbol", "open_time", "horizon", "forward_return")


def zero_return_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish true zero returns from those caused by missing data, per symbol and horizon."""
    return quality.zero_return_causes(read_minute_candles(spark, data_dir))


def horizon_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return statistics at every horizon from 1 to 120 minutes."""
    return statistics.horizon_stats(read_prices(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of market-wide returns at each horizon."""
    return statistics.return_quantiles(read_prices(spark, data_dir))


def forward_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minute's maximum and minimum return over the next two hours, and when each occurs."""
    return statistics.forward_extremes(read_prices(spark, data_dir))


def barrier_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time and direction of the first 1% barrier touch within two hours after each minute."""
    return statistics.barrier_touches(read_prices(spark, data_dir))


def forward_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility over the next 15, 60 and 120 minutes for each minute."""
    return prices.forward_volatility(read_prices(spark, data_dir))


def top_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten symbols with the largest one-hour move on each day."""
    return statistics.top_moves(read_prices(spark, data_dir))


def cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by one-hour forward return at each minute."""
    return statistics.cross_section_ranks(read_prices(spark, data_dir))


def hourly_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the magnitude of each symbol's returns by UTC hour of day."""
    return statistics.hourly_profile(read_prices(spark, data_dir))


def signal_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well a minute's buying pressure predicts the return at each horizon."""
    return signals.signal_decay(
        read_prices(spark, data_dir), read_trades(spark, data_dir)
    )


def daily_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price impact of net buying per pair and day, as a measure of illiquidity."""
    return signals.price_impact(
        read_prices(spark, data_dir), read_trades(spark, data_dir)
    )


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's lead-lag correlation with the benchmark pair, at lags of up to five minutes."""
    return comovement.lead_lag(read_prices(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top three peers by return correlation."""
    return comovement.correlated_peers(read_prices(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components of their correlation graph."""
    return comovement.correlation_groups(read_prices(spark, data_dir))


def similar_return_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar paths from other symbols for each two-hour path of the benchmark pair."""
    return comovement.similar_paths(read_prices(spark, data_dir))


def return_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each symbol's return distribution at every horizon."""
    return statistics.return_drift(read_prices(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an hourly long-short momentum portfolio over all pairs, reporting turnover, fees and equity curve."""
    return backtests.momentum_backtest(read_prices(spark, data_dir))
