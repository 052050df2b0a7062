"""Per-minute anomaly detection against each trading pair's baseline."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    when,
)

from wickwork.functions.numbers import is_false_or_null, sum_where
from wickwork.functions.times import MINUTE_MS
from wickwork.operators.sequences import with_running_maxima
from wickwork.operators.shaping import join_summary
from wickwork.operators.timeline import close_at, with_nearby_closes
from wickwork.operators.trades import is_buy, notional, trade_minute
from wickwork.session import checkpoint

# Lower bound on each signal's spread, so that tiny deviations are not flagged for pairs with
# near-zero variance. stuck_close is in minutes; the others are on a log scale.
_MIN_SPREAD = {
    "trade_burst": 0.5,
    "turnover_surge": 0.5,
    "one_sided_flow": 0.5,
    "wide_range": 0.0005,
    "off_candle": 0.0005,
    "close_jump": 0.0005,
    "stuck_close": 1.0,
}
# These signals are price ratios, so they are comparable across pairs.
_PRICE_SIGNALS = ("wide_range", "off_candle", "close_jump")
# Z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816


def score_minute_anomalies(
    prices: DataFrame, trades: DataFrame, threshold: float = 6.0, min_minutes: int = 30
) -> DataFrame:
    """Compute an anomaly score for every minute with a price or trade, and report the triggering signal.

    Three signals indicate manipulation: trade count, turnover and absolute net flow. Four indicate
    feed faults: the range of trade prices, their distance from the candle close, the change from
    the previous close, and how long the close has been unchanged.

    Each signal gets a robust z-score relative to the pair's median, so outliers cannot mask
    themselves by skewing the baseline. A run of equal closes contributes a single observation, its
    total length, to that baseline. If a pair has fewer than ``min_minutes`` observations of a price
    signal, the median baseline across pairs is used instead. The other signals depend on the pair's
    size, so they have no fallback and are not scored.
    """
    signals = checkpoint(_compute_signals(prices, trades))
    sample_cols = {name: name for name in _MIN_SPREAD} | {"stuck_close": "finished_run"}
    baseline_aggs = [
        when(
            count(column) >= min_minutes, percentile_approx(column, [0.5, 0.9], 2_000)
        ).alias(f"{name}_normal")
        for name, column in sample_cols.items()
    ]
    baselines = _with_typical_price_profile(
        checkpoint(signals.groupBy("symbol").agg(*baseline_aggs))
    )
    with_baselines = join_summary(signals, baselines, ["symbol"], spread_by="open_time")
    scored = with_baselines.withColumns(
        {name: _robust_z_score(name) for name in _MIN_SPREAD}
    )
    strongest = _strongest_signal(_MIN_SPREAD)
    return scored.select(
        "symbol",
        "open_time",
        "trade_count",
        "notional",
        *(col(name).alias(f"{name}_score") for name in _MIN_SPREAD),
        greatest(strongest["score"], lit(0.0)).alias("score"),
        when(strongest["score"] > threshold, strongest["signal"]).alias("reason"),
    ).withColumn("is_unusual", col("reason").isNotNull())


def _compute_signals(prices: DataFrame, trades: DataFrame) -> DataFrame:
    candles = _with_flat_price_runs(prices)
    trade_stats = trades.groupBy("symbol", trade_minute()).agg(
        count("*").alias("trade_count"),
        F.sum(notional()).alias("notional"),
        sum_where(is_buy(), notional()).alias("bought"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    log_low = log("low")
    log_high = log("high")
    log_close = log("close")
    return candles.join(trade_stats, ["symbol", "open_time"], "full").select(
        "symbol",
        "open_time",
        coalesce("trade_count", lit(0)).alias("trade_count"),
        coalesce("notional", lit(0)).alias("notional"),
        log("trade_count").alias("trade_burst"),
        log1p("notional").alias("turnover_surge"),
        log1p(F.abs(2 * col("bought") - col("notional"))).alias("one_sided_flow"),
        (log_high - log_low).alias("wide_range"),
        greatest(log_high - log_close, log_close - log_low).alias("off_candle"),
        F.abs(log_close - log("previous")).alias("close_jump"),
        "stuck_close",
        "finished_run",
    )


def _with_flat_price_runs(prices: DataFrame) -> DataFrame:
    """Add the ``previous`` close and ``stuck_close``, the number of minutes the close has been unchanged.

    ``finished_run`` holds the same duration, but only on the last row of each run.
    """
    open_time = col("open_time")
    close = col("close")
    adjacent_closes = close_at(-1).alias("previous"), close_at(1).alias("following")
    candles = with_nearby_closes(prices, before=1, after=1)
    candles = checkpoint(
        candles.select(
            "symbol",
            col("file_date").alias("block"),
            open_time,
            close,
            *adjacent_closes,
        )
    )
    changed_at = when(is_false_or_null(col("previous") == close), open_time)
    run_minutes = (open_time - col("run_start")) / MINUTE_MS
    return with_running_maxima(
        candles, ["symbol"], ["open_time"], run_start=changed_at
    ).withColumns(
        {
            "stuck_close": run_minutes,
            "finished_run": when(
                is_false_or_null(col("following") == close), run_minutes
            ),
        }
    )


def _with_typical_price_profile(baselines: DataFrame) -> DataFrame:
    baseline_cols = [f"{signal}_normal" for signal in _PRICE_SIGNALS]
    medians = {
        name: array(*(percentile_approx(col(name)[i], 0.5) for i in (0, 1)))
        for name in baseline_cols
    }
    fallback = baselines.agg(
        struct(*(median.alias(name) for name, median in medians.items()))
    ).scalar()
    return baselines.withColumns(
        {name: coalesce(name, fallback[name]) for name in baseline_cols}
    )


def _robust_z_score(signal: str) -> Column:
    median = col(f"{signal}_normal")[0]
    p90 = col(f"{signal}_normal")[1]
    return (col(signal) - median) / greatest(
        (p90 - median) / _NORMAL_P90, lit(_MIN_SPREAD[signal])
    )


def _strongest_signal(signals: Iterable[str]) -> Column:
    return greatest(
        *(
            struct(col(name).alias("score"), lit(name).alias("signal"))
            for name in signals
        )
    )
