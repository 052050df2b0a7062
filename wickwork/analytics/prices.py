"""Time series derived from one-minute prices: resampling, gap filling, rolling windows and drawdowns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
)

from wickwork.functions.keys import SYMBOL_DAY_KEYS
from wickwork.functions.numbers import finite_or_null, simple_return
from wickwork.functions.times import (
    DAY_MS,
    MINUTE_MS,
    floor_time,
    utc_date,
    whole_minutes,
)
from wickwork.operators.sequences import find_gaps, with_running_maxima
from wickwork.operators.smoothing import (
    pack_daily_values,
    running_averages,
    with_opening_averages,
)
from wickwork.operators.timeline import day_context, in_own_day
from wickwork.session import checkpoint

RESAMPLED_MINUTES = {"15m": 15, "4h": 240}


def resample(
    prices: DataFrame, intervals: Mapping[str, int] = RESAMPLED_MINUTES
) -> DataFrame:
    """Resample one-minute OHLCV bars to each of ``intervals``."""
    buckets = [
        struct(
            lit(name).alias("bar_interval"),
            floor_time("open_time", minutes * MINUTE_MS).alias("bucket"),
        )
        for name, minutes in intervals.items()
    ]
    bars_df = (
        prices.select("*", inline(array(*buckets)))
        .groupBy("symbol", "bar_interval", "bucket")
        .agg(
            min_by(finite_or_null("open"), "open_time").alias("open"),
            F.max(finite_or_null("high")).alias("high"),
            F.min(finite_or_null("low")).alias("low"),
            max_by("close", "open_time").alias("close"),
            F.sum(finite_or_null("volume")).alias("volume"),
            count("*").alias("minutes"),
        )
    )
    return bars_df.withColumnRenamed("bucket", "open_time")


def fill_gaps(prices: DataFrame, max_age_minutes: int = 120) -> DataFrame:
    """Forward-fill missing minutes between prices with the last close, for up to ``max_age_minutes``."""
    gaps_df = find_gaps(
        prices,
        ["symbol"],
        "open_time",
        MINUTE_MS,
        block=floor_time("open_time", DAY_MS),
    )
    missing_ms = col("after.open_time") - col("before.open_time") - MINUTE_MS
    ages = sequence(
        lit(1), whole_minutes(least(missing_ms, lit(max_age_minutes * MINUTE_MS)))
    )
    filled_df = gaps_df.withColumn("age_minutes", explode(ages)).select(
        "symbol",
        (col("before.open_time") + col("age_minutes").cast("bigint") * MINUTE_MS).alias(
            "open_time"
        ),
        "before.close",
        "age_minutes",
    )
    return prices.withColumn("age_minutes", lit(0)).unionByName(filled_df)


def trailing_features(
    prices: DataFrame, window_minutes: int = 60, lags: Sequence[int] = (5, 60)
) -> DataFrame:
    """Compute trailing returns, mean close and realized volatility for each minute, without look-ahead."""
    window = _minute_window().rangeBetween(1 - window_minutes, 0)
    features = {
        **{f"past_return_{lag}m": _past_return(lag) for lag in lags},
        "window_minutes": count("*").over(window).cast("int"),
        "mean_close": avg("close").over(window),
        "volatility": sqrt(F.sum("squared_step").over(window)),
    }
    # The oldest return in the window needs the close from one minute before the window starts.
    lookback_minutes = max([window_minutes, *lags])
    context_df = _with_squared_returns(day_context(prices, before=lookback_minutes))
    return (
        context_df.withColumns(features)
        .filter(in_own_day(lookback_minutes))
        .select("symbol", "open_time", *features)
    )


def forward_volatility(
    prices: DataFrame, horizons: Sequence[int] = (15, 60, 120)
) -> DataFrame:
    """Compute the forward realized volatility of each price over each of ``horizons``, given in minutes.

    Volatility is the square root of the sum of squared one-minute returns within the horizon. A missing
    minute would understate it, so it is null unless every return in the horizon was observed.
    """

    def compute_volatility(horizon: int) -> Column:
        window = _minute_window().rangeBetween(1, horizon)
        return when(
            count("squared_step").over(window) == horizon,
            sqrt(F.sum("squared_step").over(window)),
        )

    labels = {
        f"volatility_{horizon}m": compute_volatility(horizon) for horizon in horizons
    }
    context_df = _with_squared_returns(day_context(prices, after=max(horizons)))
    return (
        context_df.withColumns(labels)
        .filter(in_own_day())
        .select("symbol", "open_time", *labels)
    )


def smoothed_close(
    prices: DataFrame, fast_span: int = 12, slow_span: int = 120
) -> DataFrame:
    """Compute fast and slow exponential moving averages over each symbol's full history, one step per price."""
    decays = 1 - 2 / (np.array([fast_span, slow_span]) + 1)

    @arrow_udf("array<struct<ema_fast: double, ema_slow: double>>")
    def compute_emas(daily_closes: pa.Array, initial_emas: pa.Array) -> pa.Array:
        daily_emas = [
            running_averages(
                closes.values.to_numpy(), decays, initial.values.to_numpy()
            )[:, 1:]
            for closes, initial in zip(daily_closes, initial_emas)
        ]
        averages = pa.StructArray.from_arrays(
            list(np.hstack(daily_emas)), names=["ema_fast", "ema_slow"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, daily_closes)]), averages
        )

    first_close = first("first_value").over(
        Window.partitionBy("symbol").orderBy("file_date")
    )
    daily_df = checkpoint(
        pack_daily_values(
            prices.withColumn("file_date", utc_date("open_time")), col("close")
        )
    )
    daily_df = with_opening_averages(daily_df, decays, seed=first_close)
    minute_structs = arrays_zip(
        col("times").alias("open_time"),
        col("values").alias("close"),
        compute_emas("values", "opening").alias("averages"),
    )
    return daily_df.select("symbol", inline(minute_structs)).select(
        "symbol", "open_time", "close", "averages.*"
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery times."""
    # Negate the timestamp so the maximum struct is the earliest among tied peaks or drawdowns.
    tie_breaker = (-col("open_time")).alias("earliness")
    blocks_df = prices.withColumn("block", floor_time("open_time", DAY_MS))
    running_peaks_df = with_running_maxima(
        blocks_df, ["symbol"], ["open_time"], peak=struct("close", tie_breaker)
    )

    # A drawdown recovers at the next close that equals the running peak, on the same day or a later one.
    time_at_peak = when(col("close") == col("peak.close"), col("open_time"))
    intraday_desc_window = Window.partitionBy("symbol", "block").orderBy(
        desc("open_time")
    )
    drawdown = struct(
        ((col("peak.close") - col("close")) / col("peak.close")).alias("drawdown"),
        tie_breaker,
        (-col("peak.earliness")).alias("peak_time"),
        F.min(time_at_peak)
        .over(intraday_desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("recovery_today"),
    )
    daily_df = running_peaks_df.withColumn("fall", drawdown).groupBy("symbol", "block")
    daily_df = daily_df.agg(
        F.max("fall").alias("fall"), F.min(time_at_peak).alias("first_at_peak")
    )

    later_days_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recovery_df = daily_df.withColumn(
        "recovery",
        coalesce("fall.recovery_today", F.min("first_at_peak").over(later_days_window)),
    )
    worst_drawdown = F.max("fall")
    return recovery_df.groupBy("symbol").agg(
        worst_drawdown["drawdown"].alias("max_drawdown"),
        worst_drawdown["peak_time"].alias("peak_time"),
        (-worst_drawdown["earliness"]).alias("trough_time"),
        max_by("recovery", "fall").alias("recovery_time"),
    )


def _minute_window() -> WindowSpec:
    return Window.partitionBy(*SYMBOL_DAY_KEYS).orderBy("slot")


def _past_return(minutes: int) -> Column:
    return simple_return(
        first("close").over(_minute_window().rangeBetween(-minutes, -minutes)), "close"
    )


def _with_squared_returns(context_df: DataFrame) -> DataFrame:
    return context_df.withColumn("squared_step", F.pow(_past_return(1), 2))
