"""Forward return statistics. Undefined returns are excluded rather than counted as 0."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    max_by,
    nullifzero,
    row_number,
    size,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.functions.keys import SYMBOL_DAY_KEYS
from wickwork.functions.numbers import simple_return, sketch_quantiles
from wickwork.functions.times import DAY_MINUTES, minute_of_day
from wickwork.operators.returns import (
    HORIZONS,
    MAX_HORIZON,
    observed_returns,
    return_matrix,
)
from wickwork.operators.shaping import evaluate_once
from wickwork.operators.timeline import closes_ahead, day_context, with_nearby_closes
from wickwork.session import get_partition_count

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.07% (99% confidence).
_SKETCH_SIZE = 4_096

_DRIFT_SCHEMA = pa.schema(
    {
        "symbol": "string",
        "file_date": "date32",
        "horizon": "int32",
        "observations": "int64",
        "previous_observations": "int64",
        "ks_distance": "float64",
    }
)


def horizon_stats(prices: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, range and positive share of returns per symbol and horizon.

    Each price's 120 returns are aggregated in the stage that generates them, so they are never shuffled.
    """
    forward_return = col("forward_return")
    return (
        observed_returns(prices, HORIZONS)
        .groupBy("symbol", "horizon")
        .agg(
            count("*").alias("observations"),
            avg(forward_return).alias("mean_return"),
            stddev_samp(forward_return).alias("stddev_return"),
            F.min(forward_return).alias("min_return"),
            F.max(forward_return).alias("max_return"),
            (count_if(forward_return > 0) / count("*")).alias("up_share"),
        )
    )


def return_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of returns across all symbols, per horizon."""
    sketches = (
        observed_returns(prices, HORIZONS)
        .groupBy("horizon")
        .agg(kll_sketch_agg_double("forward_return", _SKETCH_SIZE).alias("sketch"))
    )
    observations = kll_sketch_get_n_double("sketch").alias("observations")
    return sketches.select(
        "horizon", observations, *sketch_quantiles("sketch", RETURN_QUANTILES)
    )


def forward_extremes(prices: DataFrame, minutes: int = MAX_HORIZON) -> DataFrame:
    """Compute each price's maximum and minimum return within ``minutes``, and when each is first reached."""
    lookahead = evaluate_once(
        with_nearby_closes(prices, after=minutes), future=closes_ahead(minutes)
    )
    extremes = evaluate_once(
        lookahead, highest=array_max("future"), lowest=array_min("future")
    )
    return extremes.where(col("highest").isNotNull()).select(
        "symbol",
        "open_time",
        size(array_compact("future")).alias("future_minutes"),
        simple_return("close", "highest").alias("max_return"),
        simple_return("close", "lowest").alias("min_return"),
        array_position("future", col("highest")).cast("int").alias("minutes_to_max"),
        array_position("future", col("lowest")).cast("int").alias("minutes_to_min"),
    )


def barrier_touches(
    prices: DataFrame, barrier: float = 0.01, minutes: int = MAX_HORIZON
) -> DataFrame:
    """For each price, find the first close within ``minutes`` with an absolute return of at least ``barrier``.

    This is where a position with a stop-loss and take-profit would exit, which a fixed-horizon return
    does not capture. ``side`` is ``upper`` or ``lower``. If neither barrier is touched, it is ``none`` when
    every minute has a price, and ``incomplete`` when missing prices could mask a touch.
    """
    lookahead = evaluate_once(
        with_nearby_closes(prices, after=minutes), future=closes_ahead(minutes)
    )
    touch_flags = transform(
        "future",
        lambda future_close: F.abs(simple_return("close", future_close)) >= barrier,
    )
    touches = evaluate_once(
        lookahead,
        minutes_to_touch=nullifzero(array_position(touch_flags, True)).cast("int"),
    )
    touch_return = simple_return("close", get("future", col("minutes_to_touch") - 1))
    no_touch_label = when(size(array_compact("future")) == minutes, "none").otherwise(
        "incomplete"
    )
    side = (
        when(touch_return > 0, "upper")
        .when(touch_return < 0, "lower")
        .otherwise(no_touch_label)
    )
    return touches.select(
        *SYMBOL_DAY_KEYS,
        "open_time",
        "minutes_to_touch",
        touch_return.alias("touch_return"),
        side.alias("side"),
    )


def return_drift(prices: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the previous day's returns, per symbol, day and horizon.

    Each group holds two days of closes. Returns are computed and sorted within the group, so they are never shuffled.
    """

    def compute_distances(context: pa.Table) -> pa.Table:
        slots = context["slot"].to_numpy()
        closes = np.full(2 * DAY_MINUTES + MAX_HORIZON, np.nan)
        closes[slots] = context["close"].to_numpy()
        returns_by_day = (
            np.sort(return_matrix(closes, slots[slots // DAY_MINUTES == day]).T)
            for day in (0, 1)
        )
        rows = []
        for horizon, previous, current in zip(HORIZONS, *returns_by_day):
            previous = previous[~np.isnan(previous)]
            current = current[~np.isnan(current)]
            if len(previous) and len(current):
                rows.append(
                    (
                        horizon,
                        len(current),
                        len(previous),
                        _ks_distance(previous, current),
                    )
                )
        keys = context.select(SYMBOL_DAY_KEYS)[:1].to_pylist()[0]
        return pa.Table.from_pylist(
            [keys | dict(zip(_DRIFT_SCHEMA.names[2:], row)) for row in rows],
            _DRIFT_SCHEMA,
        )

    context = day_context(prices, before=DAY_MINUTES, after=MAX_HORIZON).select(
        *SYMBOL_DAY_KEYS, "slot", "close"
    )
    grouped = context.repartition(
        get_partition_count(prices.sparkSession), *SYMBOL_DAY_KEYS
    ).groupBy(SYMBOL_DAY_KEYS)
    return grouped.applyInArrow(compute_distances, from_arrow_schema(_DRIFT_SCHEMA))


def _ks_distance(first: np.ndarray, second: np.ndarray) -> float:
    """Return the KS distance of two sorted samples. Integer arithmetic gives exactly 0 for equal distributions."""
    pooled = np.concatenate([first, second])
    cdf_diffs = first.searchsorted(pooled, "right") * len(second) - second.searchsorted(
        pooled, "right"
    ) * len(first)
    return np.abs(cdf_diffs).max() / (len(first) * len(second))


def top_moves(prices: DataFrame, horizon: int = 60, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` symbols by largest absolute return, with one row per symbol."""
    abs_return = F.abs("forward_return")
    largest_move = max_by(
        struct("open_time", "forward_return"), struct(abs_return, -col("open_time"))
    )
    moves = (
        observed_returns(prices, [horizon])
        .groupBy(SYMBOL_DAY_KEYS)
        .agg(largest_move.alias("move"))
    )
    moves = moves.select(*SYMBOL_DAY_KEYS, "move.*")
    rank = row_number().over(
        Window.partitionBy("file_date").orderBy(abs_return.desc(), "symbol")
    )
    ranked = moves.select(
        "file_date", rank.alias("place"), "symbol", "open_time", "forward_return"
    )
    return ranked.where(col("place") <= top_n)


def cross_section_ranks(prices: DataFrame, horizon: int = 60) -> DataFrame:
    """Rank symbols by forward return within each minute. Each window partition has at most one row per symbol."""
    rank_window = Window.partitionBy("open_time").orderBy(desc("forward_return"))
    minute_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = observed_returns(prices, [horizon]).select(
        "symbol",
        "open_time",
        "forward_return",
        count("*").over(minute_window).alias("peers"),
        F.rank().over(rank_window).cast("bigint").alias("return_rank"),
        row_number().over(rank_window).alias("position"),
    )
    middle_return = when(
        (2 * col("position") - col("peers")).between(0, 2), col("forward_return")
    )
    return ranked.withColumn(
        "median_return", avg(middle_return).over(minute_window)
    ).drop("position")


def hourly_profile(prices: DataFrame) -> DataFrame:
    """Compute each symbol's mean absolute one-minute return per UTC hour and its ratio to the overall mean."""
    hourly_totals = (
        observed_returns(prices, [1])
        .groupBy(
            "symbol", (minute_of_day("open_time") / 60).cast("int").alias("utc_hour")
        )
        .agg(
            count("*").alias("observations"),
            F.sum(F.abs("forward_return")).alias("movement"),
        )
    )
    symbol_window = Window.partitionBy("symbol")
    hourly_mean = col("movement") / col("observations")
    overall_mean = F.sum("movement").over(symbol_window) / F.sum("observations").over(
        symbol_window
    )
    metrics = {
        "mean_abs_return": hourly_mean,
        "relative_activity": try_divide(hourly_mean, overall_mean),
    }
    return hourly_totals.withColumns(metrics).drop("movement")
