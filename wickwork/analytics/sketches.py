"""Approximate trade statistics from mergeable sketches, whose size does not grow with a symbol's trade count.

Trades must be valid and deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    lit,
    unix_date,
    xxhash64,
)

from wickwork.functions.keys import SYMBOL_DAY_KEYS
from wickwork.functions.numbers import sketch_quantiles
from wickwork.operators.trades import notional

SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# KLL: about 15 KB per sketch, with a rank error below 0.5% (99% confidence) after any number of merges.
_QUANTILE_SKETCH_SIZE = 600
# HyperLogLog: 2^14 registers, for a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Frequent items: overestimates a count by less than 0.1% of the symbol's trades and never underestimates.
_TRACKED_QUANTITIES = 4_096


def daily_size_summaries(trades: DataFrame) -> DataFrame:
    """Build a quantile ``sketch`` of trade notionals per symbol and day."""
    return trades.groupBy(SYMBOL_DAY_KEYS).agg(
        kll_sketch_agg_double(notional(), _QUANTILE_SKETCH_SIZE).alias("sketch")
    )


def size_quantiles(summaries: DataFrame) -> DataFrame:
    """Merge the given daily sketches and return each symbol's trade count and size quantiles."""
    merged = summaries.groupBy("symbol").agg(
        kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    trade_count = kll_sketch_get_n_double("sketch").alias("trade_count")
    return merged.select(
        "symbol", trade_count, *sketch_quantiles("sketch", SIZE_QUANTILES)
    )


def price_levels(trades: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate each symbol's distinct price count per day and over a rolling window of ``trailing_days``."""
    daily_sketches = trades.groupBy(SYMBOL_DAY_KEYS).agg(
        count("*").alias("trade_count"),
        hll_sketch_agg(xxhash64("price"), _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("file_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return daily_sketches.select(
        *SYMBOL_DAY_KEYS,
        "trade_count",
        hll_sketch_estimate("sketch").alias("day_levels"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias("week_levels"),
    )


def frequent_sizes(trades: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Find heavy hitters: quantities estimated to make up at least ``1 / one_in_n`` of a symbol's trades."""
    max_items_tracked = max(_TRACKED_QUANTITIES, 40 * one_in_n)
    top_k = call_function(
        "approx_top_k", col("quantity"), lit(2 * one_in_n), lit(max_items_tracked)
    )
    symbol_stats = trades.groupBy("symbol").agg(
        count("*").alias("symbol_trades"), top_k.alias("leaders")
    )
    counts = symbol_stats.select(
        "symbol",
        "symbol_trades",
        inline("leaders").alias("quantity", "estimated_count"),
    )
    heavy_hitters = counts.filter(
        col("estimated_count") * one_in_n >= col("symbol_trades")
    )
    return heavy_hitters.select(
        "symbol", "quantity", "symbol_trades", "estimated_count"
    )
