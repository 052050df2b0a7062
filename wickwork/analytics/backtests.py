"""Backtests for trading strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lead,
    product,
    row_number,
    try_divide,
    when,
)

from wickwork.functions.numbers import simple_return
from wickwork.functions.times import HOUR_MS
from wickwork.operators.shaping import join_summary
from wickwork.operators.timeline import close_at, with_nearby_closes
from wickwork.session import checkpoint


def momentum_backtest(
    prices: DataFrame, quantiles: int = 5, fee: float = 0.001
) -> DataFrame:
    """Backtest an equal-weighted long-short momentum strategy, rebalanced hourly.

    Symbols are split into ``quantiles`` by the past hour's return. The strategy goes long the top
    quantile and short the bottom one. Weights never depend on later candles (no look-ahead bias).

    Return one row per whole hour with any price, containing the gross return, the net return after
    the ``fee`` on turnover, and the ``equity`` from an initial capital of 1. A position with no price
    an hour later counts as ``unpriced`` and earns zero. The unpartitioned windows process only one
    row per hour.
    """
    hourly_df = with_nearby_closes(
        prices.filter(col("open_time") % HOUR_MS == 0), before=60, after=60
    )
    past_return = simple_return(close_at(-60), "close")
    forward_return = simple_return("close", close_at(60))
    hourly_df = hourly_df.select(
        "symbol", "open_time", past_return.alias("past"), forward_return.alias("ahead")
    )
    hour_window = Window.partitionBy("open_time")
    global_window = Window.orderBy("open_time")
    rank = row_number().over(hour_window.orderBy(desc("past"), "symbol"))
    num_candidates = count("past").over(hour_window)
    quantile_size = floor(num_candidates / quantiles)
    side = when(rank <= quantile_size, 1).when(
        rank.between(num_candidates - quantile_size + 1, num_candidates), -1
    )
    weighted_df = checkpoint(
        hourly_df.withColumn("weight", try_divide(side, quantile_size))
    )

    weight = col("weight")
    summary_df = weighted_df.groupBy("open_time").agg(
        count("past").alias("candidates"),
        count_if(weight.isNotNull() & col("ahead").isNull()).alias("unpriced"),
        F.sum(weight * col("ahead")).alias("gross_return"),
    )
    next_times_df = summary_df.select(
        "open_time", lead("open_time").over(global_window).alias("next_time")
    )
    positions_df = join_summary(
        weighted_df.dropna(subset="weight"),
        next_times_df,
        ["open_time"],
        spread_by="symbol",
    )
    orders_df = positions_df.select("open_time", "symbol", weight).union(
        positions_df.select("next_time", "symbol", -weight)
    )
    net_orders_df = orders_df.groupBy("open_time", "symbol").agg(
        F.abs(F.sum(weight)).alias("traded")
    )
    turnover_df = net_orders_df.groupBy("open_time").agg(
        F.sum("traded").alias("turnover")
    )
    return (
        summary_df.join(turnover_df, "open_time", "left")
        .fillna(0.0)
        .withColumn("net_return", col("gross_return") - fee * col("turnover"))
        .withColumn("equity", product(1 + col("net_return")).over(global_window))
    )
