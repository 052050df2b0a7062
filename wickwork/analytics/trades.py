"""Bars, features and per-trade metrics.

Every function takes validated trades and counts replayed duplicates once. No window partition covers
an entire symbol or symbol-day, so a skewed symbol is spread over as many tasks as it has trade blocks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitmap_count,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from wickwork.functions.keys import SYMBOL_DAY_KEYS
from wickwork.functions.numbers import simple_return, sum_where
from wickwork.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_time,
    minute_of_day,
)
from wickwork.operators.crowding import (
    MAX_BLOCK_ROWS,
    transform_ordered_blocks,
    compute_block_stats,
    with_point_in_time_measures,
    with_previous_in_minute,
)
from wickwork.operators.medians import exact_median
from wickwork.operators.sequences import with_running_sums
from wickwork.operators.shaping import join_summary
from wickwork.operators.timeline import in_own_block, replicate_to_overlapping_blocks
from wickwork.operators.trades import TRADE_KEY, TRADE_ORDER, is_buy, notional
from wickwork.session import ScratchDirectory, checkpoint

MARKOUT_DELAYS_MS = {
    "markout_1s": SECOND_MS,
    "markout_1m": MINUTE_MS,
    "markout_15m": 15 * MINUTE_MS,
}


def ohlc_aggregates(position_col: str | None = None) -> list[Column]:
    """Return ``open``, ``high``, ``low`` and ``close`` aggregates, using trade order rather than arrival order.

    If the trades already have a row number in that order, pass it as ``position_col`` to avoid a sort.
    """
    sort_key = struct(*TRADE_ORDER) if position_col is None else col(position_col)
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
    ]


def activity_aggregates() -> list[Column]:
    """Return ``trade_count``, ``volume``, ``vwap`` and ``buy_share`` (by volume) aggregates."""
    volume = F.sum("quantity")
    return [
        count("*").alias("trade_count"),
        volume.alias("volume"),
        (F.sum(notional()) / volume).alias("vwap"),
        (sum_where(is_buy(), "quantity") / volume).alias("buy_share"),
    ]


def minute_features(
    trades: DataFrame, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Compute price, volume, buy pressure and trade frequency features for each symbol-minute with trades."""
    return (
        with_previous_in_minute(trades, max_block_rows)
        .groupBy("symbol", "open_time")
        .agg(
            *ohlc_aggregates("position"),
            *activity_aggregates(),
            (F.max("quantity") / F.sum("quantity")).alias("largest_share"),
            count_if(col("price") != col("previous.price")).alias("price_changes"),
            F.max(col("transact_time") - col("previous.transact_time")).alias(
                "longest_pause_ms"
            ),
        )
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Compute daily turnover, exact median trade notional and market share for each symbol."""
    turnover = F.sum("notional")
    daily_aggs = [
        count("*").alias("trade_count"),
        bitmap_count(bitmap_construct_agg("minute")).alias("active_minutes"),
        turnover.alias("notional"),
        (turnover / F.sum("quantity")).alias("vwap"),
        try_divide(sum_where(is_buy(), "notional"), turnover).alias("buy_share"),
    ]
    derived_cols = {"notional": notional(), "minute": minute_of_day("transact_time")}
    trade_sizes = (
        trades.distinct().withColumns(derived_cols).drop(*TRADE_ORDER, "price")
    )
    # The median takes two passes. Materialize only the needed columns to avoid reshuffling the trades for each pass.
    with ScratchDirectory(trades.sparkSession, "trade-sizes") as scratch:
        daily_stats = checkpoint(
            exact_median(
                scratch.store(trade_sizes),
                SYMBOL_DAY_KEYS,
                "notional",
                spread_by="minute",
                beside=daily_aggs,
            )
        )
    market_notional = F.sum("notional").over(Window.partitionBy("file_date"))
    return daily_stats.select(
        *SYMBOL_DAY_KEYS,
        "trade_count",
        "active_minutes",
        "notional",
        "vwap",
        col("median").alias("median_notional"),
        "buy_share",
        try_divide("notional", market_notional).alias("market_share"),
    )


def markouts(
    trades: DataFrame,
    delays_ms: Mapping[str, int] = MARKOUT_DELAYS_MS,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Compute each trade's taker-side return after each delay, or null if that is past the symbol's last trade."""
    trade_time = col("transact_time")
    block_window = Window.partitionBy("symbol", "block")
    block_stats = compute_block_stats(trades, HOUR_MS, max_block_rows)

    def with_forward_prices(ticks: DataFrame) -> DataFrame:
        """Add the last price as of each delay, using an expanding frame so each block takes a single pass."""
        is_last_in_ms = (
            ~lead(trade_time)
            .over(block_window.orderBy(*TRADE_ORDER))
            .eqNullSafe(trade_time)
        )
        last_price = last("settled", ignorenulls=True)
        forward_prices = {
            name: last_price.over(
                block_window.orderBy(trade_time).rangeBetween(
                    Window.unboundedPreceding, delay_ms
                )
            )
            for name, delay_ms in delays_ms.items()
        }
        return (
            replicate_to_overlapping_blocks(
                ticks, "transact_time", HOUR_MS, after_ms=max(delays_ms.values())
            )
            .transform(block_stats.once_per_block)
            .withColumn("settled", when(is_last_in_ms, col("price")))
            .withColumns(forward_prices)
            .filter(in_own_block("transact_time", HOUR_MS))
        )

    def compute_markout(name: str, delay_ms: int) -> Column:
        taker_return = when(is_buy(), 1).otherwise(-1) * simple_return("price", name)
        return when(trade_time + delay_ms <= col("last_time"), taker_return).alias(name)

    priced_trades = with_point_in_time_measures(block_stats, with_forward_prices)
    return join_summary(
        priced_trades, block_stats.symbols, ["symbol"], spread_by="agg_trade_id"
    ).select(
        *TRADE_KEY,
        trade_time,
        *(compute_markout(name, delay_ms) for name, delay_ms in delays_ms.items()),
    )


def rolling_vwap(
    trades: DataFrame,
    window_ms: int = 5 * MINUTE_MS,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Compute trade count, volume and VWAP over the trailing window ending at each trade.

    A sliding frame would re-aggregate all of its rows for every trade. With blocks the same length as
    the window, each window is a prefix of the current block plus a suffix of the previous one. Each
    trade is therefore replicated to the next block at the same offset, and two running sums give every
    window in linear time, without the floating-point cancellation caused by subtracting prefix sums.
    """
    block_start = floor_time("transact_time", window_ms)
    is_own_block = in_own_block("transact_time", window_ms)
    block_window = Window.partitionBy("symbol", "block")
    prefix_frame = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_frame = block_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    block_stats = compute_block_stats(trades, window_ms, max_block_rows)

    def window_sum(value: Column) -> Column:
        return F.sum(when(is_own_block, value)).over(prefix_frame) + coalesce(
            F.sum(when(~is_own_block, value)).over(suffix_frame), lit(0)
        )

    def with_window_sums(ticks: DataFrame) -> DataFrame:
        sum_cols = {
            "window_trades": "trade_count",
            "window_volume": "quantity",
            "turnover": "notional",
        }
        return (
            ticks.withColumn("offset", col("transact_time") - block_start)
            .withColumn("block", explode(array(block_start, block_start + window_ms)))
            .transform(block_stats.once_per_block)
            .withColumns(
                {
                    output_col: window_sum(col(input_col))
                    for output_col, input_col in sum_cols.items()
                }
            )
            .filter(is_own_block)
        )

    rolling_sums = with_point_in_time_measures(block_stats, with_window_sums)
    vwap = (col("turnover") / col("window_volume")).alias("vwap")
    return rolling_sums.select(
        *TRADE_KEY, "transact_time", "window_trades", "window_volume", vwap
    )


def notional_bars(
    trades: DataFrame, bar_units: int = 50_000, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Group each symbol's trades into bars of about ``bar_units`` of turnover, without splitting a trade.

    Each trade's notional is floored to an integer, so the running total is exact in any summation order.
    """

    def with_running_totals(blocks: DataFrame) -> DataFrame:
        trades_with_units = blocks.withColumn("units", floor(notional()))
        return with_running_sums(
            trades_with_units,
            ["symbol"],
            TRADE_ORDER,
            units_so_far=col("units"),
            position=lit(1),
        )

    running_totals = transform_ordered_blocks(
        trades, 15 * MINUTE_MS, with_running_totals, max_block_rows
    )
    bar_no = call_function("div", col("units_so_far") - col("units"), lit(bar_units))
    return running_totals.groupBy("symbol", bar_no.alias("bar_no")).agg(
        F.min("transact_time").alias("start_time"),
        F.max("transact_time").alias("end_time"),
        *ohlc_aggregates("position"),
        count("*").alias("trade_count"),
        F.sum("units").alias("units"),
    )


def sweeps(trades: DataFrame) -> DataFrame:
    """Detect order book sweeps: same-side trades in the same millisecond at multiple price levels.

    ``slippage`` is how much worse the VWAP was for the taker than the best price, as a fraction.
    """
    grouped_trades = trades.distinct().groupBy(
        "symbol", "transact_time", "is_buyer_maker"
    )
    orders = grouped_trades.agg(
        count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.sum(notional()).alias("notional"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    vwap = col("notional") / col("volume")
    slippage = when(is_buy(), simple_return("low", vwap)).otherwise(
        -simple_return("high", vwap)
    )
    return orders.filter(col("low") < col("high")).withColumn("slippage", slippage)
