"""Skew handling for transformations that depend on trade order.

A symbol's trades in a short time block usually fit in one task. A single shuffle by block then
serves both to deduplicate and to sort. But the number of trades in a minute, or even a millisecond,
is unbounded. So block sizes are counted first, and only symbols with an oversized block take a
slower path, which deduplicates map-side before any shuffle and keeps every group bounded.
Both paths give the same result, and each trade is read twice: once for counting, once for processing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
)

from wickwork.functions.times import MINUTE_MS, floor_time
from wickwork.operators.sequences import with_running_sums
from wickwork.operators.shaping import collect_distinct_values, tasks_for_rows
from wickwork.operators.trades import TRADE_ORDER, notional, trade_minute
from wickwork.session import checkpoint, materialize

MAX_BLOCK_ROWS = 4_000_000
# Oversized blocks are split into chunks of the row limit divided by this, to balance the load across tasks.
_CHUNKS_PER_BLOCK = 16
_LANES = 4_096

Transform = Callable[[DataFrame], DataFrame]


class BlockStats(NamedTuple):
    """Valid trades including duplicates, each symbol's ``last_time``, and the symbols with an oversized block."""

    trades: DataFrame
    symbols: DataFrame
    crowded: list[str]
    max_rows: int
    tasks: int

    def once_per_block(self, df: DataFrame, block_col: str = "block") -> DataFrame:
        """Repartition by symbol and ``block_col`` and deduplicate. A window over these keys needs no further shuffle.

        The number of ``tasks`` scales with the trade count, so memory use per task stays constant.
        """
        return df.repartition(self.tasks, "symbol", block_col).distinct()

    def route(
        self, regular_transform: Transform, skewed_transform: Transform
    ) -> DataFrame:
        if not self.crowded:
            return regular_transform(self.trades)
        is_skewed = col("symbol").isin(self.crowded)
        regular_df = regular_transform(self.trades.filter(~is_skewed))
        return regular_df.union(
            skewed_transform(self.trades.filter(is_skewed).distinct()).select(
                regular_df.columns
            )
        )


def compute_block_stats(
    trades: DataFrame, block_ms: int, max_rows: int = MAX_BLOCK_ROWS
) -> BlockStats:
    """Count the rows per block in one pass. At most one symbol per ``max_rows`` trades can be skewed."""
    blocks = trades.groupBy("symbol", floor_time("transact_time", block_ms))
    blocks = blocks.agg(
        count("*").alias("rows"), F.max("transact_time").alias("last_time")
    )
    max_aggs = (F.max(name).alias(name) for name in ("rows", "last_time"))
    symbol_stats = checkpoint(
        blocks.groupBy("symbol").agg(*max_aggs, F.sum("rows").alias("all_rows"))
    )
    num_tasks = tasks_for_rows(
        trades.sparkSession, symbol_stats.agg(F.sum("all_rows")).first()[0] or 0
    )
    skewed_symbols = collect_distinct_values(
        symbol_stats.filter(col("rows") > max_rows), "symbol"
    )
    return BlockStats(
        trades,
        symbol_stats.drop("rows", "all_rows"),
        skewed_symbols,
        max_rows,
        num_tasks,
    )


def transform_ordered_blocks(
    trades: DataFrame,
    block_ms: int,
    transform: Transform,
    max_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Apply ``transform`` to distinct trades whose ``block`` ascends in trade order and has at most ``max_rows`` rows."""
    stats = compute_block_stats(trades, block_ms, max_rows)
    return stats.route(
        lambda regular_df: transform(
            stats.once_per_block(
                regular_df.withColumn("block", floor_time("transact_time", block_ms))
            )
        ),
        lambda skewed_df: transform(_assign_blocks_by_rank(skewed_df, max_rows)),
    )


def with_previous_in_minute(
    trades: DataFrame, max_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Deduplicate trades and add ``open_time``, an ascending ``position``, and the ``previous`` trade in the minute."""
    minute_keys = ["symbol", "open_time"]
    trade = struct("transact_time", "price")
    stats = compute_block_stats(trades.select("*", trade_minute()), MINUTE_MS, max_rows)

    def lag_by_window(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*minute_keys).orderBy(*TRADE_ORDER)
        position = row_number().over(window)
        previous = lag(trade).over(window)
        return stats.once_per_block(regular_df, "open_time").withColumns(
            {"position": position, "previous": previous}
        )

    def lag_by_self_join(skewed_df: DataFrame) -> DataFrame:
        numbered = with_running_sums(
            _assign_blocks_by_rank(skewed_df, max_rows),
            minute_keys,
            TRADE_ORDER,
            position=lit(1),
        )
        shifted = numbered.select(
            *minute_keys,
            (col("position") + 1).alias("position"),
            trade.alias("previous"),
        )
        return numbered.join(shifted, [*minute_keys, "position"], "left")

    return stats.route(lag_by_window, lag_by_self_join)


def with_point_in_time_measures(
    stats: BlockStats, add_measures: Transform
) -> DataFrame:
    """Add the columns computed by ``add_measures``, which may depend only on a trade's symbol and time.

    ``add_measures`` operates on ticks in the blocks of ``stats``, and must deduplicate them with
    :meth:`BlockStats.once_per_block`. A tick has a ``trade_count``, ``quantity`` and ``notional``, and
    the time, ID and price of its last trade. Usually every trade is a tick. A skewed symbol's trades
    are pre-aggregated within each millisecond, and the measures are joined back afterwards.
    """

    def measure_per_trade(regular_df: DataFrame) -> DataFrame:
        tick_columns = {"trade_count": lit(1), "notional": notional()}
        return add_measures(regular_df.withColumns(tick_columns)).drop(*tick_columns)

    def measure_preaggregated(skewed_df: DataFrame) -> DataFrame:
        # Salt the join key by ranges of consecutive trade IDs to spread even a single millisecond over many tasks.
        join_keys = ["symbol", "transact_time", "lane"]
        chunk_size = _rows_per_chunk(stats.max_rows)
        salted = skewed_df.withColumn(
            "lane", pmod(floor(col("agg_trade_id") / chunk_size), lit(_LANES))
        )
        ticks = salted.groupBy(join_keys).agg(
            count("*").alias("trade_count"),
            F.sum("quantity").alias("quantity"),
            F.sum(notional()).alias("notional"),
            F.max("agg_trade_id").alias("agg_trade_id"),
            max_by("price", "agg_trade_id").alias("price"),
        )
        return salted.join(
            add_measures(ticks).drop(*ticks.drop(*join_keys).columns), join_keys
        )

    return stats.route(measure_per_trade, measure_preaggregated)


def _rows_per_chunk(max_rows: int) -> int:
    return max(1, max_rows // _CHUNKS_PER_BLOCK)


def _assign_blocks_by_rank(trades: DataFrame, max_rows: int) -> DataFrame:
    """Split sorted trades into blocks. The result is materialized, since a re-sort may pick other range boundaries."""
    block = call_function(
        "div", monotonically_increasing_id(), lit(_rows_per_chunk(max_rows))
    )
    return materialize(
        trades.orderBy("symbol", *TRADE_ORDER).withColumn("block", block),
        "ranked-trades",
    )
