"""Streaming tables built from trades: minute bars, sliding turnover, bursts and price alerts.

All four tables are partitioned by symbol hash bucket and time block. Incoming rows are merged into
a journal with a few files per partition, and every partition affected by a micro-batch is recomputed
from that journal. A late trade therefore only requires recomputing one bucket of one block,
regardless of the length of the history or the number of symbols.

Use hourly blocks for frequent triggers and daily blocks for backfills. ``block_ms`` and
``buckets`` must stay the same for the lifetime of a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, min_by, sequence
from pyspark.sql.streaming import StreamingQuery

from wickwork.analytics.trades import ohlc_aggregates
from wickwork.functions.numbers import is_finite, sum_where
from wickwork.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, floor_time
from wickwork.operators.candles import has_valid_time
from wickwork.operators.sequences import block_sessions, merge_boundary_sessions
from wickwork.operators.timeline import in_own_block, replicate_to_overlapping_blocks
from wickwork.operators.trades import (
    TRADE_KEY,
    is_buy,
    notional,
    trade_minute,
    filter_valid_trades,
)
from wickwork.sources.datasets import PartitionedDataset, TableLayout
from wickwork.streaming.batches import (
    SYMBOL_BUCKETS,
    add_to_journal,
    open_journal,
    start_batches,
    symbol_bucket,
)

FLOW_WINDOW_MS = 15 * MINUTE_MS
FLOW_SLIDE_MS = 5 * MINUTE_MS
BURST_GAP_MS = 5 * SECOND_MS
MIN_BURST_TRADES = 3

_PARTITION_KEYS = ["bucket", "block"]
_BURST_AGGREGATIONS = {
    "trade_count": F.sum,
    "notional": F.sum,
    "low": F.min,
    "high": F.max,
}


def _build_block_layout(columns_ddl: str, time: str) -> TableLayout:
    return TableLayout(
        f"symbol string, {columns_ddl}, bucket int, block bigint",
        _PARTITION_KEYS,
        order=["symbol", time],
    )


_BARS_LAYOUT = _build_block_layout(
    "open_time bigint, open double, high double, low double, close double, volume double, trade_count bigint",
    time="open_time",
)
_FLOW_LAYOUT = _build_block_layout(
    "window_start bigint, trade_count bigint, buy_notional double, sell_notional double",
    time="window_start",
)
_BURSTS_LAYOUT = _build_block_layout(
    "start bigint, end bigint, trade_count bigint, notional double, low double, high double, at_edge boolean",
    time="start",
)
_ALERTS_LAYOUT = _build_block_layout(
    "agg_trade_id bigint, transact_time bigint, price double, low double, high double",
    time="transact_time",
)


def start_minute_bars(
    trades: DataFrame,
    root: str,
    every: str | None = None,
    block_ms: int = HOUR_MS,
    buckets: int = SYMBOL_BUCKETS,
) -> StreamingQuery:
    """Maintain one-minute candles, with open and close set by trade order rather than arrival order."""

    def aggregate_bars(journal_df: DataFrame) -> DataFrame:
        by_minute = journal_df.groupBy(trade_minute(), "symbol", *_PARTITION_KEYS)
        return by_minute.agg(
            *ohlc_aggregates(),
            F.sum("quantity").alias("volume"),
            count("*").alias("trade_count"),
        )

    return _start_incremental_refresh(
        _assign_time_blocks(trades, block_ms),
        root,
        _BARS_LAYOUT,
        aggregate_bars,
        block_ms,
        buckets,
        every,
    )


def read_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Read the candles written by :func:`start_minute_bars`."""
    return PartitionedDataset(spark, root, _BARS_LAYOUT).read().drop("bucket", "block")


def start_sliding_flow(
    trades: DataFrame,
    root: str,
    every: str | None = None,
    block_ms: int = HOUR_MS,
    buckets: int = SYMBOL_BUCKETS,
) -> StreamingQuery:
    """Maintain buy and sell turnover over 15-minute windows that slide every five minutes.

    Trades are pre-aggregated into five-minute panes, so only the panes are exploded into three windows each.
    """
    overlap_ms = FLOW_WINDOW_MS - FLOW_SLIDE_MS
    aggregations = {
        "trade_count": count("*"),
        "buy_notional": sum_where(is_buy(), notional()),
        "sell_notional": sum_where(~is_buy(), notional()),
    }

    def aggregate_windows(journal_df: DataFrame) -> DataFrame:
        window_starts = sequence(col("pane") - overlap_ms, "pane", lit(FLOW_SLIDE_MS))
        return (
            journal_df.groupBy(
                *_PARTITION_KEYS,
                "symbol",
                floor_time("transact_time", FLOW_SLIDE_MS).alias("pane"),
            )
            .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
            .withColumn("window_start", explode(window_starts))
            .filter(in_own_block("window_start", block_ms))
            .groupBy(*_PARTITION_KEYS, "symbol", "window_start")
            .agg(*(F.sum(name).alias(name) for name in aggregations))
        )

    return _start_incremental_refresh(
        _assign_time_blocks(trades, block_ms, after_ms=overlap_ms),
        root,
        _FLOW_LAYOUT,
        aggregate_windows,
        block_ms,
        buckets,
        every,
    )


def read_sliding_flow(spark: SparkSession, root: str) -> DataFrame:
    """Read the sliding-window aggregates written by :func:`start_sliding_flow`."""
    return PartitionedDataset(spark, root, _FLOW_LAYOUT).read().drop("bucket", "block")


def start_bursts(
    trades: DataFrame,
    root: str,
    every: str | None = None,
    block_ms: int = HOUR_MS,
    buckets: int = SYMBOL_BUCKETS,
) -> StreamingQuery:
    """Maintain trade bursts: sessions in which consecutive trades occur within five seconds.

    Trades in the same five-second tumbling window always belong to the same burst. Pre-aggregating
    them bounds the number of rows to sort per symbol and block, regardless of trading volume.
    """

    def sessionize_trades(journal_df: DataFrame) -> DataFrame:
        preaggregated_df = journal_df.groupBy(
            *_PARTITION_KEYS,
            "symbol",
            floor_time("transact_time", BURST_GAP_MS).alias("cell"),
        ).agg(
            F.min("transact_time").alias("start"),
            F.max("transact_time").alias("end"),
            count("*").alias("trade_count"),
            F.sum(notional()).alias("notional"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        sessions_df = block_sessions(
            preaggregated_df,
            ["symbol", "bucket"],
            BURST_GAP_MS,
            _BURST_AGGREGATIONS,
            block_ms,
        )
        return sessions_df.filter(
            col("at_edge") | (col("trade_count") >= MIN_BURST_TRADES)
        )

    return _start_incremental_refresh(
        _assign_time_blocks(trades, block_ms),
        root,
        _BURSTS_LAYOUT,
        sessionize_trades,
        block_ms,
        buckets,
        every,
    )


def read_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Read the bursts written by :func:`start_bursts`, merging those that span block boundaries."""
    bursts_df = merge_boundary_sessions(
        PartitionedDataset(spark, root, _BURSTS_LAYOUT).read(),
        ["symbol"],
        BURST_GAP_MS,
        _BURST_AGGREGATIONS,
    )
    bursts_df = bursts_df.filter(col("trade_count") >= MIN_BURST_TRADES)
    return bursts_df.withColumnsRenamed({"start": "start_time", "end": "end_time"})


def start_range_alerts(
    trades: DataFrame,
    klines: DataFrame,
    root: str,
    every: str | None = None,
    block_ms: int = HOUR_MS,
    buckets: int = SYMBOL_BUCKETS,
) -> StreamingQuery:
    """Maintain an alert for each trade priced outside the low-high range of its one-minute candle.

    The trade and the candle may arrive in either order. An alert is retracted if a higher-precedence
    candle row arrives later and its range includes the price.
    """
    candles_df = klines.filter((col("bar_interval") == "1m") & has_valid_time()).select(
        "symbol",
        "row_id",
        "open_time",
        "low",
        "high",
        floor_time("open_time", block_ms).alias("block"),
    )
    trade_prices_df = _assign_time_blocks(trades, block_ms).select(
        *TRADE_KEY, "transact_time", "price", "block", trade_minute()
    )
    minute_keys = ["open_time", "symbol", *_PARTITION_KEYS]
    is_candle = col("row_id").isNotNull()

    def find_out_of_range_trades(journal_df: DataFrame) -> DataFrame:
        price_bounds = {
            name: min_by(name, "row_id").over(Window.partitionBy(minute_keys))
            for name in ("low", "high")
        }
        matched_trades_df = journal_df.withColumns(price_bounds).filter(
            ~is_candle & is_finite("low") & is_finite("high")
        )
        return matched_trades_df.filter(~col("price").between(col("low"), col("high")))

    events_df = trade_prices_df.unionByName(candles_df, allowMissingColumns=True)
    return _start_incremental_refresh(
        events_df,
        root,
        _ALERTS_LAYOUT,
        find_out_of_range_trades,
        block_ms,
        buckets,
        every,
        sums_events=False,
    )


def read_range_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read the alerts written by :func:`start_range_alerts`."""
    return (
        PartitionedDataset(spark, root, _ALERTS_LAYOUT).read().drop("bucket", "block")
    )


def _assign_time_blocks(
    trades: DataFrame, block_ms: int, after_ms: int = 0
) -> DataFrame:
    if block_ms <= 0 or block_ms % FLOW_SLIDE_MS:
        raise ValueError("block_ms must be a positive multiple of five minutes")
    valid_df = filter_valid_trades(trades).drop("file_date")
    if not after_ms:
        return valid_df.withColumn("block", floor_time("transact_time", block_ms))
    return replicate_to_overlapping_blocks(
        valid_df, "transact_time", block_ms, after_ms=after_ms
    )


def _start_incremental_refresh(
    events_df: DataFrame,
    root: str,
    layout: TableLayout,
    transform: Callable[[DataFrame], DataFrame],
    block_ms: int,
    buckets: int,
    every: str | None,
    sums_events: bool = True,
) -> StreamingQuery:
    """Write ``events_df`` to the journal and recompute each affected table partition with ``transform``.

    ``transform`` receives journal rows already partitioned by bucket and block. All of its groupings
    include both columns, so it needs no additional shuffle.

    An event may appear in two journal volumes. If ``sums_events`` is true, the input is deduplicated to avoid
    double counting. Otherwise a duplicate event can only duplicate an output row, so the output is deduplicated.
    """
    events_df, table = events_df.select(
        "*", symbol_bucket(buckets)
    ), PartitionedDataset(events_df.sparkSession, root, layout)
    journal = open_journal(
        events_df, root, "block", TRADE_KEY, block_ms=block_ms, buckets=buckets
    )

    def transform_with_dedup(df: DataFrame) -> DataFrame:
        return transform(df.distinct()) if sums_events else transform(df).distinct()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected = add_to_journal(journal, batch_df)
        batch_transform = transform_with_dedup if affected.may_repeat else transform
        table.replace(
            affected.events, affected.partitions, batch_transform, tasks=affected.tasks
        )

    return start_batches(events_df, root, process_batch, every)
