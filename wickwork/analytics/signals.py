"""Trade activity signals and their relationship to forward returns. Trades must be valid and deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from wickwork.analytics.trades import activity_aggregates
from wickwork.functions.keys import SYMBOL_DAY_KEYS
from wickwork.functions.numbers import pearson, safe_return, simple_return, slope
from wickwork.operators.returns import (
    FEATURE_HORIZONS,
    HORIZONS,
    MAX_HORIZON,
    return_column,
    with_each_return,
)
from wickwork.operators.shaping import tasks_for_scan
from wickwork.operators.timeline import close_at, with_nearby_closes
from wickwork.operators.trades import is_buy, notional, trade_minute


def features_with_targets(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Build a training set of trade activity features and forward return targets per one-minute candle.

    The output is partitioned by symbol and day, with the task count used for dataset writes.
    """
    features = _with_trade_activity(candles, trades)
    lookahead = with_nearby_closes(
        features, after=max(FEATURE_HORIZONS), tasks=tasks_for_scan(features)
    )
    return lookahead.select(
        *SYMBOL_DAY_KEYS,
        "open_time",
        coalesce("trade_count", lit(0)).alias("trade_count"),
        coalesce("volume", lit(0)).alias("volume"),
        "vwap",
        "buy_share",
        *(
            safe_return("close", close_at(horizon)).alias(return_column(horizon))
            for horizon in FEATURE_HORIZONS
        ),
    )


def signal_decay(
    prices: DataFrame, trades: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Correlate each minute's buy share with its forward return, per symbol and horizon."""
    signals = _with_trade_activity(prices, trades).select(
        "symbol", "open_time", "close", "buy_share"
    )
    traded_minutes = with_nearby_closes(signals, after=MAX_HORIZON).filter(
        col("buy_share").isNotNull()
    )
    correlations = (
        with_each_return(traded_minutes, HORIZONS)
        .groupBy("symbol", "horizon")
        .agg(
            count("*").alias("observations"),
            pearson("buy_share", "forward_return").alias("correlation"),
        )
    )
    return correlations.filter(col("observations") >= min_observations)


def price_impact(
    prices: DataFrame, trades: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Regress each minute's return on the same minute's net order flow, per symbol and day.

    ``impact_per_million`` is the fitted return per million of net buying in the quote currency
    (Kyle's lambda). Higher values indicate lower liquidity.
    """
    net_order_flow = F.sum(when(is_buy(), notional()).otherwise(-notional())) / 1e6
    flows = trades.groupBy("symbol", trade_minute()).agg(net_order_flow.alias("flow"))
    minute_return = simple_return(close_at(-1), "close").alias("move")
    returns = (
        with_nearby_closes(prices, before=1)
        .select(*SYMBOL_DAY_KEYS, "open_time", minute_return)
        .dropna()
    )
    return (
        returns.join(flows, ["symbol", "open_time"])
        .groupBy(SYMBOL_DAY_KEYS)
        .agg(
            count("*").alias("minutes"),
            slope("flow", "move").alias("impact_per_million"),
            pearson("flow", "move").alias("correlation"),
        )
        .filter(col("minutes") >= min_minutes)
    )


def _with_trade_activity(candles: DataFrame, trades: DataFrame) -> DataFrame:
    minute_activity = trades.groupBy("symbol", trade_minute()).agg(
        *activity_aggregates()
    )
    return candles.join(minute_activity, ["symbol", "open_time"], "left")
