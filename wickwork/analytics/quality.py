"""Data quality reports on missing, duplicate, stale and inconsistent data in the raw feeds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    get,
    getbit,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
)

from wickwork.functions.keys import SERIES_KEYS, SERIES_DAY_KEYS, SYMBOL_DAY_KEYS
from wickwork.functions.numbers import (
    is_false_or_null,
    finite_or_null,
    first_failed_rule,
    is_finite,
    is_positive,
    nan_to_null,
    simple_return,
    sum_where,
)
from wickwork.functions.times import (
    DAY_MS,
    MINUTE_MS,
    floor_time,
    is_calendar_time,
    is_whole_minute,
    is_within_day,
    utc_date,
)
from wickwork.operators.candles import (
    CANDLE_KEY,
    CANDLE_VALUES,
    fix_rejection_reason,
    has_valid_time,
)
from wickwork.operators.returns import HORIZONS, MAX_HORIZON, explode_minutes
from wickwork.operators.sequences import (
    block_sessions,
    find_gaps,
    merge_boundary_sessions,
)
from wickwork.operators.shaping import evaluate_once, prune_to_keys
from wickwork.operators.timeline import close_at, with_nearby_closes
from wickwork.operators.trades import (
    IDS_PER_BITMAP,
    TRADE_KEY,
    TRADE_ORDER,
    TRADE_VALUES,
    trade_id_bitmap,
    bitmap_start_id,
    trade_minute,
)
from wickwork.session import checkpoint

COARSE_INTERVAL_MINUTES = {"5m": 5, "15m": 15, "1h": 60, "1d": 1440}
_TRADE_ID_BLOCK_BITS = 18


def kline_day_quality(klines: DataFrame) -> DataFrame:
    """Count the dropped, duplicate, conflicting and clean rows in each daily file.

    Aggregates in three steps from fine to coarse, so heavily duplicated minutes are reduced early.
    """
    versions = klines.groupBy(
        *SERIES_DAY_KEYS, "open_time", nan_to_null("close").alias("close")
    ).agg(count("*").alias("copies"), F.min("row_id").alias("row_id"))
    minute_stats = versions.groupBy(*SERIES_DAY_KEYS, "open_time").agg(
        F.sum("copies").alias("rows"),
        min_by("copies", "row_id").alias("agreeing"),
        min_by("close", "row_id").alias("close"),
    )
    row_count = col("rows")
    is_valid = has_valid_time()
    return minute_stats.groupBy(SERIES_DAY_KEYS).agg(
        F.sum(row_count).alias("raw_rows"),
        sum_where(col("open_time").isNull(), row_count).alias("null_times"),
        sum_where(~is_whole_minute("open_time"), row_count).alias("off_minute"),
        sum_where(is_whole_minute("open_time") & ~is_valid, row_count).alias(
            "wrong_date"
        ),
        sum_where(is_valid, row_count - 1).alias("duplicates"),
        count_if(is_valid).alias("clean_rows"),
        sum_where(is_valid, row_count - col("agreeing")).alias("conflicts"),
        count_if(is_valid & is_false_or_null(is_positive("close"))).alias("bad_closes"),
    )


def find_invalid_candles(candles: DataFrame) -> DataFrame:
    """Return cleaned candles that fail OHLCV validation, with the first failed rule as ``reason``.

    ``candles`` must contain all of :data:`CANDLE_VALUES`. A close outside the candle's low-high range is
    the strongest sign of a corrupt close, and invalidates every return that starts or ends there.
    """
    low = col("low")
    high = col("high")
    volume = col("volume")
    rules = {
        "bad_price": is_positive("open")
        & is_positive(high)
        & is_positive(low)
        & is_positive("close"),
        "low_above_high": low <= high,
        "close_outside_range": col("close").between(low, high),
        "open_outside_range": col("open").between(low, high),
        "bad_volume": is_finite(volume) & (volume >= 0),
        "bad_taker_volume": col("taker_buy_volume").between(0, volume),
    }
    validated = candles.select(
        *SERIES_KEYS,
        "open_time",
        first_failed_rule(rules).alias("reason"),
        *CANDLE_VALUES,
    )
    return validated.filter(col("reason").isNotNull())


def fix_delays(candles: DataFrame, fixes: DataFrame) -> DataFrame:
    """Count total and effective fixes per interval and arrival delay, in days after the candle's date.

    A fix is effective if it inserts the candle or differs from the stored close. ``settled_share`` is
    the cumulative share of effective fixes received by the end of that day, which indicates how long
    to wait before treating a day's returns as final. The windows run over one row per delay.
    """
    valid_fixes = fixes.filter(fix_rejection_reason().isNull()).distinct()
    joined = valid_fixes.join(
        candles.select(*CANDLE_KEY, col("close").alias("stored_close")),
        CANDLE_KEY,
        "left",
    )
    days_late = datediff(col("received_at").cast("date"), utc_date("open_time")).alias(
        "days_late"
    )
    delays = joined.groupBy("bar_interval", days_late).agg(
        count("*").alias("fixes"),
        count_if(~col("close").eqNullSafe(col("stored_close"))).alias(
            "effective_fixes"
        ),
    )
    window = Window.partitionBy("bar_interval")
    effective_count = F.sum("effective_fixes")
    settled_share = try_divide(
        effective_count.over(window.orderBy("days_late")), effective_count.over(window)
    )
    return delays.withColumn("settled_share", settled_share)


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Return each range of missing minutes between a symbol's one-minute candles."""
    open_times = candles.select("symbol", "open_time")
    gaps = find_gaps(
        open_times,
        ["symbol"],
        "open_time",
        MINUTE_MS,
        block=floor_time("open_time", DAY_MS),
    )
    start = col("before.open_time") + MINUTE_MS
    end = col("after.open_time") - MINUTE_MS
    length = ((end - start) / MINUTE_MS + 1).cast("bigint")
    return gaps.select(
        "symbol",
        start.alias("gap_start"),
        end.alias("gap_end"),
        length.alias("missing_minutes"),
    )


def stale_price_runs(prices: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find runs of consecutive minutes with an unchanged close, which produce spurious zero returns."""
    keys = ["symbol", "close"]
    measures = {"minutes": F.sum}
    time = col("open_time")
    spans = prices.withColumns(
        {
            "block": floor_time(time, DAY_MS),
            "start": time,
            "end": time,
            "minutes": lit(1),
        }
    )
    meets_min_length = col("minutes") >= min_minutes
    daily_runs = block_sessions(spans, keys, MINUTE_MS, measures, DAY_MS).filter(
        meets_min_length | col("at_edge")
    )
    runs = merge_boundary_sessions(daily_runs, keys, MINUTE_MS, measures).filter(
        meets_min_length
    )
    return runs.select(
        "symbol",
        col("start").alias("run_start"),
        col("end").alias("run_end"),
        "minutes",
        "close",
    )


def price_spikes(
    prices: DataFrame, radius: int = 5, min_neighbours: int = 4, threshold: float = 0.03
) -> DataFrame:
    """Find closes that deviate from the median of the other closes within ``radius`` minutes."""
    closes = [close_at(offset) for offset in range(-radius, radius + 1) if offset]
    # The median lies between the min and max, so filtering on the spread skips the sort for most rows.
    spread = simple_return(least("close", *closes), greatest("close", *closes))
    candidates = evaluate_once(
        with_nearby_closes(prices, before=radius, after=radius).filter(
            spread > threshold / 2
        ),
        descending=sort_array(array(*closes), asc=False),
        neighbours=sum(close.isNotNull().cast("int") for close in closes),
    )
    upper, lower = (
        get("descending", shiftright(col("neighbours") - offset, 1))
        for offset in (1, 0)
    )
    median = upper / 2 + lower / 2
    scored = candidates.select(
        "symbol",
        "open_time",
        "close",
        "neighbours",
        median.alias("local_median"),
        simple_return(median, "close").alias("deviation"),
    )
    return scored.filter(
        (col("neighbours") >= min_neighbours) & (F.abs("deviation") > threshold)
    )


def zero_return_causes(candles: DataFrame) -> DataFrame:
    """Count true zero returns and zeros caused by missing or invalid data, per symbol and horizon."""
    # Use NaN as a sentinel for a missing close, so null only means a missing candle.
    filled = candles.fillna({"close": math.nan})
    pairs = with_nearby_closes(filled, after=MAX_HORIZON).withColumn(
        "horizon", explode_minutes(HORIZONS)
    )
    current = col("close")
    future = close_at(col("horizon"))
    has_valid_close = is_finite(current) & (current != 0)
    return pairs.groupBy("symbol", "horizon").agg(
        count_if(~has_valid_close).alias("bad_current"),
        count_if(has_valid_close & future.isNull()).alias("no_future"),
        count_if(has_valid_close & ~is_finite(future)).alias("bad_future"),
        count_if(has_valid_close & (future == current)).alias("flat"),
        count_if(has_valid_close & is_finite(future) & (future != current)).alias(
            "moved"
        ),
    )


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find gaps in each symbol's trade ID sequence. Uses all stored rows, including invalid ones.

    Gaps are detected from bitmaps with one bit per ID. A second pass looks up timestamps for only
    the trades on either side of each gap.
    """
    gaps = checkpoint(_find_id_gap_bounds(trades))
    bounds = gaps.select(
        "symbol", explode(array("before", "after")).alias("agg_trade_id")
    )
    times = (
        prune_to_keys(trades, bounds)
        .dropna(subset=TRADE_KEY)
        .groupBy(TRADE_KEY)
        .agg(F.max("transact_time"))
    )
    return (
        gaps.join(times.toDF("symbol", "before", "time_before"), ["symbol", "before"])
        .join(times.toDF("symbol", "after", "time_after"), ["symbol", "after"])
        .select(
            "symbol",
            (col("before") + 1).alias("first_missing"),
            (col("after") - 1).alias("last_missing"),
            (col("after") - 1 - col("before")).alias("missing_count"),
            "time_before",
            "time_after",
        )
    )


def _find_id_gap_bounds(trades: DataFrame) -> DataFrame:
    """Return the IDs ``before`` and ``after`` each gap, using the endpoints of contiguous runs in each bitmap."""
    bitmap, bit = col("seen"), col("bit")
    run_starts = bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    run_ends = bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1)))
    endpoints = (
        trades.groupBy("symbol", bitmap_start_id().alias("start"))
        .agg(trade_id_bitmap().alias("seen"))
        .withColumn("bit", explode_minutes(range(IDS_PER_BITMAP)))
        .filter(getbit(run_starts.bitwiseOR(run_ends), bit) == 1)
        .select(
            "symbol",
            (col("start") + bit).alias("number"),
            (getbit(run_ends, bit) == 1).alias("ends_run"),
        )
    )
    candidates = find_gaps(
        endpoints,
        ["symbol"],
        "number",
        1,
        block=shiftright("number", _TRADE_ID_BLOCK_BITS),
    )
    gaps = candidates.filter("before.ends_run")
    return gaps.select(
        "symbol",
        col("before.number").alias("before"),
        col("after.number").alias("after"),
    )


def check_trade_dates(trades: DataFrame) -> DataFrame:
    """Check that each daily partition's trades fall within its UTC day, and list the dates found."""
    time = col("transact_time")
    counts = trades.groupBy(
        *SYMBOL_DAY_KEYS, when(is_calendar_time(time), utc_date(time)).alias("seen")
    ).agg(
        count("*").alias("rows"),
        count(time).alias("timed"),
        count_if(~is_within_day(time)).alias("wrong"),
    )
    date_label = coalesce(col("seen").cast("string"), when(col("timed") > 0, "invalid"))
    null_times = F.sum(col("rows") - col("timed"))
    wrong_rows = F.sum("wrong")
    return counts.groupBy(SYMBOL_DAY_KEYS).agg(
        F.sum("rows").alias("row_count"),
        null_times.alias("null_times"),
        wrong_rows.alias("wrong_rows"),
        (null_times + wrong_rows == 0).alias("passed"),
        array_join(sort_array(collect_list(date_label)), ",").alias("dates_seen"),
    )


def reconcile_intervals(candles: DataFrame) -> DataFrame:
    """Compare each coarse candle's close with that of its last one-minute candle."""
    interval = col("bar_interval")
    close = finite_or_null("close")
    length = coalesce(
        *(
            when(interval == name, minutes)
            for name, minutes in COARSE_INTERVAL_MINUTES.items()
        )
    )
    coarse_candles = candles.filter(interval.isin(*COARSE_INTERVAL_MINUTES)).select(
        *SERIES_KEYS,
        "open_time",
        close.alias("close"),
        (col("open_time") + (length - 1) * MINUTE_MS).alias("minute"),
    )
    minute_candles = candles.filter(interval == "1m").select(
        "symbol", col("open_time").alias("minute"), close.alias("minute_close")
    )
    is_match = col("close") == col("minute_close")
    status = when(is_match, "match").when(~is_match, "mismatch").otherwise("unknown")
    joined = coarse_candles.join(
        minute_candles.hint("merge"), ["symbol", "minute"], "left"
    )
    return joined.drop("minute").withColumn("status", status)


def join_closes_with_last_trades(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Full outer join each minute's ``close`` with its last trade price, ``last_price``.

    Duplicates do not affect a minute's last trade, so ``trades`` must be valid but need not be deduplicated.
    """
    trades_by_minute = trades.groupBy("symbol", trade_minute())
    last_trades = trades_by_minute.agg(
        max_by("price", struct(*TRADE_ORDER)).alias("last_price")
    )
    return prices.join(last_trades, ["symbol", "open_time"], "full")


def reconcile_trades_with_prices(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Count the minutes covered by each feed and the price mismatches, per symbol and day."""
    has_close = col("close").isNotNull()
    has_trade = col("last_price").isNotNull()
    return (
        join_closes_with_last_trades(prices, trades)
        .groupBy("symbol", utc_date("open_time").alias("file_date"))
        .agg(
            count_if(has_close & has_trade).alias("both_minutes"),
            count_if(~has_trade).alias("candle_only"),
            count_if(~has_close).alias("trades_only"),
            count_if(col("close") != col("last_price")).alias("close_mismatches"),
        )
    )


def repair_prices(prices: DataFrame, trades: DataFrame) -> DataFrame:
    """Return minute closes, falling back to the minute's last trade price where no valid candle exists."""
    origin = when(col("close").isNotNull(), "candle").otherwise("trade")
    return join_closes_with_last_trades(prices, trades).select(
        "symbol",
        "open_time",
        coalesce("close", "last_price").alias("close"),
        origin.alias("origin"),
    )


def reconcile_archived_trades(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the multiset differences between archived and stored trades, per symbol and day.

    Trades are compared on all of :data:`TRADE_VALUES`, so a restated trade counts on both sides. Identical
    trades are counted rather than joined, so duplicates cause no row explosion.
    """
    columns = [*SYMBOL_DAY_KEYS, *TRADE_VALUES]
    unioned = archived.select(*columns, lit(True).alias("is_archived")).union(
        stored.select(*columns, lit(False))
    )
    counts = unioned.groupBy(columns).agg(
        count_if("is_archived").alias("archived"),
        count_if(~col("is_archived")).alias("stored"),
    )
    count_diff = col("archived") - col("stored")
    return counts.groupBy(SYMBOL_DAY_KEYS).agg(
        F.sum("archived").alias("archived_trades"),
        F.sum("stored").alias("stored_trades"),
        sum_where(count_diff > 0, count_diff).alias("only_archived"),
        sum_where(count_diff < 0, -count_diff).alias("only_stored"),
    )
