"""Validation, deduplication and correction of raw candles, the base data for all downstream steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, pmod, struct

from wickwork.functions.keys import SERIES_KEYS, SERIES_DAY_KEYS
from wickwork.functions.numbers import (
    first_failed_rule,
    is_finite,
    is_positive,
    nan_to_null,
)
from wickwork.functions.times import (
    MINUTE_MS,
    is_calendar_time,
    is_whole_minute,
    is_within_day,
    utc_date,
)

CANDLE_KEY = [*SERIES_KEYS, "open_time"]
CANDLE_VALUES = ["open", "high", "low", "close", "volume", "taker_buy_volume"]


def has_valid_time() -> Column:
    """Check that ``open_time`` is minute-aligned and within the row's ``file_date``. A null time yields null."""
    return is_whole_minute("open_time") & is_within_day("open_time")


def keep_first(candles: DataFrame, value_cols: Sequence[str] = ("close",)) -> DataFrame:
    """Keep the row with the lowest ``row_id`` for each series and valid ``open_time``.

    That row is kept even if its values are null. Partial aggregation reduces duplicates before the
    shuffle, regardless of how many there are.
    """
    first_values = [min_by(name, "row_id").alias(name) for name in value_cols]
    deduplicated = candles.groupBy(CANDLE_KEY).agg(
        F.min("row_id").alias("row_id"), *first_values
    )
    return deduplicated.select(
        *SERIES_KEYS,
        utc_date("open_time").alias("file_date"),
        "open_time",
        "row_id",
        *value_cols,
    )


def clean_candles(
    klines: DataFrame, value_cols: Sequence[str] = ("close",)
) -> DataFrame:
    """Return one row per series and valid minute, with NaN in ``value_cols`` set to null. Gaps are not filled."""
    # Without this filter, a downstream join would add the null check to only one side, preventing shuffle reuse.
    has_series_keys = col("symbol").isNotNull() & col("bar_interval").isNotNull()
    valid_klines = klines.filter(has_series_keys & has_valid_time())
    return keep_first(
        valid_klines.withColumns({name: nan_to_null(name) for name in value_cols}),
        value_cols,
    )


def minute_candles(
    klines: DataFrame, value_cols: Sequence[str] = ("close",)
) -> DataFrame:
    """Return ``symbol``, ``open_time`` and ``value_cols`` of clean one-minute candles, without filtering on close."""
    candles = clean_candles(klines.filter(col("bar_interval") == "1m"), value_cols)
    return candles.select("symbol", "open_time", *value_cols)


def minute_prices(klines: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the clean one-minute candles with a finite, positive close."""
    return minute_candles(klines, ["close", *extra_cols]).filter(is_positive("close"))


def find_time_violations(klines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return rows whose ``open_time`` is not minute-aligned or is outside their ``file_date``.

    If ``strict`` is set, raise ``ValueError`` on any violation.
    """
    violations = klines.filter(~has_valid_time()).select(
        "row_id",
        *SERIES_DAY_KEYS,
        "open_time",
        (~is_whole_minute("open_time")).alias("off_minute"),
        (~is_within_day("open_time")).alias("wrong_date"),
        pmod("open_time", lit(MINUTE_MS)).alias("past_minute_ms"),
        "close",
    )
    if strict and (example := violations.first()):
        raise ValueError(
            f"Some candle times are off the minute or outside their day, such as {example}"
        )
    return violations


def fix_rejection_reason() -> Column:
    """Return the reason a candle fix is rejected, or null if it is valid."""
    rules = {
        "bad_time": is_calendar_time("open_time"),
        "off_minute": is_whole_minute("open_time"),
        "bad_close": is_finite("close"),
    }
    return first_failed_rule(rules)


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the most recently received valid fix for each candle, breaking ties by highest ``fix_id``."""
    latest_close = max_by("close", struct("received_at", "fix_id")).alias("close")
    latest_fixes = (
        fixes.filter(fix_rejection_reason().isNull())
        .groupBy(CANDLE_KEY)
        .agg(latest_close)
    )
    return latest_fixes.select(
        *SERIES_KEYS, utc_date("open_time").alias("file_date"), "open_time", "close"
    )


def upsert_fixes(candles: DataFrame, latest_fixes: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_fixes` into clean candles, updating closes and inserting missing rows."""
    return (
        candles.select(latest_fixes.columns)
        .join(latest_fixes, CANDLE_KEY, "left_anti")
        .unionByName(latest_fixes)
    )
