"""Time series lookback and lookahead without shuffling a whole series into one partition.

A series is split into overlapping time blocks. Rows just outside a block are replicated into it, so
it can be processed independently. A block of clean candles holds at most a day of minutes plus its
overlap, however long or skewed the series is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from wickwork.functions.keys import SYMBOL_DAY_KEYS
from wickwork.functions.times import (
    DAY_MINUTES,
    DAY_MS,
    MINUTE_MS,
    floor_time,
    utc_date,
    whole_minutes,
)
from wickwork.session import get_partition_count


def replicate_to_overlapping_blocks(
    rows: DataFrame,
    time_column: str,
    block_ms: int,
    *,
    before_ms: int = 0,
    after_ms: int = 0,
) -> DataFrame:
    """Assign each row to its own ``block`` (a start time) and replicate it to each block whose overlap covers it."""
    first_block = floor_time(col(time_column) - after_ms, block_ms)
    last_block = floor_time(col(time_column) + before_ms, block_ms)
    return rows.withColumn(
        "block",
        explode(sequence(first_block, last_block, lit(block_ms).cast("bigint"))),
    )


def in_own_block(time_column: str, block_ms: int) -> Column:
    """Return whether a row from :func:`replicate_to_overlapping_blocks` is the original rather than an overlap copy."""
    return floor_time(time_column, block_ms) == col("block")


def day_context(candles: DataFrame, *, before: int = 0, after: int = 0) -> DataFrame:
    """Return each UTC day's candles plus ``before`` minutes of lookback and ``after`` minutes of lookahead.

    ``file_date`` is the day that a row is assigned to, and ``slot`` is its offset in minutes from
    the start of that day's lookback.
    """
    blocks = replicate_to_overlapping_blocks(
        candles,
        "open_time",
        DAY_MS,
        before_ms=before * MINUTE_MS,
        after_ms=after * MINUTE_MS,
    )
    slot = whole_minutes(col("open_time") - col("block") + before * MINUTE_MS)
    return blocks.withColumns({"file_date": utc_date("block"), "slot": slot}).drop(
        "block"
    )


def in_own_day(before: int = 0) -> Column:
    """Return whether a row from :func:`day_context` is the original rather than an overlap copy."""
    return col("slot").between(before, before + DAY_MINUTES - 1)


def daily_closes(
    candles: DataFrame, *, before: int = 0, after: int = 0, tasks: int | None = None
) -> DataFrame:
    """Aggregate the :func:`day_context` of clean one-minute candles into one row per ``symbol`` and ``file_date``.

    ``minutes`` holds the candles in time order. ``closes`` has one entry per slot up to the last
    candle, with nulls for gaps. The data is shuffled into ``tasks`` partitions, by default one task wave.
    """
    value_columns = [name for name in candles.columns if name not in SYMBOL_DAY_KEYS]

    def pad_gap_before_close(minute: Column, index: Column) -> Column:
        previous_slot = coalesce(get("minutes", index - 1)["slot"], lit(-1))
        null_padding = array_repeat(
            lit(None).cast("double"), minute["slot"] - previous_slot - 1
        )
        return concat(null_padding, array(minute["close"]))

    return (
        day_context(candles, before=before, after=after)
        .repartition(
            tasks or get_partition_count(candles.sparkSession), *SYMBOL_DAY_KEYS
        )
        .groupBy(SYMBOL_DAY_KEYS)
        .agg(sort_array(collect_list(struct("slot", *value_columns))).alias("minutes"))
        .withColumn("closes", flatten(transform("minutes", pad_gap_before_close)))
    )


def with_nearby_closes(
    candles: DataFrame, *, before: int = 0, after: int = 0, tasks: int | None = None
) -> DataFrame:
    """Prepare clean one-minute candles for any number of :func:`close_at` lookups, with one shuffle.

    Each candle gets its day's :func:`daily_closes` array, so lookups are by index and never return a
    neighbouring minute. Generated code shares that array across rows; select the lookups before
    any further shuffle. The output is partitioned by ``symbol`` and ``file_date``, so grouping
    by both needs no extra shuffle.
    """
    days = daily_closes(candles, before=before, after=after, tasks=tasks)
    return days.select(*SYMBOL_DAY_KEYS, "closes", inline("minutes")).filter(
        in_own_day(before)
    )


def close_at(offset: int | Column) -> Column:
    """Return the close exactly ``offset`` minutes from a :func:`with_nearby_closes` row, or null if missing."""
    return get("closes", col("slot") + offset)


def closes_ahead(minutes: int) -> Column:
    """Return the closes 1 to ``minutes`` minutes ahead, with nulls for gaps, truncated at the last available close."""
    return F.slice("closes", col("slot") + 2, minutes)
