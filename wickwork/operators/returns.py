"""Forward returns: from a candle's close to the close an exact number of minutes later."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit, struct
from pyspark.sql.types import StructType

from wickwork.functions.arrow import matrix_to_lists
from wickwork.functions.keys import SERIES_KEYS, SERIES_DAY_KEYS
from wickwork.functions.numbers import finite_or_null, simple_return
from wickwork.functions.times import DAY_MINUTES, MINUTE_MS
from wickwork.operators.shaping import DaySet
from wickwork.operators.timeline import close_at, day_context, with_nearby_closes
from wickwork.session import get_partition_count

MAX_HORIZON = 120
HORIZONS = range(1, MAX_HORIZON + 1)
FEATURE_HORIZONS = (1, 5, 15, 60, 120)
QUARTER_HOUR_MS = 15 * MINUTE_MS

_ROWS_PER_BATCH = 4_096
_KEY_COLUMNS = [*SERIES_DAY_KEYS, "open_time"]
_RETURNS_SCHEMA = "symbol string, bar_interval string, file_date date, open_time bigint, horizon_returns array<float>"


def return_column(horizon: int) -> str:
    """Get the column name for the return over ``horizon`` minutes."""
    return f"return_{horizon}m"


def explode_minutes(minutes: Sequence[int]) -> Column:
    """Explode ``minutes`` into one row per value."""
    return explode(expr(f"array({', '.join(str(int(minute)) for minute in minutes)})"))


def forward_context(candles: DataFrame, max_horizon: int = MAX_HORIZON) -> DataFrame:
    """Replicate each candle's close to every day whose returns depend on it.

    ``file_date`` is set to that day, and ``slot`` is the offset in minutes from the start of that day.
    """
    return day_context(candles, after=max_horizon).select(
        *_KEY_COLUMNS, "slot", "close"
    )


def forward_returns(
    candles: DataFrame, max_horizon: int = MAX_HORIZON, only: DaySet | None = None
) -> DataFrame:
    """Compute ``horizon_returns`` for each clean candle: its returns 1 to ``max_horizon`` minutes ahead.

    An undefined return is 0. Only closes are shuffled, in groups of one series day and its
    look-ahead. A day's returns are one vectorized NumPy division, which is much faster than
    evaluating an expression per horizon. If ``only`` is given, candles of other series days are
    used just as look-ahead.
    """

    def with_returns(context: pa.Table) -> pa.Table:
        day, returns = day_returns(context, max_horizon)
        return day.select(_KEY_COLUMNS).append_column(
            "horizon_returns", matrix_to_lists(returns)
        )

    context = forward_context(candles, max_horizon)
    context = context if only is None else only.prune(context)
    days = context.repartition(
        get_partition_count(candles.sparkSession), *SERIES_DAY_KEYS
    )
    return days.groupBy(SERIES_DAY_KEYS).applyInArrow(with_returns, _RETURNS_SCHEMA)


def map_days(
    context: DataFrame, build_day: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``build_day`` to each series day of :func:`forward_context`, with its rows sorted by time.

    Each day is sent to Python as a single row, and small days are combined into one output batch:
    Spark has serialization overhead per row that it sends, and per column of each batch that it receives.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select(SERIES_DAY_KEYS)
            buffer = []
            buffered_rows = 0
            for index, packed in enumerate(batch["minutes"]):
                minutes = pa.RecordBatch.from_struct_array(packed.values).sort_by(
                    "slot"
                )
                columns = [
                    *keys.take(np.full(len(minutes), index)).columns,
                    *minutes.columns,
                ]
                buffer.append(
                    build_day(
                        pa.table(
                            columns, names=[*SERIES_DAY_KEYS, *minutes.schema.names]
                        )
                    )
                )
                buffered_rows += len(minutes)
                if buffered_rows >= _ROWS_PER_BATCH or index == len(batch) - 1:
                    yield from pa.concat_tables(buffer).combine_chunks().to_batches()
                    buffer, buffered_rows = [], 0

    days = context.groupBy(SERIES_DAY_KEYS).agg(
        collect_list(struct("open_time", "slot", "close")).alias("minutes")
    )
    return days.mapInArrow(process_batches, schema)


def build_stored_day(context: pa.Table) -> pa.Table:
    """Build one day's returns in the storage schema, from that day's rows of :func:`forward_context`."""
    day, returns = day_returns(context, MAX_HORIZON)
    names = [*_KEY_COLUMNS, *map(return_column, HORIZONS)]
    return pa.table(
        [*day.select(_KEY_COLUMNS).columns, *np.ascontiguousarray(returns.T)],
        names=names,
    )


def return_matrix(
    closes: np.ndarray, start_indices: np.ndarray, max_horizon: int = MAX_HORIZON
) -> np.ndarray:
    """Compute one row of returns per index in ``start_indices``, from ``closes`` with one entry per minute."""
    start_closes = closes[start_indices, None]
    returns = np.lib.stride_tricks.sliding_window_view(closes[1:], max_horizon)[
        start_indices
    ]
    with np.errstate(all="ignore"):
        returns -= start_closes
        returns /= start_closes
    return returns


def day_returns(context: pa.Table, max_horizon: int) -> tuple[pa.Table, np.ndarray]:
    """Get the day's candles, excluding look-ahead, and their return matrix with one column per horizon."""
    slots = context["slot"].to_numpy()
    closes = np.full(DAY_MINUTES + max_horizon, np.nan)
    closes[slots] = context["close"].to_numpy()
    is_in_day = slots < DAY_MINUTES
    returns = return_matrix(closes, slots[is_in_day], max_horizon)
    returns[~np.isfinite(returns)] = 0.0
    with np.errstate(over="ignore"):
        return context.filter(is_in_day), returns.astype(np.float32)


def to_return_columns(returns: DataFrame) -> DataFrame:
    """Expand ``horizon_returns`` into the storage columns ``return_1m`` to ``return_120m``."""
    return returns.selectExpr(
        *_KEY_COLUMNS,
        *(f"horizon_returns[{h - 1}] AS {return_column(h)}" for h in HORIZONS),
    )


def from_return_columns(wide_df: DataFrame) -> DataFrame:
    """Pack the return columns into ``horizon_returns``; the inverse of :func:`to_return_columns`."""
    return wide_df.selectExpr(
        *_KEY_COLUMNS,
        f"array({', '.join(map(return_column, HORIZONS))}) AS horizon_returns",
    )


def lookup_at_offsets(candles: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """For each clean candle and offset in minutes, look up the same series' candle at exactly that offset.

    This is an equi-join on the timestamp, so the cost does not depend on the size of an offset.
    """
    lookups = candles.select(
        *SERIES_KEYS,
        "open_time",
        explode_minutes(offsets).alias("offset_minutes"),
        "close",
    )
    lookups = lookups.withColumn(
        "time", col("open_time") + col("offset_minutes").cast("bigint") * MINUTE_MS
    )
    future_closes = candles.select(
        *SERIES_KEYS,
        col("open_time").alias("time"),
        lit(True).alias("found"),
        col("close").alias("future_close"),
    )
    return (
        lookups.join(future_closes, [*SERIES_KEYS, "time"], "left")
        .fillna({"found": False})
        .drop("time")
    )


def with_each_return(nearby_closes: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Explode each ``with_nearby_closes`` row into one ``forward_return`` per ``horizon`` that has a future price."""
    exploded = nearby_closes.withColumn("horizon", explode_minutes(horizons))
    exploded = exploded.withColumn("later", close_at(col("horizon"))).filter(
        col("later").isNotNull()
    )
    return exploded.withColumn("forward_return", simple_return("close", "later")).drop(
        "closes", "slot", "later"
    )


def observed_returns(prices: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute returns in long format and double precision, omitting undefined ones."""
    return with_each_return(with_nearby_closes(prices, after=max(horizons)), horizons)


def return_paths(
    prices: DataFrame, horizons: Sequence[int] = range(10, MAX_HORIZON + 1, 10)
) -> DataFrame:
    """Build the ``path`` of returns at ``horizons`` for each quarter-hour price, dropping incomplete paths.

    A return that overflows is treated as missing, since distances to its path would be undefined.
    """
    # Paths only use timestamps on this grid, and the filter is pushed down to the scan.
    grid_ms = math.gcd(QUARTER_HOUR_MS, *(horizon * MINUTE_MS for horizon in horizons))
    nearby_closes = with_nearby_closes(
        prices.filter(col("open_time") % grid_ms == 0), after=max(horizons)
    )
    starts = nearby_closes.filter(col("open_time") % QUARTER_HOUR_MS == 0)
    return_exprs = [
        finite_or_null(simple_return("close", close_at(h))).alias(return_column(h))
        for h in horizons
    ]
    complete_paths = starts.select("symbol", "open_time", *return_exprs).dropna()
    return complete_paths.select(
        "symbol", "open_time", array(*map(return_column, horizons)).alias("path")
    )
