"""Exponential moving averages (EMAs) over a symbol's full history, computed in parallel by day.

The recurrence ``m = decay * m + (1 - decay) * value`` is linear in its initial value, so each day
reduces to a value count and the EMA it would reach from 0. A short prefix scan over these daily
summaries gives each day's exact opening EMA, after which the days can be processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from wickwork.functions.arrow import lists_to_matrix, matrix_to_lists
from wickwork.functions.keys import SYMBOL_DAY_KEYS
from wickwork.functions.times import DAY_MINUTES
from wickwork.session import get_partition_count


def pack_daily_values(rows: DataFrame, value: Column) -> DataFrame:
    """Aggregate minute rows into time-ordered ``times`` and ``values`` arrays per ``symbol`` and ``file_date``."""
    return (
        rows.repartition(get_partition_count(rows.sparkSession), *SYMBOL_DAY_KEYS)
        .groupBy(SYMBOL_DAY_KEYS)
        .agg(
            sort_array(collect_list(struct("open_time", value.alias("value")))).alias(
                "day"
            )
        )
        .select(
            *SYMBOL_DAY_KEYS,
            col("day.open_time").alias("times"),
            col("day.value").alias("values"),
        )
    )


def with_opening_averages(
    daily_values: DataFrame, decays: Sequence[float], seed: Column
) -> DataFrame:
    """Add ``opening``, the EMA per decay before the day's first value, to :func:`pack_daily_values` output.

    A symbol's EMAs are initialized from ``seed``, which is also added as a column. It is a window expression
    over the symbol's days that may use ``file_date``, ``steps``, ``first_value`` and ``value_sum``.
    """
    decays = np.asarray(decays, dtype=float)

    @arrow_udf("array<double>")
    def compute_zero_seeded_ema(values: pa.Array) -> pa.Array:
        weights = (1 - decays) * decays ** np.arange(DAY_MINUTES - 1, -1, -1)[:, None]
        return matrix_to_lists(
            np.stack([day.values.to_numpy() @ weights[-len(day) :] for day in values])
        )

    def compute_opening_emas(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("file_date")
        zero_seeded_emas = lists_to_matrix(summaries["gain"])
        opening_emas = np.full(zero_seeded_emas.shape, summaries["seed"][0].as_py())
        for day_index, steps in enumerate(summaries["steps"].to_numpy()[:-1]):
            opening_emas[day_index + 1] = (
                opening_emas[day_index] * decays**steps + zero_seeded_emas[day_index]
            )
        return summaries.select([*SYMBOL_DAY_KEYS, "seed"]).append_column(
            "opening", matrix_to_lists(opening_emas)
        )

    summaries = daily_values.select(
        *SYMBOL_DAY_KEYS,
        size("values").alias("steps"),
        get("values", 0).alias("first_value"),
        aggregate("values", lit(0.0), lambda acc, value: acc + value).alias(
            "value_sum"
        ),
        compute_zero_seeded_ema("values").alias("gain"),
    )
    opening_emas = (
        summaries.select(*SYMBOL_DAY_KEYS, "steps", "gain", seed.alias("seed"))
        .groupBy("symbol")
        .applyInArrow(
            compute_opening_emas,
            "symbol string, file_date date, seed double, opening array<double>",
        )
    )
    return daily_values.join(opening_emas, SYMBOL_DAY_KEYS)


def running_averages(
    values: np.ndarray, decays: np.ndarray, opening_emas: np.ndarray
) -> np.ndarray:
    """Return one row per decay: its opening EMA, followed by the EMA after each of ``values``."""
    emas = np.column_stack([opening_emas, np.outer(1 - decays, values)])
    stride = 1
    while stride <= len(values):
        emas[:, stride:] += (decays**stride)[:, None] * emas[:, :-stride]
        stride *= 2
    return emas
