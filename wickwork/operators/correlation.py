"""Exact correlations between all symbols, as a blocked matrix product.

Symbols are hashed into groups and time is split into periods. A task multiplies the returns of two
groups over one period; the partial products of a tile (a pair of groups) are then summed. Every task
is bounded in both symbols and time, and pairs exist only as matrix entries: a tile emits just the
few rows that the caller selects from it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
)

from wickwork.functions.arrow import matrix_to_lists
from wickwork.functions.times import DAY_MS, floor_time
from wickwork.operators.shaping import join_summary
from wickwork.session import checkpoint

GROUP_SIZE = 128
_PERIOD_MS = 32 * DAY_MS
_TILE_KEY = ["row_group", "column_group"]
_MOMENTS_SCHEMA = "row_group int, column_group int, rows array<string>, columns array<string>, sums array<double>"

# Sums of the 16-bit words of doubles, and of their squares, are exact for over 2**19 observations: 15 years of 15-minute data.
_PIECES = 4
_SUMS = 6 + 2 * (_PIECES + 1)


class Tile(NamedTuple):
    """Correlations of ``symbols`` (rows) with ``peers`` (columns), both sorted by code point.

    An entry is NaN for a symbol with itself, for too few shared timestamps, and for constant returns.
    """

    symbols: np.ndarray
    peers: np.ndarray
    observations: np.ndarray
    correlation: np.ndarray


def map_correlation_tiles(
    returns: DataFrame,
    select_pairs: Callable[[Tile], pa.Table],
    schema: str,
    min_observations: int,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Apply ``select_pairs`` to tiles that together cover each ordered pair of symbols exactly once.

    ``returns`` has one ``forward_return`` per ``symbol`` and ``open_time``. Each pair is correlated
    over exactly the timestamps that both symbols share.
    """
    by_period = returns.groupBy(
        "symbol", floor_time("open_time", _PERIOD_MS).alias("period")
    )
    series = checkpoint(
        by_period.agg(
            collect_list(struct("open_time", "forward_return")).alias("points")
        )
    )
    num_groups = max(
        1, math.ceil(series.select("symbol").distinct().count() / group_size)
    )
    # Centre returns on an approximate median before summing, so that a tiny variance is not lost to rounding.
    period_median = sort_array("points.forward_return")[shiftright(size("points"), 1)]
    centres = series.groupBy("symbol").agg(
        percentile_approx(period_median, 0.5).alias("centre")
    )
    replicated = join_summary(
        series, centres, ["symbol"], spread_by="period"
    ).withColumns(
        {
            "group": pmod(F.hash("symbol"), lit(num_groups)),
            "other": explode(sequence(lit(0), lit(num_groups - 1))),
        }
    )
    tiled = replicated.select(
        least("group", "other").alias("row_group"),
        greatest("group", "other").alias("column_group"),
        "period",
        "group",
        "symbol",
        "centre",
        "points.open_time",
        "points.forward_return",
    )

    def finalize_tile(period_moments: pa.Table) -> pa.Table:
        tile = _correlate(period_moments, min_observations)
        if period_moments["row_group"][0] == period_moments["column_group"][0]:
            return select_pairs(tile)
        transposed = Tile(
            tile.peers, tile.symbols, tile.observations.T, tile.correlation.T
        )
        return pa.concat_tables([select_pairs(tile), select_pairs(transposed)])

    moments = tiled.groupBy(*_TILE_KEY, "period").applyInArrow(
        _period_moments, _MOMENTS_SCHEMA
    )
    return moments.groupBy(_TILE_KEY).applyInArrow(finalize_tile, schema)


def _period_moments(series: pa.Table) -> pa.Table:
    """Compute the count and the sums of x, y, xx, yy and xy over shared timestamps for one tile and period.

    They are followed by the exact sums that :func:`_has_variance` uses to detect a constant x or y.
    """
    times, col_idx = np.unique(
        pc.list_flatten(series["open_time"]).to_numpy(), return_inverse=True
    )
    row_idx = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["open_time"]).to_numpy()
    )
    values, present = np.zeros((2, len(series), len(times)))
    values[row_idx, col_idx], present[row_idx, col_idx] = (
        pc.list_flatten(series["forward_return"]).to_numpy(),
        1.0,
    )

    row_mask, col_mask = (
        series["group"].to_numpy() == series[key][0].as_py() for key in _TILE_KEY
    )
    centred = (values - series["centre"].to_numpy()[:, None]) * present
    x = centred[row_mask]
    has_x = present[row_mask]
    y = centred[col_mask].T
    has_y = present[col_mask].T
    words = np.moveaxis(
        (values + 0.0).view(np.uint16).reshape(*values.shape, _PIECES), 2, 0
    ).astype(float, order="C")
    exact_terms = np.concatenate([words, np.square(words).sum(axis=0, keepdims=True)])
    moments = [
        has_x @ has_y,
        x @ has_y,
        has_x @ y,
        (x * x) @ has_y,
        has_x @ (y * y),
        x @ y,
    ]
    moments += [term[row_mask] @ has_y for term in exact_terms]
    sums = np.stack(moments + [has_x @ term[col_mask].T for term in exact_terms])
    axis_symbols = [
        series["symbol"].filter(mask).to_pylist() for mask in (row_mask, col_mask)
    ]
    return (
        series.select(_TILE_KEY)
        .slice(0, 1)
        .append_column("rows", pa.array(axis_symbols[:1], pa.list_(pa.string())))
        .append_column("columns", pa.array(axis_symbols[1:], pa.list_(pa.string())))
        .append_column("sums", matrix_to_lists(sums.reshape(1, -1)))
    )


def _correlate(period_moments: pa.Table, min_observations: int) -> Tile:
    """Sum a tile's moments across periods, whose symbols may differ, and normalize them to correlations."""
    symbols, peers = (
        np.unique(pc.list_flatten(period_moments[axis]).to_numpy())
        for axis in ("rows", "columns")
    )
    totals = np.zeros((_SUMS, len(symbols), len(peers)))
    for rows, columns, sums in zip(
        period_moments["rows"].to_numpy(),
        period_moments["columns"].to_numpy(),
        period_moments["sums"],
    ):
        row_idx, col_idx = np.ix_(
            np.searchsorted(symbols, rows), np.searchsorted(peers, columns)
        )
        totals[:, row_idx, col_idx] += sums.values.to_numpy().reshape(
            _SUMS, len(rows), len(columns)
        )

    count, x, y, xx, yy, xy = totals[:6]
    exact_x, exact_y = np.split(totals[6:], 2)
    with np.errstate(all="ignore"):
        sq_dev_x = xx - x * x / count
        sq_dev_y = yy - y * y / count
        correlation = np.clip(
            (xy - x * y / count) / (np.sqrt(sq_dev_x) * np.sqrt(sq_dev_y)), -1, 1
        )
    is_valid = (
        (count >= min_observations)
        & _has_variance(exact_x, count)
        & _has_variance(exact_y, count)
    )
    correlation[~is_valid | (symbols[:, None] == peers[None, :])] = np.nan
    return Tile(symbols, peers, count.astype(np.int64), correlation)


def _has_variance(exact_sums: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Flag non-constant values: they are constant iff each 16-bit word has an integer mean and no squared deviation."""
    means, remainders = np.divmod(exact_sums[:_PIECES], np.maximum(count, 1))
    return remainders.any(axis=0) | (
        count * np.square(means).sum(axis=0) != exact_sums[_PIECES]
    )
