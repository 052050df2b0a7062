"""Order-dependent operations over a key's full history: running aggregates, gap detection and sessionization.

None uses a window over all rows of a key. Rows are processed block by block, and only one or two
summary rows per block enter the per-key window that connects the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    struct,
    when,
)

from wickwork.functions import ColumnOrName

Aggregate = Callable[[ColumnOrName], Column]


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the running sum of each value, including the current row. ``block`` must ascend with ``order_by``."""
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        values,
        F.sum,
        lambda prior, current: coalesce(prior + current, current),
    )


def with_running_maxima(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the running maximum of each value, including the current row. ``block`` must ascend with ``order_by``."""
    return _with_running_aggregate(df, keys, order_by, values, F.max, greatest)


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Aggregate,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Use ``combine`` to merge the aggregate of a key's prior blocks with the running aggregate within each block."""
    # The join would infer this null filter on one side only, preventing the two sides from reusing upstream shuffles.
    df = df.filter(col("block").isNotNull())
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = df.groupBy(*keys, "block").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    prior_totals = struct(
        *(aggregate(name).over(prior_blocks_window).alias(name) for name in values)
    )

    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in values.items()
            }
        )
        .join(
            block_totals.select(*keys, "block", prior_totals.alias("carried")),
            [*keys, "block"],
        )
        .withColumns(
            {name: combine(col("carried")[name], col(name)) for name in values}
        )
        .drop("carried")
    )


def find_gaps(
    points: DataFrame, keys: Sequence[str], position_col: str, step: int, block: Column
) -> DataFrame:
    """Return one row per pair of consecutive points that are more than ``step`` apart.

    Positions must be distinct within a key and ``block`` must ascend with them. The result has the
    keys and two structs, ``before`` and ``after``, with the other columns of the two points.
    """
    point = struct(*(name for name in points.columns if name not in keys))
    block_window = Window.partitionBy(*keys, "block").orderBy(position_col)
    paired = points.withColumn("block", block).select(
        *keys,
        "block",
        point.alias("before"),
        lead(point).over(block_window).alias("after"),
        lag(position_col).over(block_window).isNull().alias("is_first"),
    )
    is_gap = col("after")[position_col] - step > col("before")[position_col]
    # The first and last points of all blocks share one window partition per key; interior gaps stay partitioned by block.
    is_boundary = col("is_first") | col("after").isNull()
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col("block"))
    ).orderBy(col("before")[position_col])
    next_point = coalesce("after", lead("before").over(boundary_window))
    return (
        paired.filter(is_boundary | is_gap)
        .select(*keys, "before", next_point.alias("after"))
        .filter(is_gap)
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge a key's disjoint ``start``..``end`` spans that are at most ``max_gap`` apart.

    ``measures`` maps additional columns to their aggregate functions. A key's spans share one window
    partition, so their number must be bounded; see :func:`block_sessions` if it is not.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    flagged = spans.withColumn(
        "opens", col("start") - lag("end").over(window) > max_gap
    )
    sessionized = flagged.withColumn("session", count_if("opens").over(window))
    agg_exprs = [
        aggregate(name).alias(name)
        for name, aggregate in {"start": F.min, "end": F.max, **measures}.items()
    ]
    return sessionized.groupBy(*keys, "session").agg(*agg_exprs).drop("session")


def block_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Aggregate],
    block_ms: int,
) -> DataFrame:
    """Merge spans within each ``block``. ``at_edge`` flags sessions that may cross a block boundary."""
    sessions = merge_spans(spans, [*keys, "block"], max_gap, measures)
    near_block_start = col("start") - max_gap < col("block")
    near_block_end = col("end") + max_gap >= col("block") + block_ms
    return sessions.withColumn("at_edge", near_block_start | near_block_end)


def merge_boundary_sessions(
    sessions: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge the :func:`block_sessions` that continue across block boundaries; the others pass through."""
    bucketed = sessions.withColumn("lane", when(~col("at_edge"), col("block")))
    return merge_spans(bucketed, [*keys, "lane"], max_gap, measures).drop("lane")
