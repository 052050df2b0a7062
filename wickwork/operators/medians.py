"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    percentile_approx,
    when,
)

from wickwork.operators.shaping import join_summary
from wickwork.session import checkpoint

_ACCURACY = 10_000
_MIN_BRACKETED_ROWS = 100


def with_positions(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add cumulative and total counts for :func:`median_from_counts`, given one ``count`` row per group and value."""
    weight = when(col(value).isNotNull(), col("count"))
    running_window = Window.partitionBy(*keys).orderBy(value)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "up_to": F.sum(weight).over(running_window),
            "total": F.sum(weight).over(group_window),
        }
    )


def median_from_counts(value: str) -> Column:
    """Return an aggregate over :func:`with_positions` output that averages the one or two middle values."""
    cumulative_count = col("up_to")
    total = col("total")
    is_middle = (2 * cumulative_count >= total) & (
        2 * (cumulative_count - col("count")) <= total
    )
    return avg(when(is_middle, col(value)))


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    spread_by: str,
    beside: Sequence[Column] = (),
    accuracy: int = _ACCURACY,
) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group, in two passes that both pre-aggregate.

    The first pass brackets the median between two approximate quantiles, and computes any extra
    aggregates given in ``beside``. The second clamps every value to the bracket, which does not
    change the median. So for a large group, only a fraction on the order of ``1 / accuracy`` of the
    values is shuffled and sorted, regardless of the distribution.
    """
    group_stats = checkpoint(
        df.groupBy(*keys).agg(
            *beside, _median_bracket(value, accuracy).alias("bracket")
        )
    )
    clamped = least(greatest(value, col("bracket")[0]), col("bracket")[1])
    medians = (
        join_summary(df, group_stats.select(*keys, "bracket"), keys, spread_by)
        .groupBy(*keys, clamped.alias(value))
        .count()
        .transform(with_positions, keys, value)
        .groupBy(*keys)
        .agg(median_from_counts(value).alias("median"))
    )
    return group_stats.drop("bracket").join(medians, list(keys))


def _median_bracket(value: str, accuracy: int) -> Column:
    """Return an aggregate of guaranteed lower and upper bounds on the median; null for very small groups.

    An approximate quantile's rank error is at most one row plus ``1 / accuracy`` of the rows. So in a group
    of at least ``n`` rows, with ``n <= accuracy``, the quantiles at ``0.5 - 3/n`` and ``0.5 + 3/n`` suffice.
    """
    min_rows = min(_MIN_BRACKETED_ROWS, accuracy)
    probabilities = [
        0.5 + sign * 3 / n for n in (accuracy, min_rows) for sign in (-1, 1)
    ]
    quantiles = percentile_approx(value, probabilities, accuracy)
    row_count = count(value)
    return when(row_count >= accuracy, F.slice(quantiles, 1, 2)).when(
        row_count >= min_rows, F.slice(quantiles, 3, 2)
    )
