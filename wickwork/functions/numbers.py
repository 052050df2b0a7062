"""Strict number parsing, returns, and aggregates that tolerate degenerate input."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    covar_pop,
    isnan,
    kll_sketch_get_quantile_double,
    length,
    lit,
    regexp_extract,
    rtrim,
    stddev_pop,
    trim,
    try_divide,
    var_pop,
    when,
)

from wickwork.functions import ColumnOrName, as_column

# A plain cast would also accept "1d", "NaN", "Infinity" and hexadecimal floats.
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DECIMAL_PARTS = r"\A[+-]?(\d*+)\.?(\d*+)[eE]?(.*)"
_INTEGER = r"\A[+-]?\d++\z"


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a decimal number, allowing a sign, an exponent and surrounding spaces."""
    return trim(text).rlike(_DECIMAL)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double; return null if it is not a decimal number."""
    return when(is_decimal(text), trim(text).try_cast("double"))


def is_whole_decimal(text: ColumnOrName) -> Column:
    """Check whether a decimal string is a whole number, inspecting its digits so rounding cannot hide a fraction."""
    integer_part, fractional_part, exponent = (
        regexp_extract(trim(text), _DECIMAL_PARTS, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(integer_part, fractional_part), lit("0")))
    decimal_point_pos = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0.0)
    )
    return when(
        is_decimal(text),
        (last_nonzero_pos == 0) | (last_nonzero_pos <= decimal_point_pos),
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ``text`` as a 64-bit integer, allowing a sign and surrounding spaces; return null if invalid."""
    text = trim(text)
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether ``value`` is finite, propagating nulls. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Check whether ``value`` is finite and greater than 0, propagating nulls."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def is_false_or_null(condition: Column) -> Column:
    """Check whether ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all rules pass."""
    return coalesce(
        *(when(is_false_or_null(rule), name) for name, rule in rules.items())
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return when(~isnan(value), as_column(value))


def zero_non_finite(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinities with 0."""
    return finite_or_null(value).otherwise(0.0)


def simple_return(start_value: ColumnOrName, end_value: ColumnOrName) -> Column:
    """Compute ``(end_value - start_value) / start_value``, or null if either is null or ``start_value`` is 0."""
    start_value = as_column(start_value)
    return try_divide(as_column(end_value) - start_value, start_value)


def safe_return(start_value: ColumnOrName, end_value: ColumnOrName) -> Column:
    """Compute a simple return as stored in the target dataset: 0 where undefined, cast to float as the last step."""
    return zero_non_finite(simple_return(start_value, end_value)).cast("float")


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate function: check whether the values differ. Avoids variance, which can exceed 0 from rounding alone."""
    return F.min(value) < F.max(value)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: compute the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_variation(x) & has_variation(y), try_divide(covar_pop(x, y), stddev_product)
    )


def slope(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: compute the least-squares slope of ``y`` on ``x`` (both non-null), or null if ``x`` is constant."""
    return when(has_variation(x), try_divide(covar_pop(x, y), var_pop(x)))


def sketch_quantiles(
    sketch: ColumnOrName, quantiles: Mapping[str, float]
) -> list[Column]:
    """Estimate quantiles from a KLL sketch of doubles, returning one named column per quantile."""
    return [
        kll_sketch_get_quantile_double(sketch, lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    ]
