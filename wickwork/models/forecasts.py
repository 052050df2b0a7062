"""Forecasts of forward returns from recent momentum and buying pressure.

To prevent label leakage, a sample is used for training only if its return window ends before the
test period starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    exp,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from wickwork.functions.keys import SYMBOL_DAY_KEYS
from wickwork.functions.numbers import is_finite, is_positive, simple_return
from wickwork.functions.times import MINUTE_MS, day_start, utc_date
from wickwork.operators.returns import HORIZONS, with_each_return
from wickwork.operators.timeline import close_at, with_nearby_closes
from wickwork.session import checkpoint

MOMENTUM_MINUTES = 15
MIN_TRAIN_ROWS = 100

# The sums of these pairwise products are sufficient statistics for a least-squares fit and its test error.
_TERMS = ("one", "momentum", "flow", "forward_return")
_MOMENTS = {pair: "_x_".join(pair) for pair in combinations_with_replacement(_TERMS, 2)}
_WEIGHTS = {"one": "intercept", "momentum": "momentum_weight", "flow": "flow_weight"}

# A relative variance below this is rounding error: the features are constant or collinear.
_SINGULARITY_TOLERANCE = 1e-11
_MIN_PROBABILITY = 1e-6


def build_samples(prices: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Build one sample per price and horizon where ``momentum``, ``flow`` and ``forward_return`` all exist.

    ``prices`` must include ``volume`` and ``taker_buy_volume``. ``end_time`` is the end of the return window.
    """
    has_flow = is_positive("volume") & is_finite("taker_buy_volume")
    flow = when(has_flow, try_divide("taker_buy_volume", "volume")).alias("flow")
    with_closes = with_nearby_closes(
        prices.select("symbol", "open_time", "close", flow),
        before=MOMENTUM_MINUTES,
        after=max(horizons),
    )
    features = with_closes.withColumn(
        "momentum", simple_return(close_at(-MOMENTUM_MINUTES), "close")
    )
    labelled = with_each_return(features.dropna(subset=["momentum", "flow"]), horizons)
    return labelled.withColumn(
        "end_time", col("open_time") + col("horizon") * MINUTE_MS
    )


def pooled_regression(
    prices: DataFrame, test_from: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Fit and evaluate one linear regression per horizon, pooled across all symbols, in a single pass."""
    cutoff = day_start(lit(test_from))
    is_test = when(col("open_time") >= cutoff, True).when(
        col("end_time") < cutoff, False
    )
    split_moments = (
        build_samples(prices, horizons)
        .groupBy("horizon", is_test.alias("is_test"))
        .agg(*_moment_sums())
    )
    horizon_moments = split_moments.groupBy("horizon").agg(
        _sum_moments_where(~col("is_test")).alias("train"),
        _sum_moments_where(col("is_test")).alias("test"),
    )
    return _fit_and_test(horizon_moments, ["horizon"])


def walk_forward_regression(prices: DataFrame, horizon: int = 15) -> DataFrame:
    """For each symbol and day, fit a regression on the symbol's prior history and evaluate it on that day.

    Samples are aggregated by day once. Training moments are cumulative sums over those few daily rows.
    """
    samples_by_day = build_samples(prices, [horizon]).groupBy(
        "symbol",
        col("file_date").alias("tested_on"),
        date_add(utc_date("end_time"), 1).alias("known_from"),
    )
    role_dates = posexplode(array("known_from", "tested_on")).alias("role", "file_date")
    daily_moments = (
        samples_by_day.agg(*_moment_sums())
        .select("*", role_dates)
        .groupBy(SYMBOL_DAY_KEYS)
        .agg(
            _sum_moments_where(col("role") == 0).alias("learned"),
            _sum_moments_where(col("role") == 1).alias("test"),
        )
    )
    expanding_window = Window.partitionBy("symbol").orderBy("file_date")
    train = struct(
        *(
            F.sum(col("learned")[name]).over(expanding_window).alias(name)
            for name in _MOMENTS.values()
        )
    )
    return _fit_and_test(
        daily_moments.withColumn("train", train), SYMBOL_DAY_KEYS
    ).filter(col("test_rows") > 0)


def predict_direction_probabilities(
    prices: DataFrame, test_from: date, horizon: int = 5
) -> DataFrame:
    """Fit a logistic regression and predict the probability of a price increase for each test minute.

    The result is empty unless the training set contains both classes.
    """
    cutoff = day_start(lit(test_from))
    label = (col("forward_return") > 0).alias("went_up")
    samples = checkpoint(
        build_samples(prices, [horizon]).select(
            "symbol", "open_time", "end_time", "momentum", "flow", label
        )
    )
    train = samples.filter(
        (col("end_time") < cutoff) & is_finite("momentum") & is_finite("flow")
    ).select(
        col("went_up").cast("double").alias("label"),
        array_to_vector(array("momentum", "flow")).alias("features"),
    )
    test = samples.filter(col("open_time") >= cutoff)
    if train.select("label").distinct().count() < 2:
        test, log_odds = test.limit(0), lit(0.0)
    else:
        model = LogisticRegression(family="binomial", tol=1e-9).fit(train)
        momentum_weight, flow_weight = model.coefficients.toArray().tolist()
        log_odds = (
            model.intercept
            + momentum_weight * col("momentum")
            + flow_weight * col("flow")
        )
    probability = least(
        greatest(1 / (1 + exp(-log_odds)), lit(_MIN_PROBABILITY)),
        lit(1 - _MIN_PROBABILITY),
    )
    return test.select(
        "symbol", "open_time", "went_up", probability.alias("up_probability")
    )


def _moment_sums() -> list[Column]:
    term_cols = {term: lit(1.0) if term == "one" else col(term) for term in _TERMS}
    return [
        F.sum(term_cols[a] * term_cols[b]).alias(name)
        for (a, b), name in _MOMENTS.items()
    ]


def _sum_moments_where(condition: Column) -> Column:
    return struct(
        *(F.sum(when(condition, col(name))).alias(name) for name in _MOMENTS.values())
    )


def _fit_and_test(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve the normal equations from the ``train`` moments and compute RMSE from the ``test`` moments."""
    train = {pair: col("train")[name] for pair, name in _MOMENTS.items()}
    test = {pair: col("test")[name] for pair, name in _MOMENTS.items()}
    train_rows = train["one", "one"]
    test_rows = test["one", "one"]

    def centred_sum(a: str, b: str) -> Column:
        return train[a, b] - train["one", a] * train["one", b] / train_rows

    mm = centred_sum("momentum", "momentum")
    mf = centred_sum("momentum", "flow")
    ff = centred_sum("flow", "flow")
    my = centred_sum("momentum", "forward_return")
    fy = centred_sum("flow", "forward_return")
    determinant = mm * ff - mf * mf
    is_full_rank = (
        (mm > _SINGULARITY_TOLERANCE * train["momentum", "momentum"])
        & (ff > _SINGULARITY_TOLERANCE * train["flow", "flow"])
        & (determinant > _SINGULARITY_TOLERANCE * mm * ff)
    )
    slopes = {
        "momentum_weight": try_divide(my * ff - fy * mf, determinant),
        "flow_weight": try_divide(fy * mm - my * mf, determinant),
    }
    weighted_sum = (
        col("momentum_weight") * train["one", "momentum"]
        + col("flow_weight") * train["one", "flow"]
    )
    fitted = moments.filter((train_rows >= MIN_TRAIN_ROWS) & is_full_rank).withColumns(
        slopes
    )
    fitted = fitted.withColumn(
        "intercept", (train["one", "forward_return"] - weighted_sum) / train_rows
    )

    # The residual is a linear combination of the terms, so its square expands into the test moments.
    weights = {
        term: col(_WEIGHTS[term]) if term in _WEIGHTS else lit(-1.0) for term in _TERMS
    }
    squared_error = sum(
        (1 if a == b else 2) * weights[a] * weights[b] * test[a, b] for a, b in _MOMENTS
    )
    return fitted.select(
        *keys,
        train_rows.cast("bigint").alias("train_rows"),
        coalesce(test_rows.cast("bigint"), lit(0)).alias("test_rows"),
        *_WEIGHTS.values(),
        sqrt(greatest(squared_error, lit(0.0)) / test_rows).alias("test_rmse"),
        sqrt(test["forward_return", "forward_return"] / test_rows).alias("zero_rmse"),
    )
