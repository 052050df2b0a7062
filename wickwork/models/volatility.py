"""Per-symbol GARCH(1,1) models, fitted without collecting a symbol's returns into a single task.

With the long-run variance fixed at ``v``, the mean squared return, the model

    s(k+1) = v * (1 - alpha - beta) + alpha * r(k)^2 + beta * s(k)

is a weighted average ``(1 - w) * v + w * m``, where ``m`` is an exponential moving average (EMA) of
squared returns with decay ``beta`` and ``w = alpha / (1 - beta)``. Once each day's opening EMAs are
precomputed for a fine grid of betas, any candidate can be scored on each day independently. The
grid search makes three passes over the days: a coarse search, a finer search over ``w`` for each
beta, and a local search around the best few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from wickwork.operators.returns import observed_returns
from wickwork.operators.shaping import join_summary
from wickwork.operators.smoothing import (
    pack_daily_values,
    running_averages,
    with_opening_averages,
)
from wickwork.session import checkpoint, get_partition_count

MAX_PERSISTENCE = 0.999
MIN_OBSERVATIONS = 200

# Beta and w are searched in log-odds space, which gives equal resolution near 0 and near 1.
# A candidate is identified by "rung" (an index into this beta grid) and "odds" (the log-odds of w).
_BETAS = np.concatenate([[0.0], 1 / (1 + np.exp(-np.linspace(-9.0, 6.9, 322)))])
_COARSE_BETA_INDICES = range(0, len(_BETAS), 7)

_SCORES_SCHEMA = (
    "symbol string, file_date date, base_variance double, steps bigint, scores array<struct<"
    "rung: bigint, odds: double, alpha: double, beta: double, loss: double, next_variance: double>>"
)


class _SearchPass(NamedTuple):
    """A grid search pass: the beta index and log-odds offsets to try around each centre.

    ``keep`` is the number of top betas to retain, each with its best candidate.
    """

    rung_steps: np.ndarray
    odds_steps: np.ndarray
    keep: int


_SEARCH_PASSES = (
    _SearchPass(
        np.array([0]), np.linspace(-9.8, 7.0, 15), keep=len(_COARSE_BETA_INDICES)
    ),
    _SearchPass(np.array([0]), np.linspace(-0.96, 0.96, 9), keep=5),
    _SearchPass(np.arange(-3, 4), np.linspace(-0.36, 0.36, 13), keep=1),
)


def fit_garch(prices: DataFrame) -> DataFrame:
    """Fit alpha and beta to each symbol's one-minute returns and forecast the next variance."""
    squared_return = col("forward_return") * col("forward_return")
    days = checkpoint(
        pack_daily_values(observed_returns(prices, [1]), squared_return).drop("times")
    )
    symbol_window = Window.partitionBy("symbol")
    observations = F.sum("steps").over(symbol_window)
    base_variance = when(
        observations >= MIN_OBSERVATIONS,
        F.sum("value_sum").over(symbol_window) / observations,
    )
    days = with_opening_averages(
        days, _BETAS, seed=base_variance.otherwise(0.0)
    ).filter(col("seed") > 0)
    days = checkpoint(days.repartition(get_partition_count(prices.sparkSession)))

    coarse_grid = [
        struct(lit(index).alias("rung"), lit(0.0).alias("odds"))
        for index in _COARSE_BETA_INDICES
    ]
    best_candidates = _run_search_pass(
        days.withColumn("centres", array(*coarse_grid)), _SEARCH_PASSES[0]
    )
    for search_pass in _SEARCH_PASSES[1:]:
        centres = best_candidates.groupBy("symbol").agg(
            collect_list(struct("rung", "odds")).alias("centres")
        )
        best_candidates = _run_search_pass(
            join_summary(days, centres, ["symbol"], spread_by="file_date"), search_pass
        )
    return best_candidates.select(
        "symbol",
        "observations",
        "base_variance",
        "alpha",
        "beta",
        "loss",
        "next_variance",
    )


def _run_search_pass(days: DataFrame, search_pass: _SearchPass) -> DataFrame:
    """Score the candidates around each symbol's centres over all its days and keep those with the lowest loss."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield _score_day(batch.slice(index, 1), search_pass)

    scores = days.mapInArrow(score_batches, _SCORES_SCHEMA).select(
        "*", inline("scores")
    )
    candidates = scores.groupBy("symbol", "base_variance", "rung", "odds").agg(
        F.max("alpha").alias("alpha"),
        F.max("beta").alias("beta"),
        F.sum("steps").alias("observations"),
        (F.sum("loss") / F.sum("steps")).alias("loss"),
        max_by("next_variance", "file_date").alias("next_variance"),
    )
    # Each symbol has a fixed number of candidates, so these window partitions stay small.
    rank_within_beta = row_number().over(
        Window.partitionBy("symbol", "rung").orderBy("loss", "odds")
    )
    rank_within_symbol = row_number().over(
        Window.partitionBy("symbol").orderBy("loss", "rung")
    )
    best_per_beta = (
        candidates.repartition("symbol")
        .withColumn("place", rank_within_beta)
        .filter(col("place") == 1)
    )
    return best_per_beta.withColumn("place", rank_within_symbol).filter(
        col("place") <= search_pass.keep
    )


def _score_day(day: pa.RecordBatch, search_pass: _SearchPass) -> pa.RecordBatch:
    """Compute each candidate's total loss and closing variance for one day."""
    squared_returns = day["values"][0].values.to_numpy()
    opening_emas = day["opening"][0].values.to_numpy()
    base_variance = day["seed"][0].as_py()
    centres = day["centres"][0].values
    beta_indices = np.add.outer(
        centres.field("rung").to_numpy(), search_pass.rung_steps
    ).ravel()
    log_odds = np.add.outer(
        centres.field("odds").to_numpy().repeat(len(search_pass.rung_steps)),
        search_pass.odds_steps,
    )
    in_bounds = (beta_indices >= 0) & (beta_indices < len(_BETAS))
    beta_indices, log_odds = beta_indices[in_bounds], log_odds[in_bounds]

    betas = _BETAS[beta_indices, None]
    alphas = np.minimum(
        (1 - betas) / (1 + np.exp(-log_odds)), np.nextafter(MAX_PERSISTENCE - betas, 0)
    )
    losses, closing_variances = np.empty((2, *log_odds.shape))
    for row, ema in enumerate(
        running_averages(
            squared_returns, _BETAS[beta_indices], opening_emas[beta_indices]
        )
    ):
        variances = base_variance + np.outer(
            alphas[row] / (1 - betas[row]), ema - base_variance
        )
        losses[row] = (
            np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]
        ).sum(axis=1)
        closing_variances[row] = variances[:, -1]

    fields = {
        "rung": beta_indices[:, None],
        "odds": log_odds,
        "alpha": alphas,
        "beta": betas,
        "loss": losses,
        "next_variance": closing_variances,
    }
    columns = [
        np.broadcast_to(field, log_odds.shape).ravel() for field in fields.values()
    ]
    scores = pa.StructArray.from_arrays(columns, names=list(fields))
    return pa.record_batch(
        {
            "symbol": day["symbol"],
            "file_date": day["file_date"],
            "base_variance": day["seed"],
            "steps": [len(squared_returns)],
            "scores": pa.ListArray.from_arrays([0, len(scores)], scores),
        }
    )
