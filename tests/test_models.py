"""Tests that compare the models with single-machine reference fits on the same data."""

import random
from datetime import date

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tests.building import MINUTE, to_epoch_ms, make_raw_df, make_kline, make_trade
from tests.comparing import assert_same_table, run_reference_sql, collect_sorted_rows
from wickwork.models.anomalies import score_minute_anomalies
from wickwork.models.shapes import cluster_return_paths, principal_components
from wickwork.models.volatility import fit_garch
from wickwork.operators.candles import minute_prices
from wickwork.operators.trades import deduplicate_trades
from wickwork.queries import candles, models, returns

SPLIT_TIME = to_epoch_ms("2022-05-02")
FEATURES = ["one", "x1", "x2"]


def make_prices_df(spark, **closes):
    """Build a prices DataFrame from each symbol's closes at consecutive minutes."""
    klines = [
        make_kline(SPLIT_TIME + n * MINUTE, c, symbol)
        for symbol in closes
        for n, c in enumerate(closes[symbol])
    ]
    return minute_prices(make_raw_df(spark, "klines", klines))


def random_walk(minutes, seed=0):
    return np.exp(np.cumsum(np.random.default_rng(seed).normal(0, 0.001, minutes)))


def test_smoothed_close_matches_ema_recurrence(spark, lake):
    expected = run_reference_sql("prices", lake, "ORDER BY symbol, open_time").select(
        ["symbol", "open_time", "close"]
    )
    for name, span in {"ema_fast": 12, "ema_slow": 120}.items():
        alpha = 2 / (span + 1)
        last_ema = {}
        ema_values = []
        for symbol, close in zip(
            expected["symbol"].to_pylist(), expected["close"].to_pylist()
        ):
            last_ema[symbol] = alpha * close + (1 - alpha) * last_ema.get(symbol, close)
            ema_values.append(last_ema[symbol])
        expected = expected.append_column(name, [ema_values])
    assert_same_table(candles.smoothed_close(spark, lake), expected)


def fit_least_squares(train, test, horizon):
    """Fit OLS and return the expected column values, or None if the training set is too small or rank-deficient."""
    if len(train) < 100 or np.linalg.matrix_rank(train[FEATURES]) < 3:
        return None
    weights = np.linalg.lstsq(train[FEATURES], train[horizon])[0]
    errors = [test[horizon] - test[FEATURES] @ weights, test[horizon]]
    return [
        len(train),
        len(test),
        *weights,
        *(np.sqrt(np.mean(error**2)) if len(test) else None for error in errors),
    ]


def assert_same_fits(actual, expected):
    expected = {key: fit for key, fit in expected.items() if fit}
    assert expected and actual.keys() == expected.keys()
    for key, fit in expected.items():
        assert [value is None for value in actual[key]] == [
            value is None for value in fit
        ]
        assert_allclose(
            np.array(actual[key], dtype=float),
            np.array(fit, dtype=float),
            rtol=1e-7,
            atol=1e-12,
        )


def test_pooled_regression_matches_least_squares(spark, lake):
    samples = brute_force.build_regression_samples(lake)
    expected = {}
    for h in range(1, 121):
        labeled = samples[["open_time", *FEATURES, h]].dropna()
        expected[h] = fit_least_squares(
            labeled[labeled.open_time + h * MINUTE < SPLIT_TIME],
            labeled[labeled.open_time >= SPLIT_TIME],
            h,
        )
    assert_same_fits(
        {
            row[0]: row[1:]
            for row in models.multi_horizon_regression(spark, lake).collect()
        },
        expected,
    )


def test_rmse_is_null_when_test_set_is_empty(spark, awkward_lake):
    fits = models.multi_horizon_regression(
        spark, awkward_lake, test_from=date(2030, 1, 1)
    )
    assert (
        collect_sorted_rows(fits, "test_rows", "test_rmse", "zero_rmse")
        == [(0, None, None)] * 120
    )


def test_walk_forward_regression_matches_daily_refit(spark, lake):
    samples = brute_force.build_regression_samples(lake).dropna(subset=[15])
    expected = {}
    for (symbol, day), test in samples.groupby(["symbol", "file_date"]):
        train = samples[
            (samples.symbol == symbol)
            & (samples.open_time + 15 * MINUTE < to_epoch_ms(str(day)))
        ]
        expected[symbol, day] = fit_least_squares(train, test, 15)
    assert_same_fits(
        {
            row[:2]: row[2:]
            for row in models.walk_forward_regression(spark, lake).collect()
        },
        expected,
    )


def test_classifier_holdout_log_loss_is_close_to_maximum_likelihood_fit(spark, lake):
    samples = (
        brute_force.build_regression_samples(lake)
        .dropna(subset=[5])
        .sort_values(["symbol", "open_time"])
    )
    train = samples[samples.open_time + 5 * MINUTE < SPLIT_TIME]
    test = samples[samples.open_time >= SPLIT_TIME]
    x = train[FEATURES].to_numpy()
    weights = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ ((train[5] > 0) - p))
    reference_loss = np.logaddexp(
        0, np.where(test[5] > 0, -1, 1) * (test[FEATURES] @ weights)
    ).mean()

    scored = collect_sorted_rows(models.direction_classifier(spark, lake))
    assert [row[:3] for row in scored] == list(
        zip(test.symbol, test.open_time, test[5] > 0)
    )
    assert all(0 < p < 1 for *_, p in scored)
    assert (
        -np.mean([np.log(p if is_up else 1 - p) for *_, is_up, p in scored])
        <= reference_loss + 0.005
    )


def test_classifier_returns_no_rows_unless_training_set_has_both_classes(
    spark, awkward_lake
):
    assert models.direction_classifier(
        spark, awkward_lake, test_from=date(2020, 1, 1)
    ).isEmpty()


@pytest.mark.parametrize("paths", [1, 5, 8])
def test_each_path_gets_own_cluster_for_small_inputs(spark, paths):
    result = cluster_return_paths(
        make_prices_df(spark, A=random_walk(121 + 15 * (paths - 1)))
    )
    assert collect_sorted_rows(result, "cluster", "distance") == [
        (cluster, 0.0) for cluster in range(paths)
    ]


def test_all_clusters_are_used_despite_stale_feed_and_outlier(spark):
    outlier_closes = [1.0] * 120 + [1e9]
    result = cluster_return_paths(
        make_prices_df(
            spark, FROZEN=[2.0] * 3_000, SPIKED=outlier_closes, MOVING=random_walk(300)
        )
    )
    assert {cluster for (cluster,) in collect_sorted_rows(result, "cluster")} == set(
        range(8)
    )


def test_clustering_excludes_paths_with_overflowing_returns(spark):
    result = cluster_return_paths(
        make_prices_df(spark, WILD=[1e-200] + [1e200] * 120, MOVING=random_walk(300))
    )
    assert collect_sorted_rows(result, "symbol") == [("MOVING",)] * 12


def test_identical_paths_share_one_cluster(spark):
    assert (
        collect_sorted_rows(
            cluster_return_paths(make_prices_df(spark, A=[2.0] * 421)),
            "cluster",
            "distance",
        )
        == [(0, 0.0)] * 21
    )


def test_clusters_converge_with_inertia_at_most_final_return_octile_baseline(
    spark, lake
):
    paths = brute_force.compute_return_paths(lake)
    result = (
        models.return_path_clusters(spark, lake)
        .toPandas()
        .set_index(["symbol", "open_time"])
        .sort_index()
    )
    assert result.index.equals(paths.index) and result.cluster.between(0, 7).all()

    centroids = paths.groupby(result.cluster).mean()
    assert_allclose(
        result.distance,
        np.linalg.norm(paths - centroids.loc[result.cluster].to_numpy(), axis=1),
        atol=1e-12,
    )
    min_distances = np.linalg.norm(
        paths.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.mean(result.distance <= min_distances + 1e-12) >= 0.97

    sorted_paths = paths.sort_values(120, kind="stable")
    octile_means = sorted_paths.groupby(
        8 * np.arange(len(paths)) // len(paths)
    ).transform("mean")
    assert (result.distance**2).sum() <= (
        (sorted_paths - octile_means) ** 2
    ).to_numpy().sum()


def test_principal_components_match_leading_eigenvectors(spark, lake):
    vectors = brute_force.compute_return_matrix(lake).dropna()
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.to_numpy().T))
    expected = [
        (
            c,
            h,
            loading * np.sign(eigenvectors[-1, -c]),
            eigenvalues[-c],
            eigenvalues[-c] / eigenvalues.sum(),
            len(vectors),
        )
        for c in (1, 2, 3)
        for h, loading in enumerate(eigenvectors[:, -c], 1)
    ]
    assert_allclose(
        collect_sorted_rows(models.return_path_components(spark, lake)),
        expected,
        rtol=1e-7,
        atol=1e-9,
    )


@pytest.mark.parametrize(("moving_vectors", "row_count"), [(0, 0), (2, 0), (3, 360)])
def test_principal_components_require_four_distinct_vectors(
    spark, moving_vectors, row_count
):
    prices = make_prices_df(
        spark,
        FLAT=[2.0] * 300,
        ALSO_FLAT=[3.0] * 300,
        MOVING=random_walk(120 + moving_vectors),
    )
    assert principal_components(prices).count() == row_count


def test_similar_paths_match_exact_nearest_neighbours(spark, lake):
    paths = brute_force.compute_return_paths(lake)
    query_paths = paths.loc["ADAUSDT"]
    candidate_paths = paths.drop("ADAUSDT")
    matches = (
        returns.similar_return_paths(spark, lake)
        .toPandas()
        .sort_values(["open_time", "place"])
    )
    assert set(matches.open_time) == set(query_paths.index)
    for open_time, neighbours in matches.groupby("open_time"):
        distances = ((candidate_paths - query_paths.loc[open_time]) ** 2).sum(
            axis=1
        ) ** 0.5
        match_keys = list(zip(neighbours.match_symbol, neighbours.match_time))
        assert list(neighbours.place) == [1, 2, 3, 4, 5] and len(set(match_keys)) == 5
        assert_allclose(neighbours.distance, distances.loc[match_keys], atol=1e-12)
        assert_allclose(neighbours.distance, distances.nsmallest(5), atol=1e-12)


def garch_loss(returns, alpha, beta):
    """Run the GARCH(1,1) recursion and return the mean loss and next variance, vectorized over alpha and beta."""
    base_variance = np.mean(returns**2)
    variance, loss = base_variance + 0 * alpha, 0
    for squared_return in returns**2:
        loss = loss + np.log(variance) + squared_return / variance
        variance = (
            base_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return loss / len(returns), variance


def assert_good_garch_fits(fits, returns_by_symbol):
    persistence, alpha_share = np.meshgrid(
        1 - np.geomspace(0.001, 1, 60),
        [0, 1, *1 / (1 + np.exp(np.linspace(-8, 8, 90)))],
    )
    assert {fit.symbol for fit in fits} == {
        symbol for symbol, r in returns_by_symbol.items() if len(r) >= 200 and r.any()
    }
    for fit in fits:
        returns = returns_by_symbol[fit.symbol]
        assert (
            fit.observations == len(returns)
            and min(fit.alpha, fit.beta) >= 0
            and fit.alpha + fit.beta <= 0.999
        )
        expected = [np.mean(returns**2), *garch_loss(returns, fit.alpha, fit.beta)]
        assert_allclose(
            [fit.base_variance, fit.loss, fit.next_variance], expected, rtol=1e-9
        )
        assert (
            fit.loss
            <= garch_loss(
                returns, persistence * alpha_share, persistence * (1 - alpha_share)
            )[0].min()
            + 0.001
        )


def test_garch_loss_is_no_worse_than_grid_search(spark, lake):
    minute_returns = brute_force.compute_return_matrix(lake)[1].dropna()
    returns_by_symbol = {
        symbol: returns.to_numpy()
        for symbol, returns in minute_returns.groupby("symbol")
    }
    assert_good_garch_fits(
        models.volatility_model(spark, lake).collect(), returns_by_symbol
    )


def test_garch_handles_spikes_flat_periods_and_regime_changes(spark):
    noise = np.random.default_rng(3).normal(0, 0.001, (5, 2000))
    minutes = np.arange(2000)
    scales = {
        "STEADY": 1,
        "SPIKED": np.where(minutes % 700 == 350, 3000, 1),
        "PAUSED": minutes % 900 < 200,
        "REGIMES": np.where(minutes < 1000, 1, 30),
        "WAVES": np.exp(2 * np.sin(minutes / 9)),
    }
    closes = {
        symbol: np.exp(np.cumsum(steps * scale))
        for steps, (symbol, scale) in zip(noise, scales.items())
    }
    klines = [
        make_kline(SPLIT_TIME + (n - 900) * MINUTE, c, symbol)
        for symbol in closes
        for n, c in enumerate(closes[symbol])
    ]
    fits = fit_garch(minute_prices(make_raw_df(spark, "klines", klines))).collect()
    assert_good_garch_fits(
        fits, {symbol: np.diff(c) / c[:-1] for symbol, c in closes.items()}
    )


def test_flags_only_injected_anomalies(spark):
    rng, klines, trades = random.Random(5), [], []
    # Synthetic data where the busy symbol's normal trade rate would be a burst for the quiet symbol.
    for symbol, base_rate in {"QUIET": 2, "BUSY": 80}.items():
        for minute in range(200):
            open_time = SPLIT_TIME + minute * MINUTE
            anomaly_minute = minute if symbol == "QUIET" else None
            close = rng.gauss(100, 0.05) * (
                1.2 if symbol == "QUIET" and minute >= 160 else 1
            )
            klines.append(make_kline(open_time, close, symbol))
            for _ in range(
                120 if anomaly_minute == 40 else rng.randint(base_rate, 2 * base_rate)
            ):
                price = close * (1.1 if anomaly_minute == 120 else rng.gauss(1, 0.0002))
                quantity = rng.uniform(1, 3) * (
                    0.02
                    if anomaly_minute == 40
                    else 5_000 if anomaly_minute == 80 else 1
                )
                trade_id = len(trades)
                trades.append(
                    make_trade(
                        trade_id,
                        open_time,
                        price,
                        symbol,
                        quantity=quantity,
                        is_buyer_maker=trade_id % 2 == 0,
                    )
                )
    prices = minute_prices(make_raw_df(spark, "klines", klines))
    scored = score_minute_anomalies(
        prices, deduplicate_trades(make_raw_df(spark, "agg_trades", trades))
    )
    expected_reasons = {
        40: "trade_burst",
        80: "turnover_surge",
        120: "off_candle",
        160: "close_jump",
    }
    flagged = collect_sorted_rows(
        scored.where("is_unusual"), "symbol", "open_time", "reason"
    )
    assert flagged == [
        ("QUIET", SPLIT_TIME + minute * MINUTE, reason)
        for minute, reason in expected_reasons.items()
    ]


def test_flags_stale_feed_unless_price_is_always_constant(spark):
    rng = random.Random(8)
    closes = [
        100.0 if 300 <= minute < 312 else rng.gauss(100, 0.02) for minute in range(600)
    ]
    klines = [
        make_kline(SPLIT_TIME + minute * MINUTE, close, "LIVELY")
        for minute, close in enumerate(closes)
    ]
    klines += [
        make_kline(SPLIT_TIME + minute * MINUTE, 1.0, "PEGGED") for minute in range(600)
    ]
    empty_trades = deduplicate_trades(make_raw_df(spark, "agg_trades", []))
    scored = score_minute_anomalies(
        minute_prices(make_raw_df(spark, "klines", klines)), empty_trades
    )
    flagged = collect_sorted_rows(
        scored.where("is_unusual"), "symbol", "open_time", "reason"
    )
    assert flagged == [
        ("LIVELY", SPLIT_TIME + minute * MINUTE, "stuck_close")
        for minute in range(307, 312)
    ]


def test_long_stale_period_does_not_shift_anomaly_baseline(spark):
    closes = {
        f"FROZEN{length}": random_walk(2_000, seed=length) for length in (240, 600)
    }
    closes["FROZEN240"][:240] = closes["FROZEN600"][1_200:1_800] = 1.0
    scored = score_minute_anomalies(
        make_prices_df(spark, **closes),
        deduplicate_trades(make_raw_df(spark, "agg_trades", [])),
    )
    flagged = scored.where("reason = 'stuck_close'").groupBy("symbol")
    assert collect_sorted_rows(flagged.count()) == [
        ("FROZEN240", 233),
        ("FROZEN600", 593),
    ]
    assert collect_sorted_rows(flagged.max("score")) == [
        ("FROZEN240", 239.0),
        ("FROZEN600", 599.0),
    ]


def test_scores_every_minute_with_price_or_trade(spark, lake):
    scored = models.unusual_trading_minutes(spark, lake).toArrow()
    key_columns = ["symbol", "open_time"]
    assert_same_table(
        scored.select(key_columns),
        run_reference_sql("repair_klines_from_trades", lake).select(key_columns),
    )
    assert np.isfinite(scored["score"].to_numpy()).all()
    assert 0 < scored["is_unusual"].to_numpy().mean() < 0.05
