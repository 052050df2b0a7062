"""Tests that sketch-based estimates stay within their stated error bounds."""

from datetime import timedelta

import numpy as np

from tests import brute_force
from tests.comparing import run_reference_sql
from wickwork.queries import returns, trades


def assert_quantiles(values, estimates, rank_error):
    values = np.sort(values)
    rank_tolerance = rank_error * len(values) + 1
    assert [values[0], *estimates.values(), values[-1]] == sorted(
        [values[0], *estimates.values(), values[-1]]
    )
    for quantile, estimate in estimates.items():
        assert (
            np.searchsorted(values, estimate, "left")
            <= quantile * len(values) + rank_tolerance
        )
        assert (
            np.searchsorted(values, estimate, "right")
            >= quantile * len(values) - rank_tolerance
        )


def test_trade_size_quantiles(spark, lake):
    notionals_by_symbol = dict(
        list(run_reference_sql("trades", lake).to_pandas().groupby("symbol").notional)
    )
    estimates = trades.approx_trade_size_quantiles(spark, lake).collect()
    assert {row.symbol: row.trade_count for row in estimates} == {
        symbol: len(notionals) for symbol, notionals in notionals_by_symbol.items()
    }
    for row in estimates:
        assert_quantiles(
            notionals_by_symbol[row.symbol],
            {0.5: row.p50, 0.9: row.p90, 0.99: row.p99},
            0.02,
        )


def test_return_quantiles(spark, lake):
    exact_returns = brute_force.compute_return_matrix(lake)
    estimates = returns.approx_return_quantiles(spark, lake).collect()
    assert {
        row.horizon: row.observations for row in estimates
    } == exact_returns.count().to_dict()
    for row in estimates:
        assert_quantiles(
            exact_returns[row.horizon].dropna(),
            dict(zip([0.01, 0.05, 0.5, 0.95, 0.99], row[2:])),
            0.002,
        )


def test_distinct_price_level_counts(spark, lake):
    daily_prices = dict(
        list(
            run_reference_sql("trades", lake)
            .to_pandas()
            .groupby(["symbol", "file_date"])
            .price
        )
    )
    estimates = trades.approx_price_levels(spark, lake).collect()
    assert {row[:2]: row.trade_count for row in estimates} == {
        key: len(prices) for key, prices in daily_prices.items()
    }
    for row in estimates:
        for estimate, window_days in ((row.day_levels, 1), (row.week_levels, 7)):
            window_prices = [
                daily_prices.get((row.symbol, row.file_date - timedelta(days_ago)), ())
                for days_ago in range(window_days)
            ]
            distinct_count = len(set().union(*window_prices))
            assert (
                estimate >= 1
                and abs(estimate - distinct_count) <= 2 + 0.05 * distinct_count
            )


def test_frequent_trade_sizes(spark, lake):
    reference_trades = run_reference_sql("trades", lake).to_pandas()
    symbol_totals = reference_trades.groupby("symbol").size()
    exact_counts = reference_trades.groupby(["symbol", "quantity"]).size().to_dict()
    estimates = {
        row[:2]: row for row in trades.frequent_trade_sizes(spark, lake).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * symbol_totals[key[0]]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row.symbol_trades == symbol_totals[row.symbol]
        assert (
            exact_counts[key]
            >= 0.005 * row.symbol_trades
            >= abs(row.estimated_count - exact_counts[key])
        )
