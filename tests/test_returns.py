"""Tests for forward return semantics and edge cases."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force
from tests.building import DAY, MINUTE, to_epoch_ms, day_of, make_raw_df, make_kline
from tests.comparing import assert_same_table, collect_sorted_rows
from wickwork.functions.numbers import safe_return
from wickwork.operators.candles import clean_candles, find_time_violations
from wickwork.operators.returns import forward_returns
from wickwork.sources.tables import read_table

MIDNIGHT = to_epoch_ms("2024-01-02")


def collect_non_zero_returns(spark, klines, **options):
    returns = forward_returns(
        clean_candles(make_raw_df(spark, "klines", klines)), **options
    )
    rows = collect_sorted_rows(returns, "open_time", "horizon_returns")
    return {time: {h: r for h, r in enumerate(values, 1) if r} for time, values in rows}


def test_returns_use_exact_timestamps_across_gaps_and_midnight(spark):
    cases = {
        -6: (100, {1: 0.1, 3: -1, 5: -0.5, 6: -0.25}),
        -5: (110, {2: -1, 4: -60 / 110, 5: -35 / 110}),
        -3: (0, {}),
        -2: (None, {}),
        -1: (50, {1: 0.5, 120: 1}),
        0: (75, {119: 25 / 75, 120: 125 / 75}),
        119: (100, {1: 1}),
        120: (200, {}),
    }
    actual = collect_non_zero_returns(
        spark,
        [make_kline(MIDNIGHT + m * MINUTE, close) for m, (close, _) in cases.items()],
    )
    assert actual == {
        MIDNIGHT + m * MINUTE: {h: np.float32(r) for h, r in returns.items()}
        for m, (_, returns) in cases.items()
    }


def test_forward_returns_and_safe_return_agree_on_numeric_edge_cases(spark):
    cases = [
        (-2.0, -1.0, -0.5),
        (math.nan, 1.0, 0.0),
        (math.inf, 1.0, 0.0),
        (1.0, math.inf, 0.0),
        (0.0, 1.0, 0.0),
        (1e-30, 1e30, math.inf),
        (1e-300, 1e300, 0.0),
    ]
    klines = [
        make_kline(n * DAY + step * MINUTE, case[step])
        for n, case in enumerate(cases)
        for step in (0, 1)
    ]
    wide_returns = collect_non_zero_returns(spark, klines)
    scalar_returns = (
        spark.createDataFrame(cases, "c double, f double, r double")
        .select(safe_return("c", "f"))
        .collect()
    )
    assert (
        [wide_returns[n * DAY].get(1, 0.0) for n in range(len(cases))]
        == [r for (r,) in scalar_returns]
        == [r for *_, r in cases]
    )


def test_horizon_can_span_multiple_days(spark):
    klines = [make_kline(MIDNIGHT - MINUTE, 1.0), make_kline(MIDNIGHT + 2 * DAY, 3.0)]
    assert collect_non_zero_returns(spark, klines, max_horizon=3000)[
        MIDNIGHT - MINUTE
    ] == {2881: 2.0}


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("AB"), st.integers(-130, 130), st.none() | st.floats()
        ),
        max_size=60,
    )
)
def test_returns_match_brute_force_using_first_row_per_minute(spark, rows):
    first_closes = {}
    for symbol, minute, close in rows:
        first_closes.setdefault((symbol, MIDNIGHT + minute * MINUTE), close)
    expected = brute_force.compute_target_returns(
        [(s, "1m", day_of(time), time, c) for (s, time), c in first_closes.items()]
    )
    klines = make_raw_df(
        spark,
        "klines",
        [make_kline(MIDNIGHT + m * MINUTE, close, s) for s, m, close in rows],
    )
    assert collect_sorted_rows(
        forward_returns(clean_candles(klines.repartition(3)))
    ) == sorted(expected)


def test_clean_candles_is_idempotent(spark, awkward_lake):
    cleaned_df = clean_candles(read_table(spark, awkward_lake, "klines"))
    assert_same_table(clean_candles(cleaned_df), cleaned_df)


@pytest.mark.parametrize(
    "time", [MIDNIGHT + 1, MIDNIGHT + 1000, MIDNIGHT - MINUTE, MIDNIGHT * 1000]
)
def test_strict_mode_fails_on_any_violation(spark, time):
    klines = make_raw_df(
        spark,
        "klines",
        [
            make_kline(t, 1.0, file_date=day_of(MIDNIGHT))
            for t in (MIDNIGHT, None, time)
        ],
    )
    assert find_time_violations(klines.filter(col("row_id") < 3), strict=True).isEmpty()
    with pytest.raises(ValueError, match=str(time)):
        find_time_violations(klines, strict=True)
