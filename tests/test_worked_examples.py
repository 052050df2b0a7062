"""Tests that check reports against hand-calculated results on small synthetic inputs."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.building import (
    DAY,
    MINUTE,
    make_trade_archive,
    to_epoch_ms,
    coin,
    make_kline,
    make_snapshot_page,
    make_raw_table,
    make_trade,
)
from tests.comparing import collect_sorted_rows
from wickwork.queries import all_queries

START = to_epoch_ms("2020-02-01")
FIRST = date(2020, 2, 1)
WEEK = "20200201"
HOUR = 60 * MINUTE


@pytest.fixture
def query(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                make_raw_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        return collect_sorted_rows(
            all_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def make_klines_from_closes(closes, symbol="AAAUSDT", interval_ms=MINUTE, start=START):
    return [
        make_kline(start + n * interval_ms, close, symbol)
        for n, close in enumerate(closes)
    ]


def make_object_listing(prefix, sizes):
    return [
        {
            "object_key": f"{prefix}/date=2020-02-{day:02}/data.parquet",
            "size_bytes": sizes[day],
        }
        for day in sizes
    ]


def test_barrier_touches(query):
    klines = make_klines_from_closes(
        [100.0, 100.5, 102.0, 100.0]
    ) + make_klines_from_closes([5.0] * 121, "CALM")
    actual = query(
        "barrier_touches",
        "symbol",
        "open_time",
        "minutes_to_touch",
        "touch_return",
        "side",
        klines=klines,
    )
    assert actual[:6] == [
        ("AAAUSDT", START, 2, 0.02, "upper"),
        ("AAAUSDT", START + MINUTE, 1, 1.5 / 100.5, "upper"),
        ("AAAUSDT", START + 2 * MINUTE, 1, -2 / 102, "lower"),
        ("AAAUSDT", START + 3 * MINUTE, None, None, "incomplete"),
        ("CALM", START, None, None, "none"),
        ("CALM", START + MINUTE, None, None, "incomplete"),
    ]


def test_forward_volatility(query):
    actual = query(
        "forward_volatility",
        klines=make_klines_from_closes([100.0, 103.0] + [98.88] * 14),
    )
    assert [row[2:] for row in actual[:2]] == [
        (approx(math.hypot(0.03, 0.04)), None, None),
        (None, None, None),
    ]


def test_daily_price_impact(query):
    trades = [
        make_trade(n, START + n * MINUTE, 1e6, is_buyer_maker=n % 2 == 0)
        for n in range(1, 31)
    ]
    actual = query(
        "daily_price_impact",
        klines=make_klines_from_closes([4.0, 5.0] * 16),
        agg_trades=trades,
    )
    assert actual == [("AAAUSDT", FIRST, 30, approx((0.25 + 0.2) / 2), approx(1))]


def test_kline_shape_violations(query):
    valid_fields = {
        "open": 2.0,
        "high": 3.0,
        "low": 1.0,
        "close": 2.0,
        "volume": 5.0,
        "taker_buy_volume": 5.0,
    }
    violations = {
        "bad_price": {"low": 0.0},
        "low_above_high": {"low": 4.0},
        "close_outside_range": {"close": 3.5},
        "open_outside_range": {"open": 0.5},
        "bad_volume": {"volume": -1.0},
        "bad_taker_volume": {"taker_buy_volume": 5.5},
    }
    klines = [
        make_kline(START + n * MINUTE, **valid_fields | overrides)
        for n, overrides in enumerate([*violations.values(), {}])
    ]
    assert [
        reason
        for _, reason in query(
            "kline_shape_violations", "open_time", "reason", klines=klines
        )
    ] == [*violations]


def test_kline_fix_delays(query):
    fixes = [
        make_kline(START, close, received_at=datetime(2020, 2, day))
        for day, close in [(1, 1), (1, 2), (4, 3), (4, 4)]
    ]
    actual = query(
        "kline_fix_delays", klines=make_klines_from_closes([1.0]), kline_fixes=fixes
    )
    assert actual == [("1m", 0, 2, 1, approx(1 / 3)), ("1m", 3, 2, 2, 1.0)]


def test_series_coverage(query):
    actual = query(
        "series_coverage",
        lake_objects=make_object_listing(
            "raw/aggTrades/symbol=A", {1: 10, 2: 20, 5: 30}
        ),
    )
    assert actual == [("trades", "A", "", FIRST, date(2020, 2, 5), 3, 0.6, 60)]


def test_missing_trade_days(query):
    second_day = date(2020, 2, 2)
    third_day = date(2020, 2, 3)
    candle_objects = make_object_listing(
        "raw/klines/symbol=A/interval=1h", {1: 1, 2: 1, 3: 1}
    )
    tables = {
        "lake_objects": candle_objects
        + make_object_listing("raw/aggTrades/symbol=A", {1: 1}),
        "backfill_requests": [{"symbol": "A", "file_date": second_day}],
        "trade_archives": [make_trade_archive(third_day, [], "A")],
    }
    assert query("missing_trade_days", **tables) == [
        ("A", second_day, True, False),
        ("A", third_day, False, True),
    ]


def test_taker_sweeps(query):
    buys = [
        make_trade(1, START, 10.0),
        make_trade(2, START, 14.0, quantity=3.0),
        make_trade(3, START + 1, 9.0),
    ]
    sells = [
        make_trade(4, START, 10.0, is_buyer_maker=True),
        make_trade(5, START, 8.0, is_buyer_maker=True),
    ]
    actual = query(
        "taker_sweeps",
        "is_buyer_maker",
        "trade_count",
        "notional",
        "slippage",
        agg_trades=buys * 2 + sells,
    )
    assert actual == [(False, 2, 52.0, approx(0.3)), (True, 2, 18.0, approx(0.1))]


def test_snapshot_rank_coverage(query):
    pages = [
        make_snapshot_page(WEEK, [coin("AAA", rank) for rank in (1, 2, 2, 5, None, 0)])
    ]
    assert query("snapshot_rank_coverage", snapshot_pages=pages) == [
        (WEEK, 6, 2, 5, 2, 1)
    ]


def test_reconcile_ranking_prices(query):
    pages = [
        make_snapshot_page(
            WEEK,
            [
                coin("AAA", 1, 1.0),
                coin("BBB", 2, 3.0),
                coin("CCC", 3, 5.0),
                coin("DDD", 4),
            ],
        )
    ]
    klines = [
        row
        for name in ("AAA", "BBB", "CCC")
        for row in make_klines_from_closes([2.0, 4.0], f"{name}USDT")
    ]
    actual = query(
        "reconcile_ranking_prices",
        "symbol",
        "deviation",
        klines=klines,
        snapshot_pages=pages,
    )
    assert actual == [("AAAUSDT", -0.5), ("BBBUSDT", 0.0), ("CCCUSDT", 0.25)]


def test_market_concentration_handles_very_large_values(query):
    pages = [
        make_snapshot_page(
            WEEK, [coin("AAA", 1, market_cap=3e200), coin("BBB", 11, market_cap=1e200)]
        )
    ]
    assert query(
        "market_concentration", "top10_weight", "herfindahl", snapshot_pages=pages
    ) == [approx((0.75, 0.625))]


def test_undersized_files(query):
    mirror_objects = make_object_listing(
        "raw/aggTrades/symbol=A", {1: 100, 2: 29, 9: 140, 10: 120, 20: 0}
    )
    actual = query(
        "undersized_files",
        "size_bytes",
        "neighbours",
        "median_bytes",
        "reason",
        mirror_objects=mirror_objects,
    )
    assert actual == [(0, 0, None, "empty"), (29, 2, 120.0, "small")]


def test_return_drift(query):
    klines = make_klines_from_closes([1.0, 2.0, 2.0]) + make_klines_from_closes(
        [1.0, 1.0, 2.0, 2.0], start=START + DAY
    )
    actual = query(
        "return_drift",
        "horizon",
        "observations",
        "previous_observations",
        "ks_distance",
        klines=klines,
    )
    assert actual == [(1, 3, 2, approx(2 / 3 - 1 / 2)), (2, 2, 1, 0.0)]


def test_momentum_backtest(query):
    closes = {
        "UP": [1.0, 2.0, 3.0],
        "DOWN": [2.0, 1.0],
        **dict.fromkeys("ABC", [1.0] * 3),
    }
    actual = query(
        "momentum_backtest",
        klines=[
            row
            for symbol in closes
            for row in make_klines_from_closes(closes[symbol], symbol, HOUR)
        ],
    )
    assert [row[1:] for row in actual] == [
        (0, 0, 0.0, 0.0, 0.0, 1.0),
        approx((5, 1, 0.5, 2.0, 0.498, 1.498)),
        approx((4, 0, 0.0, 2.0, -0.002, 1.498 * 0.998)),
    ]
