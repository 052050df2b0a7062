"""Tests for which outputs the forward-return jobs write, skip and leave unchanged."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import (
    DAY,
    MINUTE,
    to_epoch_ms,
    snapshot_data_files,
    make_raw_df,
    make_kline,
    make_raw_table,
    read_file,
    make_trade,
)
from tests.comparing import assert_same_table, collect_sorted_rows
from wickwork.operators.candles import clean_candles
from wickwork.operators.returns import forward_returns
from wickwork.operators.shaping import DaySet
from wickwork.queries.targets import features_with_targets

MIDNIGHT = to_epoch_ms("2024-01-02")
DAYS = [date(2024, 1, day) for day in range(1, 6)]
STORED_SCHEMA = [
    ("open_time", pa.int64()),
    *((f"return_{h}m", pa.float32()) for h in range(1, 121)),
]
KLINES = [
    make_kline(MIDNIGHT - MINUTE, 2.0),
    make_kline(MIDNIGHT - 2 * MINUTE, 1.0),
    make_kline(MIDNIGHT, 3.0),
    make_kline(MIDNIGHT + 1, 9.0),
    make_kline(None, 1.0, file_date=DAYS[2]),
    make_kline(MIDNIGHT + 2 * DAY, 1.0),
    make_kline(MIDNIGHT, 1.0, file_date=DAYS[3]),
]


def folder(day):
    return f"symbol=AAAUSDT/interval=1m/date={day}"


@pytest.fixture
def source(tmp_path):
    pq.write_table(make_raw_table("klines", KLINES), tmp_path / "klines.parquet")
    return str(tmp_path / "klines.parquet")


@pytest.mark.parametrize("max_listed", [0, 20_000])
def test_forward_returns_excludes_lookahead_only_days(spark, max_listed):
    candles_df = clean_candles(make_raw_df(spark, "klines", KLINES))
    first_day_filter = f"file_date = '{DAYS[0]}'"
    days = DaySet(
        candles_df.filter(first_day_filter).select(
            "symbol", "bar_interval", "file_date"
        ),
        max_listed,
    )
    assert_same_table(
        forward_returns(candles_df, only=days),
        forward_returns(candles_df).filter(first_day_filter),
    )


@pytest.mark.parametrize("replays", [0, 2])
def test_features_handle_null_duplicate_and_missing_rows_and_write_sorted_partitions(
    spark, tmp_path, monkeypatch, replays
):
    null_first_duplicates = [
        make_kline(MIDNIGHT + MINUTE, None),
        make_kline(MIDNIGHT + MINUTE, 5.0),
    ]
    klines = [*KLINES[:5], *null_first_duplicates, make_kline(MIDNIGHT, 1.0, None)]
    trades = [
        make_trade(1, MIDNIGHT - 1, 2.0),
        make_trade(2, MIDNIGHT, None),
        make_trade(3, MIDNIGHT, 1.0, None),
    ] * replays
    for table_name, rows in (("klines", klines), ("agg_trades", trades)):
        pq.write_table(
            make_raw_table(table_name, rows), tmp_path / f"{table_name}.parquet"
        )
    monkeypatch.setattr(
        "wickwork.queries.shared.new_folder", lambda _, prefix: str(tmp_path / prefix)
    )

    features_df = features_with_targets(spark, str(tmp_path))
    times = [MIDNIGHT + minute * MINUTE for minute in range(-2, 2)]
    assert collect_sorted_rows(
        features_df, "open_time", "return_1m", "trade_count", "vwap"
    ) == [
        (times[0], 1.0, 0, None),
        (times[1], 0.5, 1, 2.0) if replays else (times[1], 0.5, 0, None),
        (times[2], 0.0, 0, None),
        (times[3], 0.0, 0, None),
    ]
    data_files = snapshot_data_files(tmp_path / "features").values()
    assert [
        read_file(data_file)["open_time"].to_pylist() for data_file in data_files
    ] == [times[:2], times[2:]]
