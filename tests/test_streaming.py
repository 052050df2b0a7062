"""Tests that streaming results match batch results regardless of arrival order or crashes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    MINUTE,
    to_epoch_ms,
    make_raw_df,
    make_kline,
    make_raw_table,
    make_trade,
)
from tests.comparing import collect_sorted_rows
from wickwork.plans.corrections import compact_trades, merge_trade_lines
from wickwork.sources.tables import SCHEMAS
from wickwork.streaming import trades

NOON = to_epoch_ms("2024-01-01T12:00")
HALF_HOURS = {"block_ms": 30 * MINUTE}


def make_file_stream(spark, base_dir: Path, table_name, batches):
    """Add one file per batch to a table's input directory and return a stream that reads one file per trigger."""
    input_dir = base_dir / table_name
    input_dir.mkdir(exist_ok=True)
    for batch in batches:
        file_index = len(list(input_dir.iterdir()))
        pq.write_table(batch, input_dir / f"{file_index}.parquet")
        os.utime(input_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1))
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )


def test_late_candle_with_lower_row_id_retracts_alert(spark, tmp_path):
    root = str(tmp_path / "alerts")
    trade_stream = make_file_stream(
        spark,
        tmp_path,
        "agg_trades",
        [make_raw_table("agg_trades", [make_trade(1, NOON, 5.0)])],
    )
    for row_id, high, expected_alerts in [(2, 4.0, 1), (1, 5.0, 0)]:
        candle = make_raw_table(
            "klines", [make_kline(NOON, 2.0, row_id=row_id, low=1.0, high=high)]
        )
        trades.start_range_alerts(
            trade_stream, make_file_stream(spark, tmp_path, "klines", [candle]), root
        ).awaitTermination()
        assert (
            len(collect_sorted_rows(trades.read_range_alerts(spark, root)))
            == expected_alerts
        )


def test_rejects_block_length_change_for_existing_table(spark, tmp_path):
    root = str(tmp_path / "bars")
    trade_stream = make_file_stream(
        spark,
        tmp_path,
        "agg_trades",
        [make_raw_table("agg_trades", [make_trade(1, NOON)])],
    )
    trades.start_minute_bars(trade_stream, root).awaitTermination()
    with pytest.raises(ValueError, match="another block_ms"):
        trades.start_minute_bars(trade_stream, root, **HALF_HOURS)


def test_late_trade_accesses_only_its_bucket_and_keeps_journal_compact(spark, tmp_path):
    def process_batch(rows):
        stream = make_file_stream(
            spark, tmp_path, "agg_trades", [make_raw_table("agg_trades", rows)]
        )
        trades.start_minute_bars(
            stream, str(tmp_path / "bars"), buckets=4
        ).awaitTermination()

    process_batch([make_trade(1, NOON, symbol=f"S{i}") for i in range(40)])
    all_files = sorted((tmp_path / "bars").rglob("*.parquet"))
    bucket_files = [
        path
        for path in all_files
        if "S0" in pq.ParquetFile(path).read()["symbol"].to_pylist()
    ]
    for path in set(all_files) - set(bucket_files):
        path.write_bytes(b"made-up damage that a read would trip over")
    process_batch([make_trade(1, NOON, symbol="S0"), make_trade(2, NOON, symbol="S0")])

    journal, bars = (
        pq.ParquetFile(path).read().to_pandas().query("symbol == 'S0'")
        for path in bucket_files
    )
    assert list(journal.agg_trade_id) == [1, 2] and list(bars.trade_count) == [2]
    assert (
        sorted((tmp_path / "bars").rglob("*.parquet")) == all_files
        and len(all_files) == 8
    )
    assert all(
        path.read_bytes().startswith(b"made-up")
        for path in set(all_files) - set(bucket_files)
    )


def test_single_block_assignment_avoids_explode(spark, capsys):
    trades_df = make_raw_df(
        spark, "agg_trades", [make_trade(1, NOON - 1), make_trade(2, NOON)]
    )
    assigned_df = trades._assign_time_blocks(trades_df, **HALF_HOURS)
    assigned_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert collect_sorted_rows(assigned_df, "agg_trade_id", "block") == [
        (1, NOON - 30 * MINUTE),
        (2, NOON),
    ]


def test_large_journal_is_not_rewritten_and_replays_are_deduplicated(spark, tmp_path):
    def process_batch(trade_ids):
        batch = make_raw_table(
            "agg_trades",
            [make_trade(trade_id, NOON, float(trade_id + 1)) for trade_id in trade_ids],
        )
        stream = make_file_stream(spark, tmp_path, "agg_trades", [batch])
        trades.start_minute_bars(stream, str(tmp_path / "bars")).awaitTermination()
        return {
            path: path.read_bytes()
            for path in (tmp_path / "bars/_stream").rglob("data.parquet")
        }

    before = process_batch(range(1, 60_000))
    assert before.items() < process_batch([0, 7, 60_000]).items()
    assert len(process_batch([0, 8, 60_001])) == 2
    bars_df = trades.read_minute_bars(spark, str(tmp_path / "bars"))
    assert collect_sorted_rows(bars_df, "open", "close", "trade_count") == [
        (1.0, 60_002.0, 60_002)
    ]
