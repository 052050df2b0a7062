"""Tests for the CLI, run in-process with the shared test SparkSession."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_trade_archive,
    to_epoch_ms,
    coin,
    snapshot_data_files,
    make_kline,
    make_snapshot_page,
    write_file,
    make_raw_table,
    make_trade,
    make_trade_line,
)
from tests.comparing import collect_sorted_rows
from wickwork.cli import main
from wickwork.queries import all_queries
from wickwork.sources.datasets import PartitionedDataset
from wickwork.sources.layouts import TRADES
from wickwork.streaming.trades import read_minute_bars

DAY = date(2024, 1, 2)
MIDNIGHT = to_epoch_ms("2024-01-02")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def stored(tmp_path):
    def write_raw_table(name, rows):
        table_dir = tmp_path / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(make_raw_table(name, rows), table_dir / "rows.parquet")
        return table_dir

    return write_raw_table


def test_strict_mode_writes_valid_partitions_before_failing(run, stored, tmp_path):
    source = stored(
        "klines", [make_kline(MIDNIGHT - 1, 2.0), make_kline(MIDNIGHT, 3.0)]
    )
    with pytest.raises(SystemExit, match="could not be written: 1"):
        run("targets", source, tmp_path, "--strict")
    assert list(snapshot_data_files(tmp_path / "forward_returns")) == [
        f"symbol=AAAUSDT/interval=1m/date={DAY}"
    ]


def test_backfill_loads_partition_unless_dry_run(run, tmp_path):
    write_file(
        tmp_path / f"landing/AAAUSDT-aggTrades-{DAY}.zip",
        make_trade_archive(DAY, [make_trade_line(1, MIDNIGHT)])["zip_bytes"],
    )
    command = [
        "backfill",
        tmp_path / "landing",
        tmp_path / "trades",
        "--symbols",
        "AAAUSDT",
        "--days",
        DAY,
    ]
    assert "load" in run(*command, "--dry-run") and not (tmp_path / "trades").exists()
    assert "uploaded" in run(*command)
    assert list(snapshot_data_files(tmp_path / "trades")) == [
        f"symbol=AAAUSDT/date={DAY}"
    ]


def test_compact_trades_deduplicates_and_merge_lines_inserts(
    spark, run, stored, tmp_path
):
    run(
        "compact-trades",
        stored("agg_trades", [make_trade(1, MIDNIGHT)] * 2),
        tmp_path / "trades",
    )
    line = {
        "symbol": "AAAUSDT",
        "file_date": DAY,
        "csv_line": make_trade_line(2, MIDNIGHT),
    }
    assert "inserted" in run(
        "merge-lines", stored("trade_lines", [line]), tmp_path / "trades"
    )
    assert collect_sorted_rows(
        PartitionedDataset(spark, str(tmp_path / "trades"), TRADES).read(),
        "agg_trade_id",
    ) == [(1,), (2,)]


def test_rankings_exports_all_coins_and_selected_coin(run, stored, tmp_path):
    pages_dir = stored(
        "snapshot_pages", [make_snapshot_page("20200201", [coin("AAA", 3)])]
    )
    assert "median_rank" in run(
        "rankings", pages_dir, tmp_path / "export", "--coin", "AAA"
    )
    assert {path.parent.name for path in (tmp_path / "export").glob("*/*.csv")} == {
        "rankings",
        "coin",
    }


def test_skip_reasons_are_printed_even_when_every_page_fails(run, stored, tmp_path):
    stdout = run(
        "rankings",
        stored("snapshot_pages", [make_snapshot_page("20200201", status_code=503)]),
        tmp_path / "export",
    )
    assert "http_error" in stdout and "not_fetched" in stdout


def test_repair_reports_missing_partitions_and_writes_them_unless_dry_run(
    run, stored, tmp_path
):
    command = [
        "repair",
        stored("klines", [make_kline(MIDNIGHT, 3.0)]),
        tmp_path,
        "--key-prefix",
        "lake/targets",
    ]
    assert (
        "missing" in run(*command, "--dry-run")
        and not (tmp_path / "forward_returns").exists()
    )
    assert "lake/targets/forward_returns/symbol=AAAUSDT" in run(
        *command
    ) and snapshot_data_files(tmp_path / "forward_returns")


def test_stream_processes_available_source_files(spark, run, stored, tmp_path):
    run(
        "stream",
        "minute-bars",
        stored("agg_trades", [make_trade(1, MIDNIGHT + 5, 2.0)]),
        tmp_path / "bars",
    )
    assert collect_sorted_rows(
        read_minute_bars(spark, str(tmp_path / "bars")), "open_time", "close"
    ) == [(MIDNIGHT, 2.0)]
    with pytest.raises(SystemExit, match="agg_trades, klines"):
        run("stream", "range-alerts", tmp_path, tmp_path / "alerts")


def test_queries_are_listed_and_run_by_name(spark, run, stored, tmp_path):
    assert {line.split()[0] for line in run("queries").splitlines()} == set(
        all_queries()
    )
    stored("klines", [make_kline(MIDNIGHT, 1.0), make_kline(MIDNIGHT, 2.0)])
    run("query", "clean_klines", tmp_path, "--output", tmp_path / "result")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "close"
    ) == [(1.0,)]
