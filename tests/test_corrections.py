"""Tests that compaction and upserts are idempotent and touch only the affected partitions."""

from datetime import datetime

from tests.building import (
    DAY,
    MINUTE,
    to_epoch_ms,
    snapshot_data_files,
    day_of,
    make_raw_df,
    make_kline,
    read_file,
    find_rewritten_partitions,
    make_trade,
    make_trade_line,
)
from tests.comparing import collect_sorted_rows
from wickwork.operators.candles import clean_candles
from wickwork.plans.corrections import (
    apply_candle_fixes,
    compact_trades,
    merge_trade_lines,
    with_change_type,
)
from wickwork.sources.datasets import PartitionedDataset
from wickwork.sources.layouts import CANDLES, TRADES

START = to_epoch_ms("2024-01-01")


def read_latest_quarantine(spark, root):
    return spark.read.parquet(str(max(root.glob("_runs/*/quarantine"))))


def find_rewritten_dates(before, after):
    return [partition[-10:] for partition in find_rewritten_partitions(before, after)]


def test_compaction_writes_one_sorted_file_per_partition_and_quarantines_invalid_trades(
    spark, tmp_path
):
    valid_trades = [
        make_trade(trade_id, START + (trade_id * 7) % 5)
        for trade_id in range(200, 0, -1)
    ]
    wrong_date_trade = make_trade(203, START - 1, file_date=day_of(START))
    invalid_trades = [
        make_trade(201, START, 0.0),
        make_trade(202, START, is_buyer_maker=None),
        wrong_date_trade,
    ]
    raw_df = make_raw_df(
        spark, "agg_trades", [*valid_trades, *valid_trades, *invalid_trades]
    ).repartition(4)
    quarantine_df = compact_trades(
        PartitionedDataset(spark, str(tmp_path), TRADES), raw_df
    )

    assert collect_sorted_rows(quarantine_df, "agg_trade_id", "reason") == [
        (201, "bad_price"),
        (202, "null_side"),
        (203, "wrong_date"),
    ]
    (compacted_table,) = map(read_file, snapshot_data_files(tmp_path).values())
    sort_keys = [
        (row["transact_time"], row["agg_trade_id"])
        for row in compacted_table.to_pylist()
    ]
    assert sort_keys == sorted(
        (row["transact_time"], row["agg_trade_id"]) for row in valid_trades
    )


def test_candle_fixes_rewrite_only_changed_partitions(spark, tmp_path):
    dataset = PartitionedDataset(spark, str(tmp_path), CANDLES)
    dataset.replace(
        clean_candles(
            make_raw_df(
                spark,
                "klines",
                [make_kline(START + t, 1.0) for t in (0, MINUTE, DAY, 2 * DAY)],
            )
        )
    )
    before = snapshot_data_files(tmp_path)
    close_prices = {START: 2.0, START + DAY: 1.0, START + 2 * DAY: None}
    fixes = [
        make_kline(open_time, close, received_at=datetime(2024, 2, 1))
        for open_time, close in close_prices.items()
    ]

    changes = apply_candle_fixes(dataset, make_raw_df(spark, "kline_fixes", fixes))
    after = snapshot_data_files(tmp_path)
    assert collect_sorted_rows(changes, "open_time", "change") == [(START, "updated")]
    assert [
        close for _, close in collect_sorted_rows(dataset.read(), "open_time", "close")
    ] == [2.0, 1.0, 1.0, 1.0]
    assert find_rewritten_dates(before, after) == ["2024-01-01"]
    assert collect_sorted_rows(
        read_latest_quarantine(spark, tmp_path), "fix_id", "reason"
    ) == [(3, "bad_close")]

    assert apply_candle_fixes(
        dataset, make_raw_df(spark, "kline_fixes", fixes)
    ).isEmpty()
    assert snapshot_data_files(tmp_path) == after


def test_merge_can_move_trade_to_another_partition(spark, tmp_path):
    dataset = PartitionedDataset(spark, str(tmp_path), TRADES)
    compact_trades(
        dataset,
        make_raw_df(
            spark, "agg_trades", [make_trade(1, START), make_trade(2, START + DAY)]
        ),
    )
    before = snapshot_data_files(tmp_path)
    corrected_time = START + 2 * DAY
    lines = [
        {
            "symbol": "AAAUSDT",
            "file_date": day_of(corrected_time),
            "csv_line": make_trade_line(n, corrected_time),
        }
        for n in (1, "")
    ]

    changes = merge_trade_lines(dataset, make_raw_df(spark, "trade_lines", lines))
    after = snapshot_data_files(tmp_path)
    assert collect_sorted_rows(changes, "agg_trade_id", "change") == [(1, "updated")]
    assert collect_sorted_rows(dataset.read(), "agg_trade_id", "transact_time") == [
        (1, corrected_time),
        (2, START + DAY),
    ]
    assert "2024-01-02" not in find_rewritten_dates(before, after)
    assert collect_sorted_rows(
        read_latest_quarantine(spark, tmp_path), "line", "reason"
    ) == [(make_trade_line("", corrected_time), "null_id")]

    assert merge_trade_lines(
        dataset, make_raw_df(spark, "trade_lines", lines)
    ).isEmpty()
    assert snapshot_data_files(tmp_path) == after


def test_merge_reads_only_partitions_that_may_contain_incoming_trade_ids(
    spark, tmp_path
):
    dataset = PartitionedDataset(spark, str(tmp_path), TRADES)
    compact_trades(
        dataset,
        make_raw_df(
            spark, "agg_trades", [make_trade(1, START), make_trade(9, START + DAY)]
        ),
    )
    unaffected_file = min(tmp_path.rglob("data.parquet"))
    # Corrupt the first Parquet page, leaving the footer intact.
    unaffected_file.write_bytes(
        b"PAR1" + b"\xff" * 20 + unaffected_file.read_bytes()[24:]
    )
    line = {
        "symbol": "AAAUSDT",
        "file_date": day_of(START + DAY),
        "csv_line": make_trade_line(9, START + DAY),
    }
    assert collect_sorted_rows(
        merge_trade_lines(dataset, make_raw_df(spark, "trade_lines", [line])), "change"
    ) == [("updated",)]


def test_replace_deduplicates_and_repartitions_in_single_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = PartitionedDataset._write

    def explain_and_write(self, df, *args):
        df.explain()
        original_write(self, df, *args)

    monkeypatch.setattr(
        "wickwork.sources.datasets._Partitioned._write", explain_and_write
    )
    dataset = PartitionedDataset(spark, str(tmp_path), TRADES)
    trades = [make_trade(1, START), make_trade(2, START + DAY)]
    dataset.replace(make_raw_df(spark, "agg_trades", 3 * trades), distinct=True)
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert collect_sorted_rows(dataset.read(), "agg_trade_id") == [(1,), (2,)]


def test_with_change_type_joins_only_changed_dates(spark, tmp_path, capsys):
    dataset = PartitionedDataset(spark, str(tmp_path), TRADES)
    dataset.replace(
        make_raw_df(
            spark,
            "agg_trades",
            [make_trade(1, START), make_trade(2, START), make_trade(3, START + DAY)],
        )
    )
    correction = {
        "symbol": "AAAUSDT",
        "file_date": day_of(START + DAY),
        "csv_line": make_trade_line(2, START + DAY),
    }
    changes = merge_trade_lines(
        dataset, make_raw_df(spark, "trade_lines", [correction])
    )

    labelled_df = with_change_type(dataset.read(), changes, ["symbol", "agg_trade_id"])
    labelled_df.explain()
    assert "PartitionFilters: [isnotnull(date" in capsys.readouterr().out
    assert collect_sorted_rows(labelled_df, "agg_trade_id", "change") == [
        (1, "kept"),
        (2, "updated"),
        (3, "kept"),
    ]
    assert (
        collect_sorted_rows(
            with_change_type(
                dataset.read(), changes.limit(0), ["symbol", "agg_trade_id"]
            ),
            "change",
        )
        == [("kept",)] * 3
    )
