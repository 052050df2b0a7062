"""Tests for the query plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest

from tests.building import to_epoch_ms, write_file
from wickwork.analytics.trades import markouts, minute_features, rolling_vwap
from wickwork.operators.catalog import with_membership
from wickwork.operators.returns import forward_returns, observed_returns
from wickwork.operators.shaping import join_summary
from wickwork.operators.trades import filter_valid_trades
from wickwork.queries import all_queries
from wickwork.queries.shared import read_candles, read_prices
from wickwork.sources.files import list_files
from wickwork.sources.tables import read_table, scan_table

START = to_epoch_ms("2024-01-01")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle in a plan."""
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize("horizons", [1, 120, 1_000])
def test_returns_use_two_shuffles_regardless_of_horizon_count(
    spark, sample_lake, plan_of, horizons
):
    wide_plan = plan_of(forward_returns(read_candles(spark, sample_lake), horizons))
    assert get_shuffle_keys(wide_plan) == [
        {"symbol", "bar_interval", "open_time"},
        {"symbol", "bar_interval", "file_date"},
    ]
    long_plan = plan_of(
        observed_returns(read_prices(spark, sample_lake), range(1, horizons + 1))
    )
    assert get_shuffle_keys(long_plan) == [
        {"symbol", "bar_interval", "open_time"},
        {"symbol", "file_date"},
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_lake, plan_of):
    prices_plan = plan_of(read_prices(spark, sample_lake))
    assert "EqualTo(bar_interval,1m)" in prices_plan and "volume" not in prices_plan
    features_plan = plan_of(
        minute_features(
            filter_valid_trades(read_table(spark, sample_lake, "agg_trades"))
        )
    )
    assert (
        "GreaterThan(price,0.0)" in features_plan
        and "first_trade_id" not in features_plan
    )
    assert "zip_bytes" not in plan_of(
        all_queries()["plan_backfill"](spark, sample_lake)
    )
    assert "marketCap" not in plan_of(all_queries()["rank_summary"](spark, sample_lake))


@pytest.mark.parametrize(
    "name",
    [
        "lookup_at_offset",
        "trailing_features",
        "barrier_touches",
        "minute_trade_features",
        "rolling_trade_vwap",
    ],
)
def test_shuffle_keys_are_more_granular_than_symbol(spark, sample_lake, plan_of, name):
    plan = plan_of(all_queries()[name](spark, sample_lake))
    assert get_shuffle_keys(plan) and all(
        keys - {"symbol", "bar_interval"} for keys in get_shuffle_keys(plan)
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_join_side_with_underestimated_size_is_not_broadcast(spark, tmp_path, plan_of):
    write_file(tmp_path / "symbol=A/data.parquet", b"made up")
    listing_df = list_files(spark, str(tmp_path))
    keys_df = spark.range(10**9).selectExpr("id", "string(id) AS object_key")
    assert "Broadcast" not in plan_of(
        with_membership(keys_df, listing_df, ["object_key"], "listed")
    )
    assert "Broadcast" not in plan_of(
        join_summary(keys_df, listing_df, ["object_key"], "id", max_broadcast_bytes=0)
    )


@pytest.mark.parametrize(
    "name",
    [
        "trade_markouts",
        "notional_bars",
        "daily_trade_summary",
        "minute_trade_features",
        "rolling_trade_vwap",
        "clean_trades",
        "merge_trade_lines",
        "taker_sweeps",
    ],
)
def test_trades_are_scanned_at_most_twice(spark, awkward_lake, monkeypatch, name):
    rows_read = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def scan_with_row_counter(session, data_dir, table):
        scan_df = scan_table(session, data_dir, table)
        return (
            scan_df.mapInArrow(count_batch_rows, scan_df.schema)
            if table == "agg_trades"
            else scan_df
        )

    monkeypatch.setattr("wickwork.sources.tables.scan_table", scan_with_row_counter)
    all_queries()[name](spark, awkward_lake).collect()
    assert (
        0 < rows_read.value <= 2 * scan_table(spark, awkward_lake, "agg_trades").count()
    )


@pytest.mark.parametrize("measure", [minute_features, markouts, rolling_vwap])
def test_number_of_trades_sorted_per_task_is_bounded(spark, plan_of, measure):
    column_exprs = ["1d AS price", "1d AS quantity", "true AS is_buyer_maker"]
    trades_df = spark.range(10_000_000).selectExpr(
        "'A' AS symbol", "id AS agg_trade_id", "id AS transact_time", *column_exprs
    )
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY", plan_of(measure(trades_df)))[1]) >= 20
    )


def test_features_are_written_without_shuffling_return_columns(
    spark, awkward_lake, plan_of, monkeypatch
):
    def raise_with_plan(_, df, *args):
        # Spark preserves a shuffle at the end of a plan, so simulate the writer with a pass-through over all rows.
        raise InterruptedError(
            plan_of(df.mapInArrow(lambda batches: batches, df.schema))
        )

    def day_tasks(bytes_per_row):
        monkeypatch.setattr(
            "wickwork.operators.shaping._STORED_BYTES_PER_ROW", bytes_per_row
        )
        with pytest.raises(InterruptedError) as exc_info:
            all_queries()["features_with_targets"](spark, awkward_lake)
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", str(exc_info.value))
        assert shuffle_inputs and not any(
            "return_" in columns for columns in shuffle_inputs
        )
        (num_tasks,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", str(exc_info.value))
        return int(num_tasks)

    monkeypatch.setattr(
        "wickwork.sources.datasets._Partitioned._write", raise_with_plan
    )
    assert day_tasks(bytes_per_row=16) < day_tasks(bytes_per_row=0.0001)
