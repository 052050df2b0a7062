"""Tests for the skew-safe operators, forcing code paths that normally run only on large inputs."""

import random
import shutil
import statistics
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, least, lit

from tests.awkward_lake import MIDNIGHTS
from tests.building import MINUTE, make_raw_df, make_kline, make_raw_table, make_trade
from tests.comparing import assert_same_table, run_reference_sql, collect_sorted_rows
from wickwork.analytics.comovement import correlated_peers, correlation_groups
from wickwork.analytics.trades import (
    markouts,
    minute_features,
    notional_bars,
    rolling_vwap,
)
from wickwork.functions.arrow import matrix_to_lists
from wickwork.operators.candles import minute_prices
from wickwork.operators.components import find_connected_components
from wickwork.operators.crowding import compute_block_stats
from wickwork.operators.medians import exact_median
from wickwork.operators.neighbours import CELL_SIZE, nearest_neighbours
from wickwork.operators.shaping import join_summary, prune_to_days, prune_to_keys
from wickwork.operators.trades import TRADE_COLUMNS, deduplicate_trades
from wickwork.queries.shared import read_prices, read_valid_trades


@pytest.fixture(scope="module")
def crowded_lake(awkward_lake, tmp_path_factory):
    """Return a skewed copy of `awkward_lake` with a third of its trades in the two milliseconds around one midnight."""
    lake_dir = shutil.copytree(
        awkward_lake, tmp_path_factory.mktemp("crowded") / "lake"
    )
    trades = pq.read_table(lake_dir / "agg_trades.parquet")
    rng = random.Random(9)
    burst_trades = [
        make_trade(
            2**40 + i,
            MIDNIGHTS[1] - rng.randint(0, 1),
            rng.randint(99, 101),
            "ADAUSDT",
            quantity=7.0,
        )
        for i in range(len(trades) // 2)
    ]
    pq.write_table(
        pa.concat_tables([trades, make_raw_table("agg_trades", burst_trades)]),
        lake_dir / "agg_trades.parquet",
    )
    return str(lake_dir)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1_000])
def test_join_summary_gives_same_result_for_broadcast_and_salted_joins(
    spark, max_broadcast_bytes
):
    skewed = spark.range(300).select("id", least(col("id"), lit(3)).alias("key"))
    summary = spark.createDataFrame(
        [(1, "cold"), (3, "hot"), (9, "unused")], "key bigint, label string"
    )
    joined = join_summary(skewed, summary, ["key"], "id", max_broadcast_bytes)
    assert joined.columns == ["key", "id", "label"]
    assert collect_sorted_rows(joined, "id", "label") == [
        (1, "cold"),
        *((n, "hot") for n in range(3, 300)),
    ]


def test_deduplicate_trades_removes_any_number_of_duplicates(spark):
    trade_ids = [*range(-130, 400), -(2**63), 2**63 - 1]
    unique_trades = [
        make_trade(trade_id, 0, 1.0, symbol)
        for symbol in ("AAAUSDT", "BBBUSDT")
        for trade_id in trade_ids
    ]
    duplicates = [
        make_trade(trade_id, 0, 1.0)
        for trade_id in [-65, -64, 63, 2**63 - 1, *[300] * 600]
    ]
    trades = make_raw_df(
        spark, "agg_trades", [*unique_trades, *duplicates]
    ).repartition(5)
    assert_same_table(
        deduplicate_trades(trades),
        make_raw_df(spark, "agg_trades", unique_trades).select(TRADE_COLUMNS),
    )


@pytest.mark.parametrize(
    ("name", "compute"),
    [
        ("minute_trade_features", minute_features),
        ("trade_markouts", markouts),
        ("rolling_trade_vwap", rolling_vwap),
        ("notional_bars", notional_bars),
    ],
)
def test_splitting_skewed_block_preserves_result(spark, crowded_lake, name, compute):
    assert_same_table(
        compute(read_valid_trades(spark, crowded_lake), max_block_rows=100),
        run_reference_sql(name, crowded_lake),
    )


def test_block_stats_flag_only_skewed_symbol(spark, crowded_lake):
    assert compute_block_stats(
        read_valid_trades(spark, crowded_lake), MINUTE, 300
    ).crowded == ["ADAUSDT"]


@pytest.mark.parametrize(("max_broadcast_bytes", "kept"), [(0, 10), (1_000, 3)])
def test_prune_to_keys_filters_only_when_keys_can_be_broadcast(
    spark, max_broadcast_bytes, kept
):
    assert collect_sorted_rows(
        prune_to_keys(spark.range(10), spark.range(3), max_broadcast_bytes)
    ) == collect_sorted_rows(spark.range(kept))


@pytest.mark.parametrize("max_listed", [2, 1])
def test_prune_to_days_keeps_only_requested_days(spark, max_listed):
    days = [
        (symbol, date(2024, 1, 1) + timedelta(n)) for n in range(3) for symbol in "AB"
    ]
    source_df, requested_df = (
        spark.createDataFrame(rows, "symbol string, file_date date")
        for rows in (days, days[1:3])
    )
    assert collect_sorted_rows(
        prune_to_days(source_df, requested_df, max_listed)
    ) == sorted(days[1:3])


@pytest.mark.parametrize("accuracy", [50, 1_000])
def test_exact_median_matches_reference_regardless_of_accuracy(spark, accuracy):
    rng = random.Random(2)
    sizes = (1, 2, 49, 50, 51, 99, 100, 101, 4000, 4001)
    groups = {
        f"spread {size}": [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in sizes
    }
    groups |= {"equal": [7.0] * 500, "two values": [1.0] * 300 + [9.0] * 300}
    groups |= {"hot value": [2.0] * 900 + groups["spread 51"]}
    rows = [
        (name, n, value)
        for name, group in groups.items()
        for n, value in enumerate(group)
    ]
    df = spark.createDataFrame(rows, "name string, n int, value double").repartition(5)
    medians = exact_median(df, ["name"], "value", spread_by="n", accuracy=accuracy)
    assert dict(collect_sorted_rows(medians)) == {
        name: statistics.median(group) for name, group in groups.items()
    }


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted_rows(roots) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 130), 200]),
    ]


def test_correlations_are_independent_of_tile_size(spark, lake):
    prices = read_prices(spark, lake)
    assert_same_table(
        correlated_peers(prices, group_size=2),
        run_reference_sql("correlated_peers", lake),
    )
    assert_same_table(
        correlation_groups(prices, group_size=2),
        run_reference_sql("correlation_groups", lake),
    )


@pytest.mark.parametrize("count", [0, 3, 2_000])
def test_probing_all_cells_gives_exact_neighbours_on_skewed_data(spark, count):
    rng = np.random.default_rng(6)
    candidate_vectors = rng.standard_t(3, (count, 4))
    query_vectors = np.vstack([rng.standard_t(3, (60, 4)), np.zeros(4)])
    candidate_vectors[: count // 3] = 0
    candidates = spark.createDataFrame(
        list(enumerate(candidate_vectors.tolist())), "match int, vector array<double>"
    )
    queries = spark.createDataFrame(
        list(enumerate(query_vectors.tolist())), "query int, vector array<double>"
    )
    matches = nearest_neighbours(
        queries, candidates, "vector", 5, cell_size=20, shard_size=50, probes=100
    )
    actual = collect_sorted_rows(matches, "query", "place", "distance")
    expected_distances = np.sort(
        np.linalg.norm(query_vectors[:, None] - candidate_vectors, axis=2)
    )[:, :5]
    assert_allclose([distance for *_, distance in actual], expected_distances.ravel())


@pytest.mark.parametrize(
    ("count", "cell_size"), [(20_000, CELL_SIZE), (400_000, CELL_SIZE), (40_000, 5)]
)
def test_adaptive_probing_reaches_target_recall(spark, tmp_path, count, cell_size):
    rng = np.random.default_rng(7)
    volatility = rng.lognormal(0, 0.5, (count + 100, 1))
    paths = np.cumsum(rng.standard_t(4, (count + 100, 12)), axis=1) * volatility
    candidate_vectors = paths[:count]
    query_vectors = paths[count:]
    pq.write_table(
        pa.table(
            {"match": np.arange(count), "vector": matrix_to_lists(candidate_vectors)}
        ),
        tmp_path / "held.parquet",
    )
    candidates = spark.read.parquet(str(tmp_path / "held.parquet"))
    queries = spark.createDataFrame(
        pa.table({"query": np.arange(100), "vector": matrix_to_lists(query_vectors)})
    )
    kth_distances = [
        np.partition(np.linalg.norm(candidate_vectors - path, axis=1), 4)[4]
        for path in query_vectors
    ]
    actual = collect_sorted_rows(
        nearest_neighbours(queries, candidates, "vector", 5, cell_size),
        "query",
        "distance",
    )
    assert (
        len(actual) == 500
        and np.mean(
            [distance <= kth_distances[query] + 1e-12 for query, distance in actual]
        )
        >= 0.93
    )


def test_correlated_peers_keeps_low_variance_but_excludes_constant_returns(spark):
    gross_returns = 1.001 + 1e-10 * np.random.default_rng(8).choice([-1, 1], 20)
    closes = {
        "A": np.cumprod(gross_returns),
        "B": 4 * np.cumprod(gross_returns),
        "STEADY": [*1.5 ** np.arange(20), 1.0],
    }
    klines = [
        make_kline(15 * n * MINUTE, close, symbol)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
    ]
    peers = collect_sorted_rows(
        correlated_peers(minute_prices(make_raw_df(spark, "klines", klines))),
        "symbol",
        "peer",
        "correlation",
    )
    assert peers == [("A", "B", pytest.approx(1)), ("B", "A", pytest.approx(1))]
