"""Tests that sharding balances sizes, co-locates groups and assigns contiguous row numbers."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from wickwork.llm.sharding import assign_shards, partition_by_largest_differencing
from wickwork.session import create_local_dataframe


def assert_valid_shard_assignments(assignments):
    """Assert that (group, shard, slot) rows have one shard per group and contiguous, zero-based slots per shard."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for group, shard, slot in assignments:
        shards_by_group[group].add(shard)
        slots_by_shard[shard].append(slot)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(0, 1_000), min_size=1, max_size=40))
def test_two_way_partition_imbalance_matches_reference_differencing(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    assert (
        np.ptp(np.bincount(partition_by_largest_differencing(sizes, 2), sizes, 2))
        == remaining[0]
    )


def test_three_way_partition_matches_textbook_example():
    assert sorted(
        np.bincount(
            partition_by_largest_differencing([8, 7, 6, 5, 4], 3), [8, 7, 6, 5, 4]
        )
    ) == [8, 11, 11]


def test_multilevel_sharding_balances_skewed_groups_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(n, n, int(rng.lognormvariate(6, 1))) for n in range(6_000)]
    rows += [(n, -1, 200) for n in range(6_000, 9_000)] + [
        (9_000, -2, 400_000),
        (9_001, None, None),
    ]
    input_df = create_local_dataframe(spark, "doc_id long, kin long, bytes long", rows)
    options = {"size": col("bytes"), "group": col("kin"), "bundle_items": 8}
    assignments, repartitioned_assignments = (
        collect_sorted_rows(
            assign_shards(df, 4, **options), "doc_id", "bytes", "kin", "shard", "slot"
        )
        for df in (input_df, input_df.repartition(5))
    )
    assert_valid_shard_assignments(row[2:] for row in assignments)
    shard_sizes = np.bincount(
        [row[3] for row in assignments], [row[1] or 0 for row in assignments]
    )
    assert (
        assignments == repartitioned_assignments
        and len(assignments) == len(rows)
        and len(shard_sizes) == 4
        and np.ptp(shard_sizes) < 1e-4 * shard_sizes.mean()
    )


def test_assigns_all_edge_case_rows_and_isolates_oversized_group(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sharded_df = assign_shards(docs, 3)
    assignments = collect_sorted_rows(sharded_df, "text", "shard", "slot", "size")
    assert_valid_shard_assignments(
        (text or "", shard, slot) for text, shard, slot, _ in assignments
    )
    longest_row = max(assignments, key=lambda row: len(row[0] or ""))
    assert [row for row in assignments if row[1] == longest_row[1]] == [
        longest_row
    ] and longest_row[3] == "theirs"
    assert sharded_df.columns == docs.columns and len(assignments) == len(
        EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 16).isEmpty()
