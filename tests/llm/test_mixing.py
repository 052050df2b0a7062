"""Tests that the cube method preserves inclusion probabilities and totals, and that source mixing meets its targets."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, when

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from wickwork.llm.mixing import apply_mix, cyclic_weights, run_flight_phase, plan_mix


@pytest.mark.parametrize(
    "sizes", [np.arange(60.0) ** 2, np.full(60, 7.0)], ids=["varied", "equal"]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng = np.random.default_rng(4)
    probabilities = rng.uniform(0.05, 0.95, 60)
    balancing_matrix = np.column_stack([sizes, np.ones(60)])
    samples = np.array(
        [run_flight_phase(probabilities, balancing_matrix, rng) for _ in range(1_500)]
    )
    assert_allclose(
        samples @ balancing_matrix,
        np.tile(probabilities @ balancing_matrix, (1_500, 1)),
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 10
    assert_allclose(samples.mean(axis=0), probabilities, atol=0.05)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    word_counts = {"B": 10, "a": 100, "é": 600, None: 290}
    docs = documents(
        spark,
        [
            (n, "w " * count, source)
            for n, (source, count) in enumerate(word_counts.items())
        ],
    )
    targets = dict(
        collect_sorted_rows(
            plan_mix(docs, cyclic_weights([5, 2, 1]), max_repeats=2), "source", "target"
        )
    )
    assert targets == pytest.approx({"B": 20, "a": 200, "é": 200, None: 580})


def test_multilevel_sampling_meets_word_and_document_targets_with_skewed_sources(spark):
    rng = random.Random(5)
    sizes = [int(rng.lognormvariate(3, 1)) for _ in range(3_000)]
    docs = documents(
        spark,
        [(n, "w\t" * size, rng.choice("aaabcde")) for n, size in enumerate(sizes)],
    )
    plan_rows, repartitioned_plan_rows = (
        collect_sorted_rows(
            plan_mix(df, cyclic_weights([5, 2, 1]), block_rows=64),
            "doc_id",
            "size",
            "copies",
            "source",
            "target",
        )
        for df in (docs, docs.repartition(7))
    )
    assert (
        plan_rows == repartitioned_plan_rows and [row[1] for row in plan_rows] == sizes
    )
    by_source = defaultdict(list)
    for _, size, copies, source, target in plan_rows:
        by_source[source, target].append((size, copies))
    for (_, target), source_rows in by_source.items():
        size, copies = np.array(source_rows).T
        sampling_rate = target / size.sum()
        assert abs(size @ copies - target) <= min(size.max() / 2, 0.005 * target)
        assert (
            abs(copies.sum() - sampling_rate * len(size)) <= 2.001
            and np.abs(copies - sampling_rate).max() < 1
        )


def test_apply_mix_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    plan = plan_mix(
        docs,
        lambda sources: sources.withColumn(
            "weight", when(~col("source").eqNullSafe("é"), 1)
        ),
    )
    planned_counts = Counter()
    for doc_id, n_rows, copies in collect_sorted_rows(
        plan, "doc_id", "n_rows", "copies"
    ):
        planned_counts[doc_id] += n_rows * copies
    mixed_df = apply_mix(docs, plan)
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
        == planned_counts
        and mixed_df.columns == docs.columns
    )
    assert (planned_counts[9006], planned_counts[9007], planned_counts[None]) == (
        6,
        0,
        6,
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), cyclic_weights([1])).isEmpty()
