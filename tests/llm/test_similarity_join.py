"""Tests that the metric-space similarity join exactly matches a brute-force all-pairs comparison."""

import random
from functools import cache
from itertools import combinations

import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from wickwork.llm.metric_space import ShingleSpace
from wickwork.llm.similarity_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)


@cache
def corpus():
    rng = random.Random(13)
    base_text, shared_prefix, mutated_text = (
        generate_text(rng, 120),
        generate_text(rng, 40),
        generate_text(rng, 200),
    )
    texts = [
        replace_random_words(rng, base_text, rng.choice([0, 1, 1, 2, 3, 4, 9]))
        for _ in range(150)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(0, 12))}" for _ in range(40)
    ]
    texts += [
        mutated_text := replace_random_words(rng, mutated_text, 3) for _ in range(25)
    ]
    # Build texts from a few shared passages so that even their rarest shingles are frequent.
    passages = [generate_text(rng, 60) for _ in range(7)]
    texts += [
        replace_random_words(rng, f"{first} {second}", 1)
        for first, second in combinations(passages, 2)
        for _ in range(4)
    ]
    texts += [" ".join(WORDS[:length]) for length in (24, 20, 16)] + [
        generate_text(rng, 50) for _ in range(30)
    ]
    rng.shuffle(texts)
    return (*enumerate(texts), *(row[:2] for row in EDGE_CASE_ROWS))


@cache
def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def meets_jaccard_threshold(left, right, percent=80):
    return bool(left) and 100 * len(left & right) >= percent * (
        len(left) + len(right) - len(left & right)
    )


def reference_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = (
            [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
            if low < high
            else component_ids
        )
    return component_ids


@cache
def expected_groups():
    rows = sorted(corpus(), key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j])
    ]
    component_ids = reference_connected_components(len(shingle_sets), edges)
    return sort_rows(
        (doc_id, len(shingle_sets[n]), rows[component_ids[n]][0])
        for n, (doc_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize(
    "region_documents", [1024, 12], ids=["in tasks", "split by Spark"]
)
def test_near_duplicate_groups_match_reference_connected_components(
    spark, region_documents
):
    groups = find_near_duplicate_groups(
        documents(spark, corpus()), JoinSettings(region_documents=region_documents)
    )
    assert (
        collect_sorted_rows(groups, "doc_id", "n_shingles", "component_id")
        == expected_groups()
    )


@pytest.mark.parametrize("percent", [80, 60])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, percent):
    rows = corpus()[: -len(EDGE_CASE_ROWS)]
    class_ids = {shingles(text): doc_id for doc_id, text in reversed(rows)}
    result = find_similar_pairs(
        documents(spark, rows), JoinSettings(percent, region_documents=16)
    )
    expected = [
        sorted((class_ids[a], class_ids[b]))
        for a, b in combinations(class_ids, 2)
        if meets_jaccard_threshold(a, b, percent)
    ]
    assert collect_sorted_rows(result.pairs, "class_id", "other_class_id") == sort_rows(
        expected
    )
    assert collect_sorted_rows(result.membership) == [
        (doc_id, class_ids[shingles(text)]) for doc_id, text in rows
    ]


@pytest.mark.parametrize("seed", range(5))
def test_voronoi_partitioning_finds_all_similar_pairs_of_overlapping_ranges(seed):
    rng = random.Random(seed)
    shingle_sets = [
        set(range(start, start + rng.randint(30, 40)))
        for start in rng.choices(range(300), k=250)
    ]
    space = ShingleSpace(
        pa.table(
            {
                "size": list(map(len, shingle_sets)),
                "shingles": list(map(list, shingle_sets)),
            }
        ),
        0.2,
    )
    expected = {
        (i, j)
        for i, j in combinations(range(250), 2)
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j])
    }
    assert {edge[:2] for edge in space.links(every_link=True)} == expected
    assert space.least_connected_rows().tolist() == reference_connected_components(
        250, expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {row[:2] for row in EDGE_CASE_ROWS} - {(9005, "ONE")}
    )
    assert deduplicated_df.columns == docs.columns


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
