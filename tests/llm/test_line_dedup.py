"""Tests that line deduplication matches exact line counting despite Bloom filter false positives."""

import random
from collections import defaultdict

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from wickwork.llm.line_dedup import drop_repeated_lines, find_duplicate_candidates


def make_corpus():
    rng = random.Random(1)
    shared_lines = [
        "Home",
        " home\t",
        "HOME\r",
        "",
        "É",
        "é",
        "Sign in",
        "one",
        *(generate_text(rng, 4) for _ in range(40)),
    ]
    texts = [
        "\n".join(rng.choice([*shared_lines, generate_text(rng, 6)]) for _ in range(4))
        for _ in range(40)
    ]
    return [
        *enumerate(texts),
        *(row[:2] for row in EDGE_CASE_ROWS),
        (None, "Home\nHome"),
        (-9, "Sign in\nsign IN"),
    ]


def reference_line_dedup(rows, min_documents, keep_first):
    lines = {
        (doc_id, text): (text or "").encode().split(b"\n") for doc_id, text in rows
    }
    positions_by_line = defaultdict(list)
    for document in sorted(
        lines, key=lambda document: (document[0] is None, document[0] or 0)
    ):
        for line_number, line in enumerate(lines[document]):
            positions_by_line[line.strip().lower()].append((document, line_number))
    duplicate_groups = [
        positions
        for key, positions in positions_by_line.items()
        if key and len({pos[0] for pos in positions}) >= min_documents
    ]
    dropped_positions = {
        pos for positions in duplicate_groups for pos in positions[keep_first:]
    }
    for document in rows:
        retained_lines = [
            line
            for line_number, line in enumerate(lines[document])
            if (document, line_number) not in dropped_positions
        ]
        yield document[0], b"\n".join(retained_lines).decode(), len(
            lines[document]
        ), len(lines[document]) - len(retained_lines)


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "options"),
    [
        (2, True, {}),
        (4, False, {"expected_lines": 0}),
        (3, True, {"max_broadcast_bytes": 0}),
    ],
    ids=["broadcast filter", "overfull filter", "joined filter"],
)
def test_drop_repeated_lines_matches_reference(
    spark, min_documents, keep_first, options
):
    docs = with_conflicting_columns(documents(spark, make_corpus()))
    deduplicated_df = drop_repeated_lines(docs, min_documents, keep_first, **options)
    expected = sort_rows(reference_line_dedup(make_corpus(), min_documents, keep_first))
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_lines", "n_dropped")
        == expected
    )
    assert (
        deduplicated_df.columns == [*docs.columns, "n_dropped"]
        and sum(row[3] for row in expected) > 20
    )


def test_duplicate_candidates_have_low_false_positive_rate(spark):
    texts = [
        "\n".join(["menu", *(f"line {doc} {line}" for line in range(50))])
        for doc in range(200)
    ]
    candidates = [
        key
        for (key,) in collect_sorted_rows(
            find_duplicate_candidates(documents(spark, enumerate(texts))), "key"
        )
    ]
    assert candidates.count(b"menu") == 200 and len(candidates) < 200 + 0.06 * 10_000


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
