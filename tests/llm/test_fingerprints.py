"""Tests that piecewise hashes match a byte-by-byte reference and measure text similarity."""

import random

from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from wickwork.llm.fingerprints import (
    _rolling_hashes,
    fingerprint,
    fingerprint_similarity,
)
from wickwork.session import create_local_dataframe


def compute_similarities(spark, pairs):
    pairs_df = create_local_dataframe(
        spark,
        "n int, one string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    fingerprints = pairs_df.select(
        "n",
        fingerprint(col("one")).alias("one"),
        fingerprint(col("other")).alias("other"),
    )
    scores = collect_sorted_rows(
        fingerprints.select(
            "n",
            fingerprint_similarity(fingerprints.one, fingerprints.other),
            fingerprint_similarity(fingerprints.other, fingerprints.one),
        )
    )
    assert all(forward == reverse for _, forward, reverse in scores)
    return [score for _, score, _ in scores]


def test_rolling_hashes_match_bytewise_reference():
    data = random.Random(1).randbytes(300)
    window = 0
    expected = []
    for byte in data:
        window = window >> 8 | byte << 48
        expected.append((window + 1) * 0x9E3779B97F4A7C15 % 2**64)
    assert _rolling_hashes(data).tolist() == expected


def test_similarity_decreases_as_more_text_changes(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(100, 3_000)) for _ in range(30)]
    cases = [
        (lambda text: text, 1, 1),
        (lambda text: "a new opening " + replace_random_words(rng, text, 1), 0.7, 1),
        (
            lambda text: text[: len(text) // 2]
            + generate_text(rng, 3_000)[: len(text) // 2],
            0.25,
            0.8,
        ),
        (lambda text: text + generate_text(rng, 3_000)[: len(text) // 2], 0.4, 0.9),
        (lambda text: generate_text(rng, 3_000)[: len(text)], 0, 0.22),
    ]
    for edit, min_score, max_score in cases:
        assert all(
            min_score <= score <= max_score
            for score in compute_similarities(spark, [(t, edit(t)) for t in texts])
        )


def test_incompatible_block_sizes_have_zero_similarity(spark):
    assert compute_similarities(
        spark, [(LONG_TEXT, LONG_TEXT[:2_000]), (None, ""), ("", "a")]
    ) == [0, 1, 0]


def test_edge_case_fingerprints_have_bounded_length_and_cover_full_text(spark):
    repeat_patterns = [(n, chr(48 + n // 40) + chr(48 + n % 40)) for n in range(400)]
    suffix_variants = [(1_000 + n, LONG_TEXT + str(n)) for n in range(5)]
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((n, pattern * 500) for n, pattern in repeat_patterns),
            *suffix_variants,
        ],
    )
    fingerprints = dict(
        collect_sorted_rows(docs.select("doc_id", fingerprint(col("text"))))
    )
    assert (
        fingerprints[9001] == fingerprints[9002] == "3::"
        and max(map(len, fingerprints.values())) < 280
    )
    assert len({fingerprints[doc_id] for doc_id, _ in suffix_variants}) > 1
    assert documents(spark, []).select(fingerprint(col("text"))).collect() == []
