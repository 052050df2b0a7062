"""Tests that token counts match the SentencePiece library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from wickwork.llm.queries import token_counts
from wickwork.llm.tables import read_corpus_table
from wickwork.llm.token_counts import (
    DEFAULT_MODEL,
    count_tokens,
    load_ranks,
    make_token_counter,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t▁",
    "  ",
    " " * 17,
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "aaaa",
    "====",
    "the",
    "ing",
    "é",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def expected(model_path):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def count(model_path):
    return make_token_counter(load_ranks(model_path))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=25
    ).map("".join)
)
def test_token_count_matches_sentencepiece_for_arbitrary_text(count, expected, text):
    assert count(text) == expected(text)


def test_count_tokens_handles_edge_cases_and_preserves_columns(spark, expected):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    counts_df = count_tokens(docs)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sort_rows(
        (n, expected(text)) for n, text, _ in EDGE_CASE_ROWS
    )
    assert (
        counts_df.columns == docs.columns
        and count_tokens(documents(spark, [])).collect() == []
    )


def test_token_counts_query_matches_sentencepiece_on_sample_corpus(
    spark, sample_lake, expected
):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_lake, "documents"), "doc_id", "text"
    )
    expected_counts = [
        (n, len(text.encode()), expected(text), expected(text) > 4096)
        for n, text in rows
    ]
    assert collect_sorted_rows(token_counts(spark, sample_lake)) == expected_counts
