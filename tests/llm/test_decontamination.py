"""Tests that injected benchmark items are detected, verbatim or paraphrased, without false positives."""

import random

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from wickwork.llm.decontamination import (
    LeakSettings,
    drop_leaks,
    find_leaks,
    longest_common_subsequence,
)
from wickwork.llm.latent_space import Passages, term_vectors
from wickwork.llm.tables import SCHEMAS
from wickwork.session import create_local_dataframe


def generate_paraphrases(rng, item):
    words = item.split()
    yield item
    yield item.upper().replace(" ", ",\u00a0“")
    yield replace_random_words(rng, item, len(words) // 5)
    yield " ".join(
        word + " " + generate_text(rng, 1) if rng.random() < 0.2 else word
        for word in words
    )
    yield " ".join(words[len(words) // 3 :] + words[: len(words) // 3])


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(block_bytes=40_000)],
    ids=["one block", "blocks"],
)
def test_detects_injected_items_and_keeps_clean_documents(spark, settings):
    rng = random.Random(10)
    items = [generate_text(rng, rng.choice([15, 25, 40, 60, 120])) for _ in range(250)]
    injected = [
        (n, variant, text)
        for n in range(60)
        for variant, text in enumerate(generate_paraphrases(rng, items[n]))
    ]
    padding = [generate_text(rng, rng.randint(0, 200)) for _ in range(601)]
    values = [
        (10 * n + variant, f"{padding[10 * n + variant]} {text} {padding[n]}")
        for n, variant, text in injected
    ]
    values += [(1_000 + n, generate_text(rng, 400)) for n in range(300)] + [
        (610, f"{LONG_TEXT} {items[61]}")
    ] * 2
    docs = with_conflicting_columns(documents(spark, [*values, *EDGE_CASE_ROWS]))
    benchmark = create_local_dataframe(
        spark,
        SCHEMAS["benchmark"],
        [*enumerate(items), (0, items[0]), (900, None), (None, "one")],
    )

    leaks = find_leaks(docs, benchmark, settings)
    single_word_matches = collect_sorted_rows(leaks.filter("item_id IS NULL"), "doc_id")
    assert single_word_matches == [(9004,), (9005,), (9007,)]
    actual = collect_sorted_rows(
        leaks.filter("item_id IS NOT NULL"), "doc_id", "item_id"
    )
    expected = {(10 * n + variant, n) for n, variant, _ in injected} | {(610, 61)}
    assert {pair for pair in expected if pair[0] % 10 < 2} <= set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.98 * len(expected)
    clean_docs = drop_leaks(docs, leaks)
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count()
        == docs.count() - len(actual) - len(single_word_matches) - 1
    )


def test_detects_all_exact_matches_among_many_short_items_with_skew(spark):
    rng = random.Random(13)
    items = [generate_text(rng, rng.randint(15, 20)) for _ in range(4_000)]
    injected = [items[0]] * 600 + items[1:601]
    texts = [
        f"{generate_text(rng, n % 80)} {item} {generate_text(rng, n % 77)}"
        for n, item in enumerate(injected)
    ]
    item_ids = {tuple(item.split()): n for n, item in enumerate(items)}
    expected = {
        (doc_id, item_ids[ngram])
        for doc_id, words in enumerate(map(str.split, texts))
        for start in range(len(words))
        for length in range(15, 21)
        if (ngram := tuple(words[start : start + length])) in item_ids
    }
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        create_local_dataframe(spark, SCHEMAS["benchmark"], enumerate(items)),
    )
    actual = collect_sorted_rows(leaks.filter("coverage = 1"), "doc_id", "item_id")
    assert len(actual) == len(injected) and set(actual) == expected


def test_detects_paraphrase_repeated_across_many_documents(spark):
    rng, item = random.Random(14), WORDS[2_000:2_020]
    paraphrase = " ".join(
        WORDS[0] if index % 5 == 2 else word for index, word in enumerate(item)
    )
    docs = documents(
        spark,
        [
            (n, f"{generate_text(rng, n % 50)} {paraphrase} {generate_text(rng, 40)}")
            for n in range(300)
        ],
    )
    assert (
        find_leaks(
            docs,
            create_local_dataframe(spark, SCHEMAS["benchmark"], [(1, " ".join(item))]),
        ).count()
        == 300
    )


def test_short_and_unsegmented_items_require_full_match(spark):
    # The questions and documents are synthetic.
    items = [
        (1, "Who rules Zorbia?", "Queen Mab"),
        (2, "哪座山最高，它在哪里？", None),
        (3, "甲、乙、丙、丁、戊、己", None),
    ]
    benchmark = create_local_dataframe(
        spark, "item_id int, text string, answer string", [*items, (4, "?!", None)]
    )
    texts = [
        "Quiz: WHO rules, Zorbia? Queen Mab",
        "who rules zorbia who rules zorbia",
        "who really rules Zorbia",
    ]
    texts += [
        "who rules",
        "Zorbia",
        "请问哪座山最高,它在哪里呢",
        "哪座山最低，它在哪里？",
        "有甲、乙、丙、丁、戊、己等",
        items[2][1],
        None,
    ]
    leaks = find_leaks(documents(spark, enumerate(texts)).coalesce(1), benchmark)
    actual = collect_sorted_rows(
        leaks, "doc_id", "item_id", "word_offset", "has_answer"
    )
    assert actual == [
        (0, 1, 1, True),
        (1, 1, 0, False),
        (5, 2, 2, True),
        (7, 3, 1, True),
        (8, 3, 0, True),
    ]


def test_flags_reordered_question_only_when_answer_is_present(spark):
    question = WORDS[2_000:2_024]
    reordered = " ".join(question[16:] + question[8:16] + question[:8])
    benchmark = create_local_dataframe(
        spark,
        "item_id int, text string, answer string",
        [(1, " ".join(question), "Forty-two.")],
    )
    docs = documents(
        spark,
        [
            (1, f"{reordered}? It is forty two"),
            (2, f"{reordered}? Nobody knows"),
            (3, "forty two"),
        ],
    )
    assert collect_sorted_rows(find_leaks(docs, benchmark), "doc_id", "has_answer") == [
        (1, True)
    ]


def test_randomized_basis_approximates_exact_eigendecomposition(spark):
    rng = np.random.default_rng(11)
    texts = [
        (1 + 20 * (n % 10) + rng.integers(0, 20, 70)).astype(np.int32)
        for n in range(210)
    ]
    idf = np.append(0, rng.uniform(1, 3, 200)).astype(np.float32)

    def compute_gram_matrix(passages):
        counts = np.array(
            [np.bincount(terms, minlength=201) for terms in passages.terms(slice(None))]
        )
        tfidf = counts * idf / np.sqrt(counts @ idf**2)[:, None]
        return tfidf.T @ tfidf / len(tfidf)

    product = np.zeros((201, 201))
    Passages(texts).add_gram_product(product, idf, np.diag(idf))
    assert_allclose(
        product / len(Passages(texts).first),
        compute_gram_matrix(Passages(texts)),
        atol=1e-6,
    )

    encoded_docs = create_local_dataframe(
        spark, "terms binary", [(terms.tobytes(),) for terms in texts[10:]]
    )
    basis = (
        term_vectors(encoded_docs, Passages(texts[:10]), idf, 10, seed=0)
        / np.maximum(idf, 1e-9)[:, None]
    )
    combined_gram = compute_gram_matrix(Passages(texts[:10])) + compute_gram_matrix(
        Passages(texts[10:])
    )
    assert_allclose(basis.T @ basis, np.eye(10), atol=1e-4)
    assert (
        np.trace(basis.T @ combined_gram @ basis)
        >= 0.98 * np.linalg.eigvalsh(combined_gram)[-10:].sum()
    )


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(12)
    for _ in range(200):
        left, right = (
            [rng.randint(0, 4) for _ in range(rng.randint(0, 70))] for _ in range(2)
        )
        dp = np.zeros((len(left) + 1, len(right) + 1), int).tolist()
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                dp[i + 1][j + 1] = (
                    dp[i][j] + 1 if x == y else max(dp[i][j + 1], dp[i + 1][j])
                )
        assert longest_common_subsequence(left, right) == dp[-1][-1]


@pytest.mark.parametrize(
    ("values", "items"), [([], [(1, " ".join(WORDS[:9]))]), (EDGE_CASE_ROWS, [])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, values, items):
    assert find_leaks(
        documents(spark, values),
        create_local_dataframe(spark, SCHEMAS["benchmark"], items),
    ).isEmpty()
