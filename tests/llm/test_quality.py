"""Tests for the co-trained quality and toxicity classifier, evaluated on held-out documents."""

import random

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wickwork.llm.quality import drop_rejected, classify_quality, score_documents
from wickwork.llm.tables import SCHEMAS, read_corpus_table
from wickwork.session import create_local_dataframe

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grumpkin", "snarfle", "blorg"]
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:5] for _ in range(20)),
]


def test_drops_unlabelled_low_quality_and_toxic_documents_and_keeps_clean_ones(spark):
    rng, rows, ground_truth = random.Random(7), [], {}
    for doc_id in range(1_200):
        words = generate_text(rng, rng.randint(30, 300)).split()
        is_high_quality = rng.random() < 0.8
        is_toxic = rng.random() < 0.15
        text = (
            " ".join(words) if is_high_quality else rng.choice(TEXT_CORRUPTIONS)(words)
        )
        rows.append((doc_id, f"{text} {rng.choice(TOXIC_WORDS)}" if is_toxic else text))
        ground_truth[doc_id] = int(is_high_quality), int(is_toxic)
    edge_case_labels = [
        (None, 1, 0),
        (0, None, None),
        (1, 7, 0),
        (77_777, 0, 1),
        (9001, 0, None),
        (9006, 1, 0),
    ]
    labels = create_local_dataframe(
        spark,
        SCHEMAS["labels"],
        [(n, *ground_truth[n]) for n in range(600)] + edge_case_labels,
    )
    docs = with_conflicting_columns(documents(spark, [*rows, *EDGE_CASE_ROWS]))

    predictions = classify_quality(docs, labels)
    accepted_df = drop_rejected(docs, predictions)
    accepted_ids = collect_sorted_rows(accepted_df, "doc_id")
    assert {n for (n,) in accepted_ids} & set(range(600, 1_200)) == {
        n for n in range(600, 1_200) if ground_truth[n] == (1, 0)
    }
    assert accepted_df.columns == docs.columns and accepted_ids == collect_sorted_rows(
        predictions.filter("keep"), "doc_id"
    )
    scores = collect_sorted_rows(predictions, "quality_score", "toxic_score")
    assert len(scores) == len(rows) + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for row in scores for score in row
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_lake):
    docs, labels = (
        read_corpus_table(spark, sample_lake, name) for name in ("documents", "labels")
    )
    scores = score_documents(docs, labels.filter("doc_id % 3 > 0"), ["quality"])
    held_out_rows = collect_sorted_rows(
        scores.join(labels.filter("doc_id % 3 = 0"), "doc_id"),
        "quality",
        "quality_score",
    )
    assert (
        sum(label == (score >= 0.5) for label, score in held_out_rows)
        >= 0.96 * len(held_out_rows)
        > 0
    )


def test_detects_unseen_toxic_word_variants_by_stem(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(600):
        suffixes = rng.sample(WORDS, 2) if doc_id % 6 == 0 else []
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(rng, 150),
                        *(TOXIC_WORDS[0] + suffix for suffix in suffixes),
                    ]
                ),
            )
        )
    # A single word with the toxic stem must not flag a long document as toxic.
    rows.append((601, f"{generate_text(rng, 8_000)} {TOXIC_WORDS[0]}ville"))
    labels = create_local_dataframe(
        spark, "doc_id long, toxic int", [(n, int(n % 6 == 0)) for n in range(120)]
    )

    scores = score_documents(documents(spark, rows), labels, ["toxic"])
    assert collect_sorted_rows(scores.filter("toxic_score > 0.5"), "doc_id") == [
        (n,) for n in range(0, 600, 6)
    ]


def test_quality_features_do_not_displace_toxicity_features(spark):
    rng = random.Random(11)
    rows = []
    ground_truth = []
    for n in range(400):
        is_high_quality = n % 2
        is_toxic = int(n % 25 == 0)
        words = (
            rng.sample(
                WORDS[1_000:1_400] if is_high_quality else WORDS[2_000:2_400], 300
            )
            + TOXIC_WORDS[:is_toxic]
        )
        rows.append((n, " ".join(words[-300:])))
        ground_truth.append((n, is_high_quality, is_toxic))
    labels = create_local_dataframe(spark, SCHEMAS["labels"], ground_truth[:300])
    scores = score_documents(
        documents(spark, rows), labels, ["quality", "toxic"], exchanges=0
    )
    assert collect_sorted_rows(scores.filter("toxic_score > 0.5"), "doc_id") == [
        (n,) for n in range(0, 400, 25)
    ]


def test_stems_of_one_toxic_word_do_not_exhaust_max_terms(spark):
    rng = random.Random(12)
    toxic_word_by_bucket = {0: TOXIC_WORDS[0], 1: TOXIC_WORDS[0], 2: TOXIC_WORDS[1]}
    docs = documents(
        spark,
        [
            (n, f"{generate_text(rng, 100)} {toxic_word_by_bucket.get(n % 10, '')}")
            for n in range(300)
        ],
    )
    labels = create_local_dataframe(
        spark,
        "doc_id long, toxic int",
        [(n, int(n % 10 in toxic_word_by_bucket)) for n in range(200)],
    )
    scores = score_documents(docs, labels, ["toxic"], exchanges=0, max_terms=2)
    assert collect_sorted_rows(scores.filter("toxic_score > 0.5"), "doc_id") == [
        (n,) for n in range(300) if n % 10 in toxic_word_by_bucket
    ]


@pytest.mark.parametrize("count", [1, 2, 5])
def test_small_training_set_of_clean_documents_rejects_nothing(spark, count):
    rng = random.Random(10)
    docs = documents(spark, [(n, generate_text(rng, 100)) for n in range(40)])
    predictions = classify_quality(
        docs,
        create_local_dataframe(
            spark, SCHEMAS["labels"], [(n, 1, 0) for n in range(count)]
        ),
    )
    assert collect_sorted_rows(predictions, "keep") == [(True,)] * 40


def test_content_model_learns_unseen_low_quality_feature_from_metadata_pseudo_labels(
    spark,
):
    rng = random.Random(8)
    doc_specs = [
        (0, "", "press", 300),
        (80, "", "farm", 100),
        (0, "", "press", 300),
        (28, "!" * 20, "farm", 250),
    ]
    texts = [
        (
            f"{generate_text(rng, n_uppercase_words).upper()}{punctuation} {generate_text(rng, 80 - n_uppercase_words)}",
            source,
        )
        for n_uppercase_words, punctuation, source, count in doc_specs
        for _ in range(count)
    ]
    docs = documents(spark, [(n, *text) for n, text in enumerate(texts)])
    labels = create_local_dataframe(
        spark, "doc_id long, quality int", [(n, int(n < 300)) for n in range(400)]
    )

    def count_flagged(exchanges):
        scores = score_documents(docs, labels, ["quality"], exchanges=exchanges)
        return scores.filter("doc_id >= 700 AND quality_by_content < 0.5").count()

    assert count_flagged(0) < 25 and count_flagged(2) > 225


@pytest.mark.parametrize(
    "values", [[], EDGE_CASE_ROWS], ids=["no documents", "odd documents"]
)
def test_keeps_all_documents_when_labels_are_empty(spark, values):
    predictions = classify_quality(
        documents(spark, values), create_local_dataframe(spark, SCHEMAS["labels"])
    )
    assert collect_sorted_rows(predictions, "quality_score", "keep") == [
        (0.5, True)
    ] * len(values)


def test_training_set_is_not_collected_as_single_table(spark, monkeypatch):
    rng, row_counts = random.Random(3), [0]
    docs = documents(
        spark,
        [
            (n, f"{generate_text(rng, 40)} {TOXIC_WORDS[0] * (n % 2)}")
            for n in range(1_100)
        ],
    )
    labels = create_local_dataframe(
        spark, "doc_id long, toxic int", [(n, n % 2) for n in range(1_100)]
    )
    original_to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        row_counts.append(len(table))
        return table

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    scores = score_documents(docs, labels, ["toxic"], exchanges=0)
    assert max(row_counts) < 1_000
    assert collect_sorted_rows(scores.filter("toxic_score > 0.5"), "doc_id") == [
        (n,) for n in range(1, 1_100, 2)
    ]
