"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import hashlib
import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from wickwork.llm import queries
from wickwork.llm.definitions import LINE_DEDUP_SQL, URL_VERDICTS_SQL
from wickwork.llm.tables import SCHEMAS
from wickwork.session import create_local_dataframe, store
from wickwork.sources.tables import get_table_path

CLEAN = range(200)
JUNK = range(200, 260)
COPIES = range(260, 300)
LEAKS = range(300, 310)
# Synthetic PII.
CONTACT_TEXT = "é ann@mail.example +1 202 555 0100"


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory):
    rng = random.Random(14)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_items, texts = [generate_text(rng, 30) for _ in LEAKS], [
        generate_text(rng, rng.randint(150, 400)) for _ in CLEAN
    ]
    texts[0] = f"{CONTACT_TEXT} {texts[0]}"
    texts += [generate_text(rng, 80).replace(" ", " | ") for _ in JUNK]
    texts += [replace_random_words(rng, texts[1 + n % 7], n % 2) for n in COPIES]
    texts += [
        f"{generate_text(rng, 100)} {item} {generate_text(rng, 100)}"
        for item in benchmark_items
    ]
    tables = {
        "documents": documents(
            spark, [(n, text, "abc"[n % 3]) for n, text in enumerate(texts)]
        ),
        "labels": create_local_dataframe(
            spark,
            SCHEMAS["labels"],
            [(n, int(n in CLEAN), 0) for n in range(0, JUNK.stop, 2)],
        ),
        "benchmark": create_local_dataframe(
            spark, SCHEMAS["benchmark"], enumerate(benchmark_items)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(get_table_path(corpus_dir, name))
    return corpus_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [(queries.line_dedup, LINE_DEDUP_SQL), (queries.url_verdicts, URL_VERDICTS_SQL)],
    ids=["line_dedup", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, sample_lake, query, statement):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{get_table_path(sample_lake, table)}'"
            )
        assert_same_table(
            query(spark, sample_lake), connection.sql(statement).to_arrow_table()
        )


def test_personal_data_query_serializes_and_hashes_spans(spark, planted_corpus):
    expected_spans = "email:2:18,phone:19:34"
    first, second, *_ = collect_sorted_rows(
        queries.personal_data(spark, planted_corpus)
    )
    assert first == (
        0,
        1,
        0,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
        0,
    )
    assert second == (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0)


@pytest.mark.parametrize(
    ("query", "flag", "flagged"),
    [
        (queries.quality_scores, "NOT keep", JUNK),
        (queries.benchmark_leaks, "contaminated", LEAKS),
        (queries.jaccard_components, "component_id < doc_id", COPIES),
        (queries.source_mix, "taken > 3 * size OR taken % size > 0", ()),
        (
            queries.balanced_shards,
            "shard NOT BETWEEN 0 AND 15 OR law <> 'bytes' OR grown_shard IS NOT NULL",
            (),
        ),
    ],
)
def test_query_returns_one_row_per_document_with_expected_flags(
    spark, planted_corpus, query, flag, flagged
):
    assert collect_sorted_rows(
        query(spark, planted_corpus).selectExpr("doc_id", flag)
    ) == [(n, n in flagged) for n in range(310)]


def test_pipeline_outputs_clean_documents_with_target_mix_and_balanced_shards(
    spark, planted_corpus
):
    result = corpus_pipeline.run(spark, planted_corpus)
    words_by_source = Counter()
    bytes_by_shard = Counter()
    for doc_id, text, source, shard in collect_sorted_rows(
        result, "doc_id", "text", "source", "shard"
    ):
        assert doc_id in CLEAN
        words_by_source[source] += len(text.split())
        bytes_by_shard[shard] += len(text.encode()) + 1
    assert [
        8 * words_by_source[source] / words_by_source.total() for source in "abc"
    ] == pytest.approx([5, 2, 1], rel=0.01)
    assert sorted(bytes_by_shard) == list(range(16)) and max(
        bytes_by_shard.values()
    ) < 1.05 * min(bytes_by_shard.values())


@pytest.mark.parametrize(
    "values", [[], EDGE_CASE_ROWS], ids=["no documents", "odd documents"]
)
def test_every_stage_handles_edge_cases_and_preserves_columns(
    spark, planted_corpus, tmp_path, values
):
    docs = store(
        with_conflicting_columns(documents(spark, values)), str(tmp_path / "documents")
    )
    for name, stage in corpus_pipeline.STAGES:
        result = store(stage(spark, docs, planted_corpus), str(tmp_path / name))
        assert result.columns == docs.columns
        assert set(collect_sorted_rows(result, "doc_id", "text")) <= {
            row[:2] for row in values
        }
