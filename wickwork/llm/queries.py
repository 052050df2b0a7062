"""Predefined queries that each run one operator over a full corpus with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from wickwork.llm.decontamination import find_leaks
from wickwork.llm.documents import document_key, text_or_empty
from wickwork.llm.line_dedup import drop_repeated_lines
from wickwork.llm.mixing import cyclic_weights, plan_mix
from wickwork.llm.personal_data import LEARNED_KIND, SEED_KINDS, find_personal_data
from wickwork.llm.quality import classify_quality
from wickwork.llm.sharding import assign_shards, stored_size_bytes
from wickwork.llm.similarity_join import find_near_duplicate_groups
from wickwork.llm.tables import read_corpus_table
from wickwork.llm.token_counts import count_tokens
from wickwork.llm.url_filter import classify_urls

BOILERPLATE_DOCUMENTS = 10
SHARD_COUNT = 16
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096
ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return each document's line counts and cleaned-text hash."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, BOILERPLATE_DOCUMENTS, keep_first=False)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, colocating identical texts.

    Adding a shard requires a full reassignment when balancing by bytes, so ``grown_shard`` is null.
    """
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded = assign_shards(
        digests, SHARD_COUNT, size=col("size"), group=col("text_hash")
    )
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with source weights cycling 5, 2, 1."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    exploded = plan.withColumn("repeat", explode(sequence(lit(1), "n_rows")))
    sampled_words = col("size") * col("copies")
    return exploded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: verified counts by kind, a hash of those spans, and all spans including learned ones."""
    detections = find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).documents

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(LEARNED_KIND)).cast("long").alias("n_learned"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and whether it passes the filter."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels).select(
        "doc_id",
        "quality_score",
        "quality_by_content",
        "quality_by_metadata",
        "toxic_score",
        "keep",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a 4,096-token context window."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest-coverage item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leaks = find_leaks(docs, benchmark).groupBy("identity")
    leaks = leaks.agg(
        count("*").alias("n_items"), F.max(struct("coverage", "item_id")).alias("best")
    )
    joined = docs.select("doc_id", document_key()).join(leaks, "identity", "left")
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, ALLOWED_URLS, BLOCKED_URLS).drop("url")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component (minimum id) at Jaccard similarity >= 80%."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")
