"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
returns the retained rows with all input columns. Every stage handles nulls in any column, empty and
very long texts, duplicate rows, extra columns and empty input. See the underlying operator's
docstring for the behavior in each case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.llm.decontamination import drop_leaks, find_leaks
from wickwork.llm.mixing import apply_mix, cyclic_weights, plan_mix
from wickwork.llm.quality import drop_rejected, classify_quality
from wickwork.llm.queries import SHARD_COUNT, SOURCE_WEIGHTS
from wickwork.llm.sharding import assign_shards
from wickwork.llm.similarity_join import drop_near_duplicates
from wickwork.llm.tables import read_corpus_table
from wickwork.session import ScratchDirectory, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifier flags as low quality or toxic. Keep all if no labels are usable."""
    return drop_rejected(
        docs, classify_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Texts without words are never grouped."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark item, verbatim or paraphrased."""
    return drop_leaks(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that per-source word counts follow the source weights."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Shards are balanced by byte size, and identical texts share a shard."""
    return assign_shards(docs, SHARD_COUNT)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchDirectory(spark, "corpus") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
