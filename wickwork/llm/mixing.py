"""Mix sources to target weights using balanced sampling (the cube method).

A source's target determines the sampling rate of its documents. The integer part of that rate is a
guaranteed number of copies, and the fractional part is an inclusion probability. The flight phase of
Deville and Tillé, "Efficient balanced sampling: the cube method" (2004), moves the probabilities to
0 or 1 along directions that preserve the expected word and document counts. It runs in bounded
blocks, each of which passes at most ten undecided documents to the next level. The last ten of each
source are resolved in the landing phase, which is small enough for an exhaustive search.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wickwork.llm.documents import (
    join_on_document_key,
    document_key,
    with_exclusive_prefix_sum,
    unpack_row,
)
from wickwork.llm.words import count_words
from wickwork.operators.shaping import join_lookup
from wickwork.session import ScratchDirectory, checkpoint, materialize

WeightFunction = Callable[[DataFrame], DataFrame]

_LANDING_UNITS = 10


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        partitioned = checkpoint(
            sources.repartitionByRange(order).withColumn("block", spark_partition_id())
        )
        weight_index = (col("before") % len(weights)).cast("int")
        weight = array(*(lit(float(value)) for value in weights))[weight_index]
        return with_exclusive_prefix_sum(partitioned, lit(1), [], [order]).withColumn(
            "weight", weight
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the number of ``copies`` of each document, with its ``size`` and its source's size and ``target``.

    ``weight_fn`` adds a ``weight`` column to a DataFrame with one row per ``source``. A total of
    ``budget`` times the corpus size is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed. Sizes are word counts
    unless ``size`` provides another measure, such as tokens. A source deviates from its target by at
    most half its largest document. The sample depends on the rows and on ``seed``, not on row order
    or partitioning.

    A null source is treated as a regular source. A null text or size counts as 0. Sources with no
    words or no positive weight are not sampled. Rows with the same source, id and text (nulls
    included) are sampled together and produce one output row, with their count in ``n_rows``. Empty
    input gives an empty result, and other columns are ignored.
    """
    if block_rows < 2 * _LANDING_UNITS:
        raise ValueError(f"A block must hold at least {2 * _LANDING_UNITS} documents")
    size = greatest(
        (_word_count(col("text")) if size is None else size).cast("long"), lit(0)
    )
    with ScratchDirectory(docs.sparkSession, "mix") as scratch:
        units = docs.select(
            _source_join_key(), document_key(), size.alias("size")
        ).groupBy("origin", "identity")
        units = scratch.store(
            units.agg(F.max("size").alias("size"), count("*").alias("n_rows"))
        )
        sources = units.groupBy("origin").agg(
            F.sum(col("size") * col("n_rows")).alias("source_size"),
            count("*").alias("units"),
        )
        sources = scratch.store(
            weight_fn(sources.withColumn("source", col("origin.source")))
        )
        target = _capped_target(sources, budget, max_repeats)
        sources = sources.select(
            "origin", "source_size", "units", target.alias("target")
        )

        rate = least(
            coalesce(try_divide("target", "source_size"), lit(0.0)),
            lit(float(max_repeats)),
        )
        undecided = join_lookup(units, sources, ["origin"]).withColumn("copies", rate)
        max_units, decided_dfs = sources.agg(F.max("units")).first()[0] or 0, []
        for level in itertools.count():
            sampled = _cube_sample_blocks(
                undecided, block_rows, xxhash64("identity", lit(seed), lit(level))
            )
            if max_units <= block_rows:
                break
            sampled = scratch.store(sampled)
            decided_dfs.append(sampled.filter(col("copies") == floor("copies")))
            undecided = sampled.filter(col("copies") != floor("copies"))
            undecided = undecided.withColumn(
                "units", _LANDING_UNITS * ceil(col("units") / block_rows)
            )
            max_units = _LANDING_UNITS * math.ceil(max_units / block_rows)
        for decided_df in decided_dfs:
            sampled = sampled.unionByName(decided_df)
        columns = [
            "identity",
            "identity.doc_id",
            "origin.source",
            "n_rows",
            "size",
            "source_size",
            "target",
        ]
        return materialize(
            sampled.select(*columns, col("copies").cast("int")), "mix-plan"
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan`` specifies, preserving all columns."""
    selected = plan.filter(col("copies") > 0).select(
        "identity", _source_join_key(), "copies"
    )
    joined = join_on_document_key(docs, selected, origin=_source_join_key())
    return unpack_row(joined.withColumn("copy", explode(sequence(lit(1), "copies"))))


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but ten ``probs`` to 0 or 1, preserving their expectations and both totals ``probs @ balancing_vars``.

    Any three units have a direction in the null space of the two constraints. All triples step
    forward or backward along theirs at once, until one probability in each reaches 0 or 1.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > _LANDING_UNITS:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - _LANDING_UNITS)
        ].reshape(-1, 3)
        first_var = balancing_vars[triples, 0]
        second_var = balancing_vars[triples, 1]
        direction = np.cross(first_var, second_var)
        is_parallel = ~direction.any(axis=1)
        direction[is_parallel] = np.cross(second_var[is_parallel], [0, 0, 1])
        current = probs[triples]
        magnitude = np.abs(direction)
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / magnitude
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / magnitude
            ).min(axis=1)
        step = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < 1e-12, updated.round(), updated
        )
    return probs


def _run_landing_phase(probs: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, minimizing the size error with a row count error of at most two units."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    vertices = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    size_error, row_error = np.abs(
        (vertices - probs[undecided]) @ balancing_vars[undecided]
    ).T
    rounded = probs.copy()
    rounded[undecided] = vertices[
        np.lexsort([row_error, size_error, row_error > 2 * balancing_vars[:, 1].max()])[
            0
        ]
    ]
    return rounded


def _cube_sample_blocks(
    units: DataFrame, block_rows: int, sample_hash: Column
) -> DataFrame:
    """Run the flight phase on the fractional part of ``copies``, then the landing phase for single-block sources."""

    def sample_block(block: pa.Table) -> pa.Table:
        # Group similar sizes so that large documents are decided early and a range of sizes reaches the landing phase.
        block = block.sort_by([("size", "descending"), ("lot", "ascending")])
        row_counts = block["n_rows"].to_numpy().astype(float)
        balancing_vars = np.column_stack(
            [block["size"].to_numpy() * row_counts, row_counts]
        )
        probs, base_copies = np.modf(block["copies"].to_numpy())
        probs = run_flight_phase(
            probs, balancing_vars, np.random.default_rng(abs(block["lot"][0].as_py()))
        )
        if block["units"][0].as_py() <= block_rows:
            probs = _run_landing_phase(probs, balancing_vars)
        return block.set_column(
            block.column_names.index("copies"), "copies", [base_copies + probs]
        )

    blocks = units.withColumn("lot", sample_hash).withColumn(
        "block", pmod("lot", ceil(col("units") / block_rows))
    )
    return (
        blocks.groupBy("origin", "block")
        .applyInArrow(sample_block, blocks.schema.toNullable())
        .drop("lot", "block")
    )


def _capped_target(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Compute targets by water-filling: raise the size per unit weight until uncapped sources use up the budget."""
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    cap = col("source_size").cast("double") * max_repeats
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return least(weight * size_per_weight, cap)
        size_per_weight = next_size_per_weight


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def _word_count(text: Column) -> Column:
    @arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            [count_words(data.as_py() or b"") for data in texts], pa.int64()
        )

    return word_count(text.cast("binary"))
