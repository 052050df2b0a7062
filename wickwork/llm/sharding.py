"""Size-balanced sharding that keeps groups together, using Karmarkar-Karp differencing.

Differencing needs all of its items in memory, so it runs hierarchically. Each task partitions a bin
of groups into balanced bundles, which become the items of the next level. The final level's bundles
are the shards. Two bins per level stay unbundled so their small items can offset any remaining skew.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wickwork.llm.documents import text_or_empty, with_exclusive_prefix_sum, unpack_row
from wickwork.operators.shaping import join_lookup
from wickwork.session import ScratchDirectory, materialize, get_partition_count

_SPARE_BINS = 2


def stored_size_bytes() -> Column:
    """Return the byte length of a document's text plus one separator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    size: Column | None = None,
    group: Column | None = None,
    bundle_items: int = 32,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard to each row.

    Rows with the same ``group`` (default: the text) share a shard. Per-shard totals of ``size``
    (default: :func:`stored_size_bytes`) are as balanced as the groups allow: a group larger than the
    average shard gets its own shard, and some shards stay empty if there are few groups. Slots are
    ordered by a hash of group and id, which also breaks ties, so input partitioning has no effect.

    Null text is treated as empty and a null size as 0. Null groups form one group, and ids may be null.
    Duplicate rows get consecutive slots. Empty input yields empty output, and existing output columns
    are overwritten. Each task processes about ``bundle_items`` items per shard.
    """
    if shard_count < 1 or bundle_items < 2:
        raise ValueError("There must be at least one shard, and two items to a bundle")
    spark = docs.sparkSession
    keyed = docs.select(
        struct("*").alias("row"),
        xxhash64(text_or_empty() if group is None else group).alias("item"),
        xxhash64("doc_id").alias("member"),
        coalesce(
            (stored_size_bytes() if size is None else size).cast("long"), lit(0)
        ).alias("size"),
    )
    with ScratchDirectory(spark, "shards") as scratch:
        members = keyed.groupBy("item", "member").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
        members = scratch.store(members)
        groups = members.groupBy("item").agg(
            F.sum("size").alias("size"), lit(False).alias("spare")
        )
        assigned = join_lookup(
            members,
            _balance_shards(groups, shard_count, bundle_items * shard_count, scratch),
            ["item"],
        )
        # Blocks are contiguous hash ranges, so the block count does not affect the ordering.
        block_bits = (get_partition_count(spark) * 4).bit_length()
        assigned = assigned.withColumn("order", xxhash64("item", "member"))
        assigned = assigned.withColumn("block", shiftright("order", 64 - block_bits))
        slots = with_exclusive_prefix_sum(
            assigned, col("rows"), ["shard"], ["order", "item"]
        )
        slots = materialize(slots.select("item", "member", "shard", "before"), "slots")

    duplicate_offset = (
        row_number().over(Window.partitionBy("item", "member").orderBy("size")) - 1
    )
    joined = keyed.join(slots.hint("merge"), ["item", "member"])
    return unpack_row(joined, shard=col("shard"), slot=col("before") + duplicate_offset)


def partition_by_largest_differencing(
    sizes: Sequence[int], part_count: int
) -> np.ndarray:
    """Return the part index for each size, using the multiway method of Karmarkar and Karp (1982).

    Each size starts as its own partition. The two partitions with the largest spread are merged,
    pairing the largest part of one with the smallest part of the other, until only one remains.
    """
    # A partition stores only its non-empty parts, as (total, members) tuples in descending order of total.
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        left_unpaired = part_count - len(right)
        right_unpaired = part_count - len(left)
        parts = left[:left_unpaired] + right[:right_unpaired]
        for (total, members), (right_total, right_members) in zip(
            left[left_unpaired:], reversed(right[right_unpaired:])
        ):
            members.extend(right_members)
            parts.append((total + right_total, members))
        parts.sort(key=itemgetter(0), reverse=True)
        min_total = parts[-1][0] if len(parts) == part_count else 0
        heapq.heappush(heap, (min_total - parts[0][0], index, parts))
    assignments = np.zeros(len(sizes), np.int32)
    for part, (_, members) in enumerate(heap[0][2] if heap else ()):
        assignments[members] = part
    return assignments


def _balance_shards(
    items: DataFrame, shard_count: int, items_per_bin: int, scratch: ScratchDirectory
) -> DataFrame:
    """Recursively assign each ``item`` to a ``shard`` and return the materialized mapping."""

    def partition_bin(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        return table.append_column(
            "part",
            [partition_by_largest_differencing(table["size"].to_pylist(), shard_count)],
        )

    def partition_items(bin_id: Column) -> DataFrame:
        binned = items.select("item", "size", bin_id.cast("long").alias("bin"))
        return binned.groupBy("bin").applyInArrow(
            partition_bin, "item long, size long, bin long, part int"
        )

    bin_count = math.ceil(items.filter(~col("spare")).count() / items_per_bin)
    if bin_count <= 8 * _SPARE_BINS:
        return scratch.store(
            partition_items(lit(0)).select("item", col("part").alias("shard"))
        )

    parts = partition_items(
        when(col("spare"), -1).otherwise(
            pmod(xxhash64("item", lit(bin_count)), lit(bin_count))
        )
    )
    is_spare = col("bin") < _SPARE_BINS
    bundle_id = when(is_spare, col("item")).otherwise(
        xxhash64("bin", "part", lit(bin_count))
    )
    bundled = scratch.store(
        parts.select("item", "size", is_spare.alias("spare"), bundle_id.alias("bundle"))
    )
    bundles = bundled.groupBy(col("bundle").alias("item")).agg(
        F.sum("size").alias("size"), bool_or("spare").alias("spare")
    )
    shards = _balance_shards(
        bundles, shard_count, items_per_bin, scratch
    ).withColumnRenamed("item", "bundle")
    return scratch.store(
        join_lookup(bundled, shards, ["bundle"]).select("item", "shard")
    )
