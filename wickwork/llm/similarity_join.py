"""Exact Jaccard similarity self-join on word shingles, implemented as a recursive metric-space join.

Unrelated documents are all at distance 1 from each other, so a pivot is only informative for
documents that overlap with it, and a few random pivots would not partition the data. The first level
therefore uses many pivots, found by prefix filtering: two similar documents share one of their rarest
shingles, and both are assigned to the region of the first document that contains it. Regions are then
split into Voronoi cells with triangle-inequality windows (see ``metric_space``), first by Spark
while they are too large for one task and then locally within the task.

Shingles are compared by 64-bit hash, which is the only approximation.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wickwork.llm.documents import join_on_document_key, document_key, unpack_row
from wickwork.llm.metric_space import (
    MAX_PIVOTS,
    ROUNDING_TOLERANCE,
    ShingleSpace,
    should_split,
)
from wickwork.llm.words import (
    encode_utf8,
    build_shingle_sets,
    split_batches,
    split_words,
    to_lists,
)
from wickwork.operators.components import find_connected_components
from wickwork.operators.shaping import join_lookup
from wickwork.session import ScratchDirectory, materialize, get_partition_count

_MEMBER_COLUMNS = ["node", "size", "shingles"]


@dataclass(frozen=True)
class JoinSettings:
    """Settings for matching documents whose ``shingle_words``-word shingles have Jaccard similarity >= ``min_percent``.

    Text is split into words on ASCII whitespace, and only A-Z is lowercased. Each task joins a region
    of up to about ``region_documents`` documents, fewer if they are long; this does not affect results.
    """

    min_percent: int = 80
    shingle_words: int = 5
    region_documents: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or self.shingle_words < 1
            or self.region_documents < 2
        ):
            raise ValueError(f"These settings are out of range: {self}")

    @property
    def radius(self) -> float:
        return (100 - self.min_percent) / 100


class SimilarPairs(NamedTuple):
    """The mapping from each ``doc_id`` to its shingle set's ``class_id``, and all pairs of similar classes."""

    membership: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``n_shingles``, ``component_id`` (its connected component's minimum id) and ``is_first`` flag.

    Text shorter than the shingle size forms one shingle. Null or blank text has no shingles and matches
    nothing. There is no length limit, and duplicate rows get the same result. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. A hash of the text breaks ties for
    the group's first document. Empty input yields empty output, and other columns are ignored.
    """
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        profiles, sets = _deduplicate_shingle_sets(docs, settings, scratch)
        edges = _join_regions(
            _assign_initial_regions(docs, sets, settings, scratch),
            settings,
            False,
            scratch,
        )
        roots = find_connected_components(scratch.store(edges), "node", "other")
        grouped = sets.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        grouped = scratch.store(grouped.select("set_key", "root", "first", "copies"))
        groups = grouped.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("rows")
        )
        canonical_keys = join_lookup(
            grouped,
            scratch.store(groups.filter(col("rows") > 1).drop("rows")),
            ["root"],
        )
        canonical_key = coalesce("leader", "identity")
        result = join_lookup(
            profiles,
            scratch.store(canonical_keys.select("set_key", "leader")),
            ["set_key"],
            "left",
        ).select(
            "identity",
            "identity.doc_id",
            col("size").alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == col("identity")).alias("is_first"),
        )
        return materialize(result, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row, with all columns, for the first document in each group from :func:`find_near_duplicate_groups`."""
    doc_counts = (
        find_near_duplicate_groups(docs, settings)
        .groupBy("identity", "is_first")
        .count()
    )
    duplicates = materialize(
        doc_counts.filter(~col("is_first") | (col("count") > 1)).drop("count"),
        "duplicates",
    )
    unique_docs = unpack_row(join_on_document_key(docs, duplicates, "left_anti"))
    repeated_keys = duplicates.filter("is_first")
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = (
        join_on_document_key(docs, repeated_keys)
        .groupBy("identity")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return unique_docs.union(unpack_row(deduplicated))


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Return each row's class and all similar pairs as ``class_id``, ``other_class_id`` and ``similarity``.

    Documents with identical shingle sets form a class identified by its minimum id, so duplicates are
    not expanded into pairs. Edge cases are handled as in :func:`find_near_duplicate_groups`. Use that
    function instead when a near-duplicate group has too many pairs to enumerate.
    """
    with ScratchDirectory(docs.sparkSession, "similar-pairs") as scratch:
        profiles, sets = _deduplicate_shingle_sets(docs, settings, scratch)
        edges = _join_regions(
            _assign_initial_regions(docs, sets, settings, scratch),
            settings,
            True,
            scratch,
        ).distinct()
        for endpoint in ("node", "other"):
            edges = join_lookup(
                edges,
                sets.select(
                    col("node").alias(endpoint), col("first").alias(f"{endpoint}_class")
                ),
                [endpoint],
            )
        pairs = edges.select(
            least("node_class", "other_class")["doc_id"].alias("class_id"),
            greatest("node_class", "other_class")["doc_id"].alias("other_class_id"),
            (1 - col("distance")).alias("similarity"),
        )
        membership = join_lookup(
            profiles, sets.select("set_key", "first"), ["set_key"], "left"
        )
        membership = membership.select(
            "identity.doc_id", coalesce("first", "identity")["doc_id"].alias("class_id")
        )
        return SimilarPairs(
            materialize(membership, "classes"), materialize(pairs, "pairs")
        )


def _with_shingles(df: DataFrame, settings: JoinSettings, fraction: float) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``set_key`` and the ``shingles`` in a ``fraction`` of the hash range."""
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words([text.lower() for text in encode_utf8(batch["text"])])
            sets = build_shingle_sets(words, settings.shingle_words)
            batch = batch.drop_columns("text").append_column(
                "size", pa.array(map(len, sets), pa.int64())
            )
            batch = batch.append_column(
                "set_key", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            )
            yield batch.append_column(
                "shingles", to_lists([hashes[hashes <= max_hash] for hashes in sets])
            )

    passthrough_ddl = df.drop("text").schema.toNullable().toDDL()
    return df.mapInArrow(
        shingle_batches,
        f"{passthrough_ddl}, size long, set_key binary, shingles array<long>",
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, settings: JoinSettings, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set key and size, and the distinct non-empty sets with a ``node`` id and ``first`` document."""
    profiles = scratch.store(
        _with_shingles(docs.select(document_key(), "text"), settings, 0).drop(
            "shingles"
        )
    )
    sets = profiles.filter(col("size") > 0).groupBy("set_key", "size")
    sets = sets.agg(F.min("identity").alias("first"), count("*").alias("copies"))
    return profiles, scratch.store(
        sets.withColumn("node", monotonically_increasing_id())
    )


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Prune sets that cannot be within the join radius of any other set.

    A set is pruned if the fraction of shingles unique to it exceeds the radius. Part of the hash range
    is enough to show this for most sets, so only that part is shuffled. All other sets are kept.
    """
    set_hash = xxhash64("set_key").alias("owner")
    sampled = _with_shingles(
        docs.select("doc_id", "text"), settings, 1.5 * settings.radius
    )
    shingle_owners = sampled.select(
        set_hash, explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_owners = shingle_owners.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_counts = (
        shingle_owners.filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    sets_with_counts = sets.select("*", set_hash).join(unique_counts, "owner", "left")
    return sets_with_counts.filter(
        100 * max_overlap >= settings.min_percent * col("size")
    )


def _assign_initial_regions(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings, scratch: ScratchDirectory
) -> DataFrame:
    """Assign each candidate set, with its shared shingles, to the ``region`` of each of its initial pivots.

    Uses prefix filtering: a set shares at least ``min_percent`` of its shingles with any match. With shingles
    sorted rarest first, at least that many remain in both sets from the first common shingle onward.
    """
    candidates = scratch.store(
        _filter_candidate_sets(docs, sets, settings).select(
            col("first").alias("identity"), "node"
        )
    )
    texts = join_on_document_key(docs.select("doc_id", "text"), candidates).select(
        "node", "row.text"
    )
    members = (
        _with_shingles(texts, settings, 1)
        .select(_MEMBER_COLUMNS)
        .dropDuplicates(["node"])
    )
    postings = scratch.store(members).select(
        "node", "size", explode("shingles").alias("shingle")
    )
    shared = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("pivot")
    )
    shared = scratch.store(shared.filter(col("holders") > 1))
    ranked = postings.join(shared.hint("merge"), "shingle").groupBy("node", "size")
    ranked = ranked.agg(
        sort_array(collect_list(struct("holders", "shingle", "pivot"))).alias("ranked")
    )
    prefix_length = (
        size("ranked") - ceil(col("size") * settings.min_percent / 100).cast("int") + 1
    )
    pivots = array_distinct(F.slice("ranked.pivot", 1, prefix_length)).alias("pivots")
    members = ranked.filter(prefix_length > 0).select(
        "node", "size", col("ranked.shingle").alias("shingles"), pivots
    )
    return scratch.store(members).select(
        explode("pivots").alias("region"), *_MEMBER_COLUMNS
    )


def _member_weight() -> Column:
    """Return a member's load in document equivalents: one per 1,000 shared shingles, rounded up."""
    return ceil(size("shingles") / 1000)


def _join_regions(
    members: DataFrame,
    settings: JoinSettings,
    all_pairs: bool,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return ``(node, other, distance)`` edges: every match if ``all_pairs``, otherwise enough to preserve connectivity."""
    leaf_regions, pivot_edges = [], []
    for level in itertools.count():
        loads = members.groupBy("region").agg(
            F.sum(_member_weight()).alias("load"), count("*").alias("members")
        )
        oversized = scratch.store(
            loads.filter(
                (col("load") > settings.region_documents) & (col("members") > 2)
            )
        )
        if oversized.isEmpty():
            break
        leaf_regions.append(join_lookup(members, oversized, ["region"], "left_anti"))
        pivot_distances = scratch.store(
            _with_pivot_distances(join_lookup(members, oversized, ["region"]), settings)
        )
        ring = when(
            lit(all_pairs)
            | (col("distance") > 2 * settings.radius + ROUNDING_TOLERANCE),
            "far",
        )
        ring = ring.when(col("distance") > settings.radius, "rim").otherwise("core")
        pivot_distances = pivot_distances.withColumn("ring", ring)
        planned = join_lookup(
            pivot_distances,
            scratch.store(_plan_regions(pivot_distances, settings)),
            ["region"],
        )
        dense_regions = planned.filter(~col("splits"))
        leaf_regions.append(_split_into_tiles(dense_regions))
        pivot_edges.append(
            dense_regions.filter(col("ring") == "core").select(
                "node", "pivot", "distance"
            )
        )
        cells = planned.filter("splits").withColumn("cell", explode("cells"))
        members = cells.select(
            xxhash64("region", "cell", lit(level)).alias("region"), *_MEMBER_COLUMNS
        )

    def join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("node")
        space = ShingleSpace(region, settings.radius)
        nodes = region["node"].to_pylist()
        if all_pairs:
            edges = set(space.links(all_pairs))
        else:
            edges = [
                (root, row, None)
                for row, root in enumerate(space.least_connected_rows())
                if root != row
            ]
        rows = [
            {"node": nodes[src], "other": nodes[dst], "distance": distance}
            for src, dst, distance in edges
        ]
        return pa.Table.from_pylist(
            rows, pa.schema({"node": "int64", "other": "int64", "distance": "float64"})
        )

    regions = reduce(DataFrame.unionByName, leaf_regions, members).repartition(
        get_partition_count(members.sparkSession), "region"
    )
    edges = regions.groupBy("region").applyInArrow(
        join_region, "node long, other long, distance double"
    )
    return reduce(DataFrame.union, pivot_edges, edges)


def _with_pivot_distances(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add each member's ``cells`` and its ``distance`` to the central ``pivot`` of its oversized region.

    Distances are computed in blocks. The same few pivot candidates, those with the fewest unique
    shingles, are replicated to every block so that all blocks choose the same pivots.
    """

    def compute_block_distances(block: pa.Table) -> pa.Table:
        block = block.sort_by([("candidate", "descending"), ("node", "ascending")])
        space = ShingleSpace(block, settings.radius)
        nodes = block["node"].to_numpy()
        is_candidate = block["candidate"].to_numpy()
        rows = np.flatnonzero(~is_candidate)
        pivots = space.choose_pivots(np.flatnonzero(is_candidate))
        coordinates = np.where(
            nodes[rows, None] == nodes[pivots], 0.0, space.coordinates(rows, pivots)
        )
        cells = pa.array(
            [np.flatnonzero(row) for row in space.cells(coordinates)],
            pa.list_(pa.int64()),
        )
        new_columns = {
            "pivot": np.full(len(rows), nodes[pivots[0]]),
            "distance": coordinates[:, 0],
            "cells": cells,
        }
        return pa.table(
            {name: block[name].take(rows) for name in ["region", *_MEMBER_COLUMNS]}
            | new_columns
        )

    members = members.withColumn(
        "blocks", ceil(4 * col("load") / settings.region_documents)
    )
    best_candidate = min_by(
        struct(_MEMBER_COLUMNS), struct(col("size") - size("shingles"), "node")
    )
    candidates = members.groupBy("region", "blocks", _node_bucket(lit(MAX_PIVOTS))).agg(
        best_candidate.alias("member")
    )
    candidates = candidates.select(
        "region", explode(_index_range("blocks")), "member.*", lit(True)
    )
    blocks = members.select(
        "region",
        _node_bucket(col("blocks")).alias("block"),
        *_MEMBER_COLUMNS,
        lit(False).alias("candidate"),
    )
    schema = "region long, node long, size long, shingles array<long>, pivot long, distance double, cells array<long>"
    return (
        blocks.union(candidates)
        .groupBy("region", "block")
        .applyInArrow(compute_block_distances, schema)
    )


def _plan_regions(pivot_distances: DataFrame, settings: JoinSettings) -> DataFrame:
    """Decide whether each region ``splits`` into cells and count its rings' blocks, each half a task's capacity."""
    cells = pivot_distances.select(
        "region", _member_weight().alias("load"), explode("cells").alias("cell")
    )
    cells = cells.groupBy("region", "cell").agg(F.sum("load").alias("load"))
    pairs_in_cells = cells.groupBy("region").agg(
        F.sum(F.pow("load", 2)).alias("pairs_in_cells")
    )

    def count_blocks(*rings: str) -> Column:
        return ceil(
            2
            * F.sum(when(col("ring").isin(*rings), _member_weight()).otherwise(0))
            / settings.region_documents
        )

    regions = pivot_distances.groupBy("region").agg(
        F.pow(F.sum(_member_weight()), 2).alias("pairs"),
        count_blocks("core").alias("core_blocks"),
        count_blocks("rim").alias("rim_blocks"),
        count_blocks("rim", "far").alias("outer_blocks"),
    )
    planned = regions.join(pairs_in_cells, "region")
    return planned.withColumn(
        "splits", should_split(col("pairs_in_cells"), col("pairs"))
    )


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Split regions with heavily overlapping cells, such as large near-duplicate groups, into block pairs.

    Core members are already connected through the pivot, so they need not be compared with each other.
    By the triangle inequality, they cannot match anything beyond the rim.
    """
    ring = col("ring")
    outer_block = _node_bucket(col("outer_blocks"))
    outer_tiles = transform(
        _index_range("outer_blocks"),
        lambda other: array(least(outer_block, other), greatest(outer_block, other)),
    )
    tiles_with_core = transform(
        _index_range("core_blocks"),
        lambda core: array(-1 - core, _node_bucket(col("rim_blocks"))),
    )
    tiles_with_rim = transform(
        _index_range("rim_blocks"),
        lambda rim: array(-1 - _node_bucket(col("core_blocks")), rim),
    )
    tiles = when(ring == "core", tiles_with_rim).when(ring == "far", outer_tiles)
    tiles = tiles.otherwise(concat(outer_tiles, tiles_with_core))
    return members.withColumn("tile", explode(tiles)).select(
        xxhash64("region", "tile").alias("region"), *_MEMBER_COLUMNS
    )


def _node_bucket(bucket_count: Column) -> Column:
    return pmod(xxhash64("node"), greatest(bucket_count, lit(1)))


def _index_range(count_col: str) -> Column:
    return when(col(count_col) > 0, sequence(lit(0), col(count_col) - 1)).otherwise(
        array()
    )
