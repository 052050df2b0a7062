"""Approximate nearest neighbour search with an inverted file (IVF) index.

Every candidate is assigned to the cell of a nearby pivot, and a query probes the nearest cells. The
number of probes is tuned on a sample of the queries, whose true neighbours are found by brute force.
The number of pivots scales with the number of candidates, so cell size stays constant. The pivots
are in turn grouped into clusters, so that finding the nearest of n pivots takes only about sqrt(n)
comparisons. An oversized cell's candidates are split into shards and its queries into batches, so
a group stays bounded however many vectors are similar.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    stddev,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from wickwork.functions.arrow import lists_to_matrix, matrix_to_lists
from wickwork.operators.shaping import join_lookup
from wickwork.session import checkpoint, create_local_dataframe

CELL_SIZE = 500
SHARD_SIZE = 20_000
PROBES = 12
RECALL = 0.95
_SAMPLED_QUERIES = 400
# Caps the broadcast size: 100 MB with twelve dimensions.
_MAX_PIVOTS = 1 << 20
_MAX_DISTANCES_PER_BATCH = 2_000_000


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    vector_col: str,
    k: int,
    cell_size: int = CELL_SIZE,
    shard_size: int = SHARD_SIZE,
    probes: int = PROBES,
    target_recall: float = RECALL,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates in the probed cells, with exact ``distance`` and 1-based rank ``place``.

    Both inputs have the array column ``vector_col``. Their other columns identify a row and must not share names.
    The number of probed cells starts at ``probes``. It grows until recall on a sample of 400 queries
    is two standard errors above ``target_recall``, if necessary up to all cells, in which case the
    search is exact.
    """
    query_keys = queries.drop(vector_col).columns
    match_keys = candidates.drop(vector_col).columns
    distance_field = StructField("distance", DoubleType())
    schema = StructType(
        [
            *queries.drop(vector_col).schema,
            *candidates.drop(vector_col).schema,
            distance_field,
        ]
    )

    def select_top_k(matches: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*query_keys).orderBy("distance", *match_keys)
        )
        return matches.withColumn("place", rank).filter(col("place") <= k)

    def search_group(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        query_idx, match_idx, distances = _find_top_k_pairs(
            query_batch[vector_col], shard[vector_col], k
        )
        key_columns = [
            *query_batch.select(query_keys).take(query_idx).columns,
            *shard.select(match_keys).take(match_idx).columns,
        ]
        return pa.table([*key_columns, distances], names=schema.names)

    # Candidates with identical vectors (e.g. from a stale feed) are interchangeable, so keep at most k of them.
    duplicate_rank = row_number().over(
        Window.partitionBy(vector_col).orderBy(*match_keys)
    )
    candidates = checkpoint(
        candidates.withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= k)
        .drop("copy_no")
    )
    candidate_count = candidates.count()
    if not candidate_count:
        return select_top_k(
            create_local_dataframe(queries.sparkSession, schema.toDDL())
        )
    cell_count = min(_MAX_PIVOTS, math.ceil(candidate_count / cell_size))
    nearest_cells = _build_cell_finder(
        candidates, vector_col, candidate_count, cell_count
    )
    indexed = checkpoint(candidates.withColumn("cell", nearest_cells(1)[0]))
    probes = max(probes, k)
    if probes < cell_count:
        ground_truth = checkpoint(_sample_ground_truth(queries, indexed, vector_col, k))
        while (
            probes < cell_count
            and _recall_lower_bound(ground_truth, nearest_cells(probes)) < target_recall
        ):
            probes = math.ceil(1.5 * probes)
    query_probes = checkpoint(
        queries.withColumn("cell", explode(nearest_cells(probes)))
    )

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / shard_size).cast("int").alias(output_col)
        )

    # A group pairs one shard of a cell with one batch of the queries that probe it.
    bucket_counts = checkpoint(
        count_buckets(indexed, "shards").join(
            count_buckets(query_probes, "batches"), "cell"
        )
    )
    group_keys = ["cell", "shard", "batch"]
    num_shards = col("shards")
    num_batches = col("batches")
    candidate_df, query_df = (
        join_lookup(df, bucket_counts, ["cell"]) for df in (indexed, query_probes)
    )
    candidate_df = candidate_df.withColumns(
        {
            "shard": _hash_bucket(num_shards, match_keys),
            "batch": _explode_buckets(num_batches),
        }
    )
    query_df = query_df.withColumns(
        {
            "shard": _explode_buckets(num_shards),
            "batch": _hash_bucket(num_batches, query_keys),
        }
    )
    return select_top_k(
        query_df.groupBy(group_keys)
        .cogroup(candidate_df.groupBy(group_keys))
        .applyInArrow(search_group, schema)
    )


def _sample_ground_truth(
    queries: DataFrame, indexed: DataFrame, vector_col: str, k: int
) -> DataFrame:
    """Sample the queries and find the ``true_cells`` of each one's ``k`` nearest among all ``indexed`` candidates."""
    spark = queries.sparkSession
    schema = f"`{vector_col}` array<double>, true_cells array<int>"
    sample = (
        queries.orderBy(xxhash64(*queries.columns))
        .limit(_SAMPLED_QUERIES)
        .select(vector_col)
        .toArrow()[0]
    )
    if not len(sample):
        return create_local_dataframe(spark, schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, distances = np.zeros((len(sample), 0), np.int32), np.zeros(
            (len(sample), 0)
        )
        for batch in filter(len, batches):
            _, match_idx, batch_distances = _find_top_k_pairs(
                sample, batch[vector_col], k
            )
            cells = np.hstack(
                [cells, batch["cell"].to_numpy()[match_idx].reshape(len(sample), -1)]
            )
            distances = np.hstack([distances, batch_distances.reshape(len(sample), -1)])
            top_k = np.argsort(distances)[:, :k]
            cells, distances = (
                np.take_along_axis(array, top_k, axis=1) for array in (cells, distances)
            )
        query_idx = np.repeat(np.arange(len(sample)), cells.shape[1])
        yield pa.record_batch(
            {"number": query_idx, "distance": distances.ravel(), "cell": cells.ravel()}
        )

    matches = indexed.select(vector_col, "cell").mapInArrow(
        search_partition, "number long, distance double, cell int"
    )
    rank = row_number().over(Window.partitionBy("number").orderBy("distance", "cell"))
    matches = (
        matches.withColumn("place", rank)
        .filter(col("place") <= k)
        .groupBy("number")
        .agg(collect_list("cell"))
    )
    return create_local_dataframe(
        spark,
        schema,
        [(sample[idx].as_py(), cells) for idx, cells in matches.collect()],
    )


def _recall_lower_bound(ground_truth: DataFrame, probed_cells: Column) -> float:
    """Return the mean fraction of ``true_cells`` found in ``probed_cells``, minus two standard errors."""
    hits = F.filter("true_cells", lambda cell: array_contains("probed", cell))
    recall = size(hits) / size("true_cells")
    std_error = coalesce(stddev(recall), lit(0.0)) / sqrt(greatest(count("*"), lit(1)))
    return (
        ground_truth.withColumn("probed", probed_cells)
        .agg(coalesce(avg(recall) - 2 * std_error, lit(1.0)))
        .first()[0]
    )


def _hash_bucket(num_buckets: Column, keys: Sequence[str]) -> Column:
    return pmod(F.hash(*keys), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))


def _build_cell_finder(
    candidates: DataFrame, vector_col: str, candidate_count: int, cell_count: int
) -> Callable[[int], Column]:
    """Sample one pivot per cell from the candidates, and return a function that gives a row's ``k`` nearest cells."""
    sample_key = pmod(xxhash64(*candidates.columns), lit(candidate_count))
    sampled = (
        candidates.filter(sample_key < 2 * cell_count + 32)
        .orderBy(sample_key, vector_col)
        .limit(cell_count)
    )
    pivots = np.unique(lists_to_matrix(sampled.select(vector_col).toArrow()[0]), axis=0)
    pivots = np.random.default_rng(0).permutation(pivots)
    # The first pivots serve as the cluster centres.
    num_clusters = math.isqrt(len(pivots) - 1) + 1
    cluster_ids = _brute_force_knn(pivots, pivots[:num_clusters], 1)[0].ravel()
    cluster_ids[:num_clusters] = np.arange(num_clusters)
    clusters = np.split(
        np.argsort(cluster_ids, kind="stable"), np.cumsum(np.bincount(cluster_ids))[:-1]
    )
    index = candidates.sparkSession.sparkContext.broadcast((pivots, clusters))

    def nearest_cells(k: int) -> Column:
        @arrow_udf("array<int>")
        def find_cells(vectors: pa.Array) -> pa.Array:
            return matrix_to_lists(
                _nearest_pivots(lists_to_matrix(vectors), *index.value, k)
            )

        return find_cells(vector_col)

    return nearest_cells


def _nearest_pivots(
    points: np.ndarray, pivots: np.ndarray, clusters: list[np.ndarray], k: int
) -> np.ndarray:
    """Find each point's ``k`` nearest pivots within its ``k + 2`` nearest clusters."""
    nearest_clusters, _ = _brute_force_knn(points, pivots[: len(clusters)], k + 2)
    shape = (len(points), min(k, len(pivots)))
    best_indices = np.zeros(shape, np.int32)
    best_sq_distances = np.full(shape, np.inf)
    for cluster_id in np.unique(nearest_clusters):
        rows, _ = np.nonzero(nearest_clusters == cluster_id)
        indices, sq_distances = _brute_force_knn(
            points[rows], pivots[clusters[cluster_id]], k
        )
        indices = np.hstack([best_indices[rows], clusters[cluster_id][indices]])
        sq_distances = np.hstack([best_sq_distances[rows], np.nan_to_num(sq_distances)])
        top_k = np.argpartition(sq_distances, shape[1] - 1)[:, : shape[1]]
        best_indices[rows], best_sq_distances[rows] = (
            np.take_along_axis(array, top_k, axis=1)
            for array in (indices, sq_distances)
        )
    return best_indices


def _find_top_k_pairs(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and distances of each query's ``k`` nearest candidates."""
    if not len(queries) or not len(candidates):
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
    query_matrix = lists_to_matrix(queries)
    candidate_matrix = lists_to_matrix(candidates)
    nearest, _ = _brute_force_knn(query_matrix, candidate_matrix, k)
    query_idx = np.repeat(np.arange(len(query_matrix)), nearest.shape[1])
    match_idx = nearest.ravel()
    return (
        query_idx,
        match_idx,
        np.linalg.norm(query_matrix[query_idx] - candidate_matrix[match_idx], axis=1),
    )


def _brute_force_knn(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and squared distances of each point's ``k`` nearest ``candidates``, using batched matrix products.

    Both inputs are centred first, to limit rounding error in the expanded squared-distance formula.
    """
    centre = np.median(candidates, axis=0)
    k = min(k, len(candidates))
    candidates = candidates - centre
    sq_norms = (candidates**2).sum(axis=1)
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(candidates))
    best_indices, best_sq_distances = [], []
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size] - centre
        sq_distances = (
            (batch**2).sum(axis=1)[:, None] - 2 * batch @ candidates.T + sq_norms
        )
        best_indices.append(np.argpartition(sq_distances, k - 1)[:, :k].copy())
        best_sq_distances.append(
            np.take_along_axis(sq_distances, best_indices[-1], axis=1)
        )
    return np.vstack(best_indices), np.vstack(best_sq_distances)
