"""K-means clustering and principal component analysis (PCA) of forward return paths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    avg,
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode,
)

from wickwork.functions.arrow import lists_to_matrix, matrix_to_lists
from wickwork.functions.times import DAY_MINUTES
from wickwork.operators.returns import (
    HORIZONS,
    MAX_HORIZON,
    return_matrix,
    return_paths,
)
from wickwork.operators.timeline import daily_closes
from wickwork.session import checkpoint, create_local_dataframe

_SEED = 7
_MAX_MISPLACED_SHARE = 0.02

_COMPONENTS_SCHEMA = "component int, horizon int, loading double, variance double, explained_share double, observations bigint"
_PRODUCTS_SCHEMA = "products array<double>, examples array<binary>"


def cluster_return_paths(prices: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Assign each two-hour return path a k-means ``cluster`` and its ``distance`` to the cluster mean.

    The initial fit stops after a fixed number of iterations, so refinement continues until at most
    ``_MAX_MISPLACED_SHARE`` of the paths are closer to another cluster's mean.
    """
    paths = checkpoint(return_paths(prices))
    centres = _fit_centres(paths, num_clusters)
    if not centres:
        return paths.select(
            "symbol", "open_time", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    mean_path = array(*(avg(col("path")[step]) for step in range(len(centres[0]))))
    means = dict(
        paths.groupBy(_nearest_centre_index(_distances_to_centres(centres)))
        .agg(mean_path)
        .collect()
    )
    while True:
        assigned = paths.withColumn(
            "cluster", _nearest_centre_index(_distances_to_centres(centres))
        )
        centres = [means.get(cluster, centre) for cluster, centre in enumerate(centres)]
        with_distances = assigned.withColumn(
            "distances", _distances_to_centres(centres)
        )
        with_distances = with_distances.withColumn(
            "distance", get("distances", col("cluster"))
        )
        # Check convergence and compute the next iteration's means in a single pass.
        misplaced_count = count_if(array_min("distances") < col("distance"))
        cluster_stats = (
            with_distances.groupBy(_nearest_centre_index(col("distances")))
            .agg(mean_path, misplaced_count, F.count("*"))
            .collect()
        )
        next_clusters, next_means, misplaced_counts, cluster_sizes = zip(*cluster_stats)
        if sum(misplaced_counts) <= _MAX_MISPLACED_SHARE * sum(cluster_sizes):
            return with_distances.select("symbol", "open_time", "cluster", "distance")
        means = dict(zip(next_clusters, next_means))


def _fit_centres(paths: DataFrame, num_clusters: int) -> list[Sequence[float]]:
    """Fit k-means and return its centres, or return the distinct paths if there are too few to fit."""
    distinct_paths = paths.select("path").distinct().take(num_clusters + 1)
    if len(distinct_paths) <= num_clusters:
        return sorted(row.path for row in distinct_paths)
    vectors = paths.select(array_to_vector(col("path")).alias("features"))
    return (
        KMeans(k=num_clusters, initSteps=4, tol=0.0, seed=_SEED)
        .fit(vectors)
        .clusterCenters()
    )


def _distances_to_centres(centres: Sequence[Sequence[float]]) -> Column:
    """Return the Euclidean distance from the row's ``path`` to each of ``centres``."""

    @arrow_udf("array<double>")
    def distances(paths: pa.Array) -> pa.Array:
        return matrix_to_lists(
            np.linalg.norm(lists_to_matrix(paths)[:, None] - np.array(centres), axis=2)
        )

    return distances("path")


def _nearest_centre_index(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def principal_components(prices: DataFrame, num_components: int = 3) -> DataFrame:
    """Compute the leading principal components of the return vectors that cover all 120 horizons.

    Each task reduces its vectors to a partial Gram matrix, and Spark sums these element-wise. Only
    the final matrix is collected to the driver for decomposition. The result is empty unless there
    are more distinct vectors than ``num_components``.
    """
    spark = prices.sparkSession
    closes_by_day = daily_closes(prices, after=MAX_HORIZON).select("closes")
    partial_sums = checkpoint(
        closes_by_day.mapInArrow(
            partial(_sum_products, examples_wanted=num_components + 1), _PRODUCTS_SCHEMA
        )
    )
    if (
        len(
            partial_sums.select(explode("examples")).distinct().take(num_components + 1)
        )
        <= num_components
    ):
        return create_local_dataframe(spark, _COMPONENTS_SCHEMA)

    entries = (
        partial_sums.select(posexplode("products"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    gram_matrix = np.reshape(
        [total for _, total in sorted(entries)], (MAX_HORIZON + 1, -1)
    )
    count = gram_matrix[0, 0]
    sums = gram_matrix[0, 1:]
    covariance = (gram_matrix[1:, 1:] - np.outer(sums, sums) / count) / (count - 1)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    rows = []
    for component in range(1, num_components + 1):
        variance, eigenvector = eigenvalues[-component], eigenvectors[:, -component]
        loadings = eigenvector if eigenvector[-1] >= 0 else -eigenvector
        variance_ratio = variance / np.trace(covariance)
        rows += [
            (component, h, loading, variance, variance_ratio, int(count))
            for h, loading in zip(HORIZONS, loadings)
        ]
    return create_local_dataframe(spark, _COMPONENTS_SCHEMA, rows)


def _sum_products(
    batches: Iterator[pa.RecordBatch], examples_wanted: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Gram matrix of returns and up to ``examples_wanted`` distinct vectors.

    Each vector is prefixed with a 1, so the matrix's first row holds the vector count and column sums.
    """
    gram_matrix = np.zeros((MAX_HORIZON + 1, MAX_HORIZON + 1))
    examples = set()
    for batch in batches:
        for day_closes in batch["closes"]:
            padded_closes = np.full(DAY_MINUTES + MAX_HORIZON, np.nan)
            padded_closes[: len(day_closes)] = day_closes.values.to_numpy(
                zero_copy_only=False
            )
            returns = return_matrix(padded_closes, np.arange(DAY_MINUTES))
            vectors = np.insert(
                returns[np.isfinite(returns).all(axis=1)], 0, 1.0, axis=1
            )
            gram_matrix += vectors.T @ vectors
            if len(examples) < examples_wanted:
                examples.update(vector.tobytes() for vector in vectors)
    yield pa.record_batch(
        {
            "products": matrix_to_lists(gram_matrix.reshape(1, -1)),
            "examples": pa.array(
                [sorted(examples)[:examples_wanted]], pa.list_(pa.binary())
            ),
        }
    )
