"""Cross-symbol return analysis: lead-lag, correlation and path similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    row_number,
    struct,
)

from wickwork.functions.numbers import pearson, slope
from wickwork.functions.times import MINUTE_MS
from wickwork.operators.components import find_connected_components
from wickwork.operators.correlation import GROUP_SIZE, Tile, map_correlation_tiles
from wickwork.operators.neighbours import nearest_neighbours
from wickwork.operators.returns import (
    QUARTER_HOUR_MS,
    explode_minutes,
    observed_returns,
    return_paths,
)
from wickwork.operators.shaping import join_summary
from wickwork.session import checkpoint

DEFAULT_PAIR = "ADAUSDT"

_MIN_COMMON_TIMESTAMPS = 12
# Round correlations before comparing them, so floating-point summation order cannot break ties.
_DECIMALS = 9


def lead_lag(
    prices: DataFrame,
    leader: str = DEFAULT_PAIR,
    max_lag: int = 5,
    min_observations: int = 30,
) -> DataFrame:
    """Compute the correlation and beta of each symbol's one-minute returns against the leader's at each lag.

    A positive lag means that the leader moves first. The leader's lagged returns are pre-aggregated
    per minute, so the other symbols are joined once rather than once per lag.
    """
    is_leader = col("symbol") == leader
    leader_lags_df = (
        observed_returns(prices.filter(is_leader), [1])
        .withColumn("lag_minutes", explode_minutes(range(-max_lag, max_lag + 1)))
        .groupBy((col("open_time") + col("lag_minutes") * MINUTE_MS).alias("open_time"))
        .agg(
            collect_list(struct("lag_minutes", col("forward_return").alias("x"))).alias(
                "lags"
            )
        )
    )
    return (
        observed_returns(prices.filter(~is_leader), [1])
        .join(leader_lags_df, "open_time")
        .select("symbol", col("forward_return").alias("y"), inline("lags"))
        .groupBy("symbol", "lag_minutes")
        .agg(
            count("*").alias("observations"),
            pearson("x", "y").alias("correlation"),
            slope("x", "y").alias("beta"),
        )
        .filter(col("observations") >= min_observations)
    )


def correlated_peers(
    prices: DataFrame, top_k: int = 3, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return each symbol's ``top_k`` peers, ranked by the correlation of their 15-minute returns."""

    def select_top_peers(tile: Tile) -> pa.Table:
        scores = tile.correlation.round(_DECIMALS)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
        rows, ranks = np.nonzero(
            ~np.isnan(np.take_along_axis(scores, top_indices, axis=1))
        )
        columns = top_indices[rows, ranks]
        return pa.table(
            {
                "symbol": pa.array(tile.symbols[rows], pa.string()),
                "peer": pa.array(tile.peers[columns], pa.string()),
                "observations": tile.observations[rows, columns],
                "correlation": tile.correlation[rows, columns],
                "score": scores[rows, columns],
            }
        )

    schema = "symbol string, peer string, observations bigint, correlation double, score double"
    returns_df = _quarter_hour_returns(prices)
    candidates_df = map_correlation_tiles(
        returns_df, select_top_peers, schema, _MIN_COMMON_TIMESTAMPS, group_size
    )
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("score"), "peer")
    )
    ranked_df = candidates_df.select(
        "symbol", rank.alias("place"), "peer", "observations", "correlation"
    )
    return ranked_df.filter(col("place") <= top_k)


def correlation_groups(
    prices: DataFrame, threshold: float = 0.6, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Group symbols into connected components, with an edge for each correlation of at least ``threshold``.

    Instead of a full edge list, each tile emits one row per connected symbol with its degree in
    the tile and the first peer reachable within the tile. This yields the same components.
    """

    def summarize_edges(tile: Tile) -> pa.Table:
        adjacency = tile.correlation.round(_DECIMALS) >= threshold
        has_edges = adjacency.any(axis=1)
        return pa.table(
            {
                "symbol": pa.array(tile.symbols[has_edges], pa.string()),
                "reaches": pa.array(
                    tile.peers[_label_connected_components(adjacency[has_edges])],
                    pa.string(),
                ),
                "links": adjacency[has_edges].sum(axis=1),
            }
        )

    schema = "symbol string, reaches string, links bigint"
    returns_df = _quarter_hour_returns(prices)
    edges_df = checkpoint(
        map_correlation_tiles(
            returns_df, summarize_edges, schema, _MIN_COMMON_TIMESTAMPS, group_size
        )
    )
    members_df = checkpoint(
        prices.select("symbol")
        .distinct()
        .join(
            find_connected_components(edges_df, "symbol", "reaches").toDF(
                "symbol", "root"
            ),
            "symbol",
            "left",
        )
        .join(
            edges_df.groupBy("symbol").agg(F.sum("links").alias("links")),
            "symbol",
            "left",
        )
        .select("symbol", coalesce("root", "symbol").alias("group_symbol"), "links")
        .fillna({"links": 0})
    )
    group_sizes_df = members_df.groupBy("group_symbol").agg(
        count("*").alias("group_size")
    )
    joined_df = join_summary(
        members_df, group_sizes_df, ["group_symbol"], spread_by="symbol"
    )
    return joined_df.select("symbol", "group_symbol", "group_size", "links")


def similar_paths(
    prices: DataFrame, symbol: str = DEFAULT_PAIR, top_k: int = 5
) -> DataFrame:
    """For each two-hour return path of ``symbol``, find the ``top_k`` nearest paths of other symbols at any time."""
    paths_df = checkpoint(return_paths(prices))
    queries_df = paths_df.filter(col("symbol") == symbol).drop("symbol")
    candidates_df = paths_df.filter(col("symbol") != symbol).toDF(
        "match_symbol", "match_time", "path"
    )
    neighbours_df = nearest_neighbours(queries_df, candidates_df, "path", top_k)
    return neighbours_df.select(
        "open_time", "place", "match_symbol", "match_time", "distance"
    )


def _quarter_hour_returns(prices: DataFrame) -> DataFrame:
    """Compute non-overlapping 15-minute returns aligned to quarter-hour boundaries."""
    return observed_returns(
        prices.filter(col("open_time") % QUARTER_HOUR_MS == 0), [15]
    )


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a bipartite adjacency matrix with the smallest reachable column index."""
    num_cols = adjacency.shape[1]
    col_labels = np.arange(num_cols)
    while True:
        row_labels = np.where(adjacency, col_labels, num_cols).min(
            axis=1, initial=num_cols
        )
        new_col_labels = np.minimum(
            col_labels,
            np.where(adjacency, row_labels[:, None], num_cols).min(
                axis=0, initial=num_cols
            ),
        )
        if np.array_equal(new_col_labels, col_labels):
            return row_labels
        col_labels = new_col_labels
