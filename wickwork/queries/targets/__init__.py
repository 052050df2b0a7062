"""Queries that compute the forward-return dataset or run the jobs that maintain it."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.analytics import signals
from wickwork.functions.keys import (
    KLINES_PREFIX,
    SERIES_DAY_KEYS,
    TARGETS_PREFIX,
    day_object_key,
)
from wickwork.operators import returns
from wickwork.operators.candles import get_latest_fixes, upsert_fixes
from wickwork.queries.shared import (
    landed,
    new_dataset,
    new_folder,
    read_candles,
    read_minute_candles,
    read_trades,
)
from wickwork.session import kept_on_disk, create_local_dataframe, materialize
from wickwork.sources.layouts import FEATURES, TARGETS
from wickwork.sources.tables import read_table, get_table_path

# Default dates: the range to rebuild, and the last day covered by an earlier, incomplete build.
REBUILD_START = date(2022, 4, 30)
REBUILD_END = date(2022, 5, 1)
EARLIER_BUILD_END = date(2022, 4, 30)

# Key prefix of the target datasets written by earlier runs.
RESEARCH_PREFIX = "research/targets"


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's simple returns 1 to 120 minutes ahead as a single array column."""
    return returns.forward_returns(read_candles(spark, data_dir))


def finalize_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert forward returns to their storage schema, with one float column per horizon."""
    return returns.to_return_columns(forward_returns(spark, data_dir))


def lookup_at_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the close exactly 15 minutes and exactly one day after each candle."""
    return returns.lookup_at_offsets(read_candles(spark, data_dir), [15, 1440])


def features_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each candle's trade features and five of its forward returns."""
    dataset = new_dataset(spark, "features", FEATURES)
    features = signals.features_with_targets(
        read_minute_candles(spark, data_dir), read_trades(spark, data_dir)
    )
    # A build step's input is partitioned by symbol and day. The features already are, so Spark skips the shuffle.
    dataset.replace(features, build=lambda df: df)
    return dataset.read()
