"""Queries that replay a raw table through a streaming job and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickwork.functions.times import DAY_MS
from wickwork.session import new_scratch_path, get_partition_count
from wickwork.sources.datasets import PartitionedDataset
from wickwork.sources.layouts import TARGETS
from wickwork.sources.tables import scan_table
from wickwork.streaming import trades
