"""Partitioning, join and pruning helpers that tune execution without changing results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from wickwork.functions import ColumnOrName
from wickwork.session import checkpoint, get_partition_count

MAX_BROADCAST_BYTES = 32 << 20
_SALT_BUCKETS = 64
_MAX_LISTED_DAYS = 20_000
_ROWS_PER_TASK = 500_000
_STORED_BYTES_PER_ROW = 16
# Spark's size estimate defaults to exabytes for a source without statistics.
_UNKNOWN_BYTES = 1 << 50


def rebalance_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan evenly if it has at most one partition per core; larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


def tasks_for_rows(
    spark: SparkSession, row_count: int, rows_per_task: int = _ROWS_PER_TASK
) -> int:
    """Return a task count, rounded up to full waves, that lets each task sort or group its rows in memory."""
    tasks_per_wave = get_partition_count(spark)
    return tasks_per_wave * max(
        1, math.ceil(row_count / (tasks_per_wave * rows_per_task))
    )


def tasks_for_scan(rows: DataFrame) -> int:
    """Estimate :func:`tasks_for_rows` from the size of the source Parquet files, without counting ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    stored_bytes = sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.relation().toString() == "parquet"
    )
    return tasks_for_rows(rows.sparkSession, stored_bytes // _STORED_BYTES_PER_ROW)


def estimate_row_count(rows: DataFrame) -> int | None:
    """Estimate the row count from plan statistics, or return ``None`` if there are none. Works on micro-batches."""
    size_bytes = int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return size_bytes // _STORED_BYTES_PER_ROW if size_bytes < _UNKNOWN_BYTES else None


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a projected expression into every filter that uses it. It cannot inline
    a generator's output, so the columns are produced by a single-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))


def size_in_bytes(rows: DataFrame) -> int:
    """Return the size of ``rows`` serialized as JSON, a conservative estimate of its broadcast size."""
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join one summary row per key to ``rows``, whose join keys may be skewed.

    The summary is checkpointed and measured. If it is small it is broadcast. Otherwise the join
    is salted with ``spread_by``, a column of ``rows`` that has high cardinality within each key.
    """
    summary = checkpoint(summary)
    if size_in_bytes(summary) <= max_broadcast_bytes:
        return rows.join(broadcast(summary), list(keys))
    salted_rows = rows.withColumn("salt", pmod(F.hash(spread_by), lit(_SALT_BUCKETS)))
    salted_summary = summary.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted_rows.join(salted_summary.hint("merge"), [*keys, "salt"]).drop("salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a materialized ``lookup``: broadcast it if small, else use a sort-merge join and let Spark handle skew."""
    can_broadcast = (
        lookup.count() <= max_bytes // 16 and size_in_bytes(lookup) <= max_bytes
    )
    return rows.join(
        broadcast(lookup) if can_broadcast else lookup.hint("merge"), list(keys), how
    )


def prune_to_keys(
    rows: DataFrame, keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``keys`` if they can be broadcast; otherwise return ``rows`` unchanged."""
    if size_in_bytes(keys) > max_broadcast_bytes:
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi")


def collect_distinct_values(rows: DataFrame, column: ColumnOrName) -> list:
    """Collect the sorted distinct values of a column with bounded cardinality, such as a date.

    Used as literals, they allow partition pruning at planning time, which a join does not guarantee.
    """
    return sorted(value for (value,) in rows.select(column).distinct().collect())


class DaySet:
    """A reusable pruning filter built from ``keys``, whose last column is the date or time block.

    The ``dates`` are inlined as literals, so files are pruned before they are read. Key hashes are
    also inlined for up to ``max_listed`` days; larger sets are matched with a semi-join.
    """

    def __init__(self, keys: DataFrame, max_listed: int = _MAX_LISTED_DAYS) -> None:
        # Collect dates as strings, because Spark supports years after 9999 and Python does not.
        self.keys = keys
        self._hash = f"xxhash64({', '.join(keys.columns)})"
        date_string = col(keys.columns[-1]).cast("string")
        key_rows = (
            keys.select(date_string.alias("date"), expr(self._hash).alias("hash"))
            .distinct()
            .take(max_listed + 1)
        )
        if len(key_rows) > max_listed:
            self.dates = collect_distinct_values(keys, date_string)
            self._hashes = None
        else:
            self.dates = sorted({row.date for row in key_rows})
            self._hashes = [f"{row.hash}L" for row in key_rows]

    def prune(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to those matching a key in this set."""
        if not self.dates:
            return rows.limit(0)
        if self._hashes is None:
            rows = join_lookup(
                rows, checkpoint(self.keys.distinct()), self.keys.columns, "left_semi"
            ).select(rows.columns)
        else:
            rows = rows.filter(_isin_literals(self._hash, self._hashes))
        return rows.filter(self.has_date())

    def has_date(self) -> Column:
        """Return a predicate matching rows on any of the ``dates``, ignoring the other key columns."""
        column_name, data_type = self.keys.dtypes[-1]
        return (
            _isin_literals(
                column_name,
                [f"CAST('{date_string}' AS {data_type})" for date_string in self.dates],
            )
            if self.dates
            else lit(False)
        )


def prune_to_days(
    rows: DataFrame, days: DataFrame, max_listed: int = _MAX_LISTED_DAYS
) -> DataFrame:
    """Filter ``rows`` to those matching a key in ``days``; see :class:`DaySet`."""
    return DaySet(days, max_listed).prune(rows)


def _isin_literals(expression: str, literals: Sequence[str]) -> Column:
    """Build a SQL ``IN`` predicate for a long list, which ``Column.isin`` would send to the JVM one value at a time."""
    return expr(f"{expression} IN ({', '.join(literals)})")
