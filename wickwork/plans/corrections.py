"""Corrections to stored candles and trades: compaction, and upserts that rewrite only changed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from wickwork.operators.candles import (
    CANDLE_KEY,
    fix_rejection_reason,
    get_latest_fixes,
)
from wickwork.operators.shaping import DaySet, join_summary, join_lookup
from wickwork.operators.trades import (
    TRADE_KEY,
    TRADE_COLUMNS,
    deduplicate_trades,
    parse_trade_lines,
    trade_rejection_reason,
)
from wickwork.session import checkpoint
from wickwork.sources.datasets import PartitionedDataset, RunLog


def compact_trades(dataset: PartitionedDataset, raw_trades: DataFrame) -> DataFrame:
    """Write valid, deduplicated trades as sorted daily files and return the quarantined rows."""
    invalid_trades = raw_trades.withColumn(
        "reason", _rejection_reason(dataset, trade_rejection_reason())
    ).filter(col("reason").isNotNull())
    quarantined = RunLog(dataset.root).record("quarantine", invalid_trades)
    dataset.replace(deduplicate_trades(raw_trades.filter(dataset.can_hold())))
    return quarantined


def apply_candle_fixes(dataset: PartitionedDataset, fixes: DataFrame) -> DataFrame:
    """Upsert late and corrected closes into stored candles and return the inserted or updated rows."""
    run_log = RunLog(dataset.root)
    validated_fixes = fixes.withColumn(
        "reason", _rejection_reason(dataset, fix_rejection_reason())
    )
    run_log.record("quarantine", validated_fixes.filter(col("reason").isNotNull()))

    latest_fixes = checkpoint(get_latest_fixes(fixes.filter(dataset.can_hold())))
    changes = run_log.record(
        "changes",
        _detect_changes(latest_fixes, dataset.read_days(latest_fixes), CANDLE_KEY),
    )
    _rewrite_changed_days(dataset, changes, CANDLE_KEY)
    return changes


def merge_trade_lines(dataset: PartitionedDataset, lines: DataFrame) -> DataFrame:
    """Upsert captured lines into stored trades by symbol and trade ID; return the inserted or updated rows.

    The latest line for each trade is used. It may move the trade to another partition, so Parquet footer
    statistics are used to find the partitions that overlap each symbol's incoming ID range. Only those
    partitions are read, and their trades are filtered to that range before the join.
    """
    run_log = RunLog(dataset.root)
    validated_lines = checkpoint(_validate_lines(dataset, lines))
    rejected_lines = validated_lines.filter(col("reason").isNotNull())
    run_log.record(
        "quarantine",
        rejected_lines.select("line_id", "symbol", "file_date", "line", "reason"),
    )

    latest_values = [
        max_by(name, "line_id").alias(name)
        for name in TRADE_COLUMNS
        if name not in TRADE_KEY
    ]
    accepted_lines = validated_lines.filter(col("reason").isNull())
    latest_trades = accepted_lines.groupBy(TRADE_KEY).agg(*latest_values)

    trade_id = col("agg_trade_id")
    id_ranges = checkpoint(
        accepted_lines.groupBy("symbol").agg(
            F.min(trade_id).alias("first"), F.max(trade_id).alias("last")
        )
    )
    partition_ranges = dataset.value_ranges(
        join_lookup(dataset.partitions(), id_ranges, ["symbol"]), "agg_trade_id"
    )
    overlaps = (col("lowest") <= col("last")) & (col("first") <= col("highest"))
    stored_trades = dataset.read_days(
        checkpoint(
            partition_ranges.join(id_ranges.hint("merge"), "symbol").filter(overlaps)
        )
    )
    trades_in_range = (
        join_summary(stored_trades, id_ranges, ["symbol"], spread_by=trade_id)
        .filter(trade_id.between(col("first"), col("last")))
        .select(TRADE_COLUMNS)
    )
    changes = run_log.record(
        "changes", _detect_changes(latest_trades, trades_in_range, TRADE_KEY)
    )
    _rewrite_changed_days(dataset, changes, TRADE_KEY)
    return changes


def with_change_type(
    rows: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table ``inserted``, ``updated`` or ``kept``.

    A changed row has the same ``file_date`` as its change record, so rows on other dates skip the join.
    """
    on_changed_date = DaySet(changes.select("file_date")).has_date()
    labelled = rows.filter(on_changed_date).join(
        changes.select(*key_columns, "change"), list(key_columns), "left"
    )
    labelled = labelled.unionByName(
        rows.filter(~on_changed_date), allowMissingColumns=True
    )
    return labelled.select(
        *rows.columns, coalesce("change", lit("kept")).alias("change")
    )


def _rejection_reason(dataset: PartitionedDataset, failed_rule: Column) -> Column:
    return coalesce(failed_rule, when(~dataset.can_hold(), "key_too_long"))


def _validate_lines(dataset: PartitionedDataset, lines: DataFrame) -> DataFrame:
    """Parse and validate lines. Rejected ones get a ``reason`` and keep their raw text in ``line``."""
    reason = when(col("status") != "ok", col("status")).otherwise(
        _rejection_reason(dataset, trade_rejection_reason())
    )
    parsed = parse_trade_lines(lines.withColumn("line", col("csv_line"))).withColumn(
        "reason", reason
    )
    return parsed.withColumn("line", when(col("reason").isNotNull(), col("line")))


def _detect_changes(
    incoming: DataFrame, stored: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the new or modified ``incoming`` rows, with their ``old`` values and ``change`` type."""
    value_struct = struct(*(name for name in stored.columns if name not in key_columns))
    joined = incoming.join(
        stored.select(*key_columns, value_struct.alias("old")), key_columns, "left"
    )
    change_type = when(col("old").isNull(), "inserted").otherwise("updated")
    return joined.filter(~value_struct.eqNullSafe(col("old"))).withColumn(
        "change", change_type
    )


def _rewrite_changed_days(
    dataset: PartitionedDataset, changes: DataFrame, key_columns: list[str]
) -> None:
    """Rewrite the old and new partitions of every changed row.

    An interrupted run may leave a moved row in both partitions or in neither. A rerun detects
    the difference again and completes the move.
    """
    old_and_new_date = explode(array_compact(array("old.file_date", "file_date")))
    changed_days = DaySet(
        changes.withColumn("file_date", old_and_new_date).select(dataset.keys)
    )
    unchanged_rows = dataset.read_days(changed_days).join(
        changes, key_columns, "left_anti"
    )
    dataset.replace(
        unchanged_rows.unionByName(changes.select(unchanged_rows.columns).distinct()),
        changed_days,
    )
