"""Document keys and helpers for joining per-document metadata back to the source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wickwork.operators.shaping import join_lookup

DOCUMENT_KEY_DDL = "identity struct<no_id: boolean, doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Build a non-null key from the document id and text hash. Keys sort by id, with null ids last."""
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("identity")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def join_on_document_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner", **extra_keys: Column
) -> DataFrame:
    """Pack each document into a ``row`` struct and join the materialized ``lookup_df`` on ``identity`` and ``extra_keys``."""
    packed_df = docs.select(
        struct("*").alias("row"),
        document_key(),
        *(key.alias(name) for name, key in extra_keys.items()),
    )
    return join_lookup(packed_df, lookup_df, ["identity", *extra_keys], how)


def unpack_row(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``result_columns``, replacing existing columns of the same name."""
    names = packed_df.schema["row"].dataType.names
    columns = [
        result_columns.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return packed_df.select(
        *columns, *(column.alias(name) for name, column in result_columns.items())
    )


def with_exclusive_prefix_sum(
    df: DataFrame, amount: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``before`` column with the sum of ``amount`` over preceding rows that have the same ``keys``.

    Rows are ordered by the ``block`` column, then by ``order_by``. Only per-block totals are shuffled to a single task.
    """

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    block_totals_df = df.groupBy(*keys, "block").agg(F.sum(amount).alias("total"))
    block_offset = sum_preceding(
        col("total"), Window.partitionBy(*keys).orderBy("block")
    )
    local_sums_df = df.withColumn(
        "before",
        sum_preceding(amount, Window.partitionBy(*keys, "block").orderBy(*order_by)),
    )
    joined_df = local_sums_df.join(
        block_totals_df.select(*keys, "block", block_offset.alias("start")),
        [*keys, "block"],
    )
    return joined_df.withColumn("before", col("start") + col("before")).drop("start")
