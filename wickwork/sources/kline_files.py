"""Read and validate daily candle files with inconsistent Parquet schemas.

Spark's Parquet reader applies one schema to all files: it fails on type mismatches and reads
missing columns as nulls. Each file is therefore decoded separately in a task that only extracts the
raw values of the two required columns. Type coercion, validation and cleaning use Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    posexplode,
    struct,
    transform,
    when,
)

from wickwork.functions.keys import (
    KLINES_PREFIX,
    SERIES_DAY_KEYS,
    strip_key_prefix,
    parse_day_key,
)
from wickwork.functions.numbers import is_whole_decimal, nan_to_null, parse_decimal
from wickwork.functions.times import is_whole_minute, is_within_day
from wickwork.operators.candles import keep_first
from wickwork.operators.shaping import evaluate_once
from wickwork.session import checkpoint
from wickwork.sources.files import list_files_with_aliases

REQUIRED_COLUMNS = ("close", "open_time")

# Each raw value populates the one field that can represent its type losslessly.
_CELL_ARROW_TYPE = pa.struct(
    [("whole", pa.int64()), ("real", pa.float64()), ("text", pa.string())]
)
_ROW_ARROW_TYPE = pa.struct([(name, _CELL_ARROW_TYPE) for name in REQUIRED_COLUMNS])
_CELL_SPARK_TYPE = "struct<whole: bigint, real: double, text: string>"
_DECODED_FILE_SCHEMA = (
    "object_key string, symbol string, bar_interval string, file_date date, raw_rows bigint, "
    f"missing string, cells array<struct<close: {_CELL_SPARK_TYPE}, open_time: {_CELL_SPARK_TYPE}>>"
)
_FILES_PER_BATCH = 64
_EXPONENT_TO_MILLISECONDS = {"s": "3", "ms": "0", "us": "-3", "ns": "-6"}


def with_day_columns(files_df: DataFrame, prefix: str = KLINES_PREFIX) -> DataFrame:
    """Add the series and date columns parsed from ``object_key``. ``file_date`` is null for unrecognized keys."""
    return files_df.withColumns(parse_day_key(strip_key_prefix("object_key", prefix)))


def list_kline_files(
    spark: SparkSession, root: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return a checkpointed listing of the daily files under ``root``, without opening them.

    ``root`` is the parent of the ``symbol=`` directories. If ``symbols`` is given, only their directories
    are listed. Unrecognized keys are ignored. Filter to the required days before calling ``with_file_contents``.
    """
    subfolders = (
        None if symbols is None else [f"symbol={symbol}" for symbol in set(symbols)]
    )
    files_df = list_files_with_aliases(spark, root, subfolders).withColumns(
        parse_day_key("object_key")
    )
    return checkpoint(files_df.filter(col("file_date").isNotNull()))


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's validation ``status`` and type-coerced ``candles``, without a shuffle.

    ``files_df`` must have ``object_key``, ``file_bytes`` and the day columns. The status is the first
    match among ``stray``, ``unreadable``, ``missing_columns``, ``fractional``, ``off_minute`` and
    ``wrong_date``, or ``ok`` if none applies. Timestamp values are converted to epoch milliseconds.
    """
    has_invalid_key = col("file_date").isNull()
    payload = when(~has_invalid_key, col("file_bytes")).alias("file_bytes")
    decoded_df = files_df.select("object_key", *SERIES_DAY_KEYS, payload).mapInArrow(
        _decode_files, _DECODED_FILE_SCHEMA
    )
    coerced_df = evaluate_once(decoded_df, candles=transform("cells", _coerce_candle))
    status = (
        when(has_invalid_key, "stray")
        .when(col("raw_rows").isNull(), "unreadable")
        .when(col("missing").isNotNull(), "missing_columns")
        .when(exists("candles", lambda candle: ~candle.is_whole), "fractional")
        .when(exists("candles", lambda candle: ~candle.on_minute), "off_minute")
        .when(
            exists("candles", lambda candle: ~is_within_day(candle.open_time)),
            "wrong_date",
        )
        .otherwise("ok")
    )
    return coerced_df.select(
        "object_key",
        *SERIES_DAY_KEYS,
        status.alias("status"),
        "missing",
        "raw_rows",
        "candles",
    )


def extract_valid_candles(validated_df: DataFrame) -> DataFrame:
    """Return the candles from ``ok`` files, dropping null open times and keeping the first row per minute."""
    valid_files_df = validated_df.filter(col("status") == "ok")
    candles_df = valid_files_df.select(
        *SERIES_DAY_KEYS, posexplode("candles").alias("row_id", "candle")
    ).select(
        *SERIES_DAY_KEYS,
        "row_id",
        col("candle.open_time").cast("bigint").alias("open_time"),
        "candle.close",
    )
    return keep_first(candles_df.filter(col("open_time").isNotNull())).drop("row_id")


def _coerce_candle(row: Column) -> Column:
    def to_double(cell: Column) -> Column:
        return coalesce(
            cell["whole"].cast("double"),
            nan_to_null(cell["real"]),
            parse_decimal(cell["text"]),
        )

    open_time = to_double(row["open_time"])
    time_text = row["open_time"]["text"]
    # Validate integers and strings on their raw values, since casting to double can lose precision.
    is_whole = coalesce(is_whole_decimal(time_text), open_time % 1 == 0)
    exact_time = coalesce(
        row["open_time"]["whole"],
        when(open_time.isNotNull(), time_text.try_cast("decimal(38, 0)")),
    )
    on_minute = coalesce(is_whole_minute(exact_time), is_whole_minute(open_time))
    fields = {
        "open_time": open_time,
        "is_whole": is_whole,
        "on_minute": on_minute,
        "close": to_double(row["close"]),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            row_counts, missing_cols, cells = zip(
                *(_decode_file(content.as_py()) for content in chunk["file_bytes"])
            )
            yield (
                chunk.drop_columns("file_bytes")
                .append_column("raw_rows", pa.array(row_counts, pa.int64()))
                .append_column("missing", pa.array(missing_cols, pa.string()))
                .append_column(
                    "cells",
                    pa.concat_arrays([_to_single_list_array(rows) for rows in cells]),
                )
            )


def _decode_file(content: bytes | None) -> tuple[int | None, str | None, pa.Array]:
    """Return a file's row count, the names of any missing required columns, and the required columns' values."""
    empty_cells = pa.array([], _ROW_ARROW_TYPE)
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(content or b""))
        present_cols = [
            name for name in REQUIRED_COLUMNS if name in parquet_file.schema_arrow.names
        ]
        table = parquet_file.read(present_cols, use_threads=False)
        if len(present_cols) < len(REQUIRED_COLUMNS):
            missing_cols = ",".join(
                name for name in REQUIRED_COLUMNS if name not in present_cols
            )
            return parquet_file.metadata.num_rows, missing_cols, empty_cells
        columns = [
            _to_cell_array(table[name].combine_chunks()) for name in REQUIRED_COLUMNS
        ]
    except (pa.ArrowException, OSError, KeyError, UnicodeError):
        return None, None, empty_cells
    return (
        len(table),
        None,
        pa.StructArray.from_arrays(columns, fields=list(_ROW_ARROW_TYPE)),
    )


def _to_cell_array(values: pa.Array) -> pa.StructArray:
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_date(values.type):
        values = values.cast(pa.timestamp("ms"))
    if pa.types.is_timestamp(values.type):
        epoch_strings = values.cast(pa.int64()).cast(pa.string())
        values = pc.binary_join_element_wise(
            epoch_strings, _EXPONENT_TO_MILLISECONDS[values.type.unit], "e"
        )
    if pa.types.is_signed_integer(values.type) or pa.types.is_boolean(values.type):
        field_name = "whole"
    else:
        field_name = "real" if pa.types.is_floating(values.type) else "text"
    arrays = [
        values.cast(f.type) if f.name == field_name else pa.nulls(len(values), f.type)
        for f in _CELL_ARROW_TYPE
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(_CELL_ARROW_TYPE))


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
