"""Read, write and validate ZIP archives of daily trade CSVs.

Spark cannot read ZIP files, so a task streams each archive's lines in bounded chunks. This is the only
serial step: the chunks are repartitioned across the cluster, regardless of archive size, and parsed in
the JVM using the same rules as captured trade lines.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    format_string,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from wickwork.functions.keys import SYMBOL_DAY_KEYS, archive_stem
from wickwork.functions.times import is_calendar_time, parse_iso_date, utc_date
from wickwork.operators.shaping import join_summary
from wickwork.operators.trades import TRADE_VALUES, parse_trade_lines, extract_line_time
from wickwork.session import checkpoint, store, get_partition_count
from wickwork.sources.files import (
    write_files,
    list_files_with_aliases,
    with_file_contents,
)

ARCHIVE_KEYS = ["archive_id", *SYMBOL_DAY_KEYS]

_ARCHIVE_NAME_PATTERN = r"(?:\A|/)([^/]*)-aggTrades-([^/]{10})(?:\.(-?\d+))?\.zip\z"
_CHUNK_SCHEMA = (
    "archive_id bigint, symbol string, file_date date, fault string, csv_members array<string>, "
    "lines_before bigint, lines array<string>"
)
_CHUNK_BYTES = 1 << 20

# Exceptions that zipfile raises for truncated, corrupt, encrypted or unsupported archives.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnpackedArchives(NamedTuple):
    """Per-archive validation results and the parsed lines of all archives."""

    verdicts: DataFrame
    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.verdicts.filter(col("status") == "ok")

    @property
    def rejected(self) -> DataFrame:
        """Invalid archives with their ``csv_members``, ``first_bad_line`` and UTC ``dates_seen``."""
        is_non_blank = col("status") != "blank"
        status = col("status")
        diagnostics = self.lines.filter(status != "ok").groupBy(ARCHIVE_KEYS)
        diagnostics = diagnostics.agg(
            F.max("csv_members").alias("csv_members"),
            F.min(when(is_non_blank, struct("line_no", "status"))).alias("first_bad"),
            collect_set("other_date").alias("other_dates"),
        )
        valid_lines_date = when(
            col("line_count") > col("bad_lines"), col("file_date").cast("string")
        )
        dates_seen = array_join(
            sort_array(array_append("other_dates", valid_lines_date)), ","
        )
        first_error = when(status.isin("bad_line", "wrong_date"), col("first_bad"))
        return (
            self.verdicts.filter(status != "ok")
            .join(diagnostics, ARCHIVE_KEYS)
            .select(
                *self.verdicts.columns,
                when(status != "unreadable", col("csv_members")).alias("csv_members"),
                first_error["line_no"].alias("first_bad_line"),
                first_error["status"].alias("line_status"),
                when(status == "wrong_date", dates_seen).alias("dates_seen"),
            )
        )

    def trades(self, archives: DataFrame | None = None) -> DataFrame:
        """Return trades with their line numbers from all accepted archives, or from the subset in ``archives``."""
        selected_keys = (self.accepted if archives is None else archives).select(
            ARCHIVE_KEYS
        )
        trades = join_summary(
            self.lines.filter(col("status") == "ok"),
            selected_keys,
            ARCHIVE_KEYS,
            spread_by="line_no",
        )
        return trades.select("archive_id", "line_no", *SYMBOL_DAY_KEYS, *TRADE_VALUES)


def write_archives(archives: DataFrame, root: str) -> None:
    """Write a table of archives to ``root/symbol=<S>/<S>-aggTrades-<date>.<archive_id>.zip``."""
    # Escape a leading "_" or ".", which Spark would treat as marking a hidden file.
    symbol = regexp_replace(
        regexp_replace(url_encode("symbol"), r"\A_", "%5F"), r"\A\.", "%2E"
    )
    key = format_string(
        "symbol=%s/%s.%d.zip", symbol, archive_stem(symbol), "archive_id"
    )
    write_files(
        archives.select(key.alias("object_key"), col("zip_bytes").alias("file_bytes")),
        root,
    )


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Return a checkpointed listing of all ``<S>-aggTrades-<date>.zip`` files under ``root``, without opening them.

    To keep multiple downloads of a day, version them as ``<S>-aggTrades-<date>.<number>.zip``, with
    higher numbers for later downloads. An unversioned file is treated as older than versioned ones.
    """
    symbol, date, version = (
        regexp_extract("object_key", _ARCHIVE_NAME_PATTERN, group)
        for group in (1, 2, 3)
    )
    negative_hash = xxhash64("object_key").bitwiseOR(lit(-(2**63)))
    archives = list_files_with_aliases(spark, root).select(
        coalesce(version.try_cast("bigint"), negative_hash).alias("archive_id"),
        try_url_decode(symbol).alias("symbol"),
        parse_iso_date(date).alias("file_date"),
        "stored_as",
    )
    return checkpoint(archives.dropna(subset=SYMBOL_DAY_KEYS))


def read_archives(listing: DataFrame, root: str) -> DataFrame:
    """Add the file contents as ``zip_bytes`` to rows from :func:`list_archives`."""
    return with_file_contents(listing, root, "zip_bytes")


def parse_archive_lines(archives: DataFrame) -> DataFrame:
    """Parse each non-blank line into a row with a 1-based ``line_no`` and a ``status``.

    Each archive also ends with a ``blank`` trailer row holding its ``csv_members`` and any ``fault`` that
    prevented it from being read. Lines dated outside the file's day have their UTC date in ``other_date``.
    """
    lines = (
        archives.select(*ARCHIVE_KEYS, "zip_bytes")
        .mapInArrow(_unzip_batches, _CHUNK_SCHEMA)
        .repartition(
            get_partition_count(archives.sparkSession), *ARCHIVE_KEYS, "lines_before"
        )
        .select("*", posexplode_outer("lines").alias("pos", "csv_line"))
    )
    line_no = (col("lines_before") + col("pos") + 1).alias("line_no")
    trade_time = extract_line_time("line")
    trade_date = when(
        is_calendar_time(trade_time), utc_date(trade_time).cast("string")
    ).otherwise("invalid")
    other_date = when(col("status") == "wrong_date", trade_date).alias("other_date")
    parsed = parse_trade_lines(lines.drop("lines").withColumn("line", col("csv_line")))
    return parsed.select(
        *ARCHIVE_KEYS,
        "fault",
        "csv_members",
        line_no,
        "status",
        other_date,
        *TRADE_VALUES,
    )


def validate_archives(lines: DataFrame) -> DataFrame:
    """Validate each archive, rejecting it entirely if any value is invalid or any trade is outside its file date."""
    line_status = col("status")
    counts = lines.groupBy(ARCHIVE_KEYS).agg(
        bool_or(col("fault") == "unreadable").alias("unreadable"),
        bool_or(col("fault").isNotNull()).alias("unopened"),
        count_if(line_status != "blank").alias("line_count"),
        count_if(~line_status.isin("blank", "ok")).alias("bad_lines"),
        count_if(line_status == "wrong_date").alias("misdated"),
    )
    status = (
        when(col("unreadable"), "unreadable")
        .when(col("unopened"), "csv_count")
        .when(col("bad_lines") > col("misdated"), "bad_line")
        .when(col("misdated") > 0, "wrong_date")
        .otherwise("ok")
    )
    count_columns = [
        when(~col("unopened"), col(name)).alias(name)
        for name in ("line_count", "bad_lines")
    ]
    return counts.select(*ARCHIVE_KEYS, status.alias("status"), *count_columns)


def unpack_archives(archives: DataFrame, staging_path: str) -> UnpackedArchives:
    """Unzip and parse each archive once, into a new table at ``staging_path``.

    The lines are staged because no trade may be used until its entire archive has been validated.
    """
    lines = store(parse_archive_lines(archives), staging_path)
    return UnpackedArchives(checkpoint(validate_archives(lines)), lines)


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unzip archives into one row per chunk, batching small chunks until their text reaches ``_CHUNK_BYTES``."""
    for batch in batches:
        chunks, buffered_size = [], 0
        for index, content in enumerate(batch["zip_bytes"]):
            line_offset = 0
            for error, members, lines in _read_chunks(content.as_py() or b""):
                chunks.append((index, error, members, line_offset, lines))
                line_offset += len(lines)
                buffered_size += sum(map(len, lines))
                if buffered_size >= _CHUNK_BYTES:
                    yield _build_chunk_batch(batch, chunks)
                    chunks, buffered_size = [], 0
        if chunks:
            yield _build_chunk_batch(batch, chunks)


def _build_chunk_batch(archives: pa.RecordBatch, chunks: list[tuple]) -> pa.RecordBatch:
    indexes, errors, members, line_offsets, lines = zip(*chunks)
    return (
        archives.select(ARCHIVE_KEYS)
        .take(pa.array(indexes))
        .append_column("fault", pa.array(errors, pa.string()))
        .append_column("csv_members", pa.array(members, pa.list_(pa.string())))
        .append_column("lines_before", pa.array(line_offsets, pa.int64()))
        .append_column("lines", pa.array(lines, pa.list_(pa.string())))
    )


def _read_chunks(
    content: bytes,
) -> Iterator[tuple[str | None, list[str] | None, list[str]]]:
    """Yield the single CSV member's non-blank lines in chunks, then a trailer with any error and the CSV member names.

    Other members are never opened, so it does not matter if they are corrupt or encrypted.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [name for name in archive.namelist() if name.endswith(".csv")]
            if len(members) == 1:
                with archive.open(members[0]) as stream:
                    while chunk := stream.read(_CHUNK_BYTES):
                        text = (
                            (chunk + stream.readline())
                            .decode(errors="replace")
                            .replace("\r\n", "\n")
                        )
                        yield None, None, [
                            line for line in text.split("\n") if line.strip(" ")
                        ]
        yield None if len(members) == 1 else "csv_count", members, []
    except _ZIP_ERRORS:
        yield "unreadable", None, []
