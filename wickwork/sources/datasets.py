"""Zstd-compressed Parquet with Hive-style ``key=value`` partitioning, in the lake's two storage formats.

A :class:`PartitionedDataset` has exactly one ``data.parquet`` per partition, as the lake's catalog
and its consumers expect. An :class:`AppendTable` is a standard Spark table of part files that
streaming jobs append to.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from wickwork.functions.keys import DATA_FILE, percent_decode
from wickwork.operators.shaping import DaySet, tasks_for_scan
from wickwork.session import (
    ScratchDirectory,
    checkpoint,
    create_local_dataframe,
    store,
    get_partition_count,
)
from wickwork.sources import files, local_disk

# Partition columns that use a shorter name in directory paths.
_PARTITION_KEY_ALIASES = {"bar_interval": "interval", "file_date": "date"}

# Characters escaped as %XX in partition directory names, and the placeholder for an empty value.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of dates to look up directly in each series directory. Above this, listing it is cheaper.
_MAX_DIRECT_LOOKUPS = 7
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# The staging directory is not read until the job ends, so each task can safely commit its own files.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning, sort order and writer options of a table.

    ``schema`` lists all columns, including the partition columns in ``keys``. Files are sorted by
    ``order``, which may include columns that are not stored. ``options`` are passed to the Parquet writer.
    """

    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    options: Mapping[str, str] | None = None


class _Partitioned:
    """Base class with the path handling and read/write logic shared by both storage formats."""

    _file_glob: str

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self.keys = list(layout.keys)
        self._folders = [_PARTITION_KEY_ALIASES.get(key, key) for key in self.keys]
        self._file_schema = StructType(
            [field for field in self.schema if field.name not in self.keys]
        )

    def read(self, only: Sequence[object] | None = None) -> DataFrame:
        """Read the table, optionally filtering the last partition key (usually the date) to the values in ``only``."""
        path = self._glob(only) if only else self.root
        if (only is not None and not only) or not files.exists(self.spark, path):
            return create_local_dataframe(self.spark, self.layout.schema)
        partition_fields = [
            StructField(name, self.schema[key].dataType)
            for key, name in zip(self.keys, self._folders)
        ]
        reader = self.spark.read.schema(
            StructType([*self._file_schema, *partition_fields])
        )
        with _limit_listing_parallelism(self.spark):
            scan_df = reader.options(
                basePath=self.root, pathGlobFilter=self._file_glob
            ).parquet(path)
        df = (
            scan_df.withColumnsRenamed(dict(zip(self._folders, self.keys)))
            # Empty and null partition values share a directory name, and partition keys are never null.
            .fillna("", subset=self.keys).selectExpr(
                *(f"`{name}`" for name in self.schema.names)
            )
        )
        return df if only is None else df.where(col(self.keys[-1]).isin(list(only)))

    def read_days(self, days: DataFrame | DaySet) -> DataFrame:
        """Read the partitions whose keys are in ``days``, without opening files in any other partition."""
        days = self._day_set(days)
        return days.prune(self.read(days.dates))

    def partitions(self, only: Sequence[object] | None = None) -> DataFrame:
        """Return each data file's partition keys, optionally filtering the first key to the values in ``only``.

        No files are opened, and zero-row files are included.
        """
        subfolders = (
            None
            if only is None
            else sorted({partition_folder(self.keys[0], value) for value in only})
        )
        dir_pattern = "".join(f"{folder}=([^/]+)/" for folder in self._folders)
        pattern = rf"\A{dir_pattern}{'[^/]*'.join(map(re.escape, self._file_glob.split('*')))}\z"
        key_cols = [
            decode_partition_value(regexp_extract("object_key", pattern, group))
            .try_cast(self.schema[key].dataType)
            .alias(key)
            for group, key in enumerate(self.keys, start=1)
        ]
        listing_df = files.list_files(self.spark, self.root, subfolders)
        return (
            listing_df.where(col("object_key").rlike(pattern)).select(key_cols).dropna()
        )

    def can_hold(self) -> Column:
        """Return a predicate that checks that all string partition values fit the directory name length limit."""
        within_limit = lit(True)
        for key, folder in zip(self.keys, self._folders):
            if self.schema[key].dataType == StringType():
                size = octet_length(key)
                limit = files.MAX_NAME_BYTES - len(f"{folder}=")
                # An escape sequence takes three bytes, so short values always fit and can skip the regex.
                within_limit &= (3 * size <= limit) | (
                    size + 2 * regexp_count(key, lit(_ESCAPE_PATTERN.pattern)) <= limit
                )
        return within_limit

    def _day_set(self, days: DataFrame | DaySet) -> DaySet:
        return days if isinstance(days, DaySet) else DaySet(days.select(self.keys))

    def _glob(self, last_key_values: Sequence[object]) -> str:
        parent_glob = "".join(f"{folder}=*/" for folder in self._folders[:-1])
        dir_names = [
            partition_folder(self.keys[-1], value) for value in last_key_values
        ]
        if len(dir_names) > _MAX_DIRECT_LOOKUPS:
            return f"{self.root}/{parent_glob}{{{','.join(dir_names)}}}"
        return f"{self.root}/{{{','.join(parent_glob + name for name in dir_names)}}}"

    def _write(self, df: DataFrame, path: str, options: dict[str, str]) -> None:
        """Append one sorted file to ``path`` per task and table partition of ``df``.

        Dictionary encoding is enabled only for string columns, since other types do not benefit.
        """
        output_cols = [*self._folders, *self._file_schema.names]
        sort_only_cols = [name for name in self.layout.order if name not in output_cols]
        # Reorder columns before sorting, since a projection after the sort would copy each row again.
        sorted_df = (
            df.withColumnsRenamed(dict(zip(self.keys, self._folders)))
            .selectExpr(*(f"`{name}`" for name in [*output_cols, *sort_only_cols]))
            .sortWithinPartitions(*self._folders, *self.layout.order)
            .drop(*sort_only_cols)
        )
        dictionary_options = {
            f"parquet.enable.dictionary#{name}": "true"
            for name, dtype in sorted_df.dtypes
            if dtype == "string"
        }
        options = {**dictionary_options, **(self.layout.options or {}), **options}
        writer = sorted_df.write.option("parquet.enable.dictionary", "false").options(
            **options
        )
        writer.parquet(
            path, mode="append", partitionBy=self._folders, compression="zstd"
        )


class PartitionedDataset(_Partitioned):
    """One sorted ``data.parquet`` per partition, each replaced in a single step.

    Spark writes the files into a hidden staging folder. Its writer cannot name a file or write a
    partition without rows, so tasks then rename each file into place and add the empty ones. A day
    is thus never missing or half-written, and nothing stored is ever deleted.
    """

    _file_glob = DATA_FILE

    def replace(
        self,
        rows: DataFrame,
        partitions: DataFrame | DaySet | None = None,
        build: Callable[[DataFrame], DataFrame] | None = None,
        tasks: int | None = None,
        distinct: bool = False,
    ) -> DataFrame:
        """Overwrite whole partitions, leaving all others untouched, and return their keys and ``row_count``.

        By default, the partitions present in ``rows`` are overwritten. If ``partitions`` is given, exactly
        those keys are overwritten: empty partitions get a zero-row file, and rows outside them are
        ignored. In that case, partitions that fail :meth:`can_hold` are skipped for the caller to report.

        ``build`` transforms the rows after they are shuffled by partition key, and must keep each
        partition in one task. ``tasks`` defaults to a count based on the input file size of ``rows``.
        ``rows`` may be read from this same dataset. A partition containing :class:`AppendTable` part
        files is rejected before anything changes, since its rows would be duplicated.

        If ``distinct`` is set, rows are deduplicated using the same shuffle that groups them by file.
        """
        tasks = tasks or tasks_for_scan(rows)
        if partitions is not None:
            partitions = self._day_set(partitions)
            rows = partitions.prune(rows).where(self.can_hold())
        if build or partitions:
            shuffled_df = rows.repartition(tasks, *self.keys)
        else:
            shuffled_df = rows.withColumn("_lane", self._lane()).repartition(
                tasks, self.keys[-1], "_lane"
            )
        shuffled_df = shuffled_df.distinct() if distinct else shuffled_df
        with ScratchDirectory(self.spark, ".staging", parent=self.root) as scratch:
            staging_table, keys_df = self._stage(
                build(shuffled_df) if build else shuffled_df,
                partitions,
                scratch.new_path(),
            )
            folders = (
                files.open_folder(self.spark, root)
                for root in (staging_table.root, self.root)
            )
            committer = _PartitionCommitter(
                *folders,
                staging_table.keys,
                self.keys,
                to_arrow_schema(self._file_schema),
            )
            schema = f"{keys_df.schema.toNullable().toDDL()}, staged_name string, row_count bigint"
            commit_plan_df = checkpoint(keys_df.mapInArrow(committer.inspect, schema))
            commit_plan_df.mapInArrow(committer.publish, schema).write.save(
                format="noop", mode="append"
            )
        return commit_plan_df.select(*self.keys, "row_count")

    def row_counts(self, partitions: DataFrame) -> DataFrame:
        """Return each partition's ``row_count`` from its Parquet footer, or 0 if the partition does not exist."""
        folder = files.open_folder(self.spark, self.root)
        keys = self.keys

        def read_row_count(name: str) -> int:
            try:
                with folder.open(f"{name}/{DATA_FILE}") as file:
                    return pq.read_metadata(file).num_rows
            except FileNotFoundError:
                return 0

        def with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "row_count",
                    pa.array(
                        map(read_row_count, _get_partition_paths(batch, keys)),
                        pa.int64(),
                    ),
                )

        keys_df = partitions.select(keys).repartition(
            get_partition_count(self.spark), *keys
        )
        return keys_df.mapInArrow(
            with_counts, f"{keys_df.schema.toNullable().toDDL()}, row_count bigint"
        )

    def value_ranges(self, partitions: DataFrame, column: str) -> DataFrame:
        """Return a bigint column's ``lowest`` and ``highest`` value per partition, from Parquet footer statistics.

        All of ``partitions`` must exist.
        """
        folder = files.open_folder(self.spark, self.root)
        keys = self.keys

        def read_bounds(name: str) -> tuple[int | None, int | None]:
            with folder.open(f"{name}/{DATA_FILE}") as file:
                footer = pq.read_metadata(file)
            column_index = footer.schema.names.index(column)
            values = []
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                stats = row_group.column(column_index).statistics
                if row_group.num_rows:
                    values += (
                        [stats.min, stats.max]
                        if stats and stats.has_min_max
                        else [-(2**63), 2**63 - 1]
                    )
            return min(values, default=None), max(values, default=None)

        def with_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                mins, maxes = (
                    pa.array(values, pa.int64())
                    for values in zip(
                        *map(read_bounds, _get_partition_paths(batch, keys))
                    )
                )
                yield batch.append_column("lowest", mins).append_column(
                    "highest", maxes
                )

        keys_df = partitions.select(keys).repartition(
            get_partition_count(self.spark), *keys
        )
        return keys_df.mapInArrow(
            with_bounds,
            f"{keys_df.schema.toNullable().toDDL()}, lowest bigint, highest bigint",
        )

    def _lane(self) -> Column:
        """Return a hash bucket that salts the date in the shuffle key.

        Each task gets many series from few dates, while a single date still spans a full wave of tasks.
        """
        return pmod(xxhash64(*self.keys), lit(2 * get_partition_count(self.spark)))

    def _stage(
        self, content: DataFrame, partitions: DaySet | None, path: str
    ) -> tuple[AppendTable, DataFrame]:
        """Stage one file per partition; return the staging table and the keys to commit, with their staging keys.

        Each task creates its own copy of its files' parent directories, so explicit ``partitions`` are
        staged in a flat layout by key hash. Otherwise the keys must be recoverable from the path, so
        the staging table is partitioned by all of them, date first.
        """
        order = self.layout.order
        options = self.layout.options
        if partitions is None:
            staging_table = AppendTable(
                self.spark,
                path,
                TableLayout(self.layout.schema, self.keys[::-1], order, options),
            )
            # Prevent constant folding: Spark drops the sort within files if a leading partition column is constant.
            content = content.withColumns(
                {key: when(spark_partition_id() >= 0, col(key)) for key in self.keys}
            )
        else:
            schema = f"{self._file_schema.toDDL()}, key_hash bigint"
            staging_table = AppendTable(
                self.spark, path, TableLayout(schema, ["key_hash"], order, options)
            )
            key_hash = xxhash64(
                *(col(key).cast(self.schema[key].dataType) for key in self.keys)
            )
            content = content.withColumn("key_hash", key_hash)
        is_local = files.open_folder(self.spark, path).filesystem.type_name == "local"
        staging_table._write(
            content,
            path,
            (
                local_disk.prepare_writer_options(content.sparkSession)
                if is_local
                else _COMMITTER_V2_OPTIONS
            ),
        )
        if partitions is None:
            return staging_table, staging_table.partitions()
        keys_df = (
            partitions.keys.where(self.can_hold())
            .repartition(get_partition_count(self.spark), *self.keys)
            .distinct()
        )
        return staging_table, keys_df.withColumn("key_hash", key_hash)


@dataclass(frozen=True)
class _PartitionCommitter:
    """The executor-side inspect and publish phases of :meth:`PartitionedDataset.replace`.

    Both operate on whole files and never read row data.
    """

    staging: files.Folder
    target: files.Folder
    staged_keys: list[str]
    keys: list[str]
    file_schema: pa.Schema

    def inspect(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for partition_path in _get_partition_paths(batch, self.keys):
                if _list_part_files(self.target, partition_path):
                    path = f"{self.target.path}/{partition_path}"
                    raise FileExistsError(
                        f"{path} holds appended part files; write to another folder"
                    )
            staged_names, row_counts = zip(
                *map(self._staged_file, _get_partition_paths(batch, self.staged_keys))
            )
            batch = batch.append_column(
                "staged_name", pa.array(staged_names, pa.string())
            )
            yield batch.append_column("row_count", pa.array(row_counts, pa.int64()))

    def publish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_path, staged_name in zip(
                _get_partition_paths(batch, self.keys), batch["staged_name"].to_pylist()
            ):
                if staged_name:
                    self.target.publish(
                        self.staging, staged_name, f"{partition_path}/{DATA_FILE}"
                    )
                else:
                    with self.target.create(f"{partition_path}/{DATA_FILE}") as stream:
                        pq.write_table(
                            self.file_schema.empty_table(),
                            stream,
                            compression="zstd",
                            store_schema=False,
                        )
            yield batch

    def _staged_file(self, partition_path: str) -> tuple[str | None, int]:
        staged_files = _list_part_files(self.staging, partition_path)
        if len(staged_files) > 1:
            raise ValueError(
                "A day must be one file, so spark.sql.files.maxRecordsPerFile must not be set"
            )
        if not staged_files:
            return None, 0
        with self.staging.open(staged_files[0]) as file:
            return staged_files[0], pq.read_metadata(file).num_rows


class AppendTable(_Partitioned):
    """A table of part files appended through Spark's output committer. Large partitions are split across tasks."""

    _file_glob = "part-*.parquet"

    def append(self, rows: DataFrame, split_by: Column | None = None) -> None:
        """Append ``rows`` to their partitions as new files.

        Spark sizes write tasks by bytes, so a few tasks can end up writing many small files. With
        ``split_by``, the write uses all cores, and each of its values within a partition goes to one task.
        """
        if split_by is None:
            shuffled_df = rows.hint("rebalance", *self.keys)
        else:
            shuffled_df = rows.repartition(
                get_partition_count(self.spark), *self.keys, split_by
            )
        self._write(shuffled_df, self.root, {})


class RunLog:
    """The plan, report and quarantined rows of one run, stored under ``<root>/_runs``.

    Each run has its own directory, so records are never overwritten. Readers of the dataset at
    ``root`` skip ``_runs`` because it is hidden.
    """

    def __init__(self, root: str) -> None:
        started_at = datetime.now(timezone.utc)
        self.folder = f"{root.rstrip('/')}/_runs/{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def record(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and return the stored snapshot, which later writes cannot change."""
        return store(rows, f"{self.folder}/{name}")


def partition_folder(key: str, value: object) -> str:
    """Return the directory name for a partition value, such as ``date=2022-05-01``."""
    escaped = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", str(value)
    )
    return (
        f"{_PARTITION_KEY_ALIASES.get(key, key)}={escaped or _HIVE_DEFAULT_PARTITION}"
    )


def decode_partition_value(text: Column) -> Column:
    """Unescape a partition value. Text with escapes that :func:`partition_folder` cannot produce is left as is."""
    escape_codes = "|".join(
        f"{code:02X}" for code in range(128) if _ESCAPE_PATTERN.match(chr(code))
    )
    decoded = when(text.rlike(f"%(?!{escape_codes})"), text).otherwise(
        percent_decode(text)
    )
    return when(text == _HIVE_DEFAULT_PARTITION, "").otherwise(decoded)


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism, which defaults to one task per directory, up to 10,000."""
    original_value = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY, min(int(original_value), get_partition_count(spark))
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_value)


def _list_part_files(root: files.Folder, folder: str) -> list[str]:
    return [
        f"{folder}/{entry.base_name}"
        for entry in root.entries(folder)
        if entry.base_name.startswith("part-")
    ]


def _get_partition_paths(batch: pa.RecordBatch, keys: Sequence[str]) -> list[str]:
    return [
        "/".join(map(partition_folder, keys, row.values()))
        for row in batch.select(keys).to_pylist()
    ]
