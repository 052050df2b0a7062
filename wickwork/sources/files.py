"""File utilities: directory listings as DataFrames, and executor-side reads, writes and renames by object key."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length, sha2, split, when

from wickwork.session import (
    resolve_hadoop_path,
    create_local_dataframe,
    get_partition_count,
)

MAX_NAME_BYTES = 255

_LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp"
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "object_key": "string",
        "size_bytes": "int64",
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(//[^/]*)?"
_BYTES_PER_BATCH = 16 << 20

# Like Spark, treat names starting with "_" or "." as metadata or in-progress output.
_HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"
# Matches an empty, "." or ".." segment, a character Hadoop cannot read, or a path nested under a data file.
_UNSAFE_KEY_PATTERN = r"(\A|/)\.{0,2}(/|\z)|[\x00:]|/data\.parquet/"
_MAX_KEY_BYTES = 768
# Locations of files whose keys are not valid paths, and of the table that maps those keys to aliases.
_ALIASED_FILES = "_aliased/files"
_ALIAS_TABLE = "_aliased/keys"


class Folder(NamedTuple):
    """A serializable handle to a directory in shared storage, for use on executors."""

    filesystem: fs.FileSystem
    path: str

    def open(self, key: str) -> pa.NativeFile:
        return self.filesystem.open_input_file(f"{self.path}/{key}")

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream that is atomically committed to ``key`` when the block exits.

        Data goes to a unique hidden temporary file first, so a lost, retried or speculative task
        cannot leave a partial file or corrupt the existing one.
        """
        temp_path = f"{self._make_parent(key)}/.{uuid.uuid4().hex}.tmp"
        with self.filesystem.open_output_stream(temp_path) as stream:
            yield stream
        self.filesystem.move(temp_path, f"{self.path}/{key}")

    def publish(self, staging: Folder, staged_key: str, key: str) -> None:
        """Rename a staged file to ``key``, unless an earlier task attempt already did."""
        staged_path = f"{staging.path}/{staged_key}"
        if self.filesystem.get_file_info(staged_path).is_file:
            self._make_parent(key)
            self.filesystem.move(staged_path, f"{self.path}/{key}")

    def entries(
        self, subfolder: str = "", *, recursive: bool = False
    ) -> list[fs.FileInfo]:
        """List this directory or its ``subfolder``. Return an empty list if it does not exist."""
        path = f"{self.path}/{subfolder}".rstrip("/")
        return self.filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        )

    def _make_parent(self, key: str) -> str:
        parent = posixpath.dirname(f"{self.path}/{key}")
        if self.filesystem.type_name in ("local", "hdfs"):
            self.filesystem.create_dir(parent)
        return parent


def open_folder(spark: SparkSession, root: str) -> Folder:
    """Resolve ``root`` to a :class:`Folder` the same way Spark would.

    The S3 endpoint and region come from Spark's configuration. Credentials are not copied:
    each node uses the default AWS credential chain, such as its IAM role.
    """
    if root.startswith(("s3://", "s3a://")):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        path = root.partition("://")[2].rstrip("/")
        bucket = path.partition("/")[0]
        endpoint, region = (
            hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}")
            or hadoop_conf.get(f"fs.s3a.{name}")
            or None
            for name in ("endpoint", "endpoint.region")
        )
        region = region if endpoint or region else fs.resolve_s3_region(bucket)
        return Folder(fs.S3FileSystem(endpoint_override=endpoint, region=region), path)
    filesystem, hadoop_path = resolve_hadoop_path(spark, root)
    uri = filesystem.makeQualified(hadoop_path).toString()
    if uri.startswith("file:"):
        return Folder(fs.LocalFileSystem(), re.sub(_SCHEME_AND_HOST_PATTERN, "", uri))
    return Folder(*fs.FileSystem.from_uri(uri))


def list_files(
    spark: SparkSession, root: str, subfolders: Sequence[str] | None = None
) -> DataFrame:
    """List non-hidden files under ``root``, optionally limited to ``subfolders``, with keys relative to ``root``.

    The root and each subdirectory are listed once, on the executors. The listing is never collected on
    one node, and an object store gets one request per thousand keys instead of one per daily partition.
    """
    folder = open_folder(spark, root)

    def list_entries(subfolder: str, recursive: bool) -> pa.RecordBatch:
        """List one directory. Non-recursive listings also include subdirectories, with a null size."""
        entries = [
            entry
            for entry in folder.entries(subfolder, recursive=recursive)
            if entry.is_file or not recursive
        ]
        keys = [entry.path[len(folder.path) + 1 :] for entry in entries]
        sizes = [entry.size if entry.is_file else None for entry in entries]
        return pa.record_batch(
            [keys, sizes, [entry.mtime for entry in entries]], _LISTING_ARROW_SCHEMA
        )

    def list_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (list_entries("", recursive=False) for _ in batches)

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_mask = batch["size_bytes"].is_valid()
            yield batch.filter(file_mask).cast(_LISTING_ARROW_SCHEMA)
            for name, is_file in zip(
                batch["object_key"].to_pylist(), file_mask.to_pylist()
            ):
                if not is_file:
                    yield list_entries(name, recursive=True)

    if folder.filesystem.get_file_info(folder.path).type == fs.FileType.NotFound:
        return create_local_dataframe(spark, _LISTING_SCHEMA)
    is_visible = ~col("object_key").rlike(_HIDDEN_PATH_PATTERN)
    if subfolders is None:
        top_level_df = spark.range(1, numPartitions=1).mapInArrow(
            list_root, _LISTING_SCHEMA
        )
        top_level_df = top_level_df.filter(is_visible).repartition(
            get_partition_count(spark), "object_key"
        )
    else:
        valid_names = [
            name for name in subfolders if len(name.encode()) <= MAX_NAME_BYTES
        ]
        top_level_df = create_local_dataframe(
            spark, _LISTING_SCHEMA, [(name, None, None) for name in valid_names]
        )
    return top_level_df.mapInArrow(list_subfolders, _LISTING_SCHEMA).filter(is_visible)


def list_files_with_aliases(
    spark: SparkSession, root: str, subfolders: Sequence[str] | None = None
) -> DataFrame:
    """Return :func:`list_files` plus all files aliased by :func:`write_files`, with their paths in ``stored_as``."""
    listing_df = list_files(spark, root, subfolders).withColumn(
        "stored_as", col("object_key")
    )
    if not exists(spark, f"{root}/{_ALIAS_TABLE}"):
        return listing_df
    return listing_df.unionByName(
        spark.read.parquet(f"{root}/{_ALIAS_TABLE}").distinct(),
        allowMissingColumns=True,
    )


def with_file_contents(
    listing: DataFrame, root: str, column: str = "file_bytes"
) -> DataFrame:
    """Replace ``stored_as`` with the file's bytes. Only the listed files are read, on the executors."""
    folder = open_folder(listing.sparkSession, root)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(batch["stored_as"].to_pylist(), 1):
                with folder.open(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                    chunk = batch[num_read - len(contents) : num_read].drop_columns(
                        "stored_as"
                    )
                    yield chunk.append_column(column, pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    shuffled_df = listing.repartition(
        get_partition_count(listing.sparkSession), "stored_as"
    )
    return shuffled_df.mapInArrow(
        read_contents,
        listing.drop("stored_as").schema.toNullable().add(column, "binary"),
    )


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``file_bytes`` to ``root/object_key`` from the executors. Nulls produce empty files.

    Every row is written. A key that is not a valid path, or that would escape ``root``, is stored
    under a short alias that :func:`list_files_with_aliases` resolves.
    """
    folder = open_folder(files_df.sparkSession, root)
    key = col("object_key")

    def write_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["stored_as"].to_pylist(), batch["file_bytes"]
            ):
                with folder.create(path) as stream:
                    stream.write(content.as_buffer() or b"")
            yield batch.select(["object_key", "stored_as"])

    has_long_segment = F.exists(
        split(key, "/"), lambda segment: octet_length(segment) > MAX_NAME_BYTES
    )
    needs_alias = (
        has_long_segment
        | (octet_length(key) > _MAX_KEY_BYTES)
        | key.rlike(_UNSAFE_KEY_PATTERN)
    )
    stored_as = when(
        needs_alias, concat(lit(f"{_ALIASED_FILES}/"), sha2(key, 256))
    ).otherwise(key)
    output_df = files_df.select(key, stored_as.alias("stored_as"), "file_bytes")
    if (
        output_df.mapInArrow(write_contents, "object_key string, stored_as string")
        .filter(needs_alias)
        .count()
    ):
        output_df.filter(needs_alias).drop("file_bytes").write.parquet(
            f"{root}/{_ALIAS_TABLE}", mode="append"
        )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob has any matches. Storage errors propagate to the caller."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))
