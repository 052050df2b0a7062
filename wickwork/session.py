"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import atexit
import itertools
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def session_builder(app_name: str = "wickwork") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect query results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.checkpoint.compress", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages that are more expensive than their input size suggests.

    Adaptive query execution sizes a stage by its input bytes, leaving too little parallelism for
    stages that expand each row a hundredfold or write many files. Those request this count explicitly.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    is removed when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wickwork-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class ScratchDirectory:
    """A temporary directory for intermediate tables, created under ``parent`` or the shared directory.

    It is deleted when its ``with`` block exits or, if not used as a context manager, when the application ends.
    """

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self._folder = f"{parent or get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
        self._files, self._location = resolve_hadoop_path(spark, self._folder)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, rows: DataFrame) -> DataFrame:
        return store(rows, self.new_path())


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory that is cleaned up when the application ends."""
    return ScratchDirectory(spark, label).new_path()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is kept until the application ends."""
    return ScratchDirectory(rows.sparkSession, label).store(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, compressed on executor disks rather than in memory.

    Unlike a checkpoint, this preserves the partitioning, and partitions on a lost executor are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read them back.

    Prefer this to a checkpoint for large results: it is columnar and later scans can skip data.
    """
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators after fitting a model in this process."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer and that needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
