"""CSV exports that round-trip through any RFC 4180 reader."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StructType

from wickwork.session import ScratchDirectory, checkpoint, create_local_dataframe
from wickwork.sources import files


def export_csv(
    df: DataFrame, path: str, columns: Sequence[str], sort_columns: Sequence[str]
) -> bool:
    """Write ``columns`` to a directory of CSV files, or return False without writing if ``df`` is empty.

    Each part file has a header, and reading the parts in name order yields rows sorted by ``sort_columns``.
    Part names are deterministic, so a later export overwrites them once it is fully staged; leftover parts
    are truncated to just the header. Other files in the directory are not modified.
    """
    if df.isEmpty():
        return False
    spark = df.sparkSession
    header = f"{','.join(columns)}\n".encode()

    def list_part_files(directory: str, suffix_pattern: str) -> DataFrame:
        name = regexp_replace(
            "object_key", r"\A(part-\d+)-.*(c\d+\.csv)\z", "$1-$2"
        ).alias("name")
        listing = files.list_files(spark, directory).filter(
            col("object_key").rlike(rf"\Apart-\d+-{suffix_pattern}\z")
        )
        return listing.select(name, "object_key")

    def publish_part_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, staged_key in zip(
                batch["name"].to_pylist(), batch["object_key"].to_pylist()
            ):
                if staged_key:
                    target_dir.publish(staging_dir, staged_key, name)
                else:
                    with target_dir.create(name) as stream:
                        stream.write(header)
            yield batch

    existing_parts = list_part_files(path, r"c\d+\.csv").select("name")
    with ScratchDirectory(spark, ".staging", parent=path) as scratch:
        staging_path = scratch.new_path()
        df.orderBy(*sort_columns).select(*columns).write.csv(
            staging_path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        target_dir = files.open_folder(spark, path)
        staging_dir = files.open_folder(spark, staging_path)
        manifest = checkpoint(
            list_part_files(staging_path, r".*\.csv").join(
                existing_parts, "name", "full"
            )
        )
        manifest.mapInArrow(publish_part_files, manifest.schema).count()
    return True


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest :func:`export_csv` output at ``path``, or return an empty DataFrame if there is none."""
    if not files.exists(spark, path):
        return create_local_dataframe(spark, schema.toDDL())
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        multiLine=True,
        pathGlobFilter="part-*.csv",
    )
