"""Tests for daily partition files, file listing and the shared directory."""

import os
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, when

from tests.awkward_lake import EDGE_CASE_SYMBOLS
from tests.building import (
    snapshot_data_files,
    write_file,
    read_file,
    find_rewritten_partitions,
)
from tests.comparing import collect_sorted_rows
from wickwork.operators import shaping
from wickwork.operators.catalog import build_catalog
from wickwork.session import ScratchDirectory, get_shared_dir
from wickwork.sources import datasets, files
from wickwork.sources.datasets import PartitionedDataset, TableLayout, AppendTable

DAYS = [date(2024, 1, day) for day in range(1, 11)]
LAYOUT = TableLayout(
    "symbol string, file_date date, n bigint", keys=["symbol", "file_date"], order=["n"]
)


def make_df(spark, rows):
    return spark.createDataFrame(rows, LAYOUT.schema)


def test_replace_writes_only_listed_partitions_including_empty_ones(spark, tmp_path):
    dataset = PartitionedDataset(spark, str(tmp_path), LAYOUT)
    dataset.replace(make_df(spark, [("A", day, 1) for day in DAYS[:3]]))
    before = snapshot_data_files(tmp_path)

    partitions_df = make_df(
        spark, [("A", day, 0) for day in (DAYS[0], DAYS[1], DAYS[1], DAYS[3])]
    )
    written_df = dataset.replace(
        make_df(spark, [("A", DAYS[0], 3), ("A", DAYS[0], 2), ("A", DAYS[2], 9)]),
        partitions_df,
    )
    assert collect_sorted_rows(written_df) == [
        ("A", DAYS[0], 2),
        ("A", DAYS[1], 0),
        ("A", DAYS[3], 0),
    ]
    assert collect_sorted_rows(dataset.read()) == [
        ("A", DAYS[0], 2),
        ("A", DAYS[0], 3),
        ("A", DAYS[2], 1),
    ]
    assert collect_sorted_rows(dataset.partitions()) == [("A", day) for day in DAYS[:4]]
    assert f"symbol=A/date={DAYS[2]}" not in find_rewritten_partitions(
        before, snapshot_data_files(tmp_path)
    )


def test_large_partition_is_written_by_spark_as_one_sorted_file(spark, tmp_path):
    symbol = when(col("id") % 3 == 0, "HOT").otherwise((col("id") % 40).cast("string"))
    skewed_df = (
        spark.range(6_000)
        .select(symbol, lit(DAYS[0]), -col("id"))
        .toDF("symbol", "file_date", "n")
    )
    dataset = PartitionedDataset(spark, str(tmp_path), LAYOUT)
    dataset.replace(skewed_df)

    hot_partition = read_file(
        snapshot_data_files(tmp_path)[f"symbol=HOT/date={DAYS[0]}"]
    )
    assert hot_partition["n"].to_pylist() == list(range(-5_997, 1, 3))
    assert b"org.apache.spark.version" in hot_partition.schema.metadata
    assert collect_sorted_rows(dataset.read()) == collect_sorted_rows(
        skewed_df
    ) and not list(tmp_path.glob(".*"))


def test_tasks_are_retried_after_crash_during_write_or_publish(
    spark, tmp_path, monkeypatch
):
    original_publish = files.Folder.publish
    crash_marker_dir = tmp_path / "deaths"

    def crash_on_first_attempt(step):
        if TaskContext.get().attemptNumber() == 0:
            (crash_marker_dir / step).mkdir(parents=True, exist_ok=True)
            os._exit(1)

    def flaky_build(partition):
        if partition["file_date"][0].as_py() == DAYS[3]:
            crash_on_first_attempt("writing")
        return partition

    def flaky_publish(folder, staging, staged_key, key):
        original_publish(folder, staging, staged_key, key)
        if str(DAYS[3]) in key:
            crash_on_first_attempt("publishing")

    monkeypatch.setattr(
        files,
        "Folder",
        type("DyingFolder", (files.Folder,), {"publish": flaky_publish}),
    )
    rows = sorted((symbol, day, n) for symbol in "AB" for day in DAYS for n in range(3))
    dataset = PartitionedDataset(spark, str(tmp_path / "days"), LAYOUT)
    written_df = dataset.replace(
        make_df(spark, rows),
        build=lambda df: df.groupBy(*LAYOUT.keys).applyInArrow(
            flaky_build, LAYOUT.schema
        ),
    )
    assert {path.name for path in crash_marker_dir.iterdir()} == {
        "writing",
        "publishing",
    }
    assert collect_sorted_rows(written_df) == [
        (symbol, day, 3) for symbol in "AB" for day in DAYS
    ]
    assert collect_sorted_rows(dataset.read()) == rows


def test_reading_many_dates_indexes_only_requested_partitions(spark, tmp_path):
    dataset = PartitionedDataset(spark, str(tmp_path), LAYOUT)
    dataset.replace(make_df(spark, [("A", day, 1) for day in DAYS]))
    assert len(dataset.read(DAYS[:8]).inputFiles()) == 8


def test_scratch_directory_is_deleted_on_exit(spark):
    with ScratchDirectory(spark, "test") as scratch:
        (path,) = scratch.store(spark.range(1, numPartitions=1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


@pytest.mark.parametrize(
    ("form", "write"),
    [
        (PartitionedDataset, PartitionedDataset.replace),
        (AppendTable, AppendTable.append),
    ],
)
def test_edge_case_symbols_round_trip_through_partition_paths(
    spark, tmp_path, form, write
):
    rows = sorted(
        (symbol, day, 1)
        for symbol in [*EDGE_CASE_SYMBOLS, "..", "{a,b}*"]
        for day in DAYS[:2]
    )
    dataset = form(spark, str(tmp_path / "with space"), LAYOUT)
    write(dataset, make_df(spark, rows))
    assert collect_sorted_rows(dataset.read()) == rows
    for dates in (DAYS[1:2], DAYS[1:]):
        assert collect_sorted_rows(dataset.read(dates)) == [
            row for row in rows if row[1] == DAYS[1]
        ]
    assert dataset.read([]).isEmpty() and dataset.read(DAYS[5:]).isEmpty()


def test_written_partitions_appear_in_bucket_catalog(spark, tmp_path):
    PartitionedDataset(spark, str(tmp_path / "raw/aggTrades"), LAYOUT).replace(
        make_df(spark, [("A", DAYS[0], 1)])
    )
    for unrelated_key in ("raw/notes.txt", "raw/_hidden/file", "raw/.unfinished"):
        write_file(tmp_path / unrelated_key, b"made up")

    listing_df = files.list_files(spark, str(tmp_path))
    key = f"raw/aggTrades/symbol=A/date={DAYS[0]}/data.parquet"
    assert collect_sorted_rows(listing_df, "object_key", "size_bytes") == [
        (key, (tmp_path / key).stat().st_size),
        ("raw/notes.txt", 7),
    ]
    assert collect_sorted_rows(
        build_catalog(listing_df), "dataset", "symbol", "file_date"
    ) == [("trades", "A", DAYS[0])]
    assert files.list_files(spark, str(tmp_path / "absent")).isEmpty()


def test_write_files_preserves_all_files_and_prevents_path_traversal(spark, tmp_path):
    keys = [
        "kept/file",
        "../outside",
        "/absolute",
        "a//b",
        "a/./b",
        "x" * 300,
        "a\tb",
        "\0",
    ]
    landing_dir = tmp_path / "in"
    input_df = spark.createDataFrame(
        [(key, key.encode()) for key in keys], "object_key string, file_bytes binary"
    )
    files.write_files(input_df, str(landing_dir))
    actual_df = files.with_file_contents(
        files.list_files_with_aliases(spark, str(landing_dir)), str(landing_dir)
    )
    assert collect_sorted_rows(
        actual_df, "object_key", "file_bytes"
    ) == collect_sorted_rows(input_df)
    assert (
        list(tmp_path.iterdir()) == [landing_dir]
        and (landing_dir / "kept/file").is_file()
    )


def test_open_folder_uses_spark_s3_endpoint_and_omits_credentials(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(files.fs, "S3FileSystem", dict)
    monkeypatch.setattr(files.fs, "resolve_s3_region", {"bucket": "its-region"}.get)
    default_options = {"endpoint_override": None, "region": "its-region"}
    assert files.open_folder(session, "s3a://bucket/targets/") == (
        default_options,
        "bucket/targets",
    )

    # The endpoints and secret are fake; no network calls are made.
    settings = {
        "endpoint": "https://s3.example",
        "bucket.bucket.endpoint": "https://own.example",
        "secret.key": "word",
    }
    for name, value in settings.items():
        session.conf.set(f"fs.s3a.{name}", value)
    options = files.open_folder(session, "s3a://bucket/targets").filesystem
    assert options == {"endpoint_override": "https://own.example", "region": None}


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("master", "setting"),
    [("yarn", "hdfs:///shared"), ("local", "/shared"), ("local", None)],
)
def test_shared_dir_falls_back_to_temp_dir_only_when_unconfigured(master, setting):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = get_shared_dir(
        SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": setting})
    )
    assert (shared_dir == setting) if setting else os.path.isdir(shared_dir)


@pytest.fixture
def staged_files(tmp_path, monkeypatch):
    """Capture staged file paths, relative to the staging directory, just before they are published."""
    staged_paths = []
    original_checkpoint = datasets.checkpoint

    def checkpoint_spy(df):
        (staging_dir,) = tmp_path.glob(".staging-*/*")
        staged_paths.extend(
            path.relative_to(staging_dir) for path in staging_dir.rglob("*part-*")
        )
        return original_checkpoint(df)

    monkeypatch.setattr(datasets, "checkpoint", checkpoint_spy)
    return staged_paths


def test_staging_uses_one_directory_and_file_per_listed_partition(
    spark, tmp_path, staged_files
):
    df = make_df(spark, [(symbol, day, 1) for symbol in "AB" for day in DAYS])
    dataset = PartitionedDataset(spark, str(tmp_path), LAYOUT)
    assert (
        collect_sorted_rows(dataset.replace(df, df))
        == collect_sorted_rows(dataset.read())
        == collect_sorted_rows(df)
    )
    assert [len(path.parts) for path in staged_files] == [2] * 20


def test_unlisted_partitions_with_same_date_share_staging_directory(
    spark, tmp_path, staged_files
):
    df = make_df(spark, [(symbol, DAYS[0], 1) for symbol in "ABCDE"])
    assert collect_sorted_rows(
        PartitionedDataset(spark, str(tmp_path), LAYOUT).replace(df)
    ) == collect_sorted_rows(df)
    assert [path.parts[0] for path in staged_files] == [f"date={DAYS[0]}"] * 5


def test_partition_discovery_tasks_do_not_exceed_default_parallelism(spark, tmp_path):
    for i in range(300):
        write_file(
            tmp_path / f"symbol={i}/date={DAYS[0]}/data.parquet",
            b"made up, and never opened",
        )
    context = spark.sparkContext
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tracker = context.statusTracker()
    original_value = spark.conf.get(conf_key)
    context.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        assert (
            len(
                PartitionedDataset(spark, str(tmp_path), LAYOUT).read(DAYS).inputFiles()
            )
            == 300
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= context.defaultParallelism
    )
    assert spark.conf.get(conf_key) == original_value


def test_write_task_count_scales_with_source_size(spark, tmp_path):
    # Only the size of this sparse dummy file matters. It is never read and uses no disk space.
    with (tmp_path / "large.parquet").open("wb") as file:
        file.truncate(1 << 30)
    assert (
        shaping.tasks_for_scan(
            spark.read.schema(LAYOUT.schema).parquet(str(tmp_path)).distinct()
        )
        >= 128
    )
    assert (
        shaping.tasks_for_scan(make_df(spark, []))
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("listed", [False, True])
def test_layout_controls_compression_level(spark, tmp_path, listed):
    df = make_df(spark, [("A", DAYS[0], n * n) for n in range(5_000)])
    sizes = []
    for level in ("-20", "9"):
        layout = TableLayout(
            LAYOUT.schema,
            LAYOUT.keys,
            LAYOUT.order,
            {"parquet.compression.codec.zstd.level": level},
        )
        dataset = PartitionedDataset(spark, str(tmp_path / level), layout)
        dataset.replace(df, df if listed else None)
        assert collect_sorted_rows(dataset.read()) == collect_sorted_rows(df)
        sizes += [
            path.stat().st_size for path in (tmp_path / level).rglob("data.parquet")
        ]
    assert sizes[0] > sizes[1]


def test_local_staging_does_not_spawn_process_per_partition(spark, tmp_path):
    df = make_df(spark, [(str(symbol), day, 1) for symbol in range(40) for day in DAYS])
    # Hadoop starts a monitor thread for each subprocess, so the thread count is a proxy for spawned processes.
    thread_bean = spark._jvm.java.lang.management.ManagementFactory.getThreadMXBean()
    threads_before = thread_bean.getTotalStartedThreadCount()
    PartitionedDataset(spark, str(tmp_path / "days"), LAYOUT).replace(df, df, tasks=2)
    assert thread_bean.getTotalStartedThreadCount() - threads_before < 400

    df.coalesce(1).write.parquet(str(tmp_path / "plain"))
    (baseline_file,) = (tmp_path / "plain").glob("*.parquet")
    assert [
        path.stat().st_mode for path in (tmp_path / "days").rglob("data.parquet")
    ] == [baseline_file.stat().st_mode] * 400
