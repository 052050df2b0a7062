"""Run the lake's jobs and queries from the command line or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wickwork.analytics.rankings import DEFAULT_COIN
from wickwork.functions.keys import ARCHIVE_BASE_URL, RAW_PREFIX
from wickwork.operators.pages import SnapshotCalendar
from wickwork.plans import audit, backfill, corrections, rankings, targets
from wickwork.queries import all_queries
from wickwork.session import session_builder, store
from wickwork.sources.archives import list_archives
from wickwork.sources.datasets import PartitionedDataset
from wickwork.sources.layouts import RAW_TRADES, TRADES
from wickwork.sources.tables import SCHEMAS, read_kline_table
from wickwork.streaming import ingest, trades
from wickwork.streaming.batches import stream_folder

_MAX_SHOWN_ROWS = 2_000

# Maps each streaming job to its start function and the raw tables that define its source schemas.
_STREAMS = {
    "forward-returns": (ingest.start_forward_returns, ["klines"]),
    "trade-ingest": (ingest.start_trade_ingest, ["trade_lines"]),
    "archive-backfill": (ingest.start_archive_backfill, ["trade_archives"]),
    "latest-listings": (ingest.start_latest_listings, ["snapshot_pages"]),
    "minute-bars": (trades.start_minute_bars, ["agg_trades"]),
    "sliding-flow": (trades.start_sliding_flow, ["agg_trades"]),
    "bursts": (trades.start_bursts, ["agg_trades"]),
    "range-alerts": (trades.start_range_alerts, ["agg_trades", "klines"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary."""
    arguments = _build_parser().parse_args(argv)
    if arguments.run is None:
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickwork").setLevel(logging.INFO)
    summary = arguments.run(session_builder().getOrCreate(), arguments)
    if summary is not None:
        summary.show(truncate=100)


def _run_targets(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    result = targets.run_targets(
        spark,
        arguments.source,
        arguments.target,
        from_files=arguments.from_files,
        symbols=arguments.symbols,
        interval=arguments.interval,
        dataset_name=arguments.dataset,
        start_date=arguments.start,
        end_date=arguments.end,
        skip_existing=arguments.skip_existing,
        refresh_stale=arguments.refresh_stale,
        key_prefix=arguments.key_prefix,
    )
    if arguments.strict:
        _exit_on_statuses(result.report, "failed")
    return targets.run_totals(result.report)


def _run_late_days(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    dataset = targets.open_targets(spark, arguments.target, arguments.dataset)
    result = targets.add_late_days(dataset, read_kline_table(spark, arguments.source))
    _show_if_not_empty(
        "Days that failed or lost off-minute rows",
        result.report.filter("status = 'failed' OR off_minute_rows > 0"),
    )
    return result.changes


def _run_repair(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.dry_run:
        dataset = targets.open_targets(spark, arguments.target, arguments.dataset)
        return audit.audit_days(dataset.root, read_kline_table(spark, arguments.source))
    options = {"dataset_name": arguments.dataset, "key_prefix": arguments.key_prefix}
    return audit.repair_targets(
        spark, arguments.source, arguments.target, **options
    ).report


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    requests = backfill.build_request_table(
        spark, product(arguments.symbols, arguments.days)
    )
    options = {
        "force_overwrite": arguments.force,
        "base_url": arguments.base_url,
        "raw_prefix": arguments.raw_prefix,
    }
    if arguments.dry_run:
        stored_keys = backfill.list_stored_keys(
            PartitionedDataset(spark, arguments.target, RAW_TRADES),
            raw_prefix=arguments.raw_prefix,
        )
        return backfill.plan_backfill(
            requests, list_archives(spark, arguments.landing), stored_keys, **options
        )
    result = backfill.run_backfill(
        requests, arguments.landing, arguments.target, **options
    )
    _show_if_not_empty("Rejected archives", result.rejected)
    if arguments.strict:
        _exit_on_statuses(result.report, "failed", "no_archive")
    return result.report


def _run_compact_trades(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    raw_trades = spark.read.schema(SCHEMAS["agg_trades"]).parquet(arguments.source)
    return (
        corrections.compact_trades(
            PartitionedDataset(spark, arguments.target, TRADES), raw_trades
        )
        .groupBy("reason")
        .count()
    )


def _run_merge_lines(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    lines = spark.read.schema(SCHEMAS["trade_lines"]).parquet(arguments.source)
    return (
        corrections.merge_trade_lines(
            PartitionedDataset(spark, arguments.target, TRADES), lines
        )
        .groupBy("change")
        .count()
    )


def _run_rankings(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    pages = spark.read.schema(SCHEMAS["snapshot_pages"]).parquet(arguments.pages)
    result = rankings.run_rankings(
        pages, arguments.output, SnapshotCalendar(arguments.start, arguments.end)
    )
    _show_if_not_empty(
        "Skipped pages",
        result.skipped.groupBy("snapshot_date", "status")
        .count()
        .orderBy("snapshot_date", "status"),
    )
    _show_if_not_empty(
        "Rows per snapshot", result.snapshot_rows.orderBy("snapshot_date")
    )
    _show_if_not_empty("The first rows", result.preview)
    return rankings.export_coin(result.listings, arguments.output, arguments.coin)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    start_query, tables = _STREAMS[arguments.job]
    if len(arguments.sources) != len(tables):
        raise SystemExit(
            f"{arguments.job} needs one source folder for each of: {', '.join(tables)}"
        )
    sources = zip(tables, arguments.sources)
    streams = [
        stream_folder(spark, table, source_dir, arguments.files_per_batch)
        for table, source_dir in sources
    ]
    start_query(*streams, arguments.target, arguments.every).awaitTermination()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    result = all_queries()[arguments.name](spark, arguments.data_dir)
    return store(result, arguments.output) if arguments.output else result


def _show_if_not_empty(title: str, df: DataFrame) -> None:
    if not df.isEmpty():
        print(f"{title}:")
        df.show(_MAX_SHOWN_ROWS, truncate=100)


def _exit_on_statuses(report: DataFrame, *statuses: str) -> None:
    """Exit non-zero if any day in the run report has one of ``statuses``, so a scheduler detects the failure."""
    failed_days = report.filter(report["status"].isin(*statuses))
    if failed_count := failed_days.count():
        failed_days.show(truncate=100)
        raise SystemExit(f"Days that could not be written: {failed_count}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickwork", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parse_date = date.fromisoformat

    def add_command(
        name: str, handler: Callable | None, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command(
        "targets", _run_targets, "build the forward returns of the days that lack them"
    )
    command.add_argument("source", help="a table of raw candles")
    command.add_argument(
        "--from-files",
        action="store_true",
        help="the source is a folder of daily files instead",
    )
    command.add_argument("target", help="the folder that holds the target datasets")
    command.add_argument("--dataset", default=targets.DEFAULT_DATASET)
    command.add_argument(
        "--key-prefix",
        default="targets",
        help="where the target folder lies in its bucket",
    )
    command.add_argument("--symbols", nargs="+", help="default: all")
    command.add_argument("--interval", help="default: all")
    command.add_argument("--start", type=parse_date, help="the first day to write")
    command.add_argument("--end", type=parse_date, help="the last day to write")
    command.add_argument(
        "--skip-existing", action=argparse.BooleanOptionalAction, default=True
    )
    command.add_argument(
        "--refresh-stale",
        action="store_true",
        help="also rebuild days older than their source files",
    )
    command.add_argument(
        "--strict", action="store_true", help="end with an error if any day failed"
    )

    command = add_command(
        "late-days",
        _run_late_days,
        "add new days and repair the last two hours before each",
    )
    command.add_argument("source", help="a table of raw candles")
    command.add_argument("target", help="the folder that holds the target datasets")
    command.add_argument("--dataset", default=targets.DEFAULT_DATASET)

    command = add_command(
        "repair",
        _run_repair,
        "rebuild the stored return days that differ from their candles",
    )
    command.add_argument("source", help="a table of raw candles")
    command.add_argument("target", help="the folder that holds the target datasets")
    command.add_argument("--dataset", default=targets.DEFAULT_DATASET)
    command.add_argument(
        "--key-prefix",
        default="targets",
        help="where the target folder lies in its bucket",
    )
    command.add_argument(
        "--dry-run", action="store_true", help="only show the findings"
    )

    command = add_command(
        "backfill",
        _run_backfill,
        "load trade days from a folder of zipped CSV archives",
    )
    command.add_argument("landing", help="the folder that holds the archives")
    command.add_argument("target", help="the root of the raw trade dataset")
    command.add_argument("--symbols", nargs="+", required=True)
    command.add_argument("--days", nargs="+", type=parse_date, required=True)
    command.add_argument(
        "--force", action="store_true", help="also replace days that are stored already"
    )
    command.add_argument("--dry-run", action="store_true", help="only show the plan")
    command.add_argument(
        "--strict",
        action="store_true",
        help="end with an error if any day could not be loaded",
    )
    command.add_argument(
        "--raw-prefix",
        default=RAW_PREFIX,
        help="where the raw data lie in their bucket",
    )
    command.add_argument(
        "--base-url",
        default=ARCHIVE_BASE_URL,
        help="where the plan says to download from",
    )

    command = add_command(
        "compact-trades",
        _run_compact_trades,
        "store trades as sorted day files without replays",
    )
    command.add_argument("source", help="a table of unchecked trades")
    command.add_argument("target", help="the root of the clean trade dataset")

    command = add_command(
        "merge-lines",
        _run_merge_lines,
        "merge captured lines into the clean trades by number",
    )
    command.add_argument("source", help="a table of captured lines")
    command.add_argument("target", help="the root of the clean trade dataset")

    command = add_command(
        "rankings", _run_rankings, "export the coin ranking and summarize one coin"
    )
    command.add_argument("pages", help="a table of fetched pages")
    command.add_argument("output", help="the folder of the exports, which are replaced")
    command.add_argument("--coin", default=DEFAULT_COIN)
    command.add_argument(
        "--start",
        type=parse_date,
        default=SnapshotCalendar.start,
        help="the first snapshot date",
    )
    command.add_argument(
        "--end",
        type=parse_date,
        default=SnapshotCalendar.end,
        help="no snapshot date is later than this",
    )

    command = add_command(
        "stream",
        _run_stream,
        "keep a table up to date from folders of arriving Parquet files",
    )
    command.add_argument("job", choices=_STREAMS)
    command.add_argument(
        "sources", nargs="+", help="the folder of each of the job's input tables"
    )
    command.add_argument("target", help="the root of the table")
    command.add_argument(
        "--every", help='keep running with this trigger, such as "1 minute"'
    )
    command.add_argument("--files-per-batch", type=int, default=1_000)

    add_command("queries", None, "list the ready-made queries")

    command = add_command(
        "query", _run_query, "run a ready-made query over a folder of raw tables"
    )
    command.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help='see "wickwork queries"',
    )
    command.add_argument(
        "data_dir", help="the folder that holds klines.parquet and the other raw tables"
    )
    command.add_argument(
        "--output", help="store the whole result as Parquet in this new folder"
    )
    return parser
