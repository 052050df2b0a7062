"""Builders for synthetic test rows, files, archives and pages."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.tables import SCHEMAS

MINUTE = 60_000
DAY = 1440 * MINUTE

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_epoch_ms(text: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000
    )


def day_of(time: int) -> date:
    return date(1970, 1, 1) + timedelta(days=time // DAY)


def make_raw_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. If omitted, a numeric first column auto-increments from 1."""
    schema = pa.schema(
        [
            (field, _ARROW_TYPES[dtype])
            for field, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    return pa.Table.from_pylist(
        [{schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, 1)], schema
    )


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_raw_table(name, rows), SCHEMAS[name])


def make_kline(
    time: int | None, close: float | None, symbol: str = "AAAUSDT", **overrides
) -> dict:
    file_date = overrides.pop("file_date", None) or day_of(time)
    return {
        "symbol": symbol,
        "bar_interval": "1m",
        "file_date": file_date,
        "open_time": time,
        "close": close,
        **overrides,
    }


def make_trade(
    trade_id: int,
    time: int | None,
    price: float | None = 1.0,
    symbol: str = "AAAUSDT",
    **overrides,
) -> dict:
    file_date = overrides.pop("file_date", None) or day_of(time)
    row = {
        "agg_trade_id": trade_id,
        "symbol": symbol,
        "file_date": file_date,
        "transact_time": time,
        "price": price,
    }
    return {**row, "quantity": 1.0, "is_buyer_maker": False, **overrides}


def make_trade_line(
    trade_id: object,
    time: object,
    price: object = 1.5,
    quantity: object = 2,
    side: str = "True",
) -> str:
    return f"{trade_id},{price},{quantity},1,1,{time},{side},True"


def make_parquet_bytes(**columns) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue()


def zip_bytes(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    sink = io.BytesIO()
    with zipfile.ZipFile(sink, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return sink.getvalue()


def make_trade_archive(
    day: date, lines: Iterable[str], symbol: str = "AAAUSDT", **overrides
) -> dict:
    content = zip_bytes({"trades.csv": "".join(f"{line}\n" for line in lines)})
    return {"symbol": symbol, "file_date": day, "zip_bytes": content, **overrides}


def coin(
    symbol: str | None,
    rank: object,
    price: object = 2.0,
    market_cap: object = 1000.0,
    **overrides,
) -> dict:
    quote = {
        "price": price,
        "marketCap": market_cap,
        "volume24h": 40,
        "percentChange24h": -1.5,
        "percentChange7d": 6,
    }
    return {
        "name": f"{symbol} coin",
        "symbol": symbol,
        "cmcRank": rank,
        "quote": {"USD": quote},
        **overrides,
    }


def make_state_json(listing: object) -> str:
    return json.dumps({"cryptocurrency": {"listingHistorical": {"data": listing}}})


def document_json(state: object) -> str:
    return json.dumps({"props": {"initialState": state}})


def script_html(text: str) -> str:
    return f'<html><body><script id="__NEXT_DATA__" type="application/json">{text}</script></body></html>'


def make_snapshot_page(snapshot_date: str, listing: object = (), **overrides) -> dict:
    html = script_html(document_json(make_state_json(listing)))
    return {
        "snapshot_date": snapshot_date,
        "page_no": 1,
        "status_code": 200,
        "html": html,
        **overrides,
    }


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


class FileSnapshot(NamedTuple):
    """Point-in-time file metadata. Snapshots differ after a rewrite, even if the content is unchanged."""

    path: Path
    inode: int
    modified_ns: int


def snapshot_data_files(root: Path | str) -> dict[str, list[FileSnapshot]]:
    """Snapshot the Parquet files under ``symbol=`` directories, grouped by partition."""
    files_by_partition: dict[str, list[FileSnapshot]] = {}
    for path in sorted(Path(root).glob("symbol=*/**/*.parquet")):
        snapshot = FileSnapshot(path, path.stat().st_ino, path.stat().st_mtime_ns)
        files_by_partition.setdefault(str(path.parent.relative_to(root)), []).append(
            snapshot
        )
    return files_by_partition


def find_rewritten_partitions(
    before: dict[str, list[FileSnapshot]], after: dict[str, list[FileSnapshot]]
) -> list[str]:
    """Return the partitions added or rewritten between two calls to :func:`snapshot_data_files`."""
    return [
        partition for partition in after if after[partition] != before.get(partition)
    ]


def read_file(stored: list[FileSnapshot]) -> pa.Table:
    """The content of a partition, which must be exactly one zstd-compressed ``data.parquet``."""
    ((path, _, _),) = stored
    assert path.name == "data.parquet"
    file = pq.ParquetFile(path)
    assert all(
        file.metadata.row_group(i).column(0).compression == "ZSTD"
        for i in range(file.num_row_groups)
    )
    return file.read()
