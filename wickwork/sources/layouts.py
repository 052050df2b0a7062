"""Storage layouts for the lake's datasets."""

from __future__ import annotations

from collections.abc import Iterable

from wickwork.functions.keys import SERIES_DAY_KEYS, SYMBOL_DAY_KEYS
from wickwork.operators.returns import FEATURE_HORIZONS, HORIZONS, return_column
from wickwork.sources.datasets import TableLayout


def _return_columns_ddl(horizons: Iterable[int]) -> str:
    return ", ".join(f"{return_column(horizon)} float" for horizon in horizons)


CANDLES = TableLayout(
    "symbol string, bar_interval string, file_date date, open_time bigint, close double",
    keys=SERIES_DAY_KEYS,
    order=["open_time"],
)

TARGETS = TableLayout(
    f"symbol string, bar_interval string, file_date date, open_time bigint, {_return_columns_ddl(HORIZONS)}",
    keys=SERIES_DAY_KEYS,
    order=["open_time"],
    options={
        # A compressor is initialized per column per file, and return columns gain little from higher levels.
        "parquet.compression.codec.zstd.level": "1",
        # Lookups only use open_time. Statistics on 120 more columns would be a large share of a small daily file.
        "parquet.size.statistics.enabled": "false",
        "parquet.column.statistics.enabled": "false",
        "parquet.column.statistics.enabled#open_time": "true",
    },
)

# Raw trades in archive order, including duplicates. The line number is used for sorting but not stored.
RAW_TRADES = TableLayout(
    "symbol string, file_date date, transact_time bigint, price double, quantity double, is_buyer_maker boolean",
    keys=SYMBOL_DAY_KEYS,
    order=["line_no"],
    # Each file allocates a buffer of this size (1 MB by default). Pages are capped at 20,000 values, which still fit.
    options={"parquet.page.size": str(192 << 10)},
)

TRADES = TableLayout(
    "symbol string, agg_trade_id bigint, file_date date, transact_time bigint, price double, quantity double, "
    "is_buyer_maker boolean",
    keys=SYMBOL_DAY_KEYS,
    order=["transact_time", "agg_trade_id"],
)

FEATURES = TableLayout(
    "symbol string, file_date date, open_time bigint, trade_count bigint, volume double, vwap double, "
    f"buy_share double, {_return_columns_ddl(FEATURE_HORIZONS)}",
    keys=SYMBOL_DAY_KEYS,
    order=["open_time"],
)

SIZE_SKETCHES = TableLayout(
    "symbol string, file_date date, sketch binary", keys=["file_date"], order=["symbol"]
)
