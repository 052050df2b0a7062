"""Column expressions for data lake object keys and source URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    startswith,
    substr,
    try_url_decode,
    when,
)

from wickwork.functions import ColumnOrName
from wickwork.functions.times import parse_iso_date

# Key columns of a candle series, a daily candle partition and a daily trade partition.
SERIES_KEYS = ["symbol", "bar_interval"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "file_date"]
SYMBOL_DAY_KEYS = ["symbol", "file_date"]

# Key prefix of each dataset in the bucket, and the name of the single data file in a daily partition.
RAW_PREFIX = "raw"
KLINES_PREFIX = "raw/klines"
TRADES_PREFIX = "raw/aggTrades"
TARGETS_PREFIX = "targets/forward_returns"
DATA_FILE = "data.parquet"

# Placeholder hosts; pass the real ones to the URL builder functions.
ARCHIVE_BASE_URL = "https://archive.example/aggTrades"
RANKINGS_BASE_URL = "https://rankings.example"


def day_object_key(prefix: str, *, with_interval: bool = True) -> Column:
    """Build the object key of the row's daily file under ``prefix``. Partition values are not escaped."""
    partition_dirs = [concat(lit("symbol="), "symbol")]
    if with_interval:
        partition_dirs.append(concat(lit("interval="), "bar_interval"))
    partition_dirs.append(concat(lit("date="), col("file_date").cast("string")))
    return concat_ws("/", lit(prefix.strip("/")), *partition_dirs, lit(DATA_FILE))


def trade_day_object_key(raw_prefix: str = RAW_PREFIX) -> Column:
    """Build the object key of the row's daily trade file, with raw data stored under ``raw_prefix``."""
    return day_object_key(f"{raw_prefix.strip('/')}/aggTrades", with_interval=False)


def strip_key_prefix(key: ColumnOrName, prefix: str) -> Column:
    """Strip the leading ``prefix/`` from ``key``; return null if the key is not under that prefix."""
    normalized_prefix = f"{prefix.strip('/')}/"
    return when(
        startswith(key, lit(normalized_prefix)),
        substr(key, lit(len(normalized_prefix) + 1)),
    )


def parse_day_key(
    relative_key: ColumnOrName, *, with_interval: bool = True
) -> dict[str, Column]:
    """Parse ``symbol``, ``bar_interval`` and ``file_date`` from a key relative to the dataset root.

    ``file_date`` is null for anything but a valid daily data file, e.g. marker files, notes, temporary
    files and invalid dates. If ``with_interval`` is false, ``bar_interval`` is the empty string.
    """
    interval_pattern = "/interval=([^/]+)" if with_interval else "()"
    pattern = rf"\Asymbol=([^/]+){interval_pattern}/date=([^/]+)/data\.parquet\z"
    symbol, bar_interval, date_str = (
        regexp_extract(relative_key, pattern, group) for group in (1, 2, 3)
    )
    return {
        "symbol": symbol,
        "bar_interval": bar_interval,
        "file_date": parse_iso_date(date_str),
    }


def percent_decode(text: ColumnOrName) -> Column:
    """Decode the ``%XX`` escapes in a path. Unlike in a query string, ``+`` is treated as a literal."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def archive_stem(symbol: ColumnOrName = "symbol") -> Column:
    """Build the file name of the row's daily trade archive, without its extension."""
    return concat(symbol, lit("-aggTrades-"), col("file_date").cast("string"))


def archive_url(base_url: str = ARCHIVE_BASE_URL) -> Column:
    """Build the URL of the row's daily trade archive."""
    return concat_ws(
        "/", lit(base_url.rstrip("/")), "symbol", concat(archive_stem(), lit(".zip"))
    )


def snapshot_url(base_url: str = RANKINGS_BASE_URL) -> Column:
    """Build the URL of the ranking page for the row's ``snapshot_date``."""
    return concat(lit(f"{base_url.rstrip('/')}/historical/"), "snapshot_date", lit("/"))
