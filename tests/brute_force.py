"""Brute-force Python reference implementations for logic that SQL cannot express."""

from __future__ import annotations

import io
import math
import re
import zipfile
import zlib
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import DAY, MINUTE, to_epoch_ms
from tests.comparing import run_reference_sql
from wickwork.sources.tables import get_table_path

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_KLINE_KEY = re.compile(
    r"raw/klines/symbol=([^/]+)/interval=([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/data\.parquet"
)


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def _parse_number(value: object) -> float | int | None:
    if isinstance(value, str):
        return float(value) if _DECIMAL.fullmatch(value.strip(" ")) else None
    return None if value is None or math.isnan(value) else value


def _parse_timestamp(value: object) -> float | Fraction | None:
    if isinstance(value, datetime):
        return Fraction(
            (value.replace(tzinfo=None) - datetime(1970, 1, 1))
            // timedelta(microseconds=1),
            1000,
        )
    return (
        Fraction(value)
        if isinstance(value, str) and _parse_number(value) is not None
        else _parse_number(value)
    )


def _is_within_day(time: float, day: date) -> bool:
    return 0 <= time - to_epoch_ms(str(day)) < DAY


def validate_kline_file(
    object_key: str, file_bytes: bytes
) -> tuple[tuple, list[tuple]]:
    """Return a kline file's ``(status, missing, raw_rows)`` and its cleaned candles."""
    try:
        symbol, interval, day = _KLINE_KEY.fullmatch(object_key).groups()
        day = date.fromisoformat(day)
    except (AttributeError, ValueError):
        return ("stray", None, None), []
    try:
        table = pq.read_table(io.BytesIO(file_bytes))
    except (pa.ArrowException, OSError):
        return ("unreadable", None, None), []
    if missing_columns := [
        name for name in ("close", "open_time") if name not in table.column_names
    ]:
        return ("missing_columns", ",".join(missing_columns), len(table)), []

    closes = {}
    for row in table.to_pylist():
        closes.setdefault(
            _parse_timestamp(row["open_time"]), _parse_number(row["close"])
        )
    closes.pop(None, None)
    timestamp_checks = {
        "fractional": lambda time: time % 1 != 0,
        "off_minute": lambda time: time % MINUTE,
        "wrong_date": lambda time: not _is_within_day(time, day),
    }
    for status, is_invalid in timestamp_checks.items():
        if any(map(is_invalid, closes)):
            return (status, None, len(table)), []
    candles = [
        (symbol, interval, day, int(t), None if c is None else float(c))
        for t, c in closes.items()
    ]
    return ("ok", None, len(table)), candles


def compute_target_returns(candles: list[tuple]) -> list[tuple]:
    """Replace the close in each ``(symbol, interval, day, time, close)`` row with its 120 forward returns."""
    closes = {
        (symbol, interval, time): close for symbol, interval, _, time, close in candles
    }

    def compute_return(current: float | None, future: float | None) -> float:
        forward_return = (
            (future - current) / current if current and future is not None else 0.0
        )
        with np.errstate(over="ignore"):
            return (
                float(np.float32(forward_return))
                if math.isfinite(forward_return)
                else 0.0
            )

    return [
        (
            *series_key,
            day,
            time,
            [
                compute_return(close, closes.get((*series_key, time + h * MINUTE)))
                for h in range(1, 121)
            ],
        )
        for *series_key, day, time, close in candles
    ]


def validate_trade_line(line: str, day: date) -> tuple[str, tuple | None]:
    """Return a line's status (``ok``, ``bad_line`` or ``wrong_date``) and, if valid, the parsed trade."""
    fields = [field.strip(" ") for field in line.split(",")]
    if len(fields) not in (7, 8):
        return "bad_line", None
    if (
        not re.fullmatch(r"[+-]?[0-9]+", fields[5])
        or not -(2**63) <= int(fields[5]) < 2**63
    ):
        return "bad_line", None
    if any(text and _parse_number(text) is None for text in fields[1:3]) or fields[
        6
    ].lower() not in ("true", "false"):
        return "bad_line", None
    if not _is_within_day(int(fields[5]), day):
        return "wrong_date", None
    return "ok", (
        int(fields[5]),
        _parse_number(fields[1]),
        _parse_number(fields[2]),
        fields[6].lower() == "true",
    )


def validate_trade_archive(row: dict) -> tuple[tuple, list[tuple]]:
    """Return an archive's ``(status, line_count, bad_lines)`` and, if valid, its trades in file order."""
    try:
        with zipfile.ZipFile(io.BytesIO(row["zip_bytes"] or b"")) as archive:
            csv_names = [name for name in archive.namelist() if name.endswith(".csv")]
            if len(csv_names) != 1:
                return ("csv_count", None, None), []
            text = archive.read(csv_names[0]).decode(errors="replace")
    except (zipfile.BadZipFile, zlib.error, RuntimeError):
        return ("unreadable", None, None), []
    results = [
        validate_trade_line(line, row["file_date"])
        for line in re.split("\r?\n", text)
        if line.strip(" ")
    ]
    errors = sorted(status for status, _ in results if status != "ok")
    return (errors[0] if errors else "ok", len(results), len(errors)), (
        [] if errors else [trade for _, trade in results]
    )


def compute_return_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot forward returns to one row per ``(symbol, open_time)`` and one column per horizon, NaN where undefined."""
    returns = run_reference_sql("price_returns", data_dir).to_pandas()
    return returns.pivot(
        index=["symbol", "open_time"], columns="horizon", values="forward_return"
    )


def compute_return_paths(data_dir: str) -> pd.DataFrame:
    paths = compute_return_matrix(data_dir)[list(range(10, 121, 10))].dropna()
    return paths[paths.index.get_level_values("open_time") % (15 * MINUTE) == 0]


def build_regression_samples(data_dir: str) -> pd.DataFrame:
    """Join price rows that have both features, ``x1`` and ``x2``, to their forward returns by horizon."""
    returns = compute_return_matrix(data_dir)
    prices = run_reference_sql(
        "prices",
        data_dir,
        "WHERE isfinite(volume) AND volume > 0 AND isfinite(taker_buy_volume)",
    ).to_pandas()
    trailing_returns = returns[15].dropna().rename("x1").reset_index()
    trailing_returns["open_time"] += 15 * MINUTE
    features = prices.assign(one=1.0, x2=prices.taker_buy_volume / prices.volume).merge(
        trailing_returns
    )
    return features.merge(returns.reset_index())
