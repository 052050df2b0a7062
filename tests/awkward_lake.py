"""A small synthetic data lake that covers edge cases in every raw table."""

from __future__ import annotations

import math
import random
import zipfile
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import (
    DAY,
    MINUTE,
    make_trade_archive,
    to_epoch_ms,
    coin,
    day_of,
    document_json,
    make_kline,
    make_snapshot_page,
    make_parquet_bytes,
    make_raw_table,
    script_html,
    make_state_json,
    make_trade,
    make_trade_line,
    zip_bytes,
)

MIDNIGHTS = [to_epoch_ms(f"2022-{day}") for day in ("04-30", "05-01", "05-02")]
APRIL_30, MAY_1, MAY_2 = map(day_of, MIDNIGHTS)
NOON = to_epoch_ms("2022-05-01T12:00")

# Symbols that need escaping in a path, look numeric, differ only in case, or look like hidden files.
EDGE_CASE_SYMBOLS = ["a=b%41+c: ", "币USDT", "007", "adausdt", "_X", "a/b", ""]
# Symbols that exceed the file name length limit or contain characters few tools expect in a file name.
PATH_UNSAFE_SYMBOLS = ["A\tB", "币" * 26, "L" * 250]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -2.0]
EDGE_CASE_TIMESTAMPS = [None, -1, -(2**63), 2**63 - 1, NOON * 1000]


def write_edge_case_lake(output_dir: Path) -> None:
    """Write each raw table as Parquet with its rows in random order."""
    chance = random.Random(1)
    for generate_rows in (
        _klines,
        _kline_files,
        _kline_fixes,
        _agg_trades,
        _trade_lines,
        _trade_archives,
        _backfill_requests,
        _lake_objects,
        _snapshot_pages,
        _mirror_objects,
        _target_klines,
        _target_files,
    ):
        name = generate_rows.__name__.lstrip("_")
        table = make_raw_table(name, generate_rows(chance))
        pq.write_table(
            table.take(chance.sample(range(len(table)), len(table))),
            output_dir / f"{name}.parquet",
        )


def _klines(chance: random.Random) -> Iterator[dict]:
    times = [
        midnight + minute * MINUTE
        for midnight in MIDNIGHTS
        for minute in range(-170, 200)
    ]
    market_returns = [chance.gauss(0, 0.002) for _ in times]
    for symbol, beta in {
        "ADAUSDT": 1.0,
        "BBBUSDT": 1.2,
        "CCCUSDT": -1.0,
        "DDDUSDT": 0.0,
    }.items():
        close = 100.0
        for time, market_return in zip(times, market_returns):
            is_stale = symbol == "BBBUSDT" and abs(time - MIDNIGHTS[1]) <= 6 * MINUTE
            close = (
                close
                if is_stale
                else round(
                    close * (1 + beta * market_return + chance.gauss(0, 0.001)), 2
                )
            )
            row = make_kline(
                time, close, symbol, open=close, high=close + 0.5, low=close - 0.5
            )
            row |= {"volume": 10.0, "taker_buy_volume": chance.uniform(0, 10)}
            if symbol == "DDDUSDT" and chance.random() < 0.15:
                row[chance.choice(list(row)[4:])] = chance.choice(
                    [*EDGE_CASE_NUMBERS, close * 10]
                )
            if symbol != "CCCUSDT" or chance.random() > 0.03:
                yield row
            if chance.random() < 0.02:
                yield row | {
                    "close": chance.choice([*EDGE_CASE_NUMBERS, close]),
                    "high": 1e9,
                }
    yield from (
        make_kline(time, 5.0, "FLATUSDT", volume=2.0, taker_buy_volume=0.6)
        for time in times
    )
    for symbol in EDGE_CASE_SYMBOLS:
        yield from (
            make_kline(MIDNIGHTS[1] + offset * MINUTE, 9.0 + offset, symbol)
            for offset in (-120, -1, 0, 119, 120)
        )
    for interval in ("5m", "15m", "1h", "1d", "3m", "1M"):
        yield from (
            make_kline(time, 5.0, "FLATUSDT", bar_interval=interval)
            for time in MIDNIGHTS[1:]
        )
        yield make_kline(
            MIDNIGHTS[1],
            chance.choice([1.0, math.inf]),
            "ADAUSDT",
            bar_interval=interval,
        )
    yield from (
        make_kline(time, 1.0, "CCCUSDT", file_date=MAY_1)
        for time in [*EDGE_CASE_TIMESTAMPS, NOON + 1]
    )
    yield make_kline(MIDNIGHTS[1] - MINUTE, 1.0, "ADAUSDT", file_date=MAY_1)
    yield from (
        make_kline(None, 1.0, "EMPTYUSDT", file_date=day) for day in (APRIL_30, MAY_1)
    )
    yield from (
        make_kline(minute * MINUTE, 4.0 - minute, "OLDUSDT")
        for minute in (-3, -1, 0, 1)
    )
    yield make_kline(NOON, 1.0, "LONEUSDT")
    spike_closes = {-6: 1.0, -5: 1.01, -2: 1.0, 0: 2.0, 1: 0.99, 5: 1.02, 6: 3.0}
    yield from (
        make_kline(MIDNIGHTS[2] + offset * MINUTE, close, "SPIKEUSDT")
        for offset, close in spike_closes.items()
    )


def _kline_files(_: random.Random) -> Iterator[dict]:
    last_minute = MIDNIGHTS[2] - MINUTE
    next_midnight = MIDNIGHTS[2]
    valid_bytes = make_parquet_bytes(
        open_time=[last_minute, NOON, last_minute], close=[None, 2.0, 3.0]
    )
    times = [
        f" {NOON} ",
        f"{NOON + MINUTE}.0",
        "1.65140652e12",
        "1d",
        "",
        None,
        "inf",
        str(last_minute),
    ]
    closes = ["1,5", "+2.", ".5e1", "1", "1", "1", "1", "NaN"]
    contents = {
        "TEXT": make_parquet_bytes(close=closes, extra=closes, open_time=times),
        "FLOAT": make_parquet_bytes(
            open_time=[float(NOON), math.nan], close=pa.array([0.1, 1], pa.float32())
        ),
        "WHOLE": make_parquet_bytes(
            open_time=[NOON, NOON + MINUTE], close=[2**60 + 1, 0]
        ),
        "CODED": make_parquet_bytes(
            open_time=[NOON], close=pa.array(["7"]).dictionary_encode()
        ),
        "NOROWS": make_parquet_bytes(
            open_time=pa.array([], pa.int64()), close=pa.array([], pa.string())
        ),
        "NOTIMES": make_parquet_bytes(open_time=["x", None], close=[1.0, 2.0]),
        "NOCLOSE": make_parquet_bytes(
            open_time=pa.array([], pa.int64()), Close=pa.array([], pa.float64())
        ),
        "NEITHER": make_parquet_bytes(t=[1, 2]),
        "HALF": make_parquet_bytes(
            open_time=[NOON + 1.0, NOON + 0.5], close=[1.0, 1.0]
        ),
        "TINYFRACTION": make_parquet_bytes(open_time=[f"{NOON}.0001"], close=[1.0]),
        "STAMPED": make_parquet_bytes(
            open_time=pa.array([NOON * 1000, None], pa.timestamp("us", "UTC")),
            close=[1.0, 2.0],
        ),
        "FINESTAMP": make_parquet_bytes(
            open_time=pa.array([NOON * 1000 + 1], pa.timestamp("us")), close=[1.0]
        ),
        "ENDLESS": make_parquet_bytes(open_time=[math.inf], close=[1.0]),
        "OFF": make_parquet_bytes(
            open_time=[next_midnight, NOON + 1], close=[1.0, 1.0]
        ),
        "NANOS": make_parquet_bytes(open_time=[NOON * 10**6 + 1], close=[1.0]),
        "NEXTDAY": make_parquet_bytes(
            open_time=[NOON, next_midnight], close=[1.0, 1.0]
        ),
        "CUT": valid_bytes[:-9],
        "NOBYTES": b"",
        **dict.fromkeys([*EDGE_CASE_SYMBOLS, *PATH_UNSAFE_SYMBOLS], valid_bytes),
        "ACROSS": make_parquet_bytes(open_time=[last_minute], close=[2.0]),
        "BLOCKED": make_parquet_bytes(open_time=[last_minute], close=[2.0]),
    }
    format_key = "raw/klines/symbol={}/interval=1d/date={}/data.parquet".format
    files = {format_key(symbol, MAY_1): content for symbol, content in contents.items()}
    files[format_key("ACROSS", MAY_2)] = make_parquet_bytes(
        open_time=[str(next_midnight)], close=[3]
    )
    files[format_key("BLOCKED", MAY_2)] = make_parquet_bytes(
        open_time=[next_midnight, next_midnight + 1], close=[3.0, 3.0]
    )
    valid_key = format_key("TEXT", MAY_1)
    invalid_keys = [
        format_key("A", "2022-02-30"),
        format_key("A", "2022-5-1"),
        f"{valid_key}.tmp",
        f"{valid_key}\n",
        f"{valid_key}/x",
    ]
    files |= dict.fromkeys(
        [
            *invalid_keys,
            f"old/{valid_key}",
            f"../{valid_key}",
            f"/{valid_key}",
            "x" * 300,
        ],
        valid_bytes,
    )
    return (
        {"object_key": key, "file_bytes": content} for key, content in files.items()
    )


def _kline_fixes(_: random.Random) -> Iterator[dict]:
    def make_fix(
        time: int | None, close: float | None, symbol: str = "FLATUSDT", hour: int = 0
    ) -> dict:
        received_at = datetime(2022, 5, 3, hour)
        return {
            "symbol": symbol,
            "bar_interval": "1m",
            "open_time": time,
            "close": close,
            "received_at": received_at,
        }

    yield from (
        make_fix(MIDNIGHTS[2], close, hour=hour)
        for close, hour in [(7.0, 2), (8.0, 2), (9.0, 1), (None, 3)]
    )
    yield from [make_fix(MIDNIGHTS[0], 5.0) | {"fix_id": 1_000}] * 2
    yield from (
        make_fix(time, 1.0) for time in [*EDGE_CASE_TIMESTAMPS, NOON + 1, -MINUTE]
    )
    yield from (
        make_fix(NOON + offset * MINUTE, close, "LONEUSDT")
        for offset, close in enumerate(EDGE_CASE_NUMBERS)
    )
    yield from (make_fix(MIDNIGHTS[1], 1.0, symbol) for symbol in EDGE_CASE_SYMBOLS)
    yield from (
        make_fix(time, 1.0, "NEWUSDT")
        for time in [0, NOON + 30 * DAY, to_epoch_ms("9999-12-31T23:59")]
    )


def _agg_trades(chance: random.Random) -> Iterator[dict]:
    for symbol, trade_id in {
        "ADAUSDT": 2**18 - 50,
        "BBBUSDT": -40,
        "NOCANDLESUSDT": 2**62,
    }.items():
        for midnight in MIDNIGHTS:
            time = midnight - 40 * MINUTE
            while time < midnight + 70 * MINUTE:
                time += chance.choice(
                    [0, 0, 1_000, 4_000, 5_000, 5_000, 6_000, 60_000, 300_000]
                )
                trade_id += chance.choice([1] * 20 + [2, 2**19])
                row = make_trade(
                    trade_id ^ 1, time, round(chance.gauss(100, 1), 1), symbol
                )
                row |= {
                    "quantity": chance.choice([1.0, 900.0, chance.uniform(0.001, 50)])
                }
                row |= {"is_buyer_maker": chance.choice([True, False] * 20 + [None])}
                if chance.random() < 0.04:
                    row[chance.choice(["price", "quantity"])] = chance.choice(
                        EDGE_CASE_NUMBERS
                    )
                yield from [row] * chance.choice([1, 1, 1, 3])
    yield from (
        make_trade(n, MIDNIGHTS[1] + ms, 2.0 + n)
        for n, ms in enumerate([-10_001, -5_000, 0, 5_000, 10_001])
    )
    yield from (
        make_trade(10 + n, time, file_date=MAY_2)
        for n, time in enumerate([*EDGE_CASE_TIMESTAMPS, NOON])
    )
    yield from (make_trade(1, NOON, symbol=symbol) for symbol in EDGE_CASE_SYMBOLS)
    yield from (
        make_trade(n, ms, symbol="OLDUSDT") for n, ms in enumerate([-1_500, -1, 2_000])
    )
    yield make_trade(1, None, symbol="TIMELESSUSDT", file_date=MAY_1)
    yield make_trade(1, NOON, symbol="MOVERUSDT")


def _trade_lines(_: random.Random) -> Iterator[dict]:
    valid_line = make_trade_line(50, NOON)
    lines = [
        None,
        "",
        "  ",
        "\t",
        valid_line,
        valid_line,
        f"{valid_line},9",
        valid_line.rsplit(",", 1)[0],
        valid_line[:9],
        valid_line * 200,
    ]
    lines += [
        valid_line.replace(",", " , ").lower(),
        make_trade_line(50, NOON, quantity=3),
        "id,price,quantity,a,b,time,c,d",
    ]
    prices = [
        "",
        "+1.",
        ".5",
        "1E-2",
        "1e999",
        "-0",
        "0",
        ".",
        "1d",
        "NaN",
        "Infinity",
        "0x1p3",
        "1 1",
        "١",
        "1\n",
    ]
    lines += [make_trade_line(60 + n, NOON, price) for n, price in enumerate(prices)]
    lines += [
        make_trade_line(90, time)
        for time in ["", f"+0{NOON}", f"{NOON}.0", 2**63, -(2**63), NOON + DAY, "1\t"]
    ]
    lines += [
        make_trade_line(91, NOON, side=side) for side in ["TRUE", "fAlSe", "", "1", "t"]
    ]
    lines += [make_trade_line(trade_id, NOON) for trade_id in ["", "", "x", 2**63]]
    lines += [make_trade_line(2, MIDNIGHTS[1], 4, 1, "False")]
    yield from (
        {"symbol": "AAAUSDT", "file_date": MAY_1, "csv_line": line} for line in lines
    )
    yield from (
        {"symbol": symbol, "file_date": MAY_1, "csv_line": make_trade_line(1, NOON)}
        for symbol in EDGE_CASE_SYMBOLS * 2
    )
    yield {
        "symbol": "MOVERUSDT",
        "file_date": MAY_2,
        "csv_line": make_trade_line(1, NOON + DAY),
    }


def _trade_archives(_: random.Random) -> Iterator[dict]:
    lines = [
        make_trade_line(2, NOON + 1),
        make_trade_line(1, NOON, price=""),
        make_trade_line(1, NOON, price=""),
    ]
    text = "\n".join(lines)
    uncompressed_zip = zip_bytes({"a.csv": text}, zipfile.ZIP_STORED)
    contents = {
        "CRLF": zip_bytes(
            {"a.csv": "\r\n \r\n" + "\r\n".join(lines), "notes.txt": "x", "b.CSV": "x"}
        ),
        "LATIN": zip_bytes({"a.csv": text.encode() + b"\xff"}),
        "NONE": zip_bytes({"a.txt": text}),
        "NOMEMBER": zip_bytes({}),
        "TWO": zip_bytes({"a.csv": text, "b/c.csv": text}),
        "NULL": None,
        "NOBYTES": b"",
        "CUT": uncompressed_zip[:-30],
        "CHECKSUM": uncompressed_zip.replace(b"True", b"true", 1),
        "LOCKED": _with_first_member_encrypted(uncompressed_zip),
        "LOCKEDNOTE": _with_first_member_encrypted(
            zip_bytes({"notes.txt": "x", "a.csv": text})
        ),
        "LOCKEDTWIN": _with_first_member_encrypted(
            zip_bytes({"b.csv": text, "a.csv": text})
        ),
    }
    yield from (
        make_trade_archive(MAY_1, [], symbol, zip_bytes=content)
        for symbol, content in contents.items()
    )
    yield from (
        make_trade_archive(MAY_1, lines, symbol)
        for symbol in [*EDGE_CASE_SYMBOLS, "ADAUSDT", "BBBUSDT", "MOVERUSDT"]
    )
    yield from (
        make_trade_archive(MAY_1, lines, symbol) for symbol in PATH_UNSAFE_SYMBOLS[:2]
    )
    yield make_trade_archive(
        MAY_1,
        [*lines, *(make_trade_line(1, time) for time in (NOON * 1000, NOON - DAY, -1))],
        "MIXEDDAYS",
    )
    yield make_trade_archive(MAY_1, lines[:1], "ADAUSDT")
    yield make_trade_archive(
        MAY_1, ["header", make_trade_line(1, NOON * 1000), *lines], "BBBUSDT"
    )
    yield make_trade_archive(MAY_1, [], "MOVERUSDT")
    yield make_trade_archive(MAY_2, lines, "ADAUSDT")
    yield from (make_trade_archive(MAY_2, [], symbol) for symbol in EDGE_CASE_SYMBOLS)


def _with_first_member_encrypted(content: bytes) -> bytes:
    flags_offset = content.index(b"PK\x01\x02") + 8
    return (
        content[:flags_offset]
        + bytes([content[flags_offset] | 1])
        + content[flags_offset + 1 :]
    )


def _backfill_requests(chance: random.Random) -> Iterator[dict]:
    partitions = [(row["symbol"], row["file_date"]) for row in _trade_archives(chance)]
    for symbol, day in [
        *partitions,
        ("ADAUSDT ", MAY_1),
        ("ADAUSDT", APRIL_30),
        (None, MAY_1),
        ("ADAUSDT", None),
    ]:
        yield {
            "symbol": symbol,
            "file_date": day,
            "force_overwrite": chance.choice([None, False]),
        }
    yield {"symbol": "ADAUSDT", "file_date": MAY_1, "force_overwrite": True}


def _lake_objects(chance: random.Random) -> Iterator[dict]:
    prefixes = [
        "raw/klines/symbol={}/interval=1m",
        "targets/forward_returns/symbol={}/interval=1m",
    ]
    days = [APRIL_30 + timedelta(offset) for offset in range(-3, 4)] + [
        date(2020, 1, 31),
        date(2020, 2, 1),
    ]
    days += [
        date(2026, 2, 1),
        date(2026, 2, 2),
        "2022-02-30",
        "0000-01-01",
        "2022-5-01",
        "２０２２-05-01",
    ]
    keys = [
        f"{prefix.format(symbol)}/date={day}/data.parquet"
        for prefix in [*prefixes, "raw/aggTrades/symbol={}", "raw/klines/symbol={}"]
        for symbol in ["ADAUSDT", "BBBUSDT", *EDGE_CASE_SYMBOLS]
        for day in days
    ]
    for key in keys:
        key = chance.choice(
            [key] * 6
            + [f"{key}\n", f"{key}.tmp", f"backup/{key}", key.replace("data.", "Data.")]
        )
        yield {
            "object_key": key,
            "size_bytes": 0,
            "modified_at": datetime(2022, 6, chance.randint(1, 3)),
        }


def _snapshot_pages(chance: random.Random) -> Iterator[dict]:
    weeks = [
        f"{APRIL_30 + timedelta(weeks=week):%Y%m%d}"
        for week in (-7, -6, -5, -3, -2, -1, 0)
    ]
    names = ['a "b", c', " padded ", "two\nlines", "back\\slash", "币 🚀", "", None]
    for week in [
        *weeks,
        "20200201",
        "20260131",
        "20260207",
        "20220429",
        "2022-04-30",
        "20220231",
    ]:
        symbols = chance.sample(
            ["ADA", "ADA", "BBB", "CCC", "DDD", "ada", "ADA ", None], 6
        )
        coins = [
            coin(
                s, chance.randint(7, 23), chance.uniform(1, 3), chance.uniform(1e3, 1e9)
            )
            for s in symbols
        ]
        yield make_snapshot_page(
            week,
            [
                7,
                None,
                "x",
                [],
                {"quote": {"USD": None}},
                {"quote": 1},
                {"quote": {"USD": {}}},
                *coins,
            ],
        )
        values = [None, "n/a", "12", " 3.0", 4.5, 0, -1, True, [1], {}, "NaN", "1d"]
        edge_case_coins = [
            coin(s, *chance.choices(values, k=3), name=chance.choice(names))
            for s in ("ADA", "EEE", "EEE", "FFF")
        ]
        yield make_snapshot_page(week, edge_case_coins, page_no=2)
    payloads = [
        "",
        "[]",
        "{",
        "{} x",
        '{"props": null}',
        '{"props": []}',
        "{}",
        '{"props": {}}',
        "{'props': {}}",
    ]
    states = [
        None,
        False,
        0,
        "",
        [],
        {},
        True,
        1,
        {"a": 1},
        " ",
        "{",
        "{} x",
        "{}",
        "null",
        "0",
        '"text"',
    ]
    states += [
        make_state_json(listing)
        for listing in (None, 1, False, "text", {"a": coin("ADA", 1)}, [])
    ]
    for page_no, payload in enumerate(
        [*payloads, *map(document_json, states)], start=3
    ):
        yield make_snapshot_page(weeks[0], page_no=page_no, html=script_html(payload))
    yield make_snapshot_page(weeks[1], status_code=None)
    yield make_snapshot_page(weeks[2], page_no=2, status_code=503)
    yield make_snapshot_page(weeks[3], page_no=3, html=None)
    yield make_snapshot_page(
        weeks[4], page_no=3, html='<script data-id="__NEXT_DATA__">{}</script>'
    )


def _mirror_objects(_: random.Random) -> Iterator[dict]:
    sizes = {
        "A": {0: 100, 1: 24, 2: 100, 7: 25, 8: 0, 20: 1},
        "ALONE": {0: -1},
        "HUGE": {0: 2**62, 1: 1, 2: 2**62},
    }
    for symbol, sizes_by_day in sizes.items():
        for day_offset, size in sizes_by_day.items():
            key = f"raw/aggTrades/symbol={symbol}/date={MAY_1 + timedelta(day_offset)}/data.parquet"
            for object_key in (key, f"{key}.tmp"):
                yield {
                    "object_key": object_key,
                    "size_bytes": size,
                    "modified_at": datetime(2022, 6, 1),
                }


def _build_target_file_contents() -> dict[str, bytes]:
    """Build a forward-returns file per symbol, based on closes of 1 and 2 before midnight and 4 at midnight."""

    def make_file(
        first_time: int | None = MIDNIGHTS[2] - 2 * MINUTE,
        dtype: str = "float32",
        **overrides,
    ) -> bytes:
        defaults = {f"return_{h}m": [-0.0, 0.0] for h in range(1, 121)} | {
            "return_1m": [1, 1],
            "return_2m": [3, 0],
        }
        columns = {
            name: pa.array(values, dtype)
            for name, values in (defaults | overrides).items()
        }
        return make_parquet_bytes(
            open_time=[first_time, MIDNIGHTS[2] - MINUTE], **columns
        )

    return {
        **dict.fromkeys(["SOUND", "ORPHAN", "OFFMINUTE"], make_file()),
        "CUT": make_file()[:-9],
        "NOBYTES": b"",
        "DOUBLES": make_file(dtype="float64"),
        "EXTRA": make_file(note=[0, 0]),
        "SHIFTED": make_file(first_time=None),
        "STALE": make_file(return_1m=[1, 0], return_2m=[0, 0]),
        "X:HOLES": make_file(return_7m=[0, None], return_8m=[0, math.nan]),
        "EMPTIED": make_file(),
    }


def _target_klines(_: random.Random) -> Iterator[dict]:
    for symbol in sorted(
        {*_build_target_file_contents(), "MISSING"} - {"ORPHAN", "EMPTIED"}
    ):
        yield from (
            make_kline(MIDNIGHTS[2] + offset * MINUTE, 4.0 * 2**offset, symbol)
            for offset in (-2, -1, 0)
        )
    yield make_kline(NOON + 1, 1.0, "OFFMINUTE")
    yield make_kline(None, 1.0, "EMPTIED", file_date=MAY_1)


def _target_files(_: random.Random) -> Iterator[dict]:
    for symbol, content in _build_target_file_contents().items():
        key = f"targets/forward_returns/symbol={symbol}/interval=1m/date={MAY_1}/data.parquet"
        yield {"object_key": f"research/{key}", "file_bytes": content}
        yield from (
            {"object_key": invalid_key, "file_bytes": b"stray"}
            for invalid_key in (key, f"research/{key}.bak")
        )
