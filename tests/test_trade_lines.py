"""Fuzz tests for strict trade line parsing, using synthetic input made by randomly corrupting valid lines."""

import random

from tests import brute_force
from tests.building import to_epoch_ms, day_of, make_raw_df, make_trade_line
from tests.comparing import collect_sorted_rows
from wickwork.operators.trades import TRADE_VALUES, parse_trade_lines

NOON = to_epoch_ms("2024-01-01T12:00")
NOISE_FRAGMENTS = [
    *'0123456789+-.eE, dfxL_\t\r\n"\x00\u00a0\u0661\u017f',
    "",
    "",
    "NaN",
    "e400",
]


def corrupt_line(line, rng):
    for _ in range(rng.randint(0, 3)):
        position = rng.randrange(len(line))
        line = (
            line[:position]
            + rng.choice(NOISE_FRAGMENTS)
            + line[position + rng.randint(0, 2) :]
        )
    return line


def test_parsing_corrupted_lines_matches_reference_parser(spark):
    rng, day = random.Random(11), day_of(NOON)
    lines = [
        corrupt_line(make_trade_line(7, NOON, 12.25, 0.5, "False"), rng)
        for _ in range(20_000)
    ]
    lines_df = make_raw_df(
        spark,
        "trade_lines",
        [{"symbol": "AAAUSDT", "file_date": day, "csv_line": line} for line in lines],
    )

    parsed = collect_sorted_rows(
        parse_trade_lines(lines_df), "line_id", "status", *TRADE_VALUES
    )
    assert {row[1] for row in parsed} == {
        "ok",
        "bad_shape",
        "bad_time",
        "bad_number",
        "bad_side",
        "wrong_date",
    }
    for line, (_, status, *values) in zip(lines, parsed, strict=True):
        normalized_status = "bad_line" if status.startswith("bad_") else status
        assert (
            normalized_status,
            tuple(values) if status == "ok" else None,
        ) == brute_force.validate_trade_line(line, day), repr(line)
