"""Parsing trade lines and cleaning stored trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, get, lower, size, split, trim, when

from wickwork.functions.numbers import (
    is_false_or_null,
    first_failed_rule,
    is_positive,
    parse_decimal,
    parse_integer,
)
from wickwork.functions.times import MINUTE_MS, floor_time, is_within_day
from wickwork.operators.shaping import evaluate_once

TRADE_KEY = ["symbol", "agg_trade_id"]
TRADE_VALUES = ["transact_time", "price", "quantity", "is_buyer_maker"]
TRADE_COLUMNS = [*TRADE_KEY, "file_date", *TRADE_VALUES]
TRADE_ORDER = ["transact_time", "agg_trade_id"]
IDS_PER_BITMAP = 64

# The fields of a headerless trade line, in order. The last one is optional.
LINE_FIELDS = (
    "agg_trade_id",
    "price",
    "quantity",
    "first_trade_id",
    "last_trade_id",
    "transact_time",
    "is_buyer_maker",
    "is_best_match",
)


def notional() -> Column:
    """Return the trade's notional value in the quote currency."""
    return col("price") * col("quantity")


def is_buy() -> Column:
    """Return whether the taker was the buyer."""
    return ~col("is_buyer_maker")


def trade_minute() -> Column:
    """Truncate the trade time to the minute, aliased as ``open_time``."""
    return floor_time("transact_time", MINUTE_MS).alias("open_time")


def bitmap_start_id() -> Column:
    """Return the first ID in the trade's bucket of 64 consecutive IDs."""
    return col("agg_trade_id").bitwiseAND(-IDS_PER_BITMAP)


def trade_id_bitmap() -> Column:
    """Aggregate an ID bucket into a 64-bit bitmap, with one bit set for each trade ID present."""
    return bit_or(expr(f"shiftleft(1L, int(pmod(agg_trade_id, {IDS_PER_BITMAP})))"))


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Replace ``csv_line`` with a ``status`` and five typed columns, which are null unless the status is ``ok``.

    An invalid line gets the first matching status of ``blank``, ``bad_shape``, ``bad_time``, ``bad_number``,
    ``bad_side`` and ``wrong_date``. An empty price or quantity is allowed and becomes null.
    """

    def get_field(name: str) -> Column:
        return trim(get("fields", LINE_FIELDS.index(name)))

    def is_malformed(name: str) -> Column:
        return (get_field(name) != "") & col(name).isNull()

    side = lower(get_field("is_buyer_maker"))
    parsed_columns = {
        "agg_trade_id": parse_integer(get_field("agg_trade_id")),
        "transact_time": parse_integer(get_field("transact_time")),
        "price": parse_decimal(get_field("price")),
        "quantity": parse_decimal(get_field("quantity")),
        "is_buyer_maker": when(side == "true", True).when(side == "false", False),
    }
    status = (
        when(is_false_or_null(trim("csv_line") != ""), "blank")
        .when(
            ~size("fields").between(len(LINE_FIELDS) - 1, len(LINE_FIELDS)), "bad_shape"
        )
        .when(col("transact_time").isNull(), "bad_time")
        .when(is_malformed("price") | is_malformed("quantity"), "bad_number")
        .when(col("is_buyer_maker").isNull(), "bad_side")
        .when(~is_within_day("transact_time"), "wrong_date")
        .otherwise("ok")
    )
    split_lines = lines.withColumn("fields", split("csv_line", ","))
    validated_lines = evaluate_once(split_lines, **parsed_columns).withColumn(
        "status", status
    )
    passthrough_columns = [name for name in lines.columns if name != "csv_line"]
    value_columns = [
        when(col("status") == "ok", col(name)).alias(name) for name in parsed_columns
    ]
    return validated_lines.select(*passthrough_columns, "status", *value_columns)


def extract_line_time(line_column: str) -> Column:
    """Extract ``transact_time`` from a CSV line without validating the rest of the line."""
    return parse_integer(
        get(split(line_column, ","), LINE_FIELDS.index("transact_time"))
    )


def _trade_rules() -> dict[str, Column]:
    return {
        "null_time": col("transact_time").isNotNull(),
        "wrong_date": is_within_day("transact_time"),
        "bad_price": is_positive("price"),
        "bad_quantity": is_positive("quantity"),
        "null_side": col("is_buyer_maker").isNotNull(),
        "null_id": col("symbol").isNotNull() & col("agg_trade_id").isNotNull(),
    }


def trade_rejection_reason() -> Column:
    """Return the first validation rule that a trade fails, or null if it is valid."""
    return first_failed_rule(_trade_rules())


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades that fall within their file date and have a key, a side, and a positive price and quantity."""
    for rule in _trade_rules().values():
        trades = trades.filter(rule)
    return trades.select(TRADE_COLUMNS)


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Return the distinct valid trades. Replays are exact duplicates, so they are combined before the shuffle."""
    return filter_valid_trades(trades).distinct()
