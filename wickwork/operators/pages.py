"""Parse fetched ranking pages into a table of coin listings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lit,
    posexplode,
    row_number,
    try_variant_get,
    when,
)

from wickwork.functions.keys import RANKINGS_BASE_URL, snapshot_url
from wickwork.functions.markup import (
    is_json_array,
    is_json_object,
    is_json_string,
    json_field,
    json_integer,
    json_number,
    json_text,
    parse_strict_json,
    extract_script_text,
)
from wickwork.functions.times import compact_date, parse_compact_date
from wickwork.operators.shaping import evaluate_once

PAGE_KEY = ["fetch_id", "snapshot_date", "page_no"]
LISTING_ORDER = ["snapshot_date", "page_no", "pos"]

# Location of the listing in a page: a script tag contains JSON with a nested JSON-encoded string.
SCRIPT_ID = "__NEXT_DATA__"
STATE_PATH = "$.props.initialState"
LISTING_PATH = "$.cryptocurrency.listingHistorical.data"

# Maps each listing column to its extractor function and its path in a coin's JSON object.
COIN_FIELDS = {
    "rank": (json_integer, "$.cmcRank"),
    "name": (json_text, "$.name"),
    "symbol": (json_text, "$.symbol"),
    "market_cap": (json_number, "$.quote.USD.marketCap"),
    "price": (json_number, "$.quote.USD.price"),
    "volume24h": (json_number, "$.quote.USD.volume24h"),
    "percent_change_24h": (json_number, "$.quote.USD.percentChange24h"),
    "percent_change_7d": (json_number, "$.quote.USD.percentChange7d"),
    "circulating_supply": (json_number, "$.circulatingSupply"),
}


@dataclass(frozen=True)
class SnapshotCalendar:
    """The snapshot dates: ``start`` and every ``step_days`` after it, up to and including ``end``."""

    start: date = date(2020, 2, 1)
    end: date = date(2026, 2, 1)
    step_days: int = 7

    def dates(self, spark: SparkSession) -> DataFrame:
        """Return one ``snapshot_date`` (``yyyyMMdd``) row per date, or no rows if the start is after the end."""
        offsets = spark.range(
            0, max((self.end - self.start).days + 1, 0), self.step_days, numPartitions=1
        )
        day = date_add(lit(self.start), col("id").cast("int"))
        return offsets.select(compact_date(day).alias("snapshot_date"))

    def holds(self, date_col: str = "snapshot_date") -> Column:
        """Check whether the string in ``date_col`` exactly matches one of the calendar's dates."""
        offset = datediff(parse_compact_date(date_col), lit(self.start))
        return offset.between(0, (self.end - self.start).days) & (
            offset % self.step_days == 0
        )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a ``status`` and, if that is ``ok``, its ``listing`` and coin count (``collected``).

    A malformed page does not affect other pages. This is one narrow stage, so the HTML is never
    shuffled. As a side effect, it allows duplicate JSON keys for the whole session: they are valid
    (the last value wins) and Spark has no per-call option for them.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_ok = col("status") == "ok"
    quotes = try_variant_get(
        "state", LISTING_PATH, "array<struct<quote: struct<USD: struct<>>>>"
    )["quote"]["USD"]
    quote_count = coalesce(array_size(array_compact(quotes)), lit(0))
    return (
        pages.transform(evaluate_once, script=extract_script_text("html", SCRIPT_ID))
        .transform(evaluate_once, document=parse_strict_json("script"))
        .transform(evaluate_once, state_text=json_text("document", STATE_PATH))
        .transform(evaluate_once, state=parse_strict_json("state_text"))
        .transform(evaluate_once, status=_page_status())
        .select(
            *PAGE_KEY,
            "status",
            when(is_ok, quote_count).cast("bigint").alias("collected"),
            when(is_ok, json_field("state", LISTING_PATH)).alias("listing"),
        )
    )


def get_latest_pages(
    pages: DataFrame, calendar: SnapshotCalendar = SnapshotCalendar()
) -> DataFrame:
    """Return the decoded latest fetch of each page on the calendar, even if it failed and an earlier one succeeded."""
    newest_first = Window.partitionBy("snapshot_date", "page_no").orderBy(
        desc("fetch_id")
    )
    decoded = decode_pages(pages.filter(calendar.holds()))
    return (
        decoded.withColumn("age", row_number().over(newest_first))
        .filter(col("age") == 1)
        .drop("age")
    )


def explode_listings(decoded: DataFrame) -> DataFrame:
    """Explode decoded pages into one row per coin, without deduplicating.

    Elements without a USD quote are dropped, but ``pos`` still counts them. A field is only extracted
    from the JSON if a downstream step uses it.
    """
    elements = posexplode(col("listing").try_cast("array<variant>")).alias(
        "pos", "coin"
    )
    coins = decoded.select(*PAGE_KEY, elements).filter(
        is_json_object("coin", "$.quote.USD")
    )
    return coins.select(
        *PAGE_KEY,
        "pos",
        *(
            extract("coin", path).alias(name)
            for name, (extract, path) in COIN_FIELDS.items()
        ),
    )


def build_fetch_manifest(
    latest_pages: DataFrame,
    calendar: SnapshotCalendar = SnapshotCalendar(),
    base_url: str = RANKINGS_BASE_URL,
) -> DataFrame:
    """Return each calendar date with its source URL, page and row counts, and whether it needs fetching."""
    page_stats = latest_pages.groupBy("snapshot_date").agg(
        count("*").alias("page_count"),
        count_if(col("status") == "ok").alias("ok_pages"),
        F.sum("collected").alias("listing_rows"),
    )
    dates = calendar.dates(latest_pages.sparkSession).withColumn(
        "source_url", snapshot_url(base_url)
    )
    needs_fetch = (col("page_count") == 0) | (col("ok_pages") < col("page_count"))
    return (
        dates.join(page_stats, "snapshot_date", "left")
        .fillna(0)
        .withColumn("needs_fetch", needs_fetch)
    )


def _page_status() -> Column:
    has_bad_props = json_field("document", "$.props").isNotNull() & ~is_json_object(
        "document", "$.props"
    )
    state_is_string = is_json_string("document", STATE_PATH)
    state_text = col("state_text")
    is_falsy = state_text.rlike(r"\A(false|-?0(\.0)?|\[]|\{})\z")
    state_is_empty = state_text.isNull() | when(
        state_is_string, state_text == ""
    ).otherwise(is_falsy)
    # An object or a string at the listing path is treated as an empty listing.
    has_listing = (
        is_json_array("state", LISTING_PATH)
        | is_json_object("state", LISTING_PATH)
        | is_json_string("state", LISTING_PATH)
    )
    return (
        when(col("status_code").isNull(), "not_fetched")
        .when(col("status_code") != 200, "http_error")
        .when(col("script").isNull(), "no_script")
        .when(~is_json_object("document") | has_bad_props, "bad_json")
        .when(state_is_empty, "empty_state")
        .when(~state_is_string | col("state").isNull(), "bad_state")
        .when(~has_listing, "no_listing")
        .otherwise("ok")
    )
