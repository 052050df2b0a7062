"""Catalog of stored, missing and stale daily files, built from the bucket's object listing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    lead,
    lit,
    shiftright,
    sort_array,
    unix_date,
    when,
)

from wickwork.functions.keys import (
    KLINES_PREFIX,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SYMBOL_DAY_KEYS,
    TARGETS_PREFIX,
    TRADES_PREFIX,
    day_object_key,
    strip_key_prefix,
    parse_day_key,
)
from wickwork.operators.shaping import evaluate_once

_PREFIXES = {
    "klines": KLINES_PREFIX,
    "trades": TRADES_PREFIX,
    "targets": TARGETS_PREFIX,
}


@dataclass(frozen=True)
class Selection:
    """Series and date filters for a run. ``None`` disables a filter; both dates are inclusive."""

    symbols: Sequence[str] | None = None
    interval: str | None = None
    start_date: date | None = None
    end_date: date | None = None

    def __post_init__(self) -> None:
        if isinstance(self.symbols, str):
            raise TypeError("symbols must be a list of symbols, not one string")
        if (self.start_date or date.min) > (self.end_date or date.max):
            raise ValueError(
                f"The start date {self.start_date} is after the end date {self.end_date}"
            )

    def has_series(self) -> Column:
        """Return a predicate that matches the selected symbols and interval."""
        has_symbol = (
            lit(True)
            if self.symbols is None
            else col("symbol").isin(list(self.symbols))
        )
        return (
            has_symbol
            if self.interval is None
            else has_symbol & (col("bar_interval") == self.interval)
        )

    def has_day(self) -> Column:
        """Return a predicate that matches the selected series and ``file_date`` range."""
        predicate = self.has_series()
        if self.start_date is not None:
            predicate &= col("file_date") >= self.start_date
        if self.end_date is not None:
            predicate &= col("file_date") <= self.end_date
        return predicate


def build_catalog(listing: DataFrame) -> DataFrame:
    """Parse each data file's object key into its ``dataset``, series and date. Other keys are dropped."""
    relative_keys = {
        dataset: strip_key_prefix("object_key", prefix)
        for dataset, prefix in _PREFIXES.items()
    }
    with_dataset = evaluate_once(
        listing,
        dataset=coalesce(
            *(when(key.isNotNull(), dataset) for dataset, key in relative_keys.items())
        ),
        relative_key=coalesce(*relative_keys.values()),
    )
    trade_fields = parse_day_key("relative_key", with_interval=False)
    series_fields = parse_day_key("relative_key")
    is_trades = col("dataset") == "trades"
    key_cols = {
        name: when(is_trades, trade_fields[name]).otherwise(series_fields[name])
        for name in SERIES_DAY_KEYS
    }
    return (
        evaluate_once(with_dataset, **key_cols)
        .filter(col("file_date").isNotNull())
        .drop("relative_key")
    )


def with_membership(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``others`` has a row with the same join keys.

    ``others`` is never broadcast: it is often a directory listing, whose size Spark cannot estimate.
    """
    lookup = others.select(*keys).distinct().withColumn(name, lit(True)).hint("merge")
    return rows.join(lookup, list(keys), "left").select(
        *rows.columns, col(name).isNotNull().alias(name)
    )


def series_coverage(catalog: DataFrame) -> DataFrame:
    """Return each stored series' date range, the fraction of that range with a file, and its total size."""
    first_day = F.min("file_date")
    last_day = F.max("file_date")
    return catalog.groupBy("dataset", *SERIES_KEYS).agg(
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        F.count("*").alias("stored_days"),
        (F.count("*") / (datediff(last_day, first_day) + 1)).alias("coverage"),
        F.sum("size_bytes").alias("size_bytes"),
    )


def candle_days_without_trades(catalog: DataFrame) -> DataFrame:
    """Return the days when a symbol has candles at any interval, implying it was traded, but no trade file."""
    has_dataset = {
        dataset: bool_or(col("dataset") == dataset) for dataset in ("klines", "trades")
    }
    days = catalog.groupBy(SYMBOL_DAY_KEYS).agg(
        (has_dataset["klines"] & ~has_dataset["trades"]).alias("is_missing")
    )
    return days.filter("is_missing").select(SYMBOL_DAY_KEYS)


def find_missing_ranges(catalog: DataFrame) -> DataFrame:
    """Return the missing date ranges between stored days. Assumes each series has one row per day."""
    next_date = lead("file_date").over(
        Window.partitionBy("dataset", *SERIES_KEYS).orderBy("file_date")
    )
    gaps = catalog.withColumn("following", next_date).select(
        "dataset",
        *SERIES_KEYS,
        date_add("file_date", 1).alias("first_missing"),
        date_sub("following", 1).alias("last_missing"),
        (datediff("following", "file_date") - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def undersized_files(
    catalog: DataFrame, window_days: int = 7, min_size_ratio: float = 0.25
) -> DataFrame:
    """Return the files that are ``empty`` or ``small``.

    A file is small if it is below ``min_size_ratio`` times the median size of the other files in
    its series within ``window_days`` before or after it.
    """
    series_window = Window.partitionBy("dataset", *SERIES_KEYS).orderBy(
        unix_date("file_date")
    )
    neighbour_sizes = [
        collect_list("size_bytes").over(series_window.rangeBetween(*frame))
        for frame in ((-window_days, -1), (1, window_days))
    ]
    count = F.size("around")
    size = col("size_bytes")
    middle_values = [
        get("around", shiftright(position, 1)).cast("double")
        for position in (count - 1, count)
    ]
    median = (middle_values[0] + middle_values[1]) / 2
    reason = when(size <= 0, "empty").when(size < min_size_ratio * median, "small")
    files = catalog.withColumn("around", sort_array(concat(*neighbour_sizes)))
    files = files.withColumns(
        {"neighbours": count, "median_bytes": median, "reason": reason}
    ).dropna(subset="reason")
    return files.select(
        "object_key",
        "dataset",
        *SERIES_DAY_KEYS,
        size,
        "neighbours",
        "median_bytes",
        "reason",
    )


def pending_target_days(catalog: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected candle days with no returns file, flagging whether the look-ahead day is stored."""
    is_pending = (
        col("source_at").isNotNull() & col("target_at").isNull() & selection.has_day()
    )
    return (
        _write_times(catalog)
        .filter(is_pending)
        .select(
            *SERIES_DAY_KEYS,
            day_object_key(KLINES_PREFIX).alias("source_key"),
            day_object_key(TARGETS_PREFIX).alias("target_key"),
            col("successor_at").isNotNull().alias("has_next_day"),
        )
    )


def stale_target_days(catalog: DataFrame) -> DataFrame:
    """Return the days whose returns file has no source or is older than one of its input files."""
    reason = (
        when(col("source_at").isNull(), "orphan")
        .when(col("source_at") > col("target_at"), "source_newer")
        .when(col("successor_at") > col("target_at"), "next_day_newer")
    )
    stale = _write_times(catalog).filter(
        col("target_at").isNotNull() & reason.isNotNull()
    )
    return stale.select(
        *SERIES_DAY_KEYS,
        day_object_key(TARGETS_PREFIX).alias("target_key"),
        reason.alias("reason"),
    )


def _write_times(catalog: DataFrame) -> DataFrame:
    """Return the modification times of the returns, candles and next-day candles for each series and day."""
    is_source = col("dataset") == "klines"
    roles = when(is_source, lit(["source", "successor"])).when(
        col("dataset") == "targets", lit(["target"])
    )
    target_date = date_sub("file_date", (col("role") == "successor").cast("int"))
    modified_times = [
        F.max(when(col("role") == role, col("modified_at"))).alias(f"{role}_at")
        for role in ("target", "source", "successor")
    ]
    return (
        catalog.withColumn("role", explode(roles))
        .groupBy(*SERIES_KEYS, target_date.alias("file_date"))
        .agg(*modified_times)
    )
