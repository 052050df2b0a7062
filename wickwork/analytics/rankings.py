"""Statistics for the weekly coin rankings.

A listing is one coin entry on one page and may be a duplicate. Deduplication keeps a symbol's best-ranked
listing per snapshot, leaving at most one row per symbol and date, so window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    explode,
    first,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    product,
    sequence,
    struct,
    unix_date,
    when,
)

from wickwork.functions.keys import SYMBOL_DAY_KEYS
from wickwork.functions.numbers import is_positive, simple_return, sum_where
from wickwork.functions.times import compact_date, parse_compact_date, utc_date
from wickwork.operators.medians import median_from_counts, with_positions
from wickwork.operators.returns import observed_returns
from wickwork.operators.sequences import merge_spans
from wickwork.operators.shaping import join_summary
from wickwork.session import checkpoint

DEFAULT_COIN = "ADA"
QUOTE_CURRENCY = "USDT"
TOP_RANKS = (10, 20)

_WEEK_DAYS = 7


def rank_band(rank: Column) -> Column:
    """Bucket a rank into ``top10``, ``top20`` or ``rest``. A null rank returns null."""
    return coalesce(
        *(when(rank <= n, f"top{n}") for n in TOP_RANKS), when(rank.isNotNull(), "rest")
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep each symbol's best-ranked listing per snapshot and add the snapshot's epoch ``day``."""
    best_listing = F.min(struct("rank", "page_no", "pos", "price", "market_cap")).alias(
        "best"
    )
    deduplicated = (
        listings.dropna(subset=["symbol", "rank"])
        .groupBy("snapshot_date", "symbol")
        .agg(best_listing)
    )
    day = unix_date(parse_compact_date("snapshot_date")).alias("day")
    return deduplicated.select(
        "snapshot_date", day, "symbol", "best.rank", "best.price", "best.market_cap"
    )


def rank_summary(
    listings: DataFrame, top_ranks: Sequence[int] = TOP_RANKS
) -> DataFrame:
    """Return each symbol's observation count, best, worst and exact median rank, and top-N percentages.

    Listings with a null rank count as observations, so they lower the percentages.
    """
    counts = (
        listings.filter(col("symbol").isNotNull()).groupBy("symbol", "rank").count()
    )
    observations = F.sum("count")
    shares = {
        n: sum_where(col("rank") <= n, "count") / observations * 100 for n in top_ranks
    }
    return (
        with_positions(counts, ["symbol"], "rank")
        .groupBy("symbol")
        .agg(
            observations.alias("observations"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
            median_from_counts("rank").alias("median_rank"),
            *(share.alias(f"top{n}_share") for n, share in shares.items()),
        )
    )


def weekly_changes(listings: DataFrame) -> DataFrame:
    """Compute week-over-week rank changes and one- and four-week forward returns per symbol and snapshot."""
    price = when(is_positive("price"), col("price"))
    previous_rank = _lead_by_weeks(col("rank"), -1)
    return deduplicate_listings(listings).select(
        "snapshot_date",
        "symbol",
        "rank",
        previous_rank.alias("previous_rank"),
        (previous_rank - col("rank")).alias("places_gained"),
        *(
            simple_return(price, _lead_by_weeks(price, weeks)).alias(f"return_{weeks}w")
            for weeks in (1, 4)
        ),
    )


def band_history(listings: DataFrame) -> DataFrame:
    """Merge each symbol's consecutive weeks in the same band into validity ranges (SCD Type 2)."""
    weekly_ranks = checkpoint(deduplicate_listings(listings))
    day = col("day")
    spans = weekly_ranks.withColumns(
        {"band": rank_band(col("rank")), "start": day, "end": day, "weeks": lit(1)}
    )
    return merge_spans(
        spans, ["symbol", "band"], _WEEK_DAYS, {"weeks": F.sum, "rank": F.min}
    ).select(
        "symbol",
        compact_date(date_from_unix_date("start")).alias("first_snapshot"),
        compact_date(date_from_unix_date("end")).alias("last_snapshot"),
        "band",
        "weeks",
        col("rank").alias("best_rank"),
        (col("end") == weekly_ranks.agg(F.max(day)).scalar()).alias("is_current"),
    )


def band_transitions(
    listings: DataFrame, weeks_ahead: Sequence[int] = (1, 4)
) -> DataFrame:
    """Compute transition counts and probabilities between rank bands, including exits from the ranking."""
    bands = checkpoint(
        deduplicate_listings(listings).select(
            "symbol", "day", rank_band(col("rank")).alias("from_band")
        )
    )
    outcomes = [
        struct(
            lit(weeks).alias("weeks_ahead"),
            (col("day") + weeks * _WEEK_DAYS).alias("day"),
            coalesce(_lead_by_weeks(col("from_band"), weeks), lit("unlisted")).alias(
                "to_band"
            ),
        )
        for weeks in weeks_ahead
    ]
    transition_keys = ["weeks_ahead", "from_band", "to_band"]
    transitions = bands.withColumn("outcomes", array(*outcomes)).select(
        "from_band", inline("outcomes")
    )
    observed = (
        transitions.groupBy(*transition_keys, "day")
        .count()
        .join(bands.select("day").distinct(), "day")
    )
    transition_counts = observed.groupBy(transition_keys).agg(
        F.sum("count").alias("moves")
    )
    from_band_total = F.sum("moves").over(
        Window.partitionBy("weeks_ahead", "from_band")
    )
    return transition_counts.withColumn("probability", col("moves") / from_band_total)


def market_concentration(listings: DataFrame) -> DataFrame:
    """Compute each snapshot's total market cap, top-coin weights and Herfindahl index."""
    market_cap = col("market_cap")
    total = F.sum(market_cap)
    return (
        listings.filter(is_positive(market_cap))
        .withColumn(
            "weight", market_cap / total.over(Window.partitionBy("snapshot_date"))
        )
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("coins"),
            total.alias("total_market_cap"),
            (F.max(market_cap) / total).alias("largest_weight"),
            *(
                (sum_where(col("rank") <= n, market_cap) / total).alias(
                    f"top{n}_weight"
                )
                for n in TOP_RANKS
            ),
            F.sum(col("weight") * col("weight")).alias("herfindahl"),
        )
    )


def name_conflicts(listings: DataFrame) -> DataFrame:
    """For symbols with multiple names, list each name and count the weeks it overlapped with another."""
    keys = ["symbol", "snapshot_date"]
    distinct_names = checkpoint(listings.select(*keys, "name").dropna().distinct())
    name_bounds = distinct_names.groupBy(keys).agg(
        F.min("name").alias("least"), F.max("name").alias("greatest")
    )
    symbol_window = Window.partitionBy("symbol")
    conflicts = name_bounds.select(
        *keys,
        (col("least") < col("greatest")).alias("shared"),
        (
            F.min("least").over(symbol_window) < F.max("greatest").over(symbol_window)
        ).alias("contested"),
    ).filter("contested")
    return (
        join_summary(distinct_names, conflicts, keys, spread_by="name")
        .groupBy("symbol", "name")
        .agg(
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            count("*").alias("weeks"),
            count_if("shared").alias("shared_weeks"),
        )
    )


def value_weighted_index(
    listings: DataFrame, top_n: int = 20, base_level: float = 100.0
) -> DataFrame:
    """Build a market-cap-weighted index of the ``top_n`` coins by published rank, rebalanced at every snapshot.

    The two unpartitioned windows run over only one row per snapshot date.
    """
    quotes = checkpoint(
        deduplicate_listings(listings).filter(
            is_positive("price") & is_positive("market_cap")
        )
    )
    window = Window.orderBy("snapshot_date")
    dates = (
        quotes.select("snapshot_date")
        .distinct()
        .withColumn("previous_date", lag("snapshot_date").over(window))
    )

    previous = lag(struct("snapshot_date", "rank", "price", "market_cap")).over(
        window.partitionBy("symbol")
    )
    constituents = quotes.withColumn("previous", previous).filter(
        col("previous.rank") <= top_n
    )
    weight = col("previous.market_cap")
    periods = constituents.groupBy(
        "snapshot_date", col("previous.snapshot_date").alias("previous_date")
    ).agg(
        count("*").alias("members"),
        (
            F.sum(weight * simple_return("previous.price", "price")) / F.sum(weight)
        ).alias("period_return"),
    )
    returns = (
        dates.join(periods, ["snapshot_date", "previous_date"], "left")
        .drop("previous_date")
        .fillna(0)
    )
    return returns.withColumn(
        "index_level", base_level * product(1 + col("period_return")).over(window)
    )


def returns_by_band(
    prices: DataFrame, listings: DataFrame, horizon: int = 60, max_age_days: int = 14
) -> DataFrame:
    """Compute mean returns per day and rank band, using only earlier snapshots to avoid look-ahead bias."""
    ranks = (
        listings.groupBy("snapshot_date", "symbol")
        .agg(F.min("rank").alias("rank"))
        .dropna()
    )
    snapshot_date = parse_compact_date("snapshot_date")
    daily = ranks.withColumn(
        "file_date", explode(sequence(snapshot_date + 1, snapshot_date + max_age_days))
    )
    bands = daily.groupBy(_pair_symbol(), "file_date").agg(
        rank_band(max_by("rank", "snapshot_date")).alias("band")
    )
    daily_totals = (
        observed_returns(prices, [horizon])
        .groupBy(SYMBOL_DAY_KEYS)
        .agg(
            count("*").alias("returns"),
            F.sum("forward_return").alias("net"),
            F.sum(F.abs("forward_return")).alias("gross"),
        )
    )
    observations = F.sum("returns")
    return (
        daily_totals.join(bands.hint("merge"), SYMBOL_DAY_KEYS, "left")
        .fillna({"band": "unranked"})
        .groupBy("file_date", "band")
        .agg(
            count("*").alias("symbols"),
            observations.alias("observations"),
            (F.sum("net") / observations).alias("mean_return"),
            (F.sum("gross") / observations).alias("mean_abs_return"),
        )
    )


def rank_coverage(listings: DataFrame) -> DataFrame:
    """Count missing and duplicate ranks per snapshot, from 1 to the snapshot's maximum rank.

    Missing ranks indicate that a page or coin was lost even though no fetch failed.
    """
    rank = when(col("rank") >= 1, col("rank")).alias("rank")
    rank_counts = listings.groupBy("snapshot_date", rank).count()
    return rank_counts.groupBy("snapshot_date").agg(
        F.sum("count").alias("listings"),
        sum_where(col("rank").isNull(), "count").alias("unranked"),
        F.max("rank").alias("worst_rank"),
        (coalesce(F.max("rank"), lit(0)) - count("rank")).alias("missing_ranks"),
        count_if(col("rank").isNotNull() & (col("count") > 1)).alias("shared_ranks"),
    )


def reconcile_quotes(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each deduplicated listing's price with its trading pair's range of closes on the snapshot date.

    ``deviation`` is 0 inside the range, otherwise the relative distance from the nearest bound. A large
    deviation suggests that the ticker refers to different coins in the ranking and on the exchange.
    """
    close_ranges = prices.groupBy(
        "symbol", utc_date("open_time").alias("file_date")
    ).agg(F.min("close").alias("lowest_close"), F.max("close").alias("highest_close"))
    file_date = parse_compact_date("snapshot_date").alias("file_date")
    quotes = (
        deduplicate_listings(listings)
        .filter(is_positive("price"))
        .select(_pair_symbol(), file_date, "rank", "price")
    )
    clamped_price = least(greatest("price", "lowest_close"), "highest_close")
    return quotes.join(close_ranges, SYMBOL_DAY_KEYS).withColumn(
        "deviation", simple_return(clamped_price, "price")
    )


def _pair_symbol() -> Column:
    """Return the exchange's trading pair symbol for the row's coin."""
    return concat("symbol", lit(QUOTE_CURRENCY)).alias("symbol")


def _lead_by_weeks(value: Column, weeks: int) -> Column:
    """Return ``value`` from the symbol's row exactly ``weeks`` weeks later, or null if that row is missing."""
    days = weeks * _WEEK_DAYS
    return first(value).over(
        Window.partitionBy("symbol").orderBy("day").rangeBetween(days, days)
    )
