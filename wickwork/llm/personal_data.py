"""Detect personal data (PII) by bootstrapping from identifiers that can be validated.

Email addresses, IP addresses, card numbers and phone numbers are the seeds, and the words around them
are context patterns. Patterns and candidate identifiers form a bipartite graph that is scored
iteratively, as in Agichtein and Gravano's Snowball (2000): patterns are scored from the values they
surround, and values from the trusted patterns around them. Each iteration can therefore reach values
and patterns not directly linked to a seed. All logic is implemented as Spark SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode,
    inline,
    length,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from wickwork.llm.documents import text_or_empty
from wickwork.operators.shaping import evaluate_once
from wickwork.operators.shaping import join_lookup
from wickwork.session import ScratchDirectory, materialize

SEED_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"
_KINDS = (*SEED_KINDS, LEARNED_KIND)

# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear-time
# and prevent stack overflows on arbitrarily long runs of letters or digits.
_PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    LEARNED_KIND: (
        r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._/@-])(?=(?:[._/-]?[A-Za-z]++)*+(?:[._/-]?[0-9]|@[A-Za-z0-9]))"
        r"[A-Za-z0-9]++(?:[._/@-][A-Za-z0-9]++)*+"
    ),
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DATE_OR_DECIMAL = r"^(?:[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}|[0-9]+\.[0-9]+)$"
_IDENTIFIER_LENGTHS = 6, 256
_CONTEXT_CHARACTERS = 48


class PersonalData(NamedTuple):
    """``documents`` holds each row's ``doc_id`` and ``spans``; ``patterns`` holds the trusted patterns' scores."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = 0.6,
    min_support: int = 3,
    turns: int = 3,
    decay: float = 0.95,
) -> PersonalData:
    """Return the PII spans in the full ``text`` of each document, along with the learned patterns.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``value`` and a
    ``confidence``. Spans are sorted by start, then kind. Seeds are the leftmost matches of their
    kind that pass validation; seeds of different kinds may overlap. Learned spans never overlap a
    seed. They are values containing a digit or ``@``, excluding dates and decimals, that occur in a
    trusted pattern somewhere in the corpus.

    A pattern is trusted if it surrounds at least ``min_support`` known identifiers and the mean
    confidence of all its values is at least ``min_confidence``. Duplicate values count once.
    Each hop from the seeds multiplies the confidence by ``decay`` to prevent semantic drift.

    Null or empty text has no spans, and there is no limit on text length. Every input row produces
    an output row, including duplicates and rows with a null id. Empty input gives an empty result,
    and other columns are ignored.
    """
    if turns < 1:
        raise ValueError("Bootstrapping takes at least one turn")
    with ScratchDirectory(docs.sparkSession, "personal-data") as scratch:
        matches = scratch.store(_extract_matches(docs))
        mentions = scratch.store(_extract_mentions(matches))
        edges = scratch.store(
            mentions.select("value", explode("patterns").alias("pattern")).distinct()
        )
        seeds = mentions.filter("is_seed").select("value", lit(1.0).alias("confidence"))
        known_values, known_count = scratch.store(seeds.distinct()), None
        for _ in range(turns):
            patterns = scratch.store(
                _select_trusted_patterns(
                    edges, known_values, min_confidence, min_support
                )
            )
            scored_values = _score_candidate_values(edges, patterns, decay).union(seeds)
            known_values = scratch.store(
                scored_values.groupBy("value").agg(
                    F.max("confidence").alias("confidence")
                )
            )
            previous_count, known_count = known_count, known_values.count()
            if known_count == previous_count:
                break

        kind = array(*map(lit, _KINDS))[col("kind")].alias("kind")
        span = struct(
            "start",
            "kind",
            struct(kind, "start", "end", "value", "confidence").alias("span"),
        )
        spans = join_lookup(mentions, known_values, ["value"]).groupBy("row")
        spans = spans.agg(sort_array(collect_list(span))["span"].alias("spans"))
        documents = matches.join(spans, "row", "left").select(
            "doc_id", coalesce("spans", array()).alias("spans")
        )
        return PersonalData(
            materialize(documents, "spans"), materialize(patterns, "patterns")
        )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return a row id and all regex ``matches`` per document, each match with the length of the preceding gap."""
    text = col("text")
    df = docs.select("doc_id", text_or_empty().alias("text"))
    df = evaluate_once(df, has_digit=text.rlike("[0-9]"), has_at=text.contains("@"))
    has_digit = col("has_digit")
    has_at = col("has_at")
    prefilters = {
        "email": has_at,
        "ip": has_digit,
        "card": has_digit,
        "phone": has_digit & text.contains("+"),
    }
    values = {
        kind: when(
            prefilters.get(kind, has_digit | has_at),
            regexp_extract_all(text, lit(regex), 0),
        )
        for kind, regex in _PII_REGEXES.items()
    }
    gaps = {
        f"{kind}_gaps": when(array_size(kind) > 0, split(text, regex))
        for kind, regex in _PII_REGEXES.items()
    }
    df = evaluate_once(evaluate_once(df, **values), **gaps)

    def build_match_structs(kind: str) -> Column:
        gap_texts = col(f"{kind}_gaps")
        return transform(
            coalesce(kind, array()),
            lambda value, index: struct(
                lit(_KINDS.index(kind)).alias("kind"),
                index.alias("place"),
                length(gap_texts[index]).alias("gap"),
                length(value).alias("length"),
                when(
                    _is_valid_match(kind, value),
                    struct(
                        value.alias("value"),
                        _extract_context_patterns(
                            gap_texts[index], gap_texts[index + 1]
                        ).alias("patterns"),
                    ),
                ).alias("mention"),
            ),
        )

    matches = concat(*map(build_match_structs, _KINDS))
    return df.select(
        monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches")
    )


def _is_valid_match(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return {
        "email": lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": when(length(digits).between(14, 19), _passes_luhn(digits)),
        "phone": length(digits).between(10, 15),
        LEARNED_KIND: length(value).between(*_IDENTIFIER_LENGTHS)
        & ~value.rlike(_DATE_OR_DECIMAL),
    }[kind]


def _passes_luhn(digits: Column) -> Column:
    def add_digit(checksum: Column, position_from_right: Column) -> Column:
        term = substring(digits, -position_from_right, 1).cast("int") * (
            2 - position_from_right % 2
        )
        return checksum + when(term > 9, term - 9).otherwise(term)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def _extract_context_patterns(text_before: Column, text_after: Column) -> Column:
    """Build patterns from a mention's previous word, previous two words and next word, within the same line."""
    word = r"[\p{L}\p{N}]+"
    separator = r"[^\p{L}\p{N}\n]"
    left = F.right(text_before, lit(_CONTEXT_CHARACTERS))
    right = F.left(text_after, lit(_CONTEXT_CHARACTERS))

    def extract_context(text: Column, regex: str) -> Column:
        return regexp_replace(lower(regexp_substr(text, lit(regex))), "[0-9]+", "0")

    placeholder = lit("<>")
    patterns = array(
        concat(extract_context(left, rf"{word}{separator}*\z"), placeholder),
        concat(
            extract_context(left, rf"{word}{separator}+{word}{separator}*\z"),
            placeholder,
        ),
        concat(placeholder, extract_context(right, rf"^{separator}*{word}")),
    )
    return F.filter(patterns, lambda pattern: pattern.isNotNull())


def _extract_mentions(matches: DataFrame) -> DataFrame:
    """Return valid matches with their offsets, dropping non-seed matches that overlap a seed."""
    df = matches.select("row", inline("matches")).repartition("row")
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("row", "kind").orderBy("place")
    )
    df = df.withColumn("end", end).filter(col("mention").isNotNull())
    start = col("end") - col("length")
    is_seed = col("kind") < len(SEED_KINDS)
    df = df.select(
        "row",
        "kind",
        start.alias("start"),
        "end",
        is_seed.alias("is_seed"),
        "mention.*",
    )

    doc_window = Window.partitionBy("row")
    last_seed_end = F.max(when(col("is_seed"), col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(when(col("is_seed"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (last_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return (
        df.withColumn("overlaps", overlaps)
        .filter(col("is_seed") | ~col("overlaps"))
        .drop("overlaps")
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result is order-independent and threshold comparisons are reproducible."""
    return F.sum(value.cast("decimal(18, 9)")).cast("double")


def _select_trusted_patterns(
    edges: DataFrame, known_values: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Filter patterns by support and confidence, adding 1 to the denominator so rare ones do not pass by chance."""
    scored = edges.join(known_values, "value", "left").groupBy("pattern")
    scored = scored.agg(
        count("confidence").alias("support"),
        (_deterministic_sum(col("confidence")) / (count("*") + 1)).alias("confidence"),
    )
    return scored.filter(
        (col("support") >= min_support) & (col("confidence") >= min_confidence)
    )


def _score_candidate_values(
    edges: DataFrame, patterns: DataFrame, decay: float
) -> DataFrame:
    """Score each value as the noisy-OR of its trusted patterns' confidences, scaled by ``decay``."""
    error_prob = exp(_deterministic_sum(log1p(-col("confidence"))))
    return (
        join_lookup(edges, patterns, ["pattern"])
        .groupBy("value")
        .agg((decay * (1 - error_prob)).alias("confidence"))
    )
