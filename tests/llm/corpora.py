"""Small test corpora. All words, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickwork.llm.tables import SCHEMAS
from wickwork.session import create_local_dataframe

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
]
WORDS = list(
    dict.fromkeys(
        "".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 3)) for n in range(6_000)
    )
)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(WORDS))))

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "identity",
    "size",
    "key",
    "copies",
    "shard",
    "slot",
    "n_tokens",
    "n_lines",
    "keep",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(random.Random(seed), 20) for seed in range(3_000))

# (doc_id, text, source) rows with nulls, blanks, duplicates, ties, multibyte characters and one very long text.
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", "a"),
    (9003, " \t\n\x0b\x0c\r ", None),
    (9004, "one", "b"),
    (9005, "ONE", "b"),
    (9006, "the same row twice over and again", "b"),
    (9006, "the same row twice over and again", "b"),
    (9007, "one id with a first text", "é"),
    (9007, "and with another text under it", "é"),
    (None, "a document that has no id at all", None),
    (None, None, None),
    (-5, "Ünï\u00a0cödé \U0001f9a9 漢字 \x00 İ ▁x\u2028y", ""),
    (2**63 - 1, LONG_TEXT + " " + "x" * 50_000, "a"),
]


def documents(spark: SparkSession, values: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    rows = [
        (
            doc_id,
            text,
            text and "en",
            source[0] if source else "web",
            text and len(text) or None,
        )
        for doc_id, text, *source in values
    ]
    return create_local_dataframe(spark, SCHEMAS["documents"], rows).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``tests.comparing.collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
