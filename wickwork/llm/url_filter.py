"""URL allowlist and blocklist matching using a trie of reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
)

from wickwork.llm.documents import unpack_row
from wickwork.session import checkpoint

MAX_RULE_CHARACTERS = 2 << 20

# Each trie node is a dict keyed by host label or path segment. Segments keep their trailing slash, so they cannot
# collide with labels. The _RULES entry holds the rules ending at that node, keyed by their final partial segment.
_RULES = None
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    allowlist: Sequence[str],
    blocklist: Sequence[str],
    default: str = "allow",
    max_rule_characters: int = MAX_RULE_CHARACTERS,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    A rule such as ``example.org/en/`` matches by path prefix on its host and all subdomains. The longest
    matching rule takes precedence, with ties going to the longer host; a rule in both lists blocks.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks
    ``://`` has an empty host and path. A port or username is treated as part of the host.

    Rows are classified independently, so there is no shuffle, duplicates are preserved and empty input
    yields empty output. Existing output columns are overwritten. Each broadcast trie holds up to about
    ``max_rule_characters`` characters; longer lists are split into several tries applied in sequence.
    """
    url = col("url")
    rules = [
        *((rule, "allow") for rule in allowlist),
        *((rule, "block") for rule in blocklist),
    ]
    default_decision = struct(
        lit(None).cast("string").alias("rule"), lit(default).alias("verdict")
    )
    df = pages.select(
        struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    df = df.withColumn("decision", default_decision)
    trie_count = sum(len(rule) for rule, _ in rules) // max_rule_characters + 1
    for trie_index in range(trie_count):
        df = _apply_rules(
            checkpoint(df) if trie_index else df,
            _build_trie(rules[trie_index::trie_count]),
        )
    return unpack_row(
        df,
        host=col("host"),
        path=col("path"),
        rule=col("decision.rule"),
        verdict=col("decision.verdict"),
    )


def _apply_rules(df: DataFrame, trie: dict) -> DataFrame:
    """Update each row's ``decision`` if ``trie`` contains a matching rule with higher precedence."""
    broadcast_trie = df.sparkSession.sparkContext.broadcast(trie)

    @arrow_udf("rule string, verdict string")
    def update_decisions(
        hosts: pa.Array, paths: pa.Array, rules: pa.Array, verdicts: pa.Array
    ) -> pa.Array:
        decisions = [
            max(
                [
                    (rule, verdict),
                    *_find_matching_rules(broadcast_trie.value, host, path),
                ],
                key=_precedence,
            )
            for host, path, rule, verdict in zip(
                *(column.to_pylist() for column in (hosts, paths, rules, verdicts))
            )
        ]
        return pa.array(
            decisions, pa.struct([("rule", pa.string()), ("verdict", pa.string())])
        )

    return df.withColumn(
        "decision",
        update_decisions("host", "path", "decision.rule", "decision.verdict"),
    )


def _build_trie(rules: Sequence[tuple[str, str]]) -> dict:
    root: dict = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        if not host:
            raise ValueError(f"The rule {rule!r} names no host")
        *segments, partial_segment = (slash + path).split("/")
        node = root
        for key in [
            *reversed(host.translate(_ASCII_LOWER).split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = node.setdefault(key, {})
        node.setdefault(_RULES, {})[partial_segment] = rule, verdict
    return root


def _find_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple[str, str]]:
    host_node, segments = trie, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        node = host_node
        for segment in segments:
            yield from (
                entry
                for prefix, entry in node.get(_RULES, {}).items()
                if segment.startswith(prefix)
            )
            if (node := node.get(f"{segment}/")) is None:
                break


def _precedence(decision: tuple[str | None, str]) -> tuple[int, ...]:
    rule, verdict = decision
    return (len(rule), len(rule.partition("/")[0]), verdict == "block") if rule else ()
