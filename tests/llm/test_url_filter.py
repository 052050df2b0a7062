"""Tests that trie-based URL filtering matches a linear scan of the rules. All URLs are synthetic."""

import random

import pytest

from tests.comparing import collect_sorted_rows
from wickwork.llm.url_filter import classify_urls
from wickwork.session import create_local_dataframe


def pages(spark, urls):
    rows = [(n, url, 1, 2) for n, url in enumerate(urls)]
    return create_local_dataframe(
        spark, "page_id int, url string, host int, row int", rows
    )


@pytest.mark.parametrize(
    "max_rule_characters", [10_000, 150], ids=["one trie", "several tries"]
)
def test_longest_matching_rule_takes_precedence(spark, max_rule_characters):
    rng = random.Random(9)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/x", "/xy", "/a"], k=rng.randint(0, 3)))

    allowlist, blocklist, url_parts = (
        [generate_host_and_path() for _ in range(count)] for count in (25, 25, 1_000)
    )
    rules = [
        (host, path, verdict)
        for verdict, entries in (("allow", allowlist), ("block", blocklist))
        for host, path in entries
    ]

    def classify_by_linear_scan(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "block")
        )

    pages_df = pages(
        spark, [f"http://{host.upper()}{path}?q=/x" for host, path in url_parts]
    )
    classified_df = classify_urls(
        pages_df,
        list(map("".join, allowlist)),
        list(map("".join, blocklist)),
        "block",
        max_rule_characters,
    )
    expected = [
        (n, *parts, *classify_by_linear_scan(*parts))
        for n, parts in enumerate(url_parts)
    ]
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_handles_edge_case_urls(spark):
    long_path = "/" + "x/" * 100_000
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "a.net/en/": ("", "", None),
        "http://a.net": ("a.net", "", None),
        "http://É.A.NET/\nA#x://b": ("É.a.net", "/\nA", "net/"),
        "://a.net:80/": ("a.net:80", "/", None),
        "http://planet/?u=http://a.net/": ("planet", "/", None),
        f"x://net{long_path}": ("net", long_path, "net/"),
    }
    classified_df = classify_urls(pages(spark, [*cases, *cases]), [], ["net/"])
    assert [
        row[1:]
        for row in collect_sorted_rows(classified_df, "page_id", "host", "path", "rule")
    ] == [*cases.values()] * 2
    assert classified_df.columns == [
        "page_id",
        "url",
        "host",
        "row",
        "path",
        "rule",
        "verdict",
    ]
    assert classify_urls(pages(spark, []), [], []).collect() == []
