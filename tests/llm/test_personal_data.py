"""Tests that PII seeds match reference regexes and bootstrapping finds more identifiers. All identifiers are synthetic."""

import random
import re
from itertools import combinations

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from wickwork.llm.personal_data import find_personal_data


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..-_+( )\né\U0001f9a9",
    "ab",
    "x.y",
    "7",
    "256",
    "007",
    "a@b.c",
    "1.2.3.4",
    "0255.0.00.1",
    "4111 1111 1111 1111",
    "30569309025904",
    "+1 (202) 555-0100",
    "+378282246310005",
]


def find_seed_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (kind, start, end, text[start:end]) for start, _, kind, end in sorted(matches)
    ]


def collect_spans(result, learned):
    return sort_rows(
        (
            row.doc_id,
            [
                tuple(span)[:4]
                for span in row.spans
                if (span.kind == "identifier") == learned
            ],
        )
        for row in result.documents.collect()
    )


def test_seed_spans_are_leftmost_matches_that_pass_validation(spark):
    rng = random.Random(6)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(1_500)] + [
        row[:2] for row in EDGE_CASE_ROWS
    ]
    result = find_personal_data(
        with_conflicting_columns(documents(spark, [*rows, rows[0]]))
    )
    assert collect_spans(result, learned=False) == sort_rows(
        (n, find_seed_spans(text or "")) for n, text in [*rows, rows[0]]
    )
    for row in result.documents.collect():
        for earlier, later in combinations(row.spans, 2):
            assert earlier.end <= later.start or "identifier" not in (
                earlier.kind,
                later.kind,
            )


def test_pathological_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "x@" + "y." * 100_000 + "z",
        "9" * 400_000,
        "1.2.3.4, " * 30_000,
    ]
    doc_spans = collect_spans(
        find_personal_data(documents(spark, enumerate(texts)), turns=1), learned=False
    )
    assert [len(spans) for _, spans in doc_spans] == [0, 0, 1, 0, 30_000]


def test_additional_bootstrap_iterations_find_more_identifiers(spark):
    texts = [f"Account holder: user{n}@mail.example" for n in range(30)]
    texts += [f"account holder: KX-4410{n}" for n in range(8)] + [
        f"badge = KX-4410{n}" for n in range(8)
    ]
    texts += [f"model ZR-900{n} ships" for n in range(20)] + [
        "model user1@mail.example",
        "holder: 2024-01-31",
    ]
    docs = documents(spark, [*enumerate(texts), (99, "é badge = QQ-77123.")])

    def collect_identifiers(result):
        return {
            span[3]
            for _, spans in collect_spans(result, learned=True)
            for span in spans
        }

    single_pass = find_personal_data(docs, turns=1)
    multi_pass = find_personal_data(docs)
    assert (
        collect_identifiers(single_pass)
        == {f"KX-4410{n}" for n in range(8)}
        == collect_identifiers(multi_pass) - {"QQ-77123"}
    )
    assert collect_spans(multi_pass, learned=True)[-1] == (
        99,
        [("identifier", 10, 18, "QQ-77123")],
    )
    assert collect_sorted_rows(multi_pass.patterns, "pattern") == [
        ("account holder: <>",),
        ("badge = <>",),
        ("holder: <>",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).documents.isEmpty()
