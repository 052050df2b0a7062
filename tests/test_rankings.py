"""Tests for ranking page parsing, the snapshot calendar and CSV exports. All pages are synthetic."""

import csv
from datetime import date

from tests.building import (
    coin,
    document_json,
    make_raw_df,
    make_snapshot_page,
    script_html,
    make_state_json,
)
from tests.comparing import collect_sorted_rows
from wickwork.operators.pages import SnapshotCalendar, decode_pages, explode_listings
from wickwork.plans.rankings import EXPORTED_COLUMNS, run_coin_summary, run_rankings
from wickwork.queries.rankings import rankings_refresh

WEEK = "20200201"
VALID_DOCUMENT_JSON = document_json(make_state_json([coin("AAA", 1)]))


def get_decode_statuses(spark, html_pages):
    decoded = decode_pages(
        make_raw_df(
            spark,
            "snapshot_pages",
            [make_snapshot_page(WEEK, html=html) for html in html_pages],
        )
    )
    return [status for _, status in collect_sorted_rows(decoded, "fetch_id", "status")]


def read_export(export_dir):
    rows = []
    for part_path in sorted(export_dir.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            rows += reader
            assert reader.fieldnames == EXPORTED_COLUMNS
    return rows


def test_decode_requires_script_element_with_exact_id(spark):
    malformed_script = '<script id="__NEXT_DATA__">broken'
    cases = {
        f"<SCRIPT\n defer ID = __NEXT_DATA__>{VALID_DOCUMENT_JSON}</ScRiPt >": "ok",
        f"<script title='a > b'id='__NEXT_DATA__'>{VALID_DOCUMENT_JSON}</script>{malformed_script}</script>": "ok",
        f"<!-- {malformed_script}</script> -->{script_html(VALID_DOCUMENT_JSON)}": "ok",
        f"<script>write('{malformed_script}')</script>{script_html(VALID_DOCUMENT_JSON)}": "ok",
        f"<a title='{malformed_script}'>1 < 2</a>{script_html(VALID_DOCUMENT_JSON)}": "ok",
        "<p class=x>text</p>" * 100_000 + script_html(VALID_DOCUMENT_JSON): "ok",
        f"<script>{'a < b; ' * 100_000}</script>{script_html(VALID_DOCUMENT_JSON)}": "ok",
        script_html(
            document_json(
                make_state_json([coin("AAA", 1, name="<b></scripts" * 100_000)])
            )
        ): "ok",
        f"{malformed_script}</script>{script_html(VALID_DOCUMENT_JSON)}": "bad_json",
        malformed_script: "bad_json",
        f"<script title=' id=\"__NEXT_DATA__\"'>{VALID_DOCUMENT_JSON}</script>": "no_script",
        f'<script id="__NEXT_DATA__ ">{VALID_DOCUMENT_JSON}</script><script id=__NEXT_DATA__2>{VALID_DOCUMENT_JSON}</script>': "no_script",
        f'<scripts id="__NEXT_DATA__">{VALID_DOCUMENT_JSON}</scripts>': "no_script",
    }
    assert get_decode_statuses(spark, cases) == list(cases.values())


def test_decode_rejects_malformed_json_but_allows_duplicate_keys(spark):
    cases = {
        f" {VALID_DOCUMENT_JSON}\n": "ok",
        '{"props": 1, ' + VALID_DOCUMENT_JSON[1:]: "ok",
        **dict.fromkeys(
            [
                f"{VALID_DOCUMENT_JSON}{suffix}"
                for suffix in (" x", "]", "}", ",1", ',"1"]', VALID_DOCUMENT_JSON)
            ],
            "bad_json",
        ),
        document_json(make_state_json([]) + "]"): "bad_state",
        document_json('{"a": NaN}'): "bad_state",
    }
    assert get_decode_statuses(spark, map(script_html, cases)) == list(cases.values())


def test_numbers_are_parsed_at_full_precision(spark):
    prices = [
        "0.1",
        "1.2345678901234567",
        "123456789012345678901234567890",
        "5e-324",
        "1e999",
        '"0.30000000000000004"',
    ]
    state = make_state_json([coin("AAA", 2**62 + 1, price="PRICE")])
    pages = [
        make_snapshot_page(
            WEEK, html=script_html(document_json(state.replace('"PRICE"', price)))
        )
        for price in prices
    ]
    listings = collect_sorted_rows(
        explode_listings(decode_pages(make_raw_df(spark, "snapshot_pages", pages))),
        "fetch_id",
        "rank",
        "price",
    )
    assert [row[1:] for row in listings] == [
        (2**62 + 1, float(price.strip('"'))) for price in prices
    ]


def test_calendar_range_is_inclusive_and_empty_when_reversed(spark):
    weeks = collect_sorted_rows(SnapshotCalendar().dates(spark))
    assert (len(weeks), weeks[0], weeks[-1]) == (314, ("20200201",), ("20260131",))
    assert collect_sorted_rows(
        SnapshotCalendar(date(2020, 2, 1), date(2020, 2, 8)).dates(spark)
    ) == [("20200201",), ("20200208",)]
    assert SnapshotCalendar(date(2020, 2, 2), date(2020, 2, 1)).dates(spark).isEmpty()


def test_export_preserves_row_order_and_special_characters(spark, tmp_path):
    names = [
        'a, "b"',
        " padded ",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\slash\\",
        '\\"',
        "币 🚀",
        "#",
        "",
    ]
    pages = [
        make_snapshot_page(
            "20200208", [coin("AAA", 1, name=name) for name in names[6:]]
        ),
        make_snapshot_page(
            WEEK, [coin("AAA", 1, name=name) for name in names[3:6]], page_no=10
        ),
        make_snapshot_page(
            WEEK, [coin("AAA", 1, name=name) for name in names[:3]], page_no=2
        ),
        make_snapshot_page("20200215", status_code=500),
    ]
    run = run_rankings(
        make_raw_df(spark, "snapshot_pages", pages),
        str(tmp_path),
        SnapshotCalendar(end=date(2020, 2, 22)),
    )

    assert [row["name"] for row in read_export(tmp_path / "rankings")] == names
    assert [row.name for row in run.preview.collect()] == names[:5]
    assert collect_sorted_rows(run.skipped, "snapshot_date", "status") == [
        ("20200215", "http_error"),
        ("20200222", "not_fetched"),
    ]
    assert (collect_sorted_rows(run.snapshot_rows), run.total_rows) == (
        [(WEEK, 6), ("20200208", 4)],
        10,
    )


def test_null_rank_counts_as_observation(spark, tmp_path):
    coins = [coin("AAA", rank) for rank in (3, 10, 11, 25, None)]
    pages = make_raw_df(
        spark, "snapshot_pages", [make_snapshot_page(WEEK, [*coins, coin("aaa", 1)])]
    )
    assert collect_sorted_rows(run_coin_summary(pages, str(tmp_path), "AAA")) == [
        ("AAA", 5, 3, 25, 10.5, 40.0, 60.0)
    ]
    assert [row["rank"] for row in read_export(tmp_path / "coin")] == [
        "3",
        "10",
        "11",
        "25",
        "",
    ]


def test_empty_export_writes_only_skip_reasons(spark, tmp_path, caplog):
    pages = make_raw_df(
        spark, "snapshot_pages", [make_snapshot_page(WEEK, status_code=404)]
    )
    assert run_rankings(pages, str(tmp_path)).total_rows == 0
    assert run_coin_summary(pages, str(tmp_path)).isEmpty()
    assert [path.name for path in tmp_path.iterdir()] == [
        "_runs"
    ] and "nothing was exported" in caplog.text
    skipped = spark.read.parquet(str(*tmp_path.glob("_runs/*/skipped")))
    assert (WEEK, "http_error") in collect_sorted_rows(
        skipped, "snapshot_date", "status"
    )


def test_export_overwrites_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    no_coalesce_session = spark.newSession()
    weeks = [WEEK, "20200208", "20200215"]
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    run_rankings(
        make_raw_df(
            no_coalesce_session,
            "snapshot_pages",
            [make_snapshot_page(week, [coin("OLD", 1)]) for week in weeks],
        ),
        str(tmp_path),
    )
    (tmp_path / "rankings/notes.csv").write_text("someone else's")
    run_rankings(
        make_raw_df(
            spark, "snapshot_pages", [make_snapshot_page(WEEK, [coin("NEW", 1)])]
        ),
        str(tmp_path),
    )
    assert [row["symbol"] for row in read_export(tmp_path / "rankings")] == ["NEW"]
    assert len(list(tmp_path.glob("rankings/*"))) == 4
    assert (tmp_path / "rankings/notes.csv").read_text() == "someone else's"


def test_refresh_applies_each_run_and_retains_data_during_outage(spark, tmp_path):
    initial_page = make_snapshot_page(WEEK, [coin("ADA", 1)])
    updated_page = make_snapshot_page(
        WEEK, [coin("AAA", 1, name="two\nlines"), coin("BBB", 2)]
    )
    fetches = [
        initial_page,
        updated_page,
        make_snapshot_page(WEEK, page_no=2, status_code=500),
        make_snapshot_page(WEEK, page_no=3, html=""),
    ]
    make_raw_df(spark, "snapshot_pages", fetches).write.parquet(
        str(tmp_path / "snapshot_pages.parquet")
    )
    states = collect_sorted_rows(rankings_refresh(spark, str(tmp_path)))
    reasons = "http_error,no_script"
    assert states[::314] == [
        (1, WEEK, 1, reasons, 1, 1),
        (2, WEEK, 2, reasons, 2, 1),
        (3, WEEK, 0, reasons, 2, 1),
    ]
    assert {state[2:] for state in states if state[1] != WEEK} == {
        (0, "not_fetched", 0, 0)
    }
