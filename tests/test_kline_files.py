"""Tests for validating and reading kline (candle) files with schema drift."""

import pytest

from tests import brute_force
from tests.comparing import collect_sorted_rows
from wickwork.queries import candles


@pytest.fixture
def judged(lake):
    return {
        row["object_key"]: brute_force.validate_kline_file(**row)
        for row in brute_force.read_raw_rows(lake, "kline_files")
    }


def test_reports_first_validation_error_per_file(spark, lake, judged):
    expected = sorted(
        (key, *validation_result) for key, (validation_result, _) in judged.items()
    )
    assert collect_sorted_rows(candles.check_kline_files(spark, lake)) == expected


def test_reads_valid_files_with_differing_column_types(spark, lake, judged):
    assert collect_sorted_rows(candles.read_kline_files(spark, lake)) == sorted(
        row for _, valid_rows in judged.values() for row in valid_rows
    )
