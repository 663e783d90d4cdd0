"""Tests for parsing epoch strings and dates with a non-UTC session time zone."""

from __future__ import annotations

from datetime import date, datetime

from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.odd_export import EDGE_CASE_TIMESTAMPS
from threadlake.functions import times


def test_epoch_parsing_keeps_microsecond_precision_without_rounding(spark):
    expected = [
        (
            "1609459199.999900",
            datetime(2020, 12, 31, 23, 59, 59, 999_900),
            "2020-12-31 23:59:59",
        ),
        ("1609459200.5", datetime(2021, 1, 1, 0, 0, 0, 500_000), "2021-01-01 00:00:00"),
        ("0", datetime(1970, 1, 1), "1970-01-01 00:00:00"),
        (
            "9999999999.999999",
            datetime(2286, 11, 20, 17, 46, 39, 999_999),
            "2286-11-20 17:46:39",
        ),
    ]
    result_df = make_df(spark, "ts string", expected).select(
        "ts",
        times.epoch_to_timestamp("ts"),
        times.epoch_datetime_text("ts"),
        times.epoch_to_date("ts"),
    )
    assert_rows_equal(result_df, [(*row, row[1].date()) for row in expected])


def test_malformed_epoch_string_returns_null(spark):
    df = make_df(spark, "ts string", [(text,) for text in EDGE_CASE_TIMESTAMPS])
    valid_rows = [("0",), ("1609459200",), ("1609459200.5",), ("1609459199.999900",)]
    assert_rows_equal(df.filter(times.is_epoch("ts")), valid_rows)
    for convert in (times.epoch_seconds, times.epoch_micros, times.epoch_datetime_text):
        assert_rows_equal(df.filter(convert("ts").isNotNull()), valid_rows)


def test_parse_date_accepts_only_valid_dates_in_strict_format(spark):
    texts = [
        "2020-02-29",
        "2021-02-29",
        "2021-2-1",
        "2021-02-01 ",
        "2021-02-01T00",
        "",
        None,
    ]
    dates_df = make_df(spark, "text string", zip(texts)).select(
        times.parse_date("text").alias("day")
    )
    valid_df = dates_df.dropna().select("day", times.format_month("day"))
    assert_rows_equal(valid_df, [(date(2020, 2, 29), "2020-02")])
