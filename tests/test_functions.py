"""Tests for the timestamp, key and cell text column functions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from minutetally.functions import cell_text, keys
from minutetally.functions.timestamps import (
    ParseMode,
    format_timestamp,
    parse_timestamp,
)
from tests.rows import utc_time, make_df

# (input string, expected result in ISO mode, expected result in COMPAT mode)
TIMESTAMP_CASES = [
    (
        "2015-06-05T12:54:43.064528",
        "2015-06-05T12:54:43.064528",
        "2015-06-05T12:55:47.528000",
    ),
    (
        "2015-06-05T12:54:43.064",
        "2015-06-05T12:54:43.064000",
        "2015-06-05T12:54:43.064000",
    ),
    (
        "2015-06-05T12:54:43.5",
        "2015-06-05T12:54:43.500000",
        "2015-06-05T12:54:43.005000",
    ),
    ("2015-06-05T12:54:43", "2015-06-05T12:54:43.000000", None),
    (
        "2015-06-05T12:54:59.999999",
        "2015-06-05T12:54:59.999999",
        "2015-06-05T13:11:38.999000",
    ),
    (
        "2015-06-05T12:54:59.999999999",
        "2015-06-05T12:54:59.999999",
        "2015-06-17T02:41:38.999000",
    ),
    (
        "2015-12-31T23:59:59.001000",
        "2015-12-31T23:59:59.001000",
        "2016-01-01T00:00:00.000000",
    ),
    (
        "2015-06-05T12:54:43.064Z",
        "2015-06-05T12:54:43.064000",
        "2015-06-05T12:54:43.064000",
    ),
    (
        "2015-06-05T12:54:43.064+02:00",
        "2015-06-05T10:54:43.064000",
        "2015-06-05T12:54:43.064000",
    ),
    ("2015-06-05T12:54:43-18:00", "2015-06-06T06:54:43.000000", None),
    (
        "2024-03-10T02:30:00.000",
        "2024-03-10T02:30:00.000000",
        "2024-03-10T02:30:00.000000",
    ),
    (
        "1969-12-31T23:59:59.25",
        "1969-12-31T23:59:59.250000",
        "1969-12-31T23:59:59.025000",
    ),
    ("2015-02-30T12:54:43.000", None, "2015-03-02T12:54:43.000000"),
    ("2015-13-1T24:60:60.0 local", None, "2016-01-02T01:01:00.000000"),
    ("2015-0-0T0:0:0.0", None, "2014-11-30T00:00:00.000000"),
    ("9999-99-01T00:00:00.0", None, "+10007-03-01T00:00:00.000000"),
    ("2015-06-05T24:00:00", None, None),
    ("2015-06-05T23:59:60", None, None),
    ("2015-06-05T12:54:43+18:01", None, None),
    ("2015-06-05T12:54:43+01:60", None, None),
    ("2015-06-05T12:54:43+0100", None, None),
    ("2015-06-05T12:54:43\n", None, None),
    ("2015-06-05T12:54:43.", None, None),
    ("2015-06-05T12:54:43.0123456789", None, None),
    ("２015-06-05T12:54:43.064", None, None),
    ("2015-06-05 12:54:43.064", None, None),
    ("2015-06-05", None, None),
    ("soon", None, None),
    (None, None, None),
]


def evaluate(spark, values, column, data_type="STRING"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(column).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("reading", "place"), [(ParseMode.ISO, 1), (ParseMode.COMPAT, 2)]
)
def test_parses_timestamps_in_each_mode(spark, reading, place):
    inputs = [row[0] for row in TIMESTAMP_CASES]
    actual = evaluate(
        spark, inputs, format_timestamp(parse_timestamp(F.col("x"), reading))
    )
    assert dict(zip(inputs, actual)) == {row[0]: row[place] for row in TIMESTAMP_CASES}


def test_rejects_unknown_parse_mode(spark):
    with pytest.raises(ValueError):
        parse_timestamp(F.col("x"), "lenient")


def test_buckets_truncate_to_minute_in_utc(spark):
    timestamps = [
        utc_time("12:54:59.999999"),
        utc_time("23:59:00.5", "1969-12-31"),
        utc_time("02:30", "2024-03-10"),
    ]
    expected = [
        "2024-01-01T12:54:00.000",
        "1969-12-31T23:59:00.000",
        "2024-03-10T02:30:00.000",
    ]
    assert evaluate(spark, timestamps, keys.minute_bucket("x"), "TIMESTAMP") == expected
    assert [keys.datetime_to_bucket(ts) for ts in timestamps] == expected
    with pytest.raises(ValueError):
        keys.datetime_to_bucket(datetime(2024, 1, 1))


def test_event_type_round_trips_through_row_key(spark):
    event_types = ["Green", "", "a:b", ":", " x\n", "🟣", None]
    key = keys.row_key(F.lit("2024-01-01T12:54:00.000"), "x")
    assert evaluate(spark, event_types, keys.key_type(key)) == event_types


def test_audit_timestamp_round_trips_with_millisecond_precision(spark):
    timestamps = [utc_time("01:02:03.999999"), utc_time("01:02:03")]
    format_expr = cell_text.format_audit_timestamp("x")
    formatted = evaluate(spark, timestamps, format_expr, "TIMESTAMP")
    assert formatted == ["2024-01-01T01:02:03.999Z", "2024-01-01T01:02:03.000Z"]
    parsed = evaluate(spark, formatted, cell_text.parse_audit_timestamp(F.col("x")))
    assert parsed == [utc_time("01:02:03.999"), utc_time("01:02:03")]


def test_parse_count_accepts_only_plain_integers(spark):
    expected = {"7": 7, "+007": 7, "-3": -3, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(["1" * 19, " 7", "7\n", "7.0", "", "-", "７", None])
    assert evaluate(spark, expected, cell_text.parse_count(F.col("x"))) == list(
        expected.values()
    )
