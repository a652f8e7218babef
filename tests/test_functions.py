"""Tests for column expressions: strict string parsing, ID formatting and time arithmetic."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from millwatch.functions import text, times
from millwatch.session import create_local_dataframe


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    df = create_local_dataframe(spark, ((case,) for case in cases), {"case": data_type})
    return dict(df.select("case", column_fn(col("case"))).collect())


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    valid_cases = {
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1e3": 1000.0,
        "2.5E-1": 0.25,
    }
    invalid_inputs = [
        "",
        ".",
        "1,5",
        "92.3F",
        "1d",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "１",
        "1\n",
    ]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    assert evaluate(spark, text.parse_decimal, expected) == expected


def test_parse_integer_accepts_only_32_bit_integers(spark):
    valid_cases = {"007": 7, "+3": 3, "-2147483648": -(2**31), "2147483647": 2**31 - 1}
    expected = valid_cases | dict.fromkeys(["2147483648", "3.0", "1e2", "", "-", None])
    assert evaluate(spark, text.parse_integer, expected) == expected


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29T00:00",
        "29/02/2024",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, text.parse_date, expected) == expected


def test_parse_event_time_normalizes_to_utc(spark):
    expected = {
        "2026-01-01T08:05:00.123456+00:00": datetime(2026, 1, 1, 8, 5, 0, 123456),
        "2026-01-01T08:05:00.123456789Z": datetime(2026, 1, 1, 8, 5, 0, 123456),
        "2026-01-01 08:05:00": datetime(2026, 1, 1, 8, 5),
        "2026-01-01T08:05": datetime(2026, 1, 1, 8, 5),
        "2026-01-01T00:10:00+05:30": datetime(2025, 12, 31, 18, 40),
        "2026-01-01T00:10:00-0030": datetime(2026, 1, 1, 0, 40),
        "2026-01-01T00:10:00-03": datetime(2026, 1, 1, 3, 10),
        # This time falls in a DST gap in the session time zone.
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    assert evaluate(spark, text.parse_event_time, expected) == expected


def test_parse_event_time_returns_null_for_invalid_input(spark):
    out_of_range = ["2026-02-30T00:00:00", "2026-01-01T24:00:00", "2026-01-01T10:61:00"]
    incomplete = ["2026", "2026-01-01", "10:00:00", "1767225600", "now", "", None]
    unsupported_zones = [
        "2026-01-01T10:00:00+25:00",
        "2026-01-01T10:00:00 Europe/Lisbon",
    ]
    expected = dict.fromkeys([*out_of_range, *incomplete, *unsupported_zones])
    assert evaluate(spark, text.parse_event_time, expected) == expected


def test_format_id_pads_without_truncating(spark):
    expected = {
        7: "MCH-0007",
        15000: "MCH-15000",
        -7: "MCH--007",
        0: "MCH-0000",
        None: None,
    }
    ids = evaluate(
        spark, lambda number: text.format_id("MCH-", number, 4), expected, "bigint"
    )
    assert ids == expected


EDGE_CASE_TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2025, 11, 2, 1, 15),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(2026, 1, 1),
]


@pytest.mark.parametrize("step", [5 * times.MINUTE, times.HOUR, times.DAY])
def test_timestamps_are_floored_in_utc_regardless_of_session_time_zone(spark, step):
    expected = {ts: ts - (ts - datetime.min) % step for ts in EDGE_CASE_TIMESTAMPS}
    floored = evaluate(
        spark, lambda column: times.floor_time(column, step), expected, "timestamp_ntz"
    )
    assert floored == expected
    assert {
        ts: times.floor_datetime(ts, step) for ts in EDGE_CASE_TIMESTAMPS
    } == expected


def test_zoned_timestamp_round_trip_preserves_values(spark):
    expected = dict(zip(EDGE_CASE_TIMESTAMPS, EDGE_CASE_TIMESTAMPS, strict=True))
    restored = evaluate(
        spark,
        lambda column: times.from_zoned_timestamp(times.to_zoned_timestamp(column)),
        expected,
        "timestamp_ntz",
    )
    assert restored == expected


def test_timezone_aware_datetimes_are_converted_to_utc():
    noon = datetime(2026, 1, 1, 12)
    assert times.as_utc(
        noon.replace(tzinfo=timezone(timedelta(hours=2)))
    ) == noon.replace(hour=10)
    assert times.as_utc(noon.replace(tzinfo=UTC)) == times.as_utc(noon) == noon
