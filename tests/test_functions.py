"""Tests for column expressions. The malformed strings are synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gridtide.functions import documents, names, numbers, times
from gridtide.functions.levels import FACTOR_LEVELS, INTENSITY_LEVELS, Levels
from tests.builders import at, make_dataframe, collect_sorted_rows


def evaluate(spark, function, values, data_type="string") -> list:
    df = make_dataframe(spark, f"place int, value {data_type}", enumerate(values))
    result_df = df.select("place", function(F.col("value")).alias("result"))
    return [result for _, result in collect_sorted_rows(result_df)]


def assert_maps(spark, function, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"0": 0, "-5": -5, " +.5 ": 0.5, "5.": 5, "1.5E+2": 150, "1e-999": 0}
    invalid = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x10",
        "1,5",
        "1 g",
        "7\n",
        ".",
        None,
    ]
    assert_maps(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_nan_and_infinities_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 0.0]
    assert evaluate(spark, numbers.finite_or_null, values, "double") == [
        None,
        None,
        None,
        None,
        0,
    ]


def test_floor_division_is_exact_for_negative_and_large_numbers(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 1]
    assert_maps(
        spark,
        lambda value: numbers.floor_div(value, 7),
        {v: v // 7 for v in values},
        "long",
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), max_size=60))
def test_magnitude_band_is_non_decreasing(spark, values):
    bands = evaluate(spark, numbers.magnitude_band, sorted(values), "double")
    assert bands == sorted(bands)


def test_parse_time_accepts_only_valid_timestamps(spark):
    timestamp = at("2024-02-01 01:00")
    valid = [
        "2024-02-01T01:00Z",
        "2024-02-01 01:00",
        "2024-02-01 01:00:00",
        "2024-02-01T02:00+01:00",
        "2024-01-31T21:30:00-03:30",
        "2024-02-01T01:00:00.000Z",
    ]
    invalid = [
        "2024-02-30T01:00Z",
        "2024-02-01T24:00Z",
        "2024-02-01",
        "2024-2-1 1:00",
        "now",
        "",
    ]
    assert_maps(
        spark,
        times.parse_time,
        dict.fromkeys(valid, timestamp) | dict.fromkeys(invalid),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.datetimes(datetime(1800, 1, 1), datetime(2200, 1, 1)), max_size=30),
    st.integers(-14 * 60, 14 * 60),
)
def test_iso_timestamps_round_trip(spark, naive_timestamps, offset_minutes):
    timestamps = [
        ts.replace(tzinfo=timezone(timedelta(minutes=offset_minutes)))
        for ts in naive_timestamps
    ]
    assert (
        evaluate(spark, times.parse_time, [ts.isoformat() for ts in timestamps])
        == timestamps
    )


def test_parse_time_strict_allows_null_and_raises_on_invalid_input(spark):
    assert evaluate(spark, times.parse_time_strict, [None]) == [None]
    with pytest.raises(SparkRuntimeException, match="Unreadable time: pending"):
        spark.range(1).select(times.parse_time_strict(F.lit("pending"))).collect()


def test_calendar_parts_use_utc(spark):
    df = make_dataframe(
        spark,
        "at timestamp",
        [(at("1969-12-31 23:30"),), (at("2024-02-01 00:00"),), (None,)],
    )
    assert collect_sorted_rows(
        df.withColumns(times.calendar_parts(F.col("at"))).drop("at")
    ) == [
        ("1969-12-31", 1969, 12, 31, 23, "Wednesday"),
        ("2024-02-01", 2024, 2, 1, 0, "Thursday"),
        (None,) * 6,
    ]


def test_audit_timestamp_normalizes_to_utc(spark):
    timestamps = [
        datetime.fromisoformat("2024-04-08T14:00+02:00"),
        datetime(2024, 4, 8, 12),
    ]
    audit_timestamps = (
        spark.range(1).select(*map(times.audit_timestamp, timestamps)).first()
    )
    assert set(audit_timestamps) == {"2024-04-08T12:00:00+00:00"}


def test_levels_have_inclusive_upper_bounds_and_no_minimum(spark):
    intensity = {
        -5: "low",
        100: "low",
        100.5: "moderate",
        200: "moderate",
        300: "high",
        301: "very high",
    }
    factor = {0: "low", 150: "low", 151: "medium", 400: "medium", 401: "high"}
    assert_maps(
        spark, INTENSITY_LEVELS.classify, intensity | {None: "unknown"}, "double"
    )
    assert_maps(spark, FACTOR_LEVELS.classify, factor | {None: "unknown"}, "double")


@pytest.mark.parametrize(
    ("bounds", "labels"), [((1, 2), ("a", "b")), ((2, 1), ("a", "b", "c"))]
)
def test_inconsistent_levels_are_rejected(bounds, labels):
    with pytest.raises(ValueError):
        Levels(bounds, labels)


def test_clean_name_matches_clean_column_name(spark):
    expected = {
        " Gas (Peak)\t": "gas (peak)",
        " MARÉE　": "marée",
        "Link  No. 2": "link  no. 2",
    }
    assert_maps(spark, names.clean_name, expected)
    assert {name: names.clean_column_name(name) for name in expected} == expected


@pytest.mark.parametrize("record_type", ["variant", "map<string, variant>"])
def test_parse_data_records_validates_body_structure(spark, record_type):
    expected_counts = {
        "{}": 0,
        '{"data": null}': 0,
        '{"Data": [{}]}': 0,
        ' {\n"data": [{}, {"a": [1]}]\n} ': 2,
    }
    malformed = [
        None,
        "",
        "null",
        "[]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'data': []}",
        '{"data": [{}',
    ]
    malformed += [
        '{"data": {}}',
        '{"data": ""}',
        '{"data": [1]}',
        '{"data": [null]}',
        '{"a": NaN}',
    ]

    def count_records(body):
        return F.array_size(documents.parse_data_records(body, record_type))

    assert_maps(spark, count_records, expected_counts | dict.fromkeys(malformed))


def test_is_json_object_accepts_any_single_object(spark):
    expected = {
        '{"data": "maintenance"}': True,
        "[{}]": False,
        "{} {}": False,
        None: False,
    }
    assert_maps(spark, documents.is_json_object, expected)


def test_json_type_distinguishes_numeric_strings_from_numbers(spark):
    expected = {
        "1": "number",
        "1e3": "number",
        '"1"': "string",
        "true": "boolean",
        "null": "null",
    }
    expected |= {"[{}]": "array", "{}": "object"}
    assert_maps(spark, lambda text: documents.json_type(F.parse_json(text)), expected)
