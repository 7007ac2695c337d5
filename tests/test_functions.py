"""Test column functions against hand-computed results and Python's built-in string and date handling."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, struct

from homeward.functions import ages, numbers, sql, text, times
from tests import support
from tests.support import evaluate_column_function, table

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
edge_case_text = st.text("aZ éÉßǆİω'-/&2_ \t\n\xa0\u3000も🐾𐐨", max_size=12)


@fast_hypothesis_settings
@given(st.lists(edge_case_text, min_size=60, max_size=120))
def test_clean_title_matches_python_strip_and_title(spark, values):
    assert evaluate_column_function(spark, text.clean_title, values) == [
        value.strip().title() or None for value in values
    ]


def test_trim_to_null_handles_all_whitespace_characters(spark):
    padded = [f"{space}a b{space}{space}" for space in text.WHITE_SPACE]
    assert (
        evaluate_column_function(
            spark, text.trim_to_null, [*padded, text.WHITE_SPACE, "", None]
        )
        == ["a b"] * len(padded) + [None] * 3
    )


def test_clean_title_handles_very_long_strings(spark):
    values = ["Ab/" * 200_000 + "Cd", "ab-" * 200_000]
    assert evaluate_column_function(spark, text.clean_title, values) == [
        value.title() for value in values
    ]


def test_header_normalization_matches_in_spark_and_python(spark):
    cases = {
        " Animal ID ": "animal_id",
        "age_(years)": "age_years",
        "a__b--c": "a_b_c",
        "âge": "ge",
        "#": "",
    }
    assert evaluate_column_function(spark, text.normalize_header, cases) == list(
        cases.values()
    )
    assert [text.normalize_name(header) for header in cases] == list(cases.values())


def test_parse_age_days(spark):
    cases = {
        "0 years": 0,
        "1 DAY": 1,
        "3\t\u3000weeks old": 21,
        "09 months": 270,
        "2 years 3 months": 730,
        "3 weekdays": 3,
        "2 halfyears": 730,
        "9223372036854775807 days": 2**63 - 1,
        **dict.fromkeys(
            [
                "9223372036854775807 weeks",
                "9" * 20 + " days",
                "-1 years",
                "1.5 years",
                "2years",
            ]
        ),
        **dict.fromkeys(["2 yrs", "2 long years", "٢ years", "", None]),
    }
    assert evaluate_column_function(spark, ages.parse_age_days, cases) == list(
        cases.values()
    )


def test_age_bucket_boundaries(spark):
    cases = {
        -1: "baby",
        179: "baby",
        180: "young",
        729: "young",
        730: "adult",
        2919: "adult",
        2920: "senior",
    }
    assert evaluate_column_function(
        spark, ages.age_bucket, [*cases, None], "bigint"
    ) == [*cases.values(), None]


def test_age_days_from_unit_matches_units_exactly_without_overflow(spark):
    units = ["days", "weeks", "months", "years", "Years", "year"]
    days = evaluate_column_function(
        spark, lambda unit: ages.age_days_from_unit(lit(2**31 - 1), unit), units
    )
    assert days == [(2**31 - 1) * factor for factor in (1, 7, 30, 365, 1, 1)]


def test_parse_timestamp_accepts_only_valid_values_in_default_format(spark):
    unparseable = [
        "2021-02-29 00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 00:00:60",
        "2020-1-1 00:00:00",
    ]
    unparseable += [
        "2020-01-01T00:00:00",
        "2020-01-01",
        "2020-01-01 00:00:00.5",
        "2020-01-01 00:00:00Z",
        "now",
        None,
    ]
    parsed = evaluate_column_function(
        spark, times.parse_timestamp, ["\xa02020-02-29 23:59:59\t", *unparseable]
    )
    assert parsed == [datetime(2020, 2, 29, 23, 59, 59)] + [None] * len(unparseable)


def test_parse_timestamp_supported_year_range(spark):
    parsed = evaluate_column_function(
        spark,
        times.parse_timestamp,
        [f"{year:04d}-06-01 00:00:00" for year in range(10_000)],
    )
    assert [timestamp.year for timestamp in parsed if timestamp] == list(
        range(1678, 2262)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_day_and_hour_functions_ignore_session_time_zone(spark, zone):
    start = expr("TIMESTAMP_NTZ'2020-03-07 02:30:00'")
    end_times = [
        datetime(2020, 3, 8, 2, 29),
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 3, 7, 2, 29),
        None,
    ]
    with support.override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        days = evaluate_column_function(
            spark,
            lambda end: times.whole_days_between(start, end),
            end_times,
            "timestamp_ntz",
        )
        hours = evaluate_column_function(
            spark, times.start_of_hour, end_times[:1], "timestamp_ntz"
        )
    assert days == [0, 1, None, None]
    assert hours == [datetime(2020, 3, 8, 2)]


def test_calendar_parts(spark):
    def build_calendar_struct(timestamp):
        return struct(
            *(
                part.alias(name)
                for name, part in times.calendar_parts(timestamp, "at").items()
            )
        )

    actual = evaluate_column_function(
        spark,
        build_calendar_struct,
        [datetime(2017, 6, 15), datetime(2017, 6, 17), None],
        "timestamp_ntz",
    )
    assert list(map(tuple, actual)) == [
        (2017, 6, 15, 3, False),
        (2017, 6, 17, 5, True),
        (None, None, None, None, False),
    ]


@fast_hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**4)), min_size=30))
def test_ratios_round_half_up_exactly(spark, pairs):
    pairs = [*pairs, (201, 200), (9 * 10**18, 10**13)]
    ratios_df = table(spark, pairs, "n bigint, d bigint").select(
        numbers.rounded_ratio(col("n"), col("d"), 2)
    )
    expected = [
        float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for n, d in pairs
    ]
    assert [row[0] for row in ratios_df.collect()] == expected


def test_invalid_numeric_values_become_null(spark):
    assert (
        evaluate_column_function(
            spark, numbers.to_number, ["1.5", "many", "NaN", "-Infinity", None]
        )
        == [1.5] + [None] * 4
    )
    assert evaluate_column_function(
        spark, numbers.nan_to_null, [nan, inf, 1.0], "double"
    ) == [None, inf, 1.0]
    assert evaluate_column_function(
        spark, lambda zero: numbers.rounded_ratio(zero, zero, 2), [0], "bigint"
    ) == [None]


def test_log_scale_round_trip_floors_at_zero(spark):
    days = evaluate_column_function(
        spark,
        lambda wait: numbers.days_from_log(numbers.log_days(wait)),
        [30.0, -0.5, None],
        "double",
    )
    assert days == [pytest.approx(30), 0.0, None]


def test_sql_string_literals_round_trip(spark):
    values = [
        "plain",
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "__THIS__",
        "line\nbreak",
        "é🐾",
        "",
    ]
    select_list = ", ".join(map(sql.sql_string, values))
    assert "__THIS__" not in select_list
    assert list(spark.sql(f"SELECT {select_list}").first()) == values
