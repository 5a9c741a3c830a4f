from datetime import date, datetime
from math import inf, nan, pi

import pytest
from pyspark.sql import functions as F

from spatewatch.functions import csv_text
from spatewatch.functions.geo import EARTH_RADIUS_KM, great_circle_km
from spatewatch.functions.hazards import is_high, two_decimals
from spatewatch.functions.parsing import decimal, strict_date, strict_time, trimmed
from spatewatch.functions.periods import Period
from tests.support import make_df


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_strict_date_parses_only_valid_dates_in_exact_format(spark):
    invalid_values = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "٢٠٢٤-٠٢-٢٩",
        "",
        None,
    ]
    assert apply_column_function(spark, strict_date, ["2024-02-29"]) == [
        date(2024, 2, 29)
    ]
    assert apply_column_function(spark, strict_date, invalid_values) == [None] * len(
        invalid_values
    )


def test_strict_time_is_timezone_naive_and_rejects_lenient_formats(spark):
    dst_gap_time = "2018-11-04 00:30:00"
    invalid_values = [
        "2024-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 03:00:60",
        "2024-01-01 03:00:00Z",
    ]
    assert apply_column_function(spark, strict_time, [dst_gap_time]) == [
        datetime(2018, 11, 4, 0, 30)
    ]
    assert apply_column_function(spark, strict_time, invalid_values) == [None] * len(
        invalid_values
    )


def test_decimal_accepts_padding_and_exponents_and_rejects_invalid_values(spark):
    invalid_values = [
        "trace",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "--",
        ".",
        " ",
        None,
    ]
    assert apply_column_function(spark, decimal, [" 1.5 ", "2.5E-3", "-7", "+.5"]) == [
        1.5,
        0.0025,
        -7,
        0.5,
    ]
    assert apply_column_function(spark, decimal, invalid_values) == [None] * len(
        invalid_values
    )


def test_trimmed_converts_blank_to_null_and_preserves_na(spark):
    assert apply_column_function(spark, trimmed, [" NA ", "  ", None]) == [
        "NA",
        None,
        None,
    ]


def test_is_high_requires_finite_probability_above_threshold(spark):
    actual = apply_column_function(
        spark, is_high, [0.71, 0.7, nan, inf, None], "double"
    )
    assert actual == [True, False, False, False, False]


def test_two_decimals_matches_python_formatting(spark):
    values = [thousandths / 1000 for thousandths in range(1001)]
    assert apply_column_function(spark, two_decimals, values, "double") == [
        f"{value:.2f}" for value in values
    ]


def test_period_includes_entire_end_date(spark):
    times = [
        datetime(2023, 12, 31, 23),
        datetime(2024, 12, 31, 23, 59, 59),
        datetime(2025, 1, 1),
    ]
    is_in_period = Period.of_years(2024).holds_time
    assert apply_column_function(spark, is_in_period, times, "timestamp_ntz") == [
        False,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="before it starts"):
        Period.of_years(2024, 2023)


def test_great_circle_distance_handles_antimeridian_and_antipode(spark):
    def distance_from_179_east(lon):
        return great_circle_km(F.lit(0.0), F.lit(179.0), F.lit(0.0), lon)

    short_distance, antipode_distance, null_distance = apply_column_function(
        spark, distance_from_179_east, [-179.0, -1.0, None], "double"
    )
    assert short_distance == pytest.approx(EARTH_RADIUS_KM * pi / 90)
    assert antipode_distance == pytest.approx(EARTH_RADIUS_KM * pi)
    assert null_distance is None


def test_fields_of_any_length_are_split_and_unquoted(spark):
    def parse_fields(line):
        return F.transform(csv_text.split_raw_fields(line), csv_text.unquoted)

    long_field = 'x"",' * 50_000
    assert apply_column_function(
        spark, parse_fields, ['a,,"b, ""c""",', ",", f'"{long_field}",end']
    ) == [
        ["a", "", 'b, "c"', ""],
        ["", ""],
        [long_field.replace('""', '"'), "end"],
    ]
