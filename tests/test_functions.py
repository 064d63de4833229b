"""Tests for column expressions against Python's date, rounding and JSON behaviour."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array_size, lit

from shipgauge.functions import numbers, text, times
from shipgauge.functions.json import is_empty_array, parse_array, parse_objects
from shipgauge.runtime import create_small_df
from tests.awkward import MALFORMED_TIMES


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, data_type="string"):
        df = create_small_df(spark, zip(inputs), f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_parse_time_assumes_utc_unless_offset_is_given(evaluate):
    expected = {
        "2024-03-10T02:30:00": "2024-03-10T02:30:00.000000",
        "2024-11-03T03:45:00Z": "2024-11-03T03:45:00.000000",
        "2024-01-01T00:00:00+05:30": "2023-12-31T18:30:00.000000",
        "2024-02-29T23:00:00.25-08:00": "2024-03-01T07:00:00.250000",
        "1969-12-31T23:59:59.9999999Z": "1969-12-31T23:59:59.999999",
    }
    assert evaluate(
        times.format_utc_timestamp(times.parse_time("x")), expected
    ) == list(expected.values())


def test_parse_time_returns_null_for_malformed_input(evaluate):
    assert set(evaluate(times.parse_time("x"), [*MALFORMED_TIMES, None])) == {None}


def test_weeks_start_on_sunday(evaluate):
    days = [date(1965, 1, 1) + timedelta(offset) for offset in range(25_000)]
    timestamps = [f"{day}T23:59:59Z" for day in days]
    timestamp_col = times.parse_time("x")
    assert evaluate(times.week_of_year(times.utc_date(timestamp_col)), timestamps) == [
        int(f"{day:%U}") for day in days
    ]
    assert evaluate(times.week_start(times.epoch_week(timestamp_col)), timestamps) == [
        day - timedelta(day.isoweekday() % 7) for day in days
    ]


def test_elapsed_hours_matches_python_rounding(evaluate):
    seconds = [*range(-4000, 40_000), *range(18, 10**8, 36 * 997)]
    end_times = [
        (datetime(2024, 1, 1) + timedelta(seconds=offset)).isoformat()
        for offset in seconds
    ]
    hours_col = times.elapsed_hours(lit("2024-01-01T00:00:00Z"), "x")
    assert evaluate(hours_col, end_times) == [
        round(offset / 3600, 2) for offset in seconds
    ]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    rng = random.Random(0)
    groups = [
        rng.choices(range(-5000, 5000), k=rng.choice([2, 4, 7])) for _ in range(500)
    ]
    rows = [(key, cents / 100) for key, group in enumerate(groups) for cents in group]
    rows += [(0, None), (1, math.nan), (2, math.inf)]
    df = create_small_df(spark, rows, "key int, x double")
    means_df = df.groupBy("key").agg(numbers.rounded_mean("x"))
    assert dict(means_df.collect()) == {
        key: int((Decimal(sum(group)) / len(group)).to_integral(ROUND_HALF_UP)) / 100
        for key, group in enumerate(groups)
    }


def test_ratio_just_below_half_rounds_down_with_large_denominator(evaluate):
    ratio_col = numbers.rounded_ratio(numbers.to_exact_decimal("x"), lit(10**13))
    assert evaluate(ratio_col, [5e10 - 0.01, 5e10], "double") == [0.0, 0.01]


def test_rounded_mean_does_not_overflow_on_max_bigint(evaluate):
    assert evaluate(numbers.rounded_mean("x"), [2**63 - 1] * 50, "bigint") == [2.0**63]


def test_extreme_bigints_are_finite_and_averaged_without_precision_loss(evaluate):
    counts = [2**63 - 1, 7, -(2**63)]
    assert evaluate(numbers.finite("x"), counts, "bigint") == counts
    assert evaluate(numbers.exact_mean("x"), counts, "bigint") == [2.0]


def test_rounded_mean_ignores_infinity_and_raises_on_out_of_range_value(evaluate):
    assert evaluate(numbers.rounded_mean("x"), [float("inf"), 2.0], "double") == [2.0]
    with pytest.raises(Exception, match="too large for an exact mean"):
        evaluate(numbers.rounded_mean("x"), [1e20, 2.0], "double")


def test_text_is_truncated_by_code_points(evaluate):
    assert evaluate(text.truncate_text("x", 2), ["😀😀😀", "éx", None]) == [
        "😀😀",
        "é",
        "",
    ]


def test_malformed_or_non_array_json_parses_to_null(evaluate):
    # Synthetic malformed JSON.
    malformed = [
        '[{"a":1}',
        '[{"a":1}] x',
        "[][]",
        "[1,]",
        "[{'a':1}]",
        "[NaN]",
        '[{"a":01}]',
    ]
    malformed += [
        '[],"x":[]',
        '[],"text":[]',
        "[{}]}}",
        '[{}]},"pair":{"text":[]',
        "[]],[[]",
    ]
    bodies = [*malformed, '[{"a":"x\ty"}]', '{"a":1}', "null", "", None]
    assert set(evaluate(parse_array("x"), bodies)) == {None}
    assert set(evaluate(parse_objects("x", "struct<a: string>"), bodies)) == {None}


def test_truncated_array_parses_to_null(evaluate):
    body = json.dumps([{"a": "x]", "b": [{"c": 1}], "d": None}, {"a": "}]"}])
    prefixes = [body[:length] for length in range(len(body) + 1)]
    sizes = evaluate(
        array_size(parse_objects("x", "struct<a: string, d: variant>")), prefixes
    )
    assert sizes == [None] * len(body) + [2]


def test_parse_objects_skips_non_objects_and_nulls_mistyped_fields(evaluate):
    body = json.dumps(
        [{"a": 1, "b": "x"}, 7, None, [], '{"a": 2}', {"a": "one", "b": "y"}]
    )
    assert evaluate(parse_objects("x", "struct<a: int, b: string>"), [body]) == [
        [(1, "x"), (None, "y")]
    ]


def test_is_empty_array_allows_whitespace(evaluate):
    bodies = ["[]", " [\n\t]\r\n", "[0]", "[] x", None]
    assert evaluate(is_empty_array("x"), bodies) == [True, True, False, False, False]
