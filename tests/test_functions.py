"""Test column expressions against plain Python results."""

import math
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from coilwatch.functions import numbers, text, tickers, times
from tests.markets import at


@pytest.fixture
def evaluate(spark):
    def run(function, values, data_type="string"):
        df = spark.createDataFrame(
            list(enumerate(values)), f"place int, value {data_type}"
        )
        result = df.orderBy("place").select(function(F.col("value"))).toArrow()
        return result[0].to_pylist()

    return run


@pytest.mark.parametrize("decimals", [2, 4])
def test_round_half_even_uses_exact_binary_value(evaluate, decimals):
    rng = Random(0)
    midpoints = [
        (rng.randrange(-(10**9), 10**9) + 0.5) / 10**decimals for _ in range(2_000)
    ]
    values = [2.675, 0.125, -0.125, 1e15, *midpoints]
    rounded = evaluate(
        lambda value: numbers.round_half_even(value, decimals), values, "double"
    )
    assert rounded == [round(value, decimals) for value in values]


def test_format_decimal_omits_exponent_and_extra_trailing_zeros(evaluate):
    cases = {12345678.9: "12345678.9", 0.0001: "0.0001", 100.0: "100.0", None: "nan"}
    actual = evaluate(lambda value: numbers.format_decimal(value, 4), cases, "double")
    assert actual == list(cases.values())


def test_non_finite_values_become_null(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite, values, "double") == [1.5, None, None, None, None]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.words,
            {"a, b\t c": ["a", "b", "c"], ",\N{NO-BREAK SPACE},": [], "x#": ["x#"]},
        ),
        (
            text.has_words,
            {" # a": False, " ,\t": False, "": False, ",#": True, "a # b": True},
        ),
        (
            text.parse_number,
            {" 1.5 ": 1.5, "-2E2": -200.0, "1d": None, "NaN": None, "": None},
        ),
        (
            text.parse_leading_date,
            {"2024-02-29T09": date(2024, 2, 29), "2025-02-29": None, "2025-6-3": None},
        ),
        (
            text.chat_command,
            {"/run@bot": "run", "/Run now": "Run", " /run": "", None: None},
        ),
        (tickers.tidy_symbol, {"\N{IDEOGRAPHIC SPACE}straße\t": "STRASSE"}),
        (tickers.drop_suffix, {"A.NS.NS": "A.NS", ".NS": "", "A.NSE": "A.NSE"}),
        (tickers.display_symbol, {"A.NS": "A", "^^X": "X", "^A.NS": "^A", "A": "A"}),
    ],
)
def test_text_expressions(evaluate, function, cases):
    assert dict(zip(cases, evaluate(function, cases))) == cases


def test_utc_date_before_and_after_epoch(evaluate):
    days = [date(2025, 6, 30), date(1969, 12, 31)]
    timestamps = [at(day, hour) for day in days for hour in (0, 23)]
    assert evaluate(times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_timestamps_are_formatted_in_ist(evaluate):
    timestamps = [
        at(date(2025, 6, 4), 18, 30) - timedelta(microseconds=offset)
        for offset in (0, 1)
    ]
    formatted = evaluate(times.india_time_text, timestamps, "timestamp")
    assert formatted == ["05 Jun 2025, 00:00 IST", "04 Jun 2025, 23:59 IST"]
