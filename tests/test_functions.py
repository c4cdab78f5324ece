"""Edge-case tests for the money, rate and timestamp functions. The malformed strings are synthetic test data."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.money import parse_money
from cardsieve.functions.rates import rate_pct, divide_half_up
from cardsieve.functions.times import epoch_micros, parse_timestamp
from cardsieve.session import create_small_df


def assert_maps(spark, expression: Column, schema: str, expected: dict) -> None:
    inputs = [value if isinstance(value, tuple) else (value,) for value in expected]
    results = create_small_df(spark, inputs, schema).select(expression).collect()
    assert dict(zip(expected, [row[0] for row in results], strict=True)) == expected


def test_parse_money_returns_exact_decimal_or_null(spark):
    valid_cases = {
        "$-77.00": "-77",
        "$1,014.57": "1014.57",
        " -$3.10 ": "-3.1",
        "12.5": "12.5",
        "1 2,$": "12",
        "-0": "0",
        "0000000007": "7",
        "$9,999,999,999.99": "9999999999.99",
    }
    invalid_inputs = [
        None,
        "",
        "$",
        "-",
        "NaN",
        "1e3",
        "€5",
        "+5",
        ".5",
        "5.",
        "5.123",
        "5\n",
        "\t5",
        "５",
        "0" * 11,
        "--5",
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_maps(spark, parse_money(F.col("text")), "text string", expected)


def test_rate_pct_rounds_half_up_even_for_counts_beyond_double_precision(spark):
    expected = {
        (1, 3): 33.3333,
        (2, 3): 66.6667,
        (1, 128): 0.7813,
        (1, 2_000_000): 0.0001,
        (1, 2_000_001): 0.0,
        (4 * 10**12, 8 * 10**18 + 1): 0.0,
        (0, 0): None,
    }
    assert_maps(spark, rate_pct("part", "whole"), "part long, whole long", expected)


def test_divide_half_up_rounds_ties_away_from_zero(spark):
    expected = {(5, 2): 3, (-5, 2): -3, (-4, 3): -1, (0, 7): 0}
    assert_maps(
        spark,
        divide_half_up(F.col("total"), F.col("size")),
        "total long, size long",
        expected,
    )


def test_parse_timestamp_accepts_only_valid_values_in_exact_format(spark):
    invalid_inputs = [
        "2019-02-29 10:00:00",
        "2019-01-01 24:00:00",
        "2019-1-1 10:00:00",
        "2019-01-01T10:00:00",
        "2019",
    ]
    expected = {"2015-03-08 02:30:00": datetime(2015, 3, 8, 2, 30)} | dict.fromkeys(
        invalid_inputs
    )
    assert_maps(spark, parse_timestamp(F.col("text")), "text string", expected)


def test_epoch_micros_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2015, 3, 8, 2, 30),
        datetime(2015, 11, 1, 1, 30, 0, 1),
        datetime(1969, 12, 31),
        datetime.max,
    ]
    expected = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    assert_maps(spark, epoch_micros(F.col("time")), "time timestamp_ntz", expected)
