"""Tests for parsing, monetary arithmetic and lookup functions."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import array, col

from tests.support.one_by_one import round_half_up
from tillworks.functions import dates, geography, text
from tillworks.functions.money import MONEY_TYPE, convert_currency, divide, to_money


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


# The malformed values in these cases are synthetic.
PARSER_CASES = {
    text.cleaned: {
        " a b ": "a b",
        "  ": None,
        "": None,
        "\ta": "\ta",
        "\xa0": "\xa0",
        None: None,
    },
    text.parse_integer: {
        " +007 ": 7,
        "-3": -3,
        "3.0": None,
        "3\n": None,
        "٣": None,
        "9" * 19: None,
    },
    text.parse_rounded: {
        "2.5": 3,
        "-2.5": -3,
        "0.4": 0,
        "1e2": None,
        ".5": None,
        "5.": None,
    },
    text.parse_date: {
        " 2020-02-29": date(2020, 2, 29),
        "2021-02-29": None,
        "2021-6-1": None,
        "0000-01-01": None,
        "2021-06-01 00:00:00": None,
    },
    text.parse_time: {
        "2021-06-01": datetime(2021, 6, 1),
        "2021-06-01T23:59:59": datetime(2021, 6, 1, 23, 59, 59),
        "2021-06-01 24:00:00": None,
        "2021-06-01 10:00": None,
        "2021-06-01 10:00:00Z": None,
    },
    text.titled: {" éAST  o'vale-x ": "Éast  O'vale-x", "": ""},
    geography.normalize_country: {
        "uk": "GB",
        "EIRE": "IE",
        "nl": "NL",
        "Peru": None,
        None: None,
    },
    geography.country_by_name: {"france": "FR", "gb": "GB", "UK": "UK", "nl": "nl"},
    geography.home_currency: {"GB": "GBP", "IE": "EUR", "gb": "USD", None: "USD"},
}


@pytest.mark.parametrize(
    "function", PARSER_CASES, ids=lambda function: function.__name__
)
def test_parsers_and_lookups_return_expected_values(spark, function):
    assert evaluate(spark, function, PARSER_CASES[function]) == PARSER_CASES[function]


def test_parse_decimal_rounds_once_and_returns_null_on_overflow(spark):
    cases = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1.00004" + "9" * 50: Decimal("1.0000"),
        "0" * 50 + "1": Decimal(1),
        "99999999999999.99995": None,
        "1,000": None,
    }
    assert (
        evaluate(spark, lambda value: text.parse_decimal(value, MONEY_TYPE), cases)
        == cases
    )


@pytest.mark.parametrize("places", [4, 6])
def test_divide_is_exact_near_rounding_boundaries(spark, places):
    rng = random.Random(places)
    pairs = [(1, 0), (0, 7)]
    for _ in range(500):
        divisor = rng.choice([1, -1]) * rng.randrange(1, 10 ** rng.randrange(1, 18))
        midpoint = divisor * (2 * rng.randrange(-999, 999) + 1) // (2 * 10**places)
        pairs.append((midpoint + rng.choice([-1, 0, 1]), divisor))
    df = spark.createDataFrame(
        [(Decimal(a).scaleb(-4), Decimal(b).scaleb(-4)) for a, b in pairs],
        f"a {MONEY_TYPE}, b {MONEY_TYPE}",
    )
    for a, b, quotient in df.select("*", divide(col("a"), col("b"), places)).collect():
        assert quotient == (
            round_half_up(Fraction(a) / Fraction(b), places) if b else None
        )


def test_convert_currency_avoids_double_rounding(spark):
    cases = [
        (Decimal("0.0001"), Decimal("0.4999999999"), Decimal("0.0000")),
        (Decimal("-0.0001"), Decimal("0.5"), Decimal("-0.0001")),
        (Decimal("2"), Decimal("9999999999.99999999"), Decimal("20000000000.0000")),
    ]
    df = spark.createDataFrame(
        cases, f"amount {MONEY_TYPE}, rate decimal(20,10), expected {MONEY_TYPE}"
    )
    results = df.select(
        "expected", convert_currency(col("amount"), col("rate"))
    ).collect()
    assert all(expected == actual for expected, actual in results)


def test_to_money_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        spark.range(10**14, 10**14 + 1).select(to_money(col("id"))).collect()


def test_fiscal_year_starts_in_february_and_periods_start_in_march(spark):
    def get_fiscal_year_and_period(date_col):
        return array(dates.fiscal_year(date_col), dates.fiscal_period(date_col))

    cases = {
        date(2021, 1, 31): [2020, 11],
        date(2021, 2, 1): [2021, 12],
        date(2021, 3, 1): [2021, 1],
    }
    assert evaluate(spark, get_fiscal_year_and_period, cases, "date") == cases
