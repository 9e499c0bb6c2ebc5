"""Unit tests for the column functions. Contact details and malformed strings are synthetic."""

import hashlib
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.builders import NAN, evaluate_column_function, create_df
from tillroll.functions import dates, digests, money, text


def assert_column_results(spark, func, cases: dict, *dtypes: str) -> None:
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, func, inputs, *dtypes),
                strict=True,
            )
        )
        == cases
    )


def test_date_parsing_prefers_month_first_and_requires_exact_format(spark):
    valid = {
        "04/02/2024": date(2024, 4, 2),
        "04-02-2024": date(2024, 4, 2),
        "13-02-2024": date(2024, 2, 13),
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    invalid = [None, "", "1-5-2024", " 2024-01-15", "2024-01-15\n", "2024-01-15 10:00"]
    invalid += ["2024/01/15", "29/02/2023", "02-30-2024", "0000-01-01", "٢٠٢٤-٠١-١٥"]
    assert_column_results(
        spark, dates.resolve_date, valid | dict.fromkeys(invalid), "string"
    )


def test_calendar_string_parsing_matches_exact_field_names(spark):
    cases = {
        "x[YEAR=2024,MONTH=0,DAY_OF_MONTH=15]": date(2024, 1, 15),
        "WEEK_OF_YEAR=9,WEEK_OF_MONTH=2,DAY_OF_MONTH=3,MONTH=11,YEAR=2023": date(
            2023, 12, 3
        ),
        "YEAR=?,YEAR=02024,MONTH=01,DAY_OF_MONTH=29,YEAR=1999": date(2024, 2, 29),
        "YEAR=2024,MONTH=12,DAY_OF_MONTH=1": None,
        "YEAR=2023,MONTH=1,DAY_OF_MONTH=29": None,
        "YEAR=2024,DAY_OF_MONTH=3": None,
        "YEAR=10000,MONTH=0,DAY_OF_MONTH=1": None,
        "YEAR=2024,MONTH=2147483647,DAY_OF_MONTH=99999999999999999999": None,
        "year=2024,month=0,day_of_month=1": None,
    }
    assert_column_results(spark, dates.resolve_date, cases, "string")


@pytest.mark.parametrize(
    "layout", ["yy-MM-dd", "yyyy-MMM-dd", "yyyy-MM", "yyyy-MM-dd HH"]
)
def test_rejects_unsupported_date_formats(spark, layout):
    with pytest.raises(ValueError, match="date layout"):
        dates.parse_date_format(lit(""), layout)


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    noon = datetime(2025, 3, 30, 12)
    deltas = {0: 0, 0.999999: 0, -0.000001: -1, -2: -2, 86_400.5: 86_400}
    cases = {
        (noon, noon + timedelta(seconds=delta)): floored
        for delta, floored in deltas.items()
    }
    assert_column_results(
        spark, dates.seconds_between, cases, "timestamp_ntz", "timestamp_ntz"
    )


def test_line_amount_boundary_values(spark):
    cases = {
        (2.01, 1, 0.5): Decimal("1.01"),
        (2.01, -1, 0.5): Decimal("-1.01"),
        (10.0, 1, 1.5): Decimal("-5.00"),
        (0.00005, 100, 0.0): Decimal("0.01"),
        (1e13, 999, 0.0): Decimal("9990000000000000.00"),
        (1e13, 1000, 0.0): None,
        (1e14, 0, 0.0): None,
        (1.0, 10**9, 0.0): None,
        (1.0, 1, 1000.0): None,
        (1.0, 1, None): None,
        (1.0, 1, NAN): None,
        (float("inf"), 1, 0.0): None,
    }
    assert_column_results(spark, money.line_amount, cases, "double", "bigint", "double")


def test_line_amount_matches_decimal_arithmetic(spark):
    def round_half_up(value: object, precision: str) -> Decimal:
        return Decimal(str(value)).quantize(Decimal(precision), ROUND_HALF_UP)

    rng, cases = Random(1), {}
    for _ in range(3000):
        price = rng.randrange(10**7) / 10**5
        discount = rng.randrange(41) / 40
        quantity = rng.randrange(-9, 99)
        exact = (
            round_half_up(price, "0.0001")
            * (1 - round_half_up(discount, "0.0001"))
            * quantity
        )
        cases[price, quantity, discount] = round_half_up(exact, "0.01")
    assert_column_results(spark, money.line_amount, cases, "double", "bigint", "double")


def test_ratio_avoids_double_rounding(spark):
    quotients = {
        ("0.01", "2"): Decimal("0.01"),
        ("-0.01", "2"): Decimal("-0.01"),
        ("49999.99", "10000000"): Decimal("0.00"),
        ("-49999.99", "10000000"): Decimal("0.00"),
        ("1", "0"): None,
    }
    cases = {tuple(map(Decimal, pair)): value for pair, value in quotients.items()}
    assert_column_results(
        spark, money.rounded_ratio, cases, money.TOTAL_TYPE, money.TOTAL_TYPE
    )


def test_title_case_treats_only_spaces_as_word_boundaries(spark):
    cases = {
        " UPI ": "Upi",
        "e-WALLET": "E-wallet",
        "émile  d'OR": "Émile  D'or",
        "\tab\xa0CD\nEF gh": "\tab\xa0cd\nef Gh",
        "  ": "",
        None: None,
    }
    assert_column_results(spark, text.title_case, cases, "string")


def test_category_cleaning_fills_nulls_and_expands_abbreviations(spark):
    cases = {
        " ELEC": "Electronics",
        "home": "Home Appliances",
        "Elec.": "Elec.",
        "": "",
    }
    cases[None] = "Unknown"
    assert_column_results(
        spark, lambda raw: text.clean_label(raw, "category"), cases, "string"
    )


def test_header_normalization_matches_in_spark_and_python(spark):
    cases = {
        " City\t": "city",
        "PRODUCT-ID": "product_id",
        "\xa0(Net  Price) ": "net__price",
    }
    assert_column_results(spark, text.clean_header, cases, "string")
    assert {header: text.clean_column_name(header) for header in cases} == cases


def test_bigint_parsing_never_rounds_or_overflows(spark):
    valid = {"12": 12, "+12.0": 12, "1.2E1": 12, "1200e-2": 12, "12.": 12, "-0.0": 0}
    valid |= {"9223372036854775807": 2**63 - 1, "9007199254740993.0": 2**53 + 1}
    invalid = [
        "1.5",
        "12e-1",
        "1.0000000000000000000001",
        "9223372036854775808",
        "1e19",
        "1e999999",
    ]
    invalid += [" 12", "1,299", "two", "", ".", "e1", None]
    cases = valid | dict.fromkeys(invalid)
    assert_column_results(
        spark, lambda raw: text.parse_as(raw, "bigint"), cases, "string"
    )


def test_double_parsing_accepts_only_decimal_and_scientific_notation(spark):
    invalid = ["10%", "1,299.00", "NaN", "Infinity", "1d", "0x10", "1 ", "1e"]
    cases = {"5E-2": 0.05, ".5": 0.5, "-3.": -3.0} | dict.fromkeys(invalid)
    assert_column_results(
        spark, lambda raw: text.parse_as(raw, "double"), cases, "string"
    )


def test_contacts_are_lowercased_and_trimmed_before_hashing(spark):
    def sha256(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    cases = {
        " ÉVA@Example.com ": sha256("éva@example.com"),
        "555-0100\t": sha256("555-0100\t"),
    }
    cases |= dict.fromkeys([None, "", "  ", " NOT provided"], "MASKED_NONE")
    assert_column_results(spark, digests.mask_contact, cases, "string")


def test_row_fingerprints_match_distinct_semantics(spark):
    schema = {"left": "string", "right": "string", "price": "double"}
    words = [None, "", "a", "A", "aa", "null", '","right":"a']
    prices = [None, NAN, 0.0, -0.0, 0.3, 0.1 + 0.2]
    df = create_df(
        spark, [(a, b, price) for a in words for b in words for price in prices], schema
    )
    fingerprints_df = df.select(digests.row_fingerprint(df.dtypes))
    assert fingerprints_df.distinct().count() == df.distinct().count() == 7 * 7 * 5
