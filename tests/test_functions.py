"""Tests for scalar column functions against fixed examples and Python reference implementations."""

import itertools
import math
import re
import sys
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate
from visadocket.functions import cells, names, numbers, periods, text, wages
from visadocket.schema import CALENDAR, DATE, FISCAL, NUMBER, TEXT

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]


def assert_evaluates_to(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, data_type, expected)))
        == expected
    )


def test_only_exact_missing_markers_become_null(spark):
    unchanged = {cell: cell for cell in [" N/A", "none", " ", "007", "-"]}
    missing = dict.fromkeys([*cells.MISSING_MARKERS, None])
    assert_evaluates_to(spark, cells.text_cell("x"), TEXT, unchanged | missing)


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid = {
        "2023-10-01": datetime(2023, 10, 1),
        " 10/1/2023 ": datetime(2023, 10, 1),
        "02/29/2024": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1500-01-02T23:59:59": datetime(1500, 1, 2, 23, 59, 59),
    }
    invalid = [
        *(
            "2023-02-30",
            "2/29/2023",
            "13/1/2023",
            "1/1/23",
            "2023-1-5",
            "2023",
            "45000",
            "TBD",
        ),
        *(
            "2023-10-01 24:00:00",
            "2023-10-01 10:00",
            "2023-10-01 10:00:00.5",
            "0000-01-01",
        ),
        *(
            "2023-10-01T10:00:00Z",
            "2023-10-01\n",
            "\t2023-10-01",
            "1/1/2023 10:00:00",
            "",
            None,
        ),
    ]
    assert_evaluates_to(
        spark, cells.date_cell("x"), TEXT, valid | dict.fromkeys(invalid)
    )


def test_number_parsing_matches_decimal_grammar(spark):
    pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    generated = (
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("9.e- d", repeat=n)
    )
    edge_cases = [
        "$1,000",
        "NaN",
        "inf",
        "Infinity",
        "0x1p3",
        "1f",
        "1\n",
        "\t1",
        "٣",
        "+1E+3",
        "1e308",
    ]

    def parse_number(cell):
        return (
            float(cell)
            if pattern.fullmatch(cell) and math.isfinite(float(cell))
            else None
        )

    assert_evaluates_to(
        spark,
        cells.number_cell("x"),
        TEXT,
        {cell: parse_number(cell) for cell in [*generated, *edge_cases]},
    )


def test_years_must_be_integers(spark):
    expected = {
        "2023": 2023,
        " 2023.0": 2023,
        "2.023e3": 2023,
        "2023.5": None,
        "1e12": None,
    }
    assert_evaluates_to(spark, cells.year_cell("x"), TEXT, expected)


def test_non_finite_values_become_null(spark):
    values = [math.inf, -math.inf, math.nan, None, -1.5, 5e-324, 1.7e308]
    assert (
        evaluate(spark, numbers.finite_or_null("x"), NUMBER, values)
        == [None] * 4 + values[4:]
    )


def test_rounds_half_away_from_zero(spark):
    expected = {
        0.5: 1,
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        7.6: 8,
        1e300: 1e300,
        None: None,
    }
    assert_evaluates_to(spark, numbers.round_half_up("x"), NUMBER, expected)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text([*WHITESPACE_CHARS, *"aZ.ßéǆﬁ​\U0001f600"]), min_size=30, max_size=60
    )
)
def test_text_normalization_matches_python(spark, values):
    expected = [" ".join(value.split()).upper() for value in values]
    assert evaluate(spark, text.normalize_text("x"), TEXT, values) == expected
    assert evaluate(spark, text.normalize_text("x"), TEXT, expected) == expected
    assert evaluate(spark, text.trim_whitespace("x"), TEXT, values) == [
        value.strip() for value in values
    ]


def test_long_text_is_fully_normalized(spark):
    words = "word " * 200_000
    expected = {words: words.strip().upper(), f"{words}\t end": f"{words}end".upper()}
    assert_evaluates_to(spark, text.normalize_text("x"), TEXT, expected)


def test_null_normalizes_to_empty_string(spark):
    assert_evaluates_to(spark, text.normalize_text("x"), TEXT, {None: ""})


def test_location_keeps_separator_and_place_requires_city_and_state(spark):
    assert_evaluates_to(
        spark, text.format_location("x", "x"), TEXT, {" a": " a,  a", None: ", "}
    )
    assert_evaluates_to(
        spark,
        text.place("x", F.lit("tx ")),
        TEXT,
        {" a": "A, TX", "\t": None, None: None},
    )


@pytest.mark.parametrize(("fix_biweekly", "biweekly"), [(False, 520), (True, 260)])
def test_annual_wage(spark, fix_biweekly, biweekly):
    expected = {
        "per Hour": 20800,
        "Week": 520,
        "Bi-Monthly": 260,
        "MONTH": 120,
        " yearly": 10,
    }
    expected |= {"Bi-Weekly": biweekly, "Annual": None, None: None}
    assert_evaluates_to(
        spark, wages.annual_wage(F.lit(10.0), "x", fix_biweekly), TEXT, expected
    )


def test_derives_month_and_fiscal_periods_from_date(spark):
    year = periods.fiscal_year("x")
    columns = [
        periods.month_label("x"),
        periods.fiscal_quarter("x"),
        periods.fiscal_label(year),
    ]
    expected = {
        datetime(2023, 9, 30, 23, 59, 59): ("2023-09", 4, "FY2023"),
        datetime(2023, 10, 1): ("2023-10", 1, "FY2024"),
        datetime(2024, 2, 29): ("2024-02", 2, "FY2024"),
        datetime(987, 4, 1): ("0987-04", 3, "FY987"),
        None: (None, None, None),
    }
    assert_evaluates_to(spark, F.struct(*columns), DATE, expected)


@pytest.mark.parametrize(
    ("year_type", "year_of"), [(CALENDAR, F.year), (FISCAL, periods.fiscal_year)]
)
def test_every_date_is_within_its_year_bounds(spark, year_type, year_of):
    first_day = periods.year_first_day(F.lit(year_type), year_of("x"))
    last_day = periods.year_last_day(F.lit(year_type), year_of("x"))
    dates = [date(2023, 1, 1) + timedelta(offset) for offset in range(731)]
    assert all(evaluate(spark, F.col("x").between(first_day, last_day), "date", dates))


def test_period_label(spark):
    label = periods.period_label("x", F.date_add("x", 365))
    assert_evaluates_to(
        spark, label, "date", {date(2023, 10, 1): "Oct 01, 2023 — Sep 30, 2024"}
    )


def test_extract_name_aliases(spark):
    expected = {
        "ACME TOOLS, L.L.C.": ["ACMETOOLS"],
        'ACME & CO. D/B/A "ROAD RUNNER"': ["ACME", "ROADRUNNER"],
        "COINCO INC": ["COINCO"],
        "-": [],
    }
    assert_evaluates_to(spark, names.extract_name_aliases("x"), TEXT, expected)


def test_normalize_fein(spark):
    # These FEINs are synthetic test data.
    expected = {
        "01-2345678": "012345678",
        "012345678": "012345678",
        "99-9999999": None,
        "1": None,
    }
    assert_evaluates_to(spark, names.normalize_fein("x"), TEXT, expected)
