"""Unit tests for column expressions."""

import math
import re
import sys
import unicodedata
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepfree.functions.dates import parse_day, week_start
from stepfree.functions.numbers import (
    format_whole,
    number_text,
    parse_number,
    parse_whole_number,
    whole_number,
)
from stepfree.functions.text import fold, last_token, safe_file_name
from tests import brute_force
from tests.builders import make_df


def apply_to_values(spark, function, values, data_type="string"):
    df = make_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(df.select("place", function(F.col("value"))).collect())
    ]


def check(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(cases, apply_to_values(spark, function, cases, data_type), strict=True)
        )
        == cases
    )


def test_parse_number_returns_null_for_malformed_input(spark):
    invalid_values = [
        "<5",
        "1 234",
        "1,5",
        "5d",
        "5f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "4\n",
        "\t4",
        ".",
        "",
        None,
    ]
    cases = {
        "5": 5.0,
        " 12 ": 12.0,
        "1e3": 1000.0,
        "-.5": -0.5,
        "+2.": 2.0,
        "9" * 20: 1e20,
    }
    check(spark, parse_number, cases | dict.fromkeys(invalid_values))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789.eE+- ,d", max_size=7), min_size=40, max_size=80))
def test_number_parsing_matches_python_reference(spark, texts):
    assert apply_to_values(spark, parse_number, texts) == [
        brute_force.number(text) for text in texts
    ]
    assert apply_to_values(spark, parse_whole_number, texts) == [
        brute_force.station(text) for text in texts
    ]


def test_whole_numbers(spark):
    cases = {7.0: 7, -1.0: -1, 2.0**53 - 1: 2**53 - 1} | dict.fromkeys(
        [1.5, 2.0**53, math.inf, math.nan, None]
    )
    check(spark, whole_number, cases, "double")
    check(
        spark,
        parse_whole_number,
        {"070012": 70012, " 70012.0": 70012, "1.5": None, "9007199254740993": None},
    )


def test_number_formatting(spark):
    check(
        spark,
        number_text,
        {310.0: "310", 1e17: "1" + "0" * 17, 1.5: "1.5", math.nan: None},
        "double",
    )
    check(
        spark,
        format_whole,
        {12345.5: "12,346", 2.5: "2", -0.3: "0", -1234.0: "-1,234", None: None},
        "double",
    )


def test_parse_day_accepts_exactly_two_date_formats(spark):
    invalid_dates = [
        "2023-02-29",
        "31/04/2024",
        "1899-12-31",
        "01/01/2100",
        "2024-1-1",
        "2024-01-01 ",
        "2024",
        "45321",
        None,
    ]
    check(
        spark,
        parse_day,
        {"2024-02-29": date(2024, 2, 29), "03/02/1900": date(1900, 2, 3)}
        | dict.fromkeys(invalid_dates),
    )


def test_weeks_start_on_monday(spark):
    monday = date(2024, 12, 30)
    check(spark, week_start, {monday: monday, date(2025, 1, 5): monday}, "date")


def test_last_token_is_not_trimmed(spark):
    check(spark, last_token, {"a:b:07 ": "07 ", "plain": "plain", "a:": "", None: None})


def test_fold_matches_nfd_normalization_for_every_character(spark):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    texts = [
        all_chars[start : start + 5000] for start in range(0, len(all_chars), 5000)
    ]
    expected = [
        re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", text)).upper()
        for text in texts
    ]
    assert apply_to_values(spark, fold, texts) == expected


def test_file_names_are_safe_and_distinct(spark):
    names = apply_to_values(
        spark, safe_file_name, ["a/x.zip", "b/x.zip", "../..", "é" * 400, "a/_x?y=1"]
    )
    assert len(set(names)) == 5
    assert all(
        re.fullmatch(r"[0-9a-f]{32}-[\w.-]{0,64}", name, re.ASCII) for name in names
    )
