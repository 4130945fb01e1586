"""Tests for money, date and text column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.functions.dates import parse_compact_date
from duebook.functions.money import divide_money, divide_integral
from duebook.functions.text import utf16_length
from tests.support.compare import collect_rows
from tests.support.extracts import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_sql_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_money_division_truncates_toward_zero(spark):
    cases = [
        ("100", "339", Decimal("0.2949")),
        ("-600", "900", Decimal("-0.6666")),
        ("600", "-900", Decimal("-0.6666")),
        ("922337203685477.5807", "3", Decimal("307445734561825.8602")),
        ("1", "0", None),
        (None, "1", None),
    ]
    df = make_df(
        spark, [case[:2] for case in cases], "a decimal(19,4), b decimal(19,4)"
    )
    result_df = df.select(divide_money(F.col("a"), F.col("b")))
    assert collect_rows(result_df) == [case[2:] for case in cases]


def test_integer_division_truncates_toward_zero(spark):
    df = make_df(spark, [(7, 2), (-7, 2), (1, 0)], "a bigint, b bigint")
    assert collect_rows(df.select(divide_integral(F.col("a"), F.col("b")))) == [
        (3,),
        (-3,),
        (None,),
    ]


def test_parse_compact_date_accepts_only_valid_yyyymmdd(spark):
    valid_dates = {
        "20120229": date(2012, 2, 29),
        "17530101": date(1753, 1, 1),
        "99991231": date.max,
    }
    # Synthetic, deliberately malformed dates.
    invalid_dates = [
        "20130229",
        "17521231",
        "00000000",
        "20141301",
        "2014011",
        "201401011",
        " 20140101",
    ]
    invalid_dates += [
        "20140101\n",
        "2014-1-1",
        "２０１４０１０１",
        "+0140101",
        "",
        None,
    ]
    df = make_df(
        spark, [(text,) for text in [*valid_dates, *invalid_dates]], "given string"
    )
    parsed = dict(collect_rows(df.select("given", parse_compact_date(F.col("given")))))
    assert parsed == valid_dates | dict.fromkeys(invalid_dates)


def test_utf16_length_counts_code_units(spark):
    expected_lengths = {"": 0, " a ": 3, "Ø": 1, "é": 2, "🔧": 2, None: None}
    df = make_df(spark, [(text,) for text in expected_lengths], "name string")
    assert (
        dict(collect_rows(df.select("name", utf16_length("name")))) == expected_lengths
    )
