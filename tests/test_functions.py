"""Tests comparing column expressions with plain Python. All malformed input is synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tillsift.functions.aggregates import checksum, flag_rates, rounded_mean
from tillsift.functions.dates import days_between
from tillsift.functions.logic import matching_labels
from tillsift.functions.parsing import parse_bool, parse_date, parse_decimal
from tillsift.functions.text import (
    normalize_optional,
    normalize_required,
    trim_whitespace,
)
from tillsift.operators.frames import create_small_dataframe

# Exclude the four ASCII separators, which Python treats as whitespace but Unicode does not.
SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)

batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def texts(*fragments: str):
    text = st.lists(st.sampled_from(fragments), max_size=6).map("".join)
    return st.lists(text, min_size=100, max_size=150)


def apply_to_values(spark, column_fn, values: list) -> list:
    result_df = create_small_dataframe(spark, zip(values), "text string").select(
        column_fn(col("text"))
    )
    return [value for (value,) in result_df.collect()]


def python_date(text: str) -> date | None:
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def python_amount(text: str) -> Decimal | None:
    match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    if not match or abs(float(text)) > 1e30:
        return None
    rounded = Decimal(text).quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=50))
    return rounded if rounded.copy_abs() < Decimal("1e29") else None


@batch_settings
@given(values=texts(*SPACES, "a", "NULL", "~", "!", "\x1f", "\xe0", "\u200b", "\ufeff"))
def test_trim_removes_only_unicode_whitespace(spark, values):
    assert apply_to_values(spark, trim_whitespace, values) == [
        text.strip(SPACES) for text in values
    ]


@batch_settings
@given(
    values=texts(
        "2024-", "0000-", "1900-", "02-", "2-", "13-", "29", "31", "1", " ", "T", "\n"
    )
)
@example(
    values=["2024-02-29", "1900-02-29", "0001-1-1", "9999-12-31", "1582-10-10", "2026"]
)
@example(
    values=[
        "2024-01-05 x",
        "2024-01-05\n",
        "+2024-01-05",
        "12024-01-05",
        "\uff12024-01-05",
    ]
)
def test_parse_date_accepts_only_complete_valid_dates(spark, values):
    assert apply_to_values(spark, parse_date, values) == list(map(python_date, values))


@batch_settings
@given(values=texts("0", "5", "19", ".", "e", "E", "+", "-", " ", ",", "d"))
@example(
    values=[
        "+3.00",
        "1.",
        ".5",
        "5e-10",
        "-5e-10",
        "4.9e-10",
        "0e99",
        "1e-99999999",
        "NaN",
    ]
)
@example(
    values=["9" * 29, "9" * 29 + ".9999999995", "1e29", "1e28", "1e99999999", "\u0665"]
)
@example(
    values=[
        "0" * 500 + "1",
        "0." + "3" * 500,
        "1" + "0" * 50 + "e-45",
        "0.001e31",
        "1\n",
    ]
)
def test_parse_decimal_is_exact_to_nine_places(spark, values):
    assert apply_to_values(spark, parse_decimal, values) == list(
        map(python_amount, values)
    )


def test_parse_bool_accepts_only_true_and_false(spark):
    expected = {"TRUE": True, "tRuE": True, "FALSE": False, "false": False}
    expected |= dict.fromkeys(
        ["yes", "1", "t", "", " true", "true\n", "fal\u017fe", None]
    )
    assert apply_to_values(spark, parse_bool, list(expected)) == list(expected.values())


def test_blank_strings_become_null_only_for_required_fields(spark):
    values = [None, "NULL", "\tNULL ", "null", "", "\xa0", " a b "]
    assert apply_to_values(spark, normalize_required, values) == [
        *[None] * 3,
        "null",
        None,
        None,
        "a b",
    ]
    assert apply_to_values(spark, normalize_optional, values) == [
        *[None] * 3,
        "null",
        "",
        "",
        "a b",
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (["0.01", "0.02"], "0.02"),
        (["-0.01", "-0.02", None], "-0.02"),
        (["0.005"] * 99_999 + ["0.004999999"], "0.00"),
        (["9e28", "9e28"], "9e28"),
        ([f"{6 * 10**28 + 1}.11", f"{6 * 10**28 + 3}.33", "1"], f"{4 * 10**28 + 1}.81"),
        (["2e14", "-0.01"], "1e14"),
        (["-2e14", "0.010000001"], "-99999999999999.99"),
        ([None], None),
    ],
    ids=[
        "half up",
        "half down",
        "just under half",
        "total overflows",
        "cents of a huge total",
        "mixed signs",
        "mixed signs, under half",
        "no values",
    ],
)
def test_rounded_mean_avoids_double_rounding(spark, amounts, expected):
    df = create_small_dataframe(
        spark, [(a and Decimal(a),) for a in amounts], "amount decimal(38,9)"
    )
    assert df.agg(rounded_mean(col("amount"))).first()[0] == (
        expected and Decimal(expected)
    )


def test_known_flag_rate_excludes_defaulted_values(spark):
    rows = [
        ("a", True, False),
        ("a", False, False),
        ("a", False, True),
        ("a", None, None),
    ]
    df = create_small_dataframe(
        spark, [*rows, ("b", False, True)], "g string, flag boolean, gone boolean"
    )
    rates_df = df.groupBy("g").agg(*flag_rates(col("flag"), col("gone")))
    assert sorted(rates_df.collect()) == [("a", 0.25, 0.5), ("b", 0.0, None)]


def test_checksum_reflects_nulls_duplicates_and_column_boundaries_but_not_row_order(
    spark,
):
    def checksum_of(*rows):
        return (
            create_small_dataframe(spark, rows, "a string, b string")
            .agg(checksum(["a", "b"]))
            .first()
        )

    row_a, row_b = ("x", None), (None, "x")
    assert checksum_of(row_a, row_b) == checksum_of(row_b, row_a)
    checksums = [
        checksum_of(row_a, row_a),
        checksum_of(row_b, row_b),
        checksum_of(row_a, row_b),
        checksum_of(("ab", "c")),
        checksum_of(("a", "bc")),
        checksum_of(),
    ]
    assert len(set(checksums)) == len(checksums)


def test_matching_labels_preserves_order_and_treats_null_as_false(spark):
    null_flag = lit(None).cast("boolean")
    labels = matching_labels(
        {"z": lit(True), "n": null_flag, "f": lit(False), "a": lit(True)}
    )
    assert spark.range(1).select(labels, matching_labels({"n": null_flag})).first() == (
        ["z", "a"],
        [],
    )


def test_days_between_counts_leap_day(spark):
    df = create_small_dataframe(
        spark, [(date(2024, 3, 1), date(2024, 2, 28))], "late date, early date"
    )
    assert df.select(
        days_between("late", "early"), days_between("early", "late")
    ).first() == (2, -2)
