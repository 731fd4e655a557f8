"""Strict parsers that return a typed value if the entire string matches the format, else null.

Spark's built-in casts are too lenient for data cleansing. They accept `2026` and `2026-01-05 x` as
dates and `yes` and `1` as booleans, and they ignore padding, all of which would hide corrupt data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 9)

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A{_DIGITS}\z"
_NUMBER_WITH_EXPONENT = rf"\A{_DIGITS}[eE][+-]?[0-9]++\z"


def parse_date(text: Column) -> Column:
    """Parse a valid `yyyy-M-d` date, from year 0001, with a one- or two-digit month and day."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent, rounded to nine places and below 1e29."""
    parsed = text.try_cast(MONEY)
    # The decimal cast rejects `0e99` and takes minutes on `1e-99999999`. Both should parse as zero.
    near_zero = F.abs(text.try_cast("double")) < 1e-10
    return when(text.rlike(_PLAIN_NUMBER), parsed).when(
        text.rlike(_NUMBER_WITH_EXPONENT),
        when(near_zero, lit(0).cast(MONEY)).otherwise(parsed),
    )


def parse_bool(text: Column) -> Column:
    """Parse `true` or `false`, ignoring ASCII case."""
    return (
        when(text == "FALSE", False)
        .when(text == "TRUE", True)
        .when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))
    )
