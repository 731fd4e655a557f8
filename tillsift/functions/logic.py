"""Helpers for combining boolean conditions into one column."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, isnull, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return any_of(isnull(name) for name in columns)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in input order. Null conditions count as false."""
    # Avoid `array_compact`, which disables codegen for the whole projection.
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return when(
        any_of(conditions.values()), array_remove(array(*labels), "")
    ).otherwise(array().cast("array<string>"))
