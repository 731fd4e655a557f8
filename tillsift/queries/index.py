"""Registry of built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillsift.queries import (
    audits,
    bronze,
    feed,
    ingestion,
    refresh,
    sales,
    segments,
    silver,
    streams,
    training,
)

_MODULES = (
    refresh,
    ingestion,
    bronze,
    silver,
    sales,
    training,
    segments,
    audits,
    feed,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
