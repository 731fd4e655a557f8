"""Date arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff


def days_between(end: Column | str, start: Column | str) -> Column:
    """Return the calendar days from `start` to `end` as a bigint, negative if `end` is earlier."""
    return datediff(end, start).cast("long")
