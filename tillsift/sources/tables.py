"""Table definitions: schemas, descriptions and partition layouts."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64
from pyspark.sql.types import DataType, StructField, StructType

from tillsift.operators.checks import has_schema
from tillsift.session import get_shuffle_partitions

# Salt buckets per table partition. Adaptive query execution splits large buckets further.
_NUM_SALT_BUCKETS = 8


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names, types or order differ from the table schema."""


@dataclass(frozen=True)
class Table:
    """A published table. Tables in the same `group` can be published together atomically.

    Its files may also contain `hidden` columns, which are read only by jobs that update the table.
    """

    layer: str
    name: str
    description: str = field(compare=False)
    schema: StructType = field(compare=False)
    group: str = ""
    hidden: StructType = field(default_factory=StructType, compare=False)

    def __post_init__(self) -> None:
        if not self.group:
            object.__setattr__(self, "group", str(self))

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class PartitionLayout:
    """Daily or monthly partitioning on a non-null date column, with optional clustering."""

    date_column: str
    unit: Literal["day", "month"] = "day"
    cluster_by: Sequence[str] = ()

    @property
    def partition_column(self) -> str:
        return (
            self.date_column
            if self.unit == "day"
            else f"{self.date_column}_{self.unit}"
        )

    def partition(self) -> Column:
        """Return the expression for a row's partition date."""
        day = col(self.date_column)
        return day if self.unit == "day" else trunc(day, self.unit)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to write few files per partition, still splitting large ones across tasks."""
        df = df.withColumn(self.partition_column, self.partition())
        if not self.cluster_by:
            salted_df = df.withColumn(
                "_salt", pmod(xxhash64(df.columns[0]), lit(_NUM_SALT_BUCKETS))
            )
            return salted_df.hint("rebalance", self.partition_column, "_salt").drop(
                "_salt"
            )
        sort_columns = [self.partition_column, *self.cluster_by]
        # Without an explicit partition count, Spark would coalesce small ranges and a single task
        # would write all the files sequentially.
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_columns
        )
        return partitioned_df.sortWithinPartitions(*sort_columns)


def define_column(name: str, data_type: DataType, description: str) -> StructField:
    """Define a column with a description. Nullability is enforced by the data quality checks."""
    return StructField(name, data_type, metadata={"comment": description})


def with_column_descriptions(df: DataFrame, table: Table) -> DataFrame:
    """Validate the schema and attach column descriptions, which Parquet stores in every file."""
    schema = StructType(
        [*table.schema, *(f for f in table.hidden if f.name in df.columns)]
    )
    if not has_schema(df, schema):
        actual = df.schema.simpleString()
        expected = schema.simpleString()
        raise SchemaMismatchError(
            f"{table} is declared as {expected}, but the rows are {actual}"
        )
    return df.select(*(col(f.name).alias(f.name, metadata=f.metadata) for f in schema))
