"""Column metadata and Spark catalog registration for published tables."""

from collections.abc import Iterable
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from tillsift.operators.frames import union_all
from tillsift.sources.tables import Table
from tillsift.sources.warehouse import Warehouse


def get_column_metadata(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return one row per published column with its position, type, null count and descriptions."""

    def describe_columns(table: Table) -> DataFrame:
        release = warehouse.release(table.group)
        table_metadata = warehouse.describe(table, release)
        df = warehouse.read(table, release)
        counts_df = df.agg(
            count("*").alias("row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        column_types = lit([field.dataType.simpleString() for field in df.schema])
        comments = lit([field.metadata.get("comment", "") for field in df.schema])
        column_index = col("place")
        return counts_df.select(
            "row_count", posexplode("filled").alias("place", "filled")
        ).select(
            lit(table.name).alias("table_name"),
            lit(df.columns)[column_index].alias("column_name"),
            (column_index + 1).cast("long").alias("ordinal_position"),
            column_types[column_index].alias("data_type"),
            "row_count",
            expr("row_count - filled AS null_count"),
            comments[column_index].alias("column_description"),
            lit(table_metadata.description).alias("table_description"),
        )

    return union_all(map(describe_columns, tables))


def create_cataloged_warehouse(
    spark: SparkSession, root: str, prefix: str = ""
) -> Warehouse:
    """Create a warehouse that updates a table's catalog view whenever the table is published."""
    warehouse = Warehouse(spark, root)
    warehouse.on_publish = partial(register_table, warehouse, prefix=prefix)
    return warehouse


def register_table(warehouse: Warehouse, table: Table, prefix: str = "") -> None:
    """Register the current release as the view `<prefix><layer>.<table>`, including its comments.

    An external table exposes the directories of all releases as partitions, and the view filters
    to the current ones. Replacing the view is therefore the only change visible to SQL users.
    """
    spark = warehouse.spark
    table_metadata = warehouse.describe(table)
    partition_columns = {"load": "string"}
    if table_metadata.layout:
        partition_columns[table_metadata.layout.partition_column] = "date"
    column_types = {
        field.name: field.dataType.simpleString() for field in table_metadata.schema
    } | partition_columns

    table_signature = repr((warehouse.folder(table), column_types, partition_columns))
    external_table = (
        f"{prefix}{table}_{sha256(table_signature.encode()).hexdigest()[:16]}"
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{table.layer}")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({", ".join(map(" ".join, column_types.items()))})
        USING parquet PARTITIONED BY ({", ".join(partition_columns)})
        LOCATION {_quote_sql_string(warehouse.folder(table))}"""
    )
    if table_metadata.folders:
        partition_specs = " ".join(
            f"PARTITION ({_format_partition_spec(path)})"
            for path in table_metadata.folders
        )
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_specs}")
    view_columns = (
        f"{f.name} COMMENT {_quote_sql_string(f.metadata.get('comment', ''))}"
        for f in table_metadata.schema
    )
    path_sql = " || '/' || ".join(f"'{name}=' || {name}" for name in partition_columns)
    current_paths = ", ".join(map(_quote_sql_string, table_metadata.folders)) or "NULL"
    spark.sql(
        f"""CREATE OR REPLACE VIEW {prefix}{table} ({", ".join(view_columns)})
        COMMENT {_quote_sql_string(table_metadata.description)}
        AS SELECT {", ".join(table_metadata.schema.names)} FROM {external_table} WHERE {path_sql} IN ({current_paths})"""
    )


def _format_partition_spec(partition_path: str) -> str:
    pairs = (part.split("=") for part in partition_path.split("/"))
    return ", ".join(f"{name} = {_quote_sql_string(value)}" for name, value in pairs)


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
