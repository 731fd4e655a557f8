"""Full and incremental refresh queries, plus two simulated failure scenarios."""

from contextlib import suppress
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillsift.functions.parsing import MONEY
from tillsift.operators.checks import GateFailure
from tillsift.operators.frames import union_all
from tillsift.plans.gold import publish_segments
from tillsift.plans.incremental import refresh_from_landing
from tillsift.plans.refresh import RefreshPipeline
from tillsift.queries.inputs import (
    simulate_landing_runs,
    read_legacy_tables,
    read_model_tables,
    new_warehouse,
    table,
)
from tillsift.retail.segmentation import TRANSACTION_MODEL
from tillsift.retail.tables import CLEAN, MERGE_LAYOUT, KEY, RAW, REJECTED, SEGMENTS
from tillsift.sources.catalog import create_cataloged_warehouse
from tillsift.sources.scratch import snapshot
from tillsift.sources.tables import Table
from tillsift.sources.warehouse import Warehouse

_LAYERS = {"bronze": RAW, "rejected": REJECTED, "clean": CLEAN, "gold": SEGMENTS}


class _SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


def retail_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the CSV extract and return the published Gold table."""
    warehouse = new_warehouse(spark)
    RefreshPipeline(warehouse).from_csv(table(spark, folder, "snapshot_files"))
    return warehouse.read(SEGMENTS)


def retail_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all layers from the landing files in three incremental runs and return Gold."""
    warehouse = new_warehouse(spark)
    TRANSACTION_MODEL.adopt(warehouse, *read_model_tables(spark, folder))
    clean_df = table(spark, folder, "cleaned_transactions")
    warehouse.replace(CLEAN, clean_df, MERGE_LAYOUT)
    publish_segments(
        warehouse, clean_df, TRANSACTION_MODEL.load(warehouse), MERGE_LAYOUT
    )
    for files_df in simulate_landing_runs(spark, folder, runs=3):
        refresh_from_landing(warehouse, files_df)
    return warehouse.read(SEGMENTS)


def published_tables_in_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each layer via the SQL catalog after a legacy load, then after a full refresh."""
    prefix = f"run_{uuid4().hex}_"
    warehouse = create_cataloged_warehouse(spark, new_warehouse(spark).root, prefix)

    def summarise_catalog_table(release: int, table_def: Table) -> DataFrame:
        df = spark.table(f"{prefix}{table_def}")
        return df.agg(
            lit(release).cast("long").alias("release_number"),
            lit(str(table_def)).alias("table_name"),
            lit(df.columns).alias("column_names"),
            *_build_summary_aggregates(table_def),
        )

    _publish_stored_layers(warehouse, folder)
    before_df = snapshot(
        union_all(summarise_catalog_table(1, layer) for layer in _LAYERS.values())
    )
    RefreshPipeline(warehouse).from_csv(table(spark, folder, "snapshot_files"))
    after_df = snapshot(
        union_all(summarise_catalog_table(2, layer) for layer in _LAYERS.values())
    )
    for layer in {table_def.layer for table_def in warehouse.tables()}:
        spark.sql(f"DROP SCHEMA {prefix}{layer} CASCADE")
    return before_df.union(after_df)


def retail_refresh_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a refresh twice, resume it to completion, and return counts and totals per layer.

    Failures are injected at the two riskiest points: between the two Silver table writes, and
    between training and scoring. Each retry resumes from only the warehouse path and the run ID.
    """
    warehouse = new_warehouse(spark)
    files_df = table(spark, folder, "snapshot_files")

    def fail_after_publish(trigger_table: Table, published_table: Table) -> None:
        if published_table == trigger_table:
            raise _SimulatedFailure

    for trigger_table in (REJECTED, TRANSACTION_MODEL.centroids):
        failing_warehouse = Warehouse(
            spark, warehouse.root, on_publish=partial(fail_after_publish, trigger_table)
        )
        with suppress(_SimulatedFailure):
            RefreshPipeline(failing_warehouse, run_id="rehearsal").from_csv(files_df)
    RefreshPipeline(warehouse, run_id="rehearsal").from_csv(files_df)

    return union_all(
        warehouse.read(table_def).agg(
            lit(layer).alias("layer"), *_build_summary_aggregates(table_def)
        )
        for layer, table_def in _LAYERS.items()
    )


def retail_refresh_halted(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt to refresh the published layers from dirty data and report the outcome.

    For each layer, return whether it was replaced, its row count after the run, and the quality
    check suite that stopped the run, if any.
    """
    warehouse = new_warehouse(spark)
    _publish_stored_layers(warehouse, folder)
    replaced_tables, failed_suite = set(), None
    warehouse.on_publish = replaced_tables.add
    try:
        RefreshPipeline(warehouse).from_rows(table(spark, folder, "raw_transactions"))
    except GateFailure as error:
        failed_suite = error.suite
    return union_all(
        warehouse.read(table_def).agg(
            lit(layer).alias("layer"),
            lit(table_def in replaced_tables).alias("replaced"),
            count("*").alias("row_count"),
            lit(failed_suite).cast("string").alias("stopped_at"),
        )
        for layer, table_def in _LAYERS.items()
    )


def _publish_stored_layers(warehouse: Warehouse, folder: str) -> None:
    legacy_dfs = read_legacy_tables(
        warehouse.spark, folder, "raw", "rejected", "cleaned", "segments"
    )
    with warehouse.draft() as draft:
        draft.replace_each(dict(zip(_LAYERS.values(), legacy_dfs)))
        draft.publish()


def _build_summary_aggregates(table_def: Table) -> list[Column]:
    has_decimal_amount = table_def.schema["amount"].dataType == MONEY
    return [
        count("*").alias("row_count"),
        count_distinct(KEY).alias("distinct_ids"),
        (F.sum("amount") if has_decimal_amount else lit(None).cast(MONEY)).alias(
            "total_amount"
        ),
    ]
