"""Shared publishing helpers: quality-gated writes, upserts and reports."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, explode, lit

from tillsift.operators.checks import enforce
from tillsift.operators.versions import upsert_rows, find_newer_versions
from tillsift.retail.tables import REPORTS
from tillsift.sources.scratch import ScratchDirectory
from tillsift.sources.tables import PartitionLayout, Table
from tillsift.sources.warehouse import Draft, ProgressMarkers, Warehouse


def publish_with_checks(
    warehouse: Warehouse,
    outputs: Mapping[Table, DataFrame],
    suite_name: str,
    check_fn: Callable[..., DataFrame],
    layouts: Mapping[Table, PartitionLayout | None] | None = None,
    together: bool = False,
    marks: ProgressMarkers | None = None,
) -> list[Row]:
    """Replace tables only if their staged files pass a quality gate, and return its report.

    `check_fn` receives the staged rows of each output, in order. Each table is then replaced
    atomically in that order, or all in one commit if `together` is set. A `GateFailure`
    leaves every table unchanged.
    """
    with warehouse.draft() as draft:
        draft.replace_each(outputs, layouts)
        report = enforce(suite_name, check_fn(*map(draft.written, outputs)))
        for tables in [outputs] if together else [[table] for table in outputs]:
            draft.publish(*tables, marks=marks)
    return report


def publish_reports(warehouse: Warehouse, reports: Mapping[str, DataFrame]) -> None:
    """Compute each report and publish it as a table of the same name in the reports layer."""
    outputs = {
        Table(REPORTS, name, f"The latest {name.replace('_', ' ')}.", df.schema): df
        for name, df in reports.items()
    }
    with warehouse.draft() as draft:
        draft.replace_each(outputs)
        draft.publish()


def upsert(
    draft: Draft, table: Table, changes: DataFrame, key: str, order: Sequence[str] = ()
) -> list[str] | None:
    """Upsert `changes`, which must be unique by `key`, into a table in the draft.

    With `order`, a row is updated only if the change is newer by those columns. For a partitioned
    table, only the affected partitions are rewritten and their names are returned. There is at
    most one per calendar day. Returns None for an unpartitioned table.
    """
    layout = draft.stored(table).layout
    partition_col = (layout.partition() if layout else lit(None)).cast("string")
    current = draft.read(table)
    with ScratchDirectory(draft.warehouse.spark) as scratch:
        existing_versions = current.select(
            key, *order, partition_col.alias("partition")
        )
        changes = scratch.snapshot(changes)
        newer_versions = find_newer_versions(existing_versions, changes, key, order)
        # Without `order`, every change applies and `newer_versions` only identifies the partitions.
        if order:
            newer_versions = scratch.snapshot(newer_versions)
            changes = newer_versions.drop("superseded")
        if layout is None:
            draft.replace(table, upsert_rows(current, changes, key))
            return None
        affected_partitions = newer_versions.select(
            explode(array(partition_col, "superseded.partition"))
        )
        partitions = sorted(
            name for (name,) in affected_partitions.dropna().distinct().collect()
        )
        merged = upsert_rows(draft.read(table, partitions), changes, key)
        draft.replace_partitions(table, merged, partitions)
    return partitions
