"""Build Silver from a full Bronze load and update it incrementally from the recurring feed."""

from functools import partial

from pyspark.sql import DataFrame, Row

from tillsift.operators.checks import enforce
from tillsift.operators.sieve import look_up_keys
from tillsift.operators.versions import get_latest_per_key
from tillsift.plans.publishing import publish_with_checks, upsert
from tillsift.retail.cleansing import validate_and_split
from tillsift.retail.suites import silver_audit, silver_gate, silver_merge_gate
from tillsift.retail.tables import (
    CLEAN,
    CLEAN_COLUMN_NAMES,
    FEED_REJECTED,
    KEY,
    RAW,
    REJECTED,
    VERSION_STAMP,
    VERSION_ORDER,
    version_stamp,
)
from tillsift.session import run_concurrently
from tillsift.sources.scratch import ScratchDirectory
from tillsift.sources.tables import PartitionLayout, Table
from tillsift.sources.warehouse import Draft, Warehouse


def build_silver(
    warehouse: Warehouse,
    raw: DataFrame,
    layout: PartitionLayout | None = None,
    together: bool = False,
) -> list[Row]:
    """Validate Bronze rows once and publish the clean and rejected tables if the gate passes."""
    with ScratchDirectory(warehouse.spark) as scratch:
        validated, clean, rejected = validate_and_split(raw, scratch)
        return publish_pair(
            warehouse, raw, clean, rejected, validated, layout, together
        )


def publish_pair(
    warehouse: Warehouse,
    raw: DataFrame,
    clean: DataFrame,
    rejected: DataFrame,
    validated: DataFrame | None = None,
    layout: PartitionLayout | None = None,
    together: bool = False,
) -> list[Row]:
    """Publish a split of `raw` as the Silver tables. Return the gate report, or raise on failure.

    The rejected table is replaced first, so clean rows are never visible without the corresponding
    rejected rows. With `together`, both tables are replaced in one commit.
    """
    validated_or_raw = raw if validated is None else validated

    def run_gate(staged_rejected: DataFrame, staged_clean: DataFrame) -> DataFrame:
        return silver_gate(raw, validated_or_raw, staged_clean, staged_rejected)

    outputs = {REJECTED: rejected, CLEAN: clean}
    return publish_with_checks(
        warehouse, outputs, "silver_gate", run_gate, {CLEAN: layout}, together
    )


def read_silver_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the clean and rejected tables from the same release."""
    release = warehouse.release(CLEAN.group)
    return warehouse.read(CLEAN, release), warehouse.read(REJECTED, release)


def audit_silver(warehouse: Warehouse, sound_release: int | None = None) -> None:
    """Raise unless the published Silver tables reconcile with the published Bronze table.

    `sound_release` is a Bronze release known to satisfy the source contract.
    """
    release = warehouse.release(RAW.group)
    raw = warehouse.read(RAW, release)
    unique_ids = release.number == sound_release
    report = silver_audit(
        raw, *read_silver_tables(warehouse), by_checksum=True, unique_ids=unique_ids
    )
    enforce("silver_audit", report)


def get_latest_transactions(clean_records: DataFrame) -> DataFrame:
    """Return the latest version of each transaction from valid, cleaned feed records."""
    versions = clean_records.select(*CLEAN_COLUMN_NAMES, *VERSION_ORDER)
    return get_latest_per_key(versions, KEY, VERSION_ORDER)


def get_versioned_transactions(clean_records: DataFrame) -> DataFrame:
    """Return the latest transactions with version stamps, for merging into Silver or Gold."""
    return get_latest_transactions(clean_records).select(
        *CLEAN_COLUMN_NAMES, version_stamp(*VERSION_ORDER)
    )


def quarantine_once(draft: Draft, table: Table, rejected: DataFrame) -> None:
    """Deduplicate rejected feed records and append those not already in the quarantine table."""
    existing_ids = look_up_keys(
        draft.read(table).select("record_id"), rejected, "record_id"
    )
    draft.append(
        table, rejected.distinct().join(existing_ids, "record_id", "left_anti")
    )


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> list[str] | None:
    """Upsert new and corrected transactions into the clean table and quarantine rejected records.

    Nothing is deleted. Each merged row stores its version, so the merge is idempotent and batches
    can be applied in any order. Returns the rewritten partitions, or None if unpartitioned.
    """
    with ScratchDirectory(warehouse.spark) as scratch, warehouse.draft() as draft:
        _, clean, rejected = validate_and_split(feed, scratch)
        upsert_clean = partial(
            upsert,
            draft,
            CLEAN,
            get_versioned_transactions(clean),
            KEY,
            [VERSION_STAMP],
        )
        quarantine_rejected = partial(quarantine_once, draft, FEED_REJECTED, rejected)
        partitions, _ = run_concurrently(
            warehouse.spark, [upsert_clean, quarantine_rejected]
        )
        # Every partition containing a merged id was rewritten, so the rest cannot have conflicts.
        enforce("silver_merge_gate", silver_merge_gate(draft.written(CLEAN)))
        draft.publish()
    return partitions
