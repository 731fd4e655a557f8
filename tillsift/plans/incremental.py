"""Incremental pipeline: append landed CSV files to Bronze, merge into Silver and score into Gold.

Landing runs are numbered. Silver and Gold each store their last processed run as a high-water mark
in the same release as their data, so each layer catches up after an interruption between layers.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsift.clustering.scoring import assign_clusters
from tillsift.functions.text import normalize_required
from tillsift.operators.checks import check_row_count, enforce
from tillsift.operators.frames import union_all
from tillsift.operators.sieve import look_up_keys
from tillsift.operators.versions import get_latest_per_key
from tillsift.plans.bronze import append_landing
from tillsift.plans.gold import load_scoring_model
from tillsift.plans.publishing import upsert
from tillsift.retail.cleansing import validate_and_split
from tillsift.retail.suites import prediction_gate, silver_merge_gate
from tillsift.retail.tables import (
    CLEAN,
    CLEAN_COLUMN_NAMES,
    KEY,
    LANDED,
    LANDED_REJECTED,
    SEGMENTS,
    VERSION_STAMP,
    version_stamp,
)
from tillsift.session import run_concurrently
from tillsift.sources.scratch import ScratchDirectory
from tillsift.sources.tables import Table
from tillsift.sources.warehouse import Draft, Release, Warehouse

LANDED_THROUGH = "landed_through"


def refresh_from_landing(warehouse: Warehouse, files: str | DataFrame) -> None:
    """Process newly landed files through Bronze, Silver and Gold without retraining.

    Silver and Gold must already be published. A failed check blocks the downstream layers.
    """
    append_landing(warehouse, files)
    merge_landed(warehouse)
    score_landed(warehouse)


def merge_landed(warehouse: Warehouse) -> None:
    """Upsert unprocessed Bronze records into Silver and quarantine the rejected ones."""
    with ScratchDirectory(warehouse.spark) as scratch, warehouse.draft() as draft:
        last_processed_run = _get_last_processed_run(draft, CLEAN)
        latest_run = draft.base(LANDED.group).number
        if last_processed_run == latest_run:
            return
        records_df = _read_landed_between(draft, last_processed_run, latest_run)
        _, clean_df, rejected_df = validate_and_split(records_df, scratch)
        version_col = version_stamp("received_at", "record_position", file="file_name")
        latest_df = get_latest_per_key(
            clean_df.select(*CLEAN_COLUMN_NAMES, version_col), KEY, [VERSION_STAMP]
        )
        upsert_task = partial(upsert, draft, CLEAN, latest_df, KEY, [VERSION_STAMP])
        quarantined_df = rejected_df.select(LANDED_REJECTED.schema.names)
        run_concurrently(
            warehouse.spark,
            [upsert_task, partial(draft.append, LANDED_REJECTED, quarantined_df)],
        )
        row_count_check = check_row_count(
            "rows_routed", records_df, [clean_df, draft.written(LANDED_REJECTED)]
        )
        enforce(
            "silver_merge_gate",
            union_all([row_count_check, silver_merge_gate(draft.written(CLEAN))]),
        )
        draft.publish(marks={LANDED_THROUGH: latest_run})


def score_landed(warehouse: Warehouse) -> None:
    """Score the Silver rows for IDs from runs Gold has not processed, and upsert them into Gold."""
    with ScratchDirectory(warehouse.spark) as scratch, warehouse.draft() as draft:
        last_processed_run = _get_last_processed_run(draft, SEGMENTS)
        latest_run = _get_last_processed_run(draft, CLEAN)
        if last_processed_run == latest_run:
            return
        trimmed_id = normalize_required(col(KEY)).alias(KEY)
        ids_df = scratch.snapshot(
            _read_landed_between(draft, last_processed_run, latest_run)
            .select(trimmed_id)
            .distinct()
        )
        source_df = scratch.snapshot(
            look_up_keys(
                _read_silver_written_after(draft, last_processed_run), ids_df, KEY
            )
        )
        scored_df = assign_clusters(source_df, load_scoring_model(warehouse))
        upsert(draft, SEGMENTS, scored_df, KEY)
        written_df = draft.written(SEGMENTS).join(
            source_df.select(KEY), KEY, "left_semi"
        )
        enforce("prediction_gate", prediction_gate(source_df, written_df))
        draft.publish(marks={LANDED_THROUGH: latest_run})


def _get_last_processed_run(draft: Draft, table: Table) -> int:
    return draft.base(table.group).marks.get(LANDED_THROUGH, 0)


def _read_silver_written_after(draft: Draft, run: int) -> DataFrame:
    """Read a subset of Silver that includes every row inserted or updated by runs after `run`.

    Data directories are immutable, so those that existed before these runs were merged are skipped.
    """
    releases = draft.warehouse.releases_before(
        CLEAN.group, draft.base(CLEAN.group).number
    )
    baseline_releases = (
        release for release in releases if release.marks.get(LANDED_THROUGH, 0) <= run
    )
    return draft.read_since(CLEAN, next(baseline_releases, Release()))


def _read_landed_between(
    draft: Draft, last_processed_run: int, latest_run: int
) -> DataFrame:
    return draft.read(LANDED).filter(
        col("landing_run").between(last_processed_run + 1, latest_run)
    )
