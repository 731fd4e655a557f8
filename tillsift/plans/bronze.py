"""Ingest CSV files into Bronze, as a full snapshot overwrite or an incremental append."""

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillsift.operators.checks import enforce
from tillsift.operators.frames import create_small_dataframe, union_all
from tillsift.operators.sieve import prefilter_by_keys
from tillsift.retail.suites import bronze_source_contract
from tillsift.retail.tables import LANDED, MANIFEST, QUARANTINED_FILES, RAW
from tillsift.sources.csv import (
    OK,
    UnsoundCsv,
    parse_csv_records,
    split_files_into_chunks,
    inspect_csv_chunks,
    read_chunks,
    read_raw_csv,
    repartition_chunks,
)
from tillsift.sources.folders import ListedFile, list_files
from tillsift.sources.scratch import ScratchDirectory
from tillsift.sources.warehouse import Draft, Warehouse

LOADED, REPLAY = "loaded", "replay"

# Composite key of a landed file, since a corrected file may be redelivered under the same name.
_FILE_KEY_COLUMNS = ["file_name", "received_at"]


def load_snapshot(warehouse: Warehouse, csv_source: str | DataFrame) -> None:
    """Overwrite Bronze with a full extract.

    `csv_source` is a path or a DataFrame with `file_name` and `content` columns. Any invalid file
    raises `UnsoundCsv` and leaves the existing rows unchanged.
    """
    try:
        warehouse.replace(RAW, read_raw_csv(warehouse.spark, csv_source, RAW.schema))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise UnsoundCsv(error.getMessageParameters()["errorMessage"]) from error


def audit_bronze(warehouse: Warehouse) -> int:
    """Return the published Bronze release number, or raise if it violates the source contract."""
    release = warehouse.release(RAW.group)
    enforce(
        "bronze_source_contract", bronze_source_contract(warehouse.read(RAW, release))
    )
    return release.number


def append_landing(warehouse: Warehouse, files: str | DataFrame) -> None:
    """Append new, valid landed files to Bronze, skipping replays and quarantining invalid files.

    Bronze, the manifest and the quarantine are updated atomically, so an interrupted run is safe
    to retry.
    """
    with warehouse.draft() as draft:
        write_landing(draft, files)
        draft.publish()


def write_landing(draft: Draft, files: str | DataFrame) -> None:
    """Stage the writes for `append_landing` in a draft that the caller publishes.

    `files` is a directory path or a DataFrame with `file_name`, `received_at` and `content`. New
    files are identified by name and timestamp. Only new files are read, once each, and they are
    split into chunks before any shuffle.
    """
    manifest_df = draft.read(MANIFEST)
    with ScratchDirectory(draft.warehouse.spark) as scratch:
        chunks_df = scratch.snapshot(_read_new_file_chunks(files, manifest_df, scratch))
        if chunks_df.isEmpty():
            for table in (LANDED, MANIFEST, QUARANTINED_FILES):
                draft.create(table)
            return
        inspection_df = inspect_csv_chunks(chunks_df, RAW.schema)
        new_files_df = scratch.snapshot(
            inspection_df.select(
                *_FILE_KEY_COLUMNS, "checksum", "status", "record_count"
            )
        )
        draft.append(MANIFEST, _build_manifest_rows(new_files_df, manifest_df))

        status_df = draft.written(MANIFEST).select(
            *_FILE_KEY_COLUMNS, col("status").alias("cause")
        )
        valid_df = chunks_df.join(
            status_df.filter(col("cause") == LOADED), _FILE_KEY_COLUMNS, "left_semi"
        )
        invalid_df = chunks_df.join(
            status_df.filter(~col("cause").isin(LOADED, REPLAY)), _FILE_KEY_COLUMNS
        )
        run_number = lit(draft.base(LANDED.group).number + 1).cast("long")
        records_df = parse_csv_records(valid_df, RAW.schema, inspected=True).withColumn(
            "landing_run", run_number
        )
        quarantined_df = invalid_df.withColumnsRenamed(
            {"_offset": "piece_position", "_bytes": "content"}
        )
        outputs = {LANDED: records_df, QUARANTINED_FILES: quarantined_df}
        draft.append_each({t: df.select(t.schema.names) for t, df in outputs.items()})


def _read_new_file_chunks(
    files: str | DataFrame, manifest_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Read the chunks of files that are not yet in the manifest."""
    if isinstance(files, str):
        spark = manifest_df.sparkSession
        schema = "file_name string, received_at timestamp_ntz, size long"
        listing_df = create_small_dataframe(spark, list_files(spark, files), schema)
        new_files_df = listing_df.join(manifest_df, _FILE_KEY_COLUMNS, "left_anti")
        return repartition_chunks(
            read_chunks(spark, [ListedFile(*row) for row in new_files_df.collect()])
        )
    new_files_df = scratch.snapshot(
        files.select(_FILE_KEY_COLUMNS)
        .join(manifest_df, _FILE_KEY_COLUMNS, "left_anti")
        .distinct()
    )
    candidates_df = prefilter_by_keys(
        files.select(*_FILE_KEY_COLUMNS, "content"), new_files_df, *_FILE_KEY_COLUMNS
    )
    # Use an inner join: Catalyst would push a semi join below the chunking, onto whole files.
    return repartition_chunks(
        split_files_into_chunks(candidates_df).join(new_files_df, _FILE_KEY_COLUMNS)
    )


def _build_manifest_rows(new_files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Build manifest rows for new files, marking those with duplicate content as replays.

    Among files with the same checksum, the original is the one from a previous run, if any, and
    otherwise the earliest received.
    """
    existing_df = manifest_df.join(
        new_files_df.select("checksum").distinct(), "checksum", "left_semi"
    )
    candidates_df = union_all(
        files_df.selectExpr(
            "checksum", f"struct({run_order} AS run, received_at, file_name) AS file"
        )
        for run_order, files_df in enumerate(
            [existing_df.filter(col("status") != REPLAY), new_files_df]
        )
    )
    originals_df = candidates_df.groupBy("checksum").agg(
        F.min("file").alias("original")
    )
    # Rebalance first: joining directly to the aggregate would stop AQE from splitting a hot key.
    joined_df = new_files_df.join(originals_df.hint("rebalance"), "checksum", "left")
    is_replay = "original.file_name != file_name OR original.received_at != received_at"
    status_sql = f"""CASE WHEN {is_replay} THEN '{REPLAY}'
        WHEN status = '{OK}' THEN '{LOADED}' ELSE status END"""
    return joined_df.withColumn("status", expr(status_sql)).selectExpr(
        "file_name",
        "received_at",
        "checksum",
        "status",
        f"if({is_replay}, original.file_name, NULL) AS replay_of",
        f"if(status = '{LOADED}', record_count, 0) AS loaded_rows",
    )
