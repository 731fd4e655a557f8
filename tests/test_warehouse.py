"""Test that table writes are atomic, including when jobs fail or run concurrently."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    make_clean_df,
    clean_row,
    column_of,
    collect_dicts,
    get_physical_plan,
    make_raw_df,
    raw_row,
)
from tillsift.queries.silver import published_column_catalog
from tillsift.retail.tables import DAILY_LAYOUT, MONTHLY_LAYOUT, CLEAN, RAW
from tillsift.sources.catalog import register_table
from tillsift.sources.scratch import ScratchDirectory, get_checkpoint_dir
from tillsift.sources.tables import SchemaMismatchError
from tillsift.sources.warehouse import ConcurrentPublish, TableNotPublished, Warehouse

DAYS = [date(2024, 3, 9), date(2024, 3, 10), date(2024, 4, 1)]


def make_raw_df_from_ids(spark, *ids):
    return make_raw_df(spark, *map(raw_row, ids))


def make_daily_df(spark):
    return make_clean_df(
        spark, *(clean_row(f"T{n}", purchase_date=d) for n, d in enumerate(DAYS))
    )


def append(warehouse, table, df):
    with warehouse.draft() as draft:
        draft.append(table, df)
        assert draft.written(table).count() == df.count()
        draft.publish()


@pytest.fixture
def gathering_threes(monkeypatch):
    monkeypatch.setattr("tillsift.sources.warehouse.GATHERED_LOADS", 3)


@pytest.mark.parametrize(
    "layout", [None, DAILY_LAYOUT, MONTHLY_LAYOUT], ids=["flat", "day", "month"]
)
def test_small_appends_are_auto_compacted(spark, warehouse, gathering_threes, layout):
    warehouse.create(CLEAN, layout=layout)
    rows = [clean_row(f"T{n}", purchase_date=DAYS[n % 3]) for n in range(6)]
    snapshots = []
    for row in rows:
        append(warehouse, CLEAN, make_clean_df(spark, row))
        snapshots.append(warehouse.read(CLEAN))
        assert len(warehouse.describe(CLEAN).loads) <= 3
    assert sorted(snapshots[-1].collect()) == sorted(
        make_clean_df(spark, *rows).collect()
    )
    assert [snapshot.count() for snapshot in snapshots] == [1, 2, 3, 4, 5, 6]


def test_auto_compaction_skips_large_loads(
    spark, warehouse, gathering_threes, monkeypatch
):
    warehouse.replace(
        RAW, make_raw_df_from_ids(spark, *(f"T{n**5}" for n in range(5000)))
    )
    (large_load,) = warehouse.describe(RAW).loads
    size = warehouse.files.size(f"{warehouse.folder(RAW)}/{large_load}")
    monkeypatch.setattr("tillsift.sources.warehouse.SMALL_LOAD_BYTES", size - 1)
    for transaction_id in "abcd":
        append(warehouse, RAW, make_raw_df_from_ids(spark, transaction_id))
    first_load, *later_loads = warehouse.describe(RAW).loads
    assert (first_load, len(later_loads), warehouse.read(RAW).count()) == (
        large_load,
        2,
        5004,
    )


def test_unpublished_append_cleans_up_compacted_load(
    spark, warehouse, gathering_threes
):
    for transaction_id in "abc":
        append(warehouse, RAW, make_raw_df_from_ids(spark, transaction_id))
    with warehouse.draft() as draft:
        draft.append(RAW, make_raw_df_from_ids(spark, "d"))
        assert len(warehouse.unreleased_folders(RAW)) == 2
    assert warehouse.unreleased_folders(RAW) == []
    assert sorted(column_of(warehouse.read(RAW))) == ["a", "b", "c"]


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.replace(RAW, make_raw_df_from_ids(spark, "old"))
    snapshot_df = warehouse.read(RAW)
    warehouse.replace(RAW, make_raw_df_from_ids(spark, "new"))
    assert column_of(snapshot_df) == ["old"]
    assert column_of(Warehouse(spark, warehouse.root).read(RAW)) == ["new"]
    (superseded_dir,) = warehouse.unreleased_folders(RAW)
    assert column_of(spark.read.parquet(superseded_dir)) == ["old"]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(RAW, make_raw_df_from_ids(spark, "old"))
    failing_df = warehouse.read(RAW).withColumn(
        "amount", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(RAW, failing_df)
    assert column_of(warehouse.read(RAW)) == ["old"]


def test_unpublished_draft_is_rolled_back(spark, warehouse):
    with warehouse.draft() as draft:
        draft.replace(RAW, make_raw_df_from_ids(spark, "new"))
        assert column_of(draft.written(RAW)) == ["new"]
    assert not list(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))
    with pytest.raises(TableNotPublished):
        warehouse.read(RAW)


def test_reusing_draft_raises_and_preserves_published_data(spark, warehouse):
    with pytest.raises(ValueError, match="already written"), warehouse.draft() as draft:
        draft.append(RAW, make_raw_df_from_ids(spark, "first"))
        draft.publish()
        draft.append(RAW, make_raw_df_from_ids(spark, "second"))
    assert column_of(warehouse.read(RAW)) == ["first"]


def test_stale_draft_cannot_overwrite_concurrent_publish(spark, warehouse):
    with warehouse.draft() as stale_draft:
        stale_draft.append(RAW, make_raw_df_from_ids(spark, "slow"))
        warehouse.replace(RAW, make_raw_df_from_ids(spark, "fast"))
        with pytest.raises(ConcurrentPublish):
            stale_draft.publish()
    assert column_of(warehouse.read(RAW)) == ["fast"]
    assert warehouse.unreleased_folders(RAW) == []


def test_reads_ignore_unrelated_files_and_missing_old_manifests(spark, warehouse):
    for transaction_id in "abc":
        warehouse.replace(RAW, make_raw_df_from_ids(spark, transaction_id))
    oldest_manifest = Path(warehouse.note_path(RAW.group, 1).removeprefix("file:"))
    oldest_manifest.unlink()
    assert column_of(warehouse.read(RAW)) == ["c"]
    for unrelated_file in (
        "notes.txt",
        "9.json",
        "0000000009.json.bak",
        "../notes.txt",
    ):
        (oldest_manifest.parent / unrelated_file).touch()
    warehouse.replace(RAW, make_raw_df_from_ids(spark, "d"))
    assert column_of(warehouse.read(RAW)) == ["d"] and warehouse.tables() == [RAW]


def test_only_one_concurrent_writer_publishes_manifest(warehouse):
    path = warehouse.note_path(RAW.group, 1)
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(warehouse.files.publish_text, path, str(n)) for n in range(8)
        ]
    succeeded = [
        str(n) for n, future in enumerate(futures) if future.exception() is None
    ]
    assert succeeded == [warehouse.files.read_text(path)]


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("amount"),
        lambda df: df.withColumn("note", lit("")),
        lambda df: df.withColumn("amount", lit(1)),
        lambda df: df.withColumnRenamed("amount", "Amount"),
        lambda df: df.select(df.columns[::-1]),
    ],
    ids=["absent", "extra", "type", "name", "order"],
)
def test_schema_mismatch_is_rejected(spark, warehouse, change):
    with pytest.raises(SchemaMismatchError):
        warehouse.replace(RAW, change(make_raw_df_from_ids(spark, "T1")))
    assert not warehouse.exists(RAW)


def test_appends_keep_earlier_files_until_compacted(spark, warehouse):
    input_files = set()
    for transaction_id in "abc":
        with warehouse.draft() as draft:
            draft.append(RAW, make_raw_df_from_ids(spark, transaction_id))
            draft.publish()
        assert input_files < (input_files := set(warehouse.read(RAW).inputFiles()))
    warehouse.compact(RAW)
    assert column_of(warehouse.read(RAW)) == list("abc")
    assert len(warehouse.describe(RAW).folders) == 1


@pytest.mark.parametrize(
    "layout", [None, DAILY_LAYOUT, MONTHLY_LAYOUT], ids=["flat", "day", "month"]
)
def test_partition_layout_preserves_schema_and_rows(spark, warehouse, layout):
    boundary_rows = [
        clean_row(str(day), purchase_date=day) for day in (date.min, date.max)
    ]
    df = make_daily_df(spark).union(make_clean_df(spark, *boundary_rows))
    warehouse.replace(CLEAN, df, layout)
    assert warehouse.read(CLEAN).schema == CLEAN.schema
    assert collect_dicts(warehouse.read(CLEAN)) == collect_dicts(df)
    assert warehouse.describe(CLEAN).layout == layout


def test_daily_layout_prunes_partitions_and_sorts_by_customer(spark, warehouse):
    rows = [clean_row(f"T{n}", customer_id=f"C{7 * n % 10}") for n in range(10)]
    warehouse.replace(
        CLEAN,
        make_clean_df(spark, *rows, clean_row(purchase_date=DAYS[1])),
        DAILY_LAYOUT,
    )
    day_df = warehouse.read(CLEAN).filter("purchase_date = DATE '2024-03-09'")
    assert (
        "= 2024-03-09"
        in get_physical_plan(day_df)
        .partition("PartitionFilters")[2]
        .partition("Pushed")[0]
    )
    stored_rows = sorted(
        day_df.select("_metadata.file_path", "_metadata.row_index", "*").collect()
    )
    assert all("purchase_date=2024-03-09" in row.file_path for row in stored_rows)
    assert [row.customer_id for row in stored_rows] == [f"C{n}" for n in range(10)]


@pytest.mark.parametrize(
    "layout", [None, DAILY_LAYOUT, MONTHLY_LAYOUT], ids=["flat", "day", "month"]
)
def test_catalog_exposes_latest_version_with_descriptions(spark, warehouse, layout):
    table = replace(CLEAN, description="It's a \\ test.")
    warehouse.on_publish = lambda published: register_table(warehouse, published)
    warehouse.create(table, layout=layout)
    assert spark.table(str(table)).count() == 0
    warehouse.replace(table, make_clean_df(spark, clean_row("old")), layout)
    warehouse.replace(table, make_daily_df(spark), layout)
    assert collect_dicts(spark.sql(f"SELECT * FROM {table}")) == collect_dicts(
        make_daily_df(spark)
    )
    assert spark.catalog.getTable(str(table)).description == table.description
    descriptions = [
        column.description for column in spark.catalog.listColumns(str(table))
    ]
    assert descriptions == [column.metadata["comment"] for column in table.schema]


def test_column_catalog_matches_published_tables(spark, awkward):
    catalog_rows = published_column_catalog(spark, awkward).collect()
    assert all(row.column_description and row.table_description for row in catalog_rows)
    expected = []
    for name in (
        "raw_transactions",
        "cleaned_transactions",
        "legacy_rejected",
        "legacy_segments",
    ):
        df = spark.read.parquet(f"{awkward}/{name}.parquet")
        values = df.toArrow()
        for position, (column, dtype) in enumerate(df.dtypes, start=1):
            expected.append(
                (name, column, position, dtype, len(values), values[column].null_count)
            )
    assert sorted(row[:6] for row in catalog_rows) == sorted(expected)


def test_snapshot_survives_source_overwrite_and_is_deleted_on_exit(spark, tmp_path):
    source_path = str(tmp_path / "source")
    make_raw_df_from_ids(spark, "old").write.parquet(source_path)
    with ScratchDirectory(spark) as scratch:
        snapshot_df = scratch.snapshot(spark.read.parquet(source_path))
        make_raw_df_from_ids(spark, "new").write.mode("overwrite").parquet(source_path)
        assert column_of(snapshot_df) == ["old"]
        path = Path(snapshot_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
    assert Path(get_checkpoint_dir(spark)).exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
