"""Tests for batch job outputs and for table state after invalid data or a failed run.

All malformed files and invalid rows are synthetic.
"""

import os
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import Mock, create_autospec

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    Stop,
    make_clean_df,
    clean_row,
    column_of,
    csv_bytes,
    collect_dicts,
    make_feed_df,
    feed_row,
    make_raw_df,
    raw_row,
    collect_sorted_rows,
    crash_after_publish,
)
from tillsift.operators.checks import GateFailure
from tillsift.operators.frames import create_small_dataframe
from tillsift.plans import gold, incremental
from tillsift.plans.bronze import append_landing, load_snapshot
from tillsift.plans.incremental import refresh_from_landing
from tillsift.plans.publishing import upsert
from tillsift.plans.silver import (
    build_silver,
    merge_feed,
    publish_pair,
    read_silver_tables,
)
from tillsift.queries.silver import silver_atomic_pair_publish
from tillsift.retail.segmentation import TRANSACTION_MODEL
from tillsift.retail.tables import (
    DAILY_LAYOUT,
    MONTHLY_LAYOUT,
    CLEAN,
    FEED_REJECTED,
    FILES_SCHEMA,
    MERGE_LAYOUT,
    KEY,
    LANDED,
    LANDED_REJECTED,
    MANIFEST,
    QUARANTINED_FILES,
    RAW,
    REJECTED,
    SEGMENTS,
)
from tillsift.sources import csv
from tillsift.sources.csv import UnsoundCsv
from tillsift.sources.scratch import ScratchDirectory


def make_valid_and_invalid_df(spark, id_prefix: str):
    return make_raw_df(
        spark,
        raw_row(f"{id_prefix} clean"),
        raw_row(f"{id_prefix} rejected", amount="0"),
    )


def test_snapshot_replaces_bronze_unless_a_record_is_malformed(warehouse, tmp_path):
    csv_path = tmp_path / "extract.csv"
    for transaction_id in ("first", "second"):
        csv_path.write_bytes(csv_bytes(raw_row(transaction_id)))
        load_snapshot(warehouse, str(csv_path))
    csv_path.write_bytes(csv_bytes(raw_row("third")) + b"cut,off")
    with pytest.raises(UnsoundCsv, match=r"extract\.csv has a malformed record$"):
        load_snapshot(warehouse, str(csv_path))
    assert collect_dicts(warehouse.read(RAW)) == [raw_row("second")]


def test_landing_is_idempotent_and_quarantines_invalid_files(spark, warehouse):
    first_csv = csv_bytes(raw_row("T1"), raw_row("T1"))
    second_csv = csv_bytes(raw_row("T2"))
    early = datetime(2024, 3, 1)
    late = datetime(2024, 3, 2)
    first_batch = [
        ("b", late, first_csv),
        ("a", late, first_csv),
        ("cut", late, second_csv + b"x"),
    ]
    second_batch = [
        ("delayed", early, first_csv),
        ("c", late, second_csv),
        ("lost", late, None),
    ]
    for files in (first_batch, first_batch + second_batch, first_batch + second_batch):
        append_landing(warehouse, create_small_dataframe(spark, files, FILES_SCHEMA))

    assert column_of(warehouse.read(LANDED)) == ["T1", "T1", "T2"]
    assert collect_sorted_rows(
        warehouse.read(MANIFEST).drop("received_at", "checksum")
    ) == [
        ("a", "loaded", None, 2),
        ("b", "replay", "a", 0),
        ("c", "loaded", None, 1),
        ("cut", "malformed", None, 0),
        ("delayed", "replay", "a", 0),
        ("lost", "unreadable", None, 0),
    ]
    assert collect_sorted_rows(warehouse.read(QUARANTINED_FILES)) == [
        ("cut", late, "malformed", 0, second_csv + b"x"),
        ("lost", late, "unreadable", 0, None),
    ]


@pytest.mark.parametrize("limit", [10**6, 10], ids=["read whole", "read by splits"])
def test_manifest_records_every_data_file_in_directory(
    warehouse, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", limit)
    landing_dir = tmp_path / "in box"
    first_csv = csv_bytes(raw_row("T1"))
    second_csv = csv_bytes(raw_row("T2"))
    landing_dir.mkdir()
    batches = [
        {
            "a+1%.csv": first_csv,
            "_b.csv": second_csv,
            "cut.csv": second_csv + b"x",
            "empty.csv": b"",
        },
        {"cut.csv": second_csv, "again.csv": first_csv, "_SUCCESS": b""},
        {},
    ]
    for mtime, files in enumerate(batches, start=1):
        for name, content in files.items():
            (landing_dir / name).write_bytes(content)
            os.utime(landing_dir / name, (mtime, mtime))
        append_landing(warehouse, str(landing_dir))

    assert column_of(warehouse.read(LANDED)) == ["T1", "T2"]
    assert warehouse.release(LANDED.group).number == 2
    manifest = collect_sorted_rows(
        warehouse.read(MANIFEST).select("file_name", "received_at", "status")
    )
    assert [
        (name.rpartition("/")[2], received_at.second, status)
        for name, received_at, status in manifest
    ] == [
        ("_b.csv", 1, "unreadable"),
        ("a+1%.csv", 1, "loaded"),
        ("again.csv", 2, "replay"),
        ("cut.csv", 1, "malformed"),
        ("cut.csv", 2, "loaded"),
        ("empty.csv", 1, "bad_header"),
    ]


@pytest.fixture
def layers(spark, warehouse, model):
    """Return a warehouse with Silver and Gold seeded with transaction T1."""
    existing_df = make_clean_df(spark, clean_row("T1"))
    warehouse.replace(CLEAN, existing_df, MERGE_LAYOUT)
    gold.publish_segments(
        warehouse, existing_df, TRANSACTION_MODEL.save(warehouse, model), MERGE_LAYOUT
    )
    return warehouse


def test_incremental_refresh_recovers_from_crashes_between_layers(spark, layers):
    versions = raw_row("T1", amount="20"), raw_row("T1", amount="39")
    first_csv = csv_bytes(*versions, raw_row("T3", amount="?"))
    batches = [
        [("b", datetime(2024, 3, 2), first_csv)],
        [
            (
                "a",
                datetime(2024, 3, 1),
                csv_bytes(raw_row("T1", amount="1"), raw_row("T2")),
            )
        ],
    ]
    for crash_table, files in zip((LANDED, CLEAN), batches):
        with pytest.raises(Stop):
            refresh_from_landing(
                crash_after_publish(layers, crash_table),
                create_small_dataframe(spark, files, FILES_SCHEMA),
            )
    assert column_of(layers.read(SEGMENTS)) == ["T1"]
    for _ in range(2):
        refresh_from_landing(
            layers, create_small_dataframe(spark, batches[0], FILES_SCHEMA)
        )
    expected = [
        clean_row("T1", amount="39", cluster_id=4),
        clean_row("T2", cluster_id=1),
    ]
    assert collect_dicts(layers.read(SEGMENTS)) == expected
    assert column_of(layers.read(LANDED_REJECTED)) == ["T3"]
    assert layers.release(SEGMENTS.group).number == 2


def make_landed_file_df(spark, day: int, *rows: dict):
    file_row = (f"{day}.csv", datetime(2024, 4, day), csv_bytes(*rows))
    return create_small_dataframe(spark, [file_row], FILES_SCHEMA)


@pytest.mark.parametrize(
    ("removed_notes", "days"), [((), {"10", "11"}), ((1,), {"09", "10", "11"})]
)
def test_scoring_reads_only_rewritten_partitions_when_release_metadata_exists(
    spark, layers, monkeypatch, removed_notes, days
):
    for day in (10, 11):
        files_df = make_landed_file_df(
            spark, day, raw_row(f"T{day}", purchase_date=f"2024-03-{day}")
        )
        append_landing(layers, files_df)
        incremental.merge_landed(layers)
    for release_number in removed_notes:
        layers.files.remove(layers.note_path(CLEAN.group, release_number))
    lookup_spy = Mock(wraps=incremental.look_up_keys)
    monkeypatch.setattr(incremental, "look_up_keys", lookup_spy)
    incremental.score_landed(layers)
    assert {
        os.path.dirname(path)[-2:] for path in lookup_spy.call_args.args[0].inputFiles()
    } == days
    assert column_of(layers.read(SEGMENTS)) == ["T1", "T10", "T11"]


@pytest.mark.parametrize("layout", [None, MERGE_LAYOUT], ids=["flat", "day"])
def test_gold_stays_in_sync_with_silver_across_empty_invalid_and_mixed_batches(
    spark, warehouse, model, layout
):
    unchanged_row = clean_row("T2", purchase_date=date(2024, 3, 20))
    existing_df = make_clean_df(spark, clean_row("T1"), unchanged_row)
    warehouse.replace(CLEAN, existing_df, MERGE_LAYOUT)
    gold.publish_segments(
        warehouse, existing_df, TRANSACTION_MODEL.save(warehouse, model), layout
    )
    invalid_rows = raw_row("T2", amount="?"), raw_row(""), raw_row("NULL")
    updated_row = raw_row(" T1", purchase_date="2024-05-01")
    for day, rows in enumerate(
        [(), invalid_rows, (raw_row("T1"), updated_row, updated_row, *invalid_rows)],
        start=1,
    ):
        refresh_from_landing(warehouse, make_landed_file_df(spark, day, *rows))
    expected = [clean_row("T1", purchase_date=date(2024, 5, 1)), unchanged_row]
    assert collect_dicts(warehouse.read(CLEAN)) == expected
    assert collect_dicts(warehouse.read(SEGMENTS)) == [
        row | {"cluster_id": 1} for row in expected
    ]
    assert warehouse.read(LANDED_REJECTED).count() == 6


def test_upsert_without_ordering_materializes_changes_once(spark, layers, monkeypatch):
    snapshot_spy = create_autospec(
        ScratchDirectory.snapshot, side_effect=ScratchDirectory.snapshot
    )
    monkeypatch.setattr(ScratchDirectory, "snapshot", snapshot_spy)
    with layers.draft() as draft:
        updates_df = draft.read(SEGMENTS).withColumn(
            "purchase_date", lit(date(2024, 3, 11))
        )
        assert upsert(draft, SEGMENTS, updates_df, KEY) == ["2024-03-09", "2024-03-11"]
        draft.publish()
    assert column_of(layers.read(SEGMENTS), "purchase_date") == [date(2024, 3, 11)]
    assert snapshot_spy.call_count == 1


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_stale_update_does_not_overwrite_newer_version(spark, layers, order):
    versions = [feed_row(1, hour=1, amount="10"), feed_row(2, hour=2, amount="20")]
    for index in order:
        feed_df = make_feed_df(spark, versions[index])
        rewritten_partitions = merge_feed(layers, feed_df)
        gold.merge_feed_into_gold(layers, feed_df, gold.load_scoring_model(layers))
        layers.compact(layers.table(str(CLEAN)))
    assert rewritten_partitions == []
    assert collect_dicts(layers.read(CLEAN)) == [clean_row(amount="20")]
    assert collect_dicts(layers.read(SEGMENTS)) == [
        clean_row(amount="20", cluster_id=2)
    ]


def test_failed_quality_gate_leaves_both_silver_tables_unchanged(spark, warehouse):
    build_silver(warehouse, make_valid_and_invalid_df(spark, "old"))
    invalid_df = make_clean_df(spark, clean_row(amount="0"), clean_row())
    with pytest.raises(GateFailure, match="clean_rules"):
        empty_df = warehouse.read(REJECTED).limit(0)
        publish_pair(
            warehouse, make_valid_and_invalid_df(spark, "new"), invalid_df, empty_df
        )
    assert list(map(column_of, read_silver_tables(warehouse))) == [
        ["old clean"],
        ["old rejected"],
    ]
    assert warehouse.unreleased_folders(CLEAN) == []


@pytest.mark.parametrize(
    ("together", "clean"), [(False, "old clean"), (True, "new clean")]
)
def test_crash_after_publishing_rejected_table_leaves_silver_inconsistent_unless_atomic(
    spark, warehouse, together, clean
):
    build_silver(warehouse, make_valid_and_invalid_df(spark, "old"))
    with pytest.raises(Stop):
        build_silver(
            crash_after_publish(warehouse, REJECTED),
            make_valid_and_invalid_df(spark, "new"),
            together=together,
        )
    assert list(map(column_of, read_silver_tables(warehouse))) == [
        [clean],
        ["new rejected"],
    ]


def test_atomic_publish_is_all_or_nothing_for_readers(spark, awkward):
    before, after = collect_dicts(silver_atomic_pair_publish(spark, awkward))
    assert before["consistent"] and before["clean_rows"] == before["rejected_rows"] == 0
    assert (
        after["consistent"] and after["clean_rows"] > 0 and after["rejected_rows"] > 0
    )
    assert after["clean_rows"] + after["rejected_rows"] == after["source_rows"]


@pytest.mark.parametrize(
    "layout", [None, DAILY_LAYOUT, MONTHLY_LAYOUT], ids=["flat", "day", "month"]
)
def test_merge_feed_is_idempotent(spark, warehouse, layout):
    warehouse.replace(
        CLEAN, make_clean_df(spark, clean_row("T1"), clean_row("T2")), layout
    )
    updated_row = feed_row(1, " T1", hour=5, purchase_date="2024-05-01")
    invalid_row = feed_row(4, "T2", hour=9, amount="?")
    feed_df = make_feed_df(
        spark,
        updated_row,
        feed_row(2, "T1"),
        feed_row(3, "T3"),
        invalid_row,
        invalid_row,
        updated_row,
    )
    expected = [
        clean_row("T1", purchase_date=date(2024, 5, 1)),
        clean_row("T2"),
        clean_row("T3"),
    ]
    for _ in range(2):
        merge_feed(warehouse, feed_df)
        assert collect_dicts(warehouse.read(CLEAN)) == expected
        rejected_df = warehouse.read(FEED_REJECTED).select(
            "amount", "rejection_reasons"
        )
        assert collect_sorted_rows(rejected_df) == [("?", ["amount_unparseable"])]


def test_merge_drops_emptied_partition_and_preserves_unaffected_partitions(
    spark, warehouse
):
    existing_df = make_clean_df(
        spark, clean_row("T1"), clean_row("T2", purchase_date=date(2024, 3, 20))
    )
    warehouse.replace(CLEAN, existing_df, DAILY_LAYOUT)
    unaffected_files = warehouse.read_partitions(CLEAN, ["2024-03-20"]).inputFiles()
    rewritten_partitions = merge_feed(
        warehouse, make_feed_df(spark, feed_row(1, purchase_date="2024-03-11"))
    )
    assert rewritten_partitions == ["2024-03-09", "2024-03-11"]
    assert warehouse.describe(CLEAN).folders_of(["2024-03-09"]) == []
    assert unaffected_files and set(unaffected_files) < set(
        warehouse.read(CLEAN).inputFiles()
    )


def test_merge_publishes_nothing_when_quality_gate_fails(spark, warehouse):
    warehouse.replace(CLEAN, make_clean_df(spark, clean_row("T7"), clean_row("T7")))
    with pytest.raises(GateFailure, match="clean_unique"):
        merge_feed(warehouse, make_feed_df(spark, feed_row(1), feed_row(2, amount="")))
    assert column_of(warehouse.read(CLEAN)) == ["T7", "T7"]
    assert not warehouse.exists(FEED_REJECTED)


def test_failed_training_gate_preserves_current_model(spark, warehouse, model):
    TRANSACTION_MODEL.save(warehouse, model)
    with pytest.raises(GateFailure, match="distinct_vectors"):
        gold.train_model(warehouse, make_clean_df(spark, *[clean_row()] * 9))
    assert TRANSACTION_MODEL.load(warehouse).version == 1


def test_gold_is_unchanged_when_input_or_scoring_fails_validation(
    spark, warehouse, model, monkeypatch
):
    gold.publish_segments(warehouse, make_clean_df(spark, clean_row("old")), model)
    with pytest.raises(GateFailure, match="valid_features"):
        gold.publish_segments(
            warehouse, make_clean_df(spark, clean_row(item_category=None)), model
        )

    def score_and_corrupt_rows(df, _):
        return df.withColumns(
            {"is_returned": lit(True), "cluster_id": lit(1).cast("long")}
        )

    monkeypatch.setattr(gold, "assign_clusters", score_and_corrupt_rows)
    with pytest.raises(GateFailure, match="values_preserved"):
        gold.publish_segments(warehouse, make_clean_df(spark, clean_row("new")), model)
    assert column_of(warehouse.read(SEGMENTS)) == ["old"]


def test_gold_merge_requires_matching_model_version(spark, warehouse, model):
    model_v1 = TRANSACTION_MODEL.save(warehouse, model)
    gold.publish_segments(
        warehouse, make_clean_df(spark, clean_row("T1"), clean_row("T2")), model_v1
    )
    model_v2 = TRANSACTION_MODEL.save(
        warehouse, replace(model, centres=model.centres[::-1])
    )
    feed_df = make_feed_df(spark, feed_row(1, "T2", amount="39"))
    with pytest.raises(ValueError, match="scored by model version 1"):
        gold.merge_feed_into_gold(warehouse, feed_df, model_v2)
    for _ in range(2):
        gold.merge_feed_into_gold(
            warehouse, feed_df, gold.load_scoring_model(warehouse)
        )
        clusters_df = warehouse.read(SEGMENTS).select("transaction_id", "cluster_id")
        assert collect_sorted_rows(clusters_df) == [("T1", 1), ("T2", 4)]
