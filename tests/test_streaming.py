"""Test that every stream recovers from a crash without losing or duplicating rows.

Each input batch is attempted three times. The first attempt crashes after the batch is written but
before it is published; the second crashes after publishing but before Spark commits the batch to
its checkpoint. The invalid records are synthetic.
"""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stop,
    make_clean_df,
    clean_row,
    column_of,
    csv_bytes,
    make_feed_df,
    feed_row,
    raw_row,
    collect_sorted_rows,
)
from tillsift.operators.frames import create_small_dataframe
from tillsift.retail.segmentation import TRANSACTION_MODEL
from tillsift.retail.tables import (
    FEED_SCHEMA,
    FILES_SCHEMA,
    LANDED,
    MANIFEST,
    QUARANTINED_FILES,
)
from tillsift.sources.warehouse import Draft
from tillsift.streaming import bronze, gold, silver, tables
from tillsift.streaming.backfill import backfill

REJECTED_ROW = feed_row(3, "T2", hour=9, amount="?")
FIRST_BATCH = [
    feed_row(1, "T1", hour=5, amount="10"),
    feed_row(2, "T2", item_category="Tools"),
    REJECTED_ROW,
]
# Redelivered valid and rejected records, a stale version of T1, and a correction that changes
# T2's category and amount.
SECOND_BATCH = [
    FIRST_BATCH[0],
    REJECTED_ROW,
    feed_row(4, "T1", hour=4),
    feed_row(5, "T2", amount="40"),
]


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that feeds batches to a streaming job, injecting two crashes per batch."""
    input_dir = str(tmp_path / "inbox")
    original_publish = Draft.publish

    def make_failing_publish(fail_after_publish: bool):
        def failing_publish(draft, *args, marks=None):
            if fail_after_publish or not marks:
                original_publish(draft, *args, marks=marks)
            if marks:
                raise Stop

        return failing_publish

    def run_batches(start_query, *batches):
        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
            stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
            for fail_after_publish in (False, True):
                monkeypatch.setattr(
                    Draft, "publish", make_failing_publish(fail_after_publish)
                )
                with pytest.raises(StreamingQueryException, match="Stop"):
                    start_query(stream_df).awaitTermination()
            monkeypatch.setattr(Draft, "publish", original_publish)
            start_query(stream_df).awaitTermination()

    return run_batches


@pytest.fixture
def feed(spark):
    return make_feed_df(spark, *FIRST_BATCH), make_feed_df(spark, *SECOND_BATCH)


@pytest.fixture
def purchases(spark):
    first_batch_df = make_clean_df(
        spark, clean_row("T1", amount="8"), clean_row("T2", amount="50")
    )
    return first_batch_df, make_clean_df(spark, clean_row("T3", amount="10"))


def test_load_files_skips_replays_and_quarantines_invalid_files(
    spark, warehouse, deliver
):
    valid_csv = csv_bytes(raw_row("T1"))
    landed_at = datetime(2024, 3, 1)
    first_files = [("b", landed_at, valid_csv), ("bad", landed_at, b"no header")]
    second_files = [
        ("a", landed_at, valid_csv),
        ("c", landed_at, csv_bytes(raw_row("T2"))),
    ]
    batches = (
        create_small_dataframe(spark, files, FILES_SCHEMA)
        for files in (first_files, second_files)
    )
    deliver(partial(bronze.load_files, warehouse), *batches)
    assert column_of(warehouse.read(LANDED)) == ["T1", "T2"]
    expected_statuses = ["bad_header", "loaded", "loaded", "replay"]
    assert column_of(warehouse.read(MANIFEST), "status") == expected_statuses
    assert column_of(warehouse.read(QUARANTINED_FILES), "file_name") == ["bad"]


def test_store_records_deduplicates_redeliveries(warehouse, deliver, feed):
    deliver(partial(bronze.store_records, warehouse), *feed)
    assert column_of(warehouse.read(tables.FEED_RECORDS), "record_id") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_each_state_operator_does_one_lookup_per_new_record(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    make_feed_df(spark, *FIRST_BATCH).write.parquet(input_dir)
    query = bronze.store_records(
        warehouse, spark.readStream.schema(FEED_SCHEMA).parquet(input_dir)
    )
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    assert {op.customMetrics["rocksdbGetCount"] for op in state_operators} == {
        len(FIRST_BATCH)
    }


def test_edge_case_records_are_deduplicated_with_or_without_state_row_tracking(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    config_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    edge_cases = [feed_row(None), feed_row(1, None, amount=None), feed_row(2, "")]
    batches = [
        ("true", edge_cases * 2),
        ("false", []),
        ("false", [*edge_cases, REJECTED_ROW]),
        ("true", [REJECTED_ROW]),
    ]
    try:
        for track_rows, records in batches:
            spark.conf.set(config_key, track_rows)
            make_feed_df(spark, *records).write.mode("append").parquet(input_dir)
            stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(input_dir)
            bronze.store_records(warehouse, stream_df).awaitTermination()
    finally:
        spark.conf.unset(config_key)
    assert collect_sorted_rows(
        warehouse.read(tables.FEED_RECORDS)
    ) == collect_sorted_rows(make_feed_df(spark, *edge_cases, REJECTED_ROW))


def test_routes_records_to_clean_and_rejected_tables(warehouse, deliver, feed):
    deliver(partial(silver.route_records, warehouse), *feed)
    assert column_of(warehouse.read(tables.ROUTED_CLEAN), "record_id") == [
        1,
        1,
        2,
        4,
        5,
    ]
    assert column_of(warehouse.read(tables.ROUTED_REJECTED), "amount") == ["?", "?"]


def test_current_transactions_keep_latest_valid_version(warehouse, deliver, feed):
    deliver(partial(silver.keep_current, warehouse), *feed)
    current_df = warehouse.read(tables.CURRENT).select(
        "transaction_id", "record_id", "amount"
    )
    assert collect_sorted_rows(current_df) == [("T1", 1, 10), ("T2", 5, 40)]
    assert column_of(warehouse.read(tables.CURRENT_REJECTED), "record_id") == [3]


def test_batch_rewrites_only_changed_date_partitions(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    file_snapshots = []
    other_day_row = feed_row(9, "T9", purchase_date="2024-03-10")
    for records in ([*FIRST_BATCH, other_day_row], [*SECOND_BATCH, other_day_row]):
        make_feed_df(spark, *records).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(input_dir)
        silver.keep_current(warehouse, stream_df).awaitTermination()
        file_snapshots.append(set(warehouse.read(tables.CURRENT).inputFiles()))
    (unchanged_file,) = file_snapshots[0] & file_snapshots[1]
    assert "2024-03-10" in unchanged_file


def test_daily_totals(warehouse, deliver, feed):
    deliver(partial(silver.keep_daily_totals, warehouse), *feed)
    assert collect_sorted_rows(warehouse.read(tables.DAILY_TOTALS)) == [
        (date(2024, 3, 9), "Garden", 2, 50, 0)
    ]


def test_rejection_counts(warehouse, deliver, feed):
    deliver(partial(silver.count_rejections, warehouse), *feed)
    expected = (datetime(2024, 3, 10), "amount_unparseable", 1, 5, 0.2)
    assert collect_sorted_rows(warehouse.read(tables.REJECTION_WINDOWS)) == [expected]


def test_rejection_counts_include_null_duplicate_and_late_records_once(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    row_with_nulls = feed_row(1, None, amount=None)
    next_day_row = feed_row(2) | {"ingested_at": datetime(2024, 3, 11)}
    for records in (
        [next_day_row, row_with_nulls, row_with_nulls],
        [],
        [row_with_nulls, feed_row(3, hour=23)],
    ):
        make_feed_df(spark, *records).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(input_dir)
        silver.count_rejections(warehouse, stream_df).awaitTermination()
    reasons = "amount_missing", "transaction_id_missing"
    expected = [(datetime(2024, 3, 10), reason, 1, 2, 0.5) for reason in reasons]
    assert collect_sorted_rows(warehouse.read(tables.REJECTION_WINDOWS)) == expected


def test_small_state_stores_do_not_preallocate_disk_space(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    pattern = "StateStoreId*/*/MANIFEST-*"
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    existing_files = set(local_dir.glob(pattern))
    make_feed_df(spark, *FIRST_BATCH).write.parquet(input_dir)
    stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(input_dir)
    query = silver.count_rejections(warehouse, stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        allocated_bytes = [
            512 * file.stat().st_blocks
            for file in set(local_dir.glob(pattern)) - existing_files
        ]
    finally:
        query.stop()
    assert allocated_bytes and max(allocated_bytes) < 1 << 20


def test_scoring(warehouse, model, deliver, feed):
    deliver(partial(gold.score_records, warehouse, model), *feed)
    scored_df = warehouse.read(tables.SCORED).select("record_id", "cluster_id")
    assert collect_sorted_rows(scored_df) == [(1, 1), (2, 1), (4, 1), (5, 4)]
    assert column_of(warehouse.read(tables.SCORED_REJECTED), "record_id") == [3]


def test_running_cluster_profile(warehouse, model, deliver, purchases):
    deliver(partial(gold.profile_clusters, warehouse, model), *purchases)
    assert collect_sorted_rows(warehouse.read(tables.RUNNING_PROFILE)) == [
        (1, 2, 18, 0, 1),
        (4, 1, 50, 0, 1),
    ]


def test_centroids_update_incrementally(warehouse, model, deliver, purchases):
    TRANSACTION_MODEL.save(warehouse, model)
    deliver(partial(gold.adapt_centroids, warehouse), *purchases)
    updated_model = TRANSACTION_MODEL.load(warehouse)
    assert (updated_model.version, updated_model.row_counts) == (3, (2, 0, 0, 1))
    assert list(updated_model.centres[:, 0]) == pytest.approx([-1.1, 0, 1, 3])


def test_job_with_processing_time_trigger_keeps_running(
    spark, warehouse, tmp_path, feed
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(str(input_dir))
    query = bronze.store_records(warehouse, stream_df, every="100 milliseconds")
    try:
        for batch_df, expected_count in zip(feed, (3, 5)):
            batch_df.write.mode("append").parquet(str(input_dir))
            # Wait twice: the first call may return after a file listing started before the write.
            for _ in range(2):
                query.processAllAvailable()
            assert warehouse.read(tables.FEED_RECORDS).count() == expected_count
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 4])
def test_backfill_uses_multiple_batches_regardless_of_file_count(
    spark, warehouse, tmp_path, files
):
    path = str(tmp_path / "feed")
    make_feed_df(spark, *map(feed_row, range(24))).repartition(files).write.parquet(
        path
    )
    backfill(warehouse, path, FEED_SCHEMA, partial(bronze.store_records, warehouse))
    assert column_of(warehouse.read(tables.FEED_RECORDS), "record_id") == list(
        range(24)
    )
    assert warehouse.release(tables.FEED_RECORDS.group).number > 1


def test_backfill_limits_batch_size_by_bytes(spark, warehouse, tmp_path):
    path = str(tmp_path / "feed")
    make_feed_df(spark, *map(feed_row, range(24))).repartition(5).write.parquet(path)
    backfill(
        warehouse,
        path,
        FEED_SCHEMA,
        partial(bronze.store_records, warehouse),
        batch_bytes=1,
    )
    assert warehouse.release(tables.FEED_RECORDS.group).number == 5


def test_backfill_raises_if_source_changed_after_staging(spark, warehouse, tmp_path):
    path = str(tmp_path / "feed")
    start_query = partial(silver.route_records, warehouse)
    make_feed_df(spark, feed_row(1)).write.parquet(path)
    backfill(warehouse, path, FEED_SCHEMA, start_query)
    make_feed_df(spark, feed_row(2)).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="has changed"):
        backfill(warehouse, path, FEED_SCHEMA, start_query)


def test_watch_folder_ingests_landed_files(warehouse, tmp_path):
    publish_event = Event()
    warehouse.on_publish = lambda _: publish_event.set()
    (tmp_path / "drop.csv").write_bytes(csv_bytes(raw_row("T1")))
    query = bronze.watch_folder(warehouse, str(tmp_path / "*.csv"), every="1 minute")
    try:
        assert publish_event.wait(120)
    finally:
        query.stop()
    assert column_of(warehouse.read(LANDED)) == ["T1"]
