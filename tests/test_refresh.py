"""Test the refresh pipeline's stage order, failure handling and restarts with synthetic faults."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stop,
    column_of,
    connect,
    get_failed_checks,
    make_raw_df,
    raw_row,
    collect_sorted_rows,
    crash_after_publish,
)
from tillsift.operators.checks import GateFailure
from tillsift.plans.refresh import RefreshPipeline
from tillsift.queries.refresh import retail_refresh_halted
from tillsift.retail.segmentation import TRANSACTION_MODEL
from tillsift.retail.tables import DAILY_LAYOUT, CLEAN, RAW, REJECTED, REPORTS, SEGMENTS

EXTRACT = [raw_row(f"T{n}", amount=str(n**3)) for n in range(9)]
MODEL = list(vars(TRANSACTION_MODEL).values())


def report(warehouse, name: str):
    return warehouse.read(warehouse.table(f"{REPORTS}.{name}"))


def test_restart_reruns_only_interrupted_stage(spark, warehouse):
    extract_df = make_raw_df(spark, *EXTRACT)
    for crash_table in (REJECTED, TRANSACTION_MODEL.centroids):
        with pytest.raises(Stop):
            RefreshPipeline(
                crash_after_publish(warehouse, crash_table), "2024/03/09"
            ).from_rows(extract_df)
    assert not warehouse.exists(SEGMENTS)

    published = []
    warehouse.on_publish = published.append
    RefreshPipeline(warehouse, "2024/03/09").from_rows(extract_df)
    assert set(published[:4]) == set(MODEL) and published[4] == SEGMENTS
    assert [table.layer for table in published[5:]] == [REPORTS] * 8
    releases = [
        warehouse.release(table.group).number
        for table in (RAW, CLEAN, MODEL[0], SEGMENTS)
    ]
    assert releases == [1, 3, 2, 1]
    assert collect_sorted_rows(report(warehouse, "silver_profile")) == [(9, 8, 1, 0, 0)]
    assert column_of(report(warehouse, "cluster_profile"), "cluster_id") == [1, 2, 3, 4]


def test_successful_refresh_counts_distinct_ids_only_in_bronze_and_gold(
    spark, warehouse, monkeypatch
):
    count_distinct = Mock(wraps=F.count_distinct)
    monkeypatch.setattr(F, "count_distinct", count_distinct)
    RefreshPipeline(warehouse).from_rows(make_raw_df(spark, *EXTRACT))
    assert (
        sum("transaction_id" in str(call) for call in count_distinct.call_args_list)
        == 2
    )
    assert collect_sorted_rows(report(warehouse, "bronze_profile")) == [
        (9, 9, 0, 0, 0, 0)
    ]


def test_restart_reloads_bronze_overwritten_by_another_job(spark, warehouse):
    extract_df = make_raw_df(spark, *EXTRACT)
    with pytest.raises(Stop):
        RefreshPipeline(crash_after_publish(warehouse, REJECTED), "run").from_rows(
            extract_df
        )
    warehouse.replace(RAW, make_raw_df(spark, raw_row("foreign")))
    with pytest.raises(Stop):
        RefreshPipeline(crash_after_publish(warehouse, CLEAN), "run").from_rows(
            extract_df
        )
    assert warehouse.read(CLEAN).count() == 8


def test_lenient_refresh_quarantines_contract_violations_and_is_idempotent(
    spark, warehouse
):
    extract_df = make_raw_df(spark, *EXTRACT, raw_row("T9", amount="lots"))
    for _ in range(2):
        RefreshPipeline(warehouse, strict_source=False, layout=DAILY_LAYOUT).from_rows(
            extract_df
        )
        assert column_of(warehouse.read(SEGMENTS)) == [f"T{n}" for n in range(1, 9)]
        assert column_of(warehouse.read(REJECTED)) == ["T0", "T9"]
    assert get_failed_checks(report(warehouse, "bronze_source_contract_failure")) == {
        "amount_parses": 1
    }


@pytest.mark.parametrize(
    ("rows", "suite", "reached"),
    [
        (EXTRACT * 2, "bronze_source_contract", [RAW]),
        ([*EXTRACT, raw_row(" T1")], "silver_audit", [RAW, REJECTED, CLEAN]),
        (EXTRACT[:3], "training_gate", [RAW, REJECTED, CLEAN]),
    ],
    ids=["repeated ids", "ids that collide when trimmed", "too few rows"],
)
def test_failed_suite_is_reported_and_stops_downstream_stages(
    spark, warehouse, rows, suite, reached
):
    published = []
    warehouse.on_publish = published.append
    with pytest.raises(GateFailure, match=suite) as exc_info:
        RefreshPipeline(warehouse).from_rows(make_raw_df(spark, *rows))
    assert published[:-1] == reached
    assert (
        get_failed_checks(report(warehouse, f"{suite}_failure"))
        == exc_info.value.failed
    )


def test_invalid_load_overwrites_only_bronze(spark, awkward):
    source_by_layer = {
        "bronze": "raw_transactions",
        "clean": "legacy_cleaned",
        "gold": "legacy_segments",
        "rejected": "legacy_rejected",
    }
    connection = connect(awkward)
    expected = [
        (
            layer,
            layer == "bronze",
            len(connection.view(name).fetchall()),
            "bronze_source_contract",
        )
        for layer, name in source_by_layer.items()
    ]
    assert collect_sorted_rows(retail_refresh_halted(spark, awkward)) == expected
