"""Test queries against their reference SQL, if any, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches, connect, get_reference_sql
from tillsift.operators.checks import GateFailure
from tillsift.queries.index import QUERIES

QUERIES_REQUIRING_ROWS = ("retail_refresh_resume", "published_tables_in_sql")
CASES = [
    (tables, name)
    for tables in ("sample", "awkward", "empty")
    for name in QUERIES
    if get_reference_sql(name)
    and not (tables == "empty" and name in QUERIES_REQUIRING_ROWS)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each uses only about one core on small tables."""

    def compare_with_reference(data_dir: str, name: str) -> None:
        expected = connect(data_dir).sql(get_reference_sql(name)).to_arrow_table()
        assert_matches(QUERIES[name](spark, data_dir), expected)

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (tables, name): pool.submit(
            compare_with_reference, request.getfixturevalue(tables), name
        )
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "name",
    [
        "silver_reason_counts",
        "silver_reason_combinations",
        "gold_category_mix",
        "gold_centroid_report",
    ],
)
def test_report_row_order_matches_reference_sql(spark, awkward, name):
    expected = connect(awkward).sql(get_reference_sql(name)).fetchall()
    actual = QUERIES[name](spark, awkward).collect()
    assert [row[:2] for row in actual] == [row[:2] for row in expected]


def test_refresh_of_empty_extract_fails_training_gate(spark, empty):
    with pytest.raises(GateFailure, match="training_gate"):
        QUERIES["retail_full_refresh"](spark, empty)
