"""Test recovery and idempotency of the built-in streaming queries.

Each query reads a single-file table, is interrupted after one micro-batch, and is run twice more.
"""

from concurrent.futures import ThreadPoolExecutor
from threading import local

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stop,
    assert_matches,
    connect,
    collect_sorted_rows,
    get_reference_sql,
)
from tillsift.queries import ingestion, streams
from tillsift.queries.index import QUERIES
from tillsift.sources.tables import Table
from tillsift.sources.warehouse import Warehouse

STREAM_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


@pytest.fixture(scope="module")
def resumed(spark, sample, tmp_path_factory):
    """Run the streams concurrently and return futures for their restart and rerun results."""
    thread_state = local()

    def crash_and_resume(name: str, root: str):
        warehouse = thread_state.warehouse = Warehouse(spark, root)

        def crash_after_batch(table: Table) -> None:
            if warehouse.release(table.group).marks:
                raise Stop

        warehouse.on_publish = crash_after_batch
        with pytest.raises(StreamingQueryException, match="Stop"):
            QUERIES[name](spark, sample)
        published = []
        warehouse.on_publish = published.append
        restarted_df = QUERIES[name](spark, sample)
        assert published
        warehouse.on_publish = crash_after_batch
        return restarted_df, QUERIES[name](spark, sample)

    roots = {name: str(tmp_path_factory.mktemp(name)) for name in STREAM_QUERIES}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        for module in (ingestion, streams):
            patch.setattr(module, "new_warehouse", lambda _: thread_state.warehouse)
        return {
            name: pool.submit(crash_and_resume, name, root)
            for name, root in roots.items()
        }


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_stream_resumes_and_rerun_is_idempotent(resumed, sample, name):
    restarted_df, rerun_df = resumed[name].result()
    assert collect_sorted_rows(restarted_df) == collect_sorted_rows(rerun_df)
    connection = connect(sample)
    if get_reference_sql(name):
        assert_matches(
            restarted_df, connection.sql(get_reference_sql(name)).to_arrow_table()
        )
    else:
        total_rows = sum(row_count for _, row_count, *_ in restarted_df.collect())
        assert total_rows == len(connection.view("cleaned_transactions"))
