"""Test that joins avoid skew when a hot key holds a third of the rows, even with AQE disabled."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from tests.llm.corpus import collect_by_id, generate_text, make_texts_df
from tillsift.llm import tasks
from tillsift.llm.components import connected_components
from tillsift.llm.mixing import mix_by_source
from tillsift.llm.sentence_spans import remove_duplicate_spans
from tillsift.llm.simhash import near_duplicate_groups
from tillsift.llm.suffix_tree import fit_suffix_tree, score_texts
from tillsift.sources.scratch import snapshot

NUM_ROWS = 3600


@pytest.fixture
def task_rows(spark, settings, monkeypatch) -> list[int]:
    """Record the row count of the largest output partition for each shuffle join in the test."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    monkeypatch.setattr(tasks, "_BROADCAST_BYTES", -1)
    df_class = type(spark.range(0))
    max_partition_rows = []
    original_join = df_class.join

    def spy_join(left, right, *args):
        joined_df = original_join(left, right, *args)
        if right._jdf.queryExecution().analyzed().nodeName() != "ResolvedHint":
            # Reference every column so the optimizer cannot eliminate an outer join as unused.
            tagged_df = joined_df.select(
                spark_partition_id().alias("task"), struct("*").alias("row")
            )
            counts_df = tagged_df.groupBy("task").agg(
                F.count("*"), F.max(col("row").cast("string"))
            )
            max_partition_rows.append(
                max((count for _, count, _ in counts_df.collect()), default=0)
            )
        return joined_df

    monkeypatch.setattr(df_class, "join", spy_join)
    return max_partition_rows


def make_skewed_docs(spark, duplicate_text: str):
    texts = (generate_text(n, 24) if n % 3 else duplicate_text for n in range(NUM_ROWS))
    return snapshot(make_texts_df(spark, *texts))


def test_large_component_does_not_skew_joins(spark, task_rows):
    edges_df = spark.range(NUM_ROWS).selectExpr(
        "10 + 2 * id AS a", "if(id % 3 = 0, 5, 11 + 2 * id) AS b"
    )
    roots_df = connected_components(edges_df.union(spark.sql("SELECT 5L, 1L")))
    assert roots_df.filter("root = 1").count() == NUM_ROWS // 3 + 1
    assert max(task_rows) < NUM_ROWS / 5


def test_large_duplicate_group_does_not_skew_joins(spark, task_rows):
    component_ids = collect_by_id(
        near_duplicate_groups(make_skewed_docs(spark, generate_text(0, 24))),
        "component_id",
    )
    assert component_ids == {n: n if n % 3 else 0 for n in range(NUM_ROWS)}
    assert max(task_rows) < NUM_ROWS / 5


def test_frequent_span_does_not_skew_joins(spark, task_rows):
    deduped_texts = collect_by_id(
        remove_duplicate_spans(make_skewed_docs(spark, generate_text(0, 24))), "text"
    )
    assert {n for n, text in deduped_texts.items() if not text} == set(
        range(3, NUM_ROWS, 3)
    )
    assert max(task_rows) < NUM_ROWS / 5


def test_frequent_out_of_vocabulary_word_does_not_skew_joins(spark, task_rows):
    model = fit_suffix_tree(make_texts_df(spark, "a b"))
    docs = snapshot(
        make_texts_df(spark, *(f"w{n}" if n % 3 else "common" for n in range(NUM_ROWS)))
    )
    scores = score_texts(docs, model).select("n_known", "score").collect()
    assert len(scores) == NUM_ROWS and len(set(scores)) == 1
    assert max(task_rows) < NUM_ROWS / 5


def test_large_source_does_not_skew_joins(spark, task_rows):
    docs = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id",
        "10L AS size",
        "if(id % 3 = 0, NULL, string(id % 200)) AS source",
        "map('unhashable', id) AS _left_salt",
    )
    rows = mix_by_source(docs, (1,), 2, 2).collect()
    assert all(
        row.copies == 2 and row["_left_salt"] == {"unhashable": row.doc_id}
        for row in rows
    )
    assert len(rows) == NUM_ROWS and max(task_rows) < NUM_ROWS / 5
