"""Test generic operators against brute-force results on data with nulls, duplicates and skew."""

import unicodedata
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import column_of, get_physical_plan, collect_sorted_rows
from tillsift.operators import frames, ordered, reconcile, sieve, skew, versions
from tillsift.operators.checks import Check, run_checks
from tillsift.operators.frames import create_small_dataframe
from tillsift.operators.profiling import find_spelling_variants
from tillsift.queries.sales import category_spelling_variants

SCHEMA = "id string, a int, b string"


def random_rows(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    ids = ["hot"] * 20 + [None] * 3 + [f"k{rng.randrange(60)}" for _ in range(30)]
    return [
        (rng.choice(ids), rng.choice([1, 1, 2, None]), rng.choice(["x", "x", "", None]))
        for _ in range(count)
    ]


LEFT = random_rows(1, 150)
RIGHT = random_rows(2, 120)
DIFFERING_PAIRS = [
    (
        left_row[0],
        tuple(name for name, x, y in zip("ab", left_row[1:], right_row[1:]) if x != y),
    )
    for left_row in LEFT
    for right_row in RIGHT
    if left_row[0] is not None and left_row[0] == right_row[0] and left_row != right_row
]


@pytest.fixture
def left(spark):
    return create_small_dataframe(spark, LEFT, SCHEMA)


@pytest.fixture
def right(spark):
    return create_small_dataframe(spark, RIGHT, SCHEMA)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )


def counted(df) -> Counter:
    rows = df.collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def largest_task_share(df) -> float:
    rows_per_task = Counter(
        column_of(df.select(spark_partition_id().alias("task")), "task")
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_key_sets_treat_null_as_a_key(spark, left, right):
    left_keys = {row[0] for row in LEFT}
    right_keys = {row[0] for row in RIGHT}
    assert (
        set(column_of(reconcile.find_common_keys(left, right, "id"), "id"))
        == left_keys & right_keys
    )
    outputs = [
        right.dropna(subset=["id"]),
        create_small_dataframe(spark, [("new",)], "id string"),
    ]
    output_keys = right_keys - {None} | {"new"}
    assert (
        set(column_of(reconcile.find_missing_keys(left, outputs, "id"), "id"))
        == left_keys - output_keys
    )
    assert (
        set(column_of(reconcile.find_unexpected_keys(left, outputs, "id"), "id"))
        == output_keys - left_keys
    )


def test_diff_rows_returns_symmetric_difference(left, right):
    expected = [("l" if row in LEFT else "r", *row) for row in set(LEFT) ^ set(RIGHT)]
    assert counted(
        reconcile.diff_rows(left, right, left.columns, ("l", "r"))
    ) == Counter(expected)


@pytest.mark.parametrize("min_hot_rows", [10, 1000], ids=["salted", "plain"])
def test_diff_by_key_returns_all_differing_pairs(
    left, right, monkeypatch, as_if_large, min_hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    assert counted(reconcile.diff_by_key(left, right, "id", ["a", "b"])) == Counter(
        DIFFERING_PAIRS
    )


def test_diff_summary_counts_pairs_without_materializing_them(left, right):
    expected = [
        (
            key,
            pair_count,
            sorted(
                {name for k, names in DIFFERING_PAIRS if k == key for name in names}
            ),
        )
        for key, pair_count in sorted(
            Counter(key for key, _ in DIFFERING_PAIRS).items()
        )
    ]
    assert (
        collect_sorted_rows(
            reconcile.summarize_diff_by_key(left, right, "id", ["a", "b"])
        )
        == expected
    )


def test_diff_summary_scales_linearly_for_hot_key(spark):
    df = spark.range(200_000).selectExpr("'hot' AS key", "id AS a")
    summary_df = reconcile.summarize_diff_by_key(df, df, "key", ["a"])
    assert summary_df.collect() == [("hot", 200_000 * 199_999, ["a"])]


def test_same_rows_counts_duplicates_and_ignores_order(spark, left, right):
    reordered_df = create_small_dataframe(spark, LEFT[::-1], SCHEMA).withColumn(
        "extra", lit(1)
    )
    assert reconcile.same_rows(left, reordered_df)
    assert not reconcile.same_rows(left, left.distinct())
    assert not reconcile.same_rows(left.limit(len(RIGHT)), right)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(left, right, monkeypatch, as_if_large, how):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    key_counts_df = left.groupBy("id").count()
    renamed_df = right.toDF("id", "c", "d")
    hot_hashes = skew.find_hot_key_hashes(key_counts_df, "id", "count")
    assert hot_hashes
    joined_df = skew.salted_join(
        left, renamed_df, "id", how, hot_hashes, hot_hashes if how == "inner" else ()
    )
    assert counted(joined_df) == counted(left.join(renamed_df, "id", how))


def test_salted_left_join_rejects_replicating_left_rows(left, right):
    with pytest.raises(ValueError, match="would repeat"):
        skew.salted_join(left, right, "id", "left", hot_right=[1])


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_flag_duplicate_keys_avoids_partition_skew(spark, as_if_large, hot_key):
    df = spark.range(0, 30_000, 1, 32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    flagged_df = skew.flag_duplicate_keys(df, "key", "again")
    assert flagged_df.where("again").count() == (15_000 if hot_key == "-1" else 0)
    assert largest_task_share(flagged_df) < 0.3


def test_pair_counts_beyond_bigint_are_exact_or_raise(spark, monkeypatch, settings):
    settings({"spark.sql.ansi.enabled": "false"})
    rows = [("hot", 1, 5 * 10**9, 1), ("hot", 2, 0, 7 * 10**9)]
    counts_df = create_small_dataframe(
        spark, rows, "id string, a int, _left long, _right long"
    )
    monkeypatch.setattr(reconcile, "census", lambda *_: counts_df)
    summary_df = reconcile.summarize_diff_by_key(counts_df, counts_df, "id", ["a"])
    assert summary_df.collect() == [("hot", 35 * 10**18, ["a"])]
    with pytest.raises(Exception, match="lineage has too many violations"):
        run_checks(
            summary_df, [Check("lineage", reconcile.total_differing_pairs())]
        ).collect()


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df, keys_df = (
        spark.range(0, 400_000, step).selectExpr("nullif(id, 0) AS key")
        for step in (1, 4)
    )
    filtered_df = sieve.prefilter_by_keys(df, keys_df, "key")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 100_100


def test_lookup_pushes_down_filters_and_prefilters_before_shuffle(
    spark, tmp_path, as_if_large
):
    spark.range(100_000).write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    matched_df = sieve.look_up_keys(
        history_df, create_small_dataframe(spark, zip([7, 90_000, -1]), "id long"), "id"
    )
    plan = get_physical_plan(matched_df)
    assert "PushedFilters: [Or(" in plan
    assert plan.index("BroadcastHashJoin") < plan.index("FileScan")
    assert (
        "Exchange" not in plan[plan.index("BroadcastHashJoin") : plan.index("FileScan")]
    )
    assert column_of(matched_df, "id") == [7, 90_000]


def test_large_lookup_uses_one_range_filter_despite_nulls_and_duplicates(
    spark, tmp_path
):
    spark.range(10_000).selectExpr("nullif(id, 0) AS id").write.parquet(
        str(tmp_path / "history")
    )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    lookup_ids = list(range(2000, 8000, 3))
    keys_df = create_small_dataframe(
        spark, zip([None, *lookup_ids, *lookup_ids]), "id long"
    )
    matched_df = sieve.look_up_keys(history_df, keys_df, "id")
    assert column_of(matched_df, "id") == lookup_ids
    assert sieve.look_up_keys(history_df, keys_df.where("id IS NULL"), "id").isEmpty()
    assert "GreaterThanOrEqual(id,2000), LessThanOrEqual(id,7997)" in get_physical_plan(
        matched_df
    )


def test_repeat_rows_avoids_partition_skew(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(frames, "_COPIES_PER_CHUNK", 100)
    df = create_small_dataframe(
        spark, [("a", 1), ("b", 100), ("c", 10_001)], "id string, n bigint"
    )
    repeated_df = frames.repeat_rows(df, "n")
    assert Counter(column_of(repeated_df, "id")) == {"a": 1, "b": 100, "c": 10_001}
    assert largest_task_share(repeated_df) < 0.3


@pytest.mark.parametrize("size", [0, 3, frames.MAX_INLINE_LOOKUP + 1, 1000])
def test_inline_broadcast_and_salted_lookups_are_equivalent(spark, monkeypatch, size):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_LOOKUP_BYTES", 65_000)
    lookup = {"k" * 60_000 if i == 2 else f'"{i}': i for i in range(size)}
    keys = ['"1', '"1', "k" * 60_000, "other", None]
    result_df = frames.add_lookup_column(
        create_small_dataframe(spark, zip(keys), "k string"),
        "k",
        lookup,
        -1,
        "v",
        "int",
    )
    assert counted(result_df) == Counter((key, lookup.get(key, -1)) for key in keys)


def test_running_totals_continue_across_blocks(spark, as_if_large):
    weights = [Random(value).randrange(5) for value in range(200)]
    df = create_small_dataframe(
        spark, list(enumerate(weights))[::-1], "value int, w bigint"
    )
    totals_df = ordered.add_running_totals(
        ordered.assign_range_blocks(df, ["value"]), "value", ["w"]
    )
    expected_totals = list(accumulate(weights))
    assert collect_sorted_rows(totals_df.select("value", "running_w")) == list(
        enumerate(expected_totals)
    )
    median = next(
        value
        for value, total in enumerate(expected_totals)
        if 2 * total >= sum(weights)
    )
    assert (
        totals_df.agg(ordered.exact_quantile(col("value"), "w", 0.5)).first()[0]
        == median
    )


def test_next_match_searches_across_hot_key_blocks(spark, as_if_large):
    keys = [row[0] for row in random_rows(3, 400)]
    rows = [
        (key, n, n % 97 == 1 if key == "hot" else n % 3 == 0)
        for n, key in enumerate(keys)
    ]
    expected = [
        (
            key,
            n,
            ok,
            next(
                (
                    m
                    for k, m, is_match in rows[n + 1 :]
                    if is_match and key and k == key
                ),
                None,
            ),
        )
        for key, n, ok in rows
    ]
    df = create_small_dataframe(spark, rows, "id string, n int, ok boolean")
    assert counted(ordered.add_next_match(df, "id", ["n"], col("ok"))) == Counter(
        expected
    )


def test_sequence_gaps_span_blocks_at_every_level(spark):
    numbers = [
        3,
        4,
        6,
        *range(65, 255),
        256,
        319,
        2**16 - 1,
        2**16,
        2**17 + 1,
        2**40 - 2,
        2**40,
    ]
    numbers.append(10**18 - 1)
    df = create_small_dataframe(spark, zip([*numbers, 4, None]), "n bigint")
    expected = [(a + 1, b - 1, b - a - 1) for a, b in pairwise(numbers) if b - a > 1]
    assert collect_sorted_rows(ordered.find_sequence_gaps(df, "n")) == expected


def test_upsert_keeps_latest_version(spark):
    schema = "n int, id string, v string"
    current_df = create_small_dataframe(
        spark, [(5, key, "old") for key in "abcd"], schema
    )
    changes_df = create_small_dataframe(
        spark, [(n, key, "new") for n, key in zip((4, 5, 6, 1), "abce")], schema
    )

    def get_upserted_ids(order_by) -> list[str]:
        newer_df = versions.find_newer_versions(
            current_df, changes_df, "id", order_by
        ).drop("superseded")
        merged_df = versions.upsert_rows(current_df, newer_df, "id")
        assert (merged_df.columns, column_of(merged_df, "id")) == (
            current_df.columns,
            list("abcde"),
        )
        return column_of(merged_df.where("v = 'new'"), "id")

    assert get_upserted_ids(["n"]) == ["c", "e"]
    assert get_upserted_ids([]) == ["a", "b", "c", "e"]
    changelog_df = versions.build_signed_changelog(current_df, changes_df, "id", ["n"])
    assert collect_sorted_rows(changelog_df) == [
        (1, "e", "new", 1),
        (5, "c", "old", -1),
        (6, "c", "new", 1),
    ]


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    texts = ["Th\xe9", "Th\xe9", "Th\u00e9", "THE", "b", "B", "alone", "alone", None]
    variants_df = find_spelling_variants(
        create_small_dataframe(spark, zip(texts), "text string"), "text"
    )
    assert variants_df.dtypes[-1] == ("main_spelling", "string")
    assert {text: canonical for text, _, canonical in variants_df.collect()} == {
        **dict.fromkeys(["Th\xe9", "Th\u00e9", "THE"], "Th\xe9"),
        **dict.fromkeys("bB", "B"),
    }


@pytest.mark.parametrize("tables", ["larger_sample", "awkward", "empty"])
def test_category_variants_are_grouped_by_normalized_text(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = Counter(
        pd.read_parquet(f"{data_dir}/cleaned_transactions.parquet").item_category
    )

    def normalize(text: str) -> str:
        return "".join(
            filter(str.isalnum, unicodedata.normalize("NFKD", text.casefold()))
        )

    groups = {
        text: [other for other in counts if normalize(other) == normalize(text)]
        for text in counts
    }
    actual = collect_sorted_rows(category_spelling_variants(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (t, counts[t]) for t in counts if len(groups[t]) > 1
    )
    assert all(
        counts[canonical] == max(map(counts.get, groups[text]))
        for text, _, canonical in actual
    )
