"""Generic data profiling: text quality, cast failures, duplicates and table grain."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    grouping,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tillsift.functions.text import MISSING_MARKER, has_non_ascii, trim_whitespace
from tillsift.operators.cleanse import CleansingSpec, Field
from tillsift.operators.frames import (
    filter_without_pushdown,
    group_by_columns,
    aggregate_to_rows,
    top_n_per_group,
    union_all,
)

CAST_OUTCOMES = ("null", "marker", "blank", "unparseable", "usable")


def text_quality_profile(raw_df: DataFrame) -> DataFrame:
    """Count the null, blank, whitespace-padded and non-ASCII values in each string column."""

    def build_metrics(raw_col: Column) -> list[Column]:
        trimmed = trim_whitespace(raw_col)
        return [
            count_if(raw_col.isNull()).alias("null_fields"),
            count_if(trimmed == "").alias("blank_fields"),
            count_if((trimmed != "") & (trimmed != raw_col)).alias("padded_fields"),
            count_if(has_non_ascii(raw_col)).alias("non_ascii_fields"),
        ]

    return aggregate_to_rows(
        raw_df,
        "column_name",
        {name: build_metrics(col(name)) for name in raw_df.columns},
    )


def cast_outcome_profile(raw_df: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Count each field's rows by cast outcome: null, missing marker, blank, unparseable, usable."""

    def classify_outcome(field: Field) -> Column:
        text = col(field.name)
        return (
            when(text.isNull(), CAST_OUTCOMES.index("null"))
            .when(text == MISSING_MARKER, CAST_OUTCOMES.index("marker"))
            .when(text == "", CAST_OUTCOMES.index("blank"))
            .when(field.typed(text).isNull(), CAST_OUTCOMES.index("unparseable"))
            .otherwise(CAST_OUTCOMES.index("usable"))
        )

    def build_metrics(name: str) -> list[Column]:
        return [
            expr(f"count_if({name} = {i}) AS {outcome}_rows")
            for i, outcome in enumerate(CAST_OUTCOMES)
        ]

    trimmed_df = raw_df.withColumns(
        {name: trim_whitespace(col(name)) for name in spec.names}
    )
    outcomes_df = trimmed_df.withColumns(
        {field.name: classify_outcome(field) for field in spec.fields}
    )
    return aggregate_to_rows(
        outcomes_df, "column_name", {name: build_metrics(name) for name in spec.names}
    )


def top_unparseable_values(
    raw_df: DataFrame, spec: CleansingSpec, top_n: int = 10
) -> DataFrame:
    """Return each typed field's most frequent unparseable values, often a new source format."""
    fields = {field.name: field for field in spec.fields if field.parse}
    normalized_df = raw_df.withColumns(
        {name: field.normalize(col(name)) for name, field in fields.items()}
    )
    unparseable_df = normalized_df.withColumns(
        {
            name: when(f.parse(col(name)).isNull(), col(name))
            for name, f in fields.items()
        }
    )
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {name} AS value_text)" for name in fields
    )
    counts_df = (
        unparseable_df.selectExpr(
            f"inline(nvl2(coalesce({', '.join(fields)}), array({structs_sql}), NULL))"
        )
        .dropna()
        .groupBy("column_name", "value_text")
        .agg(count("*").alias("row_count"))
    )
    order_by = [desc("row_count"), "value_text"]
    ranked_df = top_n_per_group(counts_df, "column_name", order_by, top_n, "value_rank")
    return ranked_df.select("column_name", "value_rank", "value_text", "row_count")


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its count in `copies`. Comparison is null-safe."""
    return group_by_columns(df, df.columns, count("*").alias("copies")).filter(
        "copies > 1"
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that differ from another value only in case, accents or Unicode form.

    Each variant is returned with its `row_count` and its group's most frequent variant as
    `main_spelling`.
    """
    counts_df = df.groupBy(column).agg(count("*").alias("row_count"))
    variant_window = Window.partitionBy(collate(column, "UNICODE_CI_AI"))
    most_frequent = min_by(column, struct(-col("row_count"), column)).over(
        variant_window
    )
    variants_df = counts_df.withColumns(
        {"main_spelling": most_frequent, "_ways": count("*").over(variant_window)}
    )
    return variants_df.filter("_ways > 1").drop("_ways")


def profile_entity_grain(
    df: DataFrame, entity: str, attributes: Sequence[str], scopes: Mapping[str, Column]
) -> DataFrame:
    """Count rows (`<scope>_rows`) and distinct values (`<scope>_<attribute>`) per entity and scope.

    Null entities and values are excluded. The first shuffle partitions by both entity and value,
    which spreads a hot entity across tasks. All scopes share that shuffle.
    """
    flagged_df = df.select(
        entity,
        *attributes,
        *(condition.alias(f"in_{s}") for s, condition in scopes.items()),
    )
    value_counts_df = (
        filter_without_pushdown(flagged_df, isnotnull(entity))
        .groupingSets([(entity, name) for name in attributes], entity, *attributes)
        .agg(
            (grouping(attributes[0]) == 0).alias("is_first_set"),
            *(count_if(f"in_{scope}").alias(f"in_{scope}") for scope in scopes),
        )
    )
    row_count_exprs = [
        f"sum(if(is_first_set, in_{scope}, 0)) AS {scope}_rows" for scope in scopes
    ]
    distinct_count_exprs = [
        f"count_if({name} IS NOT NULL AND in_{scope} > 0) AS {scope}_{name}"
        for scope in scopes
        for name in attributes
    ]
    return value_counts_df.groupBy(entity).agg(
        *map(expr, row_count_exprs + distinct_count_exprs)
    )


def profile_join_fanout(
    df: DataFrame, join_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the self-join row count for each candidate join key without running the join.

    Join sizes are decimals because a single key with a few billion rows would overflow a bigint.
    """

    def compute_fanout(name: str, columns: Sequence[str]) -> DataFrame:
        key_counts_df = df.groupBy(*columns).agg(count("*").alias("n"))
        totals_df = key_counts_df.selectExpr(
            "count(*) AS distinct_keys",
            "count_if(n > 1) AS duplicated_keys",
            "zeroifnull(sum(n) FILTER (WHERE n > 1)) AS rows_covered",
            "zeroifnull(sum(n)) AS all_rows",
            "zeroifnull(sum(cast(n AS decimal(19)) * (n - 1)) FILTER (WHERE n > 1)) AS extra",
        )
        return totals_df.select(
            lit(name).alias("join_key"),
            *totals_df.columns[:3],
            expr("cast(all_rows + extra AS decimal(38)) AS self_join_rows"),
            expr("cast(extra AS decimal(38)) AS extra_rows"),
        )

    return union_all(
        compute_fanout(name, columns) for name, columns in join_keys.items()
    )
