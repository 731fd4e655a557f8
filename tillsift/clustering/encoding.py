"""Feature space fitting, feature encoding and summary statistics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    stddev_samp,
)

from tillsift.clustering.model import Features, FeatureSpace
from tillsift.operators.frames import (
    add_lookup_column,
    combine_summaries,
    aggregate_to_rows,
)
from tillsift.operators.sketches import approx_medians

# One-pass variance suffers catastrophic cancellation on large, similar values, so those need a
# second pass.
_MIN_VARIATION_SHARE = 1e-2


def distinct_vectors(df: DataFrame, features: Features) -> DataFrame:
    """Return the distinct feature pairs, including nulls, with their row counts as `weight`.

    Prices repeat, so the result is far smaller than a large input and is sufficient for training.
    Numeric values are grouped exactly, then cast to double, which is cheaper to scan repeatedly.
    """
    pairs_df = df.groupBy(*features).agg(F.count("*").alias("weight"))
    return pairs_df.withColumn(features.numeric, col(features.numeric).cast("double"))


def fit_space(
    rows: DataFrame, features: Features, weight: str | None = None
) -> FeatureSpace:
    """Fit the mean, sample standard deviation and sorted categories of a feature space.

    Rows with a null feature are ignored. One row per category is collected to the driver, since
    every centroid needs a coordinate for each category.
    """
    numeric, categorical = features
    non_null_df = rows.dropna(subset=list(features)).selectExpr(
        f"double({numeric}) AS x",
        f"{categorical} AS category",
        f"{weight or 1} AS weight",
    )
    stats_df = non_null_df.groupBy("category").agg(
        expr("sum(weight) AS n"),
        expr("sum(weight * x) AS total"),
        expr("sum(weight * x * x) AS squares"),
        expr("array(min(x), max(x)) AS ends"),
    )
    groups = sorted(stats_df.collect())
    categories = tuple(group.category for group in groups)
    bounds = {bound for group in groups for bound in group.ends}
    if len(bounds) < 2:
        return FeatureSpace(features, max(bounds, default=0.0), 0.0, categories)

    count = sum(group.n for group in groups)
    mean = math.fsum(group.total for group in groups) / count
    sum_squares = math.fsum(group.squares for group in groups)
    sum_sq_dev = sum_squares - count * mean**2
    if sum_sq_dev < _MIN_VARIATION_SHARE * sum_squares:
        deviation = col("x") - mean
        sum_sq_dev = non_null_df.agg(
            F.sum(col("weight") * deviation * deviation)
        ).first()[0]
    return FeatureSpace(features, mean, math.sqrt(sum_sq_dev / (count - 1)), categories)


def with_category_index(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add a zero-based `category_index` column, which is null for unseen categories."""
    indices = {category: index for index, category in enumerate(space.categories)}
    return add_lookup_column(
        df, space.features.categorical, indices, None, "category_index", "int"
    )


def encode_features(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add `<numeric>_z`, `category_index` and a dense, model-agnostic `features` array."""
    width = len(space.categories)
    one_hot = f"""if(category_index IS NULL, array_repeat(0D, {width}), concat(
        array_repeat(0D, category_index), array(1D), array_repeat(0D, {width - 1} - category_index)
    ))"""
    return with_category_index(df, space).select(
        *df.columns,
        space.z().alias(f"{space.features.numeric}_z"),
        col("category_index").cast("long"),
        concat(array(space.z()), expr(one_hot)).alias("features"),
    )


def feature_info(rows: DataFrame, features: Features) -> DataFrame:
    """Return one row per feature with its numeric statistics or category count, and null count."""
    numeric, categorical = features
    value = col(numeric).cast("double")
    stat_fns = {"min": F.min, "max": F.max, "mean": avg, "stddev": stddev_samp}

    def build_aggs(name: str, **stats: Column) -> list[Column]:
        exprs = [
            stats.get(key, lit(None)).alias(key)
            for key in (*stat_fns, "category_count")
        ]
        return [*exprs, count_if(isnull(name)).alias("null_count")]

    exact_aggs = {
        numeric: build_aggs(
            numeric, **{key: stat_fn(value) for key, stat_fn in stat_fns.items()}
        ),
        categorical: build_aggs(
            categorical, category_count=count_distinct(categorical)
        ),
    }
    median_df = approx_medians(rows, numeric).withColumn("input", lit(numeric))
    info_df = combine_summaries(
        [aggregate_to_rows(rows, "input", exact_aggs), median_df], by=["input"]
    )
    columns = (
        "input",
        "min",
        "max",
        "mean",
        "median",
        "stddev",
        "category_count",
        "null_count",
    )
    return info_df.select(*columns).coalesce(1).orderBy("input")
