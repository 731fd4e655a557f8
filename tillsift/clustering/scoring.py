"""Cluster assignment and centroid distances.

Results are added as columns on the input rows. This avoids joining back on the features, which are
not unique and would cause fan-out, and never materializes a feature vector. Rows missing either
feature get null results. All functions also support streaming DataFrames.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnotnull,
    posexplode,
    posexplode_outer,
    sort_array,
    sqrt,
    when,
)

from tillsift.clustering.model import KMeansModel, category_offsets
from tillsift.operators.frames import add_lookup_column, nested_literal


def assign_clusters(
    df: DataFrame, model: KMeansModel, output_col: str = "cluster_id"
) -> DataFrame:
    """Add the id of the nearest centroid. Ties go to the lowest id."""
    nearest_id = _centroid_id(model, "place").alias(output_col)
    return with_distances(df, [model]).select(*df.columns, nearest_id)


def with_fit_metrics(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Add `cluster_id`, its `squared_distance`, and `is_listed` (whether the category is known)."""
    return with_distances(df, [model]).select(
        *df.columns,
        _centroid_id(model, "place").alias("cluster_id"),
        "squared_distance",
        isnotnull("category_index").alias("is_listed"),
    )


def with_second_nearest(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Add `cluster_id` and the squared distances to the two nearest centroids.

    The nearest is in `squared_distance` and the second nearest in `runner_up_squared`.
    """
    return with_distances(df, [model]).select(
        *df.columns,
        _centroid_id(model, "place").alias("cluster_id"),
        "squared_distance",
        get(sort_array("squared_distances"), 1).alias("runner_up_squared"),
    )


def centroid_distances(df: DataFrame, model: KMeansModel, top_n: int = 5) -> DataFrame:
    """Explode each row into its `top_n` nearest centroids, ranked by distance starting at 1."""
    candidates_sql = ", ".join(
        f"struct(squared_distances[{index}] AS squared, {index} AS place)"
        for index in range(len(model.ids))
    )
    nearest = F.slice(sort_array(expr(f"array({candidates_sql})")), 1, top_n)
    exploded = posexplode(when(isnotnull("z"), nearest)).alias("_n", "_c")
    ranked_df = with_distances(df, [model]).select(*df.columns, exploded)
    return ranked_df.select(
        *df.columns,
        _centroid_id(model, "_c.place").alias("centroid_id"),
        sqrt("_c.squared").alias("distance"),
        expr("bigint(_n + 1) AS distance_rank"),
        expr("_n = 0 AS is_assigned"),
    )


def with_distances(df: DataFrame, models: Sequence[KMeansModel]) -> DataFrame:
    """Return each row once per model, adding `category_index` and the `apply_terms` columns.

    The models must share a feature space. All of them are scored in a single scan.
    """
    space = models[0].space
    categorical = space.features.categorical
    *known_terms, default_terms = distance_terms(models).tolist()
    lookup = {
        category: {"index": index, "terms": terms}
        for index, (category, terms) in enumerate(zip(space.categories, known_terms))
    }
    entry_type = "struct<index:int,terms:array<array<double>>>"
    terms_df = add_lookup_column(
        df, categorical, lookup, {"terms": default_terms}, "_entry", entry_type
    )
    z = when(isnotnull(categorical), space.z())
    encoded_df = terms_df.withColumns({"z": z, "category_index": col("_entry.index")})
    return apply_terms(encoded_df, col("_entry.terms"), models).drop("_entry")


def distance_terms(models: Sequence[KMeansModel]) -> np.ndarray:
    """Precompute distance terms, indexed by category and then by model.

    The last axis interleaves each centroid's first coordinate and category offset. Models with
    fewer centroids than the largest are padded with infinity.
    """
    shape = (
        len(models[0].space.categories) + 1,
        len(models),
        2 * _max_centroid_count(models),
    )
    terms = np.full(shape, np.inf)
    for model_idx, model in enumerate(models):
        model_terms = terms[:, model_idx, : 2 * len(model.ids)]
        model_terms[:, 0::2] = model.centres[:, 0]
        model_terms[:, 1::2] = category_offsets(model.centres)
    return terms


def apply_terms(
    df: DataFrame, terms: Column, models: Sequence[KMeansModel]
) -> DataFrame:
    """Compute distances from `z` and `distance_terms`, with one row per zero-based `model` index.

    Adds the `squared_distances` to all centroids, plus the `squared_distance` and index (`place`)
    of the nearest. Centroids are passed as data rather than inlined in the expression, so every
    training iteration reuses the same generated code.
    """
    distances_sql = ", ".join(
        f"(z - _terms[{i}]) * (z - _terms[{i}]) + _terms[{i + 1}]"
        for i in range(0, 2 * _max_centroid_count(models), 2)
    )
    return (
        df.select("*", posexplode_outer(terms).alias("model", "_terms"))
        .selectExpr("* EXCEPT (_terms)", f"array({distances_sql}) AS squared_distances")
        .selectExpr("*", "array_min(squared_distances) AS squared_distance")
        .selectExpr(
            "*", "int(array_position(squared_distances, squared_distance)) - 1 AS place"
        )
    )


def _max_centroid_count(models: Sequence[KMeansModel]) -> int:
    return max(len(model.ids) for model in models)


def _centroid_id(model: KMeansModel, index_col: str) -> Column:
    return nested_literal(model.ids, "array<bigint>")[col(index_col)]
