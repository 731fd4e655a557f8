"""Clustering inputs: one point per row, or one mean point per entity."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tillsift.clustering.encoding import with_category_index
from tillsift.clustering.model import FeatureSpace, KMeansModel
from tillsift.clustering.scoring import apply_terms, distance_terms, with_distances
from tillsift.operators.frames import nested_literal


@dataclass(frozen=True)
class Points:
    """Weighted points with one category each. `rows` holds the two features and `weight`."""

    space: FeatureSpace
    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, space: FeatureSpace) -> Self:
        """Create one point per row, dropping rows that are missing either feature."""
        return cls(
            space, df.select(*space.features).dropna().withColumn("weight", lit(1))
        )

    def placed(self, models: Sequence[KMeansModel]) -> DataFrame:
        """Assign each point to its nearest centroid, returning one row per point and `model`.

        Adds `z`, the centroid index (`place`) and the `squared_distance` to that centroid.
        """
        return with_distances(self.rows, models)

    def by_category(self, assigned_df: DataFrame) -> DataFrame:
        """Split each assigned point's `weight` into one row per `category_index`."""
        return assigned_df

    def position(self, column_fn: Callable[[str], Column] = col) -> Column:
        """Build an assigned point's sparse position (`z` and category `shares`) for `dense`.

        `column_fn` may aggregate each column. Aggregating the whole struct would force a sort.
        """
        one_hot = struct(
            column_fn("category_index").alias("index"), lit(1.0).alias("share")
        )
        return struct(column_fn("z").alias("z"), array(one_hot).alias("shares"))

    def dense(self, position: Row) -> np.ndarray:
        """Convert a sparse position to a dense vector."""
        point = np.zeros(1 + len(self.space.categories))
        point[0] = position.z
        for index, share in position.shares:
            point[1 + index] = share
        return point

    def farthest(self, model: KMeansModel) -> np.ndarray:
        """Return the coordinates of the point farthest from its nearest centroid."""
        sorted_df = self.placed([model]).orderBy(
            desc("squared_distance"), self.position()
        )
        return self.dense(sorted_df.select(self.position()).first()[0])


class MeanPoints(Points):
    """One point per entity: the mean of its rows, which may span several categories.

    `rows` holds the mean of the numeric feature, `weight` and `shares`, an array with the `index`
    and `share` of each of the entity's categories. The number of categories in the feature space
    bounds the array's length.
    """

    @classmethod
    def per_entity(cls, df: DataFrame, entity_col: str, space: FeatureSpace) -> Self:
        """Average the rows used to fit the feature space by entity, weighting entities equally."""
        numeric, categorical = space.features
        category_totals_df = df.groupBy(entity_col, categorical).agg(
            count("*").alias("rows"), F.sum(numeric).alias("total")
        )
        entities_df = (
            with_category_index(category_totals_df, space)
            .groupBy(entity_col)
            .agg(
                expr("sum(rows) AS row_count"),
                expr(f"double(sum(total)) / sum(rows) AS {numeric}"),
                expr(
                    "sort_array(collect_list(struct(category_index, rows))) AS counts"
                ),
            )
        )
        shares = transform(
            "counts",
            lambda entry: struct(
                entry["category_index"].alias("index"),
                (entry["rows"] / col("row_count")).alias("share"),
            ),
        )
        points_df = entities_df.withColumns({"shares": shares, "weight": lit(1)}).drop(
            "counts"
        )
        return cls(space, points_df)

    def placed(self, models: Sequence[KMeansModel]) -> DataFrame:
        # A mixture's squared distance is the weighted mean of its categories' squared distances,
        # minus a variance term (`_spread`) that is the same for every centroid.
        lookup = nested_literal(
            distance_terms(models).tolist(), "array<array<array<double>>>"
        )

        def add_weighted_terms(acc: Column, entry: Column) -> Column:
            def add(total: Column, term: Column) -> Column:
                return zeroifnull(total) + entry["share"] * term

            return zip_with(
                acc, lookup[entry["index"]], lambda a, b: zip_with(a, b, add)
            )

        initial = nested_literal([[]] * len(models), "array<array<double>>")
        fast_path = when(size("shares") == 1, lookup[col("shares")[0]["index"]])
        encoded_df = self.rows.withColumns(
            {
                "z": self.space.z(),
                "_mixed": fast_path.otherwise(
                    aggregate("shares", initial, add_weighted_terms)
                ),
                "_spread": expr(
                    "aggregate(shares.share, 1D, (rest, s) -> rest - s * s)"
                ),
            }
        )
        assigned_df = apply_terms(encoded_df, col("_mixed"), models).drop(
            "_mixed", "squared_distances"
        )
        corrected_distance = expr("greatest(squared_distance - _spread, 0)")
        return assigned_df.withColumn("squared_distance", corrected_distance)

    def by_category(self, assigned_df: DataFrame) -> DataFrame:
        exploded_df = assigned_df.select(
            "*", inline("shares").alias("category_index", "share")
        )
        return exploded_df.withColumn("weight", expr("weight * share"))

    def position(self, column_fn: Callable[[str], Column] = col) -> Column:
        return struct(column_fn("z").alias("z"), column_fn("shares").alias("shares"))
