"""Feature definitions and versioned table storage for the segmentation model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Literal, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc
from pyspark.sql.types import ArrayType, StructField, StructType

from tillsift.clustering.encoding import feature_info
from tillsift.clustering.evaluation import evaluate_points
from tillsift.clustering.model import Features, FeatureSpace, KMeansModel
from tillsift.clustering.points import Points
from tillsift.operators.checks import conform_to_schema
from tillsift.operators.frames import create_small_dataframe
from tillsift.retail.tables import GOLD, INTEGER, REAL, TEXT, TIME
from tillsift.sources.tables import Table, define_column
from tillsift.sources.warehouse import Draft, Warehouse

FEATURES = Features(numeric="amount", categorical="item_category")
NUM_CLUSTERS = 4

Version = int | Literal["highest", "lowest"]

_CATEGORY_WEIGHTS_TYPE = ArrayType(
    StructType([StructField("category", TEXT), StructField("weight", REAL)])
)
_VERSION_FIELD = define_column(
    "model_version", INTEGER, "Version of the model. The highest is current."
)

MODEL_SCHEMA = StructType(
    [
        _VERSION_FIELD,
        define_column("trained_at", TIME, "When the version was saved, in UTC."),
        define_column("features", ArrayType(TEXT), "The input columns."),
        define_column("amount_mean", REAL, "Mean by which amounts are centred."),
        define_column(
            "amount_stddev", REAL, "Standard deviation by which amounts are scaled."
        ),
    ]
)
CENTROID_SCHEMA = StructType(
    [
        _VERSION_FIELD,
        define_column(
            "centroid_id", INTEGER, "Number of the centroid within its version."
        ),
        define_column("amount_z", REAL, "Its standardised amount."),
        define_column(
            "category_weights",
            _CATEGORY_WEIGHTS_TYPE,
            "Its coordinate for every category.",
        ),
        define_column(
            "row_count", INTEGER, "Training rows that it stands for, if known."
        ),
        define_column(
            "start_amount_z", REAL, "Its standardised amount before training, if known."
        ),
        define_column(
            "start_category_weights",
            _CATEGORY_WEIGHTS_TYPE,
            "Its other coordinates before training.",
        ),
    ]
)
METRICS_SCHEMA = StructType(
    [
        _VERSION_FIELD,
        define_column(
            "davies_bouldin_index",
            REAL,
            "Spread of the clusters against their separation.",
        ),
        define_column(
            "mean_squared_distance",
            REAL,
            "Mean squared distance to the nearest centroid.",
        ),
        define_column(
            "training_rows",
            INTEGER,
            "Rows that the version was trained and measured on.",
        ),
    ]
)
INPUTS_SCHEMA = StructType(
    [
        _VERSION_FIELD,
        define_column("input", TEXT, "The input column."),
        define_column("min", REAL, "Its least value in training, if it is a number."),
        define_column("max", REAL, "Its greatest value."),
        define_column("mean", REAL, "Its mean."),
        define_column("median", REAL, "Its approximate median."),
        define_column("stddev", REAL, "Its sample standard deviation."),
        define_column(
            "category_count", INTEGER, "Its distinct values, if it is a category."
        ),
        define_column("null_count", INTEGER, "Rows in which it was null."),
    ]
)


class TrainingSummary(NamedTuple):
    """Evaluation metrics and feature statistics for a model's training data."""

    metrics: DataFrame
    inputs: DataFrame

    @classmethod
    def measure(
        cls, model: KMeansModel, points: Points, training_df: DataFrame
    ) -> Self:
        """Compute the summary for a model trained on `points`, derived from `training_df`."""
        return cls(
            evaluate_points(points, model),
            feature_info(training_df, model.space.features),
        )


class ModelNotFound(LookupError):
    """Raised when the requested version is missing from the model tables."""


@dataclass(frozen=True)
class ModelStore:
    """Versioned warehouse storage for one model. Each save adds a version and makes it current.

    Earlier versions are retained so a cluster id can always be traced back to its centroid.
    """

    models: Table
    centroids: Table
    metrics: Table
    inputs: Table

    @classmethod
    def named(cls, name: str, subject: str) -> Self:
        group = f"{name}_model"
        return cls(
            Table(GOLD, f"{name}_models", f"Models of {subject}.", MODEL_SCHEMA, group),
            Table(
                GOLD,
                f"{name}_centroids",
                f"Centroids of {subject}.",
                CENTROID_SCHEMA,
                group,
            ),
            Table(
                GOLD,
                f"{name}_metrics",
                f"Training fit of {subject}.",
                METRICS_SCHEMA,
                group,
            ),
            Table(
                GOLD,
                f"{name}_inputs",
                f"Training inputs of {subject}.",
                INPUTS_SCHEMA,
                group,
            ),
        )

    def load(self, warehouse: Warehouse, version: Version = "highest") -> KMeansModel:
        release = warehouse.release(self.models.group)
        dfs = (
            warehouse.read(table, release) for table in (self.models, self.centroids)
        )
        return read_model(*dfs, version)

    def figures(self, warehouse: Warehouse, version: int) -> TrainingSummary:
        """Load the saved training summary for a version without reading any transactions."""
        version_filter = col("model_version") == version
        dfs = (warehouse.read(table) for table in (self.metrics, self.inputs))
        return TrainingSummary(
            *(df.filter(version_filter).drop("model_version") for df in dfs)
        )

    def history(self, warehouse: Warehouse) -> DataFrame:
        """Join each version's centroids to its training summary, omitting versions without one."""
        release = warehouse.release(self.models.group)
        centroids_df, inputs_df, metrics_df = (
            warehouse.read(table, release)
            for table in (self.centroids, self.inputs, self.metrics)
        )
        stat_names = ("min", "max", "mean", "median", "stddev")
        feature_stats_df = inputs_df.groupBy("model_version").agg(
            *(F.max(name).alias(f"amount_{name}") for name in stat_names),
            F.max("category_count").alias("category_count"),
        )
        joined_df = centroids_df.join(feature_stats_df, "model_version").join(
            metrics_df, "model_version"
        )
        return joined_df.select(
            *CENTROID_SCHEMA.names[:4],
            "training_rows",
            *feature_stats_df.columns[1:],
            "mean_squared_distance",
            "davies_bouldin_index",
        )

    def save(
        self,
        warehouse: Warehouse,
        model: KMeansModel,
        summary: TrainingSummary | None = None,
    ) -> KMeansModel:
        """Publish a model and its summary as the next version, and return the versioned model."""
        with warehouse.draft() as draft:
            versioned_model = self.add(draft, model, summary)
            draft.publish()
        return versioned_model

    def add(
        self, draft: Draft, model: KMeansModel, summary: TrainingSummary | None = None
    ) -> KMeansModel:
        """Stage the next version in `draft`. Unlike `save`, this leaves publishing to the caller."""
        spark = draft.warehouse.spark
        feature_space = model.space
        version = (
            draft.read(self.models).agg(F.max("model_version")).first()[0] or 0
        ) + 1
        versioned_model = replace(
            model, version=version, inputs=tuple(feature_space.features)
        )
        now = datetime.now(UTC).replace(tzinfo=None)
        model_row = (
            version,
            now,
            list(versioned_model.inputs),
            feature_space.mean,
            feature_space.stddev,
        )
        outputs = {
            self.models: create_small_dataframe(spark, [model_row], MODEL_SCHEMA),
            self.centroids: build_centroid_rows(spark, [versioned_model]),
        }
        for table, df in zip((self.metrics, self.inputs), summary or ()):
            outputs[table] = df.selectExpr(f"{version}L AS model_version", "*")
        draft.append_each(outputs)
        return versioned_model

    def adopt(
        self, warehouse: Warehouse, models_df: DataFrame, centroids_df: DataFrame
    ) -> None:
        """Overwrite all stored versions with externally trained models."""
        dfs_by_table = {self.models: models_df, self.centroids: centroids_df}
        with warehouse.draft() as draft:
            draft.replace_each(
                {
                    table: conform_to_schema(df, table.schema)
                    for table, df in dfs_by_table.items()
                }
            )
            draft.publish()


TRANSACTION_MODEL = ModelStore.named("segment", "transaction clusters")
CUSTOMER_MODEL = ModelStore.named("customer", "customer clusters")


def read_model(
    models_df: DataFrame, centroids_df: DataFrame, version: Version = "highest"
) -> KMeansModel:
    """Load one model version from the model and centroid tables."""
    if isinstance(version, int):
        models_df = models_df.filter(col("model_version") == version)
    model_row = models_df.orderBy(
        "model_version", ascending=version == "lowest"
    ).first()
    if model_row is None:
        raise ModelNotFound(f"no model version is {version}")
    version_df = conform_to_schema(centroids_df, CENTROID_SCHEMA).filter(
        col("model_version") == model_row.model_version
    )
    rows = sorted(version_df.collect(), key=lambda row: row.centroid_id)
    if not rows:
        raise ModelNotFound(f"version {model_row.model_version} has no centroids")

    categories = tuple(
        sorted({entry.category for row in rows for entry in row.category_weights})
    )
    row_counts = tuple(row.row_count for row in rows)
    return KMeansModel(
        FeatureSpace(
            FEATURES, model_row.amount_mean, model_row.amount_stddev, categories
        ),
        ids=tuple(row.centroid_id for row in rows),
        centres=_extract_coordinates(rows, "", categories),
        row_counts=None if None in row_counts else row_counts,
        starts=(
            None
            if rows[0].start_amount_z is None
            else _extract_coordinates(rows, "start_", categories)
        ),
        version=model_row.model_version,
        inputs=tuple(model_row.features),
    )


def build_saved_centroid_report(
    models_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Return two rows per centroid of the latest version: unscaled amount and category weights.

    The result is empty if no version has been saved.
    """
    latest_model_df = models_df.orderBy(desc("model_version")).limit(1)
    feature_rows_sql = f"""inline(array(
        named_struct('feature', '{FEATURES.numeric}',
            'numerical_value', amount_z * amount_stddev + amount_mean,
            'categorical_value', array()),
        named_struct('feature', '{FEATURES.categorical}',
            'numerical_value', double(NULL),
            'categorical_value', transform(sort_array(category_weights),
                entry -> named_struct('category', entry.category, 'value', entry.weight)))))"""
    latest_centroids_df = centroids_df.join(broadcast(latest_model_df), "model_version")
    return latest_centroids_df.selectExpr("centroid_id", feature_rows_sql).orderBy(
        "centroid_id", "feature"
    )


def build_centroid_rows(
    spark: SparkSession, models: Sequence[KMeansModel]
) -> DataFrame:
    """Convert the models' centroids to a DataFrame with `CENTROID_SCHEMA`."""

    def serialize_centroid(
        model: KMeansModel, centroids: np.ndarray | None, index: int
    ) -> tuple:
        if centroids is None:
            return None, None
        amount_z, *weights = centroids[index].tolist()
        return amount_z, list(zip(model.space.categories, weights))

    rows = [
        (
            model.version,
            centroid_id,
            *serialize_centroid(model, model.centres, index),
            model.row_counts[index] if model.row_counts else None,
            *serialize_centroid(model, model.starts, index),
        )
        for model in models
        for index, centroid_id in enumerate(model.ids)
    ]
    return create_small_dataframe(spark, rows, CENTROID_SCHEMA)


def _extract_coordinates(
    rows: Sequence[Row], prefix: str, categories: Sequence[str]
) -> np.ndarray:
    coordinates = []
    for row in rows:
        weights = dict(row[f"{prefix}category_weights"])
        coordinates.append(
            [row[f"{prefix}amount_z"], *(weights.get(name, 0.0) for name in categories)]
        )
    return np.array(coordinates)
