"""Read-only audits of the stored layers (the `legacy_` tables)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsift.clustering.encoding import distinct_vectors
from tillsift.operators.cleanse import REASONS_COLUMN, explode_reasons
from tillsift.operators.frames import union_all
from tillsift.queries.inputs import read_legacy_tables, load_saved_model, table
from tillsift.reports import segments, silver
from tillsift.retail import lineage, suites
from tillsift.retail.segmentation import FEATURES
from tillsift.retail.tables import SOURCE_COLUMN_NAMES


def silver_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in Bronze and both Silver tables, and the imputed values in clean rows."""
    return silver.silver_profile(
        *read_legacy_tables(spark, folder, "raw", "cleaned", "rejected")
    )


def silver_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run thirteen checks of the Silver tables against Bronze: schemas, rules, keys and lineage."""
    return suites.silver_audit(
        *read_legacy_tables(spark, folder, "raw", "cleaned", "rejected")
    )


def training_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the current and legacy clean tables can each train a four-cluster model."""

    def run_gate(table_name: str) -> DataFrame:
        report = suites.training_gate(
            distinct_vectors(table(spark, folder, table_name), FEATURES)
        )
        return report.select(lit(table_name).alias("table_name"), "*")

    return union_all(map(run_gate, ["cleaned_transactions", "legacy_cleaned"]))


def prediction_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five checks that scored rows must pass against their source to replace Gold."""
    return suites.prediction_gate(
        *read_legacy_tables(spark, folder, "cleaned", "segments")
    )


def gold_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run twelve checks of Gold against Silver and the earliest model version, which scored it."""
    clean, gold = read_legacy_tables(spark, folder, "cleaned", "segments")
    return suites.gold_audit(clean, gold, load_saved_model(spark, folder, "lowest"))


def nearest_centroid_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find Gold rows whose stored cluster differs from the earliest model version's prediction."""
    model = load_saved_model(spark, folder, "lowest")
    return segments.find_misassigned_rows(
        table(spark, folder, "legacy_segments"), model
    )


def clean_lineage_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find clean rows that do not match their Bronze source, and list the differing columns."""
    return lineage.clean_lineage_diff(
        *read_legacy_tables(spark, folder, "cleaned", "raw")
    )


def rejected_lineage_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find quarantined ids whose raw values or flags no longer match Bronze."""
    return lineage.rejected_lineage_diff(
        *read_legacy_tables(spark, folder, "rejected", "raw")
    )


def gold_lineage_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find Gold rows that do not match their clean source row, and list the differing columns."""
    return lineage.gold_lineage_diff(
        *read_legacy_tables(spark, folder, "segments", "cleaned")
    )


def gold_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare full rows and return those present only in Silver or only in Gold."""
    return lineage.gold_row_diff(
        *read_legacy_tables(spark, folder, "cleaned", "segments")
    )


def layer_key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids that are missing or unexpected between layers, or present in both Silver tables."""
    layers = read_legacy_tables(spark, folder, "raw", "cleaned", "rejected", "segments")
    return lineage.find_key_violations(*layers)


def quarantine_reason_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the quarantine table into one row per rejected row and reason, for triage."""
    return explode_reasons(
        table(spark, folder, "legacy_rejected").select(
            *SOURCE_COLUMN_NAMES, REASONS_COLUMN
        )
    )


def quarantine_revalidation(spark: SparkSession, folder: str) -> DataFrame:
    """Find quarantined rows with stale rejection reasons and flag those that are now valid."""
    return silver.revalidate(table(spark, folder, "legacy_rejected"))
