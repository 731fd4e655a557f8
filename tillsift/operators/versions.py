"""Maintain the latest record per key when new versions may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from tillsift.operators.sieve import look_up_keys


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to `order_by`.

    Uses an aggregate rather than a window so that each task shuffles only one candidate per key,
    regardless of how many versions the key has.
    """
    value_cols = [name for name in df.columns if name != key]
    # Pack the row into a struct first so it passes through the sort and shuffle as raw bytes.
    packed_df = df.select(key, struct(*value_cols).alias("_row"))
    latest_row = max_by("_row", struct(*(f"_row.{name}" for name in order_by))).alias(
        "_row"
    )
    output_cols = [name if name == key else f"_row.{name}" for name in df.columns]
    return packed_df.groupBy(key).agg(latest_row).select(*output_cols)


def upsert_rows(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert `updates_df` into `target_df`. Both must be unique by key.

    The anti join only removes rows, so when there are few updates their keys are broadcast and the
    target is not shuffled.
    """
    unchanged_df = target_df.join(updates_df.select(key), key, "left_anti").select(
        target_df.columns
    )
    return unchanged_df.unionByName(updates_df)


def find_newer_versions(
    history_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows that are newer than every version of their key in `history_df`.

    `incoming_df` must be unique by key. Each row gets a `superseded` struct holding the previous
    latest version, or null for a new key. Without `order_by`, every incoming row counts as newer.
    The history is prefiltered by key to avoid shuffling the full table.
    """
    current_df = get_latest_per_key(
        look_up_keys(history_df, incoming_df, key), key, order_by
    )
    previous_df = current_df.select(
        key, struct(*history_df.columns).alias("superseded")
    )
    joined_df = incoming_df.join(previous_df, key, "left").select(
        *incoming_df.columns, "superseded"
    )
    if not order_by:
        return joined_df
    is_newer = struct(*order_by) > struct(*(f"superseded.{name}" for name in order_by))
    return joined_df.filter(isnull("superseded") | is_newer)


def build_signed_changelog(
    history_df: DataFrame, incoming_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Build a changelog for incrementally updating sums over the latest versions in `history_df`.

    `incoming_df` must be unique by key. An incoming row newer than every version of its key is
    emitted with `sign` 1, and the version it supersedes is retracted with `sign` -1. Other incoming
    rows produce no output.
    """
    columns = incoming_df.columns
    newer_df = find_newer_versions(
        history_df.select(columns), incoming_df, key, order_by
    )
    rows_by_sign = create_map(lit(1), struct(*columns), lit(-1), "superseded")
    changelog_df = newer_df.select(explode(rows_by_sign).alias("sign", "row"))
    return changelog_df.filter(isnotnull("row")).select("row.*", "sign")
