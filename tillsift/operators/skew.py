"""Skew handling for shuffles in which a single key may account for a large share of the rows.

A salted join distributes a hot key's rows across many salt values and replicates the other side's
matching rows to each one. The result equals that of a regular join. Milder skew is left to Spark's
adaptive query execution (AQE).
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillsift.operators.frames import get_unused_column_name
from tillsift.session import get_shuffle_partitions
from tillsift.sources.scratch import snapshot

# Maximum number of keys to salt, most frequent first. Any key beyond these has under 1% of the rows.
HOT_KEYS = 100

# Keys with fewer rows than this are not worth salting, regardless of their share.
MIN_HOT_ROWS = 1000

# Multiple salts per shuffle partition balance partition sizes. The cap limits row replication.
_SALTS_PER_PARTITION, _MAX_SALTS = 4, 4096
_STREAM_SALTS = 256

# `xxhash64` returns its seed for null input.
NULL_HASH = 42


def find_hot_key_hashes(counts_df: DataFrame, key: str, rows: str) -> list[int]:
    """Return the hashes of the keys to salt, given per-key row counts in the `rows` column."""
    hot_keys_df = counts_df.filter(col(rows) >= MIN_HOT_ROWS).orderBy(desc(rows))
    return [row[0] for row in hot_keys_df.select(xxhash64(key)).take(HOT_KEYS)]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot_left: Collection[int] = (),
    hot_right: Collection[int] = (),
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Join on `key`, salting each side's hot keys as returned by `find_hot_key_hashes`.

    `how` must be inner or any left join type. Only inner joins can salt right-side hot keys. The
    salt is derived from a hash of all columns, or on the left side only `deal_by` if given.
    """
    if how != "inner" and (hot_right or not how.startswith("left")):
        raise ValueError(
            f"a salted {how} join would repeat the rows that have no partner"
        )
    salt_cols = []
    if hot_left:
        salt_cols.append(get_unused_column_name(left, "_left_salt"))
        left, right = _salt(
            left, right, key, hot_left, salt_cols[-1], deal_by or left.columns
        )
    if hot_right:
        salt_cols.append(get_unused_column_name(right, "_right_salt"))
        right, left = _salt(right, left, key, hot_right, salt_cols[-1], right.columns)
    return left.join(right, [key, *salt_cols], how).drop(*salt_cols)


def flag_duplicate_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a boolean column `name` that is true if another row has the same non-null key.

    A window function would shuffle every row and send a hot key to a single task, so only the keys
    are shuffled here. The duplicate keys are materialized so that Spark knows their size and can
    broadcast them when there are few.
    """
    duplicate_keys_df = snapshot(
        df.groupBy(key).agg(count(key).alias("_rows")).filter("_rows > 1")
    )
    hot_hashes = find_hot_key_hashes(duplicate_keys_df, key, "_rows")
    # Null keys never match, but without salting they would all be shuffled to a single task.
    joined_df = salted_join(
        df, duplicate_keys_df, key, "left", [*hot_hashes, NULL_HASH]
    )
    return joined_df.select(*df.columns, isnotnull("_rows").alias(name))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a possibly skewed stream, keeping the first row for each key.

    Batch `dropDuplicates` aggregates map-side, but the streaming version does not, so rows are
    first deduplicated within each salt bucket.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id() % _STREAM_SALTS)
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    key: str,
    hot_hashes: Collection[int],
    salt_col: str,
    by: Sequence,
) -> tuple[DataFrame, DataFrame]:
    num_salts = min(
        _SALTS_PER_PARTITION * get_shuffle_partitions(skewed_df.sparkSession),
        _MAX_SALTS,
    )
    is_hot = expr(
        f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    )
    # The partition ID spreads exact duplicates. Unlike a random salt, this is stable across retries.
    row_salt = pmod(xxhash64(spark_partition_id(), *by), lit(num_salts))
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0).cast("long"))
    return (
        skewed_df.withColumn(salt_col, when(is_hot, row_salt).otherwise(0)),
        replicated_df.withColumn(salt_col, explode(all_salts)),
    )
