"""Filter a large table by the keys of a smaller one without shuffling the large table.

A join shuffles the whole table once the key set is too large to broadcast. This module builds a
Bloom filter instead, whose size is bounded regardless of the number of keys. It has no false
negatives but a few false positives, so callers that need exact results must join afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillsift.functions.logic import any_of

# The filter has at most 2^21 64-bit words, giving a 1% false positive rate at ten million keys.
_WORD_INDEX_BITS = 21
_BITS_PER_KEY = 3

_KEY_RANGES = 16

# Each range split excludes only the gap between two adjacent keys. Above this many keys, splits
# exclude under 2% of the gaps, which does not justify sampling and shuffling the keys.
_MAX_KEYS_FOR_RANGE_SPLIT = 1000


def flag_candidate_keys(
    df: DataFrame, key: Column, keys: DataFrame, build_key: Column, flag_name: str
) -> DataFrame:
    """Add a boolean column that is true if `key` matches a `build_key` value in `keys`.

    Uses a Bloom filter, so occasional false positives are possible.
    """

    def get_word_index(value: Column) -> Column:
        return shiftrightunsigned(xxhash64(value), 64 - _WORD_INDEX_BITS)

    def build_bitmask(value: Column) -> Column:
        mask, one = lit(0), lit(1).cast("long")
        for i in range(_BITS_PER_KEY):
            bit_index = shiftright(xxhash64(value), 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
        return mask

    keys_by_word = keys.groupBy(get_word_index(build_key).alias("_word"))
    bloom_filter_df = keys_by_word.agg(bit_or(build_bitmask(build_key)).alias("_bits"))
    probed_df = df.join(
        broadcast(bloom_filter_df), get_word_index(key) == col("_word"), "left"
    )
    might_contain = (
        col("_bits").bitwiseAND(build_bitmask(key)).eqNullSafe(build_bitmask(key))
    )
    return probed_df.withColumn(flag_name, might_contain).drop("_word", "_bits")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Return all rows that match `keys` on `columns`, plus any Bloom filter false positives."""
    key = struct(*columns)
    return (
        flag_candidate_keys(df, key, keys, key, "_likely")
        .filter("_likely")
        .drop("_likely")
    )


def look_up_keys(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows of `stored` whose key is in `keys`.

    `keys` is read several times, so it should be cheap to recompute. It is also summarized as a few
    range predicates, which let Parquet skip files and pages when the table is sorted by key.
    """
    keys = keys.select(key).dropna()
    ranges = _compute_key_ranges(keys, key)
    in_key_range = any_of(
        [lit(False), *(col(key).between(low, high) for low, high in ranges)]
    )
    return prefilter_by_keys(stored.filter(in_key_range), keys, key).join(
        keys, key, "left_semi"
    )


def _compute_key_ranges(keys: DataFrame, key: str) -> list[tuple]:
    """Return inclusive (min, max) ranges that together cover all the keys."""
    key_count, min_key, max_key = keys.agg(count(key), F.min(key), F.max(key)).first()
    if key_count > _MAX_KEYS_FOR_RANGE_SPLIT:
        return [(min_key, max_key)]
    keys_by_partition = keys.repartitionByRange(_KEY_RANGES, key).groupBy(
        spark_partition_id()
    )
    return [
        (low, high)
        for _, low, high in keys_by_partition.agg(F.min(key), F.max(key)).collect()
    ]
