"""Pack integer columns into blocks for shuffling, with one Spark row per bucket per batch.

One Spark row per token costs more to sort and store than the original text. Within a block, a
value takes one to three bytes if it is close to its column's minimum (frame-of-reference encoding).
Rows are sorted by the first column, which is delta-encoded.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsift.llm.texts import strings_of, strings_from_utf8
from tillsift.session import get_shuffle_partitions

BLOCKS_SCHEMA = "bucket int, bases array<long>, columns array<binary>"


def to_varints(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each slice of 64-bit `values` between consecutive `bounds` as base-128 varints."""
    unsigned = values.view(np.uint64)
    if unsigned.max(initial=0) < 128:
        return strings_of(unsigned.astype(np.uint8), bounds).view(pa.binary())
    # Most values fit in three bytes. Only the rest need 64-bit arithmetic.
    low = unsigned.astype(np.uint32)
    wide_idx = np.flatnonzero(unsigned >= np.uint64(1 << 21))
    low[wide_idx] |= 1 << 21
    high = unsigned[wide_idx] >> np.arange(21, 64, 7, dtype=np.uint64)[:, None]
    sizes = (low >= 1 << 7).view(np.uint8) + (low >= 1 << 14) + 1
    sizes[wide_idx] += (high > 0).sum(axis=0, dtype=np.uint8)
    starts = np.concatenate([[0], sizes], dtype=np.int64)
    np.cumsum(starts, out=starts)
    data = np.empty(starts[-1] + 9, np.uint8)
    # Write the last bytes first, so any written past a value's end are overwritten by later values.
    for byte in reversed(range(10)):
        pos, bits = (
            (starts[:-1], low >> 7 * byte)
            if byte < 3
            else (starts[wide_idx], high[byte - 3])
        )
        data[byte:][pos] = bits.astype(np.uint8) | (bits > 127).view(
            np.uint8
        ) * np.uint8(128)
    return strings_of(data[: starts[-1]], starts[bounds]).view(pa.binary())


def from_varints(encoded: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_varints` into the original values and bounds."""
    data, bounds = strings_from_utf8(encoded.cast(pa.binary()))
    is_last_byte = data < 128
    if is_last_byte.all():
        return data.astype(np.int64), bounds.astype(np.int64)
    starts = np.flatnonzero(np.roll(is_last_byte, 1))
    padded = np.append(data, np.zeros(3, np.uint8))
    windows = np.ndarray(len(data), "<u4", padded, strides=1).copy()
    return _read_varints(windows, starts), np.searchsorted(starts, bounds)


def _read_varints(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the varints at `starts`. `windows` holds the four bytes at each offset as a uint32."""
    bits = windows.take(starts)
    stop_bits = ~bits & 0x80808080
    bits &= stop_bits ^ (stop_bits - 1)
    bits = bits & 0x007F007F | bits >> 1 & 0x3F803F80
    values = (bits & 0x3FFF | bits >> 2 & 0x0FFFC000).astype(np.int64)
    wide_idx = np.flatnonzero(stop_bits == 0)
    if len(wide_idx):
        values[wide_idx] |= _read_varints(windows, starts[wide_idx] + 4) << 28
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal integers."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def pack_blocks(buckets: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Table:
    """Pack the rows of the 64-bit `columns` into one block per distinct bucket."""
    buckets, order = _block_order(buckets, columns[0].view(np.uint64))
    starts = run_starts(buckets)
    bounds = np.append(starts, len(buckets))
    bases, encoded = [], []
    for column in columns:
        values = column[order]
        if bases:
            base = np.minimum.reduceat(values.view(np.uint64), starts).view(np.int64)
            values -= np.repeat(base, np.diff(bounds))
        else:
            base = values[starts]
            values = np.diff(values, prepend=0)
            values[starts] = 0
        bases.append(pa.array(base))
        encoded.append(to_varints(values, bounds))

    def zip_arrays(arrays: list[pa.Array]) -> pa.ListArray:
        indices = (
            np.arange(len(arrays) * len(starts)).reshape(len(arrays), -1).T.ravel()
        )
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(arrays)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(arrays).take(indices))

    keys = buckets[starts].astype(np.int32)
    return pa.table(
        {"bucket": keys, "bases": zip_arrays(bases), "columns": zip_arrays(encoded)}
    )


def _block_order(
    buckets: np.ndarray, first_column: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets and row indices, sorted by bucket and then by unsigned `first_column`."""
    index_bits = len(buckets).bit_length()
    bucket_bits = int(buckets.max(initial=0)).bit_length()
    if bucket_bits <= 16 and np.all(first_column[:-1] <= first_column[1:]):
        # NumPy sorts 16-bit integers in linear time.
        order = np.argsort(buckets.astype(np.uint16), kind="stable")
        return buckets[order], order
    # Sorting a packed (bucket, first column, row index) key is much faster than an argsort.
    value_bits = 63 - index_bits - bucket_bits
    clamped = np.minimum(first_column, np.uint64((1 << value_bits) - 1)).view(np.int64)
    keys = (buckets.astype(np.int64, copy=False) << value_bits | clamped) << index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    return keys >> (value_bits + index_bits), keys & ((1 << index_bits) - 1)


def unpack_blocks(blocks: pa.Table, width: int) -> list[np.ndarray]:
    """Decode and concatenate the columns of all blocks that have exactly `width` columns."""
    blocks = blocks.filter(pc.equal(pc.list_value_length(blocks["bases"]), width))
    if not len(blocks):
        return [np.empty(0, np.int64)] * width
    columns = []
    for index in range(width):
        values, bounds = from_varints(
            pc.list_element(blocks["columns"], index).combine_chunks()
        )
        base = pc.list_element(blocks["bases"], index).to_numpy()
        if not index:
            values = np.cumsum(values)
            base = base - values[bounds[:-1]]
        values += np.repeat(base, np.diff(bounds))
        columns.append(values)
    return columns


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group rows by `bucket`, assigning buckets to shuffle partitions round-robin."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    ).groupBy("bucket")


def map_tables(
    df: DataFrame, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch of `df` and return the tables it yields as a DataFrame."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in func(pa.Table.from_batches([batch])):
                yield from table.cast(arrow_schema).to_batches()
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, spark_schema)
