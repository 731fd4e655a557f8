"""Round-trip and encoded-size tests for block encoding."""

import numpy as np
import pyarrow as pa
import pytest

from tillsift.llm.blocks import from_varints, pack_blocks, to_varints, unpack_blocks

BOUNDARY_VALUES = [
    0,
    1,
    127,
    128,
    2**14 - 1,
    2**14,
    2**33,
    2**56,
    2**63 - 1,
    -(2**63),
    -1,
]


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_round_trip_preserves_values_and_buckets(rows):
    rng = np.random.default_rng(1)
    buckets = rng.integers(0, 7, rows)
    columns = rng.choice(BOUNDARY_VALUES, (3, rows))
    blocks = pack_blocks(buckets, columns)
    unpacked_rows = [
        (bucket, *row)
        for i, bucket in enumerate(blocks["bucket"].to_pylist())
        for row in zip(*unpack_blocks(blocks.slice(i, 1), 3))
    ]
    assert sorted(unpacked_rows) == sorted(zip(buckets, *columns))
    mixed_blocks = pa.concat_tables([pack_blocks(buckets, columns[:2]), blocks])
    assert sorted(zip(*unpack_blocks(mixed_blocks, 3))) == sorted(zip(*columns))


def test_small_deltas_use_one_byte_per_value():
    values = np.arange(10_000)
    blocks = pack_blocks(values % 4, [2**40 + values, 2**50 + values % 100])
    assert len(blocks) == 4 and blocks.nbytes < 2.1 * len(values)


@pytest.mark.parametrize("bits", [0, 7, 8, 21, 22, 28, 29, 56, 57, 64])
def test_mixed_length_varints_round_trip(bits):
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    edge_values = [
        0,
        *(value for bit in range(bits) for value in (1 << bit, (2 << bit) - 1)),
    ]
    values = np.random.default_rng(1).choice(np.array(edge_values, np.uint64), 2000)
    offsets = np.array([0, 0, 1, 700, 700, 2000, 2000])
    encoded = to_varints(values.view(np.int64), offsets)
    chunks = np.split(values, offsets[1:-1])
    assert encoded.to_pylist() == [
        b"".join(map(encode_varint, chunk.tolist())) for chunk in chunks
    ]
    decoded_values, decoded_offsets = from_varints(encoded[2:])
    assert decoded_values.view(np.uint64).tolist() == values[1:].tolist()
    assert decoded_offsets.tolist() == (offsets[2:] - 1).tolist()
