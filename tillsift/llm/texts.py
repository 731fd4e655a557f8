"""Vectorized byte, character and word operations on batches of texts within a Spark task."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 1 << 20

# Same seed as Spark's `xxhash64`, so string hashes match Spark's.
_HASH_SEED = 42
_HASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "odd",
)
LETTER_CLASSES = 3

# Character class for each Unicode general category or major category.
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "caseless",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
}
# Characters whose use in prose differs from their Unicode category.
_CLASS_OVERRIDES = {"space": "\t\n\v\f\r", "symbol": "#*%&@_\\{}"}

_BLANK_ASCII_PUNCTUATION = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def bounded_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each within `max_bytes` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 16
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def plain(texts: pa.Array) -> pa.StringArray:
    """Replace nulls with empty strings and cast to 32-bit offsets, as this module expects."""
    return texts.fill_null("").cast(pa.string())


def strings_from_utf8(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and each text's offsets into it."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_of(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and their `offsets`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and the index of the text each belongs to."""
    joined = strings_from_utf8(texts)[0].tobytes().decode()
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts).to_numpy()
    )
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_idx


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to `CHARACTER_CLASSES` index (letter classes first)."""

    @cache
    def get_class_index(category: str) -> int:
        default_class = _CLASS_OF_CATEGORY.get(category[0], "odd")
        return CHARACTER_CLASSES.index(_CLASS_OF_CATEGORY.get(category, default_class))

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(get_class_index, categories), np.uint8)
    for name, characters in _CLASS_OVERRIDES.items():
        table[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return table


@dataclass(frozen=True)
class Words:
    """Flattened words for a batch of texts. Text i has `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.StringArray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words and return (indices, dictionary)."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = tokens.offsets.to_numpy()
    num_empty_before = np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return Words(tokens.values.filter(non_empty), offsets - num_empty_before)


def split_terms(texts: pa.StringArray) -> Words:
    """Split texts into lowercase alphanumeric terms, treating punctuation as a separator."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = strings_from_utf8(normalized)
    return split_words(strings_of(_BLANK_ASCII_PUNCTUATION[data], offsets))


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, repeat(_HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(strings))


def hash_longs(values: np.ndarray) -> np.ndarray:
    """Return the signed XXH64 hash of each int64 value, matching Spark's `xxhash64`."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << np.uint64(shift) | bits >> np.uint64(64 - shift)

    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _HASH_PRIMES)
    acc = rotate_left(values.view(np.uint64) * prime2, 31) * prime1
    acc = rotate_left(acc ^ (prime5 + np.uint64(_HASH_SEED + 8)), 27) * prime1 + prime4
    for shift, multiplier in ((33, prime2), (29, prime3)):
        acc ^= acc >> np.uint64(shift)
        acc *= multiplier
    return (acc ^ acc >> np.uint64(32)).view(np.int64)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one appended value. Inputs and output are uint64."""
    acc = hashes * np.uint64(0x9E3779B97F4A7C15)
    acc ^= acc >> np.uint64(29)
    acc += values
    return acc


def index_in(strings: pa.StringArray, vocab: pa.StringArray) -> np.ndarray:
    """Return each string's index in `vocab`, or `len(vocab)` if it is missing."""
    return pc.index_in(strings, vocab).fill_null(len(vocab)).to_numpy().astype(np.int64)


def find_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for `keys` and return the indices of matches in `keys` and `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Group `values` into `num_groups` lists. `group_ids` must be sorted in ascending order."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
