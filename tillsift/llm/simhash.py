"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance r have a bit string halfway between them. Each distinct
fingerprint emits all variants within half that radius, and those that share a variant are linked.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, expr

from tillsift.llm.components import connected_components
from tillsift.llm.tasks import document_key, fits_broadcast, with_text_results
from tillsift.llm.texts import hash_strings, split_words, make_struct_array
from tillsift.operators.frames import nested_literal, get_unused_column_name
from tillsift.operators.skew import find_hot_key_hashes, salted_join
from tillsift.sources.scratch import ScratchDirectory, snapshot

_BITS = 64
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `group_size` for each row of `docs`.

    Fingerprints are linked if they differ in at most `max_distance` bits. `component_id` is the
    lowest id in the connected component, and is null only if all its ids are null. Null and blank
    texts have fingerprint zero and are linked like any other. Other columns are ignored.
    """
    members = _group_members(docs, shingle_size, max_distance)
    return members.selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the lowest id is kept, with ties broken by a hash of the text. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    members = _group_members(docs, shingle_size, max_distance).filter("group_size > 1")
    key_counts = members.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    dup_keys = snapshot(key_counts.filter("NOT stays OR count > 1").drop("count"))
    if fits_broadcast(dup_keys):
        dup_keys = broadcast(dup_keys)

    key_col = get_unused_column_name(docs, "_key")
    keyed = docs.withColumn(key_col, document_key())
    dup_keys = dup_keys.withColumnRenamed("key", key_col)
    deduplicated = keyed.join(dup_keys.filter("stays"), key_col, "semi").dropDuplicates(
        [key_col]
    )
    return keyed.join(dup_keys, key_col, "anti").union(deduplicated).drop(key_col)


def with_fingerprint(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`, the bitwise majority vote of the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_size` words joined
    by spaces, or all the words of a shorter text. Shingles are weighted by frequency.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    return with_text_results(
        docs, partial(_fingerprints, width=shingle_size), "fingerprint long"
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified (`fingerprint`, `hub`) edges connecting fingerprints within `max_distance`.

    `fingerprints` must be distinct, which bounds each variant's bucket by the Hamming ball size: 65
    for a distance of two. Bucket members are paired with a single hub rather than with each other.
    For odd distances the radius is rounded up, and the hub must be within the rounded-down radius.
    """
    masks = [
        sum(1 << bit for bit in flipped)
        for radius in range((max_distance + 1) // 2 + 1)
        for flipped in combinations(range(_BITS), radius)
    ]
    signed_masks = nested_literal(
        np.array(masks, np.uint64).view(np.int64).tolist(), "array<long>"
    )
    variants = fingerprints.select(
        "fingerprint", explode(signed_masks).alias("mask")
    ).selectExpr("fingerprint ^ mask AS variant", "mask")
    hub_candidate = expr(
        f"if(bit_count(mask) <= {max_distance // 2}, variant ^ mask, NULL)"
    )
    pairs = variants.select(
        expr("variant ^ mask AS fingerprint"),
        F.min(hub_candidate).over(Window.partitionBy("variant")).alias("hub"),
    )
    return pairs.filter(
        f"bit_count(fingerprint ^ hub) BETWEEN 1 AND {max_distance}"
    ).distinct()


def _group_members(docs: DataFrame, shingle_size: int, max_distance: int) -> DataFrame:
    """Return each row's `key`, `fingerprint`, group representative (`keeper`) and `group_size`."""
    keyed = docs.select(document_key().alias("key"), "text")
    hashed_docs = snapshot(with_fingerprint(keyed, shingle_size).drop("text"))
    counts = hashed_docs.groupBy("fingerprint").agg(
        F.min("key").alias("first"), count("*").alias("n")
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        fingerprints = scratch.snapshot(counts)
        groups = snapshot(_duplicate_groups(fingerprints, max_distance, scratch))
        hot_keys = find_hot_key_hashes(fingerprints, "fingerprint", "n")
    defaults = {
        "keeper": coalesce("keeper", "key"),
        "group_size": expr("nvl(group_size, 1)"),
    }
    return salted_join(
        hashed_docs, groups, "fingerprint", "left", hot_keys
    ).withColumns(defaults)


def _duplicate_groups(
    fingerprints: DataFrame, max_distance: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return `keeper` and `group_size` for each fingerprint whose group has more than one row."""
    roots = connected_components(fingerprint_links(fingerprints, max_distance))
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = scratch.snapshot(
        joined.withColumn("root", coalesce("root", "fingerprint"))
    )
    group_stats = with_root.groupBy("root").agg(
        F.min("first").alias("keeper"),
        F.sum("n").alias("group_size"),
        count("*").alias("forms"),
    )
    groups = scratch.snapshot(group_stats.filter("group_size > 1"))
    hot_keys = find_hot_key_hashes(groups, "root", "forms")
    members = salted_join(
        with_root.select("fingerprint", "root"), groups, "root", "inner", hot_keys
    )
    return members.select("fingerprint", "keeper", "group_size")


def _fingerprints(texts: pa.StringArray, width: int) -> pa.StructArray:
    hashes, text_indices = _shingle_hashes(texts, width)
    bin_offsets = text_indices * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(votes) > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return make_struct_array(
        fingerprint=np.packbits(majority, bitorder="little").view("<i8")
    )


def _shingle_hashes(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and the index of its source text."""
    words = split_words(pc.ascii_lower(texts))
    n_windows = max(len(words.values) - width + 1, 0)
    shifted = [words.values[shift : shift + n_windows] for shift in range(width)]
    within_text = words.owner[:n_windows] == words.owner[width - 1 :]
    full_hashes = hash_strings(pc.binary_join_element_wise(*shifted, " "))[within_text]

    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_shingles = pa.ListArray.from_arrays(words.bounds, words.values).take(
        short_indices
    )
    return (
        np.concatenate(
            [full_hashes, hash_strings(pc.binary_join(short_shingles, " "))]
        ),
        np.concatenate([words.owner[:n_windows][within_text], short_indices]),
    )
