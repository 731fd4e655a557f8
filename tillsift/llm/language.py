"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is an L2-normalized vector of hashed character n-grams, weighted by log term frequency
and inverse document frequency. Spherical K-means fits several centroids per language so that
different scripts and styles are not averaged together.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    floor,
    isnotnull,
    log2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillsift.llm.tasks import flat_map_texts, with_text_results
from tillsift.llm.texts import (
    LETTER_CLASSES,
    bounded_slices,
    character_classes,
    code_points,
    make_struct_array,
)
from tillsift.sources.scratch import snapshot

UNDETERMINED = "und"
MAX_ORDER = 3

_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
_CLUSTERING_ROUNDS = 8
_BANDS_PER_DOUBLING = 32

# Small enough to fit in CPU cache and to pack a row index and a bucket into 32 bits.
_BATCH_BYTES = 128 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. Column i of `centroids` has label `langs[i]` and max distance `radii[i]`."""

    idf: np.ndarray
    langs: tuple[str, ...]
    centroids: np.ndarray
    radii: np.ndarray


@dataclass(frozen=True)
class _Vectors:
    """CSR sparse matrix. Row i spans `bounds[i]:bounds[i + 1]` of `buckets` and `values`."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def dot(self, other: np.ndarray) -> np.ndarray:
        return np.array(
            [
                self.values[start:end] @ other.take(self.buckets[start:end], axis=0)
                for start, end in pairwise(self.bounds.tolist())
            ]
        )

    def centroid(self, row_mask: np.ndarray) -> np.ndarray:
        """Return the L2-normalized sum of the rows selected by `row_mask`."""
        entry_mask = np.repeat(row_mask, np.diff(self.bounds))
        total = np.bincount(self.buckets[entry_mask], self.values[entry_mask], _BUCKETS)
        return (total / np.linalg.norm(total)).astype(np.float32)


def fit_languages(
    docs: DataFrame,
    centroids_per_lang: int = 4,
    sample_per_lang: int = 1000,
    reject_ratio: float = 0.25,
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies use all such rows. Centroids are fitted on a stratified sample, selected
    by text hash, of at most `sample_per_lang` distinct texts per language, including rare ones.
    A centroid's radius is the distance at which cosine similarity drops to `reject_ratio` times
    its cluster's median. Returns an empty model if no rows qualify.
    """
    is_valid = isnotnull("lang") & col("text").rlike(r"\p{L}")
    labelled = docs.filter(is_valid).select("text", "lang")
    idf = _compute_idf(labelled)

    def vectorize(texts: pa.StringArray) -> pa.StructArray:
        vectors = _tf_idf(texts, idf)
        return make_struct_array(
            buckets=pa.ListArray.from_arrays(vectors.bounds, vectors.buckets),
            values=pa.ListArray.from_arrays(vectors.bounds, vectors.values),
        )

    def fit_centroids(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("draw")
        buckets, values = (
            rows[name].combine_chunks() for name in ("buckets", "values")
        )
        arrays = (buckets.offsets, buckets.values, values.values)
        clusters = list(
            _spherical_kmeans(_Vectors(*map(np.asarray, arrays)), centroids_per_lang)
        )
        return pa.table(
            {
                "lang": pa.repeat(rows["lang"][0], len(clusters)),
                "radius": [1 - reject_ratio * cosine for _, cosine in clusters],
                "centroid": [centroid.tobytes() for centroid, _ in clusters],
            }
        )

    sample = _sample_per_language(labelled, sample_per_lang)
    vectors = with_text_results(
        sample, vectorize, "buckets array<short>, values array<float>", _BATCH_BYTES
    )
    by_lang = vectors.drop("text").filter("size(buckets) > 0").groupBy("lang")
    fitted = by_lang.applyInArrow(
        fit_centroids, "lang string, radius double, centroid binary"
    )
    rows = sorted(fitted.collect())
    centroids = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    return LanguageModel(
        idf,
        tuple(row.lang for row in rows),
        np.ascontiguousarray(centroids.reshape(-1, _BUCKETS).T),
        np.array([row.radius for row in rows]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `nearest_lang`, `score` (cosine similarity to its centroid), `rejected` and `lang_pred`.

    A text is rejected if its cosine distance exceeds the centroid's radius. `lang_pred` is `und`
    for rejected texts and the nearest language otherwise. Null texts and texts without letters get
    `nearest_lang` `und` and score 0, as do all texts if the model is empty. Ties go to the first
    language in code point order. Reads only `text` and does not shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_results(
        docs,
        lambda texts: _classify(texts, broadcast_model.value),
        "nearest_lang string, score double, rejected boolean, lang_pred string",
        _BATCH_BYTES,
    )


def _sample_per_language(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct texts per language, taking the lowest hashes (`draw`).

    Hashes are counted in narrow histogram bins, and each language keeps as many whole bins as fit
    the limit. This avoids sorting all of a language's texts in one task.
    """
    hashed = docs.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    binned = hashed.withColumn(
        "band", floor(_BANDS_PER_DOUBLING * log2(col("draw") + 1.0))
    )
    bin_counts = binned.groupBy("lang", "band").agg(
        count_distinct("draw").alias("texts")
    )
    running_count = F.sum("texts").over(Window.partitionBy("lang").orderBy("band"))
    flagged = bin_counts.withColumn(
        "fitting", when(running_count <= limit, col("band"))
    )
    cutoffs = broadcast(
        snapshot(flagged.groupBy("lang").agg(F.max("fitting").alias("last_band")))
    )
    return (
        binned.join(cutoffs, "lang")
        .filter("band <= last_band")
        .dropDuplicates(["lang", "draw"])
    )


def _classify(texts: pa.StringArray, model: LanguageModel) -> pa.StructArray:
    vectors = _tf_idf(texts, model.idf)
    undetermined_score = np.where(np.diff(vectors.bounds) == 0, np.inf, -np.inf)
    cosines = np.column_stack([vectors.dot(model.centroids), undetermined_score])
    nearest = cosines.argmax(axis=1)
    score = np.minimum(cosines[:, :-1].max(axis=1, initial=0), 1)
    rejected = 1 - score > np.append(model.radii, 0)[nearest]
    langs = pa.array([*model.langs, UNDETERMINED]).take(nearest)
    return make_struct_array(
        nearest_lang=langs,
        score=score,
        rejected=rejected,
        lang_pred=pc.if_else(rejected, UNDETERMINED, langs),
    )


def _count_ngrams(texts: pa.StringArray) -> _Vectors:
    """Count n-grams per text and hash bucket. N-grams include word boundaries but never cross them."""
    characters, row_ids = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    is_letter = character_classes()[characters] < LETTER_CLASSES
    characters = characters * is_letter
    row_bits = row_ids << np.uint32(_BUCKET_BITS)
    hashes, keys = np.ones(len(characters) + 1, np.uint32), []
    for order in range(1, MAX_ORDER + 1):
        hashes = (hashes[:-1] ^ characters[order - 1 :]) * np.uint32(0x9E3779B1)
        inner = [
            is_letter[shift : shift + len(hashes)] for shift in range(1, order - 1)
        ]
        valid = (
            np.all(inner, axis=0)
            if inner
            else is_letter[: len(hashes)] | is_letter[order - 1 :]
        )
        keys.append(
            (row_bits[: len(hashes)] | hashes >> np.uint32(32 - _BUCKET_BITS))[valid]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return _Vectors(
        bounds, unique_keys % np.uint32(_BUCKETS), counts.astype(np.float32)
    )


def _tf_idf(texts: pa.StringArray, idf: np.ndarray) -> _Vectors:
    counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.values)) * idf[counts.buckets]
    row_ids = np.repeat(np.arange(len(texts)), np.diff(counts.bounds))
    norms = np.sqrt(np.bincount(row_ids, weights**2)).astype(np.float32)
    return _Vectors(counts.bounds, counts.buckets, weights / norms[row_ids])


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per bucket, using an extra trailing bucket for the document count."""

    def count_documents(texts: pa.StringArray) -> Iterator[dict]:
        batches = (
            texts[batch_slice] for batch_slice in bounded_slices(texts, _BATCH_BYTES)
        )
        counts = sum(
            np.bincount(_count_ngrams(batch).buckets, minlength=_BUCKETS)
            for batch in batches
        )
        counts = np.append(counts, len(texts))
        yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    counts = flat_map_texts(
        docs.select("text"), count_documents, "bucket int, n long", 16 << 20
    )
    frequencies = np.zeros(_BUCKETS + 1)
    for bucket, doc_count in counts.groupBy("bucket").sum("n").collect():
        frequencies[bucket] = doc_count
    return (np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1).astype(
        np.float32
    )


def _spherical_kmeans(vectors: _Vectors, k: int) -> Iterator[tuple[np.ndarray, float]]:
    """Yield up to `k` unit centroids, each with its cluster's median cosine similarity.

    Clusters are initialized as quantile bins of cosine similarity to the global mean.
    """
    all_rows = np.ones(len(vectors.bounds) - 1, bool)
    similarity_to_mean = vectors.dot(vectors.centroid(all_rows))
    labels = (
        np.argsort(np.argsort(similarity_to_mean, kind="stable")) * k // len(all_rows)
    )
    for _ in range(_CLUSTERING_ROUNDS):
        centroids = [vectors.centroid(labels == label) for label in np.unique(labels)]
        cosines = vectors.dot(np.column_stack(centroids))
        labels = cosines.argmax(axis=1)
    for label in np.unique(labels):
        yield centroids[label], float(np.median(cosines[labels == label, label]))
