"""Text quality rules based on distribution distance from per-language reference profiles.

Two histograms are compared with each language profile by Jensen-Shannon distance: character classes
and word frequency ranks. The first detects all-caps text, markup and tables. The second detects
keyword lists and keyword stuffing.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, when

from tillsift.llm.tasks import flat_map_texts, with_text_results
from tillsift.llm.texts import (
    CHARACTER_CLASSES,
    Words,
    character_classes,
    code_points,
    extend_hashes,
    index_in,
    split_terms,
    split_words,
    make_struct_array,
    strings_from_utf8,
)
from tillsift.operators.frames import top_n_per_group
from tillsift.sources.scratch import ScratchDirectory

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean,"
    " reference_lang string, char_distance double, word_distance double"
)
_DISTANCE_COLUMNS = ("reference_lang", "char_distance", "word_distance")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet.

    The base rules require `min_words` words, with at most `max_repeat_percent` of them in repeated
    n-grams. A distance is checked only if the text reaches `min_chars` or `min_terms`. Its threshold
    is relaxed by `chance_margin` times the divergence expected from sampling noise at that length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.18
    max_word_distance: float = 0.25
    min_chars: int = 80
    min_terms: int = 20
    chance_margin: float = 3.0


@dataclass(frozen=True)
class LanguageProfile:
    """A language's top `words` in rank order, and its character and word rank distributions."""

    lang: str | None
    char_shares: np.ndarray
    words: pa.StringArray
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame, vocab_size: int = 63, min_lang_words: int = 1000
) -> list[LanguageProfile]:
    """Fit a profile per `lang` from exact character and word counts, in a single scan.

    Each character class uses its median proportion across texts, which is robust to junk text.
    Every language with at least `min_lang_words` words gets a profile, however large the others
    are. Rows with a null `lang` form a profile only if no language qualifies. Ties in word
    frequency are broken by code point order.
    """
    partial_counts = flat_map_texts(
        docs.select("text", "lang"),
        _count_by_language,
        "lang string, char_class int, permille int, word string, n long",
        batch_bytes=4 << 20,
    )
    merged_counts = partial_counts.groupBy(partial_counts.columns[:-1]).agg(
        F.sum("n").alias("n")
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        counts = scratch.snapshot(merged_counts)
        lang_sizes = (
            counts.filter("word IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
        )
        totals = dict(lang_sizes.filter(col("n") >= min_lang_words).collect())
        langs = [lang for lang in totals if lang is not None]
        is_eligible = (
            col("lang").isin(langs) if langs else isnull("lang") & lit(bool(totals))
        )
        top_words = _common_words(counts.filter(is_eligible), vocab_size)
        class_medians = _median_class_proportions(counts.filter(is_eligible))
    return [
        LanguageProfile(
            lang,
            _normalize_counts(class_medians[lang]),
            pa.array(list(word_counts)),
            _word_rank_distribution(
                np.array([list(word_counts.values())]), totals[lang]
            )[0],
        )
        for lang, word_counts in top_words.items()
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and `kept`, true if a text passes the base rules and distance checks.

    The base metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words` (words in any 8-gram that occurs more than once)
    and `base_failed`. `char_distance` and `word_distance` range from 0 to 1, and are null if the
    text is too short. Both are measured against `reference_lang`, the language with the closest
    word distribution, so a wrong or null `lang` never causes a rejection. If `lang` has no profile,
    or there are no profiles at all, these three columns are null and only the base rules apply.

    Null and empty texts fail the base rules. Rows are evaluated independently, without a shuffle.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def evaluate_batch(texts: pa.StringArray) -> pa.StructArray:
        base = _compute_base_metrics(texts)
        failed = (base["n_words"] < rules.min_words) | (
            100 * base["n_repeat_words"] > rules.max_repeat_percent * base["n_words"]
        )
        distances, diverges = _compute_distances(texts, broadcast_profiles.value, rules)
        return make_struct_array(
            **base, base_failed=failed, kept=~failed & ~diverges, **distances
        )

    lang = col("lang") if "lang" in docs.columns else lit(None).cast("string")
    profile_langs = [profile.lang for profile in profiles if profile.lang is not None]
    is_comparable = lang.isNull() | lang.isin(profile_langs)
    overrides = {name: when(is_comparable, col(name)) for name in _DISTANCE_COLUMNS}
    overrides["kept"] = when(is_comparable, col("kept")).otherwise(~col("base_failed"))
    return with_text_results(docs, evaluate_batch, _METRICS_SCHEMA).withColumns(
        overrides
    )


def jensen_shannon(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between distributions along the last axis."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -np.sum(p * np.log2(np.where(p > 0, p, 1)), axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _word_rank_distribution(
    rank_counts: np.ndarray, totals: np.ndarray | int
) -> np.ndarray:
    """Return each row's proportions for ranks 1, 2-3, 4-7 and so on, then for all other words.

    By Zipf's law these bins have roughly equal mass, so even a short text can populate them all.
    """
    binned = np.add.reduceat(
        rank_counts, 2 ** np.arange(rank_counts.shape[1].bit_length()) - 1, axis=1
    )
    return _normalize_counts(
        np.column_stack([binned, totals - rank_counts.sum(axis=1)])
    )


def _histograms(
    row_ids: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(row_ids * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def _class_histograms(texts: pa.StringArray) -> np.ndarray:
    chars, text_indices = code_points(texts)
    return _histograms(
        text_indices, character_classes()[chars], len(texts), len(CHARACTER_CLASSES)
    )


def _count_by_language(texts: pa.StringArray, langs: pa.Array) -> Iterator[dict]:
    """Yield per-language text counts by character class and proportion, then word counts."""
    langs = langs.dictionary_encode(null_encoding="encode")
    lang_ids = langs.indices.to_numpy().astype(np.int64)

    class_counts = _class_histograms(texts)
    non_empty = class_counts.any(axis=1)
    permilles = np.rint(1000 * _normalize_counts(class_counts[non_empty])).astype(
        np.int64
    )
    shape = (len(langs.dictionary), len(CHARACTER_CLASSES), 1001)
    coords = lang_ids[non_empty, None], np.arange(len(CHARACTER_CLASSES)), permilles
    flat_indices, counts = np.unique(
        np.ravel_multi_index(coords, shape), return_counts=True
    )
    lang, char_class, permille = np.unravel_index(flat_indices, shape)
    yield {
        "lang": langs.dictionary.take(lang),
        "char_class": char_class,
        "permille": permille,
        "word": pa.nulls(len(flat_indices)),
        "n": counts,
    }

    terms = split_terms(texts)
    term_ids, vocab = terms.encode()
    pairs, counts = np.unique(
        lang_ids[terms.owner] * len(vocab) + term_ids, return_counts=True
    )
    yield {
        "lang": langs.dictionary.take(pairs // len(vocab)),
        "char_class": pa.nulls(len(pairs)),
        "permille": pa.nulls(len(pairs)),
        "word": vocab.take(pairs % len(vocab)),
        "n": counts,
    }


def _common_words(
    counts: DataFrame, vocab_size: int
) -> dict[str | None, dict[str, int]]:
    words = counts.filter("word IS NOT NULL")
    top_words = top_n_per_group(words, "lang", [desc("n"), "word"], vocab_size, "rank")
    counts_by_lang = defaultdict(dict)
    for row in sorted(top_words.collect(), key=lambda row: (row.lang, row.rank)):
        counts_by_lang[row.lang][row.word] = row.n
    return counts_by_lang


def _median_class_proportions(counts: DataFrame) -> dict[str | None, np.ndarray]:
    by_class = counts.filter("word IS NULL").groupBy("lang", "char_class")
    medians = defaultdict(lambda: np.zeros(len(CHARACTER_CLASSES)))
    for lang, char_class, median in by_class.agg(
        expr("percentile(permille, 0.5, n)")
    ).collect():
        medians[lang][char_class] = median
    return medians


def _compute_distances(
    texts: pa.StringArray, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> tuple[dict, np.ndarray]:
    """Return the distance columns and a mask of the texts that exceed either threshold."""
    if not profiles:
        return dict.fromkeys(_DISTANCE_COLUMNS, pa.nulls(len(texts))), np.zeros(
            len(texts), bool
        )

    terms = split_terms(texts)
    vocab = pa.concat_arrays(
        [profile.words for profile in profiles]
    ).dictionary_encode()
    term_ids = index_in(terms.values, vocab.dictionary)
    # Words absent from the batch share empty column 0, so more languages do not widen the matrix.
    present = np.bincount(term_ids, minlength=len(vocab.dictionary)) > 0
    term_columns = np.cumsum(present) * present
    word_counts = _histograms(
        terms.owner, term_columns[term_ids], len(texts), present.sum() + 1
    )
    ends = np.cumsum([len(profile.words) for profile in profiles])
    profile_columns = np.split(term_columns[vocab.indices.to_numpy()], ends[:-1])

    def compute_word_distance(profile: LanguageProfile, cols: np.ndarray) -> np.ndarray:
        return jensen_shannon(
            _word_rank_distribution(word_counts[:, cols], terms.counts),
            profile.word_shares,
        )

    dist_by_lang = np.array(list(map(compute_word_distance, profiles, profile_columns)))
    nearest = dist_by_lang.argmin(axis=0)
    word_dist = dist_by_lang.min(axis=0)
    class_counts = _class_histograms(texts)
    expected = np.array([profile.char_shares for profile in profiles])[nearest]
    char_dist = jensen_shannon(_normalize_counts(class_counts), expected)
    lengths = class_counts.sum(axis=1)

    def exceeds_limit(
        distance: np.ndarray, limit: float, n_bins: int, sample_size: np.ndarray
    ) -> np.ndarray:
        sampling_noise = (n_bins - 1) / (8 * math.log(2) * np.maximum(sample_size, 1))
        return distance**2 > limit**2 + rules.chance_margin * sampling_noise

    too_few_chars = lengths < rules.min_chars
    too_few_terms = terms.counts < rules.min_terms
    n_word_bins = max(len(profile.word_shares) for profile in profiles)
    diverges = ~too_few_chars & exceeds_limit(
        char_dist, rules.max_char_distance, class_counts.shape[1], lengths
    )
    diverges |= ~too_few_terms & exceeds_limit(
        word_dist, rules.max_word_distance, n_word_bins, terms.counts
    )
    columns = {
        "reference_lang": pa.array([profile.lang for profile in profiles]).take(
            nearest
        ),
        "char_distance": pa.array(char_dist, mask=too_few_chars),
        "word_distance": pa.array(word_dist, mask=too_few_terms),
    }
    return columns, diverges


def _compute_base_metrics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words = split_words(texts)
    data, offsets = strings_from_utf8(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    cumulative_chars = np.append(0, np.cumsum(pc.utf8_length(words.values).to_numpy()))
    return {
        "n_words": words.counts,
        "word_chars": np.diff(cumulative_chars[words.bounds]),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    keys = np.sort(
        (pc.list_parent_indices(lines).to_numpy() << 32 | line_ids)[non_blank]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    word_ids = words.encode()[0].view(np.uint64)
    n_windows = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    hashes = words.owner[:n_windows].astype(np.uint64) + np.uint64(1)
    for shift in range(REPEAT_WINDOW):
        hashes = extend_hashes(hashes, word_ids[shift : shift + n_windows])
    starts = np.flatnonzero(words.owner[:n_windows] == words.owner[REPEAT_WINDOW - 1 :])
    ngram_ids = pa.array(hashes[starts]).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.owner[covered], minlength=len(words.counts))
