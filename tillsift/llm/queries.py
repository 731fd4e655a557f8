"""Queries that run each operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillsift.llm.language import fit_languages, identify_languages
from tillsift.llm.mixing import mix_by_source, with_word_count
from tillsift.llm.neighbours import nearest_neighbours
from tillsift.llm.packing import PackingConfig, pack_pieces
from tillsift.llm.pii import CORE_KINDS, detect_pii
from tillsift.llm.quality import fit_language_profiles, evaluate_quality
from tillsift.llm.sentence_spans import remove_duplicate_spans
from tillsift.llm.simhash import near_duplicate_groups
from tillsift.llm.suffix_tree import fit_suffix_tree, score_texts
from tillsift.llm.tokenizing import token_pieces
from tillsift.llm.toxicity import fit_toxicity, score_toxicity
from tillsift.queries.inputs import table
from tillsift.sources.scratch import snapshot

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
SEQUENCE, END_ID = PackingConfig(tokens=1024), 2


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the held-out fold. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(7, 2)
    model = fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a 1.5-epoch data mix."""
    doc_sizes = snapshot(
        with_word_count(_read_documents(spark, data_dir, "source")).drop("text")
    )
    mixed = mix_by_source(doc_sizes, SOURCE_WEIGHTS, BUDGET_RATIO, MAX_EPOCHS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four of five folds of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(5, 0)
    model = fit_toxicity(docs, table(spark, data_dir, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out, "score", "predicted"
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the whole corpus."""
    docs = _read_documents(spark, data_dir, "lang")
    return evaluate_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = token_pieces(
        _read_documents(spark, data_dir), SEQUENCE.longest_piece, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three of four folds, then predict each document's language and flag poor matches."""
    docs = _read_documents(spark, data_dir, "lang")
    is_held_out = held_out(4, 2)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id",
        is_held_out,
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a SHA-256 digest for the core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate passages, along with the removed ranges."""
    return remove_duplicate_spans(_read_documents(spark, data_dir))


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text", *extra_columns)
