"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All stages
except the last preserve the `documents` schema. `run` writes each stage's output to the shared
checkpoint directory and reads it back, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tillsift.llm import queries
from tillsift.llm.mixing import mix_by_source, explode_copies, with_word_count
from tillsift.llm.packing import pack_pieces
from tillsift.llm.pii import redact_pii
from tillsift.llm.quality import fit_language_profiles, evaluate_quality
from tillsift.llm.simhash import drop_near_duplicates
from tillsift.llm.tokenizing import token_pieces
from tillsift.queries.inputs import table
from tillsift.sources.scratch import snapshot


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged. Null and empty texts are dropped.

    Duplicate rows get the same result. Languages with too little data for a reference profile are
    checked against the base rules only, and rows without a language use the nearest profile.
    """
    evaluated_df = evaluate_quality(
        _with_original_row(docs, "text", "lang"), fit_language_profiles(docs)
    )
    return evaluated_df.filter("kept").select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the row with the lowest id in each group.

    Null ids sort last. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` where the text changed.

    Rows without PII, including those with null or empty text, pass through unchanged.
    """
    redacted_df = redact_pii(_with_original_row(docs, "text"))
    n_chars = expr("if(text <=> original.text, original.n_chars, length(text))")
    updated = (
        col("original").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated.alias("updated")).select("updated.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row 0, 1 or 2 times with its original id.

    Null is treated as a separate source. Rows without words are dropped; duplicates each count.
    """
    sized_df = with_word_count(_with_original_row(docs, "doc_id", "text", "source"))
    mixed_df = mix_by_source(
        sized_df, queries.SOURCE_WEIGHTS, queries.BUDGET_RATIO, queries.MAX_EPOCHS
    )
    return explode_copies(mixed_df).select("original.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token `ids`, `sequence_id` and `offset`.

    Every copy of an upsampled row is packed. Null or empty text yields only the end token.
    """
    pieces_df = token_pieces(docs, queries.SEQUENCE.longest_piece, queries.END_ID)
    return pack_pieces(pieces_df, queries.SEQUENCE)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields no sequences."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def _with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as an `original` struct, safe from name collisions."""
    return docs.select(*columns, struct("*").alias("original"))
