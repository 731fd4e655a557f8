"""Lineage checks that verify values and ids propagate correctly from Bronze to Silver to Gold."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillsift.functions.aggregates import row_hash
from tillsift.functions.logic import matching_labels
from tillsift.functions.text import (
    normalize_optional,
    normalize_required,
    trim_whitespace,
)
from tillsift.operators.cleanse import (
    REASONS_COLUMN,
    complete,
    impute_defaults,
    is_valid,
)
from tillsift.operators.frames import (
    filter_without_pushdown,
    group_by_columns,
    union_all,
)
from tillsift.operators.reconcile import (
    census,
    is_key,
    diff_by_key,
    summarize_diff_by_key,
    pair_count,
    diff_rows,
    same_rows,
)
from tillsift.operators.sieve import prefilter_by_keys, flag_candidate_keys
from tillsift.retail.cleansing import TRANSACTION_SPEC, validated
from tillsift.retail.tables import CLEAN_COLUMN_NAMES, KEY, SOURCE_COLUMN_NAMES
from tillsift.session import run_concurrently

# Columns each layer must preserve from its upstream layer, in the layer's schema order.
GOLD_LINEAGE_COLUMNS = [name for name in CLEAN_COLUMN_NAMES if name != KEY]
SILVER_LINEAGE_COLUMNS = [
    name for name in SOURCE_COLUMN_NAMES if name != KEY
] + TRANSACTION_SPEC.flag_names

# Key violations, expressed as SQL predicates over each table's row count for an id.
SILVER_KEY_VIOLATIONS = {
    "in_both_outputs": "clean > 0 AND rejected > 0",
    "lost_in_silver": "raw > 0 AND clean + rejected = 0",
    "unknown_in_silver": "raw = 0 AND clean + rejected > 0",
}
GOLD_KEY_VIOLATIONS = {
    "lost_in_gold": "clean > 0 AND gold = 0",
    "unknown_in_gold": "clean = 0 AND gold > 0",
}


def silver_matches_bronze(
    raw: DataFrame, clean: DataFrame, rejected: DataFrame, unique_ids: bool = False
) -> bool:
    """Return whether Silver matches cleansed Bronze by checksum and all Bronze ids are valid.

    Ids must be non-null, already normalized and unique. Set `unique_ids` to skip the uniqueness
    check when Bronze is already known to have no duplicate ids.
    """
    # Hashing lets clean and rejected rows share one column, so Bronze is validated only once.
    rejected_hash = row_hash(
        [*TRANSACTION_SPEC.raw_names, *TRANSACTION_SPEC.flag_names, REASONS_COLUMN]
    )
    expected_hash = when(is_valid(), row_hash(CLEAN_COLUMN_NAMES)).otherwise(
        rejected_hash
    )
    expected_df = complete(validated(raw), TRANSACTION_SPEC).select(
        expected_hash.alias("row")
    )
    actual_df = union_all(
        df.select(row_hash(df.columns).alias("row")) for df in (clean, rejected)
    )
    valid_id = when(col(KEY) == normalize_required(col(KEY)), col(KEY))
    check_ids_normalized = raw.filter(valid_id.isNull()).isEmpty
    check_ids = check_ids_normalized if unique_ids else partial(is_key, raw, valid_id)
    return all(
        run_concurrently(
            raw.sparkSession, [partial(same_rows, expected_df, actual_df), check_ids]
        )
    )


def gold_matches_silver(clean: DataFrame, gold: DataFrame) -> bool:
    """Return whether Gold matches the clean table by checksum and every row has a unique id."""
    checks = partial(same_rows, clean.select(CLEAN_COLUMN_NAMES), gold), partial(
        is_key, gold, KEY
    )
    return all(run_concurrently(gold.sparkSession, checks))


def build_expected_clean(raw: DataFrame) -> DataFrame:
    """Return the expected clean values for every Bronze row with an id, including invalid rows."""
    return filter_without_pushdown(
        _with_expected_values(raw).select(KEY, *SILVER_LINEAGE_COLUMNS), isnotnull(KEY)
    )


def _with_expected_values(raw: DataFrame) -> DataFrame:
    return impute_defaults(validated(raw), TRANSACTION_SPEC.defaults).withColumns(
        {
            name: trim_whitespace(col(f"raw_{name}"))
            for name in ("customer_id", "item_category")
        }
    )


def build_expected_rejected(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the expected rejected values for Bronze rows whose id may appear in `rejected`."""
    missing_flags = {
        f"{name}_was_missing": normalize_optional(col(name)).isNull()
        for name in TRANSACTION_SPEC.defaults
    }
    return prefilter_by_keys(raw, rejected, KEY).withColumns(missing_flags)


def reconcile_silver(
    raw: DataFrame, clean: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count each id's rows in `raw`, `clean` and `rejected`, and its mismatched row pairs.

    `differing_pairs` counts the mismatches from `clean_lineage_diff`, and `differing_rejects` those
    from `rejected_lineage_diff`. Bronze is scanned once. Each Bronze row counts as an `expected`
    clean row under its trimmed id and as a `raw` row under its original id. To minimize shuffled
    raw text, a single row carries both tags unless the two ids differ or the id may be rejected.
    """
    tag_bits = {"raw": 1, "expected": 2, "clean": 4, "rejected": 8}
    lineage_values = struct(*SILVER_LINEAGE_COLUMNS)
    raw_values = struct(
        *(col(f"raw_{name}").alias(name) for name in SOURCE_COLUMN_NAMES[1:]),
        *TRANSACTION_SPEC.flag_names,
    )
    raw_id = col(f"raw_{KEY}")

    flagged_df = flag_candidate_keys(raw, col(KEY), rejected, col(KEY), "suspect")
    expected_df = _with_expected_values(flagged_df).select(
        KEY, raw_id, "suspect", lineage_values.alias("typed"), raw_values.alias("text")
    )
    needs_split = col("suspect") | ~raw_id.eqNullSafe(col(KEY))
    split_tags = when(needs_split, lit([tag_bits["raw"], tag_bits["expected"]]))
    combined_tag = lit([tag_bits["raw"] + tag_bits["expected"]])
    is_raw_only = col("tag") == tag_bits["raw"]
    tagged_raw_df = expected_df.withColumn(
        "tag", explode(split_tags.otherwise(combined_tag))
    ).select(
        when(is_raw_only, raw_id).otherwise(col(KEY)).alias(KEY),
        when(~is_raw_only, col("typed")).alias("typed"),
        when(is_raw_only, col("text")).alias("text"),
        "tag",
    )
    combined_df = union_all(
        [
            tagged_raw_df,
            clean.select(
                KEY, lineage_values.alias("typed"), lit(tag_bits["clean"]).alias("tag")
            ),
            rejected.select(
                KEY,
                lineage_values.alias("text"),
                lit(tag_bits["rejected"]).alias("tag"),
            ),
        ]
    )
    count_exprs = [
        expr(f"count_if(tag & {bit} > 0) AS {name}") for name, bit in tag_bits.items()
    ]
    grouped_by_id = group_by_columns(
        combined_df, [KEY, "typed", "text"], *count_exprs
    ).groupBy(KEY)
    totals_df = grouped_by_id.agg(
        *(F.sum(name).alias(name) for name in tag_bits),
        F.sum(pair_count("expected", "clean")).alias("equal_pairs"),
        F.sum(pair_count("raw", "rejected")).alias("equal_rejects"),
    )

    def count_mismatches(left: str, right: str, suffix: str) -> Column:
        mismatch_count = pair_count(left, right) - col(f"equal_{suffix}")
        return (
            when(isnull(KEY), 0).otherwise(mismatch_count).alias(f"differing_{suffix}")
        )

    return totals_df.select(
        KEY,
        *tag_bits,
        count_mismatches("expected", "clean", "pairs"),
        count_mismatches("raw", "rejected", "rejects"),
    )


def clean_lineage_diff(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Return mismatched pairs of clean and Bronze rows that share an id, with their differences."""
    return diff_by_key(clean, build_expected_clean(raw), KEY, SILVER_LINEAGE_COLUMNS)


def rejected_lineage_diff(rejected: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the ids whose rejected rows do not match the Bronze text or missing-value flags."""
    return summarize_diff_by_key(
        rejected, build_expected_rejected(raw, rejected), KEY, SILVER_LINEAGE_COLUMNS
    )


def gold_lineage_diff(gold: DataFrame, clean: DataFrame) -> DataFrame:
    """Return mismatched pairs of Gold and clean rows that share an id, with their differences."""
    return diff_by_key(gold, clean, KEY, GOLD_LINEAGE_COLUMNS)


def gold_row_diff(clean: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the distinct rows found only in Silver or only in Gold, ignoring the cluster id."""
    return diff_rows(clean, gold, CLEAN_COLUMN_NAMES, sides=("clean_only", "gold_only"))


def find_key_violations(
    raw: DataFrame, clean: DataFrame, rejected: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return ids, as stored, that are missing downstream, absent upstream or in both Silver tables."""
    key_counts_df = census(
        {"raw": raw, "clean": clean, "rejected": rejected, "gold": gold}, [KEY]
    )
    conditions = SILVER_KEY_VIOLATIONS | GOLD_KEY_VIOLATIONS
    violations = matching_labels({name: expr(sql) for name, sql in conditions.items()})
    return key_counts_df.select(explode(violations).alias("problem"), KEY)
