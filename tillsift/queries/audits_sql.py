"""DuckDB reference SQL for the stored-layer audits. Unlike the jobs, it joins rows directly."""

from tillsift.queries.shared_sql import (
    VIOLATES_CLEAN_RULE,
    CLEAN,
    CLEAN_COLUMNS,
    FLAG_COLUMNS,
    HAS_INVALID_FEATURE,
    SOURCE,
    SOURCE_COLUMNS,
    any_null,
    centroids,
    model_metrics,
    names_where,
    optional,
    report,
    scored,
    trimmed,
    validated,
)

_SILVER_COMPARED_COLUMNS = SOURCE_COLUMNS[1:] + FLAG_COLUMNS
_CLEAN_TYPES = (
    "VARCHAR VARCHAR DATE DATE DECIMAL(38,9) VARCHAR BOOLEAN BIGINT BOOLEAN BOOLEAN"
)


def _differing_pairs_sql(left: str, right: str, columns: list[str]) -> str:
    diff_expr = names_where(
        {name: f"a.{name} IS DISTINCT FROM b.{name}" for name in columns}
    )
    return f"""
    SELECT transaction_id, {diff_expr} AS differing_columns
    FROM {left} AS a JOIN {right} AS b USING (transaction_id)
    WHERE len(differing_columns) > 0"""


def _schema_mismatch_sql(
    table: str, expected_columns: list[str], expected_types: str
) -> str:
    return f"""SELECT list(column_name) != {expected_columns} OR list(column_type) != {expected_types.split()}
        FROM (DESCRIBE {table})"""


def _rows(query: str) -> str:
    return f"(SELECT count(*) FROM {query})"


def _duplicate_count_sql(table: str) -> str:
    return f"SELECT count(*) - count(DISTINCT transaction_id) FROM {table}"


def _ids(*layers: str) -> str:
    return f"({' UNION '.join(f'SELECT transaction_id FROM legacy_{name}' for name in layers)})"


_KEY_VIOLATIONS = {
    "in_both_outputs": f"({_ids('cleaned')} INTERSECT {_ids('rejected')})",
    "lost_in_silver": f"({_ids('raw')} EXCEPT {_ids('cleaned', 'rejected')})",
    "unknown_in_silver": f"({_ids('cleaned', 'rejected')} EXCEPT {_ids('raw')})",
    "lost_in_gold": f"({_ids('cleaned')} EXCEPT {_ids('segments')})",
    "unknown_in_gold": f"({_ids('segments')} EXCEPT {_ids('cleaned')})",
}

LAYER_KEY_RECONCILIATION = " UNION ALL ".join(
    f"SELECT '{violation}' AS problem, transaction_id FROM {ids_sql}"
    for violation, ids_sql in _KEY_VIOLATIONS.items()
)

CLEAN_LINEAGE_DIFF = _differing_pairs_sql(
    "legacy_cleaned",
    f"""(
        SELECT * REPLACE (
            {trimmed("raw_customer_id")} AS customer_id,
            {trimmed("raw_item_category")} AS item_category,
            coalesce(signup_date, purchase_date) AS signup_date,
            coalesce(is_returned, false) AS is_returned
        )
        FROM {validated("legacy_raw")}
    )""",
    _SILVER_COMPARED_COLUMNS,
)

_FLAGGED_RAW = f"""(
    SELECT *, {optional("signup_date")} IS NULL AS signup_date_was_missing,
        {optional("is_returned")} IS NULL AS is_returned_was_missing
    FROM legacy_raw
)"""

REJECTED_LINEAGE_DIFF = f"""
SELECT transaction_id, differing_pairs,
    [name FOR name IN {_SILVER_COMPARED_COLUMNS} IF name IN named] AS differing_columns
FROM (
    SELECT transaction_id, count(*)::DECIMAL(38, 0) AS differing_pairs,
        flatten(list(DISTINCT differing_columns)) AS named
    FROM ({_differing_pairs_sql("legacy_rejected", _FLAGGED_RAW, _SILVER_COMPARED_COLUMNS)})
    GROUP BY transaction_id
)
"""

GOLD_LINEAGE_DIFF = _differing_pairs_sql(
    "legacy_segments", "legacy_cleaned", CLEAN_COLUMNS[1:]
)

GOLD_ROW_DIFF = f"""
WITH gold AS (SELECT {CLEAN} FROM legacy_segments)
SELECT 'clean_only' AS side, * FROM (FROM legacy_cleaned EXCEPT FROM gold)
UNION ALL
SELECT 'gold_only', * FROM (FROM gold EXCEPT FROM legacy_cleaned)
"""

SILVER_PROFILE = f"""
SELECT {_rows("legacy_raw")} AS bronze_rows, count(*) AS cleaned_rows,
    {_rows("legacy_rejected")} AS rejected_rows,
    count(*) FILTER (signup_date_was_missing) AS cleaned_signup_imputations,
    count(*) FILTER (is_returned_was_missing) AS cleaned_return_imputations
FROM legacy_cleaned
"""

SILVER_AUDIT = report(
    {
        "clean_schema": _schema_mismatch_sql(
            "legacy_cleaned", CLEAN_COLUMNS, _CLEAN_TYPES
        ),
        "rejected_schema": _schema_mismatch_sql(
            "legacy_rejected",
            [*SOURCE_COLUMNS, *FLAG_COLUMNS, "rejection_reasons"],
            "VARCHAR " * len(SOURCE_COLUMNS) + "BOOLEAN BOOLEAN VARCHAR[]",
        ),
        "clean_populated": _rows(f"legacy_cleaned WHERE {any_null(CLEAN_COLUMNS)}"),
        "clean_rules": _rows(
            f"legacy_cleaned WHERE {VIOLATES_CLEAN_RULE} OR days_to_first_purchase < 0"
        ),
        "clean_unique": _duplicate_count_sql("legacy_cleaned"),
        "rejected_unique": _duplicate_count_sql(
            "legacy_rejected WHERE transaction_id IS NOT NULL"
        ),
        "row_balance": (
            f"abs({_rows('legacy_raw')} - {_rows('legacy_cleaned')} - {_rows('legacy_rejected')})"
        ),
        "ids_in_both": _rows(_KEY_VIOLATIONS["in_both_outputs"]),
        "ids_lost": _rows(_KEY_VIOLATIONS["lost_in_silver"]),
        "ids_unknown": _rows(_KEY_VIOLATIONS["unknown_in_silver"]),
        "reasons_present": _rows(
            """legacy_rejected WHERE coalesce(list_count(rejection_reasons), 0)
                < greatest(len(rejection_reasons), 1)"""
        ),
        "clean_lineage": _rows(f"({CLEAN_LINEAGE_DIFF})"),
        "rejected_lineage": _rows(f"({REJECTED_LINEAGE_DIFF})"),
    }
)

TRAINING_GATE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS observed,
        count(*) {pass_condition} AS passed FROM {from_clause}"""
    for table in ("cleaned_transactions", "legacy_cleaned")
    for check, from_clause, pass_condition in (
        ("enough_rows", table, ">= 4"),
        ("valid_features", f"{table} WHERE {HAS_INVALID_FEATURE}", "= 0"),
        (
            "distinct_vectors",
            f"(SELECT DISTINCT amount, item_category FROM {table})",
            ">= 4",
        ),
    )
)

_GOLD_GRAIN_CHECKS = {
    "row_balance": f"abs({_rows('legacy_cleaned')} - {_rows('legacy_segments')})",
    "id_unique": _duplicate_count_sql("legacy_segments"),
}

PREDICTION_GATE = report(
    {
        **_GOLD_GRAIN_CHECKS,
        "valid_features": _rows(f"legacy_cleaned WHERE {HAS_INVALID_FEATURE}"),
        "assigned": _rows(
            f"legacy_segments WHERE {any_null(['transaction_id', 'cluster_id'])}"
        ),
        "values_preserved": _rows(f"({GOLD_ROW_DIFF})"),
    }
)

GOLD_AUDIT = report(
    {
        **_GOLD_GRAIN_CHECKS,
        "schema": _schema_mismatch_sql(
            "legacy_segments", [*CLEAN_COLUMNS, "cluster_id"], f"{_CLEAN_TYPES} BIGINT"
        ),
        "populated": _rows(
            f"legacy_segments WHERE {any_null([*CLEAN_COLUMNS, 'cluster_id'])}"
        ),
        "ids_lost": _rows(_KEY_VIOLATIONS["lost_in_gold"]),
        "ids_unknown": _rows(_KEY_VIOLATIONS["unknown_in_gold"]),
        "lineage": _rows(f"({GOLD_LINEAGE_DIFF})"),
        "model_features": """SELECT list_sort(arg_min(features, model_version))
            != ['amount', 'item_category'] FROM segment_models""",
        "centroid_count": f"{_rows(centroids('min'))} != 4",
        "clusters_known": _rows(f"""(SELECT cluster_id FROM legacy_segments
                EXCEPT SELECT centroid_id FROM {centroids("min")})"""),
        "centroids_used": f"""SELECT abs(count(DISTINCT cluster_id) - {_rows(centroids("min"))})
            FROM legacy_segments""",
        "metrics_valid": f"""SELECT (davies_bouldin_index >= 0 AND mean_squared_distance >= 0)
            IS NOT true FROM {model_metrics("legacy_segments", "min")}""",
    }
)

NEAREST_CENTROID_AUDIT = f"""
SELECT transaction_id, amount, item_category, stored AS cluster_id,
    fits.cluster_id AS expected_cluster_id
FROM {scored("(SELECT * RENAME (cluster_id AS stored) FROM legacy_segments)", "min")} AS fits
WHERE stored IS DISTINCT FROM fits.cluster_id
"""

QUARANTINE_REASON_ROWS = f"""
SELECT {SOURCE}, generate_subscripts(rejection_reasons, 1) - 1 AS reason_offset,
    unnest(rejection_reasons) AS rejection_reason
FROM legacy_rejected
"""

QUARANTINE_REVALIDATION = f"""
SELECT {", ".join(f"raw_{name} AS {name}" for name in SOURCE_COLUMNS)},
    stored_reasons, rejection_reasons AS current_reasons, valid AS is_releasable
FROM {validated(f"(SELECT {SOURCE}, rejection_reasons AS stored_reasons FROM legacy_rejected)")}
WHERE stored_reasons IS DISTINCT FROM rejection_reasons
"""
