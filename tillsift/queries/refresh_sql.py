"""DuckDB SQL for the expected state of each layer after a completed refresh."""

from tillsift.queries.ingestion_sql import LOADED_FILES
from tillsift.queries.shared_sql import (
    CLEAN,
    cleaned,
    csv_records,
    upserted,
    scored,
    validated,
)

RETAIL_REFRESH_RESUME = f"WITH records AS {validated(csv_records('snapshot_files'))}" + (
    " UNION ALL ".join(
        f"""
        SELECT '{layer}' AS layer, count(*) AS row_count, count(DISTINCT {key}) AS distinct_ids,
            {total_expr}::DECIMAL(38, 9) AS total_amount
        FROM records WHERE {condition}"""
        for layer, key, total_expr, condition in (
            ("bronze", "raw_transaction_id", "NULL", "true"),
            ("rejected", "raw_transaction_id", "NULL", "NOT valid"),
            ("clean", "transaction_id", "sum(amount)", "valid"),
            ("gold", "transaction_id", "sum(amount)", "valid"),
        )
    )
)

_LANDED_RECORDS = f"""(
    SELECT * EXCLUDE (content) FROM {csv_records(LOADED_FILES)} JOIN landing_files USING (file_name)
)"""
_LATEST_LANDED_VERSIONS = f"""(
    SELECT DISTINCT ON (transaction_id) * FROM {cleaned(_LANDED_RECORDS)}
    ORDER BY received_at DESC, file_name DESC, number DESC
)"""

RETAIL_INCREMENTAL_REFRESH = (
    f"SELECT {CLEAN}, cluster_id FROM {scored(upserted(_LATEST_LANDED_VERSIONS))}"
)

PUBLISHED_TABLES_IN_SQL = f"WITH refreshed AS ({RETAIL_REFRESH_RESUME})" + " UNION ALL ".join(
    f"""
    SELECT release::BIGINT AS release_number, 'retail_{table_name}' AS table_name,
        (SELECT list(column_name) FROM (DESCRIBE legacy_{legacy_suffix})) AS column_names,
        row_count, distinct_ids, total_amount
    FROM (
        SELECT 2 AS release, * EXCLUDE (layer) FROM refreshed WHERE layer = '{layer}'
        UNION ALL
        SELECT 1, count(*), count(DISTINCT transaction_id), {total_expr} FROM legacy_{legacy_suffix}
    )"""
    for layer, table_name, legacy_suffix, total_expr in (
        ("bronze", "bronze.raw_transactions", "raw", "NULL"),
        ("rejected", "silver.rejected_transactions", "rejected", "NULL"),
        ("clean", "silver.cleaned_transactions", "cleaned", "sum(amount)"),
        ("gold", "gold.analytics_customer_segments", "segments", "sum(amount)"),
    )
)
