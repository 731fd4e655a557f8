"""DuckDB SQL for incremental feed reports and merges."""

from tillsift.queries.shared_sql import (
    CLEAN,
    CLEAN_COLUMNS,
    FEED_RECORDS,
    LATEST_VALID_RECORDS,
    MERGED_TRANSACTIONS,
    cleaned,
    required,
    scored,
    validated,
)

FEED_LATEST_VERSIONS = f"""
SELECT *, count(*) OVER (PARTITION BY business_key) AS version_count
FROM (SELECT {required("transaction_id")} AS business_key, * FROM {FEED_RECORDS})
WHERE business_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_key ORDER BY ingested_at DESC, record_id DESC) = 1
"""

FEED_LATE_ARRIVALS = f"""
SELECT ingested_at::DATE AS ingestion_date, count(*) AS record_count,
    count(*) FILTER (lag > 0) AS late_records, count(*) FILTER (lag < 0) AS early_records,
    max(lag) AS max_lag_days, count(DISTINCT purchase_date) FILTER (lag > 0) AS reopened_dates
FROM (SELECT *, ingested_at::DATE - purchase_date AS lag FROM {cleaned(FEED_RECORDS)})
GROUP BY ingestion_date
"""

FEED_LOAD_QUALITY = f"""
WITH records AS {validated(FEED_RECORDS)},
deliveries AS (
    SELECT source_file, min(ingested_at) AS first_ingested_at, count(*) AS delivered_rows,
        count(*) - count(DISTINCT record_id) AS redelivered_rows
    FROM transaction_feed GROUP BY source_file
),
verdicts AS (
    SELECT source_file, count(*) FILTER (valid) AS valid_records,
        count(*) FILTER (NOT valid) AS rejected_records,
        rejected_records / count(*) AS rejected_share
    FROM records GROUP BY source_file
),
causes AS (
    SELECT DISTINCT ON (source_file) source_file, reason AS top_reason
    FROM (SELECT source_file, unnest(rejection_reasons) AS reason FROM records)
    GROUP BY source_file, reason ORDER BY source_file, count(*) DESC, reason
)
SELECT * FROM deliveries JOIN verdicts USING (source_file) LEFT JOIN causes USING (source_file)
"""

QUARANTINE_RECOVERY = f"""
SELECT record_id, transaction_id, rejection_reasons,
    correction.record_id AS corrected_by, correction.ingested_at AS corrected_at
FROM (
    SELECT *, min({{ingested_at: ingested_at, record_id: record_id}})
        FILTER (valid AND transaction_id IS NOT NULL) OVER later AS correction
    FROM {validated(FEED_RECORDS)}
    WINDOW later AS (PARTITION BY transaction_id ORDER BY ingested_at DESC, record_id DESC)
)
WHERE NOT valid
"""

FEED_CORRECTION_PROFILE = f"WITH changes AS {LATEST_VALID_RECORDS}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS resent_transactions,
        count(*) FILTER (stored.{name} != changes.{name}) AS changed_transactions
    FROM cleaned_transactions AS stored JOIN changes USING (transaction_id)"""
    for name in CLEAN_COLUMNS[1:]
)

SILVER_MERGE_UPSERT = f"SELECT * FROM {MERGED_TRANSACTIONS}"

SILVER_PARTITION_REPLACE = f"""
WITH changes AS {LATEST_VALID_RECORDS},
affected AS (
    SELECT purchase_date FROM changes
    UNION
    SELECT purchase_date FROM cleaned_transactions SEMI JOIN changes USING (transaction_id)
),
earlier AS (SELECT purchase_date, count(*) AS row_count FROM cleaned_transactions GROUP BY ALL),
later AS (
    SELECT purchase_date, count(*) AS row_count, sum(amount) AS total
    FROM {MERGED_TRANSACTIONS} GROUP BY ALL
)
SELECT purchase_date, coalesce(earlier.row_count, 0) AS rows_before,
    coalesce(later.row_count, 0) AS rows_after, coalesce(total, 0) AS total_amount
FROM affected LEFT JOIN earlier USING (purchase_date) LEFT JOIN later USING (purchase_date)
"""

GOLD_INCREMENTAL_MERGE = (
    f"SELECT {CLEAN}, cluster_id FROM {scored(MERGED_TRANSACTIONS)}"
)
