"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from tillsift.queries.shared_sql import (
    CLEAN,
    FEED_RECORDS,
    FLAGS,
    LATEST_VALID_RECORDS,
    cleaned,
    scored,
    validated,
)

STREAM_REPLAY_DEDUP = f"SELECT * FROM {FEED_RECORDS}"

STREAM_SILVER_ROUTING = f"""
SELECT record_id, 'clean' AS route, {CLEAN}, rejection_reasons FROM {cleaned("transaction_feed")}
UNION ALL BY NAME
SELECT record_id, 'rejected' AS route, raw_transaction_id AS transaction_id, {FLAGS},
    rejection_reasons
FROM {validated("transaction_feed")} WHERE NOT valid
"""

STREAM_SILVER_UPSERT = (
    f"SELECT {CLEAN}, record_id, ingested_at FROM {LATEST_VALID_RECORDS}"
)

STREAM_DAILY_TOTALS = f"""
SELECT purchase_date, item_category, count(*) AS transaction_count, sum(amount) AS total_amount,
    count(*) FILTER (is_returned) AS returned_count
FROM {LATEST_VALID_RECORDS} GROUP BY ALL
"""

STREAM_REJECTION_WINDOWS = f"""
SELECT window_start, rejection_reason, count(*) AS rejected_records, window_records,
    count(*) / window_records AS rejected_share
FROM (
    SELECT date_trunc('day', ingested_at)::TIMESTAMP AS window_start,
        count(*) OVER (PARTITION BY window_start) AS window_records,
        unnest(rejection_reasons) AS rejection_reason
    FROM {validated(FEED_RECORDS)}
)
GROUP BY window_start, rejection_reason, window_records
"""

STREAM_SEGMENT_SCORING = f"""
SELECT record_id, {CLEAN}, cluster_id FROM {scored(cleaned(FEED_RECORDS))}
"""
