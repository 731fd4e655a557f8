"""DuckDB SQL for the reports on clean transactions."""

from tillsift.queries.shared_sql import RETURN_RATES

MONTHLY_CATEGORY_RETURNS = f"""
SELECT *, (SELECT min(purchase_date) FROM cleaned_transactions) > purchase_month
    OR (SELECT max(purchase_date) FROM cleaned_transactions) < last_day(purchase_month)
    AS incomplete_month
FROM (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, item_category,
        count(*) AS transaction_count, sum(amount) AS total_amount, {RETURN_RATES}
    FROM cleaned_transactions GROUP BY ALL
)
"""

DAY_GAP_HISTOGRAM = """
SELECT *,
    sum(observed_rows + imputed_rows) OVER so_far / sum(observed_rows + imputed_rows) OVER ()
        AS cumulative_share,
    sum(observed_rows) OVER so_far / nullif(sum(observed_rows) OVER (), 0)
        AS cumulative_observed_share
FROM (
    SELECT days_to_first_purchase,
        count(*) FILTER (NOT signup_date_was_missing) AS observed_rows,
        count(*) FILTER (signup_date_was_missing) AS imputed_rows
    FROM cleaned_transactions GROUP BY ALL
)
WINDOW so_far AS (ORDER BY days_to_first_purchase)
"""

CUSTOMER_ROLLUP = """
SELECT customer_id, count(*) AS transaction_count, sum(amount) AS total_amount,
    count(*) FILTER (is_returned) AS returned_count,
    count(DISTINCT item_category) AS category_count,
    min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
    count(DISTINCT signup_date) FILTER (NOT signup_date_was_missing) AS signup_date_count,
    min(signup_date) FILTER (NOT signup_date_was_missing) AS first_signup,
    first_purchase - first_signup AS days_to_first_purchase
FROM cleaned_transactions GROUP BY customer_id
"""

JOIN_FANOUT_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{key_name}' AS join_key, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS duplicated_keys,
        coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS rows_covered,
        coalesce(sum(n * n), 0)::DECIMAL(38, 0) AS self_join_rows,
        coalesce(sum(n * n - n), 0)::DECIMAL(38, 0) AS extra_rows
    FROM (SELECT count(*) AS n FROM cleaned_transactions GROUP BY {key_columns})"""
    for key_name, key_columns in (
        ("transaction_id", "transaction_id"),
        ("customer_id", "customer_id"),
        ("features", "amount, item_category"),
    )
)
