"""DuckDB reference SQL for the Bronze checks and profiles."""

from tillsift.queries.shared_sql import (
    SOURCE,
    SOURCE_COLUMNS,
    any_null,
    as_amount,
    as_date,
    as_boolean,
    names_where,
    report,
    rounded_mean,
    trimmed,
    validated,
)

_VALIDATED_RAW = validated("raw_transactions")

_SOURCE_VIOLATIONS = {
    "no_nulls": any_null(SOURCE_COLUMNS),
    "marker_placement": (
        "'NULL' IN (transaction_id, customer_id, purchase_date, amount, item_category)"
    ),
    "not_blank": (
        f"'' IN ({trimmed('transaction_id')}, {trimmed('customer_id')}, {trimmed('item_category')})"
    ),
    "id_unique": "transaction_id IS NULL OR rows_with_id > 1",
    "signup_parses": f"signup_date != 'NULL' AND {as_date('signup_date')} IS NULL",
    "purchase_parses": f"{as_date('purchase_date')} IS NULL",
    "amount_parses": f"{as_amount('amount')} IS NULL",
    "returned_domain": "is_returned NOT IN ('TRUE', 'FALSE', 'NULL')",
}

_VALUES = f"""(
    SELECT *, {trimmed("stored")} AS text,
        CASE WHEN column_name LIKE '%date' THEN {as_date("text")} IS NULL
            WHEN column_name = 'amount' THEN {as_amount("text")} IS NULL
            WHEN column_name = 'is_returned' THEN {as_boolean("text")} IS NULL
            ELSE false END AS fails,
        true AS is_row
    FROM raw_transactions UNPIVOT INCLUDE NULLS (stored FOR column_name IN ({SOURCE}))
)"""
_COLUMNS_AND_VALUES = f"""
    (SELECT unnest({SOURCE_COLUMNS}) AS column_name) LEFT JOIN {_VALUES} USING (column_name)"""

BRONZE_SOURCE_CONTRACT = report(
    {
        "schema": f"""SELECT list(column_name) != {SOURCE_COLUMNS}
            OR bool_or(column_type != 'VARCHAR') FROM (DESCRIBE raw_transactions)""",
        **{
            name: f"SELECT count(*) FROM raw_transactions WHERE {condition}"
            for name, condition in _SOURCE_VIOLATIONS.items()
        },
        "id_unique": "SELECT count(*) - count(DISTINCT transaction_id) FROM raw_transactions",
    }
)

SOURCE_VIOLATION_ROWS = f"""
SELECT {SOURCE}, {names_where(_SOURCE_VIOLATIONS)} AS failed_checks
FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS rows_with_id FROM raw_transactions)
WHERE len(failed_checks) > 0
"""

BRONZE_PROFILE = """
SELECT count(*) AS row_count,
    count(DISTINCT transaction_id) AS distinct_transaction_ids,
    count(*) FILTER (signup_date = 'NULL') AS signup_literal_null_rows,
    count(*) FILTER (is_returned = 'NULL') AS returned_literal_null_rows,
    count(*) - count(signup_date) AS signup_sql_null_rows,
    count(*) - count(is_returned) AS returned_sql_null_rows
FROM raw_transactions
"""

TEXT_QUALITY_PROFILE = rf"""
SELECT column_name,
    count(*) FILTER (is_row AND stored IS NULL) AS null_fields,
    count(*) FILTER (text = '') AS blank_fields,
    count(*) FILTER (text NOT IN ('', stored)) AS padded_fields,
    count(*) FILTER (regexp_matches(stored, '[^\x00-\x7F]')) AS non_ascii_fields
FROM {_COLUMNS_AND_VALUES}
GROUP BY column_name
"""

CAST_OUTCOME_PROFILE = f"""
SELECT column_name,
    count(*) FILTER (is_row AND text IS NULL) AS null_rows,
    count(*) FILTER (text = 'NULL') AS marker_rows,
    count(*) FILTER (text = '') AS blank_rows,
    count(*) FILTER (text NOT IN ('NULL', '') AND fails) AS unparseable_rows,
    count(*) FILTER (text NOT IN ('NULL', '') AND NOT fails) AS usable_rows
FROM {_COLUMNS_AND_VALUES}
GROUP BY column_name
"""

TOP_UNPARSEABLE_VALUES = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) AS value_rank,
    text AS value_text, count(*) AS row_count
FROM {_VALUES}
WHERE fails AND text != 'NULL' AND (text != '' OR column_name IN ('signup_date', 'is_returned'))
GROUP BY column_name, text
QUALIFY value_rank <= 10
"""

DUPLICATE_RAW_ROWS = f"""
SELECT {SOURCE}, count(*) AS copies FROM raw_transactions GROUP BY ALL HAVING copies > 1
"""

DUPLICATE_TRANSACTION_IDS = f"""
SELECT transaction_id, count(*) AS row_count,
    count(DISTINCT raw_transaction_id) AS id_spellings,
    count(DISTINCT [{", ".join(f"raw_{name}" for name in SOURCE_COLUMNS)}]) AS distinct_rows,
    count(*) FILTER (valid) AS valid_rows
FROM {_VALIDATED_RAW}
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING row_count > 1
"""

TRANSACTION_ID_GAPS = f"""
WITH numbers AS (
    SELECT DISTINCT try_cast(id[2:] AS BIGINT) AS number
    FROM (SELECT {trimmed("transaction_id")} AS id FROM raw_transactions)
    WHERE regexp_full_match(id, 'T[0-9]{{1,18}}')
)
SELECT number + 1 AS first_missing, lead(number) OVER (ORDER BY number) - 1 AS last_missing,
    last_missing - number AS missing_count
FROM numbers QUALIFY missing_count > 0
"""

CUSTOMER_GRAIN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{scope}' AS scope, count(*) AS customers,
        count(*) FILTER (row_count > 1) AS repeat_customers,
        coalesce(max(row_count), 0) AS max_rows_per_customer,
        count(*) FILTER (signups > 1) AS multi_signup_customers,
        coalesce(max(signups), 0) AS max_signup_dates,
        count(*) FILTER (categories > 1) AS multi_category_customers
    FROM (
        SELECT count(*) AS row_count, count(DISTINCT signup_date) AS signups,
            count(DISTINCT item_category) AS categories
        FROM {_VALIDATED_RAW} WHERE customer_id IS NOT NULL AND {condition} GROUP BY customer_id
    )""" for scope, condition in {"all": "true", "valid": "valid"}.items())

MISSINGNESS_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS scope, count(*) AS row_count,
        count(*) FILTER (signup_date_was_missing) AS signup_missing,
        count(*) FILTER (is_returned_was_missing) AS returned_missing,
        count(*) FILTER (signup_date_was_missing AND is_returned_was_missing) AS both_missing,
        count(*) FILTER (amount < 0) AS negative_amounts,
        count(*) FILTER (amount = 0) AS zero_amounts
    FROM {_VALIDATED_RAW} WHERE {condition}"""
    for scope, condition in {
        "all": "true",
        "valid": "valid",
        "rejected": "NOT valid",
    }.items()
)

DISTRIBUTION_PROFILE = f"""
SELECT min(amount) AS min_amount,
    min(amount) FILTER (amount_share >= 0.25) AS q1_amount,
    min(amount) FILTER (amount_share >= 0.5) AS median_amount,
    min(amount) FILTER (amount_share >= 0.75) AS q3_amount,
    max(amount) AS max_amount, avg(amount::DOUBLE) AS mean_amount,
    min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
    min(signup_date) AS first_signup, max(signup_date) AS last_signup,
    min(gap) AS min_gap, min(gap) FILTER (gap_share >= 0.5) AS median_gap, max(gap) AS max_gap,
    count(*) FILTER (signup_date = purchase_date) AS observed_zero_gaps,
    count(*) FILTER (signup_date IS NULL) AS imputed_zero_gaps
FROM (
    SELECT *, coalesce(purchase_date - signup_date, 0) AS gap,
        cume_dist() OVER (ORDER BY amount) AS amount_share,
        cume_dist() OVER (ORDER BY gap) AS gap_share
    FROM {_VALIDATED_RAW} WHERE valid
)
"""

CATEGORY_PROFILE = f"""
SELECT item_category, count(*) AS bronze_rows, count(*) FILTER (valid) AS valid_rows,
    {rounded_mean("if(valid, amount, NULL)")} AS mean_valid_amount
FROM {_VALIDATED_RAW} GROUP BY item_category
"""

NEGATIVE_AMOUNT_MATCHES = f"""
WITH numbered AS (
    SELECT item_category, customer_id, amount, valid,
        row_number() OVER (PARTITION BY item_category, customer_id, amount, valid) AS turn
    FROM {_VALIDATED_RAW}
),
mirrored AS (
    SELECT item_category, customer_id, -amount AS amount, turn, true AS found
    FROM numbered WHERE valid
)
SELECT item_category, count(*) AS negative_rows, count(found) AS matched_rows,
    matched_rows / negative_rows AS matched_share
FROM numbered LEFT JOIN mirrored USING (item_category, customer_id, amount, turn)
WHERE amount < 0 GROUP BY item_category
"""
