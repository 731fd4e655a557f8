"""DuckDB SQL for cleansing Bronze into Silver."""

from tillsift.queries.shared_sql import (
    VIOLATES_CLEAN_RULE,
    CLEAN,
    FLAGS,
    SOURCE_COLUMNS,
    any_null,
    cleaned,
    validated,
)

VALIDATE_TRANSACTIONS = f"SELECT * EXCLUDE (valid) FROM {validated('raw_transactions')}"

SILVER_TRANSFORM = f"SELECT {CLEAN} FROM {cleaned('raw_transactions')}"

SILVER_QUARANTINE = f"""
SELECT {", ".join(f"raw_{name} AS {name}" for name in SOURCE_COLUMNS)}, {FLAGS}, rejection_reasons
FROM {validated("raw_transactions")} WHERE NOT valid
"""

SILVER_REASON_COUNTS = f"""
SELECT rejection_reason, count(*) AS rejected_rows
FROM (SELECT unnest(rejection_reasons) AS rejection_reason FROM {validated("raw_transactions")})
GROUP BY rejection_reason ORDER BY rejected_rows DESC, rejection_reason
"""

SILVER_REASON_COMBINATIONS = f"""
SELECT rejection_reasons, count(*) AS rejected_rows
FROM {validated("raw_transactions")} WHERE NOT valid
GROUP BY rejection_reasons ORDER BY rejected_rows DESC, rejection_reasons
"""

SILVER_DATE_LAYOUT = """
SELECT purchase_date, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
    sum(amount) AS total_amount
FROM cleaned_transactions GROUP BY purchase_date
"""


def _publish_attempt_sql(attempt: int, source: str, clean: str, rejected: str) -> str:
    return f"""
    SELECT {attempt}::BIGINT AS attempt, count(*) AS offered_clean,
        (SELECT count(*) FROM {rejected}) AS offered_rejected,
        abs((SELECT count(*) FROM {source}) - count(*) - (SELECT count(*) FROM {rejected}))
            AS unrouted_rows,
        count(*) FILTER ({any_null([*SOURCE_COLUMNS, "days_to_first_purchase"])})
            AS unpopulated_rows,
        count(*) FILTER ({VIOLATES_CLEAN_RULE}) AS rule_breaking_rows
    FROM {clean}"""


SILVER_GATED_PUBLISH = f"""
SELECT attempt, unrouted_rows, unpopulated_rows, rule_breaking_rows,
    unrouted_rows + unpopulated_rows + rule_breaking_rows = 0 AS published,
    arg_max(offered_clean, attempt) FILTER (published) OVER so_far AS clean_rows,
    arg_max(offered_rejected, attempt) FILTER (published) OVER so_far AS rejected_rows
FROM (
    {_publish_attempt_sql(1, "raw_transactions", f"({SILVER_TRANSFORM})", f"({SILVER_QUARANTINE})")}
    UNION ALL
    {_publish_attempt_sql(2, "legacy_raw", "legacy_cleaned", "legacy_rejected")}
)
WINDOW so_far AS (ORDER BY attempt)
"""
