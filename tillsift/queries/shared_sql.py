"""Shared DuckDB SQL fragments for cleansing, CSV parsing and scoring.

This reference SQL favours readability over speed and shares no code with the Spark jobs it tests.
"""

SOURCE_COLUMNS = [
    "transaction_id",
    "customer_id",
    "signup_date",
    "purchase_date",
    "amount",
    "item_category",
    "is_returned",
]
FLAG_COLUMNS = ["signup_date_was_missing", "is_returned_was_missing"]
CLEAN_COLUMNS = [*SOURCE_COLUMNS, "days_to_first_purchase", *FLAG_COLUMNS]
SOURCE, FLAGS, CLEAN = map(", ".join, (SOURCE_COLUMNS, FLAG_COLUMNS, CLEAN_COLUMNS))

# The code points with the Unicode White_Space property.
_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

RETURN_RATE_WHEN_KNOWN = """count(*) FILTER (is_returned AND NOT is_returned_was_missing)
    / nullif(count(*) FILTER (NOT is_returned_was_missing), 0) AS return_rate_when_known"""
RETURN_RATES = f"""count(*) FILTER (is_returned) / count(*) AS return_rate_after_defaulting,
    {RETURN_RATE_WHEN_KNOWN}"""

VIOLATES_CLEAN_RULE = """(amount <= 0 OR signup_date > purchase_date
    OR days_to_first_purchase != purchase_date - signup_date)"""
HAS_INVALID_FEATURE = "(amount IS NULL OR amount <= 0 OR item_category IS NULL)"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def optional(expr: str) -> str:
    return f"nullif({trimmed(expr)}, 'NULL')"


def required(expr: str) -> str:
    return f"nullif({optional(expr)}, '')"


def as_date(expr: str) -> str:
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')"
    return f"CASE WHEN {matches_format} AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"


def as_amount(expr: str) -> str:
    matches_format = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"""CASE WHEN {matches_format} AND abs(try_cast({expr} AS DOUBLE)) < 1e-10 THEN 0
        WHEN {matches_format} THEN try_cast({expr} AS DECIMAL(38, 9)) END"""


def as_boolean(expr: str) -> str:
    lowercased = f"translate({expr}, 'AEFLRSTU', 'aeflrstu')"
    return f"CASE {lowercased} WHEN 'true' THEN true WHEN 'false' THEN false END"


def any_null(columns: list[str]) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns) + ")"


def names_where(conditions: dict[str, str]) -> str:
    """Build a SQL expression that lists the names whose condition is true."""
    items = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"[name FOR name IN [{items}] IF name IS NOT NULL]"


def rounded_mean(column: str) -> str:
    """Build a SQL expression for the mean, rounded half away from zero to two decimal places.

    Uses integer arithmetic on the unscaled decimal value (units of 1e-9).
    """
    unscaled_sum = f"replace(sum({column})::VARCHAR, '.', '')::HUGEINT"
    divisor = f"count({column})::HUGEINT * 10000000"
    cents = f"sign({unscaled_sum}) * ((2 * abs({unscaled_sum}) + {divisor}) // (2 * {divisor}))"
    return f"(({cents})::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2)"


def report(violation_queries: dict[str, str]) -> str:
    """Build a query that returns the violation count and pass status of each named check."""
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, ({query})::BIGINT AS violations"
        for name, query in violation_queries.items()
    )
    return f"SELECT *, violations = 0 AS passed FROM ({union_sql})"


def validated(table: str) -> str:
    """Build a subquery that adds typed values, missing-value flags, rejection reasons and `valid`.

    Source strings are retained with a `raw_` prefix. Other columns pass through unchanged.
    """
    reasons = names_where(
        {
            "transaction_id_missing": "transaction_id IS NULL",
            "customer_id_missing": "customer_id IS NULL",
            "purchase_date_missing": "purchase_text IS NULL",
            "purchase_date_unparseable": "purchase_text IS NOT NULL AND purchase_date IS NULL",
            "amount_missing": "amount_text IS NULL",
            "amount_unparseable": "amount_text IS NOT NULL AND amount IS NULL",
            "amount_not_positive": "amount <= 0",
            "item_category_missing": "item_category IS NULL",
            "signup_date_unparseable": "NOT signup_date_was_missing AND signup_date IS NULL",
            "is_returned_unparseable": "NOT is_returned_was_missing AND is_returned IS NULL",
            "signup_date_after_purchase": "signup_date > purchase_date",
        }
    )
    raw_aliases = ", ".join(f"{name} AS raw_{name}" for name in SOURCE_COLUMNS)
    return f"""(
        SELECT * EXCLUDE (purchase_text, amount_text),
            {reasons} AS rejection_reasons, len(rejection_reasons) = 0 AS valid
        FROM (
            SELECT *,
                {required("raw_purchase_date")} AS purchase_text,
                {required("raw_amount")} AS amount_text,
                {required("raw_transaction_id")} AS transaction_id,
                {required("raw_customer_id")} AS customer_id,
                {as_date(optional("raw_signup_date"))} AS signup_date,
                {as_date("purchase_text")} AS purchase_date,
                {as_amount("amount_text")} AS amount,
                {required("raw_item_category")} AS item_category,
                {as_boolean(optional("raw_is_returned"))} AS is_returned,
                {optional("raw_signup_date")} IS NULL AS signup_date_was_missing,
                {optional("raw_is_returned")} IS NULL AS is_returned_was_missing
            FROM (SELECT * RENAME ({raw_aliases}) FROM {table})
        )
    )"""


def cleaned(table: str) -> str:
    """Build a subquery of valid rows with defaults applied and `days_to_first_purchase` added."""
    return f"""(
        SELECT *, purchase_date - signup_date AS days_to_first_purchase
        FROM (
            SELECT * REPLACE (
                coalesce(signup_date, purchase_date) AS signup_date,
                coalesce(is_returned, false) AS is_returned
            )
            FROM {validated(table)} WHERE valid
        )
    )"""


FEED_RECORDS = "(SELECT DISTINCT * FROM transaction_feed)"

LATEST_VALID_RECORDS = f"""(
    SELECT * FROM {cleaned("transaction_feed")}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY ingested_at DESC, record_id DESC
    ) = 1
)"""


def upserted(changes: str) -> str:
    """Build a subquery of `cleaned_transactions` with `changes` upserted on `transaction_id`."""
    return f"""(
        WITH changes AS {changes}
        SELECT {CLEAN} FROM changes
        UNION ALL
        SELECT {CLEAN} FROM cleaned_transactions ANTI JOIN changes USING (transaction_id)
    )"""


MERGED_TRANSACTIONS = upserted(LATEST_VALID_RECORDS)

CSV_HEADER = ",".join(SOURCE_COLUMNS)
_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(SOURCE_COLUMNS))


def csv_lines(files_table: str) -> str:
    """Build a subquery that splits each readable file on LF and flags records and malformed lines.

    `number` is the line number. `line` is the decoded text, or null if it is not valid UTF-8.
    """
    return rf"""(
        SELECT file_name, number, piece,
            try(decode(unhex(replace(regexp_replace(piece, '0D $', ''), ' ', '')))) AS line,
            number > 1 AND line IS DISTINCT FROM '' AS is_record,
            is_record AND NOT coalesce(regexp_full_match(line, '{_CSV_RECORD_PATTERN}'), false) AS is_malformed
        FROM (
            SELECT file_name, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS number
            FROM (
                SELECT file_name,
                    string_split(regexp_replace(hex(content), '(..)', '\1 ', 'g'), '0A ') AS pieces
                FROM {files_table}
            )
        )
    )"""


def csv_records(files_table: str) -> str:
    """Build a subquery that parses well-formed files into `file_name`, line `number` and fields."""
    fields = ", ".join(
        f"""if(field.{name} LIKE '"%', replace(field.{name}[2:-2], '""', '"'),
            nullif(field.{name}, '')) AS {name}""" for name in SOURCE_COLUMNS
    )
    return f"""(
        SELECT file_name, number, {fields}
        FROM (
            SELECT *, regexp_extract(line, '^{_CSV_RECORD_PATTERN}$', {SOURCE_COLUMNS}) AS field
            FROM {csv_lines(files_table)} WHERE is_record
        )
    )"""


def centroids(version: str = "max") -> str:
    """Build a subquery of centroids and scaling parameters for the `max` or `min` model version."""
    return f"""(
        SELECT * FROM model_centroids JOIN segment_models USING (model_version)
        WHERE model_version = (SELECT {version}(model_version) FROM segment_models)
    )"""


def ranked_centroids(table: str, version: str = "max") -> str:
    """Build a subquery that adds `nearest`, a list of all centroids sorted by distance.

    Rows with a null in either feature are dropped.
    """
    return f"""(
        SELECT * EXCLUDE (model), list_sort([
            {{
                squared: (coalesce((amount::DOUBLE - c.amount_mean) / nullif(c.amount_stddev, 0), 0)
                        - c.amount_z) ** 2
                    + coalesce(list_sum([((w.category = item_category)::INT - w.weight) ** 2
                        FOR w IN c.category_weights]), 0),
                id: c.centroid_id,
                is_listed: item_category IN [w.category FOR w IN c.category_weights]
            }}
            FOR c IN model
        ]) AS nearest
        FROM (SELECT *, (SELECT list(c) FROM {centroids(version)} AS c) AS model FROM {table})
        WHERE amount IS NOT NULL AND item_category IS NOT NULL
    )"""


def scored(table: str, version: str = "max") -> str:
    """Build a subquery that adds the nearest `cluster_id`, its `squared` distance and `is_listed`.

    Rows with a null in either feature are dropped.
    """
    return f"""(
        SELECT * EXCLUDE (nearest), nearest[1].id AS cluster_id,
            nearest[1].squared AS squared, nearest[1].is_listed AS is_listed
        FROM {ranked_centroids(table, version)}
    )"""


def model_metrics(table: str, version: str = "max") -> str:
    """Build a subquery that computes the Davies-Bouldin index and mean squared distance."""
    return f"""(
        WITH fits AS {scored(f"(SELECT amount, item_category FROM {table})", version)},
        clusters AS (
            SELECT cluster_id, spread,
                [amount_z] || [w.weight FOR w IN list_sort(category_weights)] AS centre
            FROM (SELECT cluster_id, avg(sqrt(squared)) AS spread FROM fits GROUP BY ALL)
            JOIN {centroids(version)} ON cluster_id = centroid_id
        ),
        scores AS (
            SELECT max((a.spread + b.spread) / list_distance(a.centre, b.centre)) AS score
            FROM clusters a JOIN clusters b ON a.cluster_id != b.cluster_id
            GROUP BY a.cluster_id
        )
        SELECT (SELECT avg(score) FROM scores) AS davies_bouldin_index,
            (SELECT avg(squared) FROM fits) AS mean_squared_distance
    )"""
