"""DuckDB SQL for scoring with the saved model and reporting on its clusters."""

from tillsift.queries.shared_sql import (
    CLEAN,
    RETURN_RATES,
    centroids,
    cleaned,
    model_metrics,
    ranked_centroids,
    rounded_mean,
    scored,
)

_SCORED = scored("cleaned_transactions")

GOLD_PREDICT_SEGMENTS = f"SELECT {CLEAN}, cluster_id FROM {_SCORED}"

GOLD_SNAPSHOT_SCORING = (
    f"SELECT transaction_id, amount, item_category, cluster_id FROM {_SCORED}"
)

BRONZE_TO_CLUSTER_PROFILE = f"""
SELECT cluster_id, count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
    {rounded_mean("amount")} AS average_amount, {RETURN_RATES}
FROM {scored(cleaned("raw_transactions"))} GROUP BY cluster_id
"""

GOLD_CATEGORY_MIX = """
SELECT *, transaction_count / (
        SELECT count(*) FROM legacy_segments WHERE cluster_id IS NOT DISTINCT FROM mix.cluster_id
    ) AS share_of_cluster
FROM (
    SELECT cluster_id, item_category, count(*) AS transaction_count
    FROM legacy_segments GROUP BY ALL
) AS mix
ORDER BY cluster_id NULLS FIRST, transaction_count DESC, item_category NULLS FIRST
"""

GOLD_MODEL_EVALUATION = f"SELECT * FROM {model_metrics('cleaned_transactions')}"

GOLD_CENTROID_REPORT = f"""
SELECT centroid_id, 'amount' AS feature,
    amount_z * amount_stddev + amount_mean AS numerical_value, [] AS categorical_value
FROM {centroids()}
UNION ALL
SELECT centroid_id, 'item_category', NULL,
    [{{category: w.category, value: w.weight}} FOR w IN list_sort(category_weights)]
FROM {centroids()}
ORDER BY centroid_id, feature
"""

ENCODE_FEATURES = """
SELECT transaction_id, amount_z, category_index,
    [amount_z] || [(place = category_index)::DOUBLE FOR place IN range(categories)] AS features
FROM (
    SELECT transaction_id,
        if(min(amount) OVER () = max(amount) OVER (), 0,
            (amount::DOUBLE - avg(amount::DOUBLE) OVER ()) / stddev_samp(amount::DOUBLE) OVER ())
            AS amount_z,
        dense_rank() OVER (ORDER BY item_category) - 1 AS category_index,
        count(DISTINCT item_category) OVER () AS categories
    FROM cleaned_transactions
)
"""

CENTROID_DISTANCES = f"""
SELECT transaction_id, centroid.id AS centroid_id, sqrt(centroid.squared) AS distance,
    distance_rank, distance_rank = 1 AS is_assigned
FROM (
    SELECT transaction_id, unnest(nearest) AS centroid,
        generate_subscripts(nearest, 1) AS distance_rank
    FROM {ranked_centroids("cleaned_transactions")}
)
WHERE distance_rank <= 5
"""

SEGMENT_OUTLIERS = f"""
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY sqrt(squared) DESC, transaction_id)
        AS outlier_rank,
    transaction_id, amount, item_category, sqrt(squared) AS distance
FROM {_SCORED} QUALIFY outlier_rank <= 20
"""

SEGMENT_MONTHLY_DRIFT = f"""
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, cluster_id,
    count(*) AS transaction_count,
    count(*) / sum(count(*)) OVER (PARTITION BY purchase_month) AS share_of_month,
    avg(squared) AS mean_squared_distance,
    count(*) FILTER (NOT is_listed) AS unlisted_category_rows
FROM {_SCORED} GROUP BY purchase_month, cluster_id
"""

SEGMENT_ASSIGNMENT_MARGINS = f"""
SELECT cluster_id, count(*) AS transaction_count, avg(margin) AS mean_margin,
    count(*) FILTER (margin < 0.05) AS borderline_rows
FROM (
    SELECT nearest[1].id AS cluster_id,
        coalesce(1 - sqrt(nearest[1].squared / nullif(nearest[2].squared, 0)), 0) AS margin
    FROM {ranked_centroids("cleaned_transactions")}
)
GROUP BY cluster_id
"""

CUSTOMER_SEGMENT_SPREAD = f"""
SELECT customer_id, sum(n)::BIGINT AS transaction_count, count(*) AS cluster_count,
    first(cluster_id ORDER BY n DESC, cluster_id) AS main_cluster_id,
    max(n) / sum(n) AS main_share
FROM (SELECT customer_id, cluster_id, count(*) AS n FROM {_SCORED} GROUP BY ALL)
GROUP BY customer_id
"""

MODEL_VERSION_CROSSWALK = f"""
WITH RECURSIVE shared AS (
    SELECT a.cluster_id AS old_cluster_id, b.cluster_id AS new_cluster_id, count(*) AS n
    FROM {scored("cleaned_transactions", "min")} AS a JOIN {_SCORED} AS b USING (transaction_id)
    GROUP BY ALL
),
cells AS (
    SELECT old_cluster_id, new_cluster_id, coalesce(n, 0) AS transaction_count,
        dense_rank() OVER (ORDER BY old_cluster_id) AS place
    FROM (
        SELECT centroid_id AS old_cluster_id,
            unnest((SELECT list(centroid_id) FROM {centroids()})) AS new_cluster_id
        FROM {centroids("min")}
    )
    LEFT JOIN shared USING (old_cluster_id, new_cluster_id)
),
pairings AS (
    SELECT []::BIGINT[] AS partners, 0::BIGINT AS total
    UNION ALL
    SELECT partners || [new_cluster_id], total + transaction_count
    FROM pairings JOIN cells ON place = len(partners) + 1 AND new_cluster_id NOT IN partners
),
best AS (SELECT partners FROM pairings ORDER BY len(partners) DESC, total DESC, partners LIMIT 1)
SELECT old_cluster_id, new_cluster_id, transaction_count,
    (SELECT partners FROM best)[place] = new_cluster_id AS matched
FROM cells
"""
