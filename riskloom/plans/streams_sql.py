"""DuckDB SQL queries that compute the final tables of :mod:`riskloom.plans.streams` from the full input."""

from riskloom.plans.datasets_sql import (
    PURCHASE_CLEAN,
    engineer_features_sql,
    geolocate_sql,
    seconds_between,
    nan_to_null,
)
from riskloom.plans.deployed_sql import CARD_SCORES_WITH_DUPLICATES, tree_scores_sql
from riskloom.plans.evaluation_sql import metrics_sql
from riskloom.plans.ingest_sql import CLEAN_FEED
from riskloom.schemas import PURCHASE_CATEGORICAL, PURCHASE_NUMERIC

STREAM_CLEAN_PURCHASES = (
    f"SELECT * EXCLUDE (row_id) FROM ({geolocate_sql(f'({CLEAN_FEED})')})"
)

STREAM_ENTITY_VELOCITY = f"""
SELECT entity, entity_id, count(*) AS tx_count, min(purchase_time) AS first_time, max(purchase_time) AS last_time,
    CASE WHEN first_time IS NOT NULL
        THEN tx_count / greatest({seconds_between("first_time", "last_time")} / 86400, 1) END AS velocity
FROM (
    SELECT purchase_time, unnest(['user', 'device']) AS entity, unnest([user_id::VARCHAR, device_id]) AS entity_id
    FROM purchases
)
WHERE entity_id IS NOT NULL GROUP BY entity, entity_id"""

STREAM_DEVICE_BURSTS = """
WITH marked AS (
    SELECT *, coalesce(purchase_time > lag(purchase_time) OVER in_time + INTERVAL 30 MINUTES, true) AS starts_run
    FROM purchases WHERE device_id IS NOT NULL AND purchase_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY device_id ORDER BY purchase_time)
)
SELECT device_id, min(purchase_time) AS first_time, max(purchase_time) AS last_time,
    count(*) AS n, count(DISTINCT user_id) AS accounts
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY device_id ORDER BY purchase_time) AS run_no FROM marked)
GROUP BY device_id, run_no HAVING n >= 5"""

STREAM_COUNTRY_DAILY_RATES = f"""
SELECT purchase_time::DATE AS purchase_day, country, count(*) AS n, count(*) FILTER (class = 1) AS frauds,
    avg(class) AS fraud_rate, coalesce(sum({nan_to_null("purchase_value")}), 0) AS total_value
FROM ({geolocate_sql("purchases")}) WHERE purchase_time IS NOT NULL GROUP BY ALL"""

STREAM_CARD_SCORING = (
    f"SELECT row_id, score, prediction FROM ({CARD_SCORES_WITH_DUPLICATES})"
)

_LATEST_ENTRIES = "(SELECT * FROM score_log QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, row_id))"

STREAM_MODEL_MONITOR = f"""
SELECT model_name, n - frauds - legit AS unsettled, tp, fp, fn, tn, "precision", recall, f1
FROM ({metrics_sql(_LATEST_ENTRIES, "model_name")})"""

_RUNNING_SPAN_SECONDS = seconds_between(
    "min(purchase_time) OVER user_so_far", "max(purchase_time) OVER user_so_far"
)

STREAM_PURCHASE_SCORING = f"""
WITH as_known AS MATERIALIZED (
    SELECT * REPLACE (
        count(*) OVER user_so_far AS user_tx_count,
        count(*) OVER (PARTITION BY device_id ORDER BY row_id) AS device_tx_count,
        count(*) OVER user_so_far / greatest({_RUNNING_SPAN_SECONDS} / 86400, 1) AS user_tx_velocity)
    FROM ({engineer_features_sql(f"({PURCHASE_CLEAN})")})
    WINDOW user_so_far AS (PARTITION BY user_id ORDER BY row_id)
)
SELECT row_id, user_tx_count, device_tx_count, user_tx_velocity, score, prediction
FROM as_known
JOIN ({tree_scores_sql("purchase", "FROM as_known", (*PURCHASE_NUMERIC, *PURCHASE_CATEGORICAL))}) USING (row_id)"""
