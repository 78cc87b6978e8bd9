"""DuckDB SQL equivalents of :mod:`riskloom.plans.rules`."""

from riskloom.plans.datasets_sql import (
    DISTINCT_PURCHASES,
    PURCHASE_CLEAN,
    seconds_between,
)

SIGNUP_STEP_UP_IMPACT = f"""
SELECT date_trunc('month', purchase_time)::DATE AS month_start, count(*) AS n, count(*) FILTER (class = 1) AS frauds,
    count(*) FILTER (is_new) AS challenged, count(*) FILTER (is_new AND class = 1) AS challenged_frauds,
    coalesce(sum(purchase_value) FILTER (is_new AND class = 1), 0) AS value_protected,
    avg(is_new::INT) FILTER (class = 1) AS fraud_coverage, avg(is_new::INT) FILTER (class = 0) AS legit_friction
FROM (SELECT *, purchase_time <= signup_time + INTERVAL 24 HOURS AS is_new FROM ({DISTINCT_PURCHASES}))
GROUP BY month_start"""

DEVICE_VELOCITY_REVIEW = f"""
SELECT row_id, device_id, user_id, purchase_time,
    count(*) OVER recent AS recent_count, sum(purchase_value) OVER recent AS recent_value
FROM ({DISTINCT_PURCHASES})
WINDOW recent AS (PARTITION BY device_id ORDER BY purchase_time RANGE INTERVAL 24 HOURS PRECEDING)
QUALIFY recent_count >= 5"""

COUNTRY_FRAUD_WAVES = f"""
WITH weeks AS (
    SELECT country, date_trunc('week', purchase_time)::DATE AS week_start,
        count(*) AS n, count(*) FILTER (class = 1) AS frauds
    FROM ({PURCHASE_CLEAN}) WHERE country IS NOT NULL GROUP BY ALL
)
SELECT *, frauds / n AS fraud_rate, prior_frauds / nullif(prior_n, 0) AS prior_rate,
    n >= 50 AND prior_n >= 50 AND frauds * prior_n > 2 * prior_frauds * n AS wave
FROM (
    SELECT w.*, coalesce(sum(p.n), 0)::BIGINT AS prior_n, coalesce(sum(p.frauds), 0)::BIGINT AS prior_frauds
    FROM weeks w LEFT JOIN weeks p ON p.country = w.country AND w.week_start - p.week_start BETWEEN 7 AND 28
    GROUP BY ALL
)"""

DORMANT_ACCOUNT_BURSTS = f"""
WITH clean AS ({DISTINCT_PURCHASES}), wakes AS (
    SELECT user_id, purchase_time AS wake_time,
        lag(purchase_time) OVER (PARTITION BY user_id ORDER BY purchase_time) AS previous
    FROM (SELECT DISTINCT user_id, purchase_time FROM clean)
    QUALIFY wake_time >= previous + INTERVAL 60 DAYS
)
SELECT user_id, wake_time, {seconds_between("previous", "wake_time")} / 86400 AS silent_days,
    count(*) AS burst_n, sum(purchase_value) AS burst_value, count(*) FILTER (class = 1) AS burst_frauds
FROM wakes JOIN clean USING (user_id)
WHERE purchase_time BETWEEN wake_time AND wake_time + INTERVAL 24 HOURS
GROUP BY ALL HAVING burst_n >= 3"""

SHARED_DEVICE_RINGS = f"""
WITH RECURSIVE clean AS MATERIALIZED ({DISTINCT_PURCHASES}),
owned AS (SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY device_id) AS first_user FROM clean),
links AS MATERIALIZED (SELECT user_id AS a, first_user AS b FROM owned UNION SELECT first_user, user_id FROM owned),
rings(user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM clean
    UNION ALL
    SELECT links.b, min(changed.ring_id)
    FROM rings changed JOIN links ON links.a = changed.user_id JOIN recurring.rings known ON known.user_id = links.b
    WHERE changed.ring_id < known.ring_id GROUP BY links.b
), totals AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT device_id) AS ring_devices,
        count(*) AS ring_purchases, count(*) FILTER (class = 1) AS ring_frauds
    FROM clean JOIN rings USING (user_id) GROUP BY ring_id
)
SELECT * FROM rings JOIN totals USING (ring_id)"""
