"""DuckDB reference SQL for the exact results of :mod:`riskloom.plans.evaluation`."""

from riskloom.plans.datasets_sql import nan_to_null

_LABELLED_PREDICTIONS = f"""(
SELECT * REPLACE (coalesce({nan_to_null("score")}, prediction) AS score) FROM score_log WHERE label IS NOT NULL)"""

_OUTCOME_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

METRIC_COLUMNS = 'auc_pr, f1, "precision", recall, roc_auc, tp, fp, fn, tn'


def metrics_sql(predictions: str, group_by: str) -> str:
    """Build a query that computes all metrics per group directly from their row-level definitions."""
    return f"""
SELECT {group_by}, count(*) AS n, {_OUTCOME_COUNTS}, tp + fn AS frauds, fp + tn AS legit,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(avg(precision_here) FILTER (label = 1), 0) AS auc_pr,
    sum(legit_not_above - legit_tied / 2) FILTER (label = 1) / nullif(frauds * legit, 0) AS roc_auc
FROM (
    SELECT *, avg(label) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision_here,
        sum(1 - label) OVER (PARTITION BY {group_by} ORDER BY score) AS legit_not_above,
        sum(1 - label) OVER (PARTITION BY {group_by}, score) AS legit_tied
    FROM {predictions}
)
GROUP BY {group_by}"""


_METRICS_BY_MODEL = metrics_sql(_LABELLED_PREDICTIONS, "model_name")

CONFUSION_METRICS = f'SELECT model_name, tp, fp, fn, tn, "precision", recall, f1 FROM ({_METRICS_BY_MODEL})'

CONFUSION_MATRIX = f"""
SELECT model_name, unnest([1, 0, 1, 0]) AS label, unnest([1, 1, 0, 0]) AS prediction, unnest([tp, fp, fn, tn]) AS n
FROM ({_METRICS_BY_MODEL})"""

AVERAGE_PRECISION = f"SELECT model_name, n, frauds, auc_pr FROM ({_METRICS_BY_MODEL})"

ROC_AUC = f"SELECT model_name, frauds, legit, roc_auc FROM ({_METRICS_BY_MODEL})"

MODEL_COMPARISON = f"""
SELECT model_name, {METRIC_COLUMNS},
    row_number() OVER (ORDER BY round(auc_pr, 12) DESC, model_name DESC) = 1 AS selected
FROM ({_METRICS_BY_MODEL})"""

PR_CURVE = f"""
SELECT DISTINCT model_name, score AS threshold,
    sum(label) OVER flagged::BIGINT AS tp, sum(1 - label) OVER flagged::BIGINT AS fp,
    avg(label) OVER flagged AS "precision",
    coalesce(sum(label) OVER flagged / nullif(sum(label) OVER (PARTITION BY model_name), 0), 1) AS recall
FROM {_LABELLED_PREDICTIONS} WINDOW flagged AS (PARTITION BY model_name ORDER BY score DESC)
UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 1, 0 FROM {_LABELLED_PREDICTIONS}"""

FOLD_METRIC_SUMMARY = f"""
SELECT model_name, metric, count(value)::INT AS n_folds,
    coalesce(list(value ORDER BY fold) FILTER (value IS NOT NULL), []) AS fold_scores,
    avg(value) AS mean, stddev_pop(value) AS std
FROM (
    SELECT model_name, fold, unnest(['auc_pr', 'f1', 'roc_auc']) AS metric, unnest([auc_pr, f1, roc_auc]) AS value
    FROM ({metrics_sql(_LABELLED_PREDICTIONS, "model_name, fold")})
)
GROUP BY model_name, metric"""

OUTCOME_ROWS = f"""
SELECT score_id, model_name, CASE WHEN label = 0 THEN 'fp' WHEN prediction = 1 THEN 'tp' ELSE 'fn' END AS outcome,
    row_id, {nan_to_null("score")} AS score, user_id, device_id, {nan_to_null("purchase_value")} AS purchase_value
FROM score_log LEFT JOIN purchases USING (row_id)
WHERE label + prediction > 0"""

DUAL_THRESHOLD_POLICY = f"""
WITH policies AS (
    SELECT model_name, min(threshold) FILTER (10 * tp >= 9 * (tp + fp)) AS decline_at,
        max(threshold) FILTER (frauds > 0 AND 10 * tp >= 8 * frauds) AS challenge_at
    FROM (SELECT *, max(tp) OVER (PARTITION BY model_name) AS frauds FROM ({PR_CURVE})) GROUP BY model_name
), actions AS (
    SELECT *, CASE WHEN score >= decline_at THEN 'decline'
        WHEN score >= challenge_at THEN 'challenge' ELSE 'approve' END AS taken
    FROM {_LABELLED_PREDICTIONS} JOIN policies USING (model_name)
)
SELECT model_name, decline_at, challenge_at,
    count(*) FILTER (taken = 'decline') AS declined,
    count(*) FILTER (taken = 'decline' AND label = 1) AS declined_frauds,
    count(*) FILTER (taken = 'challenge') AS challenged,
    count(*) FILTER (taken = 'challenge' AND label = 1) AS challenged_frauds,
    count(*) FILTER (taken = 'approve') AS approved,
    count(*) FILTER (taken = 'approve' AND label = 1) AS approved_frauds
FROM actions GROUP BY ALL"""

ERRORS_BY_ACCOUNT_PATTERN = f"""
SELECT model_name, shared_device, aged_account, {_OUTCOME_COUNTS},
    fp / nullif(fp + tn, 0) AS false_alarm_rate, fn / nullif(fn + tp, 0) AS miss_rate
FROM {_LABELLED_PREDICTIONS} JOIN (
    SELECT row_id,
        device_id IS NOT NULL AND count(DISTINCT user_id) OVER (PARTITION BY device_id) >= 2 AS shared_device,
        coalesce(purchase_time > signup_time + INTERVAL 24 HOURS, false) AS aged_account
    FROM purchases
) USING (row_id)
GROUP BY model_name, shared_device, aged_account"""
