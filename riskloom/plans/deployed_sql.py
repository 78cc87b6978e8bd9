"""DuckDB reference SQL for :mod:`riskloom.plans.deployed` scores. Shapley values are tested by enumeration instead."""

from collections.abc import Sequence

from riskloom.plans.datasets_sql import CARD_CLEAN, PURCHASE_FEATURES
from riskloom.plans.evaluation_sql import METRIC_COLUMNS, metrics_sql
from riskloom.schemas import CARD_NUMERIC, PURCHASE_CATEGORICAL, PURCHASE_NUMERIC


def tree_scores_sql(model_name: str, source_sql: str, columns: Sequence[str]) -> str:
    """Build a recursive query that scores rows by traversing each tree from root to leaf, one level per iteration."""
    return f"""
WITH RECURSIVE cells AS (
    SELECT row_id, unnest({list(columns)}) AS input_column,
        unnest([{", ".join(f"{name}::VARCHAR" for name in columns)}]) AS cell
    FROM ({source_sql})
), encoded AS MATERIALIZED (
    SELECT row_id, feature,
        if(kind = 'num', (TRY_CAST(cell AS DOUBLE) - center) / spread,
            (cell IS NOT DISTINCT FROM category)::INT) AS value
    FROM cells JOIN model_inputs USING (input_column) WHERE model_name = '{model_name}'
), nodes AS (SELECT * FROM model_nodes WHERE model_name = '{model_name}'),
walk AS (
    SELECT row_id, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no, 1 AS node_no
    FROM (SELECT DISTINCT row_id FROM encoded)
    UNION ALL
    SELECT row_id, tree_no, 2 * node_no + if(value < threshold, 0, 1)
    FROM walk JOIN nodes USING (tree_no, node_no) JOIN encoded USING (row_id, feature) WHERE NOT is_leaf
)
SELECT '{model_name}' AS model_name, row_id, sum(leaf_value ORDER BY tree_no) AS margin,
    1 / (1 + exp(-margin)) AS score, (margin > 0)::INT AS prediction
FROM walk JOIN nodes USING (tree_no, node_no) WHERE is_leaf GROUP BY row_id"""


_PURCHASE_SCORES = tree_scores_sql(
    "purchase", PURCHASE_FEATURES, (*PURCHASE_NUMERIC, *PURCHASE_CATEGORICAL)
)

SAVED_MODEL_SCORE = f"({_PURCHASE_SCORES}) UNION ALL ({tree_scores_sql('card', CARD_CLEAN, CARD_NUMERIC)})"

_PREDICTIONS_BY_PERIOD = f"""(
SELECT unnest([strftime(purchase_time, '%Y-%m'), 'all']) AS period, class AS label, prediction, margin AS score
FROM ({_PURCHASE_SCORES}) JOIN purchases USING (row_id))"""

SAVED_MODEL_EVALUATE = f"SELECT period, n, {METRIC_COLUMNS} FROM ({metrics_sql(_PREDICTIONS_BY_PERIOD, 'period')})"

CARD_SCORES_WITH_DUPLICATES = tree_scores_sql(
    "card",
    f"SELECT * FROM card_payments WHERE {' AND '.join(f'NOT isnan({name})' for name in CARD_NUMERIC)}",
    CARD_NUMERIC,
)

_NUMERIC_DRIFT_COLUMNS = [*PURCHASE_NUMERIC, "margin"]

FEATURE_DRIFT_JOB = f"""
WITH scored AS MATERIALIZED (
    SELECT *, date_trunc('month', purchase_time)::DATE AS month_start, purchase_time < '2025-10-01' AS in_baseline
    FROM ({PURCHASE_FEATURES}) JOIN ({_PURCHASE_SCORES}) USING (row_id)
), numbers AS (
    SELECT month_start, in_baseline, unnest({_NUMERIC_DRIFT_COLUMNS}) AS column_name,
        unnest([{", ".join(_NUMERIC_DRIFT_COLUMNS)}]::DOUBLE[]) AS value
    FROM scored
), cuts AS (
    SELECT column_name, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT column_name, list(value ORDER BY value) AS ordered FROM numbers WHERE in_baseline GROUP BY ALL)
), counts AS (
    SELECT month_start, column_name, bin, count(*) AS in_bin, count(*) FILTER (in_baseline) AS expected
    FROM (
        SELECT month_start, in_baseline, column_name, len([cut FOR cut IN cuts IF cut < value])::VARCHAR AS bin
        FROM numbers JOIN cuts USING (column_name)
        UNION ALL
        SELECT month_start, in_baseline, unnest({list(PURCHASE_CATEGORICAL)}),
            unnest([{", ".join(f"coalesce('=' || {name}, '')" for name in PURCHASE_CATEGORICAL)}])
        FROM scored
    ) GROUP BY ALL
), shares AS (
    SELECT month_start, column_name, n, bins.expected, coalesce(in_bin, 0) AS found,
        greatest(found / n, 0.0001) AS p, greatest(bins.expected / b, 0.0001) AS q
    FROM (SELECT column_name, bin, sum(expected) AS expected FROM counts GROUP BY ALL) bins
    CROSS JOIN (SELECT month_start, count(*) AS n FROM scored GROUP BY ALL)
    JOIN (SELECT count(*) AS b FROM scored WHERE in_baseline) ON b > 0
    LEFT JOIN counts USING (month_start, column_name, bin)
)
SELECT month_start, column_name, n, sum(if(expected = 0, found, 0))::BIGINT AS unseen_n, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL"""
