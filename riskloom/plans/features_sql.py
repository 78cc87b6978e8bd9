"""DuckDB reference SQL for :mod:`riskloom.plans.features`."""

from collections.abc import Sequence

from riskloom.plans.datasets_sql import (
    DISTINCT_PURCHASES,
    PURCHASE_FEATURES,
    engineer_features_sql,
    nan_to_null_columns,
    seconds_between,
)
from riskloom.schemas import (
    CARD_NUMERIC,
    CARD_VALUE_TYPES,
    PURCHASE_CATEGORICAL,
    PURCHASE_NUMERIC,
)

_IS_TRAINING = "purchase_time < TIMESTAMP '2025-10-01'"


def _scale_cards_sql(center: str, scale: str) -> str:
    divisor = f"if(min({{0}}) < max({{0}}), {scale}, 1)"
    scaled_template = (
        f"({{0}} - (SELECT {center} FROM training)) / (SELECT {divisor} FROM training)"
    )
    return f"""
WITH payments AS (SELECT row_id, {nan_to_null_columns(CARD_VALUE_TYPES)} FROM card_payments),
    training AS (SELECT * FROM payments WHERE time_s < 86400)
SELECT row_id, {", ".join(f"{scaled_template.format(name)} AS {name}" for name in CARD_NUMERIC)} FROM payments"""


def _unpivot_sql(source: str, columns: Sequence[str], sql_type: str) -> str:
    return " UNION ALL ".join(
        f"SELECT row_id, {_IS_TRAINING} AS is_training, {position} AS position, '{name}' AS name, "
        f"{name}::{sql_type} AS value FROM {source}"
        for position, name in enumerate(columns)
    )


_VOCABULARY = """
SELECT *, row_number() OVER (ORDER BY position, value NULLS LAST) - 1 AS entry
FROM (SELECT DISTINCT position, value FROM categories WHERE is_training)"""

_CATEGORY_JOIN_CONDITION = (
    "c.position = v.position AND c.value IS NOT DISTINCT FROM v.value"
)

PURCHASE_TIME_FEATURES = f"SELECT row_id, hour_of_day, day_of_week, time_since_signup FROM ({engineer_features_sql('purchases')})"

PURCHASE_VELOCITY_FEATURES = f"""
SELECT row_id, user_tx_count, device_tx_count, user_tx_velocity FROM ({engineer_features_sql("purchases")})"""

POINT_IN_TIME_VELOCITY = f"""
SELECT row_id,
    count(*) OVER so_far AS user_tx_count,
    count(*) OVER (PARTITION BY device_id ORDER BY purchase_time) AS device_tx_count,
    count(*) OVER so_far / greatest({seconds_between("min(purchase_time) OVER so_far", "purchase_time")} / 86400, 1)
        AS user_tx_velocity
FROM ({DISTINCT_PURCHASES})
WINDOW so_far AS (PARTITION BY user_id ORDER BY purchase_time)"""

INCREMENTAL_FEATURE_UPSERT = PURCHASE_FEATURES

STANDARD_SCALE = _scale_cards_sql("avg({0})", "stddev_pop({0})")
MINMAX_SCALE = _scale_cards_sql("min({0})", "max({0}) - min({0})")

ONE_HOT_ENCODE = f"""
WITH categories AS ({_unpivot_sql("purchases", ["source", "browser", "sex"], "VARCHAR")}), vocabulary AS ({_VOCABULARY})
SELECT row_id, [list_contains(entries, place)::INT FOR place IN range(width)] AS indicators
FROM (
    SELECT row_id, list(coalesce(entry, -1)) AS entries, (SELECT count(*) FROM vocabulary) AS width
    FROM categories c LEFT JOIN vocabulary v ON {_CATEGORY_JOIN_CONDITION}
    GROUP BY row_id
)"""

FEATURE_MATRIX = f"""
WITH features AS MATERIALIZED ({PURCHASE_FEATURES}),
    numbers AS ({_unpivot_sql("features", PURCHASE_NUMERIC, "DOUBLE")}),
    categories AS ({_unpivot_sql("features", PURCHASE_CATEGORICAL, "VARCHAR")}),
    vocabulary AS ({_VOCABULARY}),
    scales AS (
        SELECT position, avg(value) AS center, if(min(value) < max(value), stddev_pop(value), 1) AS spread
        FROM numbers WHERE is_training GROUP BY position
    )
SELECT row_id, position AS feature_no, 'num__' || name AS feature, (value - center) / spread AS feature_value
FROM numbers JOIN scales USING (position)
UNION ALL
SELECT row_id, ({len(PURCHASE_NUMERIC)} + entry)::INT, 'cat__' || name || '_' || coalesce(c.value, 'nan'), 1
FROM categories c JOIN vocabulary v ON {_CATEGORY_JOIN_CONDITION}"""
