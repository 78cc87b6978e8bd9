"""DuckDB SQL equivalents of the :mod:`riskloom.plans.sampling` results that do not depend on randomness."""

from riskloom.plans.datasets_sql import CARD_CLEAN
from riskloom.schemas import CARD_NUMERIC

_STANDARDISED_COLUMNS = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"
    for name in CARD_NUMERIC
)

MINORITY_NEIGHBOURS = f"""
WITH points AS (SELECT row_id, class, [{_STANDARDISED_COLUMNS}] AS point FROM ({CARD_CLEAN})),
rare AS (SELECT * FROM points WHERE class = (SELECT (2 * sum(class) <= count(*))::INT FROM points))
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_id)::INT AS neighbour_no,
    neighbour_id, distance
FROM (
    SELECT a.row_id, b.row_id AS neighbour_id, list_distance(a.point, b.point) AS distance
    FROM rare a JOIN rare b ON a.row_id <> b.row_id
)
QUALIFY neighbour_no <= 5"""

RESAMPLE_REPORT = f"""
WITH sides AS (
    SELECT count(*) AS n, sum(class) AS frauds, (n + 4) // 5 AS test_rows,
        frauds - (2 * frauds * test_rows + n) // (2 * n) AS train_frauds, n - test_rows - train_frauds AS train_legit
    FROM ({CARD_CLEAN})
), classes AS (
    SELECT unnest([0, 1]) AS class, unnest([train_legit, train_frauds]) AS size,
        least(train_legit, train_frauds) AS small, greatest(train_legit, train_frauds) AS big
    FROM sides
), methods AS (
    SELECT class, size, unnest(['none', 'smote', 'smote_half', 'undersample', 'undersample_half']) AS method,
        unnest([size, big, greatest(size, big // 2), small, least(size, 2 * small)]) AS resampled
    FROM classes
)
SELECT *, n / sum(n) OVER (PARTITION BY method, stage) AS rate
FROM (
    SELECT method, unnest(['before', 'after']) AS stage, class, unnest([size, resampled])::BIGINT AS n FROM methods
)"""
