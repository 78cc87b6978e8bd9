"""DuckDB reference SQL for the shared derived datasets. The queries favour readability over performance."""

from riskloom.schemas import (
    CARD_VALUE_TYPES,
    PURCHASE_MODEL_SCHEMA,
    PURCHASE_VALUE_TYPES,
    ColumnTypes,
)


def nan_to_null(column: str) -> str:
    """Build a SQL expression that replaces NaN with null in a double column."""
    return f"if(isnan({column}), NULL, {column})"


def nan_to_null_columns(schema: ColumnTypes) -> str:
    """Build a select list of the schema's columns, replacing NaN with null."""
    return ", ".join(
        f"{nan_to_null(name)} AS {name}" if dtype == "double" else name
        for name, dtype in schema.items()
    )


def clean_rows_sql(source: str, schema: ColumnTypes) -> str:
    """Build a query that drops ``source`` rows with missing values and deduplicates, keeping the lowest row id."""
    return f"""
SELECT min(row_id) AS row_id, {", ".join(schema)}
FROM (SELECT row_id, {nan_to_null_columns(schema)} FROM {source})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in schema)}
GROUP BY ALL"""


def seconds_between(start: str, end: str) -> str:
    """Build a SQL expression for the fractional seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


EFFECTIVE_IP_RANGES = """
SELECT lower_bound_ip_address AS lo, upper_bound_ip_address AS hi, country
FROM {ranges}
WHERE NOT isnan(lower_bound_ip_address) AND NOT isnan(upper_bound_ip_address)
QUALIFY row_number() OVER (PARTITION BY lo ORDER BY hi DESC, country DESC NULLS LAST) = 1"""


def geolocate_sql(purchases: str, ranges: str = "ip_ranges") -> str:
    """Build a query that adds ``ip_int`` and ``country`` to the purchases."""
    return f"""
SELECT p.*, CASE WHEN p.ip_int <= r.hi THEN r.country ELSE 'Unknown' END AS country
FROM (SELECT *, TRY_CAST(trunc(ip_address) AS BIGINT) AS ip_int FROM {purchases}) p
ASOF LEFT JOIN ({EFFECTIVE_IP_RANGES.format(ranges=ranges)}) r ON p.ip_int::DOUBLE >= r.lo"""


def engineer_features_sql(purchases: str) -> str:
    """Build a query that adds time and velocity features to the purchases."""
    span_seconds = seconds_between(
        "min(purchase_time) OVER same_user", "max(purchase_time) OVER same_user"
    )
    return f"""
SELECT *,
    hour(purchase_time)::INT AS hour_of_day,
    (isodow(purchase_time) - 1)::INT AS day_of_week,
    greatest(coalesce({seconds_between("signup_time", "purchase_time")}, 0), 0) AS time_since_signup,
    CASE WHEN user_id IS NOT NULL THEN count(*) OVER same_user END AS user_tx_count,
    CASE WHEN device_id IS NOT NULL THEN count(*) OVER (PARTITION BY device_id) END AS device_tx_count,
    CASE WHEN user_id IS NOT NULL AND count(purchase_time) OVER same_user > 0
        THEN count(*) OVER same_user / greatest({span_seconds} / 86400, 1) END AS user_tx_velocity
FROM {purchases}
WINDOW same_user AS (PARTITION BY user_id)"""


DISTINCT_PURCHASES = clean_rows_sql("purchases", PURCHASE_VALUE_TYPES)
CARD_CLEAN = clean_rows_sql("card_payments", CARD_VALUE_TYPES)
PURCHASE_CLEAN = geolocate_sql(f"({DISTINCT_PURCHASES})")
PURCHASE_FEATURES = f"SELECT {', '.join(PURCHASE_MODEL_SCHEMA)} FROM ({engineer_features_sql(f'({PURCHASE_CLEAN})')})"
