"""DuckDB reference SQL for :mod:`riskloom.plans.cleaning`."""

from riskloom.plans.datasets_sql import (
    EFFECTIVE_IP_RANGES,
    geolocate_sql,
    nan_to_null_columns,
    nan_to_null,
)
from riskloom.plans.ingest_sql import TYPED_FEED, parse_number_sql
from riskloom.schemas import LABEL, PURCHASE_VALUE_TYPES

_VALUE_COLUMNS = ", ".join(PURCHASE_VALUE_TYPES)
_PURCHASES = (
    f"(SELECT row_id, {nan_to_null_columns(PURCHASE_VALUE_TYPES)} FROM purchases)"
)


def _mode_sql(column: str) -> str:
    return f"(SELECT {column} FROM present WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


CLEANING_AUDIT = f"""
SELECT row_id,
    CASE WHEN class IS NULL THEN 'bad_label' WHEN first_id < row_id THEN 'repeat'
        WHEN null_cells > 0 THEN 'incomplete' ELSE 'kept' END AS fate,
    CASE WHEN fate = 'repeat' THEN first_id END AS first_row_id,
    null_cells
FROM (
    SELECT *, min(row_id) OVER (PARTITION BY {_VALUE_COLUMNS}) AS first_id,
        {" + ".join(f"({name} IS NULL)::INT" for name in PURCHASE_VALUE_TYPES if name != LABEL)} AS null_cells
    FROM ({TYPED_FEED})
)"""

FIRST_PURCHASE_PER_DEVICE = f"SELECT * FROM {_PURCHASES} QUALIFY row_id = min(row_id) OVER (PARTITION BY device_id)"

PURCHASE_DROP_REPEATS = f"SELECT * FROM {_PURCHASES} QUALIFY row_id = min(row_id) OVER (PARTITION BY {_VALUE_COLUMNS})"

PURCHASE_DROP_MISSING = f"SELECT * FROM {_PURCHASES} WHERE COLUMNS(*) IS NOT NULL"

PURCHASE_FILL_MISSING = f"""
WITH present AS {_PURCHASES}
SELECT row_id,
    coalesce(user_id, -1) AS user_id,
    coalesce(signup_time, {_mode_sql("signup_time")}) AS signup_time,
    coalesce(purchase_time, {_mode_sql("purchase_time")}) AS purchase_time,
    coalesce(purchase_value, (SELECT median(purchase_value) FROM present)) AS purchase_value,
    coalesce(device_id, 'Unknown') AS device_id,
    coalesce(source, {_mode_sql("source")}, 'Unknown') AS source,
    coalesce(browser, {_mode_sql("browser")}, 'Unknown') AS browser,
    coalesce(sex, {_mode_sql("sex")}, 'Unknown') AS sex,
    coalesce(age, (SELECT median(age) FROM present)) AS age,
    coalesce(ip_address, (SELECT median(ip_address) FROM present)) AS ip_address,
    class
FROM present"""

IP_TEXT_TO_INTEGER = rf"""
SELECT row_id, ip_address,
    CASE WHEN regexp_full_match(ip_address, ' *[+-]?[0-9]+(\.[+-]?[0-9]+){{3}} *')
        THEN TRY_CAST(TRY(part[1] * 16777216 + part[2] * 65536 + part[3] * 256 + part[4]) AS BIGINT)
        ELSE TRY_CAST(trunc({parse_number_sql("ip_address")}) AS BIGINT) END AS ip_int
FROM (SELECT *, [TRY_CAST(text AS HUGEINT) FOR text IN split(trim(ip_address), '.')] AS part FROM purchase_feed)"""

IP_COUNTRY_LOOKUP = (
    f"SELECT row_id, ip_int, country FROM ({geolocate_sql('purchases')})"
)

IP_RANGE_AUDIT = f"""
WITH listed AS (
    SELECT country, count(*) AS listed,
        count(*) FILTER (lo IS NULL OR hi IS NULL) AS missing_bound, count(*) FILTER (lo > hi) AS inverted
    FROM (
        SELECT country, {nan_to_null("lower_bound_ip_address")} AS lo, {nan_to_null("upper_bound_ip_address")} AS hi
        FROM ip_ranges
    )
    GROUP BY country
), spans AS (
    SELECT country, greatest(ceil(lo), 0) AS first_address,
        least(floor(hi), ceil(lead(lo) OVER (ORDER BY lo)) - 1, 4294967295) AS last_address
    FROM ({EFFECTIVE_IP_RANGES.format(ranges="ip_ranges")})
)
SELECT listed.*, coalesce(sum(greatest(last_address - first_address + 1, 0)), 0)::BIGINT AS addresses
FROM listed LEFT JOIN spans ON listed.country IS NOT DISTINCT FROM spans.country
GROUP BY ALL"""
