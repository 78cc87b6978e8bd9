"""DuckDB SQL queries that compute the exact results of :mod:`riskloom.plans.profiling`."""

from riskloom.plans.datasets_sql import (
    CARD_CLEAN,
    DISTINCT_PURCHASES,
    PURCHASE_CLEAN,
    PURCHASE_FEATURES,
    engineer_features_sql,
    nan_to_null_columns,
)
from riskloom.schemas import (
    CARD_COMPONENTS,
    CARD_VALUE_TYPES,
    LABEL,
    PURCHASE_VALUE_TYPES,
    TIME_FEATURE_TYPES,
    VELOCITY_FEATURE_TYPES,
)

_FRAUD_COUNTS = (
    "count(*) AS n, count(*) FILTER (class = 1) AS fraud_n, avg(class) AS fraud_rate"
)

_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"

_OVERVIEW = """
SELECT 'raw' AS section, 'rows' AS item, count(*)::DOUBLE AS figure FROM raw
UNION ALL SELECT 'raw', 'repeats', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) FROM raw
UNION ALL SELECT 'clean', 'rows', count(*) FROM clean
UNION ALL SELECT 'clean', 'frauds', count(*) FILTER (class = 1) FROM clean
UNION ALL SELECT 'clean', 'fraud_rate', avg(class) FROM clean"""

_PRICES_AND_AGES = f"""
SELECT class, unnest(['purchase_value', 'age']) AS column_name, unnest([40, 30]) AS bins,
    unnest([purchase_value, age]) AS value
FROM ({DISTINCT_PURCHASES})"""

_BINS = """
SELECT *, lo + bin_no * width AS lower_edge, if(bin_no = bins - 1, hi, lo + (bin_no + 1) * width) AS upper_edge
FROM (
    SELECT column_name, bins, lo, hi, (hi - lo) / bins AS width, unnest(range(bins))::INT AS bin_no
    FROM (
        SELECT column_name, bins, if(min(value) = max(value), 0.5, 0) AS pad,
            min(value) - pad AS lo, max(value) + pad AS hi
        FROM measured GROUP BY column_name, bins
    )
)"""

_IN_BIN = "m.column_name = b.column_name AND value >= lower_edge AND (value < upper_edge OR bin_no = b.bins - 1)"

TOP_RISK_COUNTRIES = f"""
SELECT country, {_FRAUD_COUNTS}, row_number() OVER (ORDER BY avg(class) DESC, country)::INT AS risk_rank
FROM ({PURCHASE_CLEAN}) WHERE country IS NOT NULL
GROUP BY country HAVING count(*) >= 50 QUALIFY risk_rank <= 15"""

PURCHASE_PROFILE_JOB = f"""
WITH raw AS (SELECT {nan_to_null_columns(PURCHASE_VALUE_TYPES)} FROM purchases), clean AS ({DISTINCT_PURCHASES})
{_OVERVIEW}
{" ".join(f"UNION ALL SELECT 'missing', '{name}', count(*) - count({name}) FROM raw" for name in PURCHASE_VALUE_TYPES)}
UNION ALL SELECT 'source_count', source, count(*) FROM clean GROUP BY source
UNION ALL SELECT 'browser_count', browser, count(*) FROM clean GROUP BY browser
UNION ALL SELECT 'source_rate', source, avg(class) FROM clean GROUP BY source
UNION ALL SELECT 'sex_rate', sex, avg(class) FROM clean GROUP BY sex
UNION ALL SELECT 'country_rate', country, fraud_rate FROM ({TOP_RISK_COUNTRIES})"""

CARD_PROFILE_JOB = f"""
WITH raw AS (SELECT {nan_to_null_columns(CARD_VALUE_TYPES)} FROM card_payments), clean AS ({CARD_CLEAN})
{_OVERVIEW}
UNION ALL SELECT 'raw', 'missing', {" + ".join(f"count(*) - count({name})" for name in CARD_VALUE_TYPES)} FROM raw
UNION ALL
SELECT 'amount_' || class, unnest(['count', 'mean', 'std', 'min', 'max', 'q1', 'median', 'q3']),
    unnest([count(*), avg(amount), stddev_samp(amount), min(amount), max(amount)]
        || quantile_cont(amount, [0.25, 0.5, 0.75]))
FROM clean GROUP BY class
UNION ALL (
    SELECT 'correlation', name, abs(corr(value, class)) AS strength
    FROM (
        SELECT class, unnest({list(CARD_COMPONENTS)}) AS name, unnest([{", ".join(CARD_COMPONENTS)}]) AS value
        FROM clean
    )
    GROUP BY name HAVING isfinite(strength) ORDER BY strength DESC, name[2:]::INT LIMIT 10
)"""

CLASS_BALANCE = f"""
SELECT dataset, stage, class, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY dataset, stage) AS rate
FROM (
    SELECT 'purchase' AS dataset, 'raw' AS stage, class FROM purchases
    UNION ALL SELECT 'purchase', 'clean', class FROM ({DISTINCT_PURCHASES})
    UNION ALL SELECT 'card', 'raw', class FROM card_payments
    UNION ALL SELECT 'card', 'clean', class FROM ({CARD_CLEAN})
)
GROUP BY dataset, stage, class"""

_NUMERIC_SUMMARIES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, {_QUARTILES}, max(value) AS maximum
FROM (SELECT {name}::DOUBLE AS value FROM features)"""
    for name in (*TIME_FEATURE_TYPES, *VELOCITY_FEATURE_TYPES, LABEL)
)

FEATURE_SUMMARY = f"""
WITH features AS MATERIALIZED ({PURCHASE_FEATURES})
({_NUMERIC_SUMMARIES})
UNION ALL BY NAME
SELECT 'country' AS column_name, coalesce(sum(copies), 0)::BIGINT AS n, count(*) AS n_distinct,
    first(country ORDER BY copies DESC, country) AS top_value, max(copies) AS top_count
FROM (SELECT country, count(*) AS copies FROM features WHERE country IS NOT NULL GROUP BY country)"""

FRAUD_RATE_BY_SEGMENT = f"""
SELECT dimension, segment, {_FRAUD_COUNTS},
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, segment)::INT AS volume_rank,
    row_number() OVER (PARTITION BY dimension ORDER BY avg(class) DESC, segment)::INT AS risk_rank
FROM (
    SELECT class, unnest(['source', 'browser', 'hour_of_day', 'day_of_week']) AS dimension,
        unnest([source, browser, hour(purchase_time)::VARCHAR, (isodow(purchase_time) - 1)::VARCHAR]) AS segment
    FROM ({DISTINCT_PURCHASES})
)
GROUP BY dimension, segment"""

SEX_CLASS_CROSSTAB = f"""
SELECT sex, count(*) FILTER (class = 0) AS legit_n, count(*) FILTER (class = 1) AS fraud_n,
    avg(1 - class) AS legit_share, avg(class) AS fraud_share
FROM ({DISTINCT_PURCHASES}) GROUP BY sex"""

_CORRELATION_COLUMNS = [*CARD_COMPONENTS, LABEL]

CARD_CORRELATION_MATRIX = f"""
WITH names AS (SELECT unnest({_CORRELATION_COLUMNS}) AS name, unnest(range({len(_CORRELATION_COLUMNS)})) AS position),
cells AS (
    SELECT * FROM (
        SELECT row_id, unnest({_CORRELATION_COLUMNS}) AS name, unnest([{", ".join(_CORRELATION_COLUMNS)}]) AS value FROM card_payments
    ) WHERE NOT isnan(value)
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b USING (row_id) GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS n, correlation
FROM names a JOIN names b ON a.position < b.position
LEFT JOIN measured ON column_a = a.name AND column_b = b.name"""

PURCHASE_HISTOGRAMS = f"""
WITH measured AS ({_PRICES_AND_AGES})
SELECT b.column_name, bin_no, lower_edge, upper_edge, count(value) AS n
FROM ({_BINS}) b LEFT JOIN measured m ON {_IN_BIN} GROUP BY ALL"""

DENSITY_BY_CLASS = f"""
WITH measured AS (
    SELECT class, 'hours_since_signup' AS column_name, 60 AS bins, time_since_signup / 3600 AS value
    FROM ({engineer_features_sql(f"({DISTINCT_PURCHASES})")})
    UNION ALL SELECT class, 'card_time', 50, time_s FROM ({CARD_CLEAN})
), classes AS (SELECT column_name, class, count(*) AS size FROM measured GROUP BY ALL)
SELECT b.column_name AS measure, b.class, bin_no, lower_edge, count(value) AS n,
    count(value) / any_value(size * width) AS density
FROM (SELECT * FROM ({_BINS}) JOIN classes USING (column_name)) b
LEFT JOIN measured m ON m.class = b.class AND {_IN_BIN}
GROUP BY ALL"""

PURCHASE_KERNEL_DENSITY = f"""
WITH measured AS ({_PRICES_AND_AGES}), points AS (
    SELECT column_name, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
        unnest(range(200))::INT AS point_no
    FROM measured GROUP BY column_name HAVING lo < hi
)
SELECT column_name, point_no, x, avg(kernel) AS density, sum(kernel * (hi - lo) / bins) AS scaled_density
FROM (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x,
        exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())) AS kernel
    FROM points JOIN measured USING (column_name)
)
GROUP BY ALL"""

BOX_STATS_BY_CLASS = f"""
WITH measured AS (
    SELECT column_name, class, value FROM ({_PRICES_AND_AGES})
    UNION ALL SELECT 'amount', class, amount FROM ({CARD_CLEAN})
), boxes AS (
    SELECT column_name, class, {_QUARTILES}, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM measured GROUP BY column_name, class
)
SELECT column_name, class, count(*) AS n, q1, median, q3,
    least(min(value) FILTER (value BETWEEN low AND high), q1) AS whisker_low,
    greatest(max(value) FILTER (value BETWEEN low AND high), q3) AS whisker_high,
    count(*) FILTER (value < low) AS outliers_low, count(*) FILTER (value > high) AS outliers_high
FROM measured JOIN boxes USING (column_name, class)
GROUP BY column_name, class, q1, median, q3"""

APPROX_HEAVY_ENTITIES = """
SELECT entity, entity_id, count(*) AS est_count
FROM (
    SELECT unnest(['device', 'user', 'address']) AS entity,
        unnest([device_id, user_id::VARCHAR, TRY_CAST(trunc(ip_address) AS BIGINT)::VARCHAR]) AS entity_id
    FROM purchases
)
WHERE entity_id IS NOT NULL
GROUP BY entity, entity_id QUALIFY count(*) * 1000 > sum(count(*)) OVER (PARTITION BY entity)"""
