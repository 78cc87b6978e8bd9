"""DuckDB reference SQL for :mod:`riskloom.plans.ingest`."""

from riskloom.functions.cells import NULL_TOKENS
from riskloom.plans.datasets_sql import (
    CARD_CLEAN,
    DISTINCT_PURCHASES,
    clean_rows_sql,
    engineer_features_sql,
    geolocate_sql,
    nan_to_null_columns,
)
from riskloom.schemas import CARD_VALUE_TYPES, LABEL, PURCHASE_VALUE_TYPES, ColumnTypes
from riskloom.sources.landing import LAYOUTS


def parse_text_sql(name: str) -> str:
    """Build an expression that replaces null tokens in a string column with null."""
    return f"CASE WHEN {name} NOT IN {NULL_TOKENS} THEN {name} END"


def parse_number_sql(name: str) -> str:
    """Build an expression that parses a string column as a finite double, or null if invalid."""
    value = _cast_if_matches(
        name, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
    )
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def cast_columns_sql(column_types: ColumnTypes) -> str:
    """Build a select list that casts string columns to the given types."""

    def cast_column(name: str, data_type: str) -> str:
        if name == LABEL:
            return f"CASE {parse_number_sql(name)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
        if data_type == "bigint":
            return _cast_if_matches(name, "[+-]?[0-9]+", "BIGINT")
        if data_type == "timestamp_ntz":
            return _cast_if_matches(
                name,
                r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
                "TIMESTAMP",
            )
        return parse_number_sql(name) if data_type == "double" else parse_text_sql(name)

    return ", ".join(
        f"{cast_column(name, data_type)} AS {name}"
        for name, data_type in column_types.items()
    )


def _cast_if_matches(name: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, ' *{pattern} *') THEN TRY_CAST(trim({name}) AS {sql_type}) END"


LINES_WITH_HEADERS = """
SELECT *, first(cells) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM (
    SELECT *, [
        CASE WHEN cell LIKE '"%' THEN replace(regexp_extract(cell, '(?s)^"(.*)"$', 1), '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM csv_lines WHERE line <> ''
)
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)"""


def landed(dataset: str) -> str:
    layout = LAYOUTS[dataset]
    select_list = ", ".join(
        f"cells[list_position(header, '{header_name}')] AS {name}"
        for name, header_name in zip(layout.types, layout.header_names, strict=True)
    )
    return f"""
SELECT line_id, file_name, {cast_columns_sql(layout.types)}
FROM (
    SELECT line_id, file_name, {select_list} FROM ({LINES_WITH_HEADERS})
    WHERE dataset = '{dataset}' AND NOT is_header AND len(cells) = len(header)
)"""


TYPED_FEED = (
    f"SELECT row_id, {cast_columns_sql(PURCHASE_VALUE_TYPES)} FROM purchase_feed"
)
CLEAN_FEED = clean_rows_sql(f"({TYPED_FEED})", PURCHASE_VALUE_TYPES)

PURCHASE_TYPE_COERCION = f"SELECT * FROM ({TYPED_FEED}) WHERE class IS NOT NULL"
PURCHASE_CSV_LOAD = f"SELECT * FROM ({landed('purchases')}) WHERE class IS NOT NULL"
CARD_CSV_LOAD = f"SELECT * FROM ({landed('cards')}) WHERE class IS NOT NULL"
IP_RANGE_CSV_LOAD = f"SELECT * EXCLUDE (file_name) FROM ({landed('ranges')})"

_EXPECTED_HEADER_CASES = " ".join(
    f"WHEN '{dataset}' THEN {list(layout.header_names)}"
    for dataset, layout in LAYOUTS.items()
)

RAW_FOLDER_CATALOG = f"""
WITH files AS (
    SELECT dataset, file_name, CASE dataset {_EXPECTED_HEADER_CASES} ELSE [] END AS expected,
        count(*) FILTER (coalesce(line, '') = '') AS blank_lines
    FROM csv_lines GROUP BY dataset, file_name
), contents AS (
    SELECT file_name, any_value(header) AS header,
        count(*) FILTER (len(cells) <> len(header)) AS malformed_lines,
        count(*) FILTER (len(cells) = len(header) AND NOT is_header) AS records
    FROM ({LINES_WITH_HEADERS}) GROUP BY file_name
)
SELECT dataset, file_name,
    len([name FOR name IN expected IF NOT list_contains(coalesce(header, []), name)])::INT AS absent_columns,
    len([name FOR name IN coalesce(header, []) IF NOT list_contains(expected, name)])::INT AS extra_columns,
    blank_lines, coalesce(malformed_lines, 0) AS malformed_lines, coalesce(records, 0) AS records
FROM files LEFT JOIN contents USING (file_name)"""

_TEXT_COLUMNS = [
    name for name, data_type in PURCHASE_VALUE_TYPES.items() if data_type == "string"
]

PROCESSED_CSV_ROUNDTRIP = f"""
SELECT * REPLACE ({", ".join(f"{parse_text_sql(name)} AS {name}" for name in _TEXT_COLUMNS)})
FROM (SELECT row_id, {nan_to_null_columns(PURCHASE_VALUE_TYPES)} FROM purchases)"""

_EXPORTED_RANGES = (
    f"(SELECT * REPLACE ({parse_text_sql('country')} AS country) FROM ip_ranges)"
)

PURCHASE_FEATURE_JOB = engineer_features_sql(
    f"({geolocate_sql(f'({CLEAN_FEED})', _EXPORTED_RANGES)})"
)

CARD_CLEAN_JOB = f"""
WITH landed AS MATERIALIZED (SELECT line_id AS row_id, * FROM ({CARD_CSV_LOAD}))
SELECT row_id AS line_id, * EXCLUDE (row_id) FROM ({clean_rows_sql("landed", CARD_VALUE_TYPES)})"""

FEATURES_LOAD_OR_BUILD = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, unnest(['derived', 'stored']) AS origin,
    count(*) AS n, count(*) FILTER (class = 1) AS frauds, coalesce(sum({price_column}), 0) AS total_value
FROM ({source_sql})"""
    for dataset, price_column, source_sql in (
        ("purchase", "purchase_value", DISTINCT_PURCHASES),
        ("card", "amount", CARD_CLEAN),
    )
)
