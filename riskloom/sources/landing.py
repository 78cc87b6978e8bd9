"""Parse records from raw CSV files whose column layout varies from file to file.

Spark's CSV reader applies one header to all files and cannot distinguish missing fields from empty ones, so this module
parses a DataFrame of lines: ``line_id`` (increasing within a file), ``file_name`` and ``line``. The first non-blank
line of each file is its header. A multiline record counts as one line.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted
from riskloom.operators.coercion import MALFORMED, ValidationResult, validate_records
from riskloom.operators.skew import join_lookup
from riskloom.schemas import (
    CARD_COMPONENTS,
    CARD_VALUE_TYPES,
    IP_RANGES_SCHEMA,
    PURCHASE_VALUE_TYPES,
    ROW_ID,
    ColumnTypes,
)

# Matches one field and its trailing comma. The field is either quoted (with embedded quotes doubled) or unquoted.
CELL_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'


@dataclass(frozen=True)
class Layout:
    """A dataset's column types and the corresponding CSV header names, in the same order."""

    types: ColumnTypes
    header_names: Sequence[str]


LAYOUTS: Mapping[str, Layout] = {
    "purchases": Layout(PURCHASE_VALUE_TYPES, tuple(PURCHASE_VALUE_TYPES)),
    "cards": Layout(
        CARD_VALUE_TYPES, ("Time", *map(str.upper, CARD_COMPONENTS), "Amount", "Class")
    ),
    "ranges": Layout(IP_RANGES_SCHEMA, tuple(IP_RANGES_SCHEMA)),
}


def parse_lines(
    lines_df: DataFrame, layout: Layout, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each data line into string columns matched by header name, using ``line_id`` as ``row_id``.

    Unknown columns are ignored. Missing columns are null, or raise an error if ``required``. Lines with the wrong
    number of fields are flagged as malformed.
    """

    def get_column_index(name: str, header_name: str) -> Column:
        index = F.array_position("_names", header_name).cast("int") - 1
        missing_column_error = F.raise_error(
            F.concat("file_name", F.lit(f" lacks the column {header_name}."))
        )
        return (
            F.when(index >= 0, index).otherwise(missing_column_error)
            if name in required
            else index
        )

    indices = F.array(*map(get_column_index, layout.types, layout.header_names))
    headers_df = _extract_headers(lines_df).select(
        "file_name", "_header_id", "_width", indices.alias("_positions")
    )
    data_lines_df = (
        join_lookup(
            lines_df.filter(~_is_blank()),
            headers_df,
            ["file_name"],
            spread_by="line_id",
        )
        .filter("line_id > _header_id")
        .withColumn("_cells", _split_cells("line"))
    )
    parsed_df = data_lines_df.withColumns(
        {
            name: F.expr(f"get(_cells, _positions[{i}])")
            for i, name in enumerate(layout.types)
        }
    )
    return parsed_df.selectExpr(
        f"line_id AS {ROW_ID}",
        "file_name",
        "line AS record",
        f"IF(size(_cells) != _width, '{MALFORMED}', NULL) AS reason",
        *[f"{_unquote_sql(quoted(name))} AS {quoted(name)}" for name in layout.types],
    )


def load_lines(
    lines_df: DataFrame, dataset: str, strict: bool = False
) -> ValidationResult:
    """Parse and cast the lines of one dataset, quarantining malformed lines and records with invalid labels."""
    layout = LAYOUTS[dataset]
    dataset_lines_df = lines_df.filter(F.col("dataset") == dataset)
    return validate_records(parse_lines(dataset_lines_df, layout), layout.types, strict)


def check_files(lines_df: DataFrame) -> DataFrame:
    """Count missing and extra columns, and blank, malformed and well-formed lines, per ``dataset`` and file."""
    expected_names = F.array().cast("array<string>")
    for dataset, layout in LAYOUTS.items():
        expected_names = F.when(
            F.col("dataset") == dataset, F.lit(list(layout.header_names))
        ).otherwise(expected_names)
    headers_df = _extract_headers(lines_df, "dataset").select(
        "file_name",
        "_header_id",
        "_width",
        F.size(F.array_intersect("_names", expected_names)).alias("_known"),
    )
    field_count = F.when(
        ~_is_blank() & (F.col("line_id") > F.col("_header_id")),
        F.size(_split_cells("line")),
    )
    matched_count = F.zeroifnull(F.max("_known"))
    return (
        join_lookup(lines_df, headers_df, ["file_name"], "left", spread_by="line_id")
        .withColumn("_fits", field_count == F.col("_width"))
        .groupBy("dataset", "file_name")
        .agg(
            (F.size(expected_names) - matched_count).alias("absent_columns"),
            (F.zeroifnull(F.max("_width")) - matched_count).alias("extra_columns"),
            F.count_if(_is_blank()).alias("blank_lines"),
            F.count_if(~F.col("_fits")).alias("malformed_lines"),
            F.count_if("_fits").alias("records"),
        )
    )


def _extract_headers(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        lines_df.filter(~_is_blank())
        .groupBy("file_name", *group_cols)
        .agg(
            F.min("line_id").alias("_header_id"),
            F.min_by("line", "line_id").alias("_header"),
        )
        .withColumn("_cells", _split_cells("_header"))
        .withColumns(
            {
                "_width": F.size("_cells"),
                "_names": F.expr(f"transform(_cells, cell -> {_unquote_sql('cell')})"),
            }
        )
    )


def _is_blank() -> Column:
    return F.col("line").isNull() | (F.col("line") == "")


def _split_cells(line_col: str) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(line_col, F.lit(",")), F.lit(CELL_PATTERN), 1
    )
    return F.when(F.col(line_col).contains('"'), quote_aware_split).otherwise(
        F.split(line_col, ",")
    )


def _unquote_sql(field_sql: str) -> str:
    unquoted_sql = (
        f"""replace(substr({field_sql}, 2, length({field_sql}) - 2), '""', '"')"""
    )
    return f"""IF(startswith({field_sql}, '"'), {unquoted_sql}, {field_sql})"""
