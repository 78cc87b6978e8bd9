"""Lossless reads and writes of the CSV tables exchanged between jobs. All files have a header row."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import cells
from riskloom.schemas import ColumnTypes
from riskloom.sources.files import require_safe_overwrite
from riskloom.sources.tables import require_columns
from riskloom.workspace import run_in_parallel

# Escape embedded quotes by doubling them, treat backslashes as literals and preserve surrounding whitespace.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV, overwriting any previous output. NaN is written as an empty field."""
    require_safe_overwrite(rows.sparkSession, path)
    conversions = {
        name: cells.nan_to_null(name)
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    conversions |= {
        name: F.col(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    rows.withColumns(conversions).write.mode("overwrite").options(
        maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS
    ).csv(path)


def write_csv_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write the tables in parallel, each to a subfolder of ``folder`` named after the table."""
    spark = next(iter(tables.values())).sparkSession
    run_in_parallel(
        spark,
        [partial(write_csv, df, f"{folder}/{name}") for name, df in tables.items()],
    )


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header and line ending (LF or CRLF) as strings. Fail fast on any mismatch."""
    reader = spark.read.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    )
    lf_df = reader.csv(path)
    return (
        reader.csv(path, lineSep="\r\n")
        if "".join(lf_df.columns).endswith("\r")
        else lf_df
    )


def read_csv(spark: SparkSession, path: str, column_types: ColumnTypes) -> DataFrame:
    """Read a CSV table and cast it to ``column_types``, matching columns by header name.

    Extra columns are ignored and missing columns raise an error. Missing-value markers are converted to null.
    """
    raw_df = read_csv_as_strings(spark, path)
    require_columns(raw_df, column_types, f"The table at {path}")
    return raw_df.select(
        [cells.text(name).cast(dtype) for name, dtype in column_types.items()]
    ).toDF(*column_types)
