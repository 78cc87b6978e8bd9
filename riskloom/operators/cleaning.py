"""Deduplication and missing-value handling. Null and NaN both count as missing; ``row_id`` defines ingestion order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions import cells
from riskloom.functions.addresses import address_from_text
from riskloom.functions.sql_text import quoted
from riskloom.operators.coercion import coerce_types
from riskloom.operators.geo import CountryIndex, with_address_integer
from riskloom.operators.quantiles import describe_numbers
from riskloom.operators.skew import find_hot_keys, with_key_totals
from riskloom.operators.summaries import describe_text, missing_counts, value_columns
from riskloom.schemas import LABEL, ROW_ID, ColumnTypes
from riskloom.workspace import run_in_parallel, materialize

UNKNOWN_TEXT = "Unknown"


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {
            name: cells.nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def deduplicate_rows(
    df: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first ingested row for each key, which defaults to all value columns.

    Missing values compare equal. Partial aggregation before the shuffle reduces even a hot key to one row per task.
    """
    return _keep_first_per_key(nans_to_nulls(df), key_columns or value_columns(df))


def clean_rows(df: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Drop duplicates and, unless ``keep_incomplete`` is set, rows with missing values."""
    return (
        deduplicate_rows(df)
        if keep_incomplete
        else _keep_first_per_key(df.dropna(), value_columns(df))
    )


def clean_purchases(
    purchases: DataFrame,
    country_index: CountryIndex | None = None,
    keep_incomplete: bool = False,
) -> DataFrame:
    """Clean typed purchases and add ``ip_int``, plus ``country`` if an index is given."""
    cleaned_df = with_address_integer(clean_rows(purchases, keep_incomplete))
    return country_index.locate(cleaned_df) if country_index else cleaned_df


def parse_dotted_addresses(
    records: DataFrame, address_column: str = "ip_address"
) -> DataFrame:
    """Convert dotted-decimal IP strings to numbers so that type coercion does not turn them into nulls."""
    return records.withColumn(
        address_column,
        F.coalesce(cells.number(address_column), address_from_text(address_column)),
    )


def handle_missing(
    df: DataFrame, strategy: str = "drop", constants: Mapping[str, object] | None = None
) -> DataFrame:
    """Either ``'drop'`` incomplete rows or ``'fill'`` their missing values (see :func:`fill_missing`)."""
    if strategy == "drop":
        return df.dropna()
    if strategy == "fill":
        return fill_missing(df, constants)
    raise ValueError(f"Unknown strategy {strategy!r}; expected 'drop' or 'fill'.")


def fill_missing(
    df: DataFrame, constants: Mapping[str, object] | None = None
) -> DataFrame:
    """Impute missing values with a given constant, or else the exact median (numeric columns) or mode (other columns).

    Ties for the mode resolve to the smallest value. An integer column imputed with its median becomes double. All-null
    columns stay null, except string columns, which are filled with ``'Unknown'``.
    """
    df = nans_to_nulls(df)
    types = {field.name: field.dataType for field in df.schema}
    fill_values = {
        name: F.lit(value) for name, value in (constants or {}).items() if name in types
    }
    columns_to_impute = [
        name
        for name, null_count in missing_counts(df).collect()
        if null_count and name not in fill_values
    ]
    numeric_columns = [
        name for name in columns_to_impute if isinstance(types[name], NumericType)
    ]
    other_columns = [name for name in columns_to_impute if name not in numeric_columns]

    def collect_stat(describe, columns: list[str], statistic: str) -> dict:
        return (
            dict(describe(df, columns).select("column_name", statistic).collect())
            if columns
            else {}
        )

    medians, modes = run_in_parallel(
        df.sparkSession,
        [
            lambda: collect_stat(describe_numbers, numeric_columns, "median"),
            lambda: collect_stat(describe_text, other_columns, "top_value"),
        ],
    )
    fill_values |= {name: F.lit(median) for name, median in medians.items()}
    fill_values |= {
        name: F.lit(modes.get(name, UNKNOWN_TEXT)).try_cast(types[name])
        for name in other_columns
    }
    return df.withColumns(
        {name: F.coalesce(name, fill_value) for name, fill_value in fill_values.items()}
    )


def audit_cleaning(records: DataFrame, types: ColumnTypes) -> DataFrame:
    """Report the cleaning outcome of each raw record: ``bad_label``, ``repeat``, ``incomplete`` or ``kept``.

    For duplicates, ``first_row_id`` is the first row with the same typed values. ``null_cells`` counts non-label nulls.
    """
    columns = list(types)
    typed_df = materialize(coerce_types(records.select(ROW_ID, *columns), types))
    (hot_keys,) = find_hot_keys(typed_df, columns)
    annotated_df = with_key_totals(typed_df, hot_keys, {"first_row_id": F.min(ROW_ID)})
    null_count = F.expr(
        " + ".join(f"INT({quoted(name)} IS NULL)" for name in columns if name != LABEL)
    )
    outcome = (
        F.when(F.col(LABEL).isNull(), "bad_label")
        .when(F.col("first_row_id") < F.col(ROW_ID), "repeat")
        .when(null_count > 0, "incomplete")
        .otherwise("kept")
    )
    return annotated_df.select(
        ROW_ID,
        outcome.alias("fate"),
        F.when(outcome == "repeat", F.col("first_row_id")).alias("first_row_id"),
        null_count.alias("null_cells"),
    )


def _keep_first_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    non_key_columns = [name for name in value_columns(df) if name not in key_columns]
    deduplicated_df = df.groupBy(*key_columns).agg(
        F.min(ROW_ID).alias(ROW_ID),
        *[F.min_by(name, ROW_ID).alias(name) for name in non_key_columns],
    )
    return deduplicated_df.selectExpr(*map(quoted, df.columns))
