"""Data profiling statistics: missing values, duplicates, class balance and fraud rates by segment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions.sql_text import quoted
from riskloom.operators.ordered import with_row_number
from riskloom.operators.quantiles import QUARTILES, describe_numbers
from riskloom.schemas import LABEL, ROW_ID
from riskloom.sources.tables import create_local_dataframe

COLUMN_SUMMARY_SCHEMA = {
    "column_name": "string",
    "n": "bigint",
    **dict.fromkeys(("mean", "std", "minimum", *QUARTILES, "maximum"), "double"),
    "n_distinct": "bigint",
    "top_value": "string",
    "top_count": "bigint",
}


def value_columns(rows: DataFrame) -> list[str]:
    """Return all column names except the row id."""
    return [name for name in rows.columns if name != ROW_ID]


def missing_counts(rows: DataFrame) -> DataFrame:
    """Count nulls and NaNs, returning one (``column_name``, ``missing``) row per value column."""
    counts = [
        f"count_if({expr} IS NULL) AS {quoted(name)}"
        for name, expr in _nan_to_null_exprs(rows).items()
    ]
    return rows.selectExpr(*counts).unpivot([], None, "column_name", "missing")


def duplicate_counts(rows: DataFrame) -> DataFrame:
    """Return one row with the total row count (``rows``) and the number of duplicates of earlier rows (``repeats``)."""
    counts = rows.groupBy(
        [F.expr(expr) for expr in _nan_to_null_exprs(rows).values()]
    ).count()
    return counts.selectExpr(
        "nvl(sum(count), 0) AS rows", "nvl(sum(count - 1), 0) AS repeats"
    )


def class_balance(
    rows: DataFrame, by: Sequence[str] = (), label_col: str = LABEL
) -> DataFrame:
    """Compute each class's row count ``n`` and ``rate`` within each group, excluding unlabelled rows."""
    counts = (
        rows.filter(F.col(label_col).isNotNull())
        .groupBy(*by, label_col)
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn(
        "rate", F.col("n") / F.sum("n").over(Window.partitionBy(*by))
    )


def fraud_rates(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n``, fraud count ``fraud_n`` and ``fraud_rate``, per group or overall."""
    counts = rows.groupBy(*by).agg(
        F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("fraud_n")
    )
    return counts.withColumn("fraud_rate", F.try_divide("fraud_n", "n"))


def segment_rates(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute :func:`fraud_rates` per ``dimension`` column and ``segment`` (its value as a string) in one pass."""
    string_df = rows.select(LABEL, *[F.col(name).cast("string") for name in dimensions])
    return fraud_rates(
        string_df.unpivot(LABEL, list(dimensions), "dimension", "segment"),
        ["dimension", "segment"],
    )


def rank_segments(rates: DataFrame) -> DataFrame:
    """Add ``volume_rank`` and ``risk_rank`` within each dimension, breaking ties by ascending segment value.

    Free-text dimensions can have as many segments as rows, so both rankings share one distributed sort.
    """
    metrics = {
        "volume_rank": F.col("n").cast("double"),
        "risk_rank": F.col("fraud_rate"),
    }
    unpivoted = rates.withColumns(metrics).unpivot(
        rates.columns, list(metrics), "ranking", "figure"
    )
    ranked = with_row_number(
        unpivoted, "place", ["dimension", "ranking"], [F.desc("figure"), "segment"]
    )
    ranks = [
        F.max(F.when(F.col("ranking") == name, F.col("place"))).cast("int").alias(name)
        for name in metrics
    ]
    return ranked.groupBy(*rates.columns).agg(*ranks)


def top_by_fraud_rate(
    rows: DataFrame, column: str, min_rows: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` non-null values of a column by fraud rate, among those with at least ``min_rows`` rows."""
    eligible = fraud_rates(rows.filter(F.col(column).isNotNull()), [column]).filter(
        F.col("n") >= min_rows
    )
    return top_ranked(eligible, [F.desc("fraud_rate"), column], top_n, "risk_rank")


def top_ranked(
    rows: DataFrame, order_by: Sequence[Column | str], top_n: int, rank_col: str
) -> DataFrame:
    """Return the first ``top_n`` rows sorted by ``order_by``, with a 1-based rank in ``rank_col``."""
    return (
        rows.orderBy(*order_by)
        .limit(top_n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def label_crosstab(rows: DataFrame, column: str) -> DataFrame:
    """Compute the counts and proportions of legitimate and fraudulent rows for each value of ``column``."""
    return fraud_rates(rows, [column]).selectExpr(
        quoted(column),
        "n - fraud_n AS legit_n",
        "fraud_n",
        "(n - fraud_n) / n AS legit_share",
        "fraud_rate AS fraud_share",
    )


def describe_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_distinct`` and the mode as a string (the smallest on a tie) for each non-empty column."""
    string_df = rows.select([F.col(name).cast("string") for name in columns])
    values = string_df.unpivot([], None, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    value_counts = values.groupBy("column_name", "value").count()
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("n"),
        F.count("*").alias("n_distinct"),
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
        F.max("count").alias("top_count"),
    )


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``COLUMN_SUMMARY_SCHEMA`` row per column: moments and quartiles if numeric, otherwise the mode."""
    numeric_cols = [
        name for name in columns if isinstance(rows.schema[name].dataType, NumericType)
    ]
    text_cols = [name for name in columns if name not in numeric_cols]
    defaults = [
        {"column_name": name, "n": 0, "n_distinct": 0 if name in text_cols else None}
        for name in columns
    ]
    summary = create_local_dataframe(
        rows.sparkSession,
        [map(row.get, COLUMN_SUMMARY_SCHEMA) for row in defaults],
        COLUMN_SUMMARY_SCHEMA,
    )
    for describe, subset in (
        (describe_numbers, numeric_cols),
        (describe_text, text_cols),
    ):
        if subset:
            summary = summary.unionByName(
                describe(rows, subset), allowMissingColumns=True
            )
    aggregates = [
        F.max(name).alias(name)
        for name in COLUMN_SUMMARY_SCHEMA
        if name != "column_name"
    ]
    return summary.groupBy("column_name").agg(*aggregates)


def _nan_to_null_exprs(rows: DataFrame) -> Mapping[str, str]:
    return {
        name: (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("float", "double")
            else quoted(name)
        )
        for name, dtype in rows.dtypes
        if name != ROW_ID
    }
