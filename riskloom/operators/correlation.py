"""Single-pass Pearson correlations over pairwise-complete rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted
from riskloom.kernels.moments import PAIR_MOMENTS_SCHEMA, pair_moments
from riskloom.operators.quantiles import present_values
from riskloom.schemas import LABEL
from riskloom.sources.tables import create_local_dataframe


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the pairwise-complete row count ``n`` and the ``correlation`` for each pair of ``columns``.

    The correlation is null if either column is constant on those rows. Each partition is reduced by matrix products,
    which is far cheaper than one aggregate per pair, and the partial moments are merged around the global means.
    """
    numeric_df = df.selectExpr(*[f"DOUBLE({quoted(name)})" for name in columns])
    pair_window = Window.partitionBy("a", "b")
    mean_offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    coefficient = F.expr(
        "try_divide(sum(products + n * offset_a * offset_b), "
        "sqrt(sum(squares_a + n * offset_a * offset_a)) * sqrt(sum(squares_b + n * offset_b * offset_b)))"
    )
    both_have_variance = F.expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)")
    correlations = (
        numeric_df.mapInArrow(pair_moments, PAIR_MOMENTS_SCHEMA)
        .withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            F.when(both_have_variance, coefficient).alias("correlation"),
        )
    )
    pairs = create_local_dataframe(
        df.sparkSession,
        [
            (a, b, columns[a], columns[b])
            for a, b in combinations(range(len(columns)), 2)
        ],
        {"a": "bigint", "b": "bigint", "column_a": "string", "column_b": "string"},
    )
    return pairs.join(F.broadcast(correlations), ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "nvl(n, 0) AS n",
        "correlation / greatest(abs(correlation), 1) AS correlation",
    )


def top_label_correlations(
    df: DataFrame, columns: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` columns by absolute label correlation (``strength``), breaking ties by column order."""
    label = F.col(LABEL).cast("double")
    coefficient = F.try_divide(
        F.covar_pop("value", label), F.stddev_pop("value") * F.stddev_pop(label)
    )
    return (
        present_values(df, columns, [LABEL])
        .groupBy("column_name")
        .agg(
            F.when(F.min("value") < F.max("value"), F.abs(coefficient)).alias(
                "strength"
            )
        )
        .filter(F.col("strength").isNotNull())
        .orderBy(
            F.desc("strength"),
            F.array_position(F.lit(list(columns)), F.col("column_name")),
        )
        .limit(top_n)
    )
