"""Distribution drift from a baseline, measured by the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import double_literal, quoted, text_literal
from riskloom.operators.ordered import running_totals
from riskloom.operators.quantiles import present_values
from riskloom.operators.skew import join_lookup
from riskloom.workspace import materialize

BINS = 10
# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
MIN_BIN_PROPORTION = 0.0001


def population_stability(
    df: DataFrame,
    period: str,
    in_baseline: Column,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
) -> DataFrame:
    """Compute ``psi``, row count ``n`` and ``unseen_n`` (rows in bins absent from the baseline) per period and column.

    Numeric columns are binned at the baseline's exact deciles, upper bound inclusive. Each category gets its own bin,
    as does null. The result is empty if there are no baseline rows. ``df`` is scanned three times.
    """
    boundaries = _compute_decile_boundaries(df.filter(in_baseline), numeric_columns)
    bin_exprs = {name: quoted(name) for name in categorical_columns}
    for name in numeric_columns:
        bin_exprs[name] = " + ".join(
            f"INT({quoted(name)} > {double_literal(boundary)})"
            for boundary in boundaries.get(name, [None])
        )
    bin_structs = ", ".join(
        f"struct({text_literal(name)} AS column_name, STRING({bin_exprs[name]}) AS bin)"
        for name in bin_exprs
    )
    period_counts = materialize(
        df.groupBy(period).agg(
            F.count("*").alias("n"), F.count_if(in_baseline).alias("baseline_n")
        )
    )
    baseline_count = period_counts.selectExpr("nvl(sum(baseline_n), 0)").first()[0]
    bin_counts = (
        df.select(
            period,
            in_baseline.alias("in_baseline"),
            F.expr(f"inline(array({bin_structs}))"),
        )
        .groupBy(period, "column_name", "bin")
        .agg(F.count("*").alias("in_bin"), F.count_if("in_baseline").alias("expected"))
        .withColumn(
            "expected", F.sum("expected").over(Window.partitionBy("column_name", "bin"))
        )
        .withColumn(
            "q",
            F.greatest(
                F.col("expected") / max(baseline_count, 1), F.lit(MIN_BIN_PROPORTION)
            ),
        )
        .filter(F.lit(baseline_count > 0))
    )
    bin_counts = materialize(
        join_lookup(bin_counts, period_counts, [period], spread_by="bin")
    )

    def compute_psi_term(proportion: Column) -> Column:
        return (proportion - F.col("q")) * F.log(proportion / F.col("q"))

    # Start from the PSI of an empty period and adjust for populated bins to avoid a cross join of periods and bins.
    empty_bin_term = compute_psi_term(F.lit(MIN_BIN_PROPORTION))
    all_bins = bin_counts.select("column_name", "bin", "q").distinct()
    empty_period_psi = all_bins.groupBy("column_name").agg(
        F.sum(empty_bin_term).alias("start")
    )
    observed_term = compute_psi_term(
        F.greatest(F.col("in_bin") / F.col("n"), F.lit(MIN_BIN_PROPORTION))
    )
    return (
        bin_counts.groupBy(period, "column_name", "n")
        .agg(
            F.expr("sum(IF(expected = 0, in_bin, 0)) AS unseen_n"),
            F.sum(observed_term - empty_bin_term).alias("change"),
        )
        .join(empty_period_psi, "column_name")
        .select(
            period,
            "column_name",
            "n",
            "unseen_n",
            F.expr("greatest(start + change, 0D) AS psi"),
        )
    )


def _compute_decile_boundaries(
    baseline: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Return the nine exact deciles of each column, using the nearest-rank method."""
    value_counts = materialize(
        present_values(baseline, list(columns)).groupBy("column_name", "value").count()
    )
    cumulative_counts = running_totals(
        value_counts,
        ["column_name"],
        "value",
        at_most={"reached": "count"},
        overall={"size": "count"},
    )
    deciles_sql = ", ".join(
        f"min(IF(reached * {BINS} >= {decile} * size, value, NULL))"
        for decile in range(1, BINS)
    )
    return dict(
        cumulative_counts.groupBy("column_name")
        .agg(F.expr(f"array({deciles_sql})"))
        .collect()
    )
