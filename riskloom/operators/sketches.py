"""Approximate statistics from fixed-size sketches, for when exact ones are too costly. Input rows are not shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.quantiles import QUARTILES, present_values
from riskloom.workspace import coalesce_to_task_slots

QUANTILE_ACCURACY = 5_000
# 2^15 HyperLogLog registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
ALL_PERIODS = "all"


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, per group and non-empty column.

    The quartiles have a rank error of about n / 5,000.
    """
    summaries = (
        present_values(coalesce_to_task_slots(df), columns, by)
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("minimum"),
            F.percentile_approx(
                "value", list(QUARTILES.values()), QUANTILE_ACCURACY
            ).alias("quartiles"),
            F.max("value").alias("maximum"),
        )
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summaries.select(*by, "column_name", "n", "minimum", *quartiles, "maximum")


def approx_distinct_by_period(
    df: DataFrame,
    period: Column,
    value_exprs: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows (``n``) and estimate the distinct non-null values of ``value_exprs`` per group and ``period``.

    An additional ``'all'`` period merges the per-period sketches, so the input is scanned only once.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, value in value_exprs.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in value_exprs
    ]
    return (
        coalesce_to_task_slots(df)
        .groupBy(*by, period.alias("period"))
        .agg(F.count("*").alias("n"), *sketches)
        .withColumn("period", F.explode(F.array("period", F.lit(ALL_PERIODS))))
        .groupBy(*by, "period")
        .agg(F.sum("n").alias("n"), *estimates)
    )


def find_heavy_hitters(
    df: DataFrame, entities: Mapping[str, Column], inverse_support: int = 1_000
) -> DataFrame:
    """Find and count each entity's values that occur in more than ``1 / inverse_support`` of its non-null rows.

    The first pass builds a bounded candidate set with no false negatives; the second pass counts the candidates.
    All entities share both passes.
    """
    values = df.select(
        *(
            value.cast("string").alias(f"_{index}")
            for index, value in enumerate(entities.values())
        )
    )

    def unpivot_entities(wide_df: DataFrame) -> DataFrame:
        return wide_df.toDF(*entities).unpivot([], None, "entity", "entity_id")

    # Nulls occupy at most one counter, regardless of their frequency.
    frequent_items = coalesce_to_task_slots(values).freqItems(
        values.columns, 1 / (inverse_support + 2)
    )
    candidates = unpivot_entities(frequent_items).select(
        "entity", F.explode("entity_id").alias("candidate")
    )
    # Non-candidate values fall into a single null group, so they still count towards the entity's total.
    counts = (
        unpivot_entities(values)
        .dropna()
        .join(
            F.broadcast(candidates.withColumn("entity_id", F.col("candidate"))),
            ["entity", "entity_id"],
            "left",
        )
        .groupBy("entity", "candidate")
        .count()
    )
    return (
        counts.withColumn("total", F.sum("count").over(Window.partitionBy("entity")))
        .filter(
            F.col("candidate").isNotNull()
            & (F.col("count") * inverse_support > F.col("total"))
        )
        .select(
            "entity",
            F.col("candidate").alias("entity_id"),
            F.col("count").alias("est_count"),
        )
    )
