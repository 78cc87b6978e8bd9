"""Classification metrics for predictions (``label``, ``prediction``, ``score``) by group, such as model, fold or month.

AUC values are exact. Rows are aggregated by score first, and the counts above each threshold come from distributed
running totals, so no group is ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import cells
from riskloom.operators.ordered import (
    quantile_boundaries,
    running_totals,
    with_slice_id,
)
from riskloom.operators.skew import join_lookup
from riskloom.workspace import materialize, coalesce_to_task_slots

# Maps each confusion matrix outcome to its (label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRICS = ("auc_pr", "f1", "precision", "recall", "roc_auc", *OUTCOMES)
FOLD_METRICS = ("auc_pr", "f1", "roc_auc")
FRAUD_SCORE_BINS = 4_096


def settled(predictions: DataFrame) -> DataFrame:
    """Return the labelled rows, filling missing scores with the prediction."""
    score = (
        cells.nan_to_null("score") if "score" in predictions.columns else F.lit(None)
    )
    labelled_df = predictions.filter(F.col("label").isNotNull())
    return labelled_df.withColumn(
        "score", F.coalesce(score, F.col("prediction").cast("double"))
    )


def has_outcome(outcome: str) -> Column:
    """Return a predicate matching rows with the given outcome, a key of ``OUTCOMES``."""
    label, prediction = OUTCOMES[outcome]
    return F.expr(f"label = {label} AND prediction = {prediction}")


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count the four confusion matrix outcomes."""
    return [F.count_if(has_outcome(outcome)).alias(outcome) for outcome in OUTCOMES]


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` of the fraud class to outcome counts; a zero denominator gives 0."""
    ratios = {
        "precision": "tp, tp + fp",
        "recall": "tp, tp + fn",
        "f1": "2 * tp, 2 * tp + fp + fn",
    }
    return counts.withColumns(
        {
            name: F.expr(f"nvl(try_divide({ratio}), 0D)")
            for name, ratio in ratios.items()
        }
    )


def confusion_table(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 for each group."""
    return with_precision_recall(
        settled(predictions).groupBy(*group_by).agg(*outcome_counts())
    )


def confusion_cells(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Unpivot outcome counts to one row per confusion matrix cell: ``label``, ``prediction`` and ``n``."""
    stack_args = ", ".join(
        f"{label}, {prediction}, {outcome}"
        for outcome, (label, prediction) in OUTCOMES.items()
    )
    return counts.select(
        *group_by,
        F.expr(f"stack({len(OUTCOMES)}, {stack_args}) AS (label, prediction, n)"),
    )


def threshold_table(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return class counts for each group and distinct ``score``, using that score as the decision threshold.

    ``frauds`` and ``legit`` count the rows with exactly that score, ``flagged_frauds`` and ``flagged_legit`` those
    with at least that score, and ``all_frauds`` and ``all_legit`` the whole group.
    """
    score_counts = materialize(
        _aggregate_by_score(settled(predictions), group_by, "score")
    )
    return running_totals(
        score_counts,
        group_by,
        "score",
        at_least={"flagged_frauds": "frauds", "flagged_legit": "legit"},
        overall={"all_frauds": "frauds", "all_legit": "legit"},
    )


def evaluate(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the row counts ``n``, ``frauds`` and ``legit``, and all ``METRICS`` for each group.

    ``auc_pr`` is non-interpolated average precision, and is 0 for groups without fraud. ``roc_auc`` gives tied scores
    half credit and is null if either class is absent.
    """
    return _summarise_thresholds(threshold_table(predictions, group_by), group_by)


def approx_evaluate(
    predictions: DataFrame, group_by: Sequence[str], spread_by: str = "score"
) -> DataFrame:
    """Approximate :func:`evaluate`, with both AUCs within 0.005, using two scans that shuffle only bin counts.

    Bin boundaries are quantiles of each group's fraud scores, and a score on a boundary gets its own bin. Ranking is
    only lost within bins holding a tiny fraction of the frauds, regardless of class imbalance or tied scores.
    """
    scored_df = settled(predictions)
    fraud_df = coalesce_to_task_slots(scored_df.filter("label = 1"))
    boundaries_df = fraud_df.groupBy(*group_by).agg(
        quantile_boundaries("score", FRAUD_SCORE_BINS).alias("cuts")
    )
    joined_df = join_lookup(
        scored_df, boundaries_df, group_by, "left", spread_by=spread_by
    )
    bin_counts = _aggregate_by_score(
        with_slice_id(joined_df, "bin", "score", "cuts", FRAUD_SCORE_BINS - 1),
        group_by,
        "bin",
    )
    descending_window = Window.partitionBy(*group_by).orderBy(F.desc("bin"))
    flagged_counts = {
        f"flagged_{name}": F.sum(name).over(descending_window)
        for name in ("frauds", "legit")
    }
    return _summarise_thresholds(bin_counts.withColumns(flagged_counts), group_by)


def precision_recall_curve(
    predictions: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return precision and recall at every threshold of each group, plus an end point with a null threshold."""
    point = (
        "struct(score AS threshold, flagged_frauds AS tp, flagged_legit AS fp, "
        "flagged_frauds / (flagged_frauds + flagged_legit) AS precision, "
        "nvl(try_divide(flagged_frauds, all_frauds), 1D) AS recall)"
    )
    end_point = "struct(DOUBLE(NULL) AS threshold, 0L AS tp, 0L AS fp, 1D AS precision, 0D AS recall)"
    is_top_score = "flagged_frauds = frauds AND flagged_legit = legit"
    points = F.expr(f"IF({is_top_score}, array({point}, {end_point}), array({point}))")
    return threshold_table(predictions, group_by).select(*group_by, F.inline(points))


def with_selection(
    comparison: DataFrame, model_column: str = "model_name"
) -> DataFrame:
    """Add a ``selected`` flag for the model with the highest ``auc_pr``, breaking ties by the name that sorts last."""
    comparison = materialize(comparison)
    # Round so that floating-point summation order cannot decide between equal AUCs.
    best_model = comparison.agg(
        F.max_by(model_column, F.struct(F.round("auc_pr", 12), model_column))
    ).scalar()
    return comparison.withColumn("selected", F.col(model_column) == best_model)


def summarise_folds(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Summarise each of ``FOLD_METRICS`` by group: non-null values in ``fold`` order, their mean and population std."""
    fold_metrics = evaluate(predictions, [*group_by, "fold"]).unpivot(
        [*group_by, "fold", "n"], list(FOLD_METRICS), "metric", "value"
    )
    non_null_score = F.when(F.col("value").isNotNull(), F.struct("fold", "value"))
    return fold_metrics.groupBy(*group_by, "metric").agg(
        F.sum("n").alias("n"),
        F.count("value").cast("int").alias("n_folds"),
        F.sort_array(F.collect_list(non_null_score))["value"].alias("fold_scores"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
    )


def _aggregate_by_score(
    scored_df: DataFrame, group_by: Sequence[str], score_column: str
) -> DataFrame:
    counts = scored_df.groupBy(*group_by, score_column).agg(*outcome_counts())
    return counts.withColumns({"frauds": F.expr("tp + fn"), "legit": F.expr("fp + tn")})


def _summarise_thresholds(thresholds: DataFrame, group_by: Sequence[str]) -> DataFrame:
    agg_exprs = [
        "sum(frauds + legit) AS n",
        "sum(frauds) AS frauds",
        "sum(legit) AS legit",
        "nvl(try_divide(sum(frauds * (flagged_frauds / (flagged_frauds + flagged_legit))), sum(frauds)), 0D) AS auc_pr",
        "try_divide(sum(legit * (flagged_frauds - frauds / 2)), DOUBLE(sum(frauds)) * sum(legit)) AS roc_auc",
        *[f"sum({outcome}) AS {outcome}" for outcome in OUTCOMES],
    ]
    summary = with_precision_recall(
        thresholds.groupBy(*group_by).agg(*map(F.expr, agg_exprs))
    )
    return summary.select(*group_by, "n", "frauds", "legit", *METRICS)
