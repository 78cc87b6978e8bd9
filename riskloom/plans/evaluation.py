"""Model evaluation on logged predictions. Unlabelled rows are excluded."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import metrics, review
from riskloom.sources.csv_tables import write_csv
from riskloom.sources.tables import read_table
from riskloom.workspace import scratch_folder

BY_MODEL = ("model_name",)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1 for each model."""
    return metrics.confusion_table(_read_score_log(spark, data_dir), BY_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix in long format for plotting as a heatmap."""
    return metrics.confusion_cells(confusion_metrics(spark, data_dir), BY_MODEL)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve for each model."""
    return metrics.evaluate(_read_score_log(spark, data_dir), BY_MODEL).select(
        *BY_MODEL, "n", "frauds", "auc_pr"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model."""
    return metrics.evaluate(_read_score_log(spark, data_dir), BY_MODEL).select(
        *BY_MODEL, "frauds", "legit", "roc_auc"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PR AUC and ROC AUC without sorting the score log."""
    estimates = metrics.approx_evaluate(
        _read_score_log(spark, data_dir), BY_MODEL, spread_by="score_id"
    )
    return estimates.select(*BY_MODEL, "n", "frauds", "auc_pr", "roc_auc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold for each model."""
    return metrics.precision_recall_curve(_read_score_log(spark, data_dir), BY_MODEL)


def model_comparison(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Compare metrics across models and flag the best model. The result is also written to CSV."""
    comparison = metrics.with_selection(
        metrics.evaluate(_read_score_log(spark, data_dir), BY_MODEL).select(
            *BY_MODEL, *metrics.METRICS
        )
    )
    write_csv(
        comparison, f"{report_dir or scratch_folder(spark, 'report')}/model_comparison"
    )
    return comparison


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's metrics across the logged folds."""
    return metrics.summarise_folds(_read_score_log(spark, data_dir), BY_MODEL).drop("n")


def outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true positives, false positives and false negatives with purchase details for analyst review."""
    return review.cases_for_review(
        _read_score_log(spark, data_dir), read_table(spark, data_dir, "purchases")
    )


def dual_threshold_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's decline and challenge thresholds, with total and fraud counts per decision."""
    return review.two_threshold_policy(_read_score_log(spark, data_dir), BY_MODEL)


def errors_by_account_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false positive and false negative rates by shared-device and aged-account segment."""
    return review.errors_by_pattern(
        _read_score_log(spark, data_dir), read_table(spark, data_dir, "purchases")
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")
