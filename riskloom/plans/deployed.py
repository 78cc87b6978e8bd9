"""Batch scoring and explainability for the deployed tree models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import month_start
from riskloom.jobs.decide import Policy, decide_purchases
from riskloom.jobs.explain import explain_model
from riskloom.jobs.score import backtest_by_month, score_in_bulk
from riskloom.models import explanations
from riskloom.models.folder import ModelFolder
from riskloom.models.trees import TreeModel
from riskloom.operators.drift import population_stability
from riskloom.operators.features import build_feature_table
from riskloom.plans.datasets import MODEL_DATASETS, country_index, is_holdout
from riskloom.schemas import FEATURES, PURCHASE_CATEGORICAL, PURCHASE_NUMERIC, ROW_ID
from riskloom.sources.csv_tables import write_csv
from riskloom.sources.tables import read_table
from riskloom.workspace import (
    run_in_parallel,
    materialize,
    materialize_columns,
    scratch_folder,
)


def saved_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all cleaned purchases and card payments with the deployed models."""
    datasets = {
        dataset: build_fn(spark, data_dir)
        for dataset, build_fn in MODEL_DATASETS.items()
    }
    return score_in_bulk(
        ModelFolder(spark, data_dir),
        datasets,
        f"{scratch_folder(spark, 'scores')}/scores",
    )


def saved_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the deployed purchase model by month."""
    return backtest_by_month(*_load_model_and_dataset(spark, data_dir, "purchase"))


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each purchase's log-odds into per-feature Shapley values."""
    model, df = _load_model_and_dataset(spark, data_dir, "purchase")
    return model.explain(df).select(ROW_ID, "margin", "base_value", "attributions")


def card_shapley_drivers(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return the card model's top five features by Shapley importance and write them to CSV."""
    model, df = _load_model_and_dataset(spark, data_dir, "card")
    top_features = materialize(
        explanations.strongest_drivers(
            explanations.rank_drivers(model.explain(df), model.encoder)
        )
    )
    write_csv(
        top_features, f"{report_dir or scratch_folder(spark, 'report')}/card_drivers"
    )
    return top_features


def shapley_summary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's feature values and attributions for the top 15 features."""
    model, df = _load_model_and_dataset(spark, data_dir, "purchase")
    explained = materialize(model.explain(df).select(ROW_ID, FEATURES, "attributions"))
    return explanations.summary_points(
        explained, explanations.rank_drivers(explained, model.encoder)
    )


def explain_example_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature attributions for the first true positive, false positive and false negative."""
    model, df = _load_model_and_dataset(spark, data_dir, "purchase")
    df = materialize(df)
    return explanations.explain_cases(
        model, df, explanations.first_cases(model.score(df))
    )


def attribution_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the purchase model's attributions for each country and traffic source."""
    model, df = _load_model_and_dataset(spark, data_dir, "purchase")
    return explanations.segment_pushes(
        model.explain(df), model.encoder, ["country", "source"]
    )


def purchase_explain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare built-in and Shapley feature importance for the purchase model."""
    return explain_model(
        *_load_model_and_dataset(spark, data_dir, "purchase"),
        f"{scratch_folder(spark, 'report')}/purchase",
    )


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly drift (PSI) of the purchase model's inputs and log-odds against the pre-holdout baseline."""
    model, df = _load_model_and_dataset(spark, data_dir, "purchase")
    scored = materialize_columns(
        model.score(df).withColumn("month_start", month_start(F.col("purchase_time")))
    )
    numeric_columns = [*PURCHASE_NUMERIC, "margin"]
    return population_stability(
        scored, "month_start", ~is_holdout(), numeric_columns, PURCHASE_CATEGORICAL
    )


def purchase_decision_job(
    spark: SparkSession,
    data_dir: str,
    policy: Policy | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Return a decision and reasons for each cleaned purchase. The default policy is fitted on pre-holdout data."""
    model = ModelFolder(spark, data_dir).deployed("purchase")
    features = build_feature_table(
        read_table(spark, data_dir, "purchases"), country_index(spark, data_dir)
    )
    scored = materialize_columns(model.score(features))
    policy = policy or Policy.fit(scored.filter(~is_holdout()))
    decisions = decide_purchases(
        scored, model, policy, report_dir or scratch_folder(spark, "report")
    )
    return decisions.select(
        ROW_ID,
        is_holdout().alias("held_out"),
        "score",
        "decision",
        "reasons",
        "top_feature",
    )


def _load_model_and_dataset(
    spark: SparkSession, data_dir: str, dataset: str
) -> list[TreeModel | DataFrame]:
    return run_in_parallel(
        spark,
        [
            partial(ModelFolder(spark, data_dir).deployed, dataset),
            partial(MODEL_DATASETS[dataset], spark, data_dir),
        ],
    )
