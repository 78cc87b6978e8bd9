"""Fitting, tuning and comparing fraud models."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.report import write_report
from riskloom.jobs.score import score_with_selected
from riskloom.jobs.stages import StagedRun
from riskloom.jobs.train import DEFAULT_SETTINGS, train_models
from riskloom.models.encoder import Encoder
from riskloom.models.experiment import (
    LINEAR,
    TREES,
    Experiment,
    ExperimentSettings,
    compare_resampling,
)
from riskloom.models.folder import ModelFolder
from riskloom.models.learners import BoostedTrees, Learner, Logistic, RandomForest
from riskloom.models.risk_model import RiskModel
from riskloom.models.trees import TreeModel
from riskloom.models.validation import Grid, cross_validate, tune_trees
from riskloom.plans.datasets import (
    MODEL_DATASETS,
    card_clean,
    export_raw_folder,
    is_holdout,
    purchase_features,
)
from riskloom.schemas import LABEL, MODEL_INPUT_COLUMNS, ROW_ID
from riskloom.sources.csv_tables import write_csv
from riskloom.sources.processed import ProcessedFolder
from riskloom.sources.tables import create_local_dataframe
from riskloom.workspace import run_in_parallel, materialize, scratch_folder

TOP_FEATURES = 10
# Tune boosted trees on a 1:2 ratio of fraudulent to legitimate rows, with a fraud class weight of 3.
HALF_BALANCED = ExperimentSettings(
    trees=BoostedTrees(fraud_weight=3), grid=Grid(), ratio=0.5
)


def purchase_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline on pre-holdout data and score all purchases."""
    model, features_df = _fit_before_holdout(spark, data_dir, Logistic())
    return model.score(features_df).select(
        ROW_ID, LABEL, is_holdout().alias("held_out"), "score"
    )


def boosted_trees_fit(
    spark: SparkSession, data_dir: str, trees: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Fit boosted trees on pre-holdout data and return scores and predictions for all purchases."""
    model, features_df = _fit_before_holdout(spark, data_dir, trees)
    return model.score(features_df).select(
        ROW_ID, LABEL, is_holdout().alias("held_out"), "score", "prediction"
    )


def model_save_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all purchases with the logistic baseline before and after a save/load round trip."""
    model, features_df = _fit_before_holdout(spark, data_dir, Logistic())
    path = scratch_folder(spark, "model")
    model.save(spark, path)
    scored_df = RiskModel.load(spark, path).score(
        model.score(features_df).withColumnRenamed("score", "score_before")
    )
    return scored_df.selectExpr(ROW_ID, "score_before", "score AS score_after")


def card_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's coefficient for each standardised card feature."""
    model = RiskModel.fit(
        Logistic(),
        materialize(card_clean(spark, data_dir)),
        *MODEL_INPUT_COLUMNS["card"],
    )
    coefficients = _with_input_column_names(spark, model).coefficients()
    return create_local_dataframe(
        spark, coefficients.items(), {"feature": "string", "coefficient": "double"}
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Rank all card features by random forest importance and write the top ten to CSV."""
    model = RiskModel.fit(
        RandomForest(),
        materialize(card_clean(spark, data_dir)),
        *MODEL_INPUT_COLUMNS["card"],
    )
    ranking = _with_input_column_names(spark, model).importances(spark)
    path = f"{report_dir or scratch_folder(spark, 'report')}/card_forest_importances"
    write_csv(
        ranking.filter(F.col("importance_rank") <= TOP_FEATURES).coalesce(1), path
    )
    return ranking


def forest_shapley_values(
    spark: SparkSession,
    data_dir: str,
    forest: RandomForest = RandomForest(),
    model_path: str | None = None,
) -> DataFrame:
    """Fit, save and reload a random forest; return exact Shapley values for each card payment's fraud probability."""
    payments = materialize(card_clean(spark, data_dir))
    model_path = model_path or scratch_folder(spark, "model")
    RiskModel.fit(forest, payments, *MODEL_INPUT_COLUMNS["card"]).save(
        spark, model_path
    )
    loaded_model = TreeModel.from_fitted(spark, RiskModel.load(spark, model_path))
    return loaded_model.explain(payments).select(
        ROW_ID, LABEL, "score", "base_value", "attributions"
    )


def trained_trees_attributions(
    spark: SparkSession, data_dir: str, trees: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Fit, deploy and reload boosted trees; return exact Shapley values for each card payment."""
    payments = materialize(card_clean(spark, data_dir))
    models = ModelFolder(spark, scratch_folder(spark, "models"))
    models.deploy(
        "card",
        TreeModel.from_fitted(
            spark, RiskModel.fit(trees, payments, *MODEL_INPUT_COLUMNS["card"])
        ),
    )
    return (
        models.deployed("card")
        .explain(payments)
        .select(ROW_ID, LABEL, "score", "margin", "base_value", "attributions")
    )


def boosted_grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: Grid = Grid(),
    model_path: str | None = None,
) -> DataFrame:
    """Return validation average precision by tree count and depth on card data, and save the refitted best model."""
    tuning_result = tune_trees(
        materialize(card_clean(spark, data_dir)),
        *MODEL_INPUT_COLUMNS["card"],
        grid=grid,
    )
    tuning_result.model.save(spark, model_path or scratch_folder(spark, "model"))
    return tuning_result.candidates


def cross_validate_models(
    spark: SparkSession, data_dir: str, trees: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Evaluate the performance and stability of both purchase models with five-fold cross-validation."""
    learners = {TREES: trees, LINEAR: Logistic()}
    return cross_validate(
        purchase_features(spark, data_dir), learners, *MODEL_INPUT_COLUMNS["purchase"]
    ).drop("n_folds")


def resampling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare oversampling, undersampling and class weighting for the card baseline on the same test set."""
    return compare_resampling(card_clean(spark, data_dir), *MODEL_INPUT_COLUMNS["card"])


def purchase_model_job(
    spark: SparkSession,
    data_dir: str,
    settings: ExperimentSettings = DEFAULT_SETTINGS["purchase"],
) -> DataFrame:
    """Run the purchase experiment, comparing the linear baseline with tuned trees."""
    return _train(spark, data_dir, "purchase", settings)[0].comparison


def card_model_job(
    spark: SparkSession,
    data_dir: str,
    settings: ExperimentSettings = DEFAULT_SETTINGS["card"],
) -> DataFrame:
    """Run the card experiment, comparing the linear baseline with untuned trees."""
    return _train(spark, data_dir, "card", settings)[0].comparison


def selected_model_score_job(
    spark: SparkSession, data_dir: str, settings: ExperimentSettings = HALF_BALANCED
) -> DataFrame:
    """Score all card payments with the experiment's reloaded best model and join both models' test scores."""
    experiment, models = _train(spark, data_dir, "card", settings)
    payments = materialize(card_clean(spark, data_dir))
    scores = score_with_selected(
        models, "card", payments, f"{scratch_folder(spark, 'scores')}/scores"
    )
    test_scores = (
        experiment.predictions.groupBy(ROW_ID)
        .pivot("model_name", [LINEAR, TREES])
        .max("score")
    )
    return (
        payments.join(scores, ROW_ID)
        .join(test_scores, ROW_ID, "left")
        .selectExpr(
            ROW_ID,
            LABEL,
            f"IF({TREES} IS NULL, 'train', 'test') AS side",
            *(f"{name} AS {name}_score" for name in (LINEAR, TREES)),
            "model_name",
            "score",
            "prediction",
        )
    )


def report_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the report tables from processed data and deployed models, and return both model comparisons."""
    processed = ProcessedFolder(spark, scratch_folder(spark, "processed"))

    def write_dataset(dataset: str) -> None:
        processed.store(dataset, MODEL_DATASETS[dataset](spark, data_dir))

    run_in_parallel(
        spark, [partial(write_dataset, dataset) for dataset in MODEL_DATASETS]
    )
    return write_report(
        spark, processed.root, data_dir, scratch_folder(spark, "report")
    )


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    settings: ExperimentSettings = ExperimentSettings(),
) -> DataFrame:
    """Run the purchase feed pipeline through the features stage, then resume it and return the stage summary."""
    pipeline = StagedRun(
        spark,
        export_raw_folder(spark, data_dir),
        scratch_folder(spark, "run"),
        settings,
        multiline=True,
    )
    pipeline.run(["features"])
    return pipeline.run()


def _fit_before_holdout(
    spark: SparkSession, data_dir: str, learner: Learner
) -> tuple[RiskModel, DataFrame]:
    features_df = materialize(purchase_features(spark, data_dir))
    return (
        RiskModel.fit(
            learner, features_df.filter(~is_holdout()), *MODEL_INPUT_COLUMNS["purchase"]
        ),
        features_df,
    )


def _with_input_column_names(spark: SparkSession, model: RiskModel) -> RiskModel:
    features = [
        replace(feature, name=feature.column) for feature in model.encoder.features
    ]
    return replace(model, encoder=Encoder.of(spark, features))


def _train(
    spark: SparkSession, data_dir: str, dataset: str, settings: ExperimentSettings
) -> tuple[Experiment, ModelFolder]:
    work_dir = scratch_folder(spark, "training")
    processed = ProcessedFolder(spark, f"{work_dir}/processed")
    models = ModelFolder(spark, f"{work_dir}/models")
    build_dataset = partial(MODEL_DATASETS[dataset], spark, data_dir)
    return (
        train_models(
            dataset, processed, models, f"{work_dir}/reports", settings, build_dataset
        ),
        models,
    )
