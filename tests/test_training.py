"""Tests for model training, validation and tuning. Boosting uses few trees, as every tree takes the same code path."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from riskloom.models import learners
from riskloom.models.encoder import Encoder
from riskloom.models.learners import BoostedTrees, Logistic, TrainingSet
from riskloom.models.risk_model import RiskModel
from riskloom.models.trees import TreeModel
from riskloom.operators.sampling import with_folds, with_split_side
from riskloom.plans import training
from riskloom.plans.datasets_sql import CARD_CLEAN, PURCHASE_FEATURES
from riskloom.schemas import CARD_NUMERIC, MODEL_INPUT_COLUMNS
from riskloom.sources.csv_tables import read_csv
from tests import brute_force
from tests.helpers import column, table


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic training data where fraud is more likely when x is high or kind is 'risky'."""
    rng = np.random.default_rng(0)
    xs = rng.normal(size=400)
    noise = rng.normal(size=400)
    kinds = rng.choice(["plain", "risky", None], 400)
    labels = rng.random(400) < brute_force.sigmoid(3 * xs + 2 * (kinds == "risky") - 4)
    records = zip(
        range(400),
        xs.tolist(),
        noise.tolist(),
        kinds,
        labels.astype(int).tolist(),
        strict=True,
    )
    return table(
        spark, "row_id bigint, x double, noise double, kind string, class int", records
    )


def reference_purchase_scores(data_dir: str) -> list[float]:
    purchases = brute_force.query_to_pandas(data_dir, PURCHASE_FEATURES)
    is_train = (purchases.purchase_time < "2025-10-01").to_numpy()
    features = brute_force.encode(
        purchases, purchases[is_train], *MODEL_INPUT_COLUMNS["purchase"]
    )
    coefs = brute_force.fit_balanced_logistic_regression(
        features[is_train], purchases["class"].to_numpy()[is_train]
    )
    return brute_force.sigmoid(features @ coefs[:-1] + coefs[-1]).tolist()


def test_purchase_baseline_scores_match_reference(spark, small_dir):
    scores = column(training.purchase_logistic_baseline(spark, small_dir), "score")
    assert scores == pytest.approx(
        reference_purchase_scores(small_dir), rel=0.002, abs=0.0002
    )


def test_model_save_and_restore_preserves_scores(spark, awkward_dir):
    scored_df = training.model_save_restore(spark, awkward_dir)
    original_scores = column(scored_df, "score_before")
    assert column(scored_df, "score_after") == original_scores
    assert original_scores == pytest.approx(
        reference_purchase_scores(awkward_dir), rel=0.002, abs=0.0002
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_card_coefficients_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cards = brute_force.query_to_pandas(data_dir, CARD_CLEAN)
    coefs = brute_force.fit_balanced_logistic_regression(
        brute_force.encode(cards, cards, CARD_NUMERIC), cards["class"].to_numpy()
    )
    expected = dict(zip((*CARD_NUMERIC, "intercept"), coefs, strict=True))
    assert dict(
        training.card_logistic_coefficients(spark, data_dir).collect()
    ) == pytest.approx(expected, rel=0.002, abs=0.0002)


def test_training_requires_both_classes(rows):
    with pytest.raises(ValueError, match="needs both classes"):
        RiskModel.fit(Logistic(), rows.where("class = 0"))


def test_truncated_ensemble_matches_smaller_model_regardless_of_row_order(spark, rows):
    large_model = RiskModel.fit(BoostedTrees(4, 2), rows)
    small_model = RiskModel.fit(
        BoostedTrees(2, 2), rows.orderBy(F.desc("x")).repartition(5)
    )
    truncated_scores_df = (
        TreeModel.from_fitted(spark, large_model).first_trees(2).score(rows)
    )
    assert column(truncated_scores_df, "score") == pytest.approx(
        column(small_model.score(rows), "score"), abs=1e-12
    )
    assert large_model.importances(spark, top=1).collect()[0].feature == "num__x"


def test_boosted_trees_detect_fraud_in_holdout_set(spark, small_dir):
    scored = training.boosted_trees_fit(
        spark, small_dir, BoostedTrees(n_trees=8)
    ).toPandas()
    assert (scored.prediction == (scored.score > 0.5)).all()
    holdout = scored[scored.held_out]
    assert 0.35 <= brute_force.average_precision(holdout["class"], holdout.score) <= 0.9


def test_random_forest_ranks_most_correlated_feature_in_top_five(
    spark, small_dir, tmp_path
):
    ranking = (
        training.forest_feature_importance(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("feature")
    )
    path = str(tmp_path / "card_forest_importances")
    exported_df = read_csv(spark, path, {"feature": "string", "importance_rank": "int"})
    assert (
        dict(exported_df.collect()) == ranking.importance_rank.nsmallest(10).to_dict()
    )
    most_correlated = (
        brute_force.query_to_pandas(small_dir, CARD_CLEAN)
        .corr()["class"]
        .drop("class")
        .abs()
        .idxmax()
    )
    assert sorted(ranking.index) == sorted(CARD_NUMERIC)
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.sort_values("importance_rank").importance.is_monotonic_decreasing
    assert ranking.importance_rank[most_correlated] <= 5


def test_linear_model_has_no_feature_importances(spark, rows):
    with pytest.raises(TypeError, match="has no feature importances"):
        RiskModel.fit(Logistic(max_iterations=1), rows).importances(spark)


def test_purchase_models_outperform_random_baseline_in_cross_validation(
    spark, small_dir
):
    purchases = brute_force.query_to_pandas(small_dir, PURCHASE_FEATURES)
    summary = training.cross_validate_models(
        spark, small_dir, BoostedTrees(n_trees=3)
    ).collect()
    assert [(row.n, len(row.fold_scores)) for row in summary] == [
        (len(purchases), 5)
    ] * 6
    auc_pr = {row.model_name: row.mean for row in summary if row.metric == "auc_pr"}
    assert (
        auc_pr["linear"] >= 1.5 * purchases["class"].mean()
        and 0.35 <= auc_pr["trees"] <= 0.9
    )


def test_resampling_methods_are_evaluated_on_same_test_set(spark, awkward_dir):
    cards = brute_force.query_to_pandas(awkward_dir, CARD_CLEAN)
    results = {
        row.method: row
        for row in training.resampling_comparison(spark, awkward_dir).collect()
    }
    ((test_rows, test_frauds),) = {
        (row.test_rows, row.test_frauds) for row in results.values()
    }
    train_rows = len(cards) - test_rows
    train_frauds = cards["class"].sum() - test_frauds
    expected_sizes = {
        "none": train_rows,
        "smote": 2 * (train_rows - train_frauds),
        "undersample": 2 * train_frauds,
    }
    assert {
        method: row.fitted_rows for method, row in results.items()
    } == expected_sizes
    assert all(row.auc_pr >= 0.3 for row in results.values())


def test_training_is_deterministic_across_core_counts(rows, monkeypatch):
    monkeypatch.setattr(learners, "LEAST_PARTITION_CELLS", 100)

    def fit_and_score(num_cores: int) -> list[float]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        return column(
            RiskModel.fit(BoostedTrees(3, 2), rows.repartition(num_cores)).score(rows),
            "score",
        )

    assert fit_and_score(1) == pytest.approx(fit_and_score(7), abs=1e-12)


def test_mostly_zero_features_are_stored_as_sparse_vectors(spark):
    features_expr = "array(1D) || array_repeat(0D, 50) AS features"
    encoded_df = spark.range(4).selectExpr(
        "id AS row_id", "INT(id % 2) AS class", features_expr
    )
    assert {
        type(row[1]) for row in TrainingSet.store(encoded_df, 51).rows.collect()
    } == {SparseVector}


def test_fitting_and_scoring_avoid_dense_one_hot_encoding(rows, monkeypatch):
    encoder = Encoder.fit(rows.where("kind IS NULL OR kind = 'risky'"))
    expected_rows = TrainingSet.store(
        encoder.encode(rows), encoder.width
    ).rows.collect()
    monkeypatch.setattr(Encoder, "encode", lambda *_: 1 / 0)
    assert RiskModel.fit(Logistic(max_iterations=1), rows).score(rows).columns == [
        *rows.columns,
        "score",
        "prediction",
    ]
    assert TrainingSet.encode(rows, encoder).rows.collect() == expected_rows
