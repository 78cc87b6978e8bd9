"""Tests for deployed tree models and their Shapley values."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.kernels import trees as tree_kernels
from riskloom.models.folder import ModelFolder
from riskloom.models.learners import BoostedTrees, RandomForest
from riskloom.models.risk_model import RiskModel
from riskloom.models.trees import TreeModel
from riskloom.plans import deployed, training
from riskloom.plans.datasets import card_clean
from riskloom.plans.datasets_sql import CARD_CLEAN, PURCHASE_FEATURES
from riskloom.schemas import ENCODER_SCHEMA, TREE_SCHEMA
from riskloom.sources.csv_tables import read_csv
from riskloom.sources.tables import create_local_dataframe
from tests.brute_force import ReferenceModel, query_to_pandas, sigmoid
from tests.helpers import assert_same_rows, column, settings, table

ENCODER_ROWS = [
    (1, "x", "num", "x", "", 0.0, 1.0),
    (2, "unused", "num", "x", "", 0.0, 1.0),
]
# Tree 0 splits on x twice along one path, and tree 1 is a single leaf.
TREE_NODES = [
    (0, 1, False, "x", 5.0, 0.0, 10.0, 3.0),
    (0, 2, False, "x", 2.0, 0.0, 8.0, 1.0),
    (0, 3, True, "", 0.0, 4.0, 2.0, 0.0),
    (0, 4, True, "", 0.0, -1.0, 6.0, 0.0),
    (0, 5, True, "", 0.0, 1.0, 2.0, 0.0),
    (1, 1, True, "", 0.0, -1.0, 10.0, 0.0),
]


def load_tree_model(spark, inputs=ENCODER_ROWS, nodes=TREE_NODES) -> TreeModel:
    return TreeModel.from_tables(
        create_local_dataframe(spark, inputs, ENCODER_SCHEMA),
        create_local_dataframe(spark, nodes, TREE_SCHEMA),
    )


@pytest.fixture(scope="module")
def model(awkward_dir):
    return ReferenceModel(awkward_dir, "purchase")


@pytest.fixture(scope="module")
def purchases(spark, awkward_dir):
    explained_pdf = (
        deployed.shapley_values(spark, awkward_dir).toPandas().set_index("row_id")
    )
    return query_to_pandas(awkward_dir, PURCHASE_FEATURES).join(
        explained_pdf, how="outer"
    )


@pytest.fixture(scope="module")
def attributions(purchases, model):
    return pd.DataFrame(
        np.stack(purchases.attributions),
        purchases.index,
        [spec.feature for spec in model.inputs],
    )


@pytest.fixture(scope="module")
def strengths(attributions):
    return attributions.abs().mean().sort_values(ascending=False, kind="stable")


def test_explain_matches_expected_values_at_split_thresholds(spark):
    df = table(spark, "row_id bigint, x double", enumerate([1.0, 2.0, 5.0, None]))
    explained_df = load_tree_model(spark).explain(df)
    assert (
        column(explained_df, "margin")
        == column(load_tree_model(spark).score(df), "margin")
        == [-2.0, 0.0, 3.0, 3.0]
    )
    assert column(explained_df, "prediction") == [0, 0, 1, 1]
    assert column(explained_df, "base_value") == pytest.approx([-0.6] * 4)
    assert column(explained_df, "attributions") == [
        pytest.approx([value, 0]) for value in (-1.4, 0.6, 3.6, 3.6)
    ]


def test_rejects_inconsistent_model_tables_and_missing_columns(spark):
    with pytest.raises(
        ValueError, match="splits on 'x', which the encoder does not make"
    ):
        load_tree_model(spark, inputs=ENCODER_ROWS[1:])
    with pytest.raises(ValueError, match="Tree 0 lacks node 4"):
        load_tree_model(spark, nodes=TREE_NODES[:3])
    with pytest.raises(ValueError, match="has no trees"):
        load_tree_model(spark, nodes=[])
    with pytest.raises(ValueError, match="lacks the columns x"):
        load_tree_model(spark).score(spark.range(1))


def test_interrupted_deployment_never_pairs_stale_trees_with_new_encoder(
    spark, tmp_path, monkeypatch
):
    model_folder = ModelFolder(spark, str(tmp_path))
    tree_model = load_tree_model(spark)
    for dataset in ("card", "purchase"):
        model_folder.deploy(dataset, tree_model)
    monkeypatch.setattr(TreeModel, "node_table", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        model_folder.deploy("card", tree_model)
    with pytest.raises(ValueError, match="has no trees"):
        model_folder.deployed("card")
    assert model_folder.deployed("purchase") == tree_model
    with pytest.raises(FileNotFoundError, match="no complete save"):
        model_folder.load("card")


def test_attributions_match_brute_force_shapley_values(purchases, attributions, model):
    assert np.allclose(
        purchases.base_value + attributions.sum(axis=1),
        purchases.margin,
        rtol=0,
        atol=1e-10,
    )
    for _, row in (
        purchases.sort_values("margin").iloc[:: len(purchases) // 7].iterrows()
    ):
        assert row.base_value == pytest.approx(model.value(row, known=()), abs=1e-10)
        assert row.margin == pytest.approx(
            model.value(row, known=set(attributions)), abs=1e-10
        )
        assert list(row.attributions) == pytest.approx(
            model.shapley_values(row), abs=1e-10
        )


def test_summary_points_cover_all_rows_for_top_15_features(
    spark, awkward_dir, purchases, attributions, strengths, model
):
    expected = [
        (
            row_id,
            feature,
            rank,
            features[feature],
            float(attributions.at[row_id, feature]),
        )
        for row_id, features in (
            (row_id, model.features(row)) for row_id, row in purchases.iterrows()
        )
        for rank, feature in enumerate(strengths.index[:15], start=1)
    ]
    assert_same_rows(
        deployed.shapley_summary_points(spark, awkward_dir).collect(), expected
    )


def test_explains_first_case_of_each_outcome(
    spark, awkward_dir, purchases, attributions, model
):
    expected = []
    for outcome, label, is_flagged in (
        ("tp", 1, True),
        ("fp", 0, True),
        ("fn", 1, False),
    ):
        row = purchases[
            (purchases["class"] == label) & ((purchases.margin > 0) == is_flagged)
        ].iloc[0]
        expected += [
            (
                outcome,
                feature,
                int(row.name),
                sigmoid(row.margin),
                row.base_value,
                value,
                attributions.at[row.name, feature],
            )
            for feature, value in model.features(row).items()
        ]
    assert_same_rows(
        deployed.explain_example_cases(spark, awkward_dir).collect(), expected
    )


def test_attributions_are_averaged_by_segment(
    spark, awkward_dir, purchases, attributions, model
):
    expected = []
    for dimension in ("country", "source"):
        dimension_attribution = attributions[
            [spec.feature for spec in model.inputs if spec.input_column == dimension]
        ].sum(axis=1)
        for _, segment_pdf in purchases.groupby(dimension, dropna=False):
            expected.append(
                (
                    dimension,
                    segment_pdf[dimension].iloc[0],
                    len(segment_pdf),
                    segment_pdf["class"].mean(),
                    dimension_attribution[segment_pdf.index].mean(),
                )
            )
    assert_same_rows(
        deployed.attribution_by_segment(spark, awkward_dir).collect(), expected
    )


def test_explain_job_reports_gain_and_shapley_importance(
    spark, awkward_dir, attributions, strengths, model
):
    splits_pdf = pd.DataFrame(
        [
            node
            for tree in model.trees.values()
            for node in tree.values()
            if not node.is_leaf
        ]
    )
    gains = (
        splits_pdf.groupby("feature")
        .gain.mean()
        .reindex(attributions.columns, fill_value=0.0)
    )
    importances = (gains / gains.sum()).sort_values(ascending=False, kind="stable")
    expected = [
        (
            feature,
            importance,
            rank,
            strengths[feature],
            strengths.index.get_loc(feature) + 1,
        )
        for rank, (feature, importance) in enumerate(importances.items(), start=1)
    ]
    assert_same_rows(
        deployed.purchase_explain_job(spark, awkward_dir).collect(), expected
    )


def test_top_card_features_are_returned_and_written(spark, awkward_dir, tmp_path):
    reference_model = ReferenceModel(awkward_dir, "card")
    explained_df = (
        ModelFolder(spark, awkward_dir)
        .deployed("card")
        .explain(card_clean(spark, awkward_dir))
    )
    attribution_matrix = np.array(column(explained_df, "attributions"))
    assert attribution_matrix[0].tolist() == pytest.approx(
        reference_model.shapley_values(
            query_to_pandas(awkward_dir, CARD_CLEAN).iloc[0]
        ),
        abs=1e-10,
    )
    mean_abs_shap = np.abs(attribution_matrix).mean(axis=0)
    expected = [
        (reference_model.inputs[index].feature, mean_abs_shap[index], rank)
        for rank, index in enumerate(np.argsort(-mean_abs_shap)[:5], 1)
    ]

    top_features_df = deployed.card_shapley_drivers(spark, awkward_dir, str(tmp_path))
    assert_same_rows(top_features_df.collect(), expected)
    assert_same_rows(
        read_csv(
            spark, str(tmp_path / "card_drivers"), dict(top_features_df.dtypes)
        ).collect(),
        expected,
    )


def test_converted_trees_match_mllib_scores_and_reference_attributions(
    spark, awkward_dir, tmp_path
):
    cards_df = card_clean(spark, awkward_dir).select(
        "row_id", "class", "v1", "v2", "amount", F.round("v3").alias("v3")
    )
    fitted_model = RiskModel.fit(BoostedTrees(n_trees=3, max_depth=7), cards_df)
    model_folder = ModelFolder(spark, str(tmp_path))
    model_folder.deploy("card", TreeModel.from_fitted(spark, fitted_model))

    explained_df = model_folder.deployed("card").explain(cards_df)
    assert column(explained_df, "score") == pytest.approx(
        column(fitted_model.score(cards_df), "score"), abs=1e-12
    )
    for row in explained_df.take(5):
        assert row.attributions == pytest.approx(
            ReferenceModel(str(tmp_path), "card").shapley_values(row), abs=1e-10
        )


def test_trained_tree_attributions_are_additive(spark, awkward_dir):
    explained_pdf = training.trained_trees_attributions(
        spark, awkward_dir, BoostedTrees(n_trees=4)
    ).toPandas()
    attribution_matrix = np.stack(explained_pdf.attributions)
    assert attribution_matrix.shape == (
        len(query_to_pandas(awkward_dir, CARD_CLEAN)),
        30,
    )
    assert np.allclose(
        explained_pdf.base_value + attribution_matrix.sum(axis=1),
        explained_pdf.margin,
        rtol=0,
        atol=1e-10,
    )
    assert np.allclose(sigmoid(explained_pdf.margin), explained_pdf.score)
    assert not attribution_matrix[
        :, 27
    ].any(), "v27 is constant, so no split can use it"
    assert explained_pdf.groupby("class").score.mean().is_monotonic_increasing


def test_saved_forest_attributions_are_in_probability_space(
    spark, awkward_dir, tmp_path
):
    explained_df = training.forest_shapley_values(
        spark, awkward_dir, RandomForest(5, 3), str(tmp_path / "forest")
    )
    forest = RiskModel.load(spark, str(tmp_path / "forest"))
    cards_df = card_clean(spark, awkward_dir)
    assert column(explained_df, "score") == pytest.approx(
        column(forest.score(cards_df), "score"), abs=1e-12
    )

    raw_sum_model = replace(
        TreeModel.from_fitted(spark, forest), sums_probabilities=False
    )
    ModelFolder(spark, str(tmp_path)).deploy("card", raw_sum_model)
    for row in explained_df.drop("class").join(cards_df, "row_id").take(5):
        assert row.base_value + sum(row.attributions) == pytest.approx(
            row.score, abs=1e-12
        )
        assert row.attributions == pytest.approx(
            ReferenceModel(str(tmp_path), "card").shapley_values(row), abs=1e-10
        )


def make_random_tree(split_node_ids: list[int], num_features: int) -> tree_kernels.Tree:
    rng, tree = np.random.default_rng(0), {}
    for node_id in {
        1,
        *(
            child_id
            for parent_id in split_node_ids
            for child_id in tree_kernels.children(parent_id)
        ),
    }:
        feature_index = (
            int(rng.integers(num_features)) if node_id in split_node_ids else None
        )
        tree[node_id] = tree_kernels.Node(
            feature_index, rng.normal(), rng.normal(), 0.5 ** node_id.bit_length(), 0.0
        )
    return tree


def test_large_tree_attributions_limit_rows_evaluated_per_leaf(monkeypatch):
    tree = make_random_tree(list(range(1, 256)), 30)
    points = np.random.default_rng(1).normal(size=(20_000, 30))
    original_leaf_tests = tree_kernels._leaf_tests
    row_counts = set()

    def leaf_tests_spy(*args):
        for value, conditions in original_leaf_tests(*args):
            row_counts.update(len(mask) for _, mask in conditions.values())
            yield value, conditions

    monkeypatch.setattr(tree_kernels, "_leaf_tests", leaf_tests_spy)
    reconstructed_margins = tree_kernels.base_value([tree]) + tree_kernels.attributions(
        points, [tree]
    ).sum(axis=1)
    assert np.allclose(
        reconstructed_margins, tree_kernels.margins(points, [tree]), rtol=0, atol=1e-12
    )
    assert max(row_counts) <= 4_096


def test_deep_tree_batch_attributions_match_single_row_attributions():
    tree = make_random_tree([2**level for level in range(40)], 20)
    points = np.random.default_rng(1).normal(size=(500, 20))
    batch_attributions = tree_kernels.attributions(points, [tree])
    for row_index in range(0, 500, 100):
        assert batch_attributions[row_index] == pytest.approx(
            tree_kernels.attributions(points[[row_index]], [tree])[0], abs=1e-12
        )


def test_combining_arrow_batches_preserves_row_order(spark, monkeypatch):
    monkeypatch.setattr("riskloom.models.trees.EXPLAINED_CELLS", 10)
    df = spark.range(20, numPartitions=1).selectExpr(
        "id AS row_id", "DOUBLE(id % 4 * 2) AS x"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert (
            column(load_tree_model(spark).explain(df), "margin")
            == [-2.0, 0.0, 0.0, 3.0] * 5
        )


def test_small_tree_fast_path_matches_row_partitioning_margins(monkeypatch):
    trees = [
        make_random_tree(split_node_ids, 6)
        for split_node_ids in ([], [1, 3, 6], list(range(1, 64)))
    ]
    points = np.random.default_rng(1).normal(size=(2_000, 6))
    points[::7, 2], points[1::7] = np.nan, trees[2][1].threshold
    with monkeypatch.context() as patch:
        patch.setattr(tree_kernels, "_SMALL_TREE_NODES", 0)
        expected_margins = tree_kernels.margins(points, trees)
    monkeypatch.setattr(tree_kernels, "_reached_leaves", lambda *_: 1 / 0)
    assert tree_kernels.margins(points, trees).tolist() == expected_margins.tolist()
