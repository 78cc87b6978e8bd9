"""Correctness and efficiency tests for histogram-based gradient boosting."""

import os
import pickle
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from riskloom.kernels import histograms
from riskloom.models import boosting, learners
from riskloom.models.encoder import Encoder
from riskloom.models.learners import BoostedTrees, TrainingSet
from riskloom.models.risk_model import RiskModel
from riskloom.models.trees import TreeModel
from riskloom.operators.resampling import ClassCounts
from tests.helpers import column, table


class MllibTrees(BoostedTrees):
    """Reference learner that uses MLlib's GBTClassifier with the same hyperparameters and no subsampling."""

    def estimator(self, counts):
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
        )


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    xs = rng.normal(size=901)
    ys = rng.poisson(2, 901)
    kinds = rng.integers(12, size=901)
    labels = rng.logistic(size=901) < 2 * xs + ys / 2 + 2 * (kinds == 3) - 3
    records = zip(
        range(901),
        xs.tolist(),
        ys.tolist(),
        map(str, kinds),
        labels.astype(int).tolist(),
        strict=True,
    )
    return table(
        spark, "row_id bigint, x double, y int, kind string, class int", records
    )


def count_stages(spark, job_group: str, action) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    return sum(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )


def test_model_matches_mllib_without_subsampling(spark, rows):
    histogram_model, mllib_model = (
        RiskModel.fit(
            learner_cls(4, 3, row_share=1, feature_share=1, fraud_weight=2.7183), rows
        )
        for learner_cls in (BoostedTrees, MllibTrees)
    )
    assert column(histogram_model.score(rows), "score") == pytest.approx(
        column(mllib_model.score(rows), "score"), abs=1e-8
    )
    importances = [
        model.classifier.featureImportances.toArray()
        for model in (histogram_model, mllib_model)
    ]
    assert importances[0] == pytest.approx(importances[1], abs=1e-8)
    covers = [
        [
            {node_id: node.cover for node_id, node in tree.items()}
            for tree in TreeModel.from_fitted(spark, model).trees
        ]
        for model in (histogram_model, mllib_model)
    ]
    assert covers[0] == covers[1]


def test_each_tree_level_runs_in_one_stage_without_shuffle(spark, rows):
    training_set = TrainingSet.encode(rows, Encoder.fit(rows))
    one_tree_stages = count_stages(
        spark, "one tree", lambda: training_set.fit(BoostedTrees(1, 3))
    )
    five_tree_stages = count_stages(
        spark, "five trees", lambda: training_set.fit(BoostedTrees(5, 3))
    )
    assert five_tree_stages - one_tree_stages == 4 * 3


def test_model_is_independent_of_task_count(rows, monkeypatch):
    monkeypatch.setattr(learners, "LEAST_PARTITION_CELLS", 200)
    training_set = TrainingSet.encode(rows, Encoder.fit(rows))
    single_task_trees = training_set.fit(BoostedTrees(3, 2)).trees
    for name, value in {
        "LEAST_TASK_ROWS": 1,
        "MERGED_AT_ONCE": 2,
        "TREES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    assert training_set.fit(BoostedTrees(3, 2)).trees == single_task_trees
    sample_sizes = [tree[1].cover for tree in single_task_trees]
    assert (
        sample_sizes == pytest.approx([0.8 * 901] * 3, rel=0.06)
        and len(set(sample_sizes)) > 1
    )


def test_constant_features_produce_constant_score(rows):
    constant_df = rows.select("row_id", "class", F.lit(1.0).alias("x"))
    assert (
        len(
            set(
                column(
                    RiskModel.fit(BoostedTrees(2, 2), constant_df).score(constant_df),
                    "score",
                )
            )
        )
        == 1
    )


def test_one_hot_features_are_bundled_and_full_blocks_sum_exactly():
    row_count = histograms.BLOCK_ROWS + 5
    vectors = [
        {"type": 0, "indices": [row % 200], "values": [1.0]} for row in range(row_count)
    ]
    batches = pa.table({"label": [0] * row_count, "vector": vectors}).to_batches(10_000)
    blocks = list(
        histograms.to_blocks(batches, dict.fromkeys(range(200), np.array([0.5])))
    )
    assert [[codes.nbytes for codes in block["codes"]] for block in blocks] == [
        [histograms.BLOCK_ROWS],
        [5],
    ]
    initial_blocks = [{**block, "key": (), "margins": [0.0]} for block in blocks]
    misclassified_blocks = [
        histograms.next_residuals(block, [({}, {1: 99.0})], 1.0, [0])
        for block in initial_blocks
    ]
    counts, residuals = histograms.build_node_histograms(
        misclassified_blocks, {0: ({}, [1])}, 200
    )[:, 0, 0]
    assert counts.tolist() == [*np.bincount(np.arange(row_count) % 200), row_count]
    assert (residuals * histograms.RESIDUAL_UNIT == -4 * counts).all()


def test_fit_depths_matches_separate_fits(rows):
    training_set = TrainingSet.encode(rows, Encoder.fit(rows))
    models = training_set.fit_depths(BoostedTrees(3), (1, 3))
    assert [model.trees for model in models] == [
        training_set.fit(BoostedTrees(3, depth)).trees for depth in (1, 3)
    ]


def test_interpolated_one_hot_features_use_sparse_storage():
    vectors = [
        {"type": 0, "indices": [row % 40, 40 + row % 41], "values": [0.3, 0.7]}
        for row in range(2_000)
    ]
    batches = pa.table({"label": [1] * len(vectors), "vector": vectors}).to_batches()
    (block,) = histograms.to_blocks(
        batches, dict.fromkeys(range(81), np.arange(1, 64) / 64)
    )
    assert len(block["codes"]) == 1
    assert len(block["listed_rows"]) == 2 * len(vectors)


def test_sparse_and_dense_storage_produce_same_trees(rows, monkeypatch):
    training_set = TrainingSet.encode(rows, Encoder.fit(rows))
    fitted_trees = []
    for sparse_threshold in (0, 1):
        monkeypatch.setattr(histograms, "_LISTED_SHARE", sparse_threshold)
        fitted_trees.append(training_set.fit(BoostedTrees(3, 4)).trees)
    assert fitted_trees[0] == fitted_trees[1]


def test_per_pass_payload_is_close_to_size_of_margins(spark, monkeypatch):
    row_count = 5_000
    original_grow = boosting._grow_one_level
    blocks = []
    features = [f"sin(id * {i}) AS x{i}" for i in range(1, 31)]
    wide_df = spark.range(row_count).selectExpr(
        "id AS row_id", *features, "INT(sin(id) > 0.5) AS class"
    )

    def grow_and_capture_blocks(cached_blocks, *args):
        original_grow(cached_blocks, *args)
        blocks[:] = cached_blocks.collect()

    monkeypatch.setattr(boosting, "_grow_one_level", grow_and_capture_blocks)
    RiskModel.fit(BoostedTrees(2, 1), wide_df)
    assert 8 * row_count < len(pickle.dumps(blocks)) < 9 * row_count
    assert not any(os.path.exists(block["fixed"]) for block in blocks)


def test_model_is_unchanged_without_mounted_directory(rows, monkeypatch):
    training_set = TrainingSet.encode(rows, Encoder.fit(rows))
    trees_with_mount = training_set.fit(BoostedTrees(3, 2)).trees
    monkeypatch.setattr(boosting, "mounted_path", lambda *_: None)
    assert training_set.fit(BoostedTrees(3, 2)).trees == trees_with_mount


def test_dense_and_sparse_vectors_are_binned_identically_without_null_arrays(spark):
    points = np.random.default_rng(2).normal(size=(200, 3))
    fitted_trees = []
    for make_vector in (
        Vectors.dense,
        lambda point: Vectors.sparse(3, range(3), point),
    ):
        records = [(int(point.sum() > 0), make_vector(point)) for point in points]
        vectors = spark.createDataFrame(records, ["class", "_vector"]).coalesce(1)
        with patch.object(boosting, "_blocks", wraps=boosting._blocks) as blocks_spy:
            fitted_trees.append(
                TrainingSet(vectors, ClassCounts.of(vectors))
                .fit(BoostedTrees(2, 2))
                .trees
            )
        assert blocks_spy.call_args.args[0].filter("vector.indices IS NULL").isEmpty()
    assert fitted_trees[0] == fitted_trees[1]
