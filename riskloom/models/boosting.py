"""Histogram-based gradient boosting with log loss, using one Spark aggregation per tree level.

Rows are binned once and cached on the executors with their margins. Each level aggregates residuals by node and bin,
and only these histograms reach the driver. Only the smaller child of each split is scanned; its sibling is derived by
histogram subtraction. Loss, thresholds, gains and leaf values match MLlib's ``GBTClassifier``, but the cost per row
scales with input columns rather than one-hot features, and rows and features are sampled with a different RNG.

If the shared folder is on a mounted filesystem, the bins are stored there during training and only margins are cached.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasProbabilityCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.kernels.arrays import iter_feature_columns, from_matrix
from riskloom.kernels.histograms import (
    RESIDUAL_UNIT,
    next_residuals,
    build_node_histograms,
    to_blocks,
    compute_bin_thresholds,
)
from riskloom.kernels.passes import acknowledge_promptly, freeze_libraries, set_aside
from riskloom.kernels.trees import ROOT, Node, Tree, children, margins
from riskloom.sources.files import mounted_path, passing_folder
from riskloom.workspace import shared_folder

# Approximate number of rows sampled per class to compute bin thresholds. Trees are trained on the full dataset.
CUT_SAMPLE_ROWS = 10_000
LEAST_TASK_ROWS = 300_000
MOST_TASK_ROWS = 5_000_000
# Every task is serialised with the lineage of all trees since the last checkpoint.
TREES_PER_CHECKPOINT = 16
# Above this many tasks, histograms are pre-aggregated on the executors.
MERGED_AT_ONCE = 64
# Differences in mean residual below this tolerance are rounding error.
_LEAST_DIFFERENCE = 1e-12
_ROW_DRAW, _FEATURE_DRAW = 1, 2


class _SharedParams(HasFeaturesCol, HasProbabilityCol):
    maxDepth = Param(Params._dummy(), "maxDepth", "the most splits above a leaf")

    def __init__(self, **kwargs: object):
        super().__init__()
        self._set(**kwargs)

    def getMaxDepth(self) -> int:
        return self.getOrDefault("maxDepth")


class BoostingModel(_SharedParams, Model, DefaultParamsReadable, DefaultParamsWritable):
    """Gradient-boosted tree pipeline stage that adds a column with both class probabilities."""

    width = Param(Params._dummy(), "width", "the number of features")
    nodes = Param(
        Params._dummy(), "nodes", "per tree and node, its number followed by its fields"
    )

    @property
    def trees(self) -> tuple[Tree, ...]:
        return tuple(
            {node_id: Node(*fields) for node_id, *fields in tree}
            for tree in self.getOrDefault("nodes")
        )

    @property
    def numFeatures(self) -> int:
        return self.getOrDefault("width")

    @property
    def getNumTrees(self) -> int:
        return len(self.getOrDefault("nodes"))

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total split gain."""
        gains = np.zeros(self.numFeatures)
        for node in (
            node
            for tree in self.trees
            for node in tree.values()
            if node.feature_no is not None
        ):
            gains[node.feature_no] += node.gain
        return DenseVector(gains / (gains.sum() or 1.0))

    def _transform(self, df: DataFrame) -> DataFrame:
        used_features = sorted(
            {node.feature_no for tree in self.trees for node in tree.values()} - {None}
        )
        column_indices = {
            feature_no: index for index, feature_no in enumerate(used_features)
        }
        trees = [
            {
                node_id: node._replace(feature_no=column_indices.get(node.feature_no))
                for node_id, node in tree.items()
            }
            for tree in self.trees
        ]

        @F.arrow_udf("array<double>")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            columns = np.zeros((len(used_features), len(vectors)))
            for column, (rows, values) in zip(
                columns, iter_feature_columns(vectors, used_features), strict=True
            ):
                column[rows] = values
            fraud_probability = np.exp(-np.logaddexp(0, -margins(columns.T, trees)))
            return from_matrix(
                np.column_stack([1 - fraud_probability, fraud_probability])
            )

        probabilities = predict_proba.asNondeterministic()(
            _vector_to_struct(self.getFeaturesCol())
        )
        return df.withColumn(self.getProbabilityCol(), array_to_vector(probabilities))


class Boosting(_SharedParams, Estimator, HasLabelCol, HasMaxIter, HasStepSize, HasSeed):
    """Fits a :class:`BoostingModel` on materialised vectors. Row sampling depends on input partitioning and order."""

    subsamplingRate = Param(
        Params._dummy(), "subsamplingRate", "the share of rows drawn for each tree"
    )
    featureSubsetStrategy = Param(
        Params._dummy(),
        "featureSubsetStrategy",
        "the share of features drawn for each node",
    )
    minInstancesPerNode = Param(
        Params._dummy(), "minInstancesPerNode", "the fewest drawn rows in a leaf"
    )
    maxBins = Param(Params._dummy(), "maxBins", "the most bins of a feature")
    classWeights = Param(
        Params._dummy(), "classWeights", "the weight of a row of class 0 and of class 1"
    )

    def getSubsamplingRate(self) -> float:
        return self.getOrDefault("subsamplingRate")

    def getFeatureSubsetStrategy(self) -> str:
        return self.getOrDefault("featureSubsetStrategy")

    def fit_depths(self, df: DataFrame, depths: Sequence[int]) -> list[BoostingModel]:
        """Fit one model per depth, each matching :meth:`fit`, in no more passes than the deepest model needs alone."""
        self.copy({self.maxDepth: min(depths)})._require_valid_settings()
        spark = df.sparkSession
        shared_dir = shared_folder(spark)
        num_features = len(df.select(self.getFeaturesCol()).first()[0])
        label = F.col(self.getLabelCol()).cast("int")
        vector = _vector_to_struct(self.getFeaturesCol())
        train_df = df.select(label.alias("label"), vector.alias("vector"))
        class_counts = _count_by_class(train_df)
        cuts = self._find_cuts(train_df, class_counts)
        with passing_folder(spark, shared_dir) as temp_dir:
            blocks = _blocks(
                train_df,
                cuts,
                sum(class_counts.values()) * len(depths),
                mounted_path(spark, temp_dir),
            )
            models = self._boost(blocks, cuts, num_features, depths)
        return [
            self._copyValues(
                BoostingModel(width=num_features, nodes=nodes), {self.maxDepth: depth}
            )
            for depth, nodes in zip(depths, models, strict=True)
        ]

    def _fit(self, df: DataFrame) -> BoostingModel:
        return self.fit_depths(df, [self.getMaxDepth()])[0]

    def _require_valid_settings(self) -> None:
        rates = (
            self.getStepSize(),
            self.getSubsamplingRate(),
            float(self.getFeatureSubsetStrategy()),
        )
        if not all(0 < rate <= 1 for rate in rates):
            raise ValueError(
                f"The learning rate and both shares must lie above 0 and at most at 1, not at {rates}."
            )
        lower_bounds = {
            "maxIter": 1,
            "maxDepth": 0,
            "minInstancesPerNode": 1,
            "maxBins": 2,
            "classWeights": 0,
        }
        for name, minimum in lower_bounds.items():
            if not np.min(self.getOrDefault(name)) >= minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {self.getOrDefault(name)}."
                )

    def _find_cuts(
        self, train_df: DataFrame, sizes: Mapping[int, int]
    ) -> dict[int, np.ndarray]:
        """Compute bin thresholds for each non-constant feature, ordered by feature index."""
        fractions = {
            label: min(1.0, CUT_SAMPLE_ROWS / size) for label, size in sizes.items()
        }
        weights = np.array(self.getOrDefault("classWeights")) / [
            fractions.get(label, 1.0) for label in (0, 1)
        ]
        sample = train_df.sampleBy("label", fractions, self.getSeed())
        max_bins = self.getOrDefault("maxBins")
        sample_counts = np.array(
            sample.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
        )

        def compute_feature_cuts(entries: pa.Table) -> pa.Table:
            entries = entries.sort_by("label")
            values = entries["value"].to_numpy()
            labels = entries["label"].to_numpy()
            sample_weights = weights[labels]
            zero_counts = sample_counts - np.bincount(labels, minlength=2)
            if zero_counts.any():
                values = np.append(values, 0.0)
                sample_weights = np.append(sample_weights, zero_counts @ weights)
            thresholds = pa.array(
                [compute_bin_thresholds(values, sample_weights, max_bins)],
                pa.list_(pa.float64()),
            )
            return pa.table({"feature": entries["feature"][:1], "points": thresholds})

        exploded = sample.select(
            "label",
            "vector.indices",
            F.posexplode("vector.values").alias("place", "value"),
        )
        entries = exploded.selectExpr(
            "nvl(get(indices, place), place) AS feature", "value", "label"
        ).filter("value != 0")
        rows = (
            entries.groupBy("feature")
            .applyInArrow(compute_feature_cuts, "feature int, points array<double>")
            .collect()
        )
        return {
            feature: np.array(thresholds)
            for feature, thresholds in sorted(rows)
            if thresholds
        }

    def _boost(
        self,
        blocks: RDD,
        cuts: Mapping[int, np.ndarray],
        width: int,
        depths: Sequence[int],
    ) -> list[list]:
        """Run the boosting iterations and return the ``nodes`` of one model per depth."""
        models = [[] for _ in depths]
        latest_trees = [({}, {})] * len(depths)
        prev_blocks = blocks
        try:
            for tree_no in range(self.getMaxIter()):
                sampling = {
                    "share": self.getSubsamplingRate(),
                    "seed": (_ROW_DRAW, self.getSeed() % 2**64, tree_no),
                }
                prev_blocks, blocks = blocks, _map_blocks(
                    blocks, partial(next_residuals, latest=latest_trees, **sampling)
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                if tree_no % TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                trees = [
                    _TreeBuilder(self, cuts, width, depth, tree_no) for depth in depths
                ]
                while active_trees := {
                    model_index: tree
                    for model_index, tree in enumerate(trees)
                    if tree.wanted
                }:
                    _grow_one_level(blocks, active_trees, sum(map(len, cuts.values())))
                prev_blocks.unpersist()
                latest_trees = [(tree.splits, tree.leaves) for tree in trees]
                for model, tree in zip(models, trees, strict=True):
                    model.append(
                        [[node_id, *node] for node_id, node in tree.nodes.items()]
                    )
        finally:
            prev_blocks.unpersist()
            blocks.unpersist()
        return models


class _TreeBuilder:
    """Builds a tree level by level from the histograms of the pending nodes in ``wanted``, until none remain."""

    def __init__(
        self,
        estimator: Boosting,
        cuts: Mapping[int, np.ndarray],
        width: int,
        depth: int,
        tree_no: int,
    ):
        self.nodes = {}
        self.splits = {}
        self.wanted = (ROOT,)
        self._siblings = ()
        self._parent_sums = None
        self._levels_left = depth
        self._step = estimator.getStepSize() if tree_no else 1.0
        self._weights = np.array(estimator.getOrDefault("classWeights"))
        self._least_rows = estimator.getOrDefault("minInstancesPerNode")
        self._is_offered = np.arange(width) < math.ceil(
            float(estimator.getFeatureSubsetStrategy()) * width
        )
        self._chance = np.random.default_rng(
            [_FEATURE_DRAW, estimator.getSeed() % 2**64, tree_no]
        )
        cut_counts = np.array([len(thresholds) for thresholds in cuts.values()], int)
        self._features = np.repeat(np.array(list(cuts), int), cut_counts)
        self._last_cuts = np.repeat(cut_counts.cumsum() - 1, cut_counts)
        self._points = np.concatenate([[], *cuts.values()])

    @property
    def leaves(self) -> dict[int, float]:
        return {
            node_id: node.value
            for node_id, node in self.nodes.items()
            if node_id not in self.splits
        }

    def grow(self, histograms: np.ndarray) -> None:
        """Split the pending nodes and their siblings at their best thresholds. Values equal to a threshold go left."""
        node_ids = self.wanted + self._siblings
        if self._siblings:
            histograms = np.concatenate(
                [histograms, self._parent_sums - histograms], axis=1
            )
        else:
            self._add_leaves(node_ids, histograms[..., -1])
        prefix_sums = histograms.cumsum(axis=-1)
        right = (
            prefix_sums.take(self._last_cuts, axis=-1)
            - prefix_sums[..., :-1]
            + histograms[..., :-1]
        )
        left = histograms[..., -1:] - right
        feature_mask = self._chance.permuted(
            np.tile(self._is_offered, (len(node_ids), 1)), axis=1
        )
        gains = (
            _compute_split_gains(left, right, self._weights, self._least_rows)
            * feature_mask[:, self._features]
        )
        parent_indices = np.flatnonzero(gains.any(axis=1) & (self._levels_left > 0))
        child_pairs = []
        for index in parent_indices:
            node_id, cut = node_ids[index], int(gains[index].argmax())
            threshold = math.nextafter(self._points[cut], math.inf)
            cover = self.nodes[node_id].cover
            self.splits[node_id] = cut, int(self._last_cuts[cut])
            self.nodes[node_id] = Node(
                int(self._features[cut]),
                threshold,
                0.0,
                cover,
                float(gains[index, cut]),
            )
            self._add_leaves(
                children(node_id),
                np.stack([side[:, index, :, cut] for side in (left, right)], axis=1),
            )
            child_pairs.append(
                sorted(children(node_id), key=lambda child: self.nodes[child].cover)
            )
        self._levels_left -= 1
        self.wanted, self._siblings = (
            zip(*child_pairs, strict=True)
            if child_pairs and self._levels_left
            else ((), ())
        )
        self._parent_sums = histograms[:, parent_indices]

    def _add_leaves(self, node_ids: Sequence[int], totals: np.ndarray) -> None:
        row_counts, _, means = (
            stat.ravel().tolist()
            for stat in _apply_class_weights(totals[..., None], self._weights)
        )
        for node_id, cover, mean in zip(node_ids, row_counts, means, strict=True):
            self.nodes[node_id] = Node(
                None, 0.0, 2 * self._step * mean, float(cover), 0.0
            )


def _vector_to_struct(vector_col: str) -> Column:
    """Convert MLlib vectors to structs, giving dense vectors empty rather than null ``indices``.

    Spark takes quadratic time to write consecutive null arrays to an Arrow batch.
    """
    struct_col = F.unwrap_udt(vector_col)
    return struct_col.withField(
        "indices", F.coalesce(struct_col["indices"], F.array().cast("array<int>"))
    )


def _count_by_class(train_df: DataFrame) -> dict[int, int]:
    has_non_finite = "array_max(vector.values) >= DOUBLE('inf') OR array_min(vector.values) = DOUBLE('-inf')"
    class_stats = (
        train_df.groupBy("label")
        .agg(F.count("*"), F.expr(f"count_if({has_non_finite})"))
        .collect()
    )
    if any(
        label not in (0, 1) or non_finite_count
        for label, _, non_finite_count in class_stats
    ):
        raise ValueError("Boosting needs finite features and the classes 0 and 1.")
    return {label: count for label, count, _ in class_stats}


def _blocks(
    train_df: DataFrame, cuts: Mapping[int, np.ndarray], size: int, folder: str | None
) -> RDD:
    """Bin rows into an RDD of blocks, assigning sampling keys before coalescing to a task count suited to ``size``."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in to_blocks(batches, cuts):
            yield pa.record_batch({"block": [pickle.dumps(set_aside(block, folder))]})

    def deserialize(partition_id: int, rows: Iterator[tuple[bytes]]) -> Iterator[dict]:
        for block_index, (block,) in enumerate(rows):
            yield {"fixed": pickle.loads(block), "key": (partition_id, block_index)}

    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        math.ceil(size / LEAST_TASK_ROWS),
        num_cores * math.ceil(size / num_cores / MOST_TASK_ROWS),
    )
    return (
        train_df.mapInArrow(serialize, "block binary")
        .rdd.mapPartitionsWithIndex(deserialize)
        .coalesce(num_tasks)
    )


def _map_blocks(blocks: RDD, func: Callable[[dict], dict]) -> RDD:
    def map_partition(partition: Iterator[dict]) -> Iterator[dict]:
        acknowledge_promptly()
        return map(func, partition)

    return blocks.mapPartitions(map_partition)


def _grow_one_level(
    blocks: RDD, active_trees: Mapping[int, _TreeBuilder], num_bins: int
) -> None:
    histogram_requests = {
        model_index: (tree.splits, tree.wanted)
        for model_index, tree in active_trees.items()
    }

    def aggregate_partition(partition: Iterator[dict]) -> list[np.ndarray]:
        acknowledge_promptly()
        freeze_libraries()
        return [build_node_histograms(partition, histogram_requests, num_bins)]

    partial_histograms = blocks.mapPartitions(aggregate_partition)
    histograms = partial_histograms.treeReduce(
        add, depth=1 if blocks.getNumPartitions() <= MERGED_AT_ONCE else 2
    )
    for tree in active_trees.values():
        tree_histograms, histograms = np.split(histograms, [len(tree.wanted)], axis=1)
        tree.grow(tree_histograms)


def _apply_class_weights(
    sums: np.ndarray, class_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count, total weight and weighted mean residual across both classes."""
    weight, residual = (
        class_weights[0] * sums[..., 0, :] + class_weights[1] * sums[..., 1, :]
    )
    return (
        sums[0].sum(axis=-2),
        weight,
        RESIDUAL_UNIT * residual / np.where(weight > 0, weight, 1),
    )


def _compute_split_gains(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray, min_rows: int
) -> np.ndarray:
    """Return the weighted squared error reduction per node and candidate split, or 0 if a child has too few rows."""
    row_counts, weight, mean = zip(
        _apply_class_weights(left, weights),
        _apply_class_weights(right, weights),
        strict=True,
    )
    mean_diff = np.abs(mean[0] - mean[1])
    total_weight = weight[0] + weight[1]
    is_valid = (np.minimum(*row_counts) >= min_rows) & (mean_diff > _LEAST_DIFFERENCE)
    return (
        is_valid
        * mean_diff**2
        * weight[0]
        * weight[1]
        / np.where(total_weight > 0, total_weight, 1)
    )
