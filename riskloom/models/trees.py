"""Deployable tree models, stored as two small tables and used for distributed scoring and explanation."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from statistics import fmean

import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.kernels.arrays import from_matrix, coalesce_to_matrices, to_matrix
from riskloom.kernels.trees import (
    ROOT,
    Node,
    Tree,
    attributions,
    base_value,
    children,
    margins,
)
from riskloom.models.boosting import BoostingModel
from riskloom.models.encoder import Encoder
from riskloom.models.risk_model import RiskModel, build_importance_table
from riskloom.schemas import FEATURES, TREE_SCHEMA
from riskloom.sources.tables import collect_bounded, create_local_dataframe
from riskloom.workspace import run_in_parallel, scratch_folder

MAX_NODES = 1_000_000
# Computing attributions has a per-leaf overhead, which is amortized over the rows in each matrix.
EXPLAINED_CELLS = 3_000_000


@dataclass(frozen=True)
class TreeModel:
    """An encoder and a tree ensemble whose leaf values sum to the ``margin``: the log-odds or probability of fraud."""

    encoder: Encoder
    trees: tuple[Tree, ...]
    sums_probabilities: bool = False

    @classmethod
    def from_tables(cls, encoder_df: DataFrame, nodes_df: DataFrame) -> "TreeModel":
        """Load a model from ``ENCODER_SCHEMA`` and ``TREE_SCHEMA`` rows. Raise ValueError if they are inconsistent."""
        encoder, node_rows = run_in_parallel(
            nodes_df.sparkSession,
            [
                lambda: Encoder.from_table(encoder_df),
                lambda: collect_bounded(
                    nodes_df.select(*TREE_SCHEMA), MAX_NODES, "tree nodes"
                ),
            ],
        )
        feature_indices = {name: index for index, name in enumerate(encoder.names)}
        if len(feature_indices) < encoder.width:
            raise ValueError("The encoder names a feature twice.")
        trees = defaultdict(dict)
        for row in node_rows:
            if not row.is_leaf and row.feature not in feature_indices:
                raise ValueError(
                    f"Tree {row.tree_no} splits on {row.feature!r}, which the encoder does not make."
                )
            feature_no = None if row.is_leaf else feature_indices[row.feature]
            trees[row.tree_no][row.node_no] = Node(
                feature_no, row.threshold, row.leaf_value, row.cover, row.gain
            )
        if not trees:
            raise ValueError("The model has no trees.")
        for tree_no, tree in trees.items():
            split_nodes = [
                node_no for node_no, node in tree.items() if node.feature_no is not None
            ]
            if (
                missing := {
                    ROOT,
                    *(child for node_no in split_nodes for child in children(node_no)),
                }
                - tree.keys()
            ):
                raise ValueError(f"Tree {tree_no} lacks node {min(missing)}.")
        return cls(encoder, tuple(trees[tree_no] for tree_no in sorted(trees)))

    @classmethod
    def from_fitted(cls, spark: SparkSession, model: RiskModel) -> "TreeModel":
        """Convert a boosted model or random forest. MLlib models are saved first so their node table can be read."""
        if isinstance(model.classifier, BoostingModel):
            return cls(model.encoder, model.classifier.trees)
        is_forest = isinstance(model.classifier, RandomForestClassificationModel)
        if not is_forest and not isinstance(model.classifier, GBTClassificationModel):
            raise TypeError(
                f"Only trees can be converted, not a {type(model.classifier).__name__}."
            )
        path = f"{scratch_folder(spark, 'trees')}/model"
        model.classifier.save(path)
        mllib_trees = defaultdict(dict)
        for row in collect_bounded(
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*"),
            MAX_NODES,
            "tree nodes",
        ):
            mllib_trees[row.treeID][row.id] = row
        weights = model.classifier.treeWeights

        def get_leaf_value(leaf: Row) -> float:
            """Return the leaf's margin contribution. Forests average fraud rates; MLlib GBTs sum to log-odds / 2."""
            if is_forest:
                return leaf.impurityStats[1] / sum(leaf.impurityStats) / len(weights)
            return 2 * weights[leaf.treeID] * leaf.prediction

        return cls(
            model.encoder,
            tuple(
                dict(_convert_mllib_tree(mllib_trees[i], get_leaf_value))
                for i in range(len(weights))
            ),
            is_forest,
        )

    def first_trees(self, n_trees: int) -> "TreeModel":
        """Return the model truncated to its first ``n_trees`` boosting rounds."""
        return replace(self, trees=self.trees[:n_trees])

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes of a boosted model, including their cover, as ``TREE_SCHEMA`` rows."""
        if self.sums_probabilities:
            raise TypeError(
                "The leaves of this table are log-odds. Save a forest as a RiskModel."
            )
        names = self.encoder.names
        records = []
        for tree_no, tree in enumerate(self.trees):
            for node_no, node in sorted(tree.items()):
                is_leaf = node.feature_no is None
                feature = "" if is_leaf else names[node.feature_no]
                records.append(
                    (
                        tree_no,
                        node_no,
                        is_leaf,
                        feature,
                        node.threshold,
                        node.value,
                        node.cover,
                        node.gain,
                    )
                )
        return create_local_dataframe(spark, records, TREE_SCHEMA)

    def importances(self, spark: SparkSession, top: int | None = None) -> DataFrame:
        """Rank features by mean split gain, normalised to sum to 1."""
        gains = defaultdict(list)
        for tree in self.trees:
            for node in tree.values():
                gains[node.feature_no].append(node.gain)
        mean_gains = [
            fmean(gains.get(feature_no, [0.0]))
            for feature_no in range(self.encoder.width)
        ]
        total = math.fsum(mean_gains) or 1.0
        return build_importance_table(
            spark, self.encoder.names, [gain / total for gain in mean_gains], top
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``score`` (the fraud probability) and ``prediction``."""
        return self.score_encoded(self.encoder.encode(df)).drop(FEATURES)

    def score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but for a DataFrame that already has a ``features`` column.

        Trees are evaluated on Arrow batches. A single SQL expression with hundreds of nodes is too large for the JVM
        to compile and runs several times slower.
        """
        trees = self.trees

        @F.arrow_udf("margin double")
        def predict_margins(features: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [margins(to_matrix(features), trees)], ["margin"]
            )

        return self._apply(predict_margins, encoded_df)

    def explain(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score`, plus ``features``, ``base_value`` and the margin's exact Shapley ``attributions``."""
        trees = self.trees

        @F.arrow_udf("margin double, attributions array<double>")
        def explain_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for feature_matrix in coalesce_to_matrices(batches, EXPLAINED_CELLS):
                results = [
                    margins(feature_matrix, trees),
                    from_matrix(attributions(feature_matrix, trees)),
                ]
                yield pa.StructArray.from_arrays(results, ["margin", "attributions"])

        return self._apply(explain_batches, self.encoder.encode(df)).withColumn(
            "base_value", F.lit(base_value(trees))
        )

    def _apply(self, scoring_udf, encoded_df: DataFrame) -> DataFrame:
        # Mark the UDF as nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
        results_df = encoded_df.withColumn(
            "_results", scoring_udf.asNondeterministic()(FEATURES)
        )
        score_exprs = [
            "1 / (1 + exp(-_results.margin)) AS score",
            "INT(_results.margin > 0) AS prediction",
        ]
        if self.sums_probabilities:
            score_exprs = [
                "least(_results.margin, 1D) AS score",
                "INT(_results.margin > 0.5) AS prediction",
            ]
        return results_df.selectExpr("*", "_results.*", *score_exprs).drop("_results")


def _convert_mllib_tree(
    mllib_nodes: Mapping[int, Row],
    get_leaf_value: Callable[[Row], float],
    mllib_id: int = 0,
    node_no: int = ROOT,
) -> Iterator[tuple[int, Node]]:
    """Renumber an MLlib tree's nodes. Thresholds are adjusted because MLlib sends equal values to the left child."""
    row = mllib_nodes[mllib_id]
    if row.leftChild < 0:
        yield node_no, Node(None, 0.0, get_leaf_value(row), float(row.rawCount), 0.0)
        return
    threshold = math.nextafter(row.split.leftCategoriesOrThreshold[0], math.inf)
    yield node_no, Node(
        row.split.featureIndex,
        threshold,
        0.0,
        float(row.rawCount),
        row.gain * row.impurityStats[0],
    )
    for child_id, child_no in zip(
        (row.leftChild, row.rightChild), children(node_no), strict=True
    ):
        yield from _convert_mllib_tree(mllib_nodes, get_leaf_value, child_id, child_no)
