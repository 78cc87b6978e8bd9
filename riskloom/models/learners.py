"""Classifier hyperparameters and training on encoded data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED
from riskloom.models.boosting import Boosting
from riskloom.models.encoder import Encoder
from riskloom.operators.resampling import ClassCounts
from riskloom.schemas import FEATURES, LABEL, ROW_ID
from riskloom.workspace import materialize

FRAUD_THRESHOLD = 0.5
# Training makes hundreds of passes, each with fixed per-task overhead, so partitions should be neither tiny nor huge.
LEAST_PARTITION_CELLS = 200_000
MOST_PARTITION_CELLS = 16_000_000

_MLLIB_COLUMNS = {
    "featuresCol": "_vector",
    "labelCol": LABEL,
    "predictionCol": "_verdict",
    "rawPredictionCol": "_raw",
    "probabilityCol": "_probability",
}


class Learner(Protocol):
    """A classifier configuration whose hyperparameters may depend on the class counts."""

    def estimator(self, counts: ClassCounts) -> Estimator:
        """Create an unfitted ``pyspark.ml`` classifier."""

    def class_weights(self, counts: ClassCounts) -> tuple[float, float] | None:
        """Return the (legitimate, fraud) class weights, or None for no weighting."""


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with balanced class weights.

    Minimises half the squared L2 norm of the coefficients plus ``loss_weight`` times the weighted sum of log losses.
    """

    loss_weight: float = 1.0
    max_iterations: int = 1_000
    tolerance: float = 1e-8

    def estimator(self, counts: ClassCounts) -> Estimator:
        # MLlib averages the loss and, by default, regularises the coefficients of standardised features.
        reg_param = 1 / (self.loss_weight * counts.total)
        return LogisticRegression(
            regParam=reg_param,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )

    def class_weights(self, counts: ClassCounts) -> tuple[float, float]:
        return counts.total / (2 * counts.legit), counts.total / (2 * counts.frauds)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with log loss.

    ``fraud_weight`` is the weight of a fraud row relative to a legitimate row. The default balances the two classes.
    """

    n_trees: int = 200
    max_depth: int = 5
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 10
    bins: int = 64
    seed: int = SEED
    fraud_weight: float | None = None

    def estimator(self, counts: ClassCounts) -> Estimator:
        return Boosting(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
            classWeights=self.class_weights(counts),
        )

    def class_weights(self, counts: ClassCounts) -> tuple[float, float]:
        return 1.0, float(
            counts.legit / max(counts.frauds, 1)
            if self.fraud_weight is None
            else self.fraud_weight
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest without class weights."""

    n_trees: int = 100
    max_depth: int = 8
    seed: int = SEED

    def estimator(self, counts: ClassCounts) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.n_trees, maxDepth=self.max_depth, seed=self.seed
        )

    def class_weights(self, counts: ClassCounts) -> None:
        return None


@dataclass(frozen=True)
class GenericClassifier:
    """An adapter for any preconfigured ``pyspark.ml`` classifier."""

    classifier: Estimator

    def estimator(self, counts: ClassCounts) -> Estimator:
        return self.classifier.copy()

    def class_weights(self, counts: ClassCounts) -> None:
        return None


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, materialized once and reused across fits."""

    rows: DataFrame
    counts: ClassCounts

    @classmethod
    def store(cls, encoded_df: DataFrame, width: int) -> "TrainingSet":
        """Materialize rows with ``row_id``, ``class`` and ``width`` ``features``, as sparse vectors where smaller."""
        dense_df = encoded_df.select(
            ROW_ID,
            LABEL,
            array_to_vector(FEATURES).alias(
                "_dense", metadata=_vector_size_metadata(width)
            ),
        )
        vectors_df = VectorAssembler(
            inputCols=["_dense"], outputCol="_vector"
        ).transform(dense_df)
        return cls._of_vectors(vectors_df, width, ClassCounts.of(encoded_df))

    @classmethod
    def encode(cls, df: DataFrame, encoder: Encoder) -> "TrainingSet":
        """Like :meth:`store`, but for unencoded rows. Avoids building dense one-hot arrays."""
        return cls._of_vectors(
            encoder.with_vector(df, "_vector"), encoder.width, ClassCounts.of(df)
        )

    @classmethod
    def _of_vectors(
        cls, vectors_df: DataFrame, width: int, counts: ClassCounts
    ) -> "TrainingSet":
        """Materialize vectors with a partition count and row order that depend only on the data.

        Learners sample rows by position within a partition, so this makes a seed produce the same model on any
        cluster, even when a task is retried.
        """
        if not counts.smaller:
            raise ValueError(
                f"Training needs both classes, not {counts.legit} honest rows and {counts.frauds} frauds."
            )
        num_cells = counts.total * width
        num_partitions = max(
            1,
            math.isqrt(num_cells // LEAST_PARTITION_CELLS),
            math.ceil(num_cells / MOST_PARTITION_CELLS),
        )
        labelled_df = vectors_df.select(
            ROW_ID,
            LABEL,
            F.col("_vector").alias("_vector", metadata=_vector_size_metadata(width)),
        )
        sorted_df = labelled_df.repartition(
            num_partitions, ROW_ID
        ).sortWithinPartitions(ROW_ID)
        return cls(materialize(sorted_df.select(LABEL, "_vector")), counts)

    def fit(self, learner: Learner | Estimator) -> Model:
        """Fit one classifier."""
        estimator, train_df = self._prepare(
            GenericClassifier(learner) if isinstance(learner, Estimator) else learner
        )
        return estimator.fit(train_df)

    def fit_depths(self, trees: BoostedTrees, depths: Sequence[int]) -> list[Model]:
        """Fit one boosted model per depth, sharing passes over the data."""
        estimator, train_df = self._prepare(trees)
        return estimator.fit_depths(train_df, depths)

    def _prepare(self, learner: Learner) -> tuple[Estimator, DataFrame]:
        estimator = learner.estimator(self.counts)
        column_params = dict(_MLLIB_COLUMNS)
        train_df = self.rows
        if weights := learner.class_weights(self.counts):
            train_df = train_df.withColumn(
                "_weight", F.lit(list(weights))[F.col(LABEL)]
            )
            column_params["weightCol"] = "_weight"
        for param, column in column_params.items():
            if estimator.hasParam(param):
                estimator.set(estimator.getParam(param), column)
        return estimator, train_df


def score_rows(classifier: Model, encoder: Encoder, df: DataFrame) -> DataFrame:
    """Add ``score`` and ``prediction``. The score falls back to the predicted label if there are no probabilities."""
    predictions_df = classifier.transform(encoder.with_vector(df, "_vector"))
    score = (
        vector_to_array("_probability")[1]
        if "_probability" in predictions_df.columns
        else F.col("_verdict")
    )
    scored_df = predictions_df.withColumn("score", score).withColumn(
        "prediction", (F.col("score") > FRAUD_THRESHOLD).cast("int")
    )
    return scored_df.drop("_vector", "_verdict", "_raw", "_probability")


def _vector_size_metadata(width: int) -> dict:
    return {"ml_attr": {"num_attrs": width}}
