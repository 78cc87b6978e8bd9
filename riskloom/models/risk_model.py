"""A model that combines an encoder and a classifier to score unencoded data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.encoder import Encoder
from riskloom.models.learners import Learner, TrainingSet, score_rows
from riskloom.schemas import FEATURES
from riskloom.sources.files import require_safe_overwrite
from riskloom.sources.tables import create_local_dataframe
from riskloom.workspace import run_in_parallel


@dataclass(frozen=True)
class RiskModel:
    """A fitted ``pyspark.ml`` classifier and its feature encoder."""

    encoder: Encoder
    classifier: Model

    @classmethod
    def fit(
        cls,
        learner: Learner | Estimator,
        train_df: DataFrame,
        numeric: Sequence[str] | None = None,
        categorical: Sequence[str] | None = None,
        scaler: str = "standard",
    ) -> "RiskModel":
        """Fit the encoder and classifier on materialized training data with ``row_id`` and ``class`` columns."""
        encoder = Encoder.fit(train_df, numeric, categorical, scaler)
        return cls(encoder, TrainingSet.encode(train_df, encoder).fit(learner))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a model from its self-contained directory."""
        encoder, stages = run_in_parallel(
            spark,
            [
                lambda: Encoder.load(spark, f"{path}/encoder"),
                lambda: PipelineModel.read()
                .session(spark)
                .load(f"{path}/classifier")
                .stages,
            ],
        )
        (classifier,) = stages
        expected = classifier.numFeatures
        actual = encoder.width
        if expected != actual:
            raise ValueError(
                f"The model at {path} expects {expected} features, but its encoder makes {actual}."
            )
        return cls(encoder, classifier)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier, encoder and feature names, overwriting any previous save."""
        require_safe_overwrite(
            spark, f"{path}/classifier", own_names=("metadata", "stages")
        )
        writer = PipelineModel([self.classifier]).write().overwrite()
        run_in_parallel(
            spark,
            [
                lambda: self.encoder.save(spark, f"{path}/encoder"),
                lambda: writer.save(f"{path}/classifier"),
            ],
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the fraud probability) and ``prediction`` (1 if the score exceeds 0.5)."""
        return score_rows(self.classifier, self.encoder, df).drop(FEATURES)

    def coefficients(self) -> dict[str, float]:
        """Return a linear model's coefficients by feature name, plus its ``'intercept'``."""
        coefs = dict(
            zip(
                self.encoder.names,
                self.classifier.coefficients.toArray().tolist(),
                strict=True,
            )
        )
        return {**coefs, "intercept": self.classifier.intercept}

    def importances(self, spark: SparkSession, top: int | None = None) -> DataFrame:
        """Rank the features of a random forest or boosted model by normalised impurity reduction."""
        if not hasattr(self.classifier, "featureImportances"):
            raise TypeError(
                f"A {type(self.classifier).__name__} has no feature importances."
            )
        return build_importance_table(
            spark,
            self.encoder.names,
            self.classifier.featureImportances.toArray().tolist(),
            top,
        )


def build_importance_table(
    spark: SparkSession,
    names: Sequence[str],
    importances: Sequence[float],
    top: int | None = None,
) -> DataFrame:
    """Return the ``top`` features (default all) with ``importance`` and ``importance_rank``. Ties keep input order."""
    ranked = sorted(zip(names, importances, strict=True), key=lambda pair: -pair[1])[
        :top
    ]
    records = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        spark,
        records,
        {"feature": "string", "importance": "double", "importance_rank": "int"},
    )
