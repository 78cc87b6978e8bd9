"""Train/test splits, sampling, cross-validation folds and resampling for class imbalance."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.encoder import Encoder
from riskloom.models.experiment import encode_for_training
from riskloom.operators import sampling
from riskloom.operators.neighbours import APPROXIMATE_REACH, nearest_neighbours
from riskloom.operators.resampling import SMOTE_NEIGHBOURS, ClassCounts, Resampler
from riskloom.plans.datasets import (
    card_clean,
    distinct_purchases,
    is_holdout,
    purchase_features,
)
from riskloom.schemas import LABEL, MODEL_INPUT_COLUMNS, ROW_ID
from riskloom.sources.tables import write_table
from riskloom.workspace import run_in_parallel, materialize, scratch_folder

# Resampling strategies included in the report, as name -> (method, class ratio).
RESAMPLINGS = {
    "none": ("none", 1.0),
    "smote": ("smote", 1.0),
    "smote_half": ("smote", 0.5),
    "undersample": ("undersample", 1.0),
    "undersample_half": ("undersample", 0.5),
}


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean purchase to train or test using an 80/20 split stratified by label."""
    return sampling.with_split_side(_load_purchase_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean purchase to one of five validation folds, stratified by label."""
    return sampling.with_folds(_load_purchase_labels(spark, data_dir), folds=5)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 30% of the clean card payments, preserving the fraud rate."""
    return sampling.sample_by_fraction(
        materialize(card_clean(spark, data_dir)), share=0.3
    )


def fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 2,000 clean purchases."""
    return sampling.sample_by_size(
        materialize(distinct_purchases(spark, data_dir)), size=2_000
    )


def majority_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the clean card payments by undersampling the majority class to the size of the minority class."""
    return Resampler(materialize(card_clean(spark, data_dir))).undersample()


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours among standardised minority-class card payments."""
    encoded_df = _standardise_payments(materialize(card_clean(spark, data_dir)))
    return nearest_neighbours(
        encoded_df.filter(F.col(LABEL) == ClassCounts.of(encoded_df).minority),
        SMOTE_NEIGHBOURS,
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours among encoded fraudulent purchases, pruning distant cells."""
    features_df = materialize(purchase_features(spark, data_dir))
    encoder = Encoder.fit(
        features_df.filter(~is_holdout()), *MODEL_INPUT_COLUMNS["purchase"]
    )
    return nearest_neighbours(
        encoder.encode(features_df.filter(F.col(LABEL) == 1)),
        SMOTE_NEIGHBOURS,
        APPROXIMATE_REACH,
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SMOTE-balanced, standardised card payments and return the synthetic rows with both parent IDs."""
    resampler = Resampler(
        _standardise_payments(materialize(card_clean(spark, data_dir)))
    )
    synthetic_df = resampler.synthetic_rows()
    write_table(
        resampler.together_with(synthetic_df),
        f"{output_dir or scratch_folder(spark, 'resampled')}/smote",
    )
    return synthetic_df


def resample_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a resampled card training set per ``RESAMPLINGS`` strategy and report class balance before and after."""
    train_df, _ = sampling.train_test_split(materialize(card_clean(spark, data_dir)))
    resampler, output_dir = Resampler(
        _standardise_payments(train_df)
    ), output_dir or scratch_folder(spark, "resampled")
    results = {
        name: resampler.resample(method, ratio)
        for name, (method, ratio) in RESAMPLINGS.items()
    }
    run_in_parallel(
        spark,
        [
            partial(write_table, result.rows, f"{output_dir}/{name}")
            for name, result in results.items()
        ],
    )
    reports = [
        result.report.select(F.lit(name).alias("method"), "*")
        for name, result in results.items()
    ]
    return write_table(reduce(DataFrame.unionByName, reports), f"{output_dir}/report")


def _load_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(distinct_purchases(spark, data_dir).select(ROW_ID, LABEL))


def _standardise_payments(payments: DataFrame) -> DataFrame:
    return encode_for_training(
        Encoder.fit(payments, *MODEL_INPUT_COLUMNS["card"]), payments
    )
