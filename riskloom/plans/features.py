"""Feature engineering and encoding. Fitted encoders are saved to ``encoder_path`` for ``Encoder.load``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.incremental import FeatureStore
from riskloom.models.encoder import Encoder
from riskloom.operators import features
from riskloom.operators.ordered import with_range_partition_id
from riskloom.plans.datasets import (
    country_index,
    distinct_purchases,
    is_holdout,
    purchase_features,
)
from riskloom.schemas import (
    CARD_NUMERIC,
    FEATURES,
    MODEL_INPUT_COLUMNS,
    PURCHASE_MODEL_SCHEMA,
    ROW_ID,
    TIME_FEATURE_TYPES,
    VELOCITY_FEATURE_TYPES,
)
from riskloom.sources.tables import read_table
from riskloom.workspace import materialize, scratch_folder

FIRST_DAY_SECONDS = 86_400
DELIVERIES = 3


def purchase_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour of day, day of week and seconds since signup for each purchase."""
    return features.with_time_features(read_table(spark, data_dir, "purchases")).select(
        ROW_ID, *TIME_FEATURE_TYPES
    )


def purchase_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and device transaction counts and the user's daily transaction rate for each purchase."""
    return features.with_velocity_features(
        read_table(spark, data_dir, "purchases")
    ).select(ROW_ID, *VELOCITY_FEATURE_TYPES)


def point_in_time_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity features for cleaned purchases using only data at or before each purchase time."""
    return features.point_in_time_velocity(distinct_purchases(spark, data_dir))


def incremental_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert purchases in batches and return the feature table. The last batch is replayed to simulate a retry."""
    store = FeatureStore(
        spark, scratch_folder(spark, "features"), country_index(spark, data_dir)
    )
    purchases = with_range_partition_id(
        read_table(spark, data_dir, "purchases"), "delivery", ROW_ID, DELIVERIES
    )
    for batch_id in (*range(DELIVERIES), DELIVERIES - 1):
        store.merge(purchases.filter(F.col("delivery") == batch_id))
    return store.read().select(*PURCHASE_MODEL_SCHEMA)


def standard_scale(
    spark: SparkSession, data_dir: str, encoder_path: str | None = None
) -> DataFrame:
    """Standardise all card payments using the first day's means and standard deviations."""
    return _scale_by_first_day(spark, data_dir, "standard", encoder_path)


def minmax_scale(
    spark: SparkSession, data_dir: str, encoder_path: str | None = None
) -> DataFrame:
    """Min-max scale all card payments so that the first day's values map to [0, 1]."""
    return _scale_by_first_day(spark, data_dir, "minmax", encoder_path)


def one_hot_encode(
    spark: SparkSession, data_dir: str, encoder_path: str | None = None
) -> DataFrame:
    """One-hot encode each purchase's source, browser and sex using the categories in the pre-holdout data."""
    purchases = read_table(spark, data_dir, "purchases")
    encoder = Encoder.fit(
        purchases.filter(~is_holdout()), [], ["source", "browser", "sex"]
    )
    _save_encoder(spark, encoder, encoder_path)
    return encoder.encode(purchases).select(
        ROW_ID, F.col(FEATURES).cast("array<int>").alias("indicators")
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, encoder_path: str | None = None
) -> DataFrame:
    """Encode purchases as a sparse matrix with feature names, fitting the encoder on pre-holdout data."""
    df = materialize(purchase_features(spark, data_dir))
    encoder = Encoder.fit(df.filter(~is_holdout()), *MODEL_INPUT_COLUMNS["purchase"])
    _save_encoder(spark, encoder, encoder_path)
    return encoder.entries(df)


def _scale_by_first_day(
    spark: SparkSession, data_dir: str, scaler: str, encoder_path: str | None
) -> DataFrame:
    payments = read_table(spark, data_dir, "card_payments")
    encoder = Encoder.fit(
        payments.filter(F.col("time_s") < FIRST_DAY_SECONDS), CARD_NUMERIC, [], scaler
    )
    _save_encoder(spark, encoder, encoder_path)
    return encoder.scale(payments).select(ROW_ID, *CARD_NUMERIC)


def _save_encoder(spark: SparkSession, encoder: Encoder, path: str | None) -> None:
    encoder.save(spark, path or f"{scratch_folder(spark, 'model')}/encoder")
