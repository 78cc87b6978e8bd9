"""Backfill each streaming job from historical data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.folder import ModelFolder
from riskloom.plans.datasets import country_index
from riskloom.schemas import ROW_ID
from riskloom.sources.tables import read_table
from riskloom.streaming.bursts import DeviceBursts
from riskloom.streaming.monitor import ModelMonitor
from riskloom.streaming.purchases import CleanPurchases
from riskloom.streaming.scoring import CardScoring, PurchaseScoring
from riskloom.streaming.totals import CountryDailyRates, EntityVelocity
from riskloom.workspace import scratch_folder


def stream_clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, deduplicate and geolocate the purchase feed, dropping incomplete records."""
    job = CleanPurchases(
        spark, scratch_folder(spark, "stream"), country_index(spark, data_dir)
    )
    return job.backfill(read_table(spark, data_dir, "purchase_feed"), ROW_ID)


def stream_entity_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count and velocity for each account and device."""
    job = EntityVelocity(
        spark, scratch_folder(spark, "stream"), spark.sparkContext.defaultParallelism
    )
    return job.backfill(read_table(spark, data_dir, "purchases"), ROW_ID)


def stream_device_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per device session with five or more purchases."""
    job = DeviceBursts(spark, scratch_folder(spark, "stream"))
    return job.backfill(read_table(spark, data_dir, "purchases"), ROW_ID)


def stream_country_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase totals and fraud rates by country and day."""
    countries = country_index(spark, data_dir)
    job = CountryDailyRates(
        spark,
        scratch_folder(spark, "stream"),
        countries,
        spark.sparkContext.defaultParallelism,
    )
    return job.backfill(read_table(spark, data_dir, "purchases"), ROW_ID)


def stream_card_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete card payment with the deployed model."""
    job = CardScoring(
        spark,
        scratch_folder(spark, "stream"),
        ModelFolder(spark, data_dir).deployed("card"),
    )
    return job.backfill(read_table(spark, data_dir, "card_payments"), ROW_ID)


def stream_purchase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean purchase with the deployed model, using velocity features as of its arrival."""
    model = ModelFolder(spark, data_dir).deployed("purchase")
    job = PurchaseScoring(
        spark, scratch_folder(spark, "stream"), country_index(spark, data_dir), model
    )
    return job.backfill(read_table(spark, data_dir, "purchases"), ROW_ID)


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix from its latest score log entry per purchase."""
    job = ModelMonitor(spark, scratch_folder(spark, "stream"))
    return job.backfill(read_table(spark, data_dir, "score_log"), "score_id")
