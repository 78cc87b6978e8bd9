"""Backtests and review queues for risk rules that complement the models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import behaviour
from riskloom.operators.anomalies import rank_account_anomalies
from riskloom.operators.rings import device_rings
from riskloom.plans.datasets import distinct_purchases, purchase_clean
from riskloom.sources.tables import write_table
from riskloom.workspace import scratch_folder


def signup_step_up_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly fraud coverage and customer friction of step-up verification within 24 hours of signup."""
    return behaviour.estimate_step_up_impact(distinct_purchases(spark, data_dir))


def device_velocity_review(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Write and return a review queue of purchases whose device had at least five in the trailing 24 hours."""
    review_queue = behaviour.find_high_velocity_device_purchases(
        distinct_purchases(spark, data_dir)
    )
    return write_table(
        review_queue,
        f"{report_dir or scratch_folder(spark, 'report')}/device_review_queue",
    )


def country_fraud_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly fraud rates by country, flagging those above twice the rate of the previous four weeks."""
    return behaviour.detect_fraud_spikes(purchase_clean(spark, data_dir))


def dormant_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that made at least three purchases within 24 hours after 60 or more days of inactivity."""
    return behaviour.detect_reactivation_bursts(distinct_purchases(spark, data_dir))


def account_anomaly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank established accounts each month by deviation from their own historical baseline."""
    return rank_account_anomalies(purchase_clean(spark, data_dir))


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ring (connected component over shared devices), with its size and fraud count."""
    return device_rings(distinct_purchases(spark, data_dir))
