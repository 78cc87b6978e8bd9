"""Derived datasets shared by many queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import timestamp_literal
from riskloom.operators.cleaning import clean_purchases, clean_rows
from riskloom.operators.features import build_feature_table
from riskloom.operators.geo import CountryIndex
from riskloom.schemas import PURCHASE_MODEL_SCHEMA
from riskloom.sources.csv_tables import write_csv_tables
from riskloom.sources.tables import read_table
from riskloom.workspace import scratch_folder

HOLDOUT_START = "2025-10-01"


def is_holdout() -> Column:
    """Return a predicate for purchases in the holdout period, which must never be used for fitting."""
    return F.col("purchase_time") >= timestamp_literal(HOLDOUT_START)


def country_index(spark: SparkSession, data_dir: str) -> CountryIndex:
    """Build the IP-to-country lookup index from the IP ranges."""
    return CountryIndex.build(read_table(spark, data_dir, "ip_ranges"))


def distinct_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop purchases with missing values and deduplicate, keeping the lowest row id."""
    return clean_rows(read_table(spark, data_dir, "purchases"))


def purchase_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated purchases enriched with the integer IP address and country."""
    return clean_purchases(
        read_table(spark, data_dir, "purchases"), country_index(spark, data_dir)
    )


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input from cleaned purchases: eight numeric and four categorical features, plus the label."""
    features = build_feature_table(
        read_table(spark, data_dir, "purchases"), country_index(spark, data_dir)
    )
    return features.select(*PURCHASE_MODEL_SCHEMA)


def card_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated card payments, which are also the input to the card models."""
    return clean_rows(read_table(spark, data_dir, "card_payments"))


def export_raw_folder(spark: SparkSession, data_dir: str) -> str:
    """Export the purchase feed and IP ranges unchanged as CSV files and return the raw data directory."""
    raw_dir = scratch_folder(spark, "raw")
    exports = {"purchases": "purchase_feed", "ranges": "ip_ranges"}
    write_csv_tables(
        {
            dataset: read_table(spark, data_dir, table)
            for dataset, table in exports.items()
        },
        raw_dir,
    )
    return raw_dir


MODEL_DATASETS = {"purchase": purchase_features, "card": card_clean}
