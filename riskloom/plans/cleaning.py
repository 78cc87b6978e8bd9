"""Queries for deduplication, missing value handling and IP geolocation."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import (
    UNKNOWN_TEXT,
    audit_cleaning,
    deduplicate_rows,
    handle_missing,
)
from riskloom.operators.geo import audit_ranges, with_address_integer
from riskloom.plans.datasets import country_index
from riskloom.schemas import LOCATION_TYPES, PURCHASE_VALUE_TYPES, ROW_ID
from riskloom.sources.tables import read_table

# Identifiers have no meaningful median or mode.
IDENTIFIER_FILLS = {"user_id": -1, "device_id": UNKNOWN_TEXT}


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether cleaning keeps each row of the purchase feed, with the reason if it is dropped."""
    return audit_cleaning(
        read_table(spark, data_dir, "purchase_feed"), PURCHASE_VALUE_TYPES
    )


def first_purchase_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ingested purchase for each device."""
    return deduplicate_rows(read_table(spark, data_dir, "purchases"), ["device_id"])


def purchase_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases, keeping the lowest row id. Rows with missing values are retained."""
    return deduplicate_rows(read_table(spark, data_dir, "purchases"))


def purchase_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop purchases with missing values. Duplicates are retained."""
    return handle_missing(read_table(spark, data_dir, "purchases"), "drop")


def purchase_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in purchases with constants, medians and modes."""
    return handle_missing(
        read_table(spark, data_dir, "purchases"), "fill", IDENTIFIER_FILLS
    )


def ip_text_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each IP address in the purchase feed, dotted-decimal or numeric, to an integer."""
    return with_address_integer(
        read_table(spark, data_dir, "purchase_feed").select(ROW_ID, "ip_address")
    )


def ip_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each purchase's country by IP address."""
    return (
        country_index(spark, data_dir)
        .locate(read_table(spark, data_dir, "purchases"))
        .select(ROW_ID, *LOCATION_TYPES)
    )


def ip_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's invalid IP ranges and the addresses that resolve to it."""
    return audit_ranges(read_table(spark, data_dir, "ip_ranges"))
