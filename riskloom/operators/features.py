"""Time and velocity features for purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import SECOND, epoch_micros, micros_between, daily_rate
from riskloom.operators.cleaning import clean_rows
from riskloom.operators.geo import CountryIndex
from riskloom.operators.ordered import Slicing, running_totals
from riskloom.operators.skew import find_hot_keys, with_key_totals
from riskloom.schemas import (
    FEATURE_TABLE_SCHEMA,
    PURCHASES_SCHEMA,
    ROW_ID,
    VELOCITY_FEATURE_TYPES,
)
from riskloom.workspace import materialize, materialize_columns


def seconds_since_signup() -> Column:
    """Return fractional seconds from signup to purchase, or 0 if negative or null."""
    return F.greatest(
        micros_between(F.col("signup_time"), F.col("purchase_time")) / SECOND,
        F.lit(0.0),
    )


def with_time_features(purchases: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, ``day_of_week`` (Monday is 0) and ``time_since_signup``."""
    return purchases.withColumns(
        {
            "hour_of_day": F.hour("purchase_time"),
            "day_of_week": F.weekday("purchase_time"),
            "time_since_signup": seconds_since_signup(),
        }
    )


def with_velocity_features(
    purchases: DataFrame,
    user_column: str = "user_id",
    device_column: str = "device_id",
    time_column: str = "purchase_time",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``user_tx_count``, ``device_tx_count`` and ``user_tx_velocity`` (daily rate over the user's active period).

    The features cover the whole table, including later purchases; see :func:`point_in_time_velocity` for live scoring.
    Null keys produce null features. Pass ``key_source`` to detect hot keys on a table that has similar keys but is
    cheaper to scan. ``purchases`` is then evaluated only once, even if hot keys need a separate aggregation.
    """
    hot_users, hot_devices = find_hot_keys(
        purchases if key_source is None else key_source, [user_column], [device_column]
    )
    if key_source is not None and (hot_users.hashes or hot_devices.hashes):
        purchases = materialize_columns(purchases)
    enriched_df = with_key_totals(
        purchases, hot_devices, {"device_tx_count": F.count(device_column)}
    )
    user_aggs = {
        "user_tx_count": F.count(user_column),
        "_first": F.min(time_column),
        "_last": F.max(time_column),
    }
    enriched_df = with_key_totals(enriched_df, hot_users, user_aggs, source=purchases)
    user_count = F.nullifzero("user_tx_count")
    features = {
        "user_tx_count": user_count,
        "device_tx_count": F.nullifzero("device_tx_count"),
        "user_tx_velocity": daily_rate(user_count, F.col("_first"), F.col("_last")),
    }
    return enriched_df.withColumns(features).select(
        *dict.fromkeys([*purchases.columns, *VELOCITY_FEATURE_TYPES])
    )


def build_feature_table(purchases: DataFrame, country_index: CountryIndex) -> DataFrame:
    """Build the feature table by cleaning typed purchases and adding velocity, country and time features.

    Country and time features are added last to keep them out of the shuffles.
    """
    enriched_df = with_velocity_features(
        clean_rows(purchases.select(*PURCHASES_SCHEMA)), key_source=purchases
    )
    return with_time_features(country_index.locate(enriched_df)).select(
        *FEATURE_TABLE_SCHEMA
    )


def point_in_time_velocity(purchases: DataFrame) -> DataFrame:
    """Compute velocity features as of each purchase, including timestamp ties. Expects no missing values."""
    purchase_time = F.col("purchase_time")
    events = materialize(
        purchases.select(
            ROW_ID,
            "user_id",
            "device_id",
            purchase_time,
            epoch_micros(purchase_time).alias("micros"),
        )
    )
    hot_users, hot_devices = find_hot_keys(events, ["user_id"], ["device_id"])

    enriched_df = with_key_totals(
        events, hot_users, {"first_time": F.min(purchase_time)}
    ).withColumn("one", F.lit(1))
    for name, hot_keys in (
        ("user_tx_count", hot_users),
        ("device_tx_count", hot_devices),
    ):
        slicing = Slicing.of_hot_keys(events, hot_keys, "micros", spread_by=ROW_ID)
        enriched_df = running_totals(
            enriched_df,
            hot_keys.columns,
            "micros",
            at_most={name: "one"},
            slicing=slicing,
        )
    velocity = daily_rate(F.col("user_tx_count"), F.col("first_time"), purchase_time)
    return enriched_df.withColumn("user_tx_velocity", velocity).select(
        ROW_ID, *VELOCITY_FEATURE_TYPES
    )
