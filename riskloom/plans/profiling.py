"""Data profiling: class balance, fraud rates, distributions and approximate statistics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.addresses import address_from_number
from riskloom.functions.times import format_month
from riskloom.jobs import profile
from riskloom.operators import sketches, summaries
from riskloom.operators.cleaning import clean_rows
from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.distributions import histograms, kernel_densities
from riskloom.operators.features import with_time_features
from riskloom.operators.quantiles import box_statistics
from riskloom.plans.datasets import (
    card_clean,
    distinct_purchases,
    purchase_clean,
    purchase_features,
)
from riskloom.schemas import (
    CARD_COMPONENTS,
    CARD_NUMERIC,
    LABEL,
    TIME_FEATURE_TYPES,
    VELOCITY_FEATURE_TYPES,
)
from riskloom.sources.tables import read_table
from riskloom.workspace import run_in_parallel, materialize, scratch_folder

RAW_TABLES = {"purchase": "purchases", "card": "card_payments"}


def purchase_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile purchases: missing values, duplicates, class balance, channel mix and highest-risk countries."""
    purchases, ip_ranges = (
        read_table(spark, data_dir, name) for name in ("purchases", "ip_ranges")
    )
    return profile.profile_purchases(
        purchases, ip_ranges, scratch_folder(spark, "report")
    )


def card_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile card payments: missing values, duplicates, class balance, amounts and most predictive components."""
    return profile.profile_cards(
        read_table(spark, data_dir, "card_payments"), scratch_folder(spark, "report")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of both datasets before and after cleaning."""
    stage_dfs = []
    for dataset, table in RAW_TABLES.items():
        raw_df = read_table(spark, data_dir, table)
        for stage, df in (("raw", raw_df), ("clean", clean_rows(raw_df))):
            stage_dfs.append(
                df.select(
                    F.lit(dataset).alias("dataset"), F.lit(stage).alias("stage"), LABEL
                )
            )
    return summaries.class_balance(
        reduce(DataFrame.unionByName, stage_dfs), ["dataset", "stage"]
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles of the engineered features and label, plus the most frequent country."""
    columns = [*TIME_FEATURE_TYPES, *VELOCITY_FEATURE_TYPES, LABEL, "country"]
    return summaries.describe_columns(
        materialize(purchase_features(spark, data_dir).select(columns)), columns
    )


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources, browsers, hours and weekdays by volume and by fraud rate."""
    purchases = with_time_features(distinct_purchases(spark, data_dir))
    return summaries.rank_segments(
        summaries.segment_rates(
            purchases, ["source", "browser", "hour_of_day", "day_of_week"]
        )
    )


def top_risk_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries with the highest fraud rate among those meeting the minimum sample size."""
    return summaries.top_by_fraud_rate(
        purchase_clean(spark, data_dir),
        "country",
        profile.COUNTRY_MIN_ROWS,
        profile.COUNTRIES_SHOWN,
    )


def sex_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate legitimate and fraudulent purchases by sex."""
    return summaries.label_crosstab(distinct_purchases(spark, data_dir), "sex")


def card_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the card components and the label."""
    return correlation_matrix(
        read_table(spark, data_dir, "card_payments"), [*CARD_COMPONENTS, LABEL]
    )


def purchase_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of price and age for the cleaned purchases."""
    return histograms(
        _load_prices_and_ages(spark, data_dir), profile.PURCHASE_BINS
    ).drop("density")


def purchase_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of price and age to overlay on their histograms."""
    return kernel_densities(
        _load_prices_and_ages(spark, data_dir), profile.PURCHASE_BINS
    )


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class densities of hours since signup for purchases and elapsed time for card payments."""
    signup_lags = with_time_features(distinct_purchases(spark, data_dir)).select(
        LABEL, "time_since_signup"
    )
    card_times = card_clean(spark, data_dir).select(LABEL, "time_s")
    purchases, cards = run_in_parallel(
        spark,
        [
            lambda: profile.signup_lag_density(materialize(signup_lags)),
            lambda: profile.card_time_density(materialize(card_times)),
        ],
    )
    return (
        purchases.unionByName(cards)
        .withColumnRenamed("column_name", "measure")
        .drop("upper_edge")
    )


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outliers of price, age and card amount per class."""
    purchases, cards = run_in_parallel(
        spark,
        [
            lambda: box_statistics(
                distinct_purchases(spark, data_dir), ["purchase_value", "age"], [LABEL]
            ),
            lambda: box_statistics(card_clean(spark, data_dir), ["amount"], [LABEL]),
        ],
    )
    return purchases.unionByName(cards)


def approx_quartiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each card feature per class in a single scan."""
    return sketches.approx_quartiles(
        read_table(spark, data_dir, "card_payments"), CARD_NUMERIC, [LABEL]
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of accounts, devices and IP addresses per class, by month and overall."""
    purchases = read_table(spark, data_dir, "purchases").filter(
        "purchase_time IS NOT NULL"
    )
    entities = {
        "accounts": F.col("user_id"),
        "devices": F.col("device_id"),
        "addresses": address_from_number(F.col("ip_address")),
    }
    return sketches.approx_distinct_by_period(
        purchases, format_month(F.col("purchase_time")), entities, [LABEL]
    )


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices, accounts and IP addresses that appear in more than 0.1% of purchases."""
    entities = {
        "device": F.col("device_id"),
        "user": F.col("user_id"),
        "address": address_from_number(F.col("ip_address")),
    }
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "purchases"), entities
    )


def _load_prices_and_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        distinct_purchases(spark, data_dir).select(*profile.PURCHASE_BINS)
    )
