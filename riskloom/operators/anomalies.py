"""Monthly anomaly detection for established accounts whose behaviour deviates from their own history.

Models that rely on time since signup miss fraud on established accounts. This module uses neither that feature nor
the label.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.times import month_start
from riskloom.operators.ordered import with_row_number
from riskloom.operators.skew import join_lookup
from riskloom.workspace import materialize

# Maps each novelty feature to its source column.
NOVELTY_FEATURES = {
    "new_source_share": "source",
    "new_browser_share": "browser",
    "new_device_share": "device_id",
    "new_country_share": "country",
}
# Standard deviation floor, so a small change does not give an extreme z-score on accounts with near-constant prices.
MIN_LOG_PRICE_SPREAD = 0.25


def rank_account_anomalies(
    purchases_df: DataFrame, min_history: int = 3, min_age_days: int = 30
) -> DataFrame:
    """Rank the established accounts with purchases in each month by descending ``anomaly_score``.

    An account is established once it has ``min_history`` purchases in earlier months, the first at least
    ``min_age_days`` before the month starts. Each ``NOVELTY_FEATURES`` column is the fraction of the month's purchases
    with a value new to the account. ``price_shift`` is the z-score of the month's mean log price against the account's
    history, and ``pace_ratio`` is the month's purchase count divided by the historical monthly average. The score is
    the mean of the four novelty features and the two spending metrics, each scaled to the range 0 to 1.
    """
    log_price = F.log1p(F.greatest("purchase_value", F.lit(0.0)))
    purchase_time = F.col("purchase_time")
    events_df = materialize(
        purchases_df.select(
            "user_id",
            month_start(purchase_time).alias("review_month"),
            purchase_time,
            log_price.alias("price"),
            *NOVELTY_FEATURES.values(),
        )
    )
    is_established = (F.col("history_n") >= min_history) & (
        F.datediff("review_month", "first_day") >= min_age_days
    )
    spending_df = materialize(
        _compare_spending_to_history(events_df).filter(is_established)
    )
    # Most accounts buy once and are never reviewed, so filter them out to avoid shuffling their events.
    established_ids_df = spending_df.select("user_id").distinct()
    established_events_df = join_lookup(
        events_df,
        established_ids_df,
        ["user_id"],
        "left_semi",
        spread_by="purchase_time",
    )
    features_df = spending_df.join(
        _count_first_seen_values(established_events_df),
        ["user_id", "review_month"],
        "left",
    ).withColumns(
        {
            feature: F.zeroifnull(feature) / F.col("recent_n")
            for feature in NOVELTY_FEATURES
        }
    )
    score_components = [
        *map(F.col, NOVELTY_FEATURES),
        F.expr("abs(price_shift) / (abs(price_shift) + 2)"),
        F.expr("greatest(1 - 1 / pace_ratio, 0)"),
    ]
    scored_df = features_df.select(
        "review_month",
        "user_id",
        "history_n",
        "recent_n",
        *NOVELTY_FEATURES,
        "price_shift",
        "pace_ratio",
        F.round(sum(score_components) / len(score_components), 9).alias(
            "anomaly_score"
        ),
    )
    return with_row_number(
        scored_df, "review_rank", ["review_month"], [F.desc("anomaly_score"), "user_id"]
    )


def _compare_spending_to_history(events_df: DataFrame) -> DataFrame:
    monthly_df = events_df.groupBy("user_id", "review_month").agg(
        F.count("*").alias("recent_n"),
        F.sum("price").alias("total"),
        F.sum(F.col("price") ** 2).alias("squares"),
        F.min("purchase_time").cast("date").alias("day"),
    )
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("review_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_n = F.sum("recent_n").over(history_window)
    first_day = F.min("day").over(history_window)
    mean = F.sum("total").over(history_window) / history_n
    variance = F.greatest(
        F.sum("squares").over(history_window) / history_n - mean**2,
        F.lit(MIN_LOG_PRICE_SPREAD**2),
    )
    history_months = F.months_between("review_month", F.trunc(first_day, "month"))
    return monthly_df.select(
        "user_id",
        "review_month",
        "recent_n",
        history_n.alias("history_n"),
        first_day.alias("first_day"),
        ((F.col("total") / F.col("recent_n") - mean) / F.sqrt(variance)).alias(
            "price_shift"
        ),
        (F.col("recent_n") * history_months / history_n).alias("pace_ratio"),
    )


def _count_first_seen_values(events_df: DataFrame) -> DataFrame:
    """For each account, month and novelty feature, count the purchases with a value first seen in that month."""
    unpivoted_df = events_df.unpivot(
        ["user_id", "review_month"], list(NOVELTY_FEATURES.values()), "habit", "value"
    )
    first_seen_df = (
        unpivoted_df.groupBy("user_id", "habit", "value", "review_month")
        .count()
        .groupBy("user_id", "habit", "value")
        .agg(
            F.min("review_month").alias("review_month"),
            F.min_by("count", "review_month").alias("count"),
        )
    )
    count_exprs = [
        F.sum(F.when(F.col("habit") == column, F.col("count"))).alias(feature)
        for feature, column in NOVELTY_FEATURES.items()
    ]
    return first_seen_df.groupBy("user_id", "review_month").agg(*count_exprs)
