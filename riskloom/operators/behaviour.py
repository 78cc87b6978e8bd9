"""Time-based risk rules on cleaned purchases: new accounts, device velocity, fraud spikes and dormant accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.times import (
    DAY,
    HOUR,
    epoch_day,
    epoch_micros,
    micros_between,
    month_start,
    period_index,
    week_start,
)
from riskloom.operators.ordered import Slicing, running_totals
from riskloom.operators.skew import find_hot_keys, join_lookup
from riskloom.schemas import LABEL, ROW_ID
from riskloom.workspace import materialize

NEW_ACCOUNT_HOURS = 24


def is_aged_account(hours: int = NEW_ACCOUNT_HOURS) -> Column:
    """Return true if the purchase is more than ``hours`` after signup, and false if either timestamp is null."""
    return F.coalesce(
        micros_between(F.col("signup_time"), F.col("purchase_time")) > hours * HOUR,
        F.lit(False),
    )


def estimate_step_up_impact(
    purchases: DataFrame, hours: int = NEW_ACCOUNT_HOURS
) -> DataFrame:
    """Estimate the monthly fraud coverage and customer friction of step-up verification for all new accounts."""
    is_fraud = F.col(LABEL) == 1
    is_challenged = ~is_aged_account(hours)
    return (
        purchases.groupBy(month_start(F.col("purchase_time")).alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_fraud).alias("frauds"),
            F.count_if(is_challenged).alias("challenged"),
            F.count_if(is_challenged & is_fraud).alias("challenged_frauds"),
            F.sum(
                F.when(is_challenged & is_fraud, F.col("purchase_value")).otherwise(0.0)
            ).alias("value_protected"),
        )
        .withColumn("fraud_coverage", F.expr("try_divide(challenged_frauds, frauds)"))
        .withColumn(
            "legit_friction",
            F.expr("try_divide(challenged - challenged_frauds, n - frauds)"),
        )
    )


def find_high_velocity_device_purchases(
    purchases: DataFrame, min_count: int = 5, hours: int = 24
) -> DataFrame:
    """Return purchases whose device has at least ``min_count`` purchases in the trailing ``hours``, bounds inclusive.

    Time is bucketed into periods as long as the lookback window. Each window then covers the current period up to the
    purchase's offset, plus the previous period from that offset onward. Replicating each purchase into the next period
    turns both parts into running totals, whereas a sliding window would re-aggregate the whole frame for every row.
    """
    lookback_micros = hours * HOUR
    purchase_micros = epoch_micros(F.col("purchase_time"))
    output_columns = [ROW_ID, "device_id", "user_id", "purchase_time"]
    events = materialize(
        purchases.select(
            *output_columns,
            "purchase_value",
            period_index(purchase_micros, lookback_micros).alias("period"),
            F.pmod(purchase_micros, F.lit(lookback_micros)).alias("offset"),
        )
    )
    (hot_devices,) = find_hot_keys(events, ["device_id"])
    replicated_df = events.withColumn(
        "echo", F.explode(F.array(F.lit(0), F.lit(1)))
    ).selectExpr(
        *output_columns,
        "offset",
        "period + echo AS period",
        "echo",
        "1 - echo AS own",
        "IF(echo = 1, purchase_value, 0D) AS echo_value",
        "IF(echo = 0, purchase_value, 0D) AS own_value",
    )
    totals = running_totals(
        replicated_df,
        ["device_id", "period"],
        "offset",
        at_most={"count_now": "own", "value_now": "own_value"},
        at_least={"count_before": "echo", "value_before": "echo_value"},
        slicing=Slicing.of_hot_keys(events, hot_devices, "offset", spread_by=ROW_ID),
    )
    return (
        totals.filter("echo = 0")
        .selectExpr(
            *output_columns,
            "count_now + count_before AS recent_count",
            "value_now + value_before AS recent_value",
        )
        .filter(F.col("recent_count") >= min_count)
    )


def detect_fraud_spikes(
    purchases: DataFrame,
    prior_weeks: int = 4,
    min_rows: int = 50,
    spike_factor: int = 2,
) -> DataFrame:
    """Compare each country's weekly fraud rate with its rate over the preceding calendar weeks.

    ``wave`` flags rates above ``spike_factor`` times the prior rate. Both periods need at least ``min_rows`` purchases.
    """
    weekly_counts = (
        purchases.filter(F.col("country").isNotNull())
        .groupBy("country", week_start(F.col("purchase_time")).alias("week_start"))
        .agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("frauds"))
    )
    prior_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * prior_weeks, -1)
    )
    prior_counts = {
        f"prior_{name}": F.zeroifnull(F.sum(name).over(prior_window))
        for name in ("n", "frauds")
    }
    # Cast to decimal because products of counts can overflow 64-bit integers.
    is_spike = f"CAST(frauds AS DECIMAL(18)) * prior_n > CAST({spike_factor} * prior_frauds AS DECIMAL(18)) * n"
    return weekly_counts.withColumns(prior_counts).selectExpr(
        "*",
        "frauds / n AS fraud_rate",
        "try_divide(prior_frauds, prior_n) AS prior_rate",
        f"least(n, prior_n) >= {min_rows} AND {is_spike} AS wave",
    )


def detect_reactivation_bursts(
    purchases: DataFrame, dormant_days: int = 60, min_purchases: int = 3
) -> DataFrame:
    """Find bursts of at least ``min_purchases`` in 24 hours from accounts inactive for ``dormant_days`` or more.

    Only the first purchase of a day can end a gap of a day or more, so gaps are computed on daily aggregates. This
    limits each window partition to one row per calendar day, even for the most active accounts.
    """
    if dormant_days < 1:
        raise ValueError("A silence lasts at least one day.")
    purchase_time = F.col("purchase_time")
    events = materialize(
        purchases.select(
            ROW_ID,
            "user_id",
            purchase_time,
            "purchase_value",
            LABEL,
            epoch_day(purchase_time).alias("day"),
        )
    )
    previous_time = F.lag("last_time").over(
        Window.partitionBy("user_id").orderBy("day")
    )
    reactivations = (
        events.groupBy("user_id", "day")
        .agg(
            F.min(purchase_time).alias("wake_time"),
            F.max(purchase_time).alias("last_time"),
        )
        .withColumn("silence", micros_between(previous_time, F.col("wake_time")))
        .filter(F.col("silence") >= dormant_days * DAY)
        .select(
            "user_id",
            "wake_time",
            "silence",
            F.explode(F.array("day", F.col("day") + 1)).alias("day"),
        )
    )
    in_burst = micros_between(F.col("wake_time"), purchase_time).between(0, DAY)
    return (
        join_lookup(events, reactivations, ["user_id", "day"], residual=in_burst)
        .groupBy("user_id", "wake_time")
        .agg(
            (F.max("silence") / DAY).alias("silent_days"),
            F.count("*").alias("burst_n"),
            F.sum("purchase_value").alias("burst_value"),
            F.count_if(F.col(LABEL) == 1).alias("burst_frauds"),
        )
        .filter(F.col("burst_n") >= min_purchases)
    )
