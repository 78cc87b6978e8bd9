"""Boundary tests with hand-computed results for the timing rules, charts and thresholds."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.operators import behaviour
from riskloom.operators.drift import population_stability
from tests.helpers import assert_same_rows, column, table

MONDAY = datetime(2025, 1, 6, 12)
DAY = timedelta(days=1)
INSTANT = timedelta(microseconds=1)
PURCHASES_SCHEMA = (
    "row_id bigint, user_id bigint, device_id string, country string, signup_time timestamp_ntz, "
    "purchase_time timestamp_ntz, purchase_value double, class int"
)


def purchases(spark, *events: tuple[int, timedelta, int]):
    """Build a purchases DataFrame from (user ID, time since signup, label) tuples.

    The user ID is also used as the device ID and country. Every purchase has a value of 10.
    """
    rows = [
        (user_id, str(user_id), str(user_id), MONDAY, MONDAY + offset, 10.0, label)
        for user_id, offset, label in events
    ]
    return table(
        spark, PURCHASES_SCHEMA, [(row_id, *row) for row_id, row in enumerate(rows)]
    )


def test_account_is_new_for_exactly_one_day(spark):
    df = purchases(
        spark,
        (1, DAY, 1),
        (2, DAY + INSTANT, 1),
        (3, -DAY, 0),
        (4, 2 * DAY, 0),
        (5, 2 * DAY, 0),
    )
    assert behaviour.estimate_step_up_impact(df).first()[1:] == pytest.approx(
        (5, 2, 2, 1, 10.0, 1 / 2, 1 / 3)
    )


def test_device_velocity_window_is_exactly_one_day_and_includes_ties(spark):
    events = [
        (user_id, offset, 0)
        for user_id in (1, 2)
        for offset in (0 * DAY, DAY / 2, DAY / 2)
    ]
    df = purchases(spark, *events, *[(1, DAY, 0)] * 2, *[(2, DAY + INSTANT, 0)] * 2)
    result = behaviour.find_high_velocity_device_purchases(df).select(
        "row_id", "recent_count", "recent_value"
    )
    assert_same_rows(result.collect(), [(6, 5, 50.0), (7, 5, 50.0)])


def test_reactivation_burst_requires_sixty_inactive_days_and_three_purchases_in_one_day(
    spark,
):
    def make_account_events(
        user_id: int, inactivity: timedelta, burst_duration: timedelta
    ) -> list[tuple]:
        return [
            (user_id, offset, 0)
            for offset in (
                0 * DAY,
                inactivity,
                inactivity + DAY / 2,
                inactivity + burst_duration,
            )
        ]

    events = [
        *make_account_events(1, 60 * DAY, DAY),
        *make_account_events(2, 60 * DAY - INSTANT, DAY),
        *make_account_events(3, 60 * DAY, DAY + INSTANT),
    ]
    result = behaviour.detect_reactivation_bursts(purchases(spark, *events))
    assert_same_rows(result.collect(), [(1, MONDAY + 60 * DAY, 60.0, 3, 30.0, 0)])


def test_fraud_spike_requires_fifty_rows_and_over_twice_the_four_week_rate(spark):
    # Per country: (weeks before the latest week, prior rows, prior frauds, latest rows, latest frauds).
    cases = {1: (4, 50, 5, 50, 11), 2: (4, 50, 5, 50, 10), 3: (5, 50, 5, 50, 11)}
    cases |= {4: (1, 49, 0, 50, 9), 5: (1, 50, 0, 49, 9)}
    events = []
    for country_id, (
        weeks_ago,
        prior_rows,
        prior_frauds,
        latest_rows,
        latest_frauds,
    ) in cases.items():
        events += [
            (country_id, -7 * weeks_ago * DAY, int(n < prior_frauds))
            for n in range(prior_rows)
        ]
        events += [
            (country_id, 0 * DAY, int(n < latest_frauds)) for n in range(latest_rows)
        ]
    assert [
        row.country
        for row in behaviour.detect_fraud_spikes(purchases(spark, *events)).collect()
        if row.wave
    ] == ["1"]


def test_psi_assigns_boundary_values_to_lower_bin_and_counts_unseen_categories(spark):
    records = [*((0, n, "a") for n in range(10)), (1, 8, "a"), (1, 9, None)]
    df = table(spark, "period int, x double, kind string", records)
    drift = population_stability(df, "period", F.col("period") == 0, ["x"], ["kind"])

    def compute_psi_term(actual_share: float, expected_share: float) -> float:
        return (actual_share - expected_share) * math.log(actual_share / expected_share)

    expected_drifted_rows = [
        (
            1,
            "x",
            2,
            0,
            2 * compute_psi_term(0.5, 0.1) + 8 * compute_psi_term(1e-4, 0.1),
        ),
        (1, "kind", 2, 1, compute_psi_term(0.5, 1) + compute_psi_term(0.5, 1e-4)),
    ]
    assert_same_rows(
        drift.collect(),
        [(0, "x", 10, 0, 0.0), (0, "kind", 10, 0, 0.0), *expected_drifted_rows],
    )
