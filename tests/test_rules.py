"""Tests for fraud ring detection and account anomaly ranking. Other rules are tested against their reference SQL."""

import random
from datetime import datetime

import numpy as np
import pytest

from riskloom.operators.anomalies import rank_account_anomalies
from riskloom.operators.rings import connected_components
from riskloom.plans import rules
from riskloom.plans.datasets_sql import PURCHASE_CLEAN
from tests import brute_force
from tests.helpers import assert_same_rows, column, table


def test_connected_components_converges_on_long_chains_hubs_and_cycles(spark):
    rng = random.Random(9)
    shuffled_nodes = rng.sample(range(1_000, 2_000), 150)
    edges = [(node, node + 1) for node in range(-60, 60)]
    edges += zip(shuffled_nodes, shuffled_nodes[1:], strict=False)
    edges += [(5_000, leaf) for leaf in range(3_000, 3_100)]
    edges += [
        (rng.randrange(6_000, 6_200), rng.randrange(6_000, 6_200)) for _ in range(150)
    ]
    expected = [
        (node, root)
        for node, root in brute_force.components(edges).items()
        if node != root
    ]
    assert_same_rows(
        connected_components(table(spark, "a bigint, b bigint", edges)).collect(),
        expected,
    )


def test_account_takeover_ranks_first_and_new_account_is_excluded(spark):
    normal_attrs = ("search", "Kelvane", "own", "Cevomia")
    anomalous_attrs = ("banner", "Orvix", "farm", "Ulmomia")
    records = [
        (user_id, datetime(2025, month, 5), 20.0 + month, *normal_attrs)
        for user_id in (1, 2, 3)
        for month in (1, 2, 3)
    ]
    records += [
        (1, datetime(2025, 4, 5), 22.0, *normal_attrs),
        (2, datetime(2025, 4, 5), 22.0, *normal_attrs[:3], "Ulmomia"),
    ]
    records += [
        (user_id, datetime(2025, 4, day), 900.0, *anomalous_attrs)
        for user_id in (3, 4)
        for day in range(1, 6)
    ]
    schema = "user_id bigint, purchase_time timestamp_ntz, purchase_value double, source string, browser string"
    ranked_df = rank_account_anomalies(
        table(spark, f"{schema}, device_id string, country string", records)
    )
    assert column(ranked_df, "user_id", order="review_rank") == [3, 2, 1]
