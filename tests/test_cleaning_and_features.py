import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.operators.cleaning import (
    clean_purchases,
    clean_rows,
    deduplicate_rows,
    handle_missing,
)
from riskloom.operators.features import (
    point_in_time_velocity,
    with_time_features,
    with_velocity_features,
)
from riskloom.schemas import TIME_FEATURE_TYPES, VELOCITY_FEATURE_TYPES
from riskloom.sources.tables import read_table
from tests.helpers import assert_same_rows, column, table

PURCHASE_TIMES_SCHEMA = "row_id bigint, user_id bigint, device_id string, signup_time timestamp_ntz, purchase_time timestamp_ntz"


def test_imputes_missing_values_with_constant_median_or_smallest_mode(spark):
    columns = {
        "row_id bigint": [1, 2, 3, 4, 5],
        "given double": [1.0, math.nan, None, 1.0, 1.0],
        "whole int": [1, 2, 3, 10, None],
        "tied string": ["b", "a", "b", "a", None],
        "flag boolean": [True, True, False, None, None],
        "no_text string": [None] * 5,
        "no_number double": [math.nan] * 5,
        "no_time timestamp_ntz": [None] * 5,
    }
    df = table(spark, ", ".join(columns), zip(*columns.values(), strict=True))
    filled_df = handle_missing(df, "fill", {"given": -1.0, "not_there": 0})
    assert column(filled_df, "given") == [1.0, -1.0, -1.0, 1.0, 1.0]
    assert tuple(filled_df.filter("row_id = 5").first()) == (
        5,
        1.0,
        2.5,
        "a",
        True,
        "Unknown",
        None,
        None,
    )


def test_handle_missing_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="Unknown strategy 'guess'"):
        handle_missing(spark.range(1), "guess")


def test_deduplication_treats_null_and_nan_as_equal(spark):
    df = table(
        spark,
        "row_id bigint, x double",
        [(3, None), (2, math.nan), (5, 0.0), (4, -0.0)],
    )
    assert_same_rows(deduplicate_rows(df).collect(), [(2, None), (4, 0.0)])


def test_clean_purchases_can_keep_incomplete_rows_and_run_without_ip_ranges(
    spark, awkward_dir
):
    purchases_df = read_table(spark, awkward_dir, "purchases")
    lenient_df = clean_purchases(purchases_df, keep_incomplete=True)
    assert lenient_df.columns == [*purchases_df.columns, "ip_int"]
    assert clean_rows(purchases_df).count() < lenient_df.count() < purchases_df.count()


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_rows(read_table(spark, awkward_dir, "purchases"))
    assert_same_rows(clean_rows(cleaned_df).collect(), cleaned_df.collect())


def test_time_and_velocity_features_match_expected_values(spark):
    signup_time = datetime(2020, 1, 1, 10)
    rows = [
        (1, 1, "d1", signup_time, datetime(2020, 1, 1, 12)),
        (2, 1, "d1", signup_time, datetime(2020, 1, 3, 14)),
        (3, 2, None, datetime(2020, 1, 9), datetime(2020, 1, 5, 9)),
        (4, None, "d1", None, datetime(2020, 1, 6)),
        (5, 3, "d2", signup_time, None),
    ]
    features_df = with_velocity_features(
        with_time_features(table(spark, PURCHASE_TIMES_SCHEMA, rows))
    )
    expected = [
        (1, 12, 2, 7_200.0, 2, 3, 0.96),
        (2, 14, 4, 187_200.0, 2, 3, 0.96),
        (3, 9, 6, 0.0, 1, None, 1.0),
        (4, 0, 0, 0.0, None, 3, None),
        (5, None, None, 0.0, 1, 1, None),
    ]
    assert_same_rows(
        features_df.select(
            "row_id", *TIME_FEATURE_TYPES, *VELOCITY_FEATURE_TYPES
        ).collect(),
        expected,
    )


def test_time_features_ignore_dst_transition(spark):
    df = table(
        spark,
        PURCHASE_TIMES_SCHEMA,
        [(1, 1, "d", datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 2, 30, 0, 1))],
    )
    assert tuple(with_time_features(df).select(*TIME_FEATURE_TYPES).first()) == (
        2,
        6,
        5_400.000001,
    )


def test_point_in_time_features_do_not_leak_future_purchases(spark, awkward_dir):
    cleaned_df = clean_rows(read_table(spark, awkward_dir, "purchases"))
    rows_before_cutoff = set(
        point_in_time_velocity(
            cleaned_df.filter(F.to_date("purchase_time") < "2025-06-01")
        ).collect()
    )
    assert rows_before_cutoff
    assert rows_before_cutoff < set(point_in_time_velocity(cleaned_df).collect())
