import math
from datetime import datetime

import pytest

from riskloom.models.encoder import Encoder, Feature, resolve_column_roles
from riskloom.plans.features import minmax_scale
from riskloom.sources.tables import read_table
from tests.helpers import column, table

SCHEMA = "row_id bigint, x int, flat double, kind string, seen timestamp_ntz, flag boolean, class int"
SPECIAL_CHARS_CATEGORY = "it's \\ ${odd} 🦊"


@pytest.fixture
def training(spark):
    seen_at = datetime(2025, 1, 1)
    return table(
        spark,
        SCHEMA,
        [
            (1, 1, 0.1, SPECIAL_CHARS_CATEGORY, seen_at, True, 0),
            (2, 2, 0.1, None, seen_at, False, 1),
            (3, 3, 0.1, "B", seen_at, True, 0),
        ],
    )


def test_orders_numeric_features_first_then_categories_by_code_point_with_null_last(
    training,
):
    encoder = Encoder.fit(training, ["x", "flat"], ["kind"])
    assert encoder.names == [
        "num__x",
        "num__flat",
        "cat__kind_B",
        f"cat__kind_{SPECIAL_CHARS_CATEGORY}",
        "cat__kind_nan",
    ]
    z_score = math.sqrt(1.5)
    expected = [[-z_score, 0, 0, 1, 0], [0, 0, 0, 0, 1], [z_score, 0, 1, 0, 0]]
    assert column(encoder.encode(training), "features") == [
        pytest.approx(row) for row in expected
    ]


def test_out_of_range_values_are_not_clipped_and_unseen_categories_encode_as_zeros(
    spark, training
):
    encoder = Encoder.fit(training.dropna(), ["x", "flat"], ["kind"], scaler="minmax")
    unseen_df = table(
        spark,
        "row_id bigint, x int, flat double, kind string",
        [(1, 7, 2.1, "b"), (2, None, math.nan, None)],
    )
    assert column(encoder.encode(unseen_df), "features") == [
        [3.0, 2.0, 0.0, 0.0],
        [None, None, 0.0, 0.0],
    ]


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "id AS row_id", "sin(id) AS wave", "exp(3 * cos(id)) AS long_tailed"
    )
    assert Encoder.fit(df) == Encoder.fit(df.orderBy("wave").repartition(3))


def test_column_roles_are_inferred_from_types_unless_specified(training):
    assert resolve_column_roles(training) == (["x", "flat", "flag"], ["kind"])
    assert resolve_column_roles(training, categorical=["x"]) == (
        ["flat", "flag"],
        ["x", "kind"],
    )
    assert resolve_column_roles(training, ["flat", "absent", "x"], []) == (
        ["flat", "x"],
        [],
    )


def test_encoder_save_load_round_trip(spark, training, tmp_path):
    Encoder.fit(training, ["x"], []).save(spark, str(tmp_path / "encoder"))
    encoder = Encoder.fit(training)
    encoder.save(spark, str(tmp_path / "encoder"))
    assert Encoder.load(spark, str(tmp_path / "encoder")) == encoder


def test_minmax_scale_saves_reusable_encoder(spark, awkward_dir, tmp_path):
    scaled_df = minmax_scale(spark, awkward_dir, str(tmp_path))
    reproduced_df = Encoder.load(spark, str(tmp_path)).scale(
        read_table(spark, awkward_dir, "card_payments")
    )
    assert column(reproduced_df, "amount") == column(scaled_df, "amount")


def test_encoder_supports_arbitrary_feature_order(spark, training):
    is_b = Feature("is B", "cat", "kind", "B")
    half_x = Feature("half x", "num", "x", spread=2.0)
    is_3 = Feature("is 3", "cat", "x", "3")
    encoder = Encoder.of(spark, (is_b, is_b, half_x, is_3, is_b))
    assert column(encoder.encode(training), "features") == [
        [0, 0, 0.5, 0, 0],
        [0, 0, 1, 0, 0],
        [1, 1, 1.5, 1, 1],
    ]


def test_rejects_unknown_scaler_and_missing_columns(training):
    with pytest.raises(ValueError, match="Unknown scaler 'robust'"):
        Encoder.fit(training, scaler="robust")
    with pytest.raises(ValueError, match="lacks the columns kind"):
        Encoder.fit(training).encode(training.drop("kind"))
