import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.operators.correlation import correlation_matrix
from riskloom.operators.sketches import find_heavy_hitters
from riskloom.plans import evaluation, profiling
from riskloom.sources.tables import table_path
from tests.helpers import assert_same_rows, get_physical_plan, table

EXAMPLE_PREDICTIONS = [
    (0, 0, 0.1),
    (0, 1, 0.6),
    (1, 1, 0.9),
    (1, 1, 0.8),
    (0, 0, 0.2),
    (1, 0, 0.4),
]

parametrize_data_dirs = pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])


@pytest.fixture
def example(spark):
    return table(spark, "label int, prediction int, score double", EXAMPLE_PREDICTIONS)


def assert_auc_close(estimated, exact, key: str):
    exact = {row[key]: row for row in exact.collect()}
    estimated = estimated.collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        expected = exact[row[key]]
        assert (row.n, row.frauds) == (expected.n, expected.frauds)
        assert (row.auc_pr, row.roc_auc) == pytest.approx(
            (expected.auc_pr, expected.roc_auc), abs=0.005
        )


def test_metrics_match_expected_values(example):
    metrics_row = metrics.evaluate(example, []).select(*metrics.METRICS).first()
    assert tuple(metrics_row) == pytest.approx(
        (11 / 12, 2 / 3, 2 / 3, 2 / 3, 8 / 9, 2, 1, 1, 2)
    )


def test_evaluate_falls_back_to_predictions_without_score_column(example):
    assert metrics.evaluate(example.drop("score"), []).first().roc_auc == pytest.approx(
        2 / 3
    )


def test_model_selection_breaks_ties_by_name_descending(example):
    tied_models_df = example.withColumn(
        "model_name", F.explode(F.lit(["linear", "trees"]))
    )
    comparison_df = metrics.with_selection(
        metrics.evaluate(tied_models_df, ["model_name"])
    )
    assert_same_rows(
        comparison_df.select("model_name", "selected").collect(),
        [("linear", False), ("trees", True)],
    )


@parametrize_data_dirs
def test_approx_auc_is_close_to_exact_on_score_log(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_df = evaluation.average_precision(spark, data_dir).join(
        evaluation.roc_auc(spark, data_dir), ["model_name", "frauds"]
    )
    assert_auc_close(
        evaluation.approx_ranking_metrics(spark, data_dir), exact_df, "model_name"
    )


def test_approx_auc_handles_common_fraud_rare_fraud_and_clustered_scores(spark):
    scores_df = spark.range(300_000, numPartitions=4).selectExpr(
        "id % 3 AS shape", "rand(1) AS luck", "randn(2) AS noise"
    )
    scores_df = scores_df.withColumn(
        "label", F.expr("INT(luck < IF(shape = 1, 0.0003, 0.3))")
    ).selectExpr(
        "shape",
        "label",
        "0 AS prediction",
        "IF(shape = 2, 0.5 + 1e-12 * (noise + label), noise + 4 * label) AS score",
    )
    assert_auc_close(
        metrics.approx_evaluate(scores_df, ["shape"]),
        metrics.evaluate(scores_df, ["shape"]),
        "shape",
    )


@parametrize_data_dirs
def test_approx_quartiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cards_pdf = pd.read_parquet(table_path(data_dir, "card_payments"))
    estimates = profiling.approx_quartiles_by_class(spark, data_dir).collect()
    assert len(estimates) == 60
    for row in estimates:
        values = (
            cards_pdf.loc[cards_pdf["class"] == row["class"], row.column_name]
            .dropna()
            .to_numpy()
        )
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        tolerance = 0.001 * row.n + 1
        for quantile, estimate in (
            (0.25, row.q1),
            (0.5, row["median"]),
            (0.75, row.q3),
        ):
            assert estimate in values
            assert (
                (values < estimate).sum() - tolerance
                <= quantile * row.n
                <= (values <= estimate).sum() + tolerance
            )


@parametrize_data_dirs
def test_approx_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    purchases_pdf = pd.read_parquet(
        table_path(data_dir, "purchases"), dtype_backend="numpy_nullable"
    )
    purchases_pdf = purchases_pdf.dropna(subset="purchase_time")
    purchases_pdf["address"] = np.trunc(purchases_pdf.ip_address.astype(float))
    monthly_pdf = purchases_pdf.assign(
        period=purchases_pdf.purchase_time.dt.strftime("%Y-%m")
    )
    groups = pd.concat([monthly_pdf, purchases_pdf.assign(period="all")]).groupby(
        ["class", "period"]
    )
    estimates = profiling.approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group_pdf = groups.get_group((row["class"], row.period))
        exact_counts = tuple(group_pdf[["user_id", "device_id", "address"]].nunique())
        assert row.n == len(group_pdf)
        assert (row.accounts, row.devices, row.addresses) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_finds_heavy_hitter_just_above_threshold_among_rare_values(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "CASE WHEN id < 31 THEN -1 WHEN id < 61 THEN -2 WHEN id < 30000 THEN id END AS x"
    )
    assert_same_rows(
        find_heavy_hitters(df, {"x": F.col("x")}).collect(), [("x", "-1", 31)]
    )


def test_heavy_hitter_threshold_uses_non_null_count_per_entity(spark):
    entities = {
        "mostly null": F.expr("CASE WHEN id < 3 THEN -1 WHEN id % 30 = 7 THEN id END"),
        "never null": F.expr(
            "CASE WHEN id < 3 THEN -1 WHEN id < 64 THEN -2 ELSE id END"
        ),
        "all null": F.lit(None),
    }
    heavy_hitters_df = find_heavy_hitters(
        spark.range(60_000, numPartitions=6), entities
    )
    assert_same_rows(
        heavy_hitters_df.collect(), [("mostly null", "-1", 3), ("never null", "-2", 61)]
    )


def test_approx_heavy_entities_uses_two_file_scans(spark, tiny_dir):
    assert (
        get_physical_plan(profiling.approx_heavy_entities(spark, tiny_dir)).count(
            "FileScan"
        )
        == 2
    )


def test_correlation_detects_zero_variance_per_column_pair(spark):
    records = [
        (0.1, 1.0, 1e9 + 1, None),
        (0.1, 2.0, 1e9 + 2, None),
        (0.1, 4.0, 1e9 + 4, None),
        (7.0, None, 1e9, None),
    ]
    matrix_df = correlation_matrix(
        table(spark, "a double, b double, c double, d double", records).repartition(2),
        "abcd",
    )
    stats_by_pair = {
        row.column_a + row.column_b: (row.n, row.correlation)
        for row in matrix_df.collect()
    }
    assert stats_by_pair["ab"] == (3, None)
    assert stats_by_pair["bc"] == pytest.approx((3, 1.0))
    assert stats_by_pair["ac"] == pytest.approx(
        (4, np.corrcoef([0.1, 0.1, 0.1, 7], [1, 2, 4, 0])[0, 1])
    )
    assert stats_by_pair["ad"] == (0, None)
