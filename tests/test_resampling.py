"""Tests for nearest-neighbour search and the class resampling built on it."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.resampling import Resampler
from riskloom.operators.sampling import train_test_split
from riskloom.plans import sampling
from riskloom.plans.datasets_sql import CARD_CLEAN, PURCHASE_FEATURES
from riskloom.schemas import CARD_NUMERIC
from tests import brute_force
from tests.helpers import table


def make_features_df(spark, points: np.ndarray, labels=None):
    labels = [1] * len(points) if labels is None else labels
    records = zip(range(len(points)), labels, points.tolist(), strict=True)
    return table(spark, "row_id bigint, class int, features array<double>", records)


def make_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    clusters = rng.normal(size=(200, 3)) + 50 * rng.integers(0, 3, size=(200, 1))
    return {
        "clusters and outliers": np.vstack([clusters, 1e6 + rng.normal(size=(3, 3))]),
        "ties and copies": rng.permutation(
            np.vstack([rng.integers(0, 9, size=(140, 2)), np.ones((80, 2))])
        ),
        "all equal": np.zeros((40, 2)),
        "fewer than k": np.array([[0.0], [3.0], [4.0]]),
        "alone": np.array([[1.0, 2.0]]),
    }


@pytest.fixture
def imbalanced(spark):
    rng = np.random.default_rng(42)
    points = np.vstack([rng.normal(size=(200, 2)), rng.normal((3, -2), size=(20, 2))])
    indicator = rng.integers(0, 2, size=(220, 1))
    return make_features_df(spark, np.hstack([points, indicator]), [0] * 200 + [1] * 20)


def test_smote_interpolates_card_rows_between_exact_nearest_neighbours(
    spark, small_dir
):
    cards_pdf = brute_force.query_to_pandas(small_dir, CARD_CLEAN)
    fraud_pdf = cards_pdf[cards_pdf["class"] == 1]
    points = brute_force.encode(fraud_pdf, cards_pdf, CARD_NUMERIC)
    points_by_id = dict(zip(fraud_pdf.index, points, strict=True))
    expected_pairs = {
        (row_id, neighbour_id)
        for row_id, _, neighbour_id, _ in brute_force.neighbours(
            fraud_pdf.index, points, 5
        )
    }

    synthetic_rows = sampling.smote_oversample(spark, small_dir).collect()
    assert sorted(row.sample_no for row in synthetic_rows) == list(
        range(1, len(cards_pdf) - 2 * len(fraud_pdf) + 1)
    )
    pair_counts = Counter((row.parent_id, row.neighbour_id) for row in synthetic_rows)
    assert set(pair_counts) == expected_pairs
    assert max(pair_counts.values()) < 2.5 * len(synthetic_rows) / len(expected_pairs)
    assert np.mean([row.fraction for row in synthetic_rows]) == pytest.approx(
        0.5, abs=0.02
    )
    for row in synthetic_rows:
        start = points_by_id[row.parent_id]
        end = points_by_id[row.neighbour_id]
        assert row["class"] == 1
        assert 0 <= row.fraction < 1
        assert np.allclose(
            row.features, start + row.fraction * (end - start), rtol=0, atol=1e-9
        )


def test_each_method_resamples_only_the_training_split(imbalanced):
    train_df, test_df = train_test_split(imbalanced, 0.25)
    resampler = Resampler(train_df)
    assert Counter(row["class"] for row in test_df.collect()) == {0: 50, 1: 5}
    for method, ratio, legit_count, fraud_count in [
        ("smote", 1, 150, 150),
        ("smote", 0.05, 150, 15),
        ("undersample", 1, 15, 15),
        ("undersample", 0.05, 150, 15),
        ("none", 1, 150, 15),
    ]:
        report = {
            (row.stage, row["class"]): row.n
            for row in resampler.resample(method, ratio).report.collect()
        }
        assert report == {
            ("before", 0): 150,
            ("before", 1): 15,
            ("after", 0): legit_count,
            ("after", 1): fraud_count,
        }


def test_oversampling_preserves_input_rows_and_is_order_independent(imbalanced):
    balanced_rows = sorted(Resampler(imbalanced).oversample().collect())
    assert len({row.row_id for row in balanced_rows}) == 400
    assert all(row in balanced_rows for row in imbalanced.collect())
    assert any(0 < row.features[-1] < 1 for row in balanced_rows)
    assert (
        sorted(
            Resampler(imbalanced.orderBy(F.desc("row_id")).repartition(3))
            .oversample()
            .collect()
        )
        == balanced_rows
    )


def test_written_datasets_match_reported_class_counts(spark, awkward_dir, tmp_path):
    def read_class_counts(path) -> Counter:
        return Counter(row["class"] for row in spark.read.parquet(str(path)).collect())

    for row in (
        sampling.resample_report(spark, awkward_dir, str(tmp_path))
        .where("stage = 'after'")
        .collect()
    ):
        assert read_class_counts(tmp_path / row.method)[row["class"]] == row.n
    sampling.smote_oversample(spark, awkward_dir, str(tmp_path))
    legit_count = (
        brute_force.query_to_pandas(awkward_dir, CARD_CLEAN)["class"] == 0
    ).sum()
    assert read_class_counts(tmp_path / "smote") == {0: legit_count, 1: legit_count}


def test_oversamples_non_fraud_when_it_is_the_minority_class(imbalanced):
    synthetic_rows = (
        Resampler(imbalanced.withColumn("class", 1 - F.col("class")))
        .synthetic_rows()
        .collect()
    )
    assert Counter(row["class"] for row in synthetic_rows) == {0: 180}


def test_rejects_too_few_minority_rows_and_unknown_method(imbalanced):
    with pytest.raises(
        ValueError, match="at least 6 rows of the rare class, but there are 5"
    ):
        Resampler(imbalanced.where("row_id < 205")).oversample()
    with pytest.raises(ValueError, match="Unknown resampling method 'double'"):
        Resampler(imbalanced).resample("double")
    assert Resampler(imbalanced.where("class = 0")).undersample().isEmpty()
