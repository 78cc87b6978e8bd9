import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators.sampling import (
    proportional_quotas,
    sample_by_fraction,
    sample_by_size,
    with_folds,
    with_split_side,
)
from riskloom.plans import sampling
from riskloom.plans.datasets_sql import CARD_CLEAN, DISTINCT_PURCHASES
from tests.brute_force import query_to_pandas
from tests.helpers import get_physical_plan, table


def make_labelled_df(spark, legit_count: int, fraud_count: int):
    return spark.range(legit_count + fraud_count).selectExpr(
        "id * 7 - 50 AS row_id", f"INT(id < {fraud_count}) AS class"
    )


def to_pandas_by_row_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("row_id").sort_index()


def assert_uniformly_distributed(sample_ids: pd.Index, population_ids: pd.Index):
    lower_half_count = (sample_ids < population_ids[len(population_ids) // 2]).sum()
    assert abs(lower_half_count - len(sample_ids) / 2) <= 3 * math.sqrt(len(sample_ids))


def assert_sampled_from(sample: pd.DataFrame, population: pd.DataFrame):
    assert sample.index.is_unique
    pd.testing.assert_frame_equal(
        sample, population.loc[sample.index], check_dtype=False, check_exact=True
    )


@pytest.mark.parametrize(
    ("legit", "frauds", "test_legit", "test_frauds"),
    [
        (136_961, 14_151, 27_393, 2_830),
        (15, 5, 3, 1),
        (6, 2, 1, 1),
        (7, 0, 2, 0),
        (0, 1, 0, 1),
        (0, 0, 0, 0),
    ],
)
def test_split_sizes_are_exact(spark, legit, frauds, test_legit, test_frauds):
    test_df = with_split_side(make_labelled_df(spark, legit, frauds)).where(
        "side = 'test'"
    )
    counts = test_df.selectExpr("count_if(class = 0)", "count_if(class = 1)").first()
    assert tuple(counts) == (test_legit, test_frauds)


def test_fraud_quotas_round_half_up():
    for legit_count in range(1, 25):
        for fraud_count in range(1, 25):
            row_count = legit_count + fraud_count
            for size in range(row_count + 1):
                expected = (2 * fraud_count * size + row_count) // (2 * row_count)
                assert proportional_quotas({0: legit_count, 1: fraud_count}, size) == {
                    0: size - expected,
                    1: expected,
                }


@pytest.mark.parametrize(
    "choose",
    [
        with_split_side,
        lambda df, seed: with_folds(df, 4, seed),
        lambda df, seed: sample_by_size(df, 77, seed),
    ],
    ids=["split", "folds", "sample"],
)
def test_sampling_depends_on_seed_but_not_on_row_order_or_partitioning(spark, choose):
    df = make_labelled_df(spark, 3_000, 300)
    result_df = choose(df, seed=42)
    assert "Exchange" not in get_physical_plan(result_df)
    assert set(result_df.collect()) == set(
        choose(df.orderBy(F.desc("row_id")).repartition(3), seed=42).collect()
    )
    assert set(result_df.collect()) != set(choose(df, seed=43).collect())


def test_sample_fraction_is_exact_and_sample_size_is_capped_at_row_count(spark):
    assert sample_by_fraction(make_labelled_df(spark, 90, 10), 0.29).count() == 29
    assert sample_by_size(make_labelled_df(spark, 9, 1), 2_000).count() == 10


def test_invalid_input_is_rejected(spark):
    with pytest.raises(ValueError, match="unique row_id"):
        with_split_side(table(spark, "row_id bigint, class int", [(1, 0)] * 10))
    with pytest.raises(ValueError, match="without a class"):
        with_split_side(table(spark, "row_id bigint, class int", [(1, None)]))
    with pytest.raises(ValueError, match="A share must lie"):
        sample_by_fraction(make_labelled_df(spark, 3, 3), 1.5)


def test_purchase_split_and_folds_are_uniform_and_independent(spark, small_dir):
    purchases = query_to_pandas(small_dir, DISTINCT_PURCHASES)
    split = to_pandas_by_row_id(sampling.stratified_split(spark, small_dir))
    folds = to_pandas_by_row_id(sampling.stratified_folds(spark, small_dir))
    assert (
        split["class"].to_dict()
        == folds["class"].to_dict()
        == purchases["class"].to_dict()
    )
    assert (split.side == "test").sum() == math.ceil(len(purchases) / 5)
    for _, group in split.groupby("class"):
        assert_uniformly_distributed(group.index[group.side == "test"], group.index)
    for _, group in folds.groupby("fold"):
        assert_uniformly_distributed(group.index, folds.index)
        assert (split.side[group.index] == "test").mean() == pytest.approx(
            0.2, abs=0.04
        )


def test_samples_preserve_row_values_and_have_expected_sizes(spark, small_dir):
    cards = query_to_pandas(small_dir, CARD_CLEAN)
    purchases = query_to_pandas(small_dir, DISTINCT_PURCHASES)
    fraud_count = cards["class"].sum()

    stratified_sample = to_pandas_by_row_id(
        sampling.stratified_sample(spark, small_dir)
    )
    assert_sampled_from(stratified_sample, cards)
    assert len(stratified_sample) == 3 * len(cards) // 10
    assert stratified_sample["class"].sum() == math.floor(
        fraud_count * len(stratified_sample) / len(cards) + 0.5
    )

    balanced_sample = to_pandas_by_row_id(
        sampling.majority_undersample(spark, small_dir)
    )
    assert_sampled_from(balanced_sample, cards)
    assert balanced_sample["class"].value_counts().to_dict() == {
        0: fraud_count,
        1: fraud_count,
    }
    assert_uniformly_distributed(
        balanced_sample.index[balanced_sample["class"] == 0],
        cards.index[cards["class"] == 0],
    )

    fixed_size_sample = to_pandas_by_row_id(
        sampling.fixed_size_sample(spark, small_dir)
    )
    assert_sampled_from(fixed_size_sample, purchases)
    assert len(fixed_size_sample) == 2_000
    assert_uniformly_distributed(fixed_size_sample.index, purchases.index)
