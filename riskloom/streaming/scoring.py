"""Streaming jobs that score card payments and purchases with the deployed models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.jobs.incremental import (
    ENTITIES,
    EntityTotals,
    filter_new_purchases,
    with_user_velocity,
)
from riskloom.models.trees import TreeModel
from riskloom.operators.features import with_time_features
from riskloom.operators.geo import CountryIndex
from riskloom.operators.ordered import with_range_partition_id
from riskloom.operators.skew import LANE, HotKeys, find_hot_keys
from riskloom.schemas import (
    CARD_NUMERIC,
    CARD_PAYMENTS_SCHEMA,
    PURCHASES_SCHEMA,
    ROW_ID,
    VELOCITY_FEATURE_TYPES,
)
from riskloom.streaming.job import StreamJob
from riskloom.workspace import run_in_parallel, materialize, task_slots

_PREDICTION_SCHEMA = {"score": "double", "prediction": "int"}


class CardScoring(StreamJob):
    """Appends a score for every complete payment and quarantines those with missing values. The label is never read."""

    arrival_types = {
        name: CARD_PAYMENTS_SCHEMA[name] for name in (ROW_ID, *CARD_NUMERIC)
    }

    def __init__(self, spark: SparkSession, folder: str, model: TreeModel):
        super().__init__(spark, folder)
        self.scores = self.table("scores", {ROW_ID: "bigint", **_PREDICTION_SCHEMA})
        self.quarantine = self.table("quarantine", self.arrival_types)
        self._model = model

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Both null and NaN propagate through the sum. Multiplying each term by zero prevents overflow.
        is_complete = F.expr(
            f"({' + '.join(f'0D * {name}' for name in CARD_NUMERIC)}) <=> 0D"
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self.scores.commit(
                    batch_id, self._model.score(batch_df.filter(is_complete))
                ),
                lambda: self.quarantine.commit(batch_id, batch_df.filter(~is_complete)),
            ],
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class PurchaseScoring(StreamJob):
    """Appends a score for each distinct, complete purchase, using point-in-time counts as of its arrival.

    Input must arrive in ``row_id`` order. A purchase's counts include itself and all earlier arrivals, regardless of
    purchase time, so scores are independent of batch boundaries and never change once written.
    """

    arrival_types = PURCHASES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        country_index: CountryIndex,
        model: TreeModel,
    ):
        super().__init__(spark, folder)
        column_types = {
            **PURCHASES_SCHEMA,
            **VELOCITY_FEATURE_TYPES,
            **_PREDICTION_SCHEMA,
            "day": "int",
        }
        self.scores = self.table("scores", column_types, sort_by=["day"])
        self._totals = [EntityTotals(spark, folder, entity) for entity in ENTITIES]
        self._countries = country_index.materialized()
        self._model = model

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            filter_new_purchases(batch_df, self.scores.read(before=batch_id))
        )
        prior_dfs = [totals.of_keys_in(new_df, batch_id) for totals in self._totals]
        entities = list(zip(self._totals, prior_dfs, strict=True))
        run_in_parallel(
            self.spark,
            [
                partial(totals.commit, batch_id, prior_df, new_df)
                for totals, prior_df in entities
            ],
        )
        df = sliced_df = with_range_partition_id(
            new_df, "slice", ROW_ID, task_slots(self.spark)
        )
        hot_keys_per_entity = find_hot_keys(
            new_df, *([totals.key] for totals in self._totals)
        )
        for (totals, prior_df), hot_keys in zip(
            entities, hot_keys_per_entity, strict=True
        ):
            df = _with_running_totals(df, totals, prior_df, hot_keys, sliced_df)
        features_df = with_time_features(self._countries.locate(with_user_velocity(df)))
        self.scores.commit(batch_id, self._model.score(features_df))

    def result(self) -> DataFrame:
        return self.scores.read().select(
            ROW_ID, *VELOCITY_FEATURE_TYPES, *_PREDICTION_SCHEMA
        )

    def backfill(
        self, history_df: DataFrame, order_col: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay historical data through a new job, processing range partitions in order, each as a single batch."""
        partitioned_df = with_range_partition_id(
            history_df.select(*self.arrival_types), "delivery", order_col, num_batches
        )
        for partition_id in range(num_batches):
            partitioned_df.filter(F.col("delivery") == partition_id).write.parquet(
                f"{self.folder}/backfill/{partition_id}"
            )
            self.catch_up(f"{self.folder}/backfill", files_per_batch=2**31 - 1)
        return self.result()


def _with_running_totals(
    df: DataFrame,
    totals: EntityTotals,
    prior_df: DataFrame,
    hot_keys: HotKeys,
    source_df: DataFrame,
) -> DataFrame:
    """Add each key's running count and first and last purchase times, starting from the totals in ``prior_df``.

    A regular key uses one window partition, which shares a shuffle with the join to ``prior_df``. To mitigate skew,
    ``hot_keys`` are also partitioned by batch slice. Their offsets from earlier slices are aggregated from
    ``source_df``, which has the same purchases as ``df`` and is cheaper to read.
    """
    partition_cols = [totals.key]
    offsets_df = prior_df
    if hot_keys.hashes:
        partition_cols = [totals.key, LANE]
        df = df.withColumn(LANE, F.expr(f"IF({hot_keys.is_hot}, slice, 0)"))
        preceding_window = (
            Window.partitionBy(totals.key)
            .orderBy(LANE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        subtotals_df = totals.tally(
            source_df.filter(hot_keys.is_hot), "slice"
        ).withColumnRenamed("slice", LANE)
        subtotals_df = subtotals_df.unionByName(
            prior_df.filter(hot_keys.is_hot).withColumn(LANE, F.lit(-1))
        )
        agg_funcs = {totals.count: F.sum, totals.first: F.min, totals.last: F.max}
        offsets_df = subtotals_df.withColumns(
            {name: agg(name).over(preceding_window) for name, agg in agg_funcs.items()}
        )
        offsets_df = offsets_df.unionByName(
            prior_df.filter(f"NOT {hot_keys.is_hot}").withColumn(LANE, F.lit(0))
        )
    running_window = Window.partitionBy(*partition_cols).orderBy(ROW_ID)
    return df.join(offsets_df, partition_cols, "left").withColumns(
        {
            totals.count: F.zeroifnull(totals.count)
            + F.count("*").over(running_window),
            totals.first: F.least(
                totals.first, F.min("purchase_time").over(running_window)
            ),
            totals.last: F.greatest(
                totals.last, F.max("purchase_time").over(running_window)
            ),
        }
    )
