"""Streaming alerts for bursts of purchases made in quick succession on one device."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.times import (
    DAY,
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    period_index,
)
from riskloom.operators.skew import join_lookup
from riskloom.schemas import PURCHASES_SCHEMA, ROW_ID
from riskloom.streaming.job import StreamJob
from riskloom.workspace import run_in_parallel, materialize

ALERT_SCHEMA = {
    "device_id": "string",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
    "n": "bigint",
    "accounts": "bigint",
}
# The internal state tables store timestamps as epoch microseconds.
_RUN_SCHEMA = {
    "device_id": "string",
    "first": "bigint",
    "last": "bigint",
    "n": "bigint",
    "accounts": "bigint",
}
_EVENT_SCHEMA = {"device_id": "string", "user_id": "bigint", "seen": "bigint"}
_RUN_KEY = ["device_id", "run_no"]
_KEY_BYTES = 64


class DeviceBursts(StreamJob):
    """Maintains one alert per run (session) of at least ``min_purchases`` with gaps of at most ``gap_minutes``.

    Built-in session windows would need a watermark and would send all rows of a hot device to one task. Instead, each
    batch is pre-aggregated into tumbling windows as long as the gap, within which a run cannot break. These segments,
    at most one per device and window, are merged with the device's stored runs, so a late purchase can extend or merge
    runs. Each run stores its distinct account count, so a long-lived run is never recounted from scratch.
    """

    arrival_types = {
        name: PURCHASES_SCHEMA[name]
        for name in (ROW_ID, "device_id", "user_id", "purchase_time")
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        min_purchases: int = 5,
    ):
        super().__init__(spark, folder)
        self.alerts = self.table(
            "alerts", ALERT_SCHEMA, key=["device_id", "first_time"]
        )
        self._runs = self.table(
            "runs", _RUN_SCHEMA, key=["device_id", "first"], sort_by=["last"]
        )
        self._sightings = self.table(
            "sightings", _EVENT_SCHEMA, sort_by=["device_id", "user_id"]
        )
        self._gap = gap_minutes * MINUTE
        self._is_alert = f"n >= {min_purchases}"

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        activity_df = materialize(
            batch_df.dropna(subset=["device_id", "purchase_time"])
            .withColumn("micros", epoch_micros(F.col("purchase_time")))
            .groupBy(
                "device_id",
                period_index(F.col("micros"), self._gap).alias("period"),
                "user_id",
            )
            .agg(
                F.min("micros").alias("first"),
                F.max("micros").alias("last"),
                F.count("*").alias("n"),
            )
        )
        segments_df, _ = run_in_parallel(
            self.spark,
            [
                lambda: self._pieces_of_changed_runs(activity_df, batch_id),
                lambda: self._sightings.commit(
                    batch_id, activity_df.dropna().withColumnRenamed("first", "seen")
                ),
            ],
        )
        runs_df = materialize(self._merged_runs(segments_df, activity_df, batch_id))
        replaced_df = segments_df.filter("stored")
        alerts_df, retracted_df = (
            _with_timestamps(df.filter(self._is_alert)) for df in (runs_df, replaced_df)
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self._runs.commit(batch_id, runs_df, replaced_df),
                lambda: self.alerts.commit(batch_id, alerts_df, retracted_df),
            ],
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _pieces_of_changed_runs(
        self, activity_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the batch's segments and the ``stored`` runs they merge with, tagged with the merged ``run_no``.

        ``base`` is the stored run with the most accounts within each merged run, or null if there is none.
        """
        cutoff_micros, device_bytes = activity_df.selectExpr(
            f"min(first) - {self._gap}",
            f"nvl(sum({_KEY_BYTES} + octet_length(device_id)), 0)",
        ).first()

        def filter_candidate_runs(runs_df: DataFrame) -> DataFrame:
            recent_df = runs_df.filter(F.col("last") >= cutoff_micros)
            devices_df = activity_df.select("device_id").distinct()
            return join_lookup(
                recent_df,
                devices_df,
                ["device_id"],
                "left_semi",
                spread_by="last",
                lookup_bytes=device_bytes,
            )

        stored_df = self._runs.read(
            before=batch_id, only=filter_candidate_runs
        ).withColumn("stored", F.lit(True))
        incoming_df = _merge_runs(activity_df, "period").withColumn(
            "stored", F.lit(False)
        )
        segments_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        run_window = Window.partitionBy(*_RUN_KEY)
        device_window = Window.partitionBy("device_id").orderBy("first", "stored")
        previous_end = F.max("last").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return materialize(
            segments_df.withColumn(
                "starts_run", F.col("first") - previous_end > self._gap
            )
            .withColumn("run_no", F.count_if("starts_run").over(device_window))
            .withColumn("unchanged", F.min("stored").over(run_window))
            .withColumn(
                "base",
                F.max(
                    F.when(F.col("stored"), F.struct("accounts", "first", "last"))
                ).over(run_window),
            )
            .filter("NOT unchanged")
        )

    def _merged_runs(
        self, segments_df: DataFrame, activity_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the updated runs. Each account count is that of the base run plus any accounts not already in it."""
        events_df = self._sightings.read(before=batch_id)
        candidates_df = materialize(
            self._joining_accounts(segments_df, activity_df, events_df)
        )
        in_base = F.expr("seen >= base.first AND seen <= base.last")
        existing_df = join_lookup(
            events_df,
            candidates_df,
            ["device_id", "user_id"],
            residual=in_base,
            spread_by="seen",
        )
        deltas_df = (
            candidates_df.drop("base")
            .subtract(existing_df.select(*_RUN_KEY, "user_id"))
            .groupBy(*_RUN_KEY)
            .count()
        )
        runs_df = _merge_runs(segments_df, "run_no", "base").join(
            deltas_df, _RUN_KEY, "left"
        )
        return runs_df.withColumn(
            "accounts", F.zeroifnull("base.accounts") + F.zeroifnull("count")
        ).select(*_RUN_SCHEMA)

    def _joining_accounts(
        self, segments_df: DataFrame, activity_df: DataFrame, events_df: DataFrame
    ) -> DataFrame:
        """Return each run's distinct accounts from the batch and from stored runs merged into its base run."""
        columns = [*_RUN_KEY, "user_id", "base"]
        incoming_df = segments_df.filter("NOT stored").select(
            *_RUN_KEY, "base", "period"
        )
        candidates_df = join_lookup(
            activity_df.dropna(),
            incoming_df,
            ["device_id", "period"],
            spread_by="user_id",
        ).select(*columns)
        non_base_runs_df = segments_df.filter("stored AND first != base.first")
        earliest, latest = non_base_runs_df.selectExpr(
            "min(first)", "max(last)"
        ).first()
        if earliest is not None:
            days = F.sequence(
                period_index(F.col("first"), DAY), period_index(F.col("last"), DAY)
            )
            events_in_range_df = events_df.filter(
                F.col("seen").between(earliest, latest)
            )
            matched_df = join_lookup(
                events_in_range_df.withColumn("day", period_index(F.col("seen"), DAY)),
                non_base_runs_df.withColumn("day", F.explode(days)),
                ["device_id", "day"],
                residual=F.expr("seen >= first AND seen <= last"),
                spread_by="user_id",
            )
            candidates_df = candidates_df.union(matched_df.select(*columns))
        return candidates_df.distinct()


def _merge_runs(segments_df: DataFrame, *group_cols: str) -> DataFrame:
    aggregates = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
    )
    return segments_df.groupBy("device_id", *group_cols).agg(*aggregates)


def _with_timestamps(runs_df: DataFrame) -> DataFrame:
    return runs_df.withColumns(
        {
            f"{bound}_time": from_epoch_micros(F.col(bound))
            for bound in ("first", "last")
        }
    )
