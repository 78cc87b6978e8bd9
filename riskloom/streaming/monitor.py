"""Incrementally maintain each model's confusion matrix from its prediction log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.metrics import OUTCOMES, has_outcome, with_precision_recall
from riskloom.operators.skew import join_lookup
from riskloom.schemas import ROW_ID, SCORE_LOG_SCHEMA
from riskloom.streaming.job import StreamJob
from riskloom.workspace import run_in_parallel, materialize

ENTRY_KEY = ("model_name", ROW_ID)
ENTRY = {
    name: SCORE_LOG_SCHEMA[name]
    for name in (*ENTRY_KEY, "score_id", "label", "prediction")
}
COUNTS = {"model_name": "string", **dict.fromkeys(("unsettled", *OUTCOMES), "bigint")}
# Ranges of about four million IDs are assigned round-robin, which bounds the partition count even for sparse IDs.
ID_RANGE_BITS = 22
ID_PARTITIONS = 16

_ID_BYTES = 48


class ModelMonitor(StreamJob):
    """Counts each purchase once per model, using the entry with the highest ``score_id`` regardless of arrival order.

    Each batch adds its newer entries to the counts and retracts the entries they supersede, so the full log is never
    re-aggregated. Stored entries are partitioned and sorted by ``row_id``: only files in the batch's ID ranges are
    read, and only the entries for its purchases are shuffled.
    """

    arrival_types = ENTRY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metric_types = dict.fromkeys(("precision", "recall", "f1"), "double")
        self.metrics = self.table(
            "metrics", {**COUNTS, **metric_types}, key=["model_name"]
        )
        entry_types = {**ENTRY, "id_range": "bigint"}
        self._entries = self.table(
            "entries",
            entry_types,
            key=ENTRY_KEY,
            sort_by=[ROW_ID],
            partition_by=["id_range"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        upserts_df = self._newer_entries(batch_df, batch_id).withColumn(
            "id_range", _id_partition(F.col(ROW_ID))
        )
        run_in_parallel(
            self.spark,
            [
                lambda: self._entries.commit(batch_id, upserts_df),
                lambda: self.metrics.commit(
                    batch_id, self._updated_metrics(upserts_df, batch_id)
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.metrics.read()

    def _newer_entries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch entries to upsert, each with the stored entry that it ``replaces``, if any."""
        latest_df = materialize(
            batch_df.groupBy(*ENTRY_KEY).agg(
                F.max("score_id").alias("score_id"),
                *[
                    F.max_by(name, "score_id").alias(name)
                    for name in ("label", "prediction")
                ],
            )
        )
        partition_set = F.collect_set(_id_partition(F.col(ROW_ID)))
        min_id, max_id, row_count, partitions = latest_df.agg(
            F.min(ROW_ID), F.max(ROW_ID), F.count("*"), partition_set
        ).first()

        def filter_to_batch_purchases(entries_df: DataFrame) -> DataFrame:
            # The modulo also matches entries that were written with one partition per ID range.
            partition_filter = F.pmod("id_range", F.lit(ID_PARTITIONS)).isin(partitions)
            pruned_df = entries_df.filter(
                partition_filter & F.col(ROW_ID).between(min_id, max_id)
            )
            ids_df = latest_df.select(ROW_ID).distinct()
            return join_lookup(
                pruned_df,
                ids_df,
                [ROW_ID],
                "left_semi",
                spread_by="score_id",
                lookup_bytes=row_count * _ID_BYTES,
            )

        stored_df = self._entries.read(before=batch_id, only=filter_to_batch_purchases)
        previous_df = stored_df.select(
            *ENTRY_KEY, F.struct("score_id", "label", "prediction").alias("replaces")
        )
        return materialize(
            latest_df.join(previous_df, list(ENTRY_KEY), "left").filter(
                "replaces IS NULL OR score_id > replaces.score_id"
            )
        )

    def _updated_metrics(self, upserts_df: DataFrame, batch_id: int) -> DataFrame:
        added_df = upserts_df.selectExpr(
            "model_name", "1 AS sign", "label", "prediction"
        )
        retracted_df = upserts_df.filter("replaces IS NOT NULL").selectExpr(
            "model_name", "-1 AS sign", "replaces.label", "replaces.prediction"
        )
        signed_df = added_df.unionByName(retracted_df)
        conditions = {
            "unsettled": F.col("label").isNull(),
            **{outcome: has_outcome(outcome) for outcome in OUTCOMES},
        }
        deltas_df = signed_df.select(
            "model_name",
            *[
                F.when(cond, F.col("sign")).otherwise(0).alias(name)
                for name, cond in conditions.items()
            ],
        )
        counts_df = deltas_df.unionByName(
            self.metrics.read(before=batch_id).select(*COUNTS)
        )
        return with_precision_recall(
            counts_df.groupBy("model_name").agg(
                *[F.sum(name).alias(name) for name in conditions]
            )
        )


def _id_partition(row_id: Column) -> Column:
    return F.pmod(
        F.shiftright(row_id.cast("bigint"), ID_RANGE_BITS), F.lit(ID_PARTITIONS)
    )
