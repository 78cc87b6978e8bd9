"""Streaming job that validates, deduplicates and geolocates incoming purchase exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import epoch_day
from riskloom.operators.cleaning import clean_rows
from riskloom.operators.coercion import QUARANTINE_SCHEMA, validate_records
from riskloom.operators.geo import CountryIndex
from riskloom.schemas import LOCATION_TYPES, PURCHASE_FEED_SCHEMA, PURCHASE_VALUE_TYPES
from riskloom.sources.batch_table import batch_days_filter
from riskloom.streaming.job import StreamJob
from riskloom.workspace import run_in_parallel


class CleanPurchases(StreamJob):
    """Stores each distinct, complete purchase once, no matter how late its duplicates arrive.

    Batches are deduplicated against the output table rather than streaming state, which could never be evicted.
    Duplicates share a purchase day, so each batch is compared only with stored rows from the days it contains.
    The table is partitioned by week, so partitions for other weeks are pruned.
    """

    arrival_types = PURCHASE_FEED_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, country_index: CountryIndex):
        super().__init__(spark, folder)
        column_types = {
            **PURCHASE_VALUE_TYPES,
            **LOCATION_TYPES,
            "day": "int",
            "week": "int",
        }
        self.purchases = self.table(
            "purchases", column_types, sort_by=["day"], partition_by=["week"]
        )
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        self._countries = country_index.materialized()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("file_name", F.col("_metadata.file_path"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        validation = validate_records(batch_df, PURCHASE_VALUE_TYPES)

        def write_new_purchases() -> None:
            clean_df = clean_rows(validation.accepted.drop("file_name"))
            days_filter = batch_days_filter(
                validation.accepted, "purchase_time", "day", "week"
            )
            existing_df = self.purchases.read(before=batch_id).filter(days_filter)
            new_df = self._countries.locate(
                clean_df.join(existing_df, list(PURCHASE_VALUE_TYPES), "left_anti")
            )
            day = epoch_day(F.col("purchase_time"))
            self.purchases.commit(
                batch_id, new_df.withColumns({"day": day, "week": F.floor(day / 7)})
            )

        run_in_parallel(
            self.spark,
            [
                write_new_purchases,
                lambda: self.quarantine.commit(batch_id, validation.quarantined),
            ],
        )

    def result(self) -> DataFrame:
        return self.purchases.read().drop("day", "week")
