"""Running purchase totals, maintained as streaming aggregations whose updated rows are upserted into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import cells
from riskloom.functions.times import daily_rate
from riskloom.operators.geo import CountryIndex
from riskloom.schemas import LABEL, PURCHASES_SCHEMA, ColumnTypes
from riskloom.streaming.job import StreamJob


class _UpsertedTotals(StreamJob):
    """Base class for streaming aggregations that upsert their results into a totals table.

    Spark fixes the number of state partitions when a query first starts, defaulting to the shuffle partition count.
    Each state partition writes files in every micro-batch, so a count tuned for large batch shuffles is too high.
    If ``state_partitions`` is set, the job runs in a separate session and the caller's session is not modified.
    """

    arrival_types = PURCHASES_SCHEMA
    output_mode = "update"
    key_types: ColumnTypes
    total_types: ColumnTypes

    def __init__(
        self, spark: SparkSession, base_dir: str, state_partitions: int | None = None
    ):
        super().__init__(
            (
                _with_shuffle_partitions(spark, state_partitions)
                if state_partitions
                else spark
            ),
            base_dir,
        )
        self.totals = self.table(
            "totals", {**self.key_types, **self.total_types}, key=list(self.key_types)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.totals.next_batch_no():
            # The batch is already committed, but Spark only saves its state if the replayed batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
        self.totals.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.totals.read()


class EntityVelocity(_UpsertedTotals):
    """Track purchase count, first and last purchase time, and daily rate per account (``'user'``) and ``'device'``."""

    key_types = {"entity": "string", "entity_id": "string"}
    total_types = {
        "tx_count": "bigint",
        "first_time": "timestamp_ntz",
        "last_time": "timestamp_ntz",
        "velocity": "double",
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.selectExpr(
                "purchase_time",
                "stack(2, 'user', STRING(user_id), 'device', device_id) AS (entity, entity_id)",
            )
            .filter("entity_id IS NOT NULL")
            .groupBy(*self.key_types)
            .agg(
                F.count("*").alias("tx_count"),
                F.min("purchase_time").alias("first_time"),
                F.max("purchase_time").alias("last_time"),
            )
            .withColumn(
                "velocity",
                daily_rate(F.col("tx_count"), F.col("first_time"), F.col("last_time")),
            )
        )


class CountryDailyRates(_UpsertedTotals):
    """Track purchase count, fraud count, fraud rate and total value per country and day."""

    key_types = {"purchase_day": "date", "country": "string"}
    total_types = {
        "n": "bigint",
        "frauds": "bigint",
        "fraud_rate": "double",
        "total_value": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        countries: CountryIndex,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, base_dir, state_partitions)
        self._countries = countries.materialized()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            self._countries.locate(stream_df.filter("purchase_time IS NOT NULL"))
            .groupBy(
                F.col("purchase_time").cast("date").alias("purchase_day"), "country"
            )
            .agg(
                F.count("*").alias("n"),
                F.count_if(F.col(LABEL) == 1).alias("frauds"),
                F.zeroifnull(F.sum(cells.nan_to_null("purchase_value"))).alias(
                    "total_value"
                ),
            )
            .withColumn("fraud_rate", F.expr("frauds / n"))
        )


def _with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
