"""Incremental updates of the feature table from incoming batches of purchases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import epoch_day, daily_rate
from riskloom.operators.cleaning import clean_rows
from riskloom.operators.features import with_time_features
from riskloom.operators.geo import CountryIndex
from riskloom.operators.skew import (
    fits_broadcast,
    join_lookup,
    estimate_size_bytes,
    salted_join,
)
from riskloom.schemas import (
    FEATURE_TABLE_SCHEMA,
    LOCATION_TYPES,
    PURCHASE_VALUE_TYPES,
    PURCHASES_SCHEMA,
)
from riskloom.sources.batch_table import BatchTable, batch_days_filter
from riskloom.workspace import run_in_parallel, materialize, scratch_scope

ENTITIES = ("user", "device")

_HASH_BYTES = 48


class EntityTotals:
    """Running totals upserted per ``'user'`` or ``'device'``: purchase count and first and last purchase times."""

    def __init__(self, spark: SparkSession, folder: str, entity: str):
        self.key, self.count, self.first, self.last = (
            f"{entity}_{suffix}" for suffix in ("id", "tx_count", "first", "last")
        )
        timestamp_types = dict.fromkeys((self.first, self.last), "timestamp_ntz")
        schema = {
            self.key: PURCHASES_SCHEMA[self.key],
            self.count: "bigint",
            **timestamp_types,
        }
        self.table = BatchTable(
            spark, f"{folder}/{entity}s", schema, key=[self.key], sort_by=[self.key]
        )

    def of_keys_in(self, purchases: DataFrame, before_batch: int) -> DataFrame:
        """Read the totals prior to ``before_batch`` for the entities in ``purchases``.

        If the keys are small enough to broadcast, a semi join avoids shuffling unrelated rows. Otherwise all entities
        are returned, since filtering would add a shuffle of the whole table.
        """
        keys = purchases.select(self.key)
        if not fits_broadcast(estimate_size_bytes(keys)):
            return self.table.read(before_batch)
        return self.table.read(
            before_batch, lambda df: df.join(F.broadcast(keys), self.key, "semi")
        )

    def tally(self, purchases: DataFrame, *by: str) -> DataFrame:
        """Aggregate ``purchases`` by entity key and the ``by`` columns, without including stored totals."""
        aggs = F.count("*"), F.min("purchase_time"), F.max("purchase_time")
        return (
            purchases.groupBy(self.key, *by)
            .agg(*aggs)
            .toDF(self.key, *by, self.count, self.first, self.last)
        )

    def commit(self, batch_no: int, existing: DataFrame, purchases: DataFrame) -> None:
        """Add new purchases to the ``existing`` totals and upsert the affected entities."""
        joined = (
            self.tally(purchases)
            .toDF(self.key, "_count", "_first", "_last")
            .join(existing, self.key, "left")
        )
        count = F.zeroifnull(self.count) + F.col("_count")
        updated = joined.select(
            self.key,
            count,
            F.least(self.first, "_first"),
            F.greatest(self.last, "_last"),
        )
        self.table.commit(batch_no, updated.toDF(*self.table.types))


class FeatureStore:
    """An incrementally maintained feature table that always matches a full rebuild from all merged batches.

    Purchases are append-only. Totals are stored once per user and device and joined at read time, so a batch writes at
    most three rows per purchase, even if it touches a hot key such as a device with a third of the table's rows.
    """

    def __init__(self, spark: SparkSession, folder: str, countries: CountryIndex):
        schema = {
            **PURCHASES_SCHEMA,
            **LOCATION_TYPES,
            "day": "int",
            "merge_no": "bigint",
        }
        self.purchases = BatchTable(
            spark, f"{folder}/purchases", schema, sort_by=["day"]
        )
        self._totals = [EntityTotals(spark, folder, entity) for entity in ENTITIES]
        self._countries = countries.materialized()

    def read(self) -> DataFrame:
        """Read the feature table as of the last merge whose purchases and totals are all committed."""
        before_batch = min(totals.table.next_batch_no() for totals in self._totals)
        df = self.purchases.read(before_batch)
        for totals in self._totals:
            df = salted_join(df, totals.table.read(before_batch), [totals.key])
        return with_user_velocity(with_time_features(df)).select(*FEATURE_TABLE_SCHEMA)

    def merge(self, batch: DataFrame) -> None:
        """Insert a batch's new purchases and update their user and device totals.

        The merge is idempotent because existing purchases are skipped. Totals that lag behind the purchases after an
        interrupted merge are backfilled.
        """
        spark = self.purchases.spark
        merge_no = self.purchases.next_batch_no()
        with scratch_scope(spark):
            inserts = filter_new_purchases(batch, self.purchases.read())
            if not inserts.isEmpty():
                self.purchases.commit(
                    merge_no,
                    self._countries.locate(inserts).withColumn(
                        "merge_no", F.lit(merge_no)
                    ),
                )
            run_in_parallel(
                spark, [partial(self._catch_up, totals) for totals in self._totals]
            )

    def _catch_up(self, totals: EntityTotals) -> None:
        for merge_no in range(
            totals.table.next_batch_no(), self.purchases.next_batch_no()
        ):
            batch = self.purchases.read().filter(F.col("merge_no") == merge_no)
            totals.commit(merge_no, totals.of_keys_in(batch, merge_no), batch)


def filter_new_purchases(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Clean a batch, add its ``day`` column and deduplicate it against the ``existing`` purchases.

    Duplicates share a ``day``, so existing rows are pruned by day and then by row hash. Only the remaining candidates
    are compared column by column.
    """
    value_cols = list(PURCHASE_VALUE_TYPES)
    batch = batch.select(*PURCHASES_SCHEMA)
    row_hash = F.xxhash64(
        *(F.col(name).cast(PURCHASES_SCHEMA[name]) for name in value_cols)
    ).alias("_hash")
    candidates = existing.filter(
        batch_days_filter(batch, "purchase_time", "day")
    ).select(*value_cols, row_hash)
    batch_hashes = batch.dropna().select(row_hash).distinct()
    batch_hashes = (
        F.broadcast(batch_hashes)
        if fits_broadcast(batch.count() * _HASH_BYTES)
        else batch_hashes
    )
    hash_matches = materialize(
        candidates.select("_hash").join(batch_hashes, "_hash", "semi")
    )
    cleaned = clean_rows(batch).withColumn("day", epoch_day(F.col("purchase_time")))
    match_count = hash_matches.count()
    if not match_count:
        return cleaned
    if fits_broadcast(match_count * _HASH_BYTES):
        candidates = materialize(
            candidates.join(F.broadcast(hash_matches), "_hash", "semi")
        )
        if fits_broadcast(estimate_size_bytes(candidates)):
            return cleaned.join(F.broadcast(candidates), value_cols, "anti")
    return materialize(cleaned.join(candidates, value_cols, "anti"))


def with_user_velocity(df: DataFrame) -> DataFrame:
    """Add ``user_tx_velocity`` to a DataFrame that already has the user totals columns."""
    return df.withColumn(
        "user_tx_velocity",
        daily_rate(F.col("user_tx_count"), F.col("user_first"), F.col("user_last")),
    )
