"""A Parquet table that supports appends and upserts in numbered batches.

Each batch writes only its own rows to a separate directory, which becomes visible once Spark marks the write complete.
Readers therefore never see partial batches, and replaying a batch after a restart is idempotent. A table format that
supports ``MERGE`` can replace this class where one is available.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted
from riskloom.functions.times import epoch_day
from riskloom.schemas import ColumnTypes, to_ddl
from riskloom.sources import files
from riskloom.sources.tables import create_local_dataframe, write_table

BATCHES_PER_COMPACTION_CHECK = 20

_FOLDER_NAME = re.compile(r"(\d{10})-(changes|snapshot)")
_VERSION = {"_batch": "bigint", "_removed": "boolean"}


@dataclass(frozen=True)
class BatchTable:
    """A batch-versioned table that upserts rows by ``key``, or appends them if no key is set.

    Files are sorted by ``sort_by``, so that filters on those columns skip most row groups. Filters on
    ``partition_by`` allow partition pruning; all versions of a key must have the same partition values.
    """

    spark: SparkSession
    root: str
    types: ColumnTypes
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, or the table state prior to batch ``before``.

        ``only`` filters rows, and may add columns, before deduplicating to each key's latest version, which avoids
        shuffling the excluded rows. If it keeps one version of a key, it must keep all later versions.
        """
        df = self.versions(before)
        df = only(df) if only else df
        if self.key:
            rank = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, self.key))} ORDER BY _batch DESC, _removed)"
            df = df.withColumn("_age", F.expr(rank)).filter("_age = 1")
        return df.filter("NOT _removed").drop("_age", *_VERSION)

    def versions(self, before: int | None = None) -> DataFrame:
        """Return all row versions in the active directories, including superseded ones, without a shuffle."""
        column_types = {**self.types, **_VERSION}
        paths = [f"{self.root}/{name}" for name in self._live_folders(before)]
        if not paths:
            return create_local_dataframe(self.spark, [], column_types)
        # Without this option, Spark rejects partition directories under multiple root paths.
        reader = self.spark.read.schema(to_ddl(column_types)).option(
            "ignoreInvalidPartitionPaths", bool(self.partition_by)
        )
        return reader.parquet(*paths).selectExpr(*map(quoted, column_types))

    def commit(
        self, batch_id: int, df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        """Write a batch unless already committed. Keys in ``deletes_df`` are deleted unless they are also in ``df``."""
        path = f"{self.root}/{batch_id:010d}-changes"
        if files.is_write_complete(self.spark, path):
            return
        changes_df = self._conform(df).withColumn("_removed", F.lit(False))
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                self._conform(deletes_df).withColumn("_removed", F.lit(True))
            )
        self._write(changes_df, batch_id, path)
        if (
            batch_id + 1
        ) % BATCHES_PER_COMPACTION_CHECK == 0 and self._changes_outweigh_base():
            self.compact()

    def next_batch_no(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        folders = self._live_folders()
        return _parse_batch_id(folders[-1]) + 1 if folders else 0

    def compact(self) -> None:
        """Write the current rows as one snapshot so that readers skip all earlier directories. Nothing is deleted."""
        folders = self._live_folders()
        if len(folders) > 1:
            last_id = _parse_batch_id(folders[-1])
            self._write(
                self.read().withColumn("_removed", F.lit(False)),
                last_id,
                f"{self.root}/{last_id:010d}-snapshot",
            )

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the directories of the latest committed snapshot, if any, and later committed changes, oldest first."""
        folders = []
        for name in reversed(files.list_child_names(self.spark, self.root)):
            is_candidate = _FOLDER_NAME.fullmatch(name) and (
                before is None or _parse_batch_id(name) < before
            )
            if is_candidate and files.is_write_complete(
                self.spark, f"{self.root}/{name}"
            ):
                folders.append(name)
                if name.endswith("snapshot"):
                    break
        return folders[::-1]

    def _changes_outweigh_base(self) -> bool:
        base_size, *change_sizes = (
            files.stored_bytes(self.spark, f"{self.root}/{name}")
            for name in self._live_folders()
        )
        return sum(change_sizes) > base_size

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"CAST({quoted(name)} AS {data_type})"
                for name, data_type in self.types.items()
            ]
        )

    def _write(self, df: DataFrame, batch_id: int, path: str) -> None:
        # Rebalancing writes one file per small partition while still splitting large partitions across tasks.
        df = df.hint("rebalance", *self.partition_by) if self.partition_by else df
        df = (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else df
        )
        write_table(
            df.withColumn("_batch", F.expr(f"{batch_id}L")), path, self.partition_by
        )


def batch_days_filter(
    batch_df: DataFrame, time: str, day: str, week: str | None = None
) -> Column:
    """Build a pushdown predicate matching rows whose ``day`` is the epoch day of any timestamp in the batch.

    The number of days collected is bounded by the date range, regardless of batch size. ``week`` names a partition
    column that holds the epoch day divided by 7, rounded down.
    """
    days = {
        day_number
        for (day_number,) in batch_df.select(epoch_day(F.col(time)))
        .dropna()
        .distinct()
        .collect()
    }
    day_filter = _in_filter(day, days)
    return (
        day_filter & _in_filter(week, {day_number // 7 for day_number in days})
        if week
        else day_filter
    )


def _in_filter(name: str, values: set[int]) -> Column:
    return F.expr(
        f"{quoted(name)} IN ({', '.join(map(str, sorted(values))) or 'NULL'})"
    )


def _parse_batch_id(folder_name: str) -> int:
    return int(folder_name.split("-")[0])
