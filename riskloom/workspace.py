"""Utilities for materializing intermediate results that survive executor loss and running Spark actions in parallel."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import make_session_folder, passing_folder

MAX_PARALLEL_ACTIONS = 12

Result = TypeVar("Result")

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder, which ends with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = make_session_folder(
            spark, f"{tempfile.gettempdir()}/riskloom-{uuid.uuid4().hex}", private=True
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the shared directory. It is retained until the application ends."""
    return make_session_folder(
        spark, f"{shared_folder(spark)}/riskloom-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and truncate its lineage. Use for results that are read repeatedly."""
    if _scope_folder.get():
        return materialize_columns(df)
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that downstream reads benefit from column pruning."""
    scratch_dir = _scope_folder.get() or scratch_folder(df.sparkSession, "table")
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that streaming jobs do not accumulate it across batches."""
    with passing_folder(spark, shared_folder(spark)) as scratch_dir:
        token = _scope_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def task_slots(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def choose_num_partitions(
    spark: SparkSession, size: int, min_rows_per_partition: int
) -> int:
    """Return a partition count for ``size`` rows: one per task slot, or fewer to meet ``min_rows_per_partition``."""
    return max(1, min(task_slots(spark), size // min_rows_per_partition))


def coalesce_to_task_slots(df: DataFrame) -> DataFrame:
    """Coalesce scan partitions before a sketch aggregation, whose final step merges one sketch per partition."""
    return df.coalesce(task_slots(df.sparkSession))


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
