"""Base class for streaming jobs that read incoming files and process each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.ordered import with_range_partition_id
from riskloom.schemas import ColumnTypes, to_ddl
from riskloom.sources.batch_table import BatchTable
from riskloom.workspace import scratch_scope

FILES_PER_BATCH = 1_000


class StreamJob(ABC):
    """A job that streams Parquet files from an input folder and stores its tables and checkpoint in ``folder``.

    On restart, Spark replays the unfinished batch with the same batch ID. Jobs read their tables as they were before
    that ID and commit under it, so replays are idempotent: no rows are lost or duplicated.
    """

    arrival_types: ColumnTypes
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    def start(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(to_ddl(self.arrival_types))
        stream_df = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        ).parquet(input_dir)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all files that have arrived since the last run, then stop and return the result."""
        self.start(input_dir, files_per_batch, availableNow=True).awaitTermination()
        return self.result()

    def backfill(
        self, history_df: DataFrame, order_col: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay historical data through a new job in about ``num_batches`` batches of consecutive ``order_col`` values."""
        input_dir = f"{self.folder}/backfill"
        history_df = history_df.select(*self.arrival_types)
        with_range_partition_id(
            history_df, "delivery", order_col, num_batches
        ).write.partitionBy("delivery").parquet(input_dir)
        file_count = len(
            self.spark.read.schema(history_df.schema).parquet(input_dir).inputFiles()
        )
        return self.catch_up(input_dir, max(1, file_count // num_batches))

    def table(
        self, name: str, column_types: ColumnTypes, **table_options: Sequence[str]
    ) -> BatchTable:
        """Return a ``BatchTable`` in the job's folder, forwarding ``key``, ``sort_by`` and ``partition_by``."""
        return BatchTable(
            self.spark, f"{self.folder}/{name}", column_types, **table_options
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(batch_df, batch_id)
