"""Read and write a tokenised corpus as flat files that a training loop can memory-map.

The corpus is a single token stream ordered by ``doc_id`` and sharded at document boundaries. Values are little-endian:

- ``part-N.tokens``: the shard's token ids, as unsigned 16-bit or 32-bit integers;
- ``part-N.offsets``: each document's start offset plus a final end offset, as unsigned 64-bit integers;
- ``part-N.documents``: each ``doc_id`` as a signed 64-bit integer; nulls sort last and are stored as 0;
- ``manifest``: a Parquet table with one row per shard, where ``base`` is the token count of all preceding shards.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import sanitize_text
from riskloom.llm.kernels.arrays import to_binary
from riskloom.llm.kernels.storage import read_array_range, published
from riskloom.llm.kernels.texts import iter_text_slices
from riskloom.llm.kernels.tokens import SLICE_BYTES
from riskloom.llm.vocabulary import UINT32, Vocabulary
from riskloom.sources.files import ensure_empty_folder, qualify_path, is_write_complete
from riskloom.sources.tables import write_table
from riskloom.workspace import task_slots

DOCUMENTS_PER_READ = 4_096

_SHARD_SCHEMA = (
    "shard bigint, dtype string, documents bigint, null_ids bigint, tokens bigint"
)
_BATCH_TOKENS = 2**20


def write_token_files(
    documents: DataFrame, vocabulary: Vocabulary, folder: str
) -> DataFrame:
    """Tokenise each ``text`` in full, append the end-of-document token, and write the shards to an empty folder.

    Null or empty text produces only the end-of-document token. Documents that share an id are ordered by text hash,
    duplicates are retained, and null ids sort last.

    Texts are range-partitioned in a single shuffle and tokenised once. Tasks write independently, because base offsets
    are computed as a prefix sum over one row per shard. The manifest is written last and returned.
    """
    folder = ensure_empty_folder(documents.sparkSession, folder)
    encoder = vocabulary.encoder
    end_id = vocabulary.end_id
    dtype = vocabulary.dtype

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = {
            "shard": TaskContext.get().partitionId(),
            "dtype": dtype,
            "documents": 0,
            "null_ids": 0,
            "tokens": 0,
        }
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(
                    published(f"{folder}/part-{shard['shard']:06d}.{extension}")
                )
                for extension in ("tokens", "offsets", "documents")
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for chunk in chain([first_chunk], chunks):
                token_ids, offsets = encoder.value.encode(chunk["text"], end_id)
                tokens_file.write(token_ids.astype(dtype))
                offsets_file.write((shard["tokens"] + offsets[1:]).astype("<u8"))
                doc_ids_file.write(
                    chunk["doc_id"].fill_null(0).to_numpy().astype("<i8")
                )
                shard["documents"] += len(chunk)
                shard["null_ids"] += chunk["doc_id"].null_count
                shard["tokens"] += len(token_ids)
        yield pa.RecordBatch.from_pylist([shard])

    # Duplicate rows are interchangeable, so breaking ties by source partition lets them span multiple shards.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    shards = (
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            sanitize_text().alias("text"),
        )
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _SHARD_SCHEMA)
    )
    base_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    return write_table(shards.withColumn("base", base_offset), f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, regardless of the dtype on disk. Raises
    ``FileNotFoundError`` if the write did not complete.
    """
    if not is_write_complete(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no complete token files.")
    folder = qualify_path(spark, folder)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            stem = f"{folder}/part-{split['shard']:06d}"
            first_doc = split["first"]
            num_docs = split["count"]
            offsets = read_array_range(
                f"{stem}.offsets", "<u8", first_doc, num_docs + 1
            ).astype(np.int64)
            is_null = (
                np.arange(first_doc, first_doc + num_docs)
                >= split["documents"] - split["null_ids"]
            )
            doc_ids = pa.array(
                np.array(
                    read_array_range(f"{stem}.documents", "<i8", first_doc, num_docs)
                ),
                mask=is_null,
            )
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // _BATCH_TOKENS, prepend=-1)
            ).tolist()
            for start, end in pairwise([*batch_starts, num_docs]):
                bounds = np.asarray(offsets[start : end + 1])
                ids = read_array_range(
                    f"{stem}.tokens",
                    split["dtype"],
                    int(bounds[0]),
                    int(bounds[-1] - bounds[0]),
                )
                packed_ids = to_binary(ids.astype(UINT32), bounds - bounds[0])
                columns = [split["base"] + bounds[:-1], np.diff(bounds), packed_ids]
                yield pa.record_batch(
                    [doc_ids[start:end], *columns],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return (
        spark.read.schema(f"{_SHARD_SCHEMA}, base bigint")
        .parquet(f"{folder}/manifest")
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), F.col("documents") - 1, F.lit(DOCUMENTS_PER_READ))
            ),
        )
        .withColumn(
            "count",
            F.least(F.col("documents") - F.col("first"), F.lit(DOCUMENTS_PER_READ)),
        )
        .repartition(task_slots(spark))
        .mapInArrow(
            read_splits, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )
