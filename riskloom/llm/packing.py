"""Pack tokenised documents into fixed-length training sequences while limiting splits and padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.draws import SEED
from riskloom.llm.columns import sanitize_text
from riskloom.llm.kernels.arrays import lengths_to_offsets, ranges, to_binary
from riskloom.llm.kernels.first_fit import first_fit
from riskloom.llm.kernels.texts import iter_text_slices
from riskloom.llm.kernels.tokens import SLICE_BYTES
from riskloom.llm.vocabulary import Vocabulary
from riskloom.operators.skew import join_lookup
from riskloom.workspace import materialize

SEQUENCE_TOKENS = 2_048
PIECES_PER_GROUP = 8_192


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each ``text`` in full, append the end token, and split the result only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, its ``start`` token offset in the document, ``length``, ``doc_tokens`` and
    the binary ``ids`` in the vocabulary's dtype. Null or empty text yields only the end token. Null and duplicate
    document ids are passed through.
    """
    encoder = vocabulary.encoder
    end_id = vocabulary.end_id
    dtype = vocabulary.dtype

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"], SLICE_BYTES)
        ):
            ids, doc_offsets = encoder.value.encode(chunk["text"], end_id)
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
            starts = ranges(0, piece_counts) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary(ids.astype(dtype), lengths_to_offsets(lengths)),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = SEED,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Offsets start at 0 and leave no gaps.

    Pieces (``doc_id``, ``start``, ``length`` and any other columns) are hash-partitioned on id and start into groups of
    about ``group_pieces``, and each group is bin-packed independently with first-fit decreasing. The hash breaks ties
    between pieces of equal length. Sequence ids are unique but not consecutive.

    Hot keys, where many pieces share an id and start (e.g. null ids), are salted per row so that every group fits in
    one task. A null length is treated as 0; a length above ``capacity`` raises an error.
    """
    columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    hashed = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.zeroifnull("length").alias("length"),
            F.xxhash64(F.lit(f"packing:{seed}"), "doc_id", "start").alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    num_pieces = hashed.count()
    skew_threshold = group_pieces // 8
    hot_keys = hashed.groupBy("draw").count().filter(F.col("count") > skew_threshold)
    flagged = join_lookup(
        hashed,
        hot_keys,
        ["draw"],
        "left",
        spread_by="serial",
        lookup_bytes=64 * hot_keys.count(),
    )
    salted_hash = F.xxhash64(
        "draw", F.when(F.col("count").isNotNull(), F.col("serial"))
    )
    num_groups = max(1, -(-num_pieces // group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("draw", "ascending"), ("serial", "ascending")]
        )
        bins, offsets = np.array(
            list(first_fit(group["length"].to_pylist(), capacity))
        ).T
        sequence_ids = bins * num_groups + group["group"].to_numpy()
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType()
        .add("piece", hashed.schema["piece"].dataType)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        flagged.withColumn("group", F.pmod(salted_hash, F.lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("piece.*", "sequence_id", "offset")
        .toDF(*columns, "sequence_id", "offset")
    )


def assemble_sequences(
    packed: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    padding_id: int = 0,
) -> DataFrame:
    """Return one row per sequence: its ``ids``, its unpadded length ``tokens``, and its ``pieces`` for attention masks.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    padding = np.array([padding_id], vocabulary.dtype).tobytes()
    padded_byte_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        capacity
    ) * len(padding)
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.withColumns(
        {
            "ids": F.rpad(
                concatenated_ids, padded_byte_length.cast("int"), F.lit(padding)
            ),
            "pieces": F.transform("pieces", lambda entry: entry.dropFields("ids")),
        }
    )
