"""Benchmark decontamination: find benchmark items in documents despite word substitutions, deletions or insertions."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    document_key,
    look_up,
    map_texts,
    unique_column_name,
    sanitize_text,
)
from riskloom.llm.kernels.random_walks import ItemIndex, MatchSettings
from riskloom.llm.kernels.shared import WorkerCachedBroadcast
from riskloom.operators.skew import estimate_size_bytes
from riskloom.workspace import materialize

# The index for a benchmark shard of this size takes about 100 MB.
SHARD_BYTES = 6 * 2**20
MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    output_col: str = "matches",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add an array column of the ``benchmark`` items (``item_id``, ``text``) found in each document's ``text``.

    Item-sized windows over the full text are embedded using random walks, and repeated samples of the embeddings are
    looked up in the item index. Each candidate is then verified by the exact word-level edit distance between the full
    item and the text, ignoring case and punctuation. A match reports an item's closest occurrence (the first on ties):
    its ``start`` and exclusive ``end`` in code points, and its ``edits``. Matches are sorted by ascending ``item_id``.

    Null and empty texts never match on either side. Items are deduplicated, and a null ``item_id`` is still reported.

    A benchmark of up to ``shard_bytes`` is broadcast, so documents are not shuffled. A larger one is sharded, with one
    pass over the documents per shard.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), sanitize_text().alias("text")
    )
    items_df = materialize(items_df.distinct())
    num_shards = max(1, math.ceil(estimate_size_bytes(items_df) / shard_bytes))
    if num_shards == 1:
        return documents.withColumn(output_col, _matches(items_df, settings))

    def search_shard(shard: int) -> DataFrame:
        matches = _matches(
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
            ),
            settings,
        )
        shard_matches_df = documents.select(
            document_key().alias("document"), matches.alias("matches")
        )
        return materialize(
            shard_matches_df.select("document", F.explode("matches").alias("match"))
        )

    matches_df = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    doc_matches_df = matches_df.groupBy("document").agg(
        F.sort_array(F.collect_set("match")).alias(output_col)
    )
    return look_up(documents, document_key(), doc_matches_df).withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop documents in which :func:`with_benchmark_matches` finds any benchmark item."""
    tmp_name = unique_column_name(documents, "matches")
    return (
        with_benchmark_matches(documents, benchmark, settings, tmp_name)
        .filter(F.size(tmp_name) == 0)
        .drop(tmp_name)
    )


def _matches(items_df: DataFrame, settings: MatchSettings) -> Column:
    table = items_df.orderBy("item_id", "text").toArrow()
    ids, texts = (column.combine_chunks() for column in table.columns)
    index = WorkerCachedBroadcast(
        items_df.sparkSession, ItemIndex(ids, texts, settings)
    )
    return map_texts(
        lambda documents: index.value.search(documents), MATCHES_SCHEMA, sanitize_text()
    )
