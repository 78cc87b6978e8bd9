"""Group near-duplicate texts by their SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    document_key,
    look_up,
    map_texts,
    unique_column_name,
    sanitize_text,
)
from riskloom.llm.kernels.gray_index import BITS, fingerprint, find_component_roots
from riskloom.operators.rings import connected_components
from riskloom.operators.skew import join_lookup
from riskloom.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Target rows per shard, and maximum fingerprints per index.
SHARD_ROWS = 2_048
INDEX_ROWS = 2**20


def text_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full ``text``, lower-casing A-Z and splitting words on ASCII whitespace.

    A text with fewer than ``shingle_words`` words forms one shingle. Null text or text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_texts(compute_fingerprints, "bigint", sanitize_text().cast("binary"))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build a sparse edge list with the same components as all pairs within Hamming distance ``max_distance``.

    ``fingerprints`` must have one column of distinct values and is read more than once. Each task searches its shard
    with a Gray-order index. Sharding loses no pairs: a fingerprint is assigned to one shard for each of
    ``max_distance + 1`` disjoint bit bands, and near duplicates match on at least one band. A shard too large for one
    index is hashed into buckets (``lane``), and each bucket's index is queried by that bucket and all later ones.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}.")
    num_rows = fingerprints.count()
    num_bands = max_distance + 1
    width = min(max((num_rows // SHARD_ROWS).bit_length(), 1), BITS // num_bands)
    shards = [
        F.shiftrightunsigned("fingerprint", band * width).bitwiseAND(2**width - 1)
        for band in range(num_bands)
    ]
    sharded = fingerprints.toDF("fingerprint").withColumn(
        "shard",
        F.explode(
            F.array(*(shard * num_bands + band for band, shard in enumerate(shards)))
        ),
    )
    hot_shards = (
        sharded.groupBy("shard")
        .agg(F.ceil(F.count("*") / INDEX_ROWS).alias("lanes"))
        .filter("lanes > 1")
    )
    lookup_bytes = 64 * num_bands * num_rows // INDEX_ROWS

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("fingerprint")
        values = tile["fingerprint"].to_numpy()
        buckets = tile["lane"].to_numpy()
        indexed_rows, query_rows = (
            np.flatnonzero(buckets == bucket.as_py()) for bucket in key[1:]
        )
        roots = values[
            find_component_roots(
                values.view(np.uint64), indexed_rows, query_rows, max_distance
            )
        ]
        return pa.table({"fingerprint": values, "root": roots}).filter(values != roots)

    return (
        join_lookup(
            sharded,
            hot_shards,
            ["shard"],
            "left",
            spread_by="fingerprint",
            lookup_bytes=lookup_bytes,
        )
        .selectExpr(
            "shard",
            "fingerprint",
            "pmod(xxhash64(fingerprint), nvl(lanes, 1)) AS lane",
            "explode(sequence(0, nvl(lanes, 1) - 1)) AS other",
        )
        .selectExpr(
            "shard",
            "least(lane, other) AS low",
            "greatest(lane, other) AS high",
            "fingerprint",
            "lane",
        )
        .groupBy("shard", "low", "high")
        .applyInArrow(search_tile, "fingerprint bigint, root bigint")
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; null and empty texts are
    grouped together. Documents with a null id are still grouped by text, and ``component_id`` is null only if every id
    in the group is null.
    """
    fingerprints, representatives = _assign_representatives(
        documents, shingle_words, max_distance
    )
    grouped = look_up(
        fingerprints, F.col("fingerprint"), representatives, spread_by=F.col("document")
    )
    min_doc_id = F.coalesce("keeper", "document").doc_id
    return grouped.select(
        "document.doc_id", "fingerprint", min_doc_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`group_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Row hashes break ties between equal ids.
    """
    fingerprints, representatives = _assign_representatives(
        documents, shingle_words, max_distance
    )
    keep_column = unique_column_name(documents, "stays")
    rank_column = unique_column_name(documents, "rank")
    # Only dropped documents and retained documents with duplicate rows need a decision.
    decisions = materialize(
        look_up(
            fingerprints,
            F.col("fingerprint"),
            representatives,
            spread_by=F.col("document"),
        )
        .filter("keeper IS NOT NULL")
        .groupBy("document", (F.col("document") == F.col("keeper")).alias(keep_column))
        .count()
        .filter(~F.col(keep_column) | (F.col("count") > 1))
        .drop("count")
    )
    flagged = look_up(documents, document_key(), decisions)
    deduplicated = flagged.filter(F.col(keep_column).isNull())
    if not decisions.filter(keep_column).isEmpty():
        window = Window.partitionBy(document_key()).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        first_rows = (
            flagged.filter(keep_column)
            .withColumn(rank_column, F.row_number().over(window))
            .filter(F.col(rank_column) == 1)
        )
        deduplicated = deduplicated.union(first_rows.drop(rank_column))
    return deduplicated.drop(keep_column)


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return all document fingerprints and a lookup from fingerprint to its group's representative (``keeper``).

    The lookup covers only groups with more than one row. Fingerprints are deduplicated before the search.
    """
    fingerprints = materialize(
        documents.select(
            document_key().alias("document"),
            text_fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(
        build_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    )
    components = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = (
        components.groupBy("root")
        .agg(F.min("rank").document.alias("keeper"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    lookup = join_lookup(
        components.select("fingerprint", "root"),
        representatives,
        ["root"],
        spread_by="fingerprint",
    )
    return fingerprints, lookup.drop("root")
