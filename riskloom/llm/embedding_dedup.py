"""Near-duplicate detection for embeddings. Two vectors are linked if their cosine similarity meets a threshold."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import look_up, with_struct_fields
from riskloom.llm.kernels.shared import WorkerCachedBroadcast
from riskloom.llm.kernels.vectors import (
    QUANTISATION_ERROR,
    count_edges,
    iter_similar_pairs,
    normalise,
    unit_matrices,
)
from riskloom.llm.neighbour_graph import NNDescentSettings, run_nn_descent
from riskloom.operators.rings import connected_components
from riskloom.operators.skew import join_lookup, estimate_size_bytes, salted_join
from riskloom.workspace import materialize

LANE_ROWS = 2_048
# Target size in bytes of each broadcast shard of group centroids.
CENTRE_BYTES = 32 * 2**20

# Parts of a dense group: saturated members near the centroid (core), the remaining saturated members (rim),
# and all other vectors within the search radius (fringe).
_CORE, _RIM, _FRINGE = range(3)


@dataclass(frozen=True)
class NearDuplicates:
    """Deduplication result: ``groups`` has one row per input row, and ``recall`` is the audited link recall.

    The recall is the minimum over saturated vectors, unsaturated vectors and synthetic pairs planted at the threshold.

    ``edges`` (``vec_id``, ``other_id``, ``similarity`` to three digits) lists the links between distinct vectors, each
    identified by its minimum id. A link is listed from every endpoint whose neighbour list is not saturated.
    """

    groups: DataFrame
    edges: DataFrame
    recall: float


def find_near_duplicates(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> NearDuplicates:
    """Group near-duplicate rows of ``embeddings`` (``vec_id``, ``embedding``) using a nearest-neighbour graph.

    ``groups`` has the columns ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (minimum
    id in the connected component) and ``kept`` (whether the row has that id). Every link meets the threshold in double
    precision.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, and neither are
    vectors of different dimensions. Duplicate rows are linked to each other. Null ids sort last.

    Exact duplicates are first collapsed into one node. For saturated vectors (those with a full neighbour list), links
    are counted exactly without being materialised, and the groups they connect are merged. The recall audit compares
    the final counts with the ground truth.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    content_hash = F.when(
        is_valid,
        F.struct(
            F.xxhash64(vector).alias("draw"),
            F.xxhash64(F.lit(1), vector).alias("check"),
        ),
    )
    hashed = embeddings.select(
        "vec_id", content_hash.alias("content"), vector.alias("vector")
    )
    points = _deduplicate_points(hashed.filter("content IS NOT NULL"))

    graph = run_nn_descent(points, settings)
    saturated = graph.lists.filter(F.col("links") >= settings.max_neighbours).select(
        "node"
    )
    edges = _build_threshold_edges(points, graph.lists, settings)
    root_edges = graph.lists.select("node", F.explode("roots"))
    roots = connected_components(root_edges.union(edges.select("node", "other")))
    nodes = materialize(
        points.select("node", "content", "copies", "first_id")
        .join(roots, "node", "left")
        .join(saturated.withColumn("saturated", F.lit(True)), "node", "left")
        .withColumns(
            {
                "root": F.coalesce("root", "node"),
                "saturated": F.col("saturated").isNotNull(),
            }
        )
    )

    target_nodes = nodes.selectExpr(
        "node AS other", "first_id AS other_id", "copies AS links", "saturated"
    )
    edges = salted_join(edges, target_nodes, ["other"], spread_by="node")
    link_counts = edges.filter("NOT saturated").select("node", "links")
    if not saturated.isEmpty():
        dense_links = _count_dense_links(points, nodes, settings.threshold)
        link_counts = link_counts.union(dense_links.select("node", "links"))
        nodes = _merge_groups(nodes, dense_links)
    link_counts = materialize(
        link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    )
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked_nodes = (
        join_lookup(nodes, component_ids, ["root"], spread_by="node")
        .join(link_counts, "node", "left")
        .selectExpr("content", "copies - 1 + nvl(links, 0) AS n_links", "component_id")
        .filter("n_links > 0")
    )
    groups = (
        look_up(
            hashed.drop("vector"),
            F.col("content"),
            linked_nodes,
            spread_by=F.col("vec_id"),
        )
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
    edges_with_ids = edges.join(nodes.selectExpr("node", "first_id AS vec_id"), "node")
    recall = min(
        [
            graph.planted_recall,
            *_compute_final_recalls(
                points, nodes, link_counts, graph.audited, settings.threshold
            ),
        ]
    )
    return NearDuplicates(
        groups, edges_with_ids.select("vec_id", "other_id", "similarity"), recall
    )


def _deduplicate_points(df: DataFrame) -> DataFrame:
    @F.arrow_udf("unit array<double>, code binary")
    def normalise_udf(vectors: pa.Array) -> pa.Array:
        return normalise(vectors)

    distinct = df.groupBy("content", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    points = with_struct_fields(distinct, normalise_udf("vector")).drop("vector")
    # Materialise so that the generated node ids stay stable, even if a task is retried.
    return materialize(
        points.withColumns(
            {"node": F.monotonically_increasing_id(), "draw": F.col("content.draw")}
        )
    )


def _build_threshold_edges(
    points: DataFrame, neighbour_lists: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return the edges in unsaturated neighbour lists.

    Edges within half-precision error of the threshold are verified against the full-precision vectors.
    """
    candidates = neighbour_lists.filter(
        F.col("links") < settings.max_neighbours
    ).select(
        "node",
        F.inline(F.slice("neighbours", 1, F.col("links"))).alias("similarity", "other"),
    )
    is_certain = F.col("similarity") >= settings.threshold + QUANTISATION_ERROR
    unit_vectors = points.select("node", "unit")
    verified = (
        salted_join(
            candidates.filter(~is_certain),
            unit_vectors.toDF("other", "other_unit"),
            ["other"],
            spread_by="node",
        )
        .join(unit_vectors, "node")
        .filter(_dot("unit", "other_unit") >= settings.threshold)
    )
    return materialize(
        candidates.filter(is_certain).union(verified.select(*candidates.columns))
    )


def _count_dense_links(
    points: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return partial counts (``root``, ``node``, ``links``) of all links with a saturated endpoint in group ``root``.

    Vectors within half the threshold angle of their group's centroid are all linked to each other, so a tight group of
    any size needs no pairwise comparisons. The remaining saturated members and all vectors within the search radius,
    from any group, are hashed into buckets (``lane``). Each bucket pair is compared as a tile that returns only counts.
    """
    centroids = _compute_dense_centroids(points, nodes, threshold)
    centroid_bytes = estimate_size_bytes(centroids)
    num_shards = math.ceil(centroid_bytes / CENTRE_BYTES)
    shards = (
        centroids.filter(F.pmod(F.xxhash64("root"), F.lit(num_shards)) == i)
        for i in range(num_shards)
    )
    # Compare saturated vectors from two different groups only once, in the group with the smaller root.
    members = (
        reduce(
            lambda left, right: left.union(right),
            (_find_points_within_radius(points, shard) for shard in shards),
        )
        .join(nodes.selectExpr("node", "root AS own_root", "saturated"), "node")
        .filter("NOT saturated OR root <= own_root")
    )
    is_central = (
        _dot("unit", "centre") > math.sqrt((1 + threshold) / 2) * F.col("length") + 1e-9
    )
    part = (
        F.when(F.expr("NOT saturated OR root != own_root"), _FRINGE)
        .when(is_central, _CORE)
        .otherwise(_RIM)
    )
    members = join_lookup(
        members, centroids, ["root"], spread_by="node", lookup_bytes=centroid_bytes
    )
    members = materialize(
        members.select("root", "node", "copies", "unit", part.alias("part"))
    )

    # A group's buckets are numbered consecutively across its parts; ends[p + 1] is the exclusive end for part p.
    bucket_counts = [
        F.ceil(F.count_if(F.col("part") == part_id) / LANE_ROWS)
        for part_id in (_CORE, _RIM, _FRINGE)
    ]
    layouts = members.groupBy("root").agg(
        F.array(
            *(sum(bucket_counts[:i], F.lit(0)) for i in range(len(bucket_counts) + 1))
        ).alias("ends"),
        F.sum(F.when(F.col("part") == _CORE, F.col("copies"))).alias("core_rows"),
    )
    members = join_lookup(members, layouts, ["root"], spread_by="node")

    def count_tile_links(key: tuple, tile: pa.Table) -> pa.Table:
        return count_edges(tile, key[1].as_py(), key[2].as_py(), threshold)

    tile_link_counts = (
        members.withColumns(
            {
                "lane": F.expr(
                    "ends[part] + pmod(xxhash64(node), ends[part + 1] - ends[part])"
                ),
                "first": F.expr(f"IF(part = {_CORE}, ends[{_RIM}], 0)"),
                "stop": F.expr(f"ends[IF(part = {_FRINGE}, {_FRINGE}, {_FRINGE + 1})]"),
            }
        )
        .filter("first < stop")
        .withColumn("other", F.explode(F.expr("sequence(first, stop - 1)")))
        .selectExpr(
            "root",
            "least(lane, other) low",
            "greatest(lane, other) high",
            "lane",
            "node",
            "copies",
            "unit",
        )
        .groupBy("root", "low", "high")
        .applyInArrow(count_tile_links, "root bigint, node bigint, links bigint")
    )
    core_link_counts = members.filter(F.col("part") == _CORE).selectExpr(
        "root", "node", "core_rows - copies"
    )
    return materialize(tile_link_counts.union(core_link_counts))


def _compute_dense_centroids(
    points: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """For each ``root``, compute its saturated vectors' centroid (``centre``), its norm (``length``) and ``reach``.

    Any vector linked to a saturated member lies within the group's angular radius plus the threshold angle of the
    centroid. ``reach`` is the minimum dot product of such a unit vector with the centroid, with a margin for rounding.
    """
    members = (
        nodes.filter("saturated")
        .select("root", "node")
        .join(points.select("node", "unit"), "node")
    )
    members = materialize(members)
    centroids = materialize(
        members.select("root", F.posexplode("unit"))
        .groupBy("root", "pos")
        .agg(F.avg("col").alias("mean"))
        .groupBy("root")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "centre"
            )
        )
        .withColumn("length", F.sqrt(_dot("centre", "centre")))
    )
    min_dots = (
        join_lookup(
            members,
            centroids,
            ["root"],
            spread_by="node",
            lookup_bytes=estimate_size_bytes(centroids),
        )
        .groupBy("root")
        .agg(F.min(_dot("unit", "centre")).alias("farthest"))
    )
    radius = F.expr(
        "acos(greatest(least(nvl(try_divide(farthest, length), -1), 1), -1))"
    )
    cutoff = (
        F.cos(F.least(radius + F.acos(F.lit(threshold)) + 1e-6, F.pi()))
        * F.col("length")
        - 1e-9
    )
    return materialize(
        centroids.join(min_dots, "root").select(
            "root", "centre", "length", cutoff.alias("reach")
        )
    )


def _find_points_within_radius(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each point once for every ``root`` whose search radius contains it, using one scan and no shuffle."""
    table = centroids.toArrow()
    matrices = unit_matrices(table["centre"].combine_chunks())
    broadcast = WorkerCachedBroadcast(
        points.sparkSession,
        (table["root"].to_numpy(), matrices, table["reach"].to_numpy()),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots, queries, cutoffs = broadcast.value
        for batch in batches:
            for row_indices, group_indices in iter_similar_pairs(
                batch["unit"], queries, cutoffs
            ):
                for start in range(0, len(row_indices), LANE_ROWS):
                    chunk = slice(start, start + LANE_ROWS)
                    yield batch.take(row_indices[chunk]).append_column(
                        "root", pa.array(roots[group_indices[chunk]])
                    )

    schema = "node bigint, copies bigint, unit array<double>, root bigint"
    return materialize(
        points.select("node", "copies", "unit").mapInArrow(search_partition, schema)
    )


def _merge_groups(nodes: DataFrame, dense_links: DataFrame) -> DataFrame:
    """Assign a common root to each dense group and the groups of all nodes linked to it."""
    group_edges = dense_links.selectExpr("node", "root AS other").join(
        nodes.select("node", "root"), "node"
    )
    root_mapping = connected_components(group_edges.select("root", "other")).toDF(
        "root", "merged"
    )
    nodes = join_lookup(nodes, root_mapping, ["root"], "left", spread_by="node")
    return nodes.withColumn("root", F.coalesce("merged", "root")).drop("merged")


def _compute_final_recalls(
    points: DataFrame,
    nodes: DataFrame,
    link_counts: DataFrame,
    audited_nodes: DataFrame,
    threshold: float,
) -> list[float]:
    """Return the mean link recall of the audited vectors, separately for saturated and unsaturated vectors."""
    sample = (
        points.join(F.broadcast(audited_nodes), "node", "semi")
        .select("node", "unit")
        .toArrow()
    )
    if not len(sample):
        return []
    broadcast = WorkerCachedBroadcast(
        points.sparkSession,
        (sample["node"].to_numpy(), unit_matrices(sample["unit"].combine_chunks())),
    )

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_ids, queries = broadcast.value
        counts = np.zeros(len(node_ids), np.int64)
        for batch in batches:
            copies = batch["copies"].to_numpy()
            for row_indices, query_indices in iter_similar_pairs(
                batch["unit"], queries, np.full(len(node_ids), threshold)
            ):
                np.add.at(counts, query_indices, copies[row_indices])
        yield pa.record_batch({"node": node_ids, "near": counts}).filter(
            pa.array(counts > 0)
        )

    ground_truth = points.select("copies", "unit").mapInArrow(
        count_neighbours, "node bigint, near bigint"
    )
    recalls = (
        nodes.join(
            F.broadcast(ground_truth.groupBy("node").agg(F.sum("near").alias("near"))),
            "node",
        )
        .filter("near > copies")
        .join(link_counts, "node", "left")
        .groupBy("saturated")
        .agg(F.expr("avg(nvl(links, 0) / (near - copies)) AS recall"))
    )
    return [row.recall for row in recalls.collect()]


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )
