"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011)."""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED
from riskloom.llm.columns import evaluate_once
from riskloom.llm.kernels.shared import WorkerCachedBroadcast
from riskloom.llm.kernels.vectors import (
    QUANTISATION_ERROR,
    count_signatures_in_range,
    count_similar,
    local_join,
    generate_synthetic_neighbours,
    compute_lsh_signatures,
)
from riskloom.operators.ordered import with_row_number
from riskloom.workspace import materialize, choose_num_partitions

_CANDIDATES_SCHEMA = "node bigint, neighbours array<struct<similarity: float, node: bigint>>, root bigint"
_TILES_PER_BATCH = 128
# The graph has converged once a pass adds less than this fraction of its edges.
_CONVERGENCE_THRESHOLD = 0.005
# Above _BASE_ROWS, the initial projection count scales as rows ** _GROWTH, since similar pairs share fewer tiles.
_BASE_ROWS = 8_192
_GROWTH = 0.3


@dataclass(frozen=True)
class NNDescentSettings:
    """Configuration for building the neighbour graph.

    Neighbour lists start with a capacity of ``neighbours``, which doubles whenever edges meeting ``threshold`` fill
    them. A list with ``max_neighbours`` edges is *saturated* and stops growing. Lists are initialised by sorting the
    vectors in ``projections`` random orderings (more for large tables) and splitting each into tiles of ``run_rows``.

    Recall is audited by comparing about ``audit_rows`` random unsaturated vectors with all others. Iteration stops once
    the edges have converged and ``target_recall`` is met both for the sample's true edges and, in expectation, for
    synthetic neighbours generated at the threshold. After ``max_passes``, a warning reports the recall achieved.
    """

    threshold: float = 0.9
    neighbours: int = 6
    max_neighbours: int = 48
    projections: int = 8
    run_rows: int = 256
    audit_rows: int = 4_096
    target_recall: float = 0.98
    max_passes: int = 12
    seed: int = SEED


@dataclass(frozen=True)
class NeighbourGraph:
    """The materialised neighbour ``lists``, their audited ``recall``, and the ``audited`` nodes that may have edges.

    Each row of ``lists`` has a ``node``; its ``neighbours`` by descending similarity, of which the first ``links`` may
    meet the threshold; and ``roots``, nodes it is known to be connected to. ``recall`` never exceeds
    ``planted_recall``, the recall for isolated pairs exactly at the threshold.
    """

    lists: DataFrame
    recall: float
    planted_recall: float
    passes: int
    audited: DataFrame


def run_nn_descent(points: DataFrame, settings: NNDescentSettings) -> NeighbourGraph:
    """Build the graph from materialised ``points``: a unique ``node``, its ``code``, and a random tie-breaker ``draw``.

    Neighbours of neighbours are likely to be close, so each pass groups every node with its forward and reverse
    neighbours into a tile and compares the members pairwise. Tile and list sizes are bounded, so a pass is linear in
    the number of points regardless of clustering. While audited recall is below target, each pass also adds new
    projections to find pairs that are unreachable through existing neighbours.
    """
    num_rows = points.count()
    num_projections = initial_projection_count(num_rows, settings)
    projections_by_pass = {0: num_projections}
    lists = _refine_neighbour_lists(
        points,
        None,
        _build_projection_tiles(points, num_projections, 0, settings),
        settings,
    )
    audit = _RecallAudit(points, num_rows, settings)
    audit.update(lists, projections_by_pass)
    for pass_no in range(1, settings.max_passes + 1):
        tiles = _build_neighbourhood_tiles(lists, settings)
        # Give NN-descent one pass to recover missing edges on its own. Isolated pairs always need more projections.
        if (
            audit.recall if pass_no > 1 else audit.planted_recall
        ) < settings.target_recall:
            projections_by_pass[pass_no] = pass_no * num_projections
            tiles = tiles.union(
                _build_projection_tiles(
                    points, projections_by_pass[pass_no], pass_no, settings
                )
            )
        lists = _refine_neighbour_lists(points, lists, tiles, settings)
        audit.update(lists, projections_by_pass)
        if audit.recall >= settings.target_recall and audit.settled:
            return NeighbourGraph(
                lists, audit.recall, audit.planted_recall, pass_no, audit.nodes(lists)
            )
    warnings.warn(
        f"The neighbour graph has not settled; its audited recall is {audit.recall:.3f}.",
        stacklevel=2,
    )
    return NeighbourGraph(
        lists,
        audit.recall,
        audit.planted_recall,
        settings.max_passes,
        audit.nodes(lists),
    )


def initial_projection_count(num_rows: int, settings: NNDescentSettings) -> int:
    """Return the number of projections used to initialise the neighbour lists of ``num_rows`` vectors."""
    return math.ceil(settings.projections * max(1, num_rows / _BASE_ROWS) ** _GROWTH)


class _RecallAudit:
    """Estimates recall from unsaturated vectors. Saturated lists always look complete and would mask missing edges."""

    def __init__(self, points: DataFrame, num_rows: int, settings: NNDescentSettings):
        self._points = points
        self._rows = num_rows
        self._settings = settings
        self._drawn_from = math.inf
        self.recall = 0.0
        self.planted_recall = 0.0
        self.settled = False

    def update(self, lists: DataFrame, projections_by_pass: dict[int, int]) -> None:
        """Update recall and convergence from the latest ``lists`` and the projection count of each pass so far."""
        points, settings = self._points, self._settings
        is_saturated = F.col("links") >= settings.max_neighbours
        edge_stats = (
            lists.groupBy(is_saturated.alias("saturated"))
            .agg(
                F.count("*").alias("rows"),
                F.sum("links").alias("links"),
                F.sum("before").alias("before"),
            )
            .collect()
        )
        self.settled = all(
            row.links - row.before <= _CONVERGENCE_THRESHOLD * row.links
            for row in edge_stats
        )
        num_unsaturated = self._rows - sum(
            row.rows for row in edge_stats if row.saturated
        )

        # Vectors drop out of the sample as they saturate, so resample once about half are gone.
        if 2 * num_unsaturated < self._drawn_from:
            sampled = _sample(
                points, settings.audit_rows / max(num_unsaturated, 1)
            ).select("node", "code")
            self._probes = materialize(
                sampled.join(lists.filter(is_saturated), "node", "anti")
            )
            self._held = self._probes.toArrow().sort_by("code")
            self._truth = _count_true_edges(points, self._held, settings)
            self._drawn_from, self._missed = num_unsaturated, {}
        if not len(self._held):
            # If every vector is saturated, all lists are complete. Otherwise an empty sample is no evidence of recall.
            self.recall = self.planted_recall = float(num_unsaturated == 0)
            return

        for pass_no in projections_by_pass.keys() - self._missed.keys():
            self._missed[pass_no] = _estimate_miss_probabilities(
                points,
                self._rows,
                self._held,
                projections_by_pass[pass_no],
                pass_no,
                settings,
            )
        edge_counts = lists.join(
            F.broadcast(self._probes.select("node")), "node"
        ).select("node", "links")
        actual, expected = (
            _collect_probe_values(self._held, counts, 0)
            for counts in (edge_counts, self._truth)
        )
        is_unsaturated = actual < settings.max_neighbours
        hit_probs = 1 - np.prod(list(self._missed.values()), axis=0)
        self.recall = self.planted_recall = (
            float(hit_probs[is_unsaturated].mean()) if is_unsaturated.any() else 0.0
        )
        if (has_edges := is_unsaturated & (expected > 0)).any():
            self.recall = min(
                self.recall,
                float(np.minimum(actual[has_edges] / expected[has_edges], 1).mean()),
            )

    def nodes(self, lists: DataFrame) -> DataFrame:
        """Return the sampled nodes that may have edges, plus a proportional sample of saturated nodes."""
        sampled = _sample(
            self._points, self._settings.audit_rows / max(self._rows, 1)
        ).select("node")
        saturated = lists.filter(F.col("links") >= self._settings.max_neighbours).join(
            F.broadcast(sampled), "node"
        )
        return self._truth.select("node").union(saturated.select("node"))


def _build_projection_tiles(
    points: DataFrame, num_projections: int, pass_no: int, settings: NNDescentSettings
) -> DataFrame:
    """Group similar vectors into tiles by sorting on LSH signatures. Fixed-size tiles avoid skew in dense regions."""
    seed = [settings.seed, pass_no]

    @F.arrow_udf("array<bigint>")
    def signature_udf(codes: pa.Array) -> pa.Array:
        return compute_lsh_signatures(codes, num_projections, seed)

    signatures = points.select(
        "node",
        "draw",
        F.length("code").alias("size"),
        F.posexplode(signature_udf("code")).alias("order", "signature"),
    )
    numbered = with_row_number(
        signatures, "place", ["size", "order"], ["signature", "draw"]
    )
    return numbered.selectExpr(
        f"struct(size, order, (place - 1) div {settings.run_rows} AS number) AS tile",
        "node",
    )


def _build_neighbourhood_tiles(
    lists: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Group each node with its forward and reverse neighbours. Hub nodes keep only their closest reverse neighbours."""
    fanout = F.when(
        F.col("links") < settings.max_neighbours, F.size("neighbours")
    ).otherwise(settings.neighbours)
    edges = lists.select(
        F.col("node").alias("source"), F.inline(F.slice("neighbours", 1, fanout))
    )
    similarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("similarity"), "source")
    )
    return (
        edges.withColumn("rank", similarity_rank)
        .filter(F.col("rank") <= settings.max_neighbours)
        .selectExpr("stack(2, source, node, node, source) AS (node, centre)")
        .groupBy("node")
        .agg(F.collect_set("centre").alias("centres"))
        .selectExpr("node", "explode(array_append(centres, node)) AS number")
        .selectExpr("struct(0 AS size, 0 AS order, number) AS tile", "node")
    )


def _refine_neighbour_lists(
    points: DataFrame,
    lists: DataFrame | None,
    tiles: DataFrame,
    settings: NNDescentSettings,
) -> DataFrame:
    """Run a local join within each tile and merge the resulting candidates into the neighbour lists."""
    threshold = settings.threshold
    neighbours = settings.neighbours
    max_neighbours = settings.max_neighbours

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TILES_PER_BATCH):
                yield local_join(
                    batch[0][start : start + _TILES_PER_BATCH],
                    threshold,
                    neighbours,
                    max_neighbours,
                )

    def deduplicate_sorted(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: ~entry.node.eqNullSafe(F.get(entries, i - 1).node)
        )

    members = tiles.join(points.select("node", "code"), "node")
    if lists is None:
        members = members.withColumn("floor", F.lit(None))
    else:
        members = members.join(lists.select("node", "floor"), "node", "left")
    member = F.struct(
        "node", F.coalesce("floor", F.lit(-np.inf)).cast("float").alias("floor"), "code"
    )
    candidates = (
        members.groupBy("tile")
        .agg(F.collect_list(member))
        .drop("tile")
        .mapInArrow(join_tiles, _CANDIDATES_SCHEMA)
    )
    candidates = candidates.select(
        "node", "neighbours", F.array_compact(F.array("root")).alias("roots")
    )
    candidates = candidates.withColumn("links", F.lit(0))

    doublings = F.ceil(F.log2(F.greatest((F.col("links") + 1) / neighbours, F.lit(1))))
    capacity = F.least(neighbours * F.pow(2, doublings), F.lit(max_neighbours)).cast(
        "int"
    )
    # A candidate must be more similar than the last entry of a full list. Saturated lists accept no more candidates.
    min_similarity = F.when(
        F.col("links") < max_neighbours, F.get("neighbours", capacity - 1).similarity
    ).otherwise(np.inf)
    return materialize(
        (
            candidates
            if lists is None
            else candidates.union(lists.select(*candidates.columns))
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.flatten(F.collect_list("neighbours")), asc=False).alias(
                "neighbours"
            ),
            F.array_distinct(F.flatten(F.collect_list("roots"))).alias("roots"),
            F.max("links").alias("before"),
        )
        .withColumn(
            "neighbours",
            F.slice(
                evaluate_once(F.col("neighbours"), deduplicate_sorted),
                1,
                max_neighbours,
            ),
        )
        .withColumn(
            "links",
            F.size(
                F.filter(
                    "neighbours",
                    lambda entry: entry.similarity >= threshold - QUANTISATION_ERROR,
                )
            ),
        )
        .withColumns(
            {"neighbours": F.slice("neighbours", 1, capacity), "floor": min_similarity}
        )
    )


def _count_true_edges(
    points: DataFrame, sample: pa.Table, settings: NNDescentSettings
) -> DataFrame:
    """Count the expected edges of each sampled vector by brute force, in one batched scan of all points."""
    probes = WorkerCachedBroadcast(
        points.sparkSession, [column.combine_chunks() for column in sample.columns]
    )
    cutoff = settings.threshold - QUANTISATION_ERROR

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, codes = probes.value
        counts = sum(
            (count_similar(batch["code"], codes, cutoff) for batch in batches),
            np.zeros(len(nodes), np.int64),
        )
        yield pa.record_batch({"node": nodes, "near": counts}).filter(
            pa.array(counts > 0)
        )

    partial_counts = points.select("code").mapInArrow(
        count_matches, "node bigint, near bigint"
    )
    expected = F.least(F.sum("near") - 1, F.lit(settings.max_neighbours)).alias(
        "expected"
    )
    return materialize(
        partial_counts.groupBy("node").agg(expected).filter("expected > 0")
    )


def _estimate_miss_probabilities(
    points: DataFrame,
    num_rows: int,
    sample: pa.Table,
    num_projections: int,
    pass_no: int,
    settings: NNDescentSettings,
) -> np.ndarray:
    """Estimate each sampled vector's probability of sharing no tile with its synthetic neighbour in this pass.

    Synthetic neighbours lie at the threshold and are never inserted into tiles. One scan counts how many rows apart
    each pair would be in each ordering, where a tile boundary falls every ``run_rows`` rows.
    """
    spark = points.sparkSession
    seed = [settings.seed, pass_no]
    codes = sample["code"].combine_chunks()
    pair = (
        codes,
        generate_synthetic_neighbours(codes, settings.threshold, settings.seed),
    )
    signature_bounds = np.sort(
        [
            compute_lsh_signatures(side, num_projections, seed)
            .flatten()
            .to_numpy()
            .reshape(-1, num_projections)
            for side in pair
        ],
        axis=0,
    )
    probes = WorkerCachedBroadcast(
        spark,
        (
            sample["node"].to_numpy(),
            pc.binary_length(codes).to_numpy(),
            signature_bounds,
        ),
    )

    def count_rows_between(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes, sizes, bounds = probes.value
        counts = (
            count_signatures_in_range(batch["code"], sizes, bounds, seed)
            for batch in batches
        )
        distances = sum(counts, np.zeros_like(bounds[0]))
        pairs, projections = np.nonzero(distances)
        yield pa.record_batch(
            {
                "node": nodes[pairs],
                "order": projections,
                "apart": distances[pairs, projections],
            }
        )

    miss_probs = (
        points.select("code")
        .coalesce(choose_num_partitions(spark, num_rows, _BASE_ROWS))
        .mapInArrow(count_rows_between, "node bigint, order bigint, apart bigint")
        .groupBy("node", "order")
        .agg(F.least(F.sum("apart") / settings.run_rows, F.lit(1.0)).alias("split"))
        .groupBy("node")
        .agg(
            F.aggregate(
                F.sort_array(F.collect_list("split")),
                F.lit(1.0),
                lambda product, x: product * x,
            )
        )
    )
    return _collect_probe_values(sample, miss_probs, 1.0)


def _sample(points: DataFrame, fraction: float) -> DataFrame:
    return points.filter(F.pmod("draw", F.lit(2**40)) < fraction * 2**40)


def _collect_probe_values(
    sample: pa.Table, values: DataFrame, default: float
) -> np.ndarray:
    """Collect the second column of ``values`` in sample order. Expects at most one row per sampled ``node``."""
    by_node = dict(values.collect())
    return np.array([by_node.get(node, default) for node in sample["node"].to_pylist()])
