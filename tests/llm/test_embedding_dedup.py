import math

import numpy as np
import pytest

from riskloom.llm import embedding_dedup, neighbour_graph
from riskloom.llm.embedding_dedup import find_near_duplicates
from riskloom.llm.neighbour_graph import NNDescentSettings
from tests.helpers import assert_same_rows, table
from tests.llm.corpus import connected_components, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def build_adjacency_matrix(vectors: np.ndarray, threshold: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )


def unit_vector_at_angle(degrees: float) -> list[float]:
    return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = build_adjacency_matrix(vectors, 0.9)
    return [
        (n, int(adjacency[n].sum()), root, n == root)
        for n, root in enumerate(connected_components(adjacency))
    ]


def make_near_threshold_clusters() -> np.ndarray:
    """Return four clusters of 60 near-duplicate vectors.

    The first three are connected only by cosine similarities below 0.9011. The fourth just misses the threshold.
    """
    threshold_angle = math.degrees(math.acos(0.9))
    start_angles = (
        0,
        threshold_angle - 0.07,
        2 * threshold_angle - 0.0705,
        -threshold_angle - 0.07,
    )
    return np.array(
        [
            unit_vector_at_angle(start + step / 1_000)
            for start in start_angles
            for step in range(60)
        ]
    )


def test_near_threshold_links_merge_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CENTRE_BYTES", 256, raising=False)
    vectors = make_near_threshold_clusters()
    vectors = np.vstack([vectors, vectors[::7]])
    rows = [*enumerate(vectors.tolist()), (999, [1.0, 0.0, 0.0])]
    result = find_near_duplicates(table(spark, EMBEDDINGS_SCHEMA, rows))
    assert_same_rows(
        result.groups.collect(), [*brute_force_groups(vectors), (999, 0, 999, True)]
    )


def test_recall_reflects_links_missed_when_neighbour_list_is_full(spark, monkeypatch):
    def count_intra_cluster_links(points, nodes, threshold):
        return nodes.selectExpr("root", "node", "59L AS links")

    monkeypatch.setattr(
        embedding_dedup, "_count_dense_links", count_intra_cluster_links
    )
    vectors = make_near_threshold_clusters()[:120]
    assert find_near_duplicates(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    ).recall == pytest.approx(59 / 119)


def test_nn_descent_recovers_links_missing_from_initial_graph(spark):
    vectors = np.random.default_rng(7).normal(size=(1_200, 6))
    embeddings = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    true_link_counts = build_adjacency_matrix(vectors, 0.9).sum(axis=1)

    def compute_recalls(max_passes: int) -> tuple[float, float]:
        settings = NNDescentSettings(
            projections=2, run_rows=6, audit_rows=300, max_passes=max_passes
        )
        result = find_near_duplicates(embeddings, settings)
        link_counts = np.array([row.n_links for row in sorted(result.groups.collect())])
        assert (link_counts <= true_link_counts).all()
        return link_counts.sum() / true_link_counts.sum(), result.recall

    with pytest.warns(UserWarning, match="audited recall"):
        assert max(compute_recalls(max_passes=0)) < 0.6
    assert min(compute_recalls(max_passes=12)) >= 0.98


def make_pairs_and_dense_cluster() -> np.ndarray:
    """Return 150 isolated pairs with cosine similarity 0.91, followed by 3,000 near-duplicates of one vector."""
    rng = np.random.default_rng(8)
    planes = np.linalg.qr(rng.normal(size=(150, 48, 2))).Q
    dense_cluster = rng.normal(rng.choice([-1.0, 1.0], 48), 0.05, (3_000, 48))
    return np.vstack(
        [planes @ [1, 0], planes @ [0.91, math.sqrt(1 - 0.91**2)], dense_cluster]
    )


def test_dense_cluster_does_not_inflate_recall(spark):
    embeddings = table(
        spark, EMBEDDINGS_SCHEMA, enumerate(make_pairs_and_dense_cluster().tolist())
    )
    settings = NNDescentSettings(
        neighbours=1, max_neighbours=2, projections=3, run_rows=4
    )
    result = find_near_duplicates(embeddings, settings)
    pair_recall = result.groups.filter("vec_id < 300 AND n_links = 1").count() / 300
    assert pair_recall >= settings.target_recall
    assert result.recall == pytest.approx(pair_recall, abs=0.02)


def test_audit_without_links_does_not_report_full_recall(spark):
    embeddings = table(
        spark,
        EMBEDDINGS_SCHEMA,
        enumerate(np.random.default_rng(9).normal(size=(500, 48)).tolist()),
    )
    with pytest.warns(UserWarning, match="audited recall"):
        result = find_near_duplicates(
            embeddings, NNDescentSettings(projections=1, run_rows=4, max_passes=0)
        )
    assert 0.1 < result.recall < 0.6


def test_initial_projection_count_grows_with_row_count():
    counts = [
        neighbour_graph.initial_projection_count(row_count, NNDescentSettings())
        for row_count in (0, 5_000, 10**5, 10**7)
    ]
    assert (
        NNDescentSettings().projections
        == counts[0]
        == counts[1]
        < counts[2]
        < counts[3]
    )


def test_handles_edge_case_vectors_and_similarity_threshold_boundary(spark):
    threshold_angle = math.degrees(math.acos(0.9))
    cases = [
        (1, None, 0, 1),
        (2, [], 0, 2),
        *((n, [0.0, 0.0], 0, n) for n in (3, 4)),
        *((n, [1.0, None], 0, n) for n in (5, 6)),
        (7, [1.0, math.nan], 0, 7),
        (8, [math.inf, 0.0], 0, 8),
        (10, unit_vector_at_angle(0), 1, 10),
        (11, unit_vector_at_angle(threshold_angle - 1e-7), 1, 10),
        (12, unit_vector_at_angle(-threshold_angle - 1e-7), 0, 12),
        *[(20, [1e300, 0.0, 0.0], 2, 20)] * 2,
        (None, [1e-300, 0.0, 0.0], 2, 20),
        (None, [0.0, 1.0, 0.0], 0, None),
    ]
    embeddings = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, [case[:2] for case in cases])
    )
    expected = [
        (vec_id, n_links, root, vec_id == root) for vec_id, _, n_links, root in cases
    ]
    assert_same_rows(find_near_duplicates(embeddings).groups.collect(), expected)


def test_empty_input_returns_no_groups(spark):
    groups = find_near_duplicates(table(spark, EMBEDDINGS_SCHEMA, [])).groups
    assert (
        groups.columns == ["vec_id", "n_links", "component_id", "kept"]
        and groups.collect() == []
    )
