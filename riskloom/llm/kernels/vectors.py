"""Numerical kernels for the nearest-neighbour graph, applied to one tile of vectors at a time.

The graph is built on *codes*: unit vectors quantised to float16. Their dot products are exact in float64, so a pair
has the same similarity in every tile, within ``QUANTISATION_ERROR`` of the true cosine similarity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.arrays import (
    lengths_to_offsets,
    from_binary,
    to_binary,
    union_components,
)

QUANTISATION_ERROR = 0.0011


def normalise(vectors: pa.ListArray) -> pa.StructArray:
    """L2-normalise finite, non-zero vectors, returning each ``unit`` vector and its quantised ``code``."""
    dims = pc.list_value_length(vectors).to_numpy()
    offsets = lengths_to_offsets(dims)
    values = vectors.flatten().to_numpy()
    # Scaling by a power of two prevents overflow and underflow when squaring, without adding rounding error.
    values = np.ldexp(
        values,
        -np.repeat(
            np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1], dims
        ),
    )
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, offsets[:-1])), dims)
    fields = [
        pa.ListArray.from_arrays(offsets, values),
        to_binary(values.astype(np.float16), offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["unit", "code"])


def group_by_dimension(codes: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and code matrix for each distinct vector dimension."""
    sizes = pc.binary_length(codes).to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, from_binary(codes.take(rows), np.float16)[0].reshape(len(rows), -1)


def compute_lsh_signatures(
    codes: pa.Array, num_signatures: int, seed: list[int]
) -> pa.ListArray:
    """Compute ``num_signatures`` 64-bit random-hyperplane LSH signatures for each code."""
    signatures = np.empty((len(codes), num_signatures), np.int64)
    for rows, matrix in group_by_dimension(codes):
        rng = np.random.default_rng(seed)
        matrix = matrix.astype(np.float64)
        for column in signatures.T:
            planes = rng.normal(size=(matrix.shape[1], 64))
            column[rows] = (
                np.packbits(matrix @ planes > 0, axis=1).view(np.int64).ravel()
            )
    return pa.ListArray.from_arrays(
        np.arange(len(codes) + 1) * num_signatures, signatures.ravel()
    )


def generate_synthetic_neighbours(
    codes: pa.Array, cosine: float, seed: int
) -> pa.Array:
    """Generate a random neighbour of each code at the given cosine similarity. 1-D codes are returned unchanged."""
    rng = np.random.default_rng(seed).spawn(1)[0]
    neighbours = np.empty(len(codes), object)
    for rows, matrix in group_by_dimension(codes):
        vectors = matrix / np.linalg.norm(
            matrix.astype(np.float64), axis=1, keepdims=True
        )
        if vectors.shape[1] > 1:
            noise = rng.normal(size=vectors.shape)
            noise -= vectors * (noise * vectors).sum(axis=1, keepdims=True)
            vectors = cosine * vectors + np.sqrt(
                1 - cosine**2
            ) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
        neighbours[rows] = np.array(
            [vector.tobytes() for vector in vectors.astype(np.float16)], object
        )
    return pa.array(neighbours, codes.type)


def count_signatures_in_range(
    codes: pa.Array, sizes: np.ndarray, bounds: np.ndarray, seed: list[int]
) -> np.ndarray:
    """For each pair and LSH ordering, count codes of the pair's size with a signature in ``bounds``, inclusive."""
    low, high = bounds
    counts = np.zeros(low.shape, np.int64)
    code_sizes = pc.binary_length(codes).to_numpy()
    signatures = (
        compute_lsh_signatures(codes, low.shape[1], seed)
        .flatten()
        .to_numpy()
        .reshape(-1, low.shape[1])
    )
    for size in np.unique(code_sizes):
        pairs = np.flatnonzero(sizes == size)
        for i, ordering in enumerate(np.sort(signatures[code_sizes == size].T)):
            counts[pairs, i] = ordering.searchsorted(
                high[pairs, i], "right"
            ) - ordering.searchsorted(low[pairs, i])
    return counts


def local_join(
    tiles: pa.ListArray, threshold: float, extra_neighbours: int, max_neighbours: int
) -> pa.RecordBatch:
    """Run an all-pairs similarity join on the members (``node``, ``floor``, ``code``) of each tile.

    Each member gets its top candidates with similarity above its ``floor``: those that may reach ``threshold``, plus
    ``extra_neighbours`` more, capped at ``max_neighbours``. Its ``root`` is the minimum node ID of its connected
    component in the tile, using only edges that reach the threshold regardless of quantisation error. This preserves
    connectivity even if an edge is truncated from both neighbour lists.
    """
    members = tiles.flatten()
    nodes, min_scores = (members.field(name).to_numpy() for name in ("node", "floor"))
    codes, code_offsets = from_binary(members.field("code"), np.float16)
    codes = codes.astype(np.float64)
    offsets = lengths_to_offsets(pc.list_value_length(tiles).to_numpy())
    counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    candidate_nodes = []
    similarities = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        matrix = codes[code_offsets[start] : code_offsets[end]].reshape(end - start, -1)
        scores = (matrix @ matrix.T).astype(np.float32)
        np.fill_diagonal(scores, -np.inf)
        is_candidate = scores > min_scores[start:end, None]
        if is_candidate.sum(axis=1).max() > extra_neighbours:
            top_k = np.minimum(
                (scores >= threshold - QUANTISATION_ERROR).sum(axis=1)
                + extra_neighbours,
                max_neighbours,
            )
            cutoffs = np.sort(scores, axis=1)[
                np.arange(end - start), -np.minimum(top_k, end - start)
            ]
            is_candidate &= scores >= cutoffs[:, None]
        rows, columns = np.nonzero(is_candidate)
        counts[start:end] = is_candidate.sum(axis=1)
        candidate_nodes.append(nodes[start + columns])
        similarities.append(scores[rows, columns])
        if (is_definite_edge := scores >= threshold + QUANTISATION_ERROR).any():
            components = union_components(
                np.arange(end - start), *np.nonzero(is_definite_edge)
            )
            np.minimum.at(roots, start + components, nodes[start:end])
            roots[start:end] = roots[start + components]
    fields = [np.concatenate(similarities), np.concatenate(candidate_nodes)]
    candidates = pa.StructArray.from_arrays(fields, ["similarity", "node"])
    columns = [
        nodes,
        pa.ListArray.from_arrays(lengths_to_offsets(counts), candidates),
        pa.array(roots, mask=roots == nodes),
    ]
    return pa.record_batch(columns, ["node", "neighbours", "root"]).filter(
        pa.array((counts > 0) | (roots != nodes))
    )


def count_similar(codes: pa.Array, queries: pa.Array, threshold: float) -> np.ndarray:
    """For each query, count the codes with a similarity of at least ``threshold``."""
    counts = np.zeros(len(queries), np.int64)
    matrices = {matrix.shape[1]: matrix for _, matrix in group_by_dimension(codes)}
    for rows, query_matrix in group_by_dimension(queries):
        matrix, query_matrix = matrices.get(
            query_matrix.shape[1], ()
        ), query_matrix.astype(np.float64)
        for start in range(0, len(matrix), 256):
            counts[rows] += (
                query_matrix @ matrix[start : start + 256].astype(np.float64).T
                >= threshold
            ).sum(axis=1)
    return counts


def unit_matrices(vectors: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its row indices and matrix of unit vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    rows_by_dim = {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims).tolist()}
    return {
        dim: (rows, vectors.take(rows).flatten().to_numpy().reshape(-1, dim))
        for dim, rows in rows_by_dim.items()
    }


def iter_similar_pairs(
    vectors: pa.ListArray, queries: dict, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (vector, query) row indices whose dot product reaches the query's threshold.

    ``vectors`` holds unit vectors, and ``queries`` is the output of :func:`unit_matrices`.
    """
    for dim, (rows, matrix) in unit_matrices(vectors).items():
        query_rows, query_matrix = queries.get(dim, ((), ()))
        for start in range(0, len(query_rows), 1_024):
            columns = query_rows[start : start + 1_024]
            for offset in range(0, len(rows), 256):
                is_match = (
                    matrix[offset : offset + 256]
                    @ query_matrix[start : start + 1_024].T
                    >= thresholds[columns]
                )
                left, right = np.divmod(np.flatnonzero(is_match), len(columns))
                yield rows[offset + left], columns[right]


def count_edges(
    tile: pa.Table, left_block: int, right_block: int, threshold: float
) -> pa.Table:
    """Count each node's matching rows across two blocks (``lane``), or within one, using float64 similarities."""
    vectors = tile["unit"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    blocks = tile["lane"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    adjacency = vectors[left] @ vectors[right].T >= threshold
    if left_block == right_block:
        adjacency = np.triu(adjacency, 1)
    edge_counts = np.zeros(len(tile), np.int64)
    edge_counts[left] += adjacency @ copy_counts[right]
    edge_counts[right] += copy_counts[left] @ adjacency
    return pa.table(
        {"root": tile["root"], "node": tile["node"], "links": edge_counts}
    ).filter(pa.array(edge_counts > 0))
