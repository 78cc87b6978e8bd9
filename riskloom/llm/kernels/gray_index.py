"""SimHash fingerprints and a hierarchical index for Hamming distance search (Tang et al., 2015)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

from riskloom.llm.kernels.arrays import union_components

BITS = 64
HASH_SEED = 42
FANOUT = 4

_VOTES_AT_ONCE = 2**16 - 1
_FRONTIER = 2**14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text: a bit is set if it is set in more than half of the word shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _VOTES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected Gray code sequence, where adjacent codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A tree index over unsigned fingerprints sorted in Gray code order.

    Bits shared by all fingerprints in a subtree are stored in its root node as a mask and a pattern. Each bit is
    therefore stored once per root-to-leaf path, and the mismatches along a path sum to the Hamming distance.
    """

    def __init__(self, fingerprints: np.ndarray):
        self._order = np.argsort(gray_rank(fingerprints))
        patterns, masks = fingerprints[self._order], np.full(
            len(fingerprints), 2**BITS - 1, np.uint64
        )
        # Levels are ordered root first. Row n of a level holds the children of node n in the previous level.
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        while (num_nodes := len(patterns)) > 1:
            patterns, masks = (
                np.pad(x, (0, -num_nodes % FANOUT), "edge").reshape(-1, FANOUT)
                for x in (patterns, masks)
            )
            shared_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            self.levels.insert(0, (patterns, masks & ~shared_masks[:, None], num_nodes))
            patterns, masks = patterns[:, 0], shared_masks
        self.levels.insert(0, (patterns[:, None], masks[:, None], 1))

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices) covering all pairs within ``max_distance`` bits."""
        all_indices = np.arange(len(queries))
        stack = [
            (
                0,
                all_indices,
                np.zeros_like(all_indices),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _FRONTIER:
                stack.append((depth, *(values[_FRONTIER:] for values in frontier)))
            query_indices, nodes, distances = (
                values[:_FRONTIER] for values in frontier
            )
            if depth == len(self.levels):
                yield query_indices, self._order[nodes]
                continue
            patterns, masks, num_nodes = self.levels[depth]
            diff_bits = (
                patterns.take(nodes, axis=0) ^ queries[query_indices, None]
            ) & masks.take(nodes, axis=0)
            distances = distances[:, None] + np.bitwise_count(diff_bits)
            children = nodes[:, None] * FANOUT + np.arange(patterns.shape[1])
            hits = np.flatnonzero((distances <= max_distance) & (children < num_nodes))
            stack.append(
                (
                    depth + 1,
                    query_indices[hits // patterns.shape[1]],
                    children.take(hits),
                    distances.take(hits),
                )
            )


def find_component_roots(
    fingerprints: np.ndarray,
    indexed_rows: np.ndarray,
    query_rows: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Edges connect ``query_rows`` to the ``indexed_rows`` whose fingerprints are within ``max_distance`` bits.
    """
    roots = np.arange(len(fingerprints))
    if len(indexed_rows):
        for query_indices, match_indices in GrayIndex(
            fingerprints[indexed_rows]
        ).search(fingerprints[query_rows], max_distance):
            roots = union_components(
                roots, query_rows[query_indices], indexed_rows[match_indices]
            )
    return roots
