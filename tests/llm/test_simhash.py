import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskloom.llm import simhash
from riskloom.llm.kernels import gray_index
from riskloom.llm.kernels.gray_index import GrayIndex, fingerprint, gray_rank
from riskloom.llm.queries import read_corpus_table, simhash_groups
from riskloom.llm.simhash import group_near_duplicates, build_fingerprint_edges
from tests.helpers import assert_same_rows, table
from tests.llm.corpus import (
    documents,
    connected_components,
    make_edge_case_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_near_duplicate_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, most by flipping one to five bits of a previously generated one."""
    rng = np.random.default_rng(count)
    fingerprints = rng.integers(2**64, size=count, dtype=np.uint64)
    for i in range(count // 5 + 1, count):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 6), replace=False)
        )
        fingerprints[i] = fingerprints[rng.integers(i)] ^ np.uint64(flip_mask)
    return rng.permutation(np.unique(fingerprints))


def pairwise_hamming_distances(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


@pytest.mark.parametrize(
    "text",
    ["", " \x0b\r", "One", "É two", "a B c d", "a\xa0b\x1cc\x85d e", "x " * 70_000],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@pytest.mark.parametrize("count", [1, 2, 17, 1_000])
@pytest.mark.parametrize("distance", [0, 3, 7])
def test_index_search_matches_brute_force(count, distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_FRONTIER", 300)
    fingerprints = generate_near_duplicate_fingerprints(count)
    actual_pairs = np.hstack(
        [
            np.stack(pairs)
            for pairs in GrayIndex(fingerprints).search(fingerprints, distance)
        ]
    )
    assert (
        sorted(actual_pairs.T.tolist())
        == np.argwhere(pairwise_hamming_distances(fingerprints) <= distance).tolist()
    )


@pytest.mark.parametrize("index_rows", [50, 10_000])
def test_sharded_search_preserves_connected_components(spark, monkeypatch, index_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 300)
    monkeypatch.setattr(simhash, "INDEX_ROWS", index_rows)
    fingerprints = generate_near_duplicate_fingerprints(1_500)
    positions = {
        value: i for i, value in enumerate(fingerprints.view(np.int64).tolist())
    }
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for src, dst in build_fingerprint_edges(
        table(spark, "fingerprint bigint", zip(positions))
    ).collect():
        adjacency[positions[src], positions[dst]] = adjacency[
            positions[dst], positions[src]
        ] = True
    assert connected_components(adjacency) == connected_components(
        pairwise_hamming_distances(fingerprints) <= 3
    )


def test_sample_document_groups_match_brute_force(spark, tiny_dir):
    rows = sorted(read_corpus_table(spark, tiny_dir, "documents").collect())
    fingerprints = np.array(
        [reference_fingerprint(row.text) for row in rows], np.uint64
    )
    roots = connected_components(pairwise_hamming_distances(fingerprints) <= 3)
    expected = [
        (row.doc_id, f"{value:016x}", rows[root].doc_id)
        for row, value, root in zip(rows, fingerprints, roots)
    ]
    assert_same_rows(simhash_groups(spark, tiny_dir).collect(), expected)


def test_groups_edge_case_rows(spark):
    grouped = group_near_duplicates(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    self_grouped_rows = [
        (doc_id, doc_id) for doc_id in (9003, None, 9005, 9006, 9007, 9007, 9007)
    ]
    assert_same_rows(
        grouped.drop("fingerprint").collect(),
        [(9001, 9001), (9002, 9001), (None, 9001), *self_grouped_rows],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
