import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.decontamination import drop_contaminated, with_benchmark_matches
from riskloom.llm.kernels.random_walks import (
    ItemIndex,
    MatchSettings,
    WalkHashes,
    align,
)
from riskloom.llm.queries import benchmark_contamination, read_corpus_table
from tests.helpers import assert_same_rows, get_physical_plan, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    generate_text(word_count, 500 + word_count)
    for word_count in (*range(5, 70), 150, 700)
]


def edit_distance(item: list, text: list, anywhere: bool = True) -> int:
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Simulate corruption by randomly substituting, deleting or inserting words."""
    words = text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[f"x{position}"], [], [words[position], f"x{position}"]]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def index():
    return ItemIndex(
        pa.array(range(len(BENCHMARK_ITEMS))),
        pa.array(BENCHMARK_ITEMS),
        MatchSettings(),
    )


def test_random_walk_embeddings_mostly_match_for_similar_windows():
    rng = np.random.default_rng(8)
    window, unrelated_window = rng.integers(2**32, size=(2, 48), dtype=np.uint32)
    symbols = np.concatenate([window, np.delete(window, 3), unrelated_window])
    starts = np.array([0, 48, 95])
    embeddings = WalkHashes(48, 200, 4, rng).embed(
        symbols, starts, np.array([47, 94, 142])
    )
    assert (embeddings[..., 0] == embeddings[..., 1]).mean() > 0.6
    assert not (embeddings[..., 0] == embeddings[..., 2]).any()


@settings(database=None)
@given(
    st.lists(st.integers(0, 3), min_size=4, max_size=9),
    st.lists(st.integers(0, 3), min_size=1, max_size=25),
)
def test_align_returns_exact_edit_distance_and_matching_span(item, text):
    args = (
        [[word] for word in item],
        [len(item)],
        [3],
        [*item, *text, *item],
        [len(item)],
        [len(item + text)],
    )
    (edits,), (start,), (end,) = align(*map(np.array, args))
    assert min(edits, 4) == min(edit_distance(item, text), 4)
    assert (
        edits > 3
        or edit_distance(item, (item + text)[start:end], anywhere=False) == edits
    )


def test_finds_unedited_copy_at_every_offset(index):
    for prefix_words in range(50):
        prefix = generate_text(prefix_words, prefix_words) + " é🙂: "
        texts = [
            prefix + item.upper().replace(" ", ",") + " tail" * (prefix_words % 2)
            for item in BENCHMARK_ITEMS
        ]
        results = index.search(pa.array(texts))
        for item_id, matches in enumerate(results.to_pylist()):
            end = len(prefix + BENCHMARK_ITEMS[item_id])
            assert matches == [
                {"item_id": item_id, "start": len(prefix), "end": end, "edits": 0}
            ]


def test_meets_recall_at_edit_limit_and_rejects_copies_beyond_it(index):
    rng, expected_hits, hits = random.Random(9), 0, 0
    for item_id, item in enumerate(BENCHMARK_ITEMS[:-1]):
        max_edits = len(item.split()) // 5
        texts = [
            f"{generate_text(n, n)} {apply_random_edits(item, max_edits + (n > 7), rng)} {generate_text(9, -n)}"
            for n in range(11)
        ]
        for text, matches in zip(
            texts, index.search(pa.array(texts)).to_pylist(), strict=True
        ):
            edits = edit_distance(item.split(), text.split())
            reported = [(match["item_id"], match["edits"]) for match in matches]
            assert reported in ([], [(item_id, edits)] * (edits <= max_edits))
            expected_hits = expected_hits + (edits <= max_edits)
            hits = hits + len(matches)
    assert hits / expected_hits >= 0.95 and index.recall >= 0.97


def test_matches_do_not_cross_document_boundaries(index):
    words = BENCHMARK_ITEMS[30].split()
    assert index.search(
        pa.array([" ".join(words[:18]), " ".join(words[18:])])
    ).to_pylist() == [[], []]


@pytest.mark.parametrize("shard_bytes", [400, 10**6])
def test_handles_edge_case_documents_and_items(spark, shard_bytes):
    cjk_text = "這是一句為測試編造的話"
    items = [
        (1, BENCHMARK_ITEMS[9]),
        (1, BENCHMARK_ITEMS[9]),
        (None, BENCHMARK_ITEMS[20]),
        (2, None),
        (3, ""),
        (4, "kalo"),
        (5, cjk_text),
    ]
    contaminated_rows = [
        (1, f"{generate_text(70_000, 1)} {BENCHMARK_ITEMS[9]}"),
        (None, f"{BENCHMARK_ITEMS[9]} {BENCHMARK_ITEMS[20]} {BENCHMARK_ITEMS[9]}"),
        *[(3, f"前文{cjk_text.replace('句', '段')}後文 kalo")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows)
    )
    rows = with_benchmark_matches(
        docs, table(spark, BENCHMARK_SCHEMA, items), shard_bytes=shard_bytes
    ).collect()
    assert len(rows) == len(make_edge_case_rows() + contaminated_rows)
    actual = [
        (row.doc_id, match.item_id, match.edits)
        for row in rows
        for match in row.matches
    ]
    assert_same_rows(
        actual, [(1, 1, 0), (None, 1, 0), (None, None, 0), (3, 5, 1), (3, 5, 1)]
    )
    assert_conflicting_columns_preserved(rows, replaced=["matches"])


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        drop_contaminated(
            documents(spark, []),
            table(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEMS[9])]),
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, make_edge_case_rows()), table(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(make_edge_case_rows())


def test_query_flags_all_verbatim_matches_without_shuffle(spark, small_dir):
    items = [
        row.text for row in read_corpus_table(spark, small_dir, "benchmark").collect()
    ]
    rows = read_corpus_table(spark, small_dir, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in rows if any(item in row.text for item in items)
    }
    result = benchmark_contamination(spark, small_dir)
    assert "Exchange" not in get_physical_plan(result)
    flagged_ids = {row.doc_id for row in result.collect() if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(rows)
    )
