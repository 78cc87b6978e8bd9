import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers
from riskloom.llm.columns import TEXT_BATCH_BYTES
from riskloom.llm.kernels import tokens
from riskloom.llm.kernels.first_fit import first_fit
from riskloom.llm.kernels.tokens import TextEncoder
from riskloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from riskloom.llm.queries import packed_pieces, read_corpus_table, stored_token_ids
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.vocabulary import UINT16, UINT32, Vocabulary
from tests.helpers import assert_same_rows, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x85\xa0\u2003\u0301\u0338aZ9é×÷ßΣİж語🙂.,'!=<|",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder_of(name: str) -> TextEncoder:
    return TextEncoder(Tokenizer.from_file(get_tokenizer_path(name)))


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, eos_id: int
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, UINT32))


def assert_matches_reference_encoding(encoder: TextEncoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts), 7)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(encoder.tokenizer, t, 7) for t in texts
    ]


def sequence_lengths(rows: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return list(token_counts.values())


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_cached_fragment_encoding_matches_full_text_encoding(name, texts):
    assert encoder_of(name).cuts_texts
    assert_matches_reference_encoding(encoder_of(name), texts)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_cache_overflow_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2_000)
    for seed in range(5):
        assert_matches_reference_encoding(
            encoder_of(name),
            ["".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=20_000))],
        )


def test_encodes_full_text_when_splitting_would_change_token_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = TextEncoder(tokenizer)
    assert not encoder.cuts_texts
    assert_matches_reference_encoding(encoder, ["One, two.\nThree", ""])


def test_arrow_text_batch_size_is_bounded(spark):
    Vocabulary.load(spark, get_tokenizer_path(BYTE_LEVEL), 0)
    texts = spark.range(3_000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size bigint",
    )
    assert max(row.size for row in batch_sizes.collect()) < 2 * TEXT_BATCH_BYTES


def test_read_token_files_rejects_incomplete_output_and_accepts_empty_output(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        documents(spark, []),
        Vocabulary.load(spark, get_tokenizer_path(BYTE_LEVEL), 0),
        str(tmp_path),
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_stored_token_ids_match_reference_encoding(spark, tiny_dir):
    expected, start = [], 0
    for row in sorted(read_corpus_table(spark, tiny_dir, "documents").collect()):
        ids = reference_token_ids(encoder_of(BYTE_LEVEL).tokenizer, row.text, 0)
        expected.append((row.doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(stored_token_ids(spark, tiny_dir).collect(), expected)


@settings(database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_tournament_tree_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(first_fit(lengths, 20)) == expected


def test_packs_every_sample_token_exactly_once(spark, tiny_dir):
    rows = packed_pieces(spark, tiny_dir).collect()
    pieces_by_doc = defaultdict(list)
    for row in sorted(rows):
        pieces_by_doc[row.doc_id].append(row[1:5])
    for document in read_corpus_table(spark, tiny_dir, "documents").collect():
        ids = reference_token_ids(encoder_of(WORD_LEVEL).tokenizer, document.text, 1)
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        assert pieces_by_doc[document.doc_id] == [
            (start, len(chunk), checksum(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)


def test_assembles_edge_case_rows_into_padded_sequences(spark):
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(WORD_LEVEL), 1)
    pieces = tokenize_and_split(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        vocabulary,
        capacity=500,
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces), capacity=500, group_pieces=64
    )
    assert_conflicting_columns_preserved(packed.collect(), replaced=["start"])

    actual_pieces = Counter()
    for sequence in assemble_sequences(
        packed, vocabulary, capacity=500, padding_id=9
    ).collect():
        ids = np.frombuffer(sequence.ids, UINT16).tolist()
        assert ids[sequence.tokens :] == [9] * (
            0 if sequence.tokens.bit_count() == 1 else 500 - sequence.tokens
        )
        actual_pieces.update(
            (p.doc_id, p.start, checksum(ids[p.offset : p.offset + p.length]))
            for p in sequence.pieces
        )
    encoded = [
        (row[0], reference_token_ids(encoder_of(WORD_LEVEL).tokenizer, row[1], 1))
        for row in make_edge_case_rows()
    ]
    assert actual_pieces == Counter(
        (doc_id, start, checksum(ids[start : start + 500]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 500)
    )
    assert (
        pack_pieces(tokenize_and_split(documents(spark, []), vocabulary)).collect()
        == []
    )


def test_duplicate_doc_ids_do_not_skew_packing_groups(spark):
    rows = [(n if n % 3 else None, 0, 1) for n in range(3_000)]
    packed = pack_pieces(
        table(spark, "doc_id bigint, start bigint, length bigint", rows),
        group_pieces=100,
    ).collect()
    assert len(packed) == 3_000 and max(sequence_lengths(packed)) < 200


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(2_000).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id * id % 900 AS length"
    )
    assert_same_rows(
        *(
            pack_pieces(pieces.repartition(n), group_pieces=300).collect()
            for n in (1, 5)
        )
    )
