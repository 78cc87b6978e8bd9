"""Convert text columns to arrays of code points and word hashes."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.arrays import lengths_to_offsets

SLICE_BYTES = 2**20
# Kana and Han characters, which are written without spaces and count as a word each.
CJK_CODE_POINTS = range(0x3040, 0xA000)

_ROW_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words in a batch of texts, stored as flat arrays."""

    hashes: np.ndarray
    bounds: np.ndarray  # Offset of each text into the word arrays
    starts: np.ndarray  # Offset of each word within its text, in code points
    ends: np.ndarray


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each from a text column that has no nulls.

    After the last slice, release unused Arrow memory, which a long-lived Python worker would otherwise retain.
    """
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
        // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    yield from (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))
    pa.default_memory_pool().release_unused()


def normalise_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points, with word separators mapped to 0, and the per-text offsets.

    A 0 is inserted before each text and after the last one.
    """
    code_points = np.frombuffer(
        " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct[-1] + 1, np.uint32)
    lookup[distinct] = [
        ord(char.lower()[0]) * (unicodedata.category(char)[0] in "LMN")
        for char in map(chr, distinct)
    ]
    return lookup.take(code_points), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy() + 1
    )


def hash_words(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 64-bit hash, start offset and end offset of each word in the normalised code points."""
    in_word = code_points != 0
    joinable = in_word & (
        (code_points < CJK_CODE_POINTS.start) | (code_points >= CJK_CODE_POINTS.stop)
    )
    is_boundary = ~(joinable[:-1] & joinable[1:])
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1

    # Polynomial hash. Trailing separators are zeros, so they do not affect a word's hash.
    spans = np.diff(starts, prepend=0, append=len(code_points))
    positions = np.arange(len(code_points)) - np.repeat(np.append(0, starts), spans)
    powers = np.cumprod(np.full(spans.max(), _HASH_BASE, np.uint64))
    sums = np.add.reduceat(powers.take(positions) * code_points, starts)
    hashes = (sums ^ (sums >> 29)) * np.uint64(_HASH_BASE)
    return hashes ^ (hashes >> 32), starts, ends


def split_words(texts: pa.Array) -> Words:
    """Split texts into words, defined as case-insensitive runs of letters and digits."""
    code_points, text_offsets = normalise_code_points(texts)
    hashes, starts, ends = hash_words(code_points)
    word_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1] + 1, np.diff(word_offsets))
    return Words(hashes, word_offsets, starts - text_starts, ends - text_starts)
