"""Byte n-gram profiles of the training languages, used to detect texts in unknown languages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.arrays import from_binary

NGRAM_BYTES = 5
# Fraction of a language's n-gram occurrences covered by its common n-grams. Foreign-language passages in the
# training texts fall into the excluded tail.
COMMON_NGRAM_COVERAGE = 0.8

_CHUNK_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Spellings:
    """A bitset of all languages' ``common`` n-grams, and each language's expected hit rate on new text (``usual``)."""

    usual: np.ndarray
    common: np.ndarray

    @classmethod
    def learn(cls, texts: pa.Array, labels: np.ndarray) -> "Spellings":
        """Fit the n-gram profiles on labelled texts.

        A language's expected hit rate is the median over a held-out half of its texts, using the other half's n-grams.
        """
        hit_rates, common_ngrams = [], []
        for label in np.unique(labels):
            hashes = [
                _hash_ngrams(text)
                for text in _normalise_texts(texts.filter(labels == label))
            ]
            bitset = _build_bitset(_find_common_ngrams(hashes[::2]))
            hit_rates.append(
                np.median(
                    [
                        _count_bitset_hits(bitset, doc) / len(doc)
                        for doc in hashes[1::2]
                        if len(doc)
                    ]
                    or [0]
                )
            )
            common_ngrams.append(_find_common_ngrams(hashes))
        return cls(np.array(hit_rates), _build_bitset(np.concatenate(common_ngrams)))

    def are_familiar(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Return False for each text whose n-gram hit rate is significantly below half its language's expected rate.

        A margin for sampling error lets very short texts pass, as they may contain only rare words.
        """
        hit_counts, ngram_counts = np.zeros((2, len(texts)))
        for row, text in enumerate(_normalise_texts(texts)):
            for start in range(0, len(text), _CHUNK_SIZE):
                hashes = _hash_ngrams(
                    text[start : start + _CHUNK_SIZE + NGRAM_BYTES - 1]
                )
                hit_counts[row] += _count_bitset_hits(self.common, hashes)
                ngram_counts[row] += len(hashes)
        return (
            hit_counts + 2 * np.sqrt(ngram_counts)
            >= ngram_counts * self.usual[labels] / 2
        )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse every run of non-letter ASCII characters into a single space."""
    data, offsets = from_binary(pc.utf8_lower(texts))
    cleaned = data.tobytes().translate(_LETTER_TRANSLATION_TABLE)
    return [
        b" ".join(cleaned[start:end].split())
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Return a 32-bit hash of the n-gram at each byte offset."""
    windows = np.ndarray(
        max(len(text) - NGRAM_BYTES + 1, 0), "<u8", text + bytes(8), strides=1
    )
    return (
        (windows & np.uint64(256**NGRAM_BYTES - 1)) * _HASH_MULTIPLIER >> np.uint64(32)
    ).astype(np.uint32)


def _find_common_ngrams(doc_hashes: list[np.ndarray]) -> np.ndarray:
    """Return the top hashes by document frequency that cover ``COMMON_NGRAM_COVERAGE`` of the total, including ties."""
    distinct, doc_freqs = np.unique(
        np.concatenate([np.unique(hashes) for hashes in doc_hashes]), return_counts=True
    )
    cumulative_freqs = np.cumsum(np.bincount(doc_freqs, doc_freqs, minlength=1))
    return distinct[
        cumulative_freqs[doc_freqs] > (1 - COMMON_NGRAM_COVERAGE) * cumulative_freqs[-1]
    ]


def _build_bitset(hashes: np.ndarray) -> np.ndarray:
    """Build a bitset of the hashes, with at most 1 in 32 bits set to keep the false positive rate low."""
    bitset = np.zeros(4 << len(hashes).bit_length(), np.uint8)
    np.bitwise_or.at(
        bitset, (hashes >> 3) & (len(bitset) - 1), (1 << (hashes & 7)).astype(np.uint8)
    )
    return bitset


def _count_bitset_hits(bitset: np.ndarray, hashes: np.ndarray) -> int:
    return np.count_nonzero(
        (bitset[(hashes >> 3) & (len(bitset) - 1)] >> (hashes & 7)) & 1
    )
