"""A linear softmax classifier over the mean embedding of a text's character n-grams (Joulin et al., 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import lengths_to_offsets, ranges, to_binary
from riskloom.llm.kernels.learning import Adam, softmax
from riskloom.llm.kernels.texts import normalise_code_points, hash_words

NGRAM_SIZES = range(3, 6)
# Longer n-grams are extracted only as word prefixes, which approximate the stem.
STEM_LENGTHS = range(5, 10)
BUCKET_BITS = 20
DIMENSIONS = 8
# One entry in a text's bag of n-grams: a hash bucket and its relative frequency.
BAG_DTYPE = np.dtype([("bucket", "<u4"), ("share", "<f4")])

_HASH_BASE = np.uint32(0x9E3779B1)
_BATCH_SIZE = 32
_LEARNING_RATE = 0.1
# The prior odds that a bucket predicts label 1, and the minimum posterior probability required to train it.
_PRIOR_ODDS = 0.001
_MIN_POSTERIOR = 0.025


@dataclass
class SubwordClassifier:
    """Embeddings of the trained ``buckets`` plus a softmax layer. Untrained buckets have a zero embedding."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        bags: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ):
        """Jointly fit the embeddings and softmax layer on bags delimited by ``offsets``, with ``labels`` of 0 or 1."""
        if len(np.unique(labels)) < 2:
            return cls(
                np.empty(0, int),
                np.empty((0, DIMENSIONS)),
                np.zeros((DIMENSIONS, 2)),
                np.array([np.inf, 0]),
            )
        rng = np.random.default_rng(seed)
        lengths = np.diff(offsets)
        rates = _compute_bucket_learning_rates(
            bags["bucket"], np.repeat(labels == 1, lengths)
        )
        buckets = np.flatnonzero(rates)
        trainable = np.flatnonzero((rates > 0)[bags["bucket"]])
        rows = np.searchsorted(buckets, bags["bucket"][trainable])
        frequencies = bags["share"][trainable]
        offsets = np.searchsorted(trainable, offsets)
        rates = rates[buckets, None].astype(np.float32)

        raw_embeddings = np.zeros((len(buckets), DIMENSIONS), np.float32)
        bias = np.zeros(2, np.float32)
        output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
        targets = np.eye(2, dtype=np.float32)[labels]
        optimizer = Adam([raw_embeddings, output, bias], _LEARNING_RATE, steps)
        for _ in range(steps):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            sizes = offsets[batch + 1] - offsets[batch]
            entries = ranges(offsets[batch], sizes)
            inputs = np.zeros((_BATCH_SIZE, len(buckets)), np.float32)
            inputs[np.repeat(np.arange(_BATCH_SIZE), sizes), rows[entries]] = (
                frequencies[entries]
            )
            means = inputs @ (rates * raw_embeddings)
            errors = (softmax(means @ output + bias) - targets[batch]) / _BATCH_SIZE
            optimizer.step(
                [
                    rates * (inputs.T @ (errors @ output.T)),
                    means.T @ errors,
                    errors.sum(axis=0),
                ]
            )
        return cls(buckets, rates * raw_embeddings, output, bias)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        totals = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for buckets, offsets in subword_buckets(texts):
            non_empty = np.flatnonzero(np.diff(offsets))
            totals[non_empty] += np.add.reduceat(
                self._log_odds.take(buckets), offsets[non_empty], dtype=np.float64
            )
            counts[non_empty] += np.add.reduceat(
                buckets != 0, offsets[non_empty], dtype=np.int32
            )
        log_odds = totals / np.maximum(counts, 1) + self.bias[1] - self.bias[0]
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """Log-odds per bucket. The output layer is linear, so it is applied once per embedding instead of per text."""
        log_odds = np.zeros(2**BUCKET_BITS, np.float32)
        log_odds[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return log_odds


def subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-text offsets for each subword type.

    The types are whole words, stems of each length, and n-grams of each size. An n-gram never spans words, but may
    include a leading or trailing word boundary. Bucket 0 means no subword.
    """
    code_points, offsets = normalise_code_points(texts)
    padded = np.pad(code_points, (0, STEM_LENGTHS.stop))
    word_hashes, starts, ends = hash_words(code_points)
    word_offsets = np.searchsorted(starts, offsets)
    yield _hash_to_bucket(word_hashes.astype(np.uint32)), word_offsets

    hashes = np.full(len(starts), _HASH_BASE)
    for stem_length in range(1, STEM_LENGTHS.stop):
        hashes = _extend_hashes(hashes, padded.take(starts + stem_length - 1))
        if stem_length in STEM_LENGTHS:
            yield _hash_to_bucket(hashes) * (ends - starts >= stem_length), word_offsets

    hashes = _extend_hashes(_HASH_BASE, code_points[:-1])
    within_word = np.ones(offsets[-1], bool)
    for size in range(2, NGRAM_SIZES.stop):
        last_chars = padded[size - 1 :][: offsets[-1]]
        hashes = _extend_hashes(hashes, last_chars)
        if size in NGRAM_SIZES:
            yield _hash_to_bucket(hashes) * within_word, offsets
        within_word &= last_chars != 0


def to_bags(texts: pa.Array) -> pa.Array:
    """Return each text's bag of n-grams, serialised as ``BAG_DTYPE`` records."""
    text_ids = np.arange(len(texts)) << BUCKET_BITS
    keys = np.concatenate(
        [
            (np.repeat(text_ids, np.diff(offsets)) | buckets)[buckets != 0]
            for buckets, offsets in subword_buckets(texts)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_ids = keys >> BUCKET_BITS
    bags = np.empty(len(keys), BAG_DTYPE)
    bags["bucket"], bags["share"] = (
        keys % 2**BUCKET_BITS,
        counts / np.bincount(text_ids, counts)[text_ids],
    )
    return to_binary(
        bags, lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    )


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> 15)) + code_points) * _HASH_BASE


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - BUCKET_BITS)


def _compute_bucket_learning_rates(
    buckets: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Compute each bucket's learning rate from its overrepresentation in label 1, weighted by its posterior.

    Only a few percent of a toxic text's words carry the signal, so a uniform rate would overfit to the rest.
    The posterior uses a log-likelihood ratio (Dunning, 1993), which stays valid for buckets seen only once or twice.
    """
    observed = [
        np.bincount(buckets[mask], minlength=2**BUCKET_BITS)
        for mask in (~is_positive, is_positive)
    ]
    sizes = np.array([counts.sum() + 1 for counts in observed])
    scaled = [
        counts * (sizes.sum() / size)
        for counts, size in zip(observed, sizes, strict=True)
    ]
    totals = np.maximum(observed[0] + observed[1], 1)
    llr = sum(
        counts * np.log(np.maximum(rate, 1) / totals)
        for counts, rate in zip(observed, scaled, strict=True)
    )
    posterior = _PRIOR_ODDS / (_PRIOR_ODDS + np.exp(-llr))
    log_frequency_ratio = np.maximum(np.log((scaled[1] + 1) / (scaled[0] + 1)), 0)
    return np.where(posterior < _MIN_POSTERIOR, 0, posterior * log_frequency_ratio**2)
