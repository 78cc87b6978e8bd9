"""Approximate matching of short items in long texts by word-level edit distance.

Uses the CGK random walk embedding (Chakraborty, Goldenberg and Koucký, 2016). Each step emits the word at a pointer,
and a random bit derived from the step and that word decides whether the pointer advances. Walks over two similar
windows quickly resynchronise after an edit, so a small edit distance maps to a small Hamming distance between outputs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import lengths_to_offsets, ranges
from riskloom.llm.kernels.texts import split_words

MAX_WINDOW_LENGTH = 48
SAMPLINGS_PER_WALK = 8
TRIALS = 1_000

_WALK_COUNTS = (1, 2, 3, 4, 6, 8, 11, 16, 23, 32, 45, 64)
_BLOCK_CELLS = 2**14
_ALIGNMENT_CELLS = 2**19


@dataclass(frozen=True)
class MatchSettings:
    """Similarity threshold and recall target for approximate matching.

    A match differs from its item by at most ``(1 - similarity)`` times the item's word count in word substitutions,
    deletions and insertions. ``target_recall`` applies to matches at that limit; closer matches have higher recall, and
    exact matches are always found. Items shorter than ``least_words`` words are skipped, as they would match by chance.
    """

    similarity: float = 0.8
    target_recall: float = 0.97
    least_words: int = 5
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and self.least_words > 0):
            raise ValueError(
                "The similarity must be above 0 and at most 1, and items need at least one word."
            )

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * (1 - self.similarity) + 1e-9).astype(np.int64)


class WalkHashes:
    """Locality-sensitive hashing of windows, using several random walks and several samplings of each walk's output."""

    def __init__(
        self,
        window_length: int,
        num_walks: int,
        num_samples: int,
        rng: np.random.Generator,
    ):
        # The pointer advances every second step on average, so this many steps traverse a window.
        num_steps = 2 * window_length
        self.coins = (
            rng.integers(2**32, size=(num_steps, num_walks, 1), dtype=np.uint32) | 1
        )
        # Use stratified sampling over the output, as adjacent steps often repeat the same word.
        positions = np.arange(num_samples)[:, None] + rng.random(
            (num_samples, num_walks * SAMPLINGS_PER_WALK)
        )
        self.sampled_steps = (positions * num_steps / num_samples).astype(np.intp)
        self.sampled_walks = np.repeat(np.arange(num_walks), SAMPLINGS_PER_WALK)

    def embed(
        self, symbols: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Embed the windows from ``first`` to ``last`` (inclusive) into an array of shape (steps, walks, windows).

        Each output is the symbol times the step's odd multiplier, which is a bijection on symbols. Its top bit decides
        whether the pointer advances.
        """
        outputs = np.empty((*self.coins.shape[:2], len(first)), np.uint32)
        pointers = np.tile(first, (self.coins.shape[1], 1))
        for output, multipliers in zip(outputs, self.coins, strict=True):
            symbols.take(pointers, out=output, mode="clip")
            output *= multipliers
            pointers += output >> 31
            np.minimum(pointers, last, out=pointers)
        return outputs

    def keys(
        self, symbols: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each batch of windows, yield its start index and its hash keys, of shape (samplings, windows)."""
        batch_size = _BLOCK_CELLS // self.coins.shape[1]
        for start in range(0, len(first), batch_size):
            outputs = self.embed(
                symbols,
                first[start : start + batch_size],
                last[start : start + batch_size],
            )
            yield start, sum(
                outputs[steps, self.sampled_walks] for steps in self.sampled_steps
            )


class WindowTable:
    """LSH table over all sliding windows of a group of items of similar length.

    The probe stride guarantees that a full window falls inside any occurrence of the shortest item, so an exact match
    always produces a collision.
    """

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        num_walks: int,
        rng,
    ):
        self.window = min(-(-2 * lengths.min() // 3), MAX_WINDOW_LENGTH)
        self.stride = min(lengths.min() - self.window + 1, self.window)
        window_counts = lengths - self.window + 1
        first = ranges(starts, window_counts)
        items = np.repeat(np.arange(len(starts), dtype=np.uint64), window_counts)
        # Each additional sample makes a random collision about 100 times less likely.
        self.hashes = WalkHashes(
            self.window, num_walks, 2 + round(np.log10(max(len(first), 1e4)) / 2), rng
        )
        entries = np.concatenate(
            [
                _distinct(
                    keys.astype(np.uint64) << 32 | items[start : start + keys.shape[1]]
                )
                for start, keys in self.hashes.keys(
                    words.astype(np.uint32), first, first + self.window - 1
                )
            ]
        )
        entries.sort()
        self.keys = (entries >> 32).astype(np.uint32)
        self.items = entries.astype(np.uint32)
        self._shift = 32 - min(len(entries).bit_length() + 4, 24)
        self._occupied = np.zeros(2 ** (32 - self._shift), bool)
        self._occupied[self.keys >> self._shift] = True

    def collisions(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, window starts, item indices) for windows that share a key with an item."""
        window_counts = -(-np.diff(offsets) // self.stride)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        first = offsets[text_indices] + ranges(0, window_counts) * self.stride
        last = np.minimum(first + self.window, offsets[text_indices + 1]) - 1
        for start, keys in self.hashes.keys(words.astype(np.uint32), first, last):
            candidates = np.flatnonzero(self._occupied.take(keys >> self._shift))
            probe_keys = keys.take(candidates)
            bucket_starts = np.searchsorted(self.keys, probe_keys)
            is_hit = self.keys.take(bucket_starts, mode="clip") == probe_keys
            bucket_sizes = (
                np.searchsorted(self.keys, probe_keys[is_hit], "right")
                - bucket_starts[is_hit]
            )
            window_indices = np.repeat(
                start + candidates[is_hit] % keys.shape[1], bucket_sizes
            )
            pairs = _distinct(
                window_indices << 32
                | self.items[ranges(bucket_starts[is_hit], bucket_sizes)]
            )
            yield text_indices[pairs >> 32], first[pairs >> 32], pairs & 0xFFFFFFFF


class ItemIndex:
    """LSH index of items grouped by length. Each group uses enough walks for its measured recall to meet the target."""

    def __init__(self, ids: pa.Array, texts: pa.Array, settings: MatchSettings):
        self.ids, self.settings = ids, settings
        self.words, offsets = split_words(texts)[:2]
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.groups: list[tuple[np.ndarray, WindowTable]] = []
        self.recall = 1.0
        rng = np.random.default_rng(settings.seed)
        remaining = np.flatnonzero(self.lengths >= settings.least_words)
        while len(remaining):
            min_length = self.lengths[remaining].min()
            in_group = (self.lengths[remaining] < 2 * min_length) | (
                min_length >= 2 * MAX_WINDOW_LENGTH
            )
            self.groups.append(
                (remaining[in_group], self._table_for(remaining[in_group], rng))
            )
            remaining = remaining[~in_group]

    def search(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return the best match of every item found: ``item_id``, ``start``, ``end`` and ``edits``."""
        words = split_words(texts)
        hits = [np.empty((5, 0), np.int64)]
        for members, table in self.groups:
            for text_indices, positions, items in table.collisions(
                words.hashes, words.bounds
            ):
                hits += self._verify(
                    words.hashes, words.bounds, text_indices, positions, members[items]
                )
        hits = np.hstack(hits)
        text_indices, items, edits, starts, ends = hits[:, np.lexsort(hits[::-1])]
        best = np.flatnonzero(np.diff(text_indices << 32 | items, prepend=-1))
        fields = [
            self.ids.take(items[best]),
            words.starts[starts[best]],
            words.ends[ends[best] - 1],
            edits[best],
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "start", "end", "edits"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices[best], minlength=len(texts))),
            matches,
        )

    def _table_for(self, members: np.ndarray, rng: np.random.Generator) -> WindowTable:
        """Build a table, adding walks until it meets the target recall on copies with the maximum allowed edits."""
        trial_items = rng.integers(len(members), size=TRIALS)
        copies = [self._edited_copy(item, rng) for item in members[trial_items]]
        words = np.concatenate(copies)
        offsets = lengths_to_offsets(list(map(len, copies)))
        for num_walks in _WALK_COUNTS:
            table = WindowTable(
                self.words, self.starts[members], self.lengths[members], num_walks, rng
            )
            hits = [
                trials[items == trial_items[trials]]
                for trials, _, items in table.collisions(words, offsets)
            ]
            recall = len(np.unique(np.concatenate(hits))) / TRIALS
            if recall >= self.settings.target_recall:
                self.recall = min(self.recall, recall)
                return table
        raise ValueError(
            f"{num_walks} walks reach a recall of only {recall}. Raise the similarity or lower the target."
        )

    def _edited_copy(self, item: int, rng: np.random.Generator) -> np.ndarray:
        """Return a copy of an item with random substitutions, deletions and insertions, padded with random words.

        Long items are truncated, since extra length only makes them easier to find.
        """
        length = min(self.lengths[item], 8 * MAX_WINDOW_LENGTH)
        words = self.words[self.starts[item] :][:length].copy()
        edit_positions = rng.choice(
            length, self.settings.allowed_edits(length), replace=False
        )
        repeats = np.ones(length, np.int64)
        repeats[edit_positions] = rng.integers(3, size=len(edit_positions))
        words = np.repeat(words, repeats)
        noise_positions = lengths_to_offsets(repeats)[
            edit_positions[repeats[edit_positions] > 0]
        ]
        words[noise_positions] = rng.integers(2**63, size=len(noise_positions))
        prefix, suffix = (
            rng.integers(2**63, size=size, dtype=np.uint64)
            for size in rng.integers(64, size=2)
        )
        return np.concatenate([prefix, words, suffix])

    def _verify(
        self, words, offsets, text_indices, positions, items
    ) -> Iterator[np.ndarray]:
        """Align full items with the text around each collision, and yield matches within the edit limit as columns."""
        # Deduplicate nearby collisions with the same item so that they share one alignment.
        bin_sizes = self.lengths[items] // 2 + 1
        pairs, unique_indices = np.unique(
            (positions - (positions - offsets[text_indices]) % bin_sizes) << 32 | items,
            return_index=True,
        )
        text_indices = text_indices[unique_indices]
        positions = pairs >> 32
        items = items[unique_indices]
        bin_sizes = bin_sizes[unique_indices]
        lengths = self.lengths[items]
        max_edits = self.settings.allowed_edits(lengths)
        low = np.maximum(positions - lengths - max_edits, offsets[text_indices])
        high = np.minimum(
            positions
            + bin_sizes
            + lengths
            + max_edits
            + np.minimum(lengths, MAX_WINDOW_LENGTH),
            offsets[text_indices + 1],
        )
        order = np.argsort(low - high)
        while len(order):
            batch, order = np.split(
                order, [_ALIGNMENT_CELLS // (high - low)[order[0]] + 1]
            )
            patterns = self.words.take(
                self.starts[items[batch]] + np.arange(lengths[batch].max())[:, None],
                mode="clip",
            )
            edits, starts, ends = align(
                patterns,
                lengths[batch],
                max_edits[batch],
                words,
                low[batch],
                high[batch],
            )
            yield np.stack([text_indices[batch], items[batch], edits, starts, ends])[
                :, edits <= max_edits[batch]
            ]


def align(
    patterns, lengths, max_edits, words, low, high
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the closest span of ``words[low:high]`` for each column of ``patterns``.

    Returns the edit distances, span starts and span ends. Distances are exact up to ``max_edits``; an alignment stops
    early once it is certain to exceed that limit.
    """
    edit_cost = 1 << 32
    positions = low[:, None] + np.arange((high - low).max() + 1)
    texts = words.take(positions[:, :-1], mode="clip")
    insertion_costs = np.arange(positions.shape[1]) * edit_cost
    # Each dynamic programming cell packs the edit count into its high 32 bits and the span start into its low 32 bits.
    dp, active_rows = positions, np.arange(len(low))
    best = (max_edits + 1) * edit_cost
    ends = low.copy()
    for prefix_length, symbols in enumerate(patterns, 1):
        substitution_costs = (
            dp[:, :-1] + (texts != symbols[active_rows, None]) * edit_cost
        )
        dp = dp + edit_cost
        np.minimum(dp[:, 1:], substitution_costs, out=dp[:, 1:])
        dp = np.minimum.accumulate(dp - insertion_costs, axis=1) + insertion_costs

        is_complete = lengths[active_rows] == prefix_length
        if is_complete.any():
            rows = active_rows[is_complete]
            final_costs = np.where(
                positions[rows] <= high[rows, None],
                dp[is_complete],
                np.iinfo(np.int64).max,
            )
            best[rows], ends[rows] = final_costs.min(axis=1), low[
                rows
            ] + final_costs.argmin(axis=1)
        is_active = ~is_complete & (
            dp.min(axis=1) // edit_cost <= max_edits[active_rows]
        )
        dp = dp[is_active]
        texts = texts[is_active]
        active_rows = active_rows[is_active]
        if not len(active_rows):
            break
    return best // edit_cost, best % edit_cost, ends


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, axis=None)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))
