"""Exact-size splits, samples and folds that are deterministic regardless of input order or partitioning.

Each row gets a seeded 64-bit random draw derived from its unique ``row_id``. The first k rows of a class are those
whose draw is below a cutoff. Cutoffs are found by radix selection: a few passes that each collect a small histogram
of the draws' leading bits. The result is a plain column expression, so rows are never sorted or shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED, draw
from riskloom.schemas import LABEL, ROW_ID
from riskloom.workspace import materialize

TEST_FRACTION = 0.2
# Each pass examines 8 more bits of the draws, on 1/256 of the previous pass's rows.
_PREFIX_BITS = 8
# Materialize the candidates above this row count, so the remaining passes avoid a full table scan.
MAX_MATERIALIZED_CANDIDATES = 100_000

ClassSizes = Mapping[int, int]


@dataclass(frozen=True)
class _Search:
    """Radix selection state for one class: a target ``position`` within ``counts``, a histogram of draw prefixes."""

    label: int
    position: int
    counts: Mapping[int, int]

    def locate(self) -> tuple[int, int]:
        """Return the prefix of the bucket containing the position, and the offset within that bucket."""
        offset = self.position
        for prefix in sorted(self.counts):
            if offset < self.counts[prefix]:
                return prefix, offset
            offset -= self.counts[prefix]
        raise RuntimeError("The rows changed while they were being sampled.")

    def narrowed(
        self, prefix: int, position: int, histograms: Mapping[int, Mapping[int, int]]
    ) -> "_Search":
        """Return the search narrowed to one prefix, given per-class histograms of the next longer prefixes."""
        counts = {
            bucket: count
            for bucket, count in histograms[self.label].items()
            if bucket >> _PREFIX_BITS == prefix
        }
        return _Search(self.label, position, counts)


class RandomOrder:
    """A seeded random row order within each class. The input is scanned several times, so materialize it first."""

    def __init__(
        self, rows: DataFrame, purpose: str, seed: int = SEED, stratified: bool = True
    ):
        self._draw = draw(ROW_ID, purpose, seed)
        self._stratum = F.col(LABEL) if stratified else F.lit(0)
        self._draws = rows.select(
            self._stratum.alias("stratum"), self._draw.alias("draw")
        )
        self._coarse = _prefix_counts(self._draws, 64 - _PREFIX_BITS)
        if None in self._coarse:
            raise ValueError("Rows without a class cannot be stratified.")
        self.sizes: ClassSizes = {
            label: sum(self._coarse[label].values()) for label in sorted(self._coarse)
        }

    def part(self, boundaries: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's split index: how many of its class's ``boundaries`` are at or below its 0-based rank."""
        searches = [
            _Search(label, position, self._coarse[label])
            for label, size in self.sizes.items()
            for position in boundaries[label]
            if position < size
        ]
        flags = [
            self._stratum.isin(label) & (self._draw >= cutoff)
            for label, cutoff in self._cutoffs(searches)
        ]
        return sum((flag.cast("int") for flag in flags), F.lit(0))

    def among_first(self, quotas: ClassSizes) -> Column:
        """Return a predicate that selects exactly the given number of rows from each class."""
        return self.part({label: [quota] for label, quota in quotas.items()}) == 0

    def _cutoffs(self, searches: Sequence[_Search]) -> Iterator[tuple[int, int]]:
        """Yield ``(label, cutoff)`` per search, where exactly ``position`` draws of that class are below the cutoff."""
        candidates, shift = self._draws, 64 - _PREFIX_BITS
        while True:
            pending = []
            for search in searches:
                prefix, offset = search.locate()
                if offset:
                    pending.append((search, prefix, offset))
                else:
                    yield search.label, prefix << shift
            if not pending:
                return
            if shift == 0:
                raise ValueError(f"Exact sampling needs a unique {ROW_ID}.")

            candidates = candidates.filter(
                F.shiftright("draw", shift).isin([prefix for _, prefix, _ in pending])
            )
            if (
                sum(search.counts[prefix] for search, prefix, _ in pending)
                > MAX_MATERIALIZED_CANDIDATES
            ):
                candidates = materialize(candidates)
            shift -= _PREFIX_BITS
            histograms = _prefix_counts(candidates, shift)
            searches = [
                search.narrowed(prefix, offset, histograms)
                for search, prefix, offset in pending
            ]


def proportional_quotas(sizes: ClassSizes, total: int) -> dict[int, int]:
    """Allocate ``total`` across classes by the largest remainder method; ties go to the larger label."""
    num_rows = sum(sizes.values())
    quotas = {label: size * total // num_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (sizes[label] * total % num_rows, label), reverse=True
    )
    for label in by_remainder[: total - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_split_side(
    rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``side`` column: ``'test'`` for ``test_fraction`` of the rows (rounded up), else ``'train'``."""
    order = RandomOrder(rows, "split", seed)
    test_size = math.ceil(to_exact_fraction(test_fraction) * sum(order.sizes.values()))
    is_test = order.among_first(proportional_quotas(order.sizes, test_size))
    return rows.withColumn("side", F.when(is_test, "test").otherwise("train"))


def train_test_split(
    rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames assigned by :func:`with_split_side`."""
    split_df = with_split_side(rows, test_fraction, seed)
    return split_df.filter("side = 'train'").drop("side"), split_df.filter(
        "side = 'test'"
    ).drop("side")


def sample_by_fraction(rows: DataFrame, share: float, seed: int = SEED) -> DataFrame:
    """Return a stratified sample of the fraction ``share`` of the rows (rounded down), without replacement."""
    order = RandomOrder(rows, "sample", seed)
    sample_size = math.floor(to_exact_fraction(share) * sum(order.sizes.values()))
    return rows.filter(order.among_first(proportional_quotas(order.sizes, sample_size)))


def sample_by_size(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return rows.filter(
        RandomOrder(rows, "fixed sample", seed, stratified=False).among_first({0: size})
    )


def with_folds(rows: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add a random 0-based ``fold`` column. Fold sizes differ by at most one, within each class and overall."""
    if folds < 2:
        raise ValueError("Validation needs at least two folds.")
    order = RandomOrder(rows, "folds", seed)
    boundaries, num_assigned = {}, 0
    for label, size in order.sizes.items():
        # Assign remainder rows to folds round-robin, continuing from where the previous class stopped.
        fold_sizes = [
            size // folds + ((fold - num_assigned) % folds < size % folds)
            for fold in range(folds)
        ]
        boundaries[label] = list(accumulate(fold_sizes[:-1]))
        num_assigned += size
    return rows.withColumn("fold", order.part(boundaries))


def to_exact_fraction(share: float) -> Fraction:
    """Convert a float in (0, 1] to the exact value of its decimal form, so that 0.3 of 10 rows is exactly 3."""
    if not 0 < share <= 1:
        raise ValueError(f"A share must lie above 0 and at most at 1, not at {share}.")
    return Fraction(str(share))


def _prefix_counts(draws: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    """Return a per-class histogram of draw prefixes, obtained by shifting right by ``shift`` bits."""
    counts = defaultdict(dict)
    for label, prefix, count in (
        draws.groupBy("stratum", F.shiftright("draw", shift)).count().collect()
    ):
        counts[label][prefix] = count
    return counts
