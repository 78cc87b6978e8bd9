"""Training set rebalancing: SMOTE oversampling of the minority class, or undersampling of the majority class."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED, draw, uniform_random
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.ordered import with_row_number
from riskloom.operators.sampling import RandomOrder, to_exact_fraction
from riskloom.operators.skew import join_lookup
from riskloom.operators.summaries import class_balance
from riskloom.schemas import FEATURES, LABEL, ROW_ID
from riskloom.workspace import materialize, choose_num_partitions

METHODS = ("smote", "undersample", "none")
SMOTE_NEIGHBOURS = 5

_ID_BYTES = 96
_MIN_SAMPLES_PER_TASK = 5_000


@dataclass(frozen=True)
class ClassCounts:
    """Row counts per class."""

    legit: int
    frauds: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        """Count the rows of each class in a DataFrame."""
        return cls(
            *df.agg(
                F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)
            ).first()
        )

    @property
    def total(self) -> int:
        return self.legit + self.frauds

    @property
    def minority(self) -> int:
        """The minority class label; fraud on a tie."""
        return int(self.frauds <= self.legit)

    @property
    def smaller(self) -> int:
        return min(self.legit, self.frauds)

    @property
    def larger(self) -> int:
        return max(self.legit, self.frauds)


@dataclass(frozen=True)
class ResampleResult:
    """A resampled training set and its class balance report by ``stage`` (``'before'`` and ``'after'``)."""

    rows: DataFrame
    report: DataFrame


class Resampler:
    """Resamples a materialized training set, reusing its class counts and nearest-neighbour search across calls.

    ``ratio`` is the target minority-to-majority class ratio. Oversampling requires an encoded ``features`` column;
    its neighbour search is exact unless ``reach`` is below 1 (see :func:`nearest_neighbours`).
    """

    def __init__(
        self,
        train_df: DataFrame,
        seed: int = SEED,
        neighbours: int = SMOTE_NEIGHBOURS,
        reach: float = 1.0,
    ):
        self.training = train_df
        self.counts = ClassCounts.of(train_df)
        self._seed = seed
        self._neighbours = neighbours
        self._reach = reach

    def resample(self, method: str = "smote", ratio: float = 1.0) -> ResampleResult:
        """Resample with one of ``METHODS`` and report the class balance before and after."""
        if method not in METHODS:
            raise ValueError(
                f"Unknown resampling method {method!r}; expected one of {', '.join(METHODS)}."
            )
        resampled = self.training
        if method != "none":
            resampled = (
                self.oversample(ratio) if method == "smote" else self.undersample(ratio)
            )
        before = self.training.select(F.lit("before").alias("stage"), LABEL)
        after = resampled.select(F.lit("after").alias("stage"), LABEL)
        return ResampleResult(
            resampled, class_balance(before.unionByName(after), ["stage"])
        )

    def undersample(self, ratio: float = 1.0) -> DataFrame:
        """Return all minority rows and a random sample of the majority rows."""
        counts = self.counts
        quota = math.floor(counts.smaller / to_exact_fraction(ratio))
        order = RandomOrder(self.training, "undersample", self._seed)
        return self.training.filter(
            order.among_first(
                {counts.minority: counts.smaller, 1 - counts.minority: quota}
            )
        )

    def oversample(self, ratio: float = 1.0) -> DataFrame:
        """Return the unchanged training rows plus :meth:`synthetic_rows` with random row ids."""
        return self.together_with(self.synthetic_rows(ratio))

    def together_with(self, synthetic: DataFrame) -> DataFrame:
        """Union the training set with previously generated :meth:`synthetic_rows`."""
        new_rows = synthetic.select(
            draw("sample_no", "synthetic id", self._seed).alias(ROW_ID), LABEL, FEATURES
        )
        return self.training.unionByName(new_rows, allowMissingColumns=True)

    def synthetic_rows(self, ratio: float = 1.0) -> DataFrame:
        """Generate minority rows by interpolating a random ``fraction`` from a random parent towards a neighbour.

        Implements SMOTE (Chawla et al., 2002). Indicator features are interpolated like any other feature.
        """
        counts = self.counts
        spark = self.training.sparkSession
        if counts.smaller <= self._neighbours:
            min_rows = self._neighbours + 1
            raise ValueError(
                f"Oversampling needs at least {min_rows} rows of the rare class, but there are {counts.smaller}."
            )
        num_samples = max(
            0, math.floor(to_exact_fraction(ratio) * counts.larger) - counts.smaller
        )
        num_segments = counts.smaller * self._neighbours
        num_partitions = choose_num_partitions(
            spark, num_samples, _MIN_SAMPLES_PER_TASK
        )
        samples = spark.range(1, num_samples + 1, numPartitions=num_partitions).select(
            F.col("id").alias("sample_no"),
            (F.pmod(draw("id", "segment", self._seed), F.lit(num_segments)) + 1).alias(
                "segment_no"
            ),
            uniform_random("id", "fraction", self._seed).alias("fraction"),
        )
        segment_bytes = num_segments * 2 * self._point_bytes
        joined = join_lookup(
            samples,
            self._segments,
            ["segment_no"],
            spread_by="sample_no",
            lookup_bytes=segment_bytes,
        )
        return joined.selectExpr(
            "sample_no",
            f"{counts.minority} AS {LABEL}",
            "parent_id",
            "neighbour_id",
            "fraction",
            f"zip_with(start, finish, (a, b) -> a + fraction * (b - a)) AS {FEATURES}",
        )

    @cached_property
    def _rare(self) -> DataFrame:
        return materialize(
            self.training.filter(F.col(LABEL) == self.counts.minority).select(
                ROW_ID, FEATURES
            )
        )

    @cached_property
    def _point_bytes(self) -> int:
        return _ID_BYTES + 8 * self._rare.select(F.size(FEATURES)).first()[0]

    @cached_property
    def _segments(self) -> DataFrame:
        """Numbered line segments from each minority row to each neighbour, with the features of both endpoints."""
        pairs = materialize(
            nearest_neighbours(self._rare, self._neighbours, self._reach, self._seed)
        )
        segments = with_row_number(
            pairs.withColumnRenamed(ROW_ID, "parent_id"),
            "segment_no",
            [],
            ["parent_id", "neighbour_id"],
        )
        for id_col, features_col in (
            ("neighbour_id", "finish"),
            ("parent_id", "start"),
        ):
            segments = join_lookup(
                segments,
                self._rare.toDF(id_col, features_col),
                [id_col],
                spread_by="segment_no",
                lookup_bytes=self.counts.smaller * self._point_bytes,
            )
        return segments
