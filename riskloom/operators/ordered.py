"""Running totals and row numbers within groups that may be far too large for one task.

A standard window sorts each group in a single task. These operators range-partition the rows into slices of similar
size, apply the window within each slice, and add an offset from the preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.draws import SEED
from riskloom.functions.sql_text import array_literal, quoted
from riskloom.operators.skew import HotKeys
from riskloom.workspace import materialize, choose_num_partitions, task_slots

# Below this size, task overhead outweighs the time saved on sorting.
MIN_ROWS_PER_SLICE = 25_000
SAMPLES_PER_SLICE = 200


def quantile_boundaries(column: str, num_buckets: int) -> Column:
    """Return an aggregate of distinct ascending boundaries that split ``column`` into two or more quantile buckets."""
    probabilities = array_literal(
        [i / num_buckets for i in range(1, num_buckets)], "double"
    )
    return F.expr(
        f"array_distinct(percentile_approx({quoted(column)}, {probabilities}, {max(100, 4 * num_buckets)}))"
    )


def estimate_boundaries(
    df: DataFrame, column: str, num_buckets: int | None = None
) -> list:
    """Estimate :func:`quantile_boundaries` from a bounded sample of the rows.

    By default there is at most one bucket per task slot, and small tables get no boundaries.
    """
    row_count = df.count()
    num_buckets = num_buckets or choose_num_partitions(
        df.sparkSession, row_count, MIN_ROWS_PER_SLICE
    )
    if num_buckets == 1 or row_count == 0:
        return []
    sample = df.select(column).sample(
        min(1.0, SAMPLES_PER_SLICE * num_buckets / row_count), SEED
    )
    return sample.agg(quantile_boundaries(column, num_buckets)).first()[0] or []


def with_bucket_index(
    df: DataFrame, name: str, column: str, boundaries_sql: str, max_boundaries: int
) -> DataFrame:
    """Add a bucket index: the number of entries in the ascending array ``boundaries_sql`` at or below the value.

    The binary search is unrolled into one projection per step, which keeps it within whole-stage codegen.
    """
    index_sql = quoted(name)
    df = df.withColumn(name, F.lit(0))
    for step in _binary_search_steps(max_boundaries):
        reaches_boundary = (
            f"get({boundaries_sql}, {index_sql} + {step - 1}) <= {quoted(column)}"
        )
        df = df.withColumn(
            name, F.expr(f"{index_sql} + IF({reaches_boundary}, {step}, 0)")
        )
    return df


def with_slice_id(
    df: DataFrame, name: str, column: str, boundaries_sql: str, max_boundaries: int
) -> DataFrame:
    """Add a slice ID that increases with the value: odd for values on a boundary, even for values between them."""
    on_boundary = f"get({boundaries_sql}, {quoted(name)} - 1) = {quoted(column)}"
    bucketed_df = with_bucket_index(df, name, column, boundaries_sql, max_boundaries)
    return bucketed_df.withColumn(
        name, F.expr(f"2 * {quoted(name)} - IF({on_boundary}, 1, 0)")
    )


def with_range_partition_id(
    df: DataFrame, name: str, column: str, num_partitions: int
) -> DataFrame:
    """Add an ID below ``num_partitions`` that splits the rows into ``column`` ranges with similar row counts."""
    boundaries = estimate_boundaries(df, column, num_partitions)
    return with_bucket_index(
        df,
        name,
        column,
        array_literal(boundaries, dict(df.dtypes)[column]),
        len(boundaries),
    )


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries on a sort key, applied to all groups or only to those matching a SQL ``condition``.

    A very frequent sort key value is always a boundary, so it gets its own slice. Its rows are salted by ``spread_by``
    to distribute them across tasks.
    """

    cuts: Sequence = ()
    condition: str | None = None
    spread_by: str | None = None

    @classmethod
    def of_hot_keys(
        cls, df: DataFrame, hot_keys: HotKeys, order_by: str, spread_by: str
    ) -> "Slicing":
        """Create a slicing that splits only hot keys, for skewed tables with many small groups and a few huge ones."""
        return (
            cls(
                estimate_boundaries(df.filter(hot_keys.is_hot), order_by),
                hot_keys.is_hot,
                spread_by,
            )
            if hot_keys.hashes
            else cls()
        )

    def with_cells(
        self, df: DataFrame, group_by: Sequence[str], order_by: str
    ) -> DataFrame:
        """Add ``_cell``, the window partition key made up of the row's group, slice and salt."""
        boundaries_sql = array_literal(self.cuts, dict(df.dtypes)[order_by])
        # Loop form of the search in with_slice_id. Unrolling would repeat thousands of literals and slow down planning.
        steps = array_literal(_binary_search_steps(len(self.cuts)), "int")
        slice_id = (
            f"aggregate({steps}, 0, (n, step) -> n + IF(get({boundaries_sql}, n + step - 1) <= _order, step, 0), "
            f"n -> 2 * n - IF(get({boundaries_sql}, n - 1) = _order, 1, 0))"
        )
        sliced_df = df.withColumn("_order", F.col(order_by))
        sliced_df = sliced_df.withColumn(
            "_slice", F.expr(f"IF({self.condition or 'true'}, {slice_id}, 0)")
        ).drop("_order")
        if not self.spread_by:
            return _with_partition_key(sliced_df, group_by)
        num_salts = task_slots(df.sparkSession)
        return _with_partition_key(
            sliced_df,
            group_by,
            f"IF(_slice % 2 = 1, pmod(hash({quoted(self.spread_by)}), {num_salts}), 0)",
        )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    *,
    at_most: Mapping[str, str] | None = None,
    at_least: Mapping[str, str] | None = None,
    overall: Mapping[str, str] | None = None,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add running totals of non-null columns within each group, sorted by a numeric, non-null ``order_by`` column.

    Each mapping goes from an output column to the column it sums: ``at_most`` over rows whose sort key is at most the
    current row's, ``at_least`` over rows whose key is at least the current row's, and ``overall`` over the whole group.

    The default ``slicing`` suits pre-aggregated input (one row per group and sort key). ``df`` is scanned repeatedly.
    """
    slicing = slicing or Slicing(estimate_boundaries(df, order_by))
    sum_specs = [
        (name, f"sum({quoted(column)})", direction)
        for direction, column_mapping in (
            ("ASC", at_most),
            ("DESC", at_least),
            (None, overall),
        )
        for name, column in (column_mapping or {}).items()
    ]

    def build_window_sql(
        partition_by: Sequence[str], sum_sql: str, direction: str | None
    ) -> str:
        order_clause = f"ORDER BY {quoted(order_by)} {direction}" if direction else ""
        return f"{sum_sql} OVER (PARTITION BY {', '.join(map(quoted, partition_by)) or 'true'} {order_clause})"

    if not slicing.cuts:
        return df.withColumns(
            {
                name: F.expr(build_window_sql(group_by, sum_sql, direction))
                for name, sum_sql, direction in sum_specs
            }
        )

    # Rows on a boundary all tie, so their offset includes the whole slice total and no local sum is added.
    on_boundary = "_cell.slice % 2 = 1"
    offset_exprs, total_exprs = [], {}
    for name, sum_sql, direction in sum_specs:
        local_sum = build_window_sql(["_cell"], sum_sql, direction)
        if direction is None:
            offset_exprs.append(
                f"sum({sum_sql}) OVER (PARTITION BY _cell.group) AS {quoted(name)}"
            )
            if slicing.condition:
                total_exprs[name] = F.expr(f"nvl({quoted(name)}, {local_sum})")
            continue
        window_prefix = f"PARTITION BY _cell.group ORDER BY _cell.slice {direction} RANGE BETWEEN UNBOUNDED PRECEDING AND"
        inclusive_sum, exclusive_sum = (
            f"sum({sum_sql}) OVER ({window_prefix} {end})"
            for end in ("CURRENT ROW", "1 PRECEDING")
        )
        offset_exprs.append(
            f"IF({on_boundary}, {inclusive_sum}, {exclusive_sum}) AS {quoted(name)}"
        )
        total_exprs[name] = F.expr(
            f"nvl({quoted(name)}, 0) + IF({on_boundary}, 0, {local_sum})"
        )

    sliced_df = slicing.with_cells(df, group_by, order_by)
    offsets = (
        sliced_df.filter(slicing.condition or "true")
        .groupBy("_cell")
        .agg(*map(F.expr, offset_exprs))
    )
    return (
        sliced_df.join(offsets, "_cell", "left").withColumns(total_exprs).drop("_cell")
    )


def with_row_number(
    df: DataFrame, name: str, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``, which must have no ties."""
    # Materialize the slices because Spark resamples the range boundaries each time the plan runs.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    sliced_df = _with_partition_key(partitioned_df, group_by)
    preceding_slices = "PARTITION BY _cell.group ORDER BY _cell.slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Only the first group in a slice can continue from the previous slice, so there is at most one offset per slice.
    offsets = (
        sliced_df.groupBy("_cell")
        .agg(F.expr(f"sum(count(*)) OVER ({preceding_slices}) AS _offset"))
        .dropna()
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_cell").orderBy(*order_by)
    )
    numbered_df = sliced_df.join(F.broadcast(offsets), "_cell", "left").withColumn(
        name, F.zeroifnull("_offset") + local_row_number
    )
    return numbered_df.drop("_cell", "_offset")


def _binary_search_steps(size: int) -> list[int]:
    return [1 << power for power in reversed(range(size.bit_length()))]


def _with_partition_key(
    sliced_df: DataFrame, group_by: Sequence[str], salt_sql: str = "0"
) -> DataFrame:
    """Add the ``_cell`` struct key, which makes joins null-safe and lets a window and a join share one shuffle."""
    group_fields = ", ".join(["0", *map(quoted, group_by)])
    partition_key = F.expr(
        f"struct(struct({group_fields}) AS group, _slice AS slice, {salt_sql} AS lane)"
    )
    return sliced_df.withColumn("_cell", partition_key).drop("_slice")
