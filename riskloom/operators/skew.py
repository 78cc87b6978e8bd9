"""Joins and per-key aggregations that handle data skew.

Hot keys are salted with a hash of another column, and each salt bucket (``lane``) is shuffled independently. Hot key
detection only affects how work is distributed, never the results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskloom.functions.draws import SEED
from riskloom.functions.sql_text import quoted
from riskloom.schemas import ROW_ID
from riskloom.workspace import materialize, task_slots

BROADCAST_BYTES = 128 * 2**20
# A key with fewer rows than this is cheap for a single task, however small the other tasks are.
HOT_KEY_ROWS = 20_000
SIGHTINGS_PER_HOT_KEY = 100

LANE = "_lane"


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a set of key columns, identified by hash."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    lanes: int

    @property
    def is_hot(self) -> str:
        """A SQL predicate matching rows with a hot key."""
        return f"{_key_hash(self.columns)} IN ({', '.join(f'{value}L' for value in self.hashes)})"

    def lane(self, spread_by: str) -> Column:
        """Return the row's salt: a hash bucket of ``spread_by`` for hot keys, otherwise 0."""
        return F.expr(
            f"IF({self.is_hot}, pmod(hash({quoted(spread_by)}), {self.lanes}), 0)"
        )

    def all_lanes(self) -> Column:
        """Return an array of all possible salt values for the row's key."""
        return F.expr(f"sequence(0, IF({self.is_hot}, {self.lanes - 1}, 0))")


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Estimate, in one pass over the key columns, which values of each key exceed a quarter of a task's rows.

    Each key has at most four such values per task, so all of them are collected to the driver.
    """
    num_salts = 4 * task_slots(df.sparkSession)
    if df.isStreaming:
        # A stream cannot be sampled up front; the micro-batch size bounds the rows per key.
        return [HotKeys(tuple(columns), (), num_salts) for columns in keys]
    sample_fraction = min(1.0, SIGHTINGS_PER_HOT_KEY / HOT_KEY_ROWS)
    # Add a constant as a sentinel key. Its single value sorts first and gives the total sample size.
    key_counts = (
        df.select(*{name for columns in keys for name in columns})
        .sample(sample_fraction, SEED)
        .selectExpr(
            f"posexplode(array({', '.join(map(_key_hash, keys))}, 0L)) AS (key_no, hash)"
        )
        .groupBy("key_no", "hash")
        .agg(F.count("*").alias("n"))
        .filter(f"n > {HOT_KEY_ROWS * sample_fraction}")
        .orderBy(F.desc("n"))
        .take(1 + len(keys) * num_salts)
    )
    hot_key_counts = [row for row in key_counts if row.n * num_salts > key_counts[0].n]
    return [
        HotKeys(
            tuple(columns),
            tuple(row.hash for row in hot_key_counts if row.key_no == key_index),
            num_salts,
        )
        for key_index, columns in enumerate(keys)
    ]


def with_key_totals(
    df: DataFrame,
    hot_keys: HotKeys,
    aggregates: Mapping[str, Column],
    spread_by: str = ROW_ID,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row, treating null as a regular key.

    Non-skewed keys use a single window. Hot keys are aggregated map-side instead, and the results (at most four
    rows per task) are broadcast. This rescans ``df``, or ``source`` if given, a cheaper way to read the same rows.
    """
    if not hot_keys.hashes:
        key_window = Window.partitionBy(*hot_keys.columns)
        return df.withColumns(
            {name: agg.over(key_window) for name, agg in aggregates.items()}
        )

    salted_window = Window.partitionBy(*hot_keys.columns, LANE)
    hot_totals = (
        (df if source is None else source)
        .filter(hot_keys.is_hot)
        .groupBy(F.struct(*hot_keys.columns).alias("_hot_key"))
        .agg(
            F.struct([agg.alias(name) for name, agg in aggregates.items()]).alias(
                "_hot"
            )
        )
    )
    is_hot = F.col("_hot").isNotNull()
    return (
        df.withColumn(LANE, hot_keys.lane(spread_by))
        .withColumns(
            {name: agg.over(salted_window) for name, agg in aggregates.items()}
        )
        .join(
            F.broadcast(hot_totals),
            F.struct(*hot_keys.columns) == F.col("_hot_key"),
            "left",
        )
        .withColumns(
            {
                name: F.when(is_hot, F.col("_hot")[name]).otherwise(F.col(name))
                for name in aggregates
            }
        )
        .drop(LANE, "_hot_key", "_hot")
    )


def fits_broadcast(size_in_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast threshold."""
    return size_in_bytes <= BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame as a hash table."""
    size_exprs = [
        f"16 + {_variable_bytes_sql(quoted(field.name), field.dataType)}"
        for field in df.schema
    ]
    return df.selectExpr(f"nvl(sum(32L + {' + '.join(size_exprs)}), 0)").first()[0]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    residual: Column | None = None,
    spread_by: str = ROW_ID,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per join key.

    A small lookup is broadcast; a large one uses :func:`salted_join`. Its size is estimated from the data unless the
    caller passes an upper bound as ``lookup_bytes``.
    """
    if lookup_bytes is None:
        lookup = materialize(lookup)
        lookup_bytes = estimate_size_bytes(lookup)
    if fits_broadcast(lookup_bytes):
        return _join_on(df, F.broadcast(lookup), keys, how, residual)
    return salted_join(df, lookup, keys, how, residual=residual, spread_by=spread_by)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    residual: Column | None = None,
    spread_by: str = ROW_ID,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``df`` to distribute them across tasks.

    The salt is a hash of ``spread_by``, a column of ``df`` that varies within a key. ``residual`` is an additional
    join condition.
    """
    (hot_keys,) = find_hot_keys(df, keys)
    if not hot_keys.hashes:
        return _join_on(df, lookup, keys, how, residual)
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            "Both sides of a salted join need the same key types, or their keys would hash differently."
        )
    salted_df = df.withColumn(LANE, hot_keys.lane(spread_by))
    replicated_lookup = lookup.withColumn(LANE, F.explode(hot_keys.all_lanes()))
    return _join_on(salted_df, replicated_lookup, [*keys, LANE], how, residual).drop(
        LANE
    )


def _variable_bytes_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression for a value's variable-length size in bytes, excluding its fixed-width slot."""
    if isinstance(kind, StringType | BinaryType):
        return f"nvl(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8",
                *(
                    f"8 + {_variable_bytes_sql(f'{expr}.{quoted(f.name)}', f.dataType)}"
                    for f in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        return f"nvl(aggregate({expr}, 8L, (total, x) -> total + 8 + {_variable_bytes_sql('x', kind.elementType)}), 0)"
    return "0"


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"


def _join_on(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    residual: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.expr(f"{quoted(key)} = {quoted(alias)}") for key, alias in key_aliases.items()
    ]
    if residual is not None:
        conditions.append(residual)
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
