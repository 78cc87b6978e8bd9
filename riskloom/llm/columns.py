"""Helpers for adding result columns to DataFrames with arbitrary column names and null or duplicate IDs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted
from riskloom.llm.kernels.texts import SLICE_BYTES, iter_text_slices
from riskloom.operators.skew import fits_broadcast, join_lookup, estimate_size_bytes
from riskloom.workspace import materialize

TEXT_BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents, a batch and its copies use hundreds of megabytes of off-heap
    memory per task. The setting is read at execution time, so it is left in place; it does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, TEXT_BATCH_BYTES)


def sanitize_text(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(quoted(col_name)).cast("string"), F.lit(""))
    )


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash to distinguish documents with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it, even inside array functions."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, texts: Column
) -> Column:
    """Apply ``func`` to a non-null text column in slices of about a megabyte, never splitting a text."""
    configure_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch[text_slice])
                for text_slice in iter_text_slices(batch, SLICE_BYTES)
            ]
        )

    # The UDF is deterministic, but marking it otherwise stops a filter on its result from evaluating it twice.
    return apply_in_slices.asNondeterministic()(texts)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_column_name(df, "record")
    tmp_df = df.withColumn(name, struct_col)
    return tmp_df.withColumns(
        {field: F.col(name)[field] for field in tmp_df.schema[name].dataType.names}
    ).drop(name)


def look_up(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    spread_by: Column | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` on its first column, which must be unique, and add its remaining columns.

    The lookup table is materialized, and broadcast if its estimated size is small. Otherwise, ``spread_by`` salts
    skewed keys across many tasks. It is not needed for keys that are unique apart from duplicate rows.
    """
    value_cols = lookup_df.columns[1:]
    passthrough_cols = {
        f"_{i}": name
        for i, name in enumerate(df.columns)
        if name.lower() not in value_cols
    }
    salt = F.lit(0) if spread_by is None else spread_by
    keyed_df = df.select("*", join_key, salt).toDF(
        *(f"_{i}" for i in range(len(df.columns))), "_key", "_spread"
    )
    lookup_df = materialize(lookup_df.toDF("_key", *value_cols))
    lookup_bytes = estimate_size_bytes(lookup_df)
    if spread_by is None and not fits_broadcast(lookup_bytes):
        joined_df = keyed_df.join(lookup_df, "_key", "left")
    else:
        joined_df = join_lookup(
            keyed_df,
            lookup_df,
            ["_key"],
            "left",
            spread_by="_spread",
            lookup_bytes=lookup_bytes,
        )
    return joined_df.select(
        *(F.col(tmp_name).alias(name) for tmp_name, name in passthrough_cols.items()),
        *value_cols,
    )
