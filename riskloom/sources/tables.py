"""Utilities for Parquet tables and for small tables of fitted parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schemas import TABLE_SCHEMAS, ColumnTypes, to_ddl
from riskloom.sources import files


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` within a data folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a data folder using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(folder, name)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any previous version, and return the written table."""
    files.require_safe_overwrite(rows.sparkSession, path, partition_by=partition_by)
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def invalidate_table(spark: SparkSession, path: str, column_types: ColumnTypes) -> None:
    """Truncate a table that marks other outputs as valid. Call this before rewriting those outputs."""
    if files.exists(spark, path):
        write_table(create_local_dataframe(spark, [], column_types), path)


def read_single_row(
    spark: SparkSession, path: str, column_types: ColumnTypes
) -> Row | None:
    """Return the row of a single-row table, or None if the table is missing, partially written or invalidated."""
    return (
        spark.read.schema(to_ddl(column_types)).parquet(path).first()
        if files.is_write_complete(spark, path)
        else None
    )


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], column_types: ColumnTypes
) -> DataFrame:
    """Create a small DataFrame from Python records via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(to_ddl(column_types))
    record_dicts = [dict(zip(column_types, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a parameter table to the driver. Raise ``ValueError`` if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"There are more than {limit:,} {description}, too many to hold in a model."
        )
    return collected


def require_columns(
    rows: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise ``ValueError`` listing any of ``required_cols`` that are missing from ``rows``."""
    existing_cols = set(rows.columns)
    missing_cols = [
        name for name in dict.fromkeys(required_cols) if name not in existing_cols
    ]
    if missing_cols:
        raise ValueError(f"{description} lacks the columns {', '.join(missing_cols)}.")
