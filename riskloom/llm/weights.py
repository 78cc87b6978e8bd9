"""Save and load classifier weights as a Parquet table, so later jobs can score without retraining."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession

from riskloom.schemas import to_ddl
from riskloom.sources.files import is_write_complete
from riskloom.sources.tables import collect_bounded, create_local_dataframe, write_table

MAX_ARRAYS = 100

_WEIGHTS_SCHEMA = {
    "model": "string",
    "place": "int",
    "dtype": "string",
    "shape": "array<int>",
    "data": "binary",
}


def save_weights(
    spark: SparkSession, model_type: str, arrays: Sequence[np.ndarray], path: str
) -> None:
    """Save the arrays losslessly, one per row and tagged with ``model_type``, overwriting any previous version."""
    records = [
        (model_type, index, array.dtype.str, list(array.shape), array.tobytes())
        for index, array in enumerate(arrays)
    ]
    write_table(
        create_local_dataframe(spark, records, _WEIGHTS_SCHEMA).coalesce(1), path
    )


def load_weights(spark: SparkSession, model_type: str, path: str) -> list[np.ndarray]:
    """Load the arrays in their saved order. Raises if the table is incomplete or holds a different model type."""
    if not is_write_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no complete model.")
    rows = collect_bounded(
        spark.read.schema(to_ddl(_WEIGHTS_SCHEMA)).parquet(path), MAX_ARRAYS, "arrays"
    )
    if {row.model for row in rows} != {model_type}:
        raise ValueError(f"{path} holds no {model_type} model.")
    return [
        np.frombuffer(row.data, row.dtype).reshape(row.shape)
        for row in sorted(rows, key=lambda row: row.place)
    ]
