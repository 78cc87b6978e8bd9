"""Type coercion and validation of raw records: lenient for values, strict for the label."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import cells
from riskloom.schemas import LABEL, ROW_ID, ColumnTypes
from riskloom.workspace import materialize

BAD_LABEL = "bad_label"
MALFORMED = "malformed"

QUARANTINE_SCHEMA = {
    ROW_ID: "bigint",
    "file_name": "string",
    "reason": "string",
    "record": "string",
}

_CELL_PARSERS = {
    "string": cells.text,
    "double": cells.number,
    "bigint": cells.integer,
    "timestamp_ntz": cells.timestamp,
}


class RejectedRecordError(ValueError):
    """Raised in strict mode for a record that would otherwise be quarantined."""


@dataclass(frozen=True)
class ValidationResult:
    """Accepted typed rows, and quarantined records with their rejection reason (see ``QUARANTINE_SCHEMA``)."""

    accepted: DataFrame
    quarantined: DataFrame


def coerce_types(df: DataFrame, types: ColumnTypes) -> DataFrame:
    """Cast the listed columns, whether strings or already typed, skipping any that are not in ``df``.

    Missing and unparseable values become null, as do labels other than 0 or 1.
    """
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: _cast_column(name, source_types[name], dtype)
            for name, dtype in types.items()
            if name in source_types
        }
    )


def validate_records(
    records: DataFrame, types: ColumnTypes, strict: bool = False
) -> ValidationResult:
    """Cast raw records once and quarantine those with an invalid label; with ``strict``, raise on any rejected record.

    ``records`` must have a ``row_id``. A reader may also supply ``file_name``, the original ``record`` text, and a
    ``reason`` if it has already rejected the record.
    """
    source_types = dict(records.dtypes)
    defaults = {
        "file_name": F.lit(None).cast("string"),
        "reason": F.lit(None).cast("string"),
        "record": F.to_json(F.struct([name for name in types if name in source_types])),
    }
    metadata = {
        name: F.col(name) if name in source_types else default
        for name, default in defaults.items()
    }
    if LABEL in types and LABEL in source_types:
        has_bad_label = _cast_column(LABEL, source_types[LABEL], types[LABEL]).isNull()
        metadata["reason"] = F.coalesce(
            metadata["reason"], F.when(has_bad_label, BAD_LABEL)
        )
    metadata["record"] = F.when(metadata["reason"].isNotNull(), metadata["record"])

    typed_df = materialize(coerce_types(records.withColumns(metadata), types))
    quarantined_df = typed_df.filter(F.col("reason").isNotNull()).select(
        *QUARANTINE_SCHEMA
    )
    if strict and (rejected := quarantined_df.orderBy(ROW_ID).first()):
        raise RejectedRecordError(
            f"Record {rejected[ROW_ID]} is rejected as {rejected.reason}: {rejected.record}"
        )
    output_columns = [
        name for name in records.columns if name not in ("reason", "record")
    ]
    return ValidationResult(
        typed_df.filter(F.col("reason").isNull()).select(output_columns), quarantined_df
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if name == LABEL:
        return cells.to_binary_label(
            cells.number(name)
            if source_type == "string"
            else F.col(name).cast("double")
        )
    if source_type == "string":
        return _CELL_PARSERS[target_type](name)
    value = (
        cells.nan_to_null(name) if source_type in ("float", "double") else F.col(name)
    )
    return value.try_cast(target_type)
