"""Ingestion of raw files into typed tables, with every data line either loaded or quarantined."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.coercion import ValidationResult
from riskloom.operators.skew import join_lookup
from riskloom.schemas import ROW_ID
from riskloom.sources.landing import LAYOUTS, load_lines
from riskloom.sources.raw_folder import RawFolder
from riskloom.sources.tables import write_table
from riskloom.workspace import run_in_parallel, materialize


def ingest_raw_folder(
    spark: SparkSession, raw_dir: str, output_dir: str
) -> dict[str, ValidationResult]:
    """Overwrite each dataset's typed table and quarantine table, and return the written tables.

    Every row includes its source ``file_name`` and 1-based ``line_no``. No cleaning is applied.
    """

    def ingest_dataset(dataset: str) -> ValidationResult:
        lines = RawFolder(spark, raw_dir).lines(dataset)
        file_offsets = materialize(
            lines.groupBy("file_name").agg(F.min("line_id").alias("first_id"))
        )

        def write_rows(df: DataFrame, path: str) -> DataFrame:
            numbered = join_lookup(df, file_offsets, ["file_name"])
            numbered = numbered.withColumn(
                "line_no", F.expr(f"{ROW_ID} - first_id + 1")
            )
            return write_table(numbered.drop("first_id"), f"{output_dir}/{path}")

        records = load_lines(lines, dataset)
        return ValidationResult(
            write_rows(records.accepted, dataset),
            write_rows(records.quarantined, f"quarantine/{dataset}"),
        )

    return dict(
        zip(
            LAYOUTS,
            run_in_parallel(
                spark, [partial(ingest_dataset, dataset) for dataset in LAYOUTS]
            ),
            strict=True,
        )
    )


def build_ingest_audit(results: dict[str, ValidationResult]) -> DataFrame:
    """Build an audit table with each data line's load status (``fate``) and reconciliation metrics for loaded rows."""
    audit_dfs = []
    for dataset, result in results.items():
        schema = LAYOUTS[dataset].types
        lineage_cols = F.lit(dataset).alias("dataset"), "file_name", "line_no"
        string_cols, double_cols = (
            [name for name in schema if schema[name] == dtype]
            for dtype in ("string", "double")
        )
        loaded = result.accepted.select(
            *lineage_cols,
            F.lit("loaded").alias("fate"),
            sum(F.col(name).isNull().cast("int") for name in schema).alias(
                "null_cells"
            ),
            F.length(F.concat_ws("", *string_cols)).alias("text_length"),
            F.greatest(*double_cols).alias("largest_number"),
        )
        audit_dfs += [
            loaded,
            result.quarantined.select(*lineage_cols, F.col("reason").alias("fate")),
        ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), audit_dfs
    )
