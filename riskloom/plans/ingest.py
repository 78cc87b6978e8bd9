"""Raw data ingestion and export of processed tables for downstream jobs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.prepare import prepare_purchases, store_clean_cards
from riskloom.operators.coercion import ValidationResult, validate_records
from riskloom.plans.datasets import MODEL_DATASETS, export_raw_folder
from riskloom.schemas import (
    FEATURE_TABLE_SCHEMA,
    LABEL,
    PURCHASE_VALUE_TYPES,
    PURCHASES_SCHEMA,
    ROW_ID,
)
from riskloom.sources.csv_tables import read_csv, write_csv
from riskloom.sources.landing import check_files, load_lines
from riskloom.sources.processed import ProcessedFolder
from riskloom.sources.tables import read_table
from riskloom.workspace import run_in_parallel, scratch_folder

PRICE_COLUMNS = {"purchase": "purchase_value", "card": "amount"}


def purchase_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the purchase feed to its schema. Unparseable values become null; rows with invalid labels are quarantined."""
    return _quarantine_rejected(
        validate_records(
            read_table(spark, data_dir, "purchase_feed"), PURCHASE_VALUE_TYPES
        ),
        "purchases",
    )


def purchase_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw purchase files into one typed table, regardless of each file's column layout."""
    return _load_landed_dataset(spark, data_dir, "purchases")


def card_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw card files into one typed table, keeping duplicates and incomplete records."""
    return _load_landed_dataset(spark, data_dir, "cards")


def ip_range_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw IP ranges with numeric bounds. Unparseable bounds become null."""
    return _load_landed_dataset(spark, data_dir, "ranges").drop("file_name")


def raw_folder_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw file against the expected schema of its dataset."""
    return check_files(read_table(spark, data_dir, "csv_lines"))


def processed_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchases to CSV twice to simulate a rerun, then read them back as a downstream job would."""
    path = f"{scratch_folder(spark, 'hand-over')}/purchases"
    for _ in range(2):
        write_csv(read_table(spark, data_dir, "purchases"), path)
    return read_csv(spark, path, PURCHASES_SCHEMA)


def purchase_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on a CSV export of the purchase feed and return the stored feature table."""
    processed = ProcessedFolder(spark, scratch_folder(spark, "processed"))
    prepare_purchases(
        spark, export_raw_folder(spark, data_dir), processed.root, multiline=True
    )
    return processed.read("purchase", FEATURE_TABLE_SCHEMA)


def card_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the raw card files and return the cleaned table it stores."""
    processed = ProcessedFolder(spark, scratch_folder(spark, "processed"))
    store_clean_cards(
        load_lines(read_table(spark, data_dir, "csv_lines"), "cards"), processed
    )
    return processed.read("card").withColumnRenamed(ROW_ID, "line_id")


def features_load_or_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for each processed table, first built from raw data and then read from storage."""
    processed = ProcessedFolder(spark, scratch_folder(spark, "processed"))

    def load_with_totals(dataset: str) -> tuple[DataFrame, DataFrame]:
        origin = "stored" if processed.has(dataset) else "derived"
        df = processed.load_or_build(
            dataset, partial(MODEL_DATASETS[dataset], spark, data_dir)
        )
        totals = df.agg(
            F.count("*").alias("n"),
            F.count_if(F.col(LABEL) == 1).alias("frauds"),
            F.zeroifnull(F.sum(PRICE_COLUMNS[dataset])).alias("total_value"),
        )
        return df, totals.select(
            F.lit(dataset).alias("dataset"), F.lit(origin).alias("origin"), "*"
        )

    def compute_roundtrip_totals(dataset: str) -> DataFrame:
        df, derived_totals = load_with_totals(dataset)
        processed.store(dataset, df)
        _, stored_totals = load_with_totals(dataset)
        return derived_totals.unionByName(stored_totals)

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(
            spark, [partial(compute_roundtrip_totals, name) for name in MODEL_DATASETS]
        ),
    )


def _load_landed_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    records = load_lines(read_table(spark, data_dir, "csv_lines"), dataset)
    return _quarantine_rejected(records, dataset).withColumnRenamed(ROW_ID, "line_id")


def _quarantine_rejected(records: ValidationResult, source: str) -> DataFrame:
    spark = records.accepted.sparkSession
    ProcessedFolder(spark, scratch_folder(spark, "processed")).quarantine(
        source, records.quarantined
    )
    return records.accepted
