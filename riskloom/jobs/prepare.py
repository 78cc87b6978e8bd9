"""Jobs that build the processed tables from raw CSV files."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import clean_rows, parse_dotted_addresses
from riskloom.operators.coercion import ValidationResult, validate_records
from riskloom.operators.features import build_feature_table
from riskloom.operators.geo import CountryIndex
from riskloom.operators.summaries import class_balance
from riskloom.schemas import (
    CARD_PAYMENTS_SCHEMA,
    LABEL,
    MODEL_INPUT_COLUMNS,
    PURCHASE_VALUE_TYPES,
)
from riskloom.sources.processed import ProcessedFolder
from riskloom.sources.raw_folder import RawFolder
from riskloom.workspace import run_in_parallel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationReport:
    """Input and output row counts, feature names and class distribution of a processed table."""

    rows_read: int
    rows_quarantined: int
    rows_kept: int
    feature_names: Sequence[str]
    class_shares: Mapping[int, float]


def prepare_purchases(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    *,
    strict: bool = False,
    multiline: bool = False,
    dotted_addresses: bool = False,
) -> PreparationReport:
    """Parse, clean and geolocate the raw purchases, add features and overwrite the processed table.

    Malformed records are quarantined, or fail the job in ``strict`` mode. Dotted-quad IP addresses are treated as
    missing unless ``dotted_addresses`` is set. For ``multiline``, see :class:`RawFolder`.
    """
    raw = RawFolder(spark, raw_dir, multiline)
    processed = ProcessedFolder(spark, processed_dir)

    def load_purchases() -> ValidationResult:
        records = raw.records("purchases")
        return validate_records(
            parse_dotted_addresses(records) if dotted_addresses else records,
            PURCHASE_VALUE_TYPES,
            strict,
        )

    def load_countries() -> CountryIndex:
        ip_ranges = raw.load("ranges", strict=strict)
        processed.quarantine("ranges", ip_ranges.quarantined)
        return CountryIndex.build(ip_ranges.accepted)

    purchases, countries = run_in_parallel(spark, [load_purchases, load_countries])
    processed.store("purchase", build_feature_table(purchases.accepted, countries))
    return _quarantine_and_report(processed, "purchase", "purchases", purchases)


def prepare_cards(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    *,
    strict: bool = False,
    multiline: bool = False,
) -> PreparationReport:
    """Parse and clean the raw card files, and overwrite the processed table."""
    cards = RawFolder(spark, raw_dir, multiline).load("cards", strict=strict)
    return store_clean_cards(cards, ProcessedFolder(spark, processed_dir))


def store_clean_cards(
    cards: ValidationResult, processed: ProcessedFolder
) -> PreparationReport:
    """Clean and write validated card records from any source, as :func:`prepare_cards` does after reading."""
    processed.store("card", clean_rows(cards.accepted.select(*CARD_PAYMENTS_SCHEMA)))
    return _quarantine_and_report(processed, "card", "cards", cards)


def derive_model_rows(raw: RawFolder, dataset: str) -> DataFrame:
    """Build a dataset's processed table directly from the raw files, without writing it."""
    if dataset == "purchase":
        return build_feature_table(
            raw.table("purchases"), CountryIndex.build(raw.table("ranges"))
        )
    return clean_rows(raw.table("cards"))


def _quarantine_and_report(
    processed: ProcessedFolder, dataset: str, source: str, records: ValidationResult
) -> PreparationReport:
    accepted_count, quarantined_count, class_stats = run_in_parallel(
        processed.spark,
        [
            records.accepted.count,
            lambda: processed.quarantine(source, records.quarantined).count(),
            lambda: sorted(
                class_balance(processed.read(dataset, {LABEL: "int"})).collect()
            ),
        ],
    )
    numeric_cols, categorical_cols = MODEL_INPUT_COLUMNS[dataset]
    report = PreparationReport(
        rows_read=accepted_count + quarantined_count,
        rows_quarantined=quarantined_count,
        rows_kept=sum(row.n for row in class_stats),
        feature_names=(*numeric_cols, *categorical_cols),
        class_shares={row[LABEL]: row.rate for row in class_stats},
    )
    log.info("Stored %s: %s", processed.path(dataset), report)
    return report
