"""Queries that run each corpus operator on a directory of Parquet tables and return the columns needed for auditing.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Output files are written
to a new directory under ``spark.checkpoint.dir`` that lasts until the application ends. Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import with_benchmark_matches
from riskloom.llm.embedding_dedup import find_near_duplicates
from riskloom.llm.language import LanguageModel
from riskloom.llm.packing import tokenize_and_split, pack_pieces
from riskloom.llm.secret_scan import DETECTORS, MASKS, find_secrets, with_secrets
from riskloom.llm.simhash import group_near_duplicates
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.toxicity import ToxicityModel
from riskloom.llm.url_filter import RULE_SCHEMA, apply_url_rules
from riskloom.llm.vocabulary import UINT32, Vocabulary
from riskloom.llm.warc import read_archives, resolve_revisits, write_archives
from riskloom.sources.tables import create_local_dataframe, table_path
from riskloom.workspace import materialize, scratch_folder

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_SPAN_FIELDS = ("match_start", "kind_no", "kind", "end")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def load_packing_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None, dtype: str | None = None
) -> Vocabulary:
    """Load the vocabulary used for sequence packing, with id 1 as the end-of-document token."""
    return Vocabulary.load(
        spark,
        _tokenizer_path(tokenizer_dir, "word_bpe_49k.json"),
        end_id=1,
        dtype=dtype,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts by kind and verdict.

    ``base_sha256`` hashes only the spans determined by pattern matching alone, so it is independent of other documents.
    A span covers the full match, so an assignment's span starts at the variable name.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    base_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.struct(
                *(secret[field].alias(field) for field in _SPAN_FIELDS)
            ),
        )
        texts = F.transform(
            F.sort_array(spans),
            lambda span: F.concat_ws(":", span.kind, span.match_start, span.end),
        )
        return F.array_join(texts, ",")

    return with_secrets(documents, find_secrets(documents)).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_secrets("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in MASKS
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the ``URL_RULES`` entry that determines it. Unmatched pages are allowed."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one fifth of the labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = ToxicityModel.fit(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = LanguageModel.fit(documents.filter(~held_out))
    return model.identify(documents).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return one record each, resolving revisits to their responses."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    records = materialize(records.drop("payload", "file", "url", "date"))
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "digest_matches"]
    ).selectExpr(
        "page_id",
        "nvl(original.payload_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "nvl(original.digest_matches, digest_matches) AS digest_matches",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its links at a cosine of 0.9 or more and its group, with the audited recall of the links."""
    result = find_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
    return result.groups.withColumn("audited_recall", F.lit(result.recall))


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's offset and checksum after a round trip through flat token files. The end token is id 0."""
    vocabulary = Vocabulary.load(
        spark, _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=0
    )
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, output_dir
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, along with the matched benchmark items and their positions."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_matches(documents, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "CAST(size(matches) AS BIGINT) AS n_items",
        "array_join(transform(matches, m -> concat_ws(':', m.item_id, m.start, m.end, m.edits)), ',') AS matches",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its position in a 2,048-token sequence."""
    vocabulary = load_packing_vocabulary(spark, tokenizer_dir, UINT32)
    pieces = tokenize_and_split(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document belongs to the given fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
