"""Write pages to WARC files, and read WARC files of any size in parallel without an index."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.columns import look_up, sanitize_text
from riskloom.llm.kernels.storage import open_file, published
from riskloom.llm.kernels.texts import iter_text_slices
from riskloom.llm.kernels.warc_records import (
    ArchiveReader,
    member_to_record,
    write_member,
)
from riskloom.sources.files import ensure_empty_folder
from riskloom.sources.tables import write_table
from riskloom.workspace import task_slots

SPLIT_BYTES = 4 * 2**20
RECORD_SCHEMA = (
    "file string, offset bigint, stored_bytes bigint, record_type string, record_id string, refers_to string, "
    "page_id bigint, url string, date string, payload_digest string, digest_matches boolean, payload binary"
)

_BATCH_BYTES = 4 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    timestamp: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to an empty folder.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: rows with the smallest id, including duplicate rows,
    become response records and the rest become revisit records. Null ids sort last; if a payload has only null ids, all
    its records are responses. Null html becomes an empty payload, null ids and URLs are omitted from the headers, and
    spaces and control characters in URLs are percent-encoded. Records are dated ``timestamp``, which defaults to now.

    Only hashes are shuffled to find duplicates. Each task writes one file. The ``manifest`` listing the files is
    written last and returned.
    """
    folder = ensure_empty_folder(pages.sparkSession, folder)
    date = f"{(timestamp or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 payload digest in the headers is vulnerable to collision attacks.
    payload_hash = F.unhex(F.sha2("payload", 256))
    originals = (
        records.where(F.length("payload") >= least_revisit_bytes)
        .groupBy(payload_hash)
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = look_up(records, payload_hash, originals, spread_by=F.col("page_id"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for span in iter_text_slices(batch["payload"])
            for row in batch[span].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        size = 0
        with published(f"{folder}/{filename}") as file:
            for row in chain([first_row], rows):
                count, size = count + 1, size + file.write(
                    write_member(**row, date=date)
                )
        yield pa.RecordBatch.from_pylist(
            [{"file": filename, "records": count, "stored_bytes": size}]
        )

    manifest = records.withColumn(
        "original", F.nullif("original", "page_id")
    ).mapInArrow(write_partition, "file string, records bigint, stored_bytes bigint")
    return write_table(manifest, f"{folder}/manifest")


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path``, returning one ``RECORD_SCHEMA`` row per record.

    Files are divided into splits of ``split_bytes``. Each task scans its split for the gzip magic bytes, accepts a
    candidate that decodes to WARC headers, and fully reads every record that starts within the split. The result is
    independent of split boundaries. ``payload`` is the body of an HTTP message, or the whole block for other records.

    Corrupt byte ranges raise an error in ``strict`` mode; otherwise they are returned as rows of type ``damaged``.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            rows, buffered_bytes = [], 0
            with open_file(split["path"]) as file:
                for member in ArchiveReader(file).members(split["start"], split["end"]):
                    if strict and not member.headers:
                        raise ValueError(
                            f"{split['path']} holds no record from byte {member.start} to {member.end}."
                        )
                    rows.append({"file": split["path"], **member_to_record(member)})
                    if (
                        buffered_bytes := buffered_bytes + len(member.block)
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    return (
        files.where("length > 0")
        .select("path", "length", F.explode(split_offsets).alias("start"))
        .select(
            "path",
            "start",
            F.least(F.col("start") + split_bytes, "length").alias("end"),
        )
        .repartition(task_slots(spark))
        .mapInArrow(read_splits, RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response a revisit refers to, or null for other records.

    ``records`` is scanned more than once. Skewed keys, such as a page referenced by a third of all records, are salted
    across many tasks.
    """
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = (
        records.where("record_type = 'response'")
        .join(referenced_ids, "record_id", "semi")
        .groupBy("record_id")
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    # Non-revisit records have a null join key, which must also be salted or they would all go to a single task.
    return look_up(records, F.col("refers_to"), originals, spread_by=F.col("record_id"))
