import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from riskloom.llm.kernels.warc_records import (
    GZIP_MAGIC,
    ArchiveReader,
    member_to_record,
    write_member,
)
from riskloom.llm.queries import archived_pages, read_corpus_table
from riskloom.llm.warc import read_archives, write_archives
from tests.helpers import assert_same_rows, table
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_member(page_id: int, payload: bytes) -> bytes:
    return write_member(
        page_id, "http://a.test/", payload, None, "2025-01-01T00:00:00Z"
    )


def read_in_ranges(data: bytes, split_size: int) -> list[dict]:
    ranges = (
        (start, min(start + split_size, len(data)))
        for start in range(0, len(data), split_size)
    )
    return [
        member_to_record(member)
        for bounds in ranges
        for member in ArchiveReader(pa.BufferReader(data)).members(*bounds)
    ]


def test_reads_each_record_once_for_any_split_size():
    data = b"".join(
        make_warc_member(n, generate_text(n * 5, n).encode()) for n in range(6)
    )
    for split_size in (1, 2, 3, 50, 333, len(data)):
        assert [
            record["page_id"] for record in read_in_ranges(data, split_size)
        ] == list(range(6))


@pytest.mark.parametrize("size", [3_001, 50_000, 10**9])
def test_nested_archives_and_gzip_magic_in_payloads_are_not_parsed_as_records(size):
    rng = random.Random(4)
    nested_archive = b"".join(
        make_warc_member(-n, rng.randbytes(3_000)) for n in range(1, 80)
    )
    payloads = [
        b"first",
        nested_archive,
        rng.randbytes(9_000) + GZIP_MAGIC + gzip.compress(rng.randbytes(9_000)),
        nested_archive,
    ]
    records = (
        gzip.decompress(make_warc_member(n, payload))
        for n, payload in enumerate(payloads)
    )
    data = b"".join(gzip.compress(record, compresslevel=0) for record in records)
    assert data.count(GZIP_MAGIC) > 100
    assert [record["payload"] for record in read_in_ranges(data, size)] == payloads


def test_reports_corrupt_records_without_losing_valid_records(spark, tmp_path):
    rng = random.Random(5)
    members = [make_warc_member(n, rng.randbytes(9_000)) for n in range(30)]
    # Simulate corruption: overwrite the middle of one record and truncate the last record.
    members[12] = members[12][:4_000] + b"\x00" * 10 + members[12][4_010:]
    data = b"".join(members)[:-5]
    for split_size in (7_000, 100_000, len(data)):
        assert [record["page_id"] for record in read_in_ranges(data, split_size)] == [
            *range(12),
            None,
            *range(13, 29),
            None,
        ]

    (tmp_path / "with space.warc.gz").write_bytes(data)
    assert (
        read_archives(spark, str(tmp_path), 50_000, strict=False)
        .filter("record_type = 'damaged'")
        .count()
        == 2
    )
    with pytest.raises(Exception, match="holds no record"):
        read_archives(spark, str(tmp_path), 50_000).collect()


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
    )
    write_archives(pages, str(tmp_path), least_revisit_bytes=4)
    assert [
        row.page_id
        for row in read_archives(spark, str(tmp_path)).collect()
        if row.refers_to
    ] == [4]
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_query_round_trips_all_sample_pages(spark, small_dir):
    pages = sorted(read_corpus_table(spark, small_dir, "pages").collect())
    first_id_by_html = {}
    expected = []
    for page in pages:
        payload = page.html.encode()
        original_id = first_id_by_html.get(page.html)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (page.page_id, len(payload), digest, record_type, original_id, True)
        )
        first_id_by_html.setdefault(page.html, page.page_id)
    assert_same_rows(archived_pages(spark, small_dir).collect(), expected)
