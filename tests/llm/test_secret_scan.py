"""All credentials in this module are fake test values."""

import hashlib
import random
import re
from collections import Counter

from riskloom.llm.queries import read_corpus_table, secret_spans
from riskloom.llm.secret_scan import find_secrets, mask_secrets, with_secrets
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

AWS_ACCESS_KEY = "AKIA" + "Q7ZP2M4XW9RT6BN3"
HIGH_ENTROPY_TOKEN = "q8Zk2LmX0vB7nT4cY1sW9eR3"
BASELINE_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def find_baseline_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in BASELINE_SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_regex_baseline(spark):
    parts = (
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "é🙂",
        "abcde",
        "0f" * 6,
        AWS_ACCESS_KEY[:-1],
        "7",
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [
        "token=token: abcdefgh",
        "a" * 23,
        "a" * 24,
        AWS_ACCESS_KEY + AWS_ACCESS_KEY,
        "secret=abcdef é " * 3_000,
    ]
    docs = documents(spark, enumerate(texts))
    for row in with_secrets(docs, find_secrets(docs)).collect():
        assert [
            (s.kind, s.start, s.end) for s in row.secrets if s.kind != "opaque"
        ] == find_baseline_spans(row.text)


def test_masking_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    masked_by_text = {
        f'é🙂 token = "{"0f1e" * 7}" ü {AWS_ACCESS_KEY}': 'é🙂 token = "<SECRET>" ü <SECRET>',
        f"{AWS_ACCESS_KEY} secret=x.{'0f1e' * 7}.{AWS_ACCESS_KEY}.tail, token=changeme!": "<SECRET> secret=<SECRET>, token=<EXAMPLE>!",
        "token=short and http://example.com/": "token=short and http://example.com/",
    }
    rows = [
        *make_edge_case_rows(),
        *((doc_id, text) for text in masked_by_text for doc_id in (None, 1, 1)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = mask_secrets(docs, find_secrets(docs))
    assert result.columns == docs.columns
    collected = result.collect()
    assert Counter(row[:2] for row in collected) == Counter(
        (row[0], masked_by_text.get(row[1], row[1])) for row in rows
    )
    assert_conflicting_columns_preserved(collected)


def test_empty_input_returns_no_secrets(spark):
    docs = documents(spark, [])
    assert with_secrets(docs, find_secrets(docs)).collect() == []


def test_query_hashes_baseline_spans_without_python_udfs(spark, small_dir):
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = secret_spans(spark, small_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_baseline_spans(texts[row.doc_id], whole_matches=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind, *_ in BASELINE_SECRET_PATTERNS
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        f'é🙂 Token = "{AWS_ACCESS_KEY}"': "assign:3:32,access:12:32",
        f"{AWS_ACCESS_KEY}TOKEN=abcdef token=short": "access:0:25,assign:20:32",
    }
    documents(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(expected.values())
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(row.spans.encode()).hexdigest() for row in rows
    ]
