"""Helpers for building small test corpora. All words, insults and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta", "ri", "po", "se", "va", "du", "he", "jo"),
    "bb": (
        "sch",
        "ürz",
        "eng",
        "pf",
        "ach",
        "öl",
        "tz",
        "ung",
        "ich",
        "ßen",
        "ck",
        "wä",
    ),
    "cc": ("да", "ни", "ко", "ст", "ов", "ры", "ль", "щу", "же", "мя", "бе", "го"),
}
# Names that the operators use for output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_key",
        "_spread",
        "_0",
        "_lane",
        "_lookup__key",
        "record",
        "prediction",
        "secrets",
        "matches",
        "stays",
        "rank",
    ),
    *(
        "document",
        "fingerprint",
        "count",
        "label",
        "place",
        "group",
        "piece",
        "node",
        "start",
        "Score",
        "a.b c",
    ),
)


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("aa", "site")[len(row) - 2 :]) for row in rows]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column; empty, non-alphabetic and very long texts; and a duplicate row and ID."""
    return [
        (9001, None, "aa", "site"),
        (9002, "", "aa", "site"),
        (9003, " \t\n 12 -- 34 ", "aa", "site"),
        (None, generate_text(30, 9004), "aa", "site"),
        (None, None, None, None),
        (9005, generate_text(30, 9005), None, None),
        (9006, generate_text(70_000, 9006), "aa", "site"),
        (9007, generate_text(30, 9007), "aa", "site"),
        (9007, generate_text(30, 9007), "aa", "site"),
        (9007, generate_text(30, 9008) + " 🙂 İ\x00", "aa", "site"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def assert_conflicting_columns_preserved(
    rows: Sequence, replaced: Sequence[str] = ()
) -> None:
    assert rows
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced
    } == {"mine"}


def connected_components(adjacency: np.ndarray) -> list[int]:
    """Return the smallest node index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = np.minimum(next_roots, roots)
    return roots.tolist()
