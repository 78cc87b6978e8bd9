"""Detect credentials in text and use ownership counts to distinguish live secrets from widely copied examples.

Only built-in Spark functions are used. The scan emits each candidate's position and SHA-256 hash rather than its
value, so no credential is ever shuffled or stored.
"""

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    evaluate_once,
    document_key,
    look_up,
    unique_column_name,
    sanitize_text,
)
from riskloom.workspace import materialize

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5
MASKS = {"live": "<SECRET>", "shared": "<SECRET>", "example": "<EXAMPLE>"}


@dataclass(frozen=True)
class Detector:
    """A regex detection rule for one kind of secret.

    The candidate is the capture ``group`` that ends each leftmost match of ``pattern``, if it has at least
    ``least_length`` characters. ``tentative`` kinds are reported only if they look random and are classified as live.
    """

    kind: str
    pattern: str
    least_length: int
    group: int = 0
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", 20),
    Detector("hex", "[0-9a-f]{24,}", 24),
    Detector("opaque", r"[\w-]{24,}", 24, tentative=True),
)

# The JVM matches an enumerated character class with one table lookup, whereas ranges are tested sequentially.
_KEY_CHARS = f"{string.ascii_letters}{string.digits}_-"
# Much cheaper prefilters: every candidate contains either an assigned value or 20 consecutive key characters.
# The second pattern skips shorter runs entirely instead of retrying at each position.
_PREFILTER_PATTERNS = (
    r"""[:=] *["']?[\w+/.=-]{6}""",
    rf"\A(?:[{_KEY_CHARS}]{{0,19}}+[^{_KEY_CHARS}])*+[{_KEY_CHARS}]{{20}}",
)
_PLACEHOLDER_PATTERN = r"(?i)example|changeme|placeholder|your_|(.)\1{7}"


def find_secrets(
    documents: DataFrame,
    repository: Column | None = None,
    owner: Column | None = None,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return one row per secret in each document's ``text``, with corpus-wide owner and repository counts.

    ``repository`` defaults to the ``source`` column and ``owner`` to the part of the repository before the first slash.
    Null counts as a distinct repository or owner. The ``verdict`` is

    - ``example`` if the value occurs under at least ``example_owners`` owners and ``example_repositories``
      repositories, or is an obvious placeholder,
    - otherwise ``live`` if it has a single owner, regardless of the number of documents and repositories,
    - otherwise ``shared``.

    ``document`` contains the ``doc_id``. The value's ``start`` and exclusive ``end`` are 0-based code point offsets, as
    is ``match_start``, which includes the variable name in an assignment. Null and empty texts yield no secrets.
    Duplicate rows yield duplicate findings but do not affect the counts.
    """
    repository = F.col("source") if repository is None else repository
    owner = (
        F.substring_index(repository.cast("string"), "/", 1) if owner is None else owner
    )
    matches = evaluate_once(
        sanitize_text(),
        lambda text: F.concat(
            *(_extract_candidates(text, detector) for detector in DETECTORS)
        ),
    )
    candidates = materialize(
        documents.filter(_may_contain_secret()).select(
            document_key().alias("document"),
            repository.alias("repository"),
            owner.alias("owner"),
            F.inline(matches),
        )
    )
    # Each step aggregates map-side, so a hot key (e.g. an example in a third of the corpus) never overloads one task.
    ownership = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = F.when(is_example | F.col("placeholder"), "example").when(
        F.col("owners") == 1, "live"
    )
    return (
        look_up(candidates, F.col("digest"), ownership, spread_by=F.col("document"))
        .withColumn("verdict", verdict.otherwise("shared"))
        .filter("verdict = 'live' OR NOT tentative")
        .drop("placeholder", "tentative")
    )


def with_secrets(
    documents: DataFrame, findings: DataFrame, output_column: str = "secrets"
) -> DataFrame:
    """Add an array column of each document's ``findings``, sorted by start offset and then by ``DETECTORS`` order."""
    detector_rank = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    ).alias("kind_no")
    offset_columns = "end", "byte_start", "byte_end"
    secret = F.struct(
        "start",
        detector_rank,
        "kind",
        *offset_columns,
        "verdict",
        "owners",
        "repositories",
        "match_start",
    )
    secrets_by_doc = findings.groupBy("document").agg(
        F.sort_array(F.collect_set(secret)).alias(output_column)
    )
    return look_up(documents, document_key(), secrets_by_doc).withColumn(
        output_column, F.coalesce(output_column, F.array())
    )


def mask_secrets(
    documents: DataFrame,
    findings: DataFrame,
    refreshed: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Replace the ``findings`` in each ``text`` with their verdict's mask. Overlapping findings share the first mask.

    ``refreshed`` maps columns derived from the text, such as its length, to expressions that recompute them for masked
    rows. Documents without a candidate are neither modified nor shuffled.
    """
    secrets_column = unique_column_name(documents, "secrets")
    secrets = F.col(secrets_column)
    masks = F.create_map(*(F.lit(value) for entry in MASKS.items() for value in entry))

    def mask_segment(data: Column, offset: Column, secret: Column) -> Column:
        prefix = F.substr(
            data, offset + 1, F.coalesce(secret.byte_start, F.length(data)) - offset
        ).cast("string")
        return F.concat_ws(
            "", prefix, F.when(secret.byte_start >= offset, masks[secret.verdict])
        )

    segment_offsets = _prefix_scan(F.array_prepend(secrets.byte_end, 0), F.greatest)
    segments = evaluate_once(
        sanitize_text().cast("binary"),
        lambda data: F.zip_with(
            segment_offsets,
            secrets,
            lambda offset, secret: mask_segment(data, offset, secret),
        ),
    )
    candidate_docs = with_secrets(
        documents.filter(_may_contain_secret()), findings, secrets_column
    )
    for column, value in {
        "text": F.array_join(segments, ""),
        **(refreshed or {}),
    }.items():
        candidate_docs = candidate_docs.withColumn(
            column, F.when(F.size(secrets) > 0, value).otherwise(F.col(column))
        )
    return documents.filter(~_may_contain_secret()).union(
        candidate_docs.drop(secrets_column)
    )


def _may_contain_secret() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    passes_prefilter = text.rlike(_PREFILTER_PATTERNS[0]) | text.rlike(
        _PREFILTER_PATTERNS[1]
    )
    return passes_prefilter & text.rlike(
        "|".join(detector.pattern for detector in DETECTORS)
    )


def _extract_candidates(text: Column, detector: Detector) -> Column:
    """Extract one detector's candidates. Offsets are cumulative lengths of the matches and the gaps preceding them."""

    def make_offset(num_chars: Column, num_bytes: Column) -> Column:
        return F.struct(num_chars.alias("characters"), num_bytes.alias("octets"))

    def build_candidate(match: Column, end: Column) -> Column:
        value = match.value
        is_valid = F.length(value) >= detector.least_length
        if detector.tentative:
            # Random strings switch between lower case, upper case and digits far more often than identifiers do.
            num_runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+"))
            is_valid &= (
                (2 * num_runs >= F.length(value))
                & value.rlike("[A-Z]")
                & value.rlike("[a-z]")
            )
        candidate = F.struct(
            F.lit(detector.kind).alias("kind"),
            (end.characters - F.length(value)).alias("start"),
            end.characters.alias("end"),
            (end.octets - F.octet_length(value)).alias("byte_start"),
            end.octets.alias("byte_end"),
            F.sha2(value, 256).alias("digest"),
            (end.characters - F.length(match.whole)).alias("match_start"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("placeholder"),
            F.lit(detector.tentative).alias("tentative"),
        )
        return F.when(is_valid, candidate)

    def offset_delta(gap: Column, match: Column) -> Column:
        return make_offset(
            F.length(gap) + F.length(match), F.octet_length(gap) + F.octet_length(match)
        )

    def add_offsets(left: Column, right: Column) -> Column:
        return make_offset(
            left.characters + right.characters, left.octets + right.octets
        )

    def with_value(match: Column) -> Column:
        return F.struct(
            match.alias("whole"),
            F.regexp_extract(match, detector.pattern, detector.group).alias("value"),
        )

    def build_candidates(matches: Column) -> Column:
        end_offsets = _prefix_scan(
            F.zip_with(F.split(text, detector.pattern), matches, offset_delta),
            add_offsets,
        )
        return F.array_compact(
            F.zip_with(F.transform(matches, with_value), end_offsets, build_candidate)
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), build_candidates
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass to avoid quadratic time."""

    def scan_step(acc: Column, stride: Column) -> Column:
        combined = F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    return F.aggregate(
        F.expr(f"array{tuple(2**power for power in range(31))}"), values, scan_step
    )
