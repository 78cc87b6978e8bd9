"""Allow or block pages using the longest matching URL rule."""

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import look_up, sanitize_text, with_struct_fields
from riskloom.llm.kernels.shared import WorkerCachedBroadcast
from riskloom.llm.kernels.url_trie import RuleTrie
from riskloom.operators.skew import estimate_size_bytes, salted_join
from riskloom.workspace import materialize

VERDICTS = ("allow", "block")
RULE_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}
# About 300,000 rules, which take a few hundred megabytes as a trie.
TRIE_BYTES = 32 * 2**20

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_MAX_DOMAIN_LENGTH = 253


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    bare_hosts: bool = False,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule``, and the ``verdict``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path is a prefix of the URL's
    path. The longest rule takes precedence; ties go to the longer host, then to ``block``. If no rule matches, ``rule``
    is null and the verdict is ``default``. ``bare_hosts`` strips user info, ports and trailing dots before matching.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. A null rule path is treated as
    empty, rules without a host are ignored, and an unknown verdict raises an error.

    Rules are broadcast as a trie to avoid shuffling pages. Rule sets larger than ``TRIE_BYTES`` fall back to a join,
    which gives the same result.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    host, path = (
        F.regexp_extract(sanitize_text(url_col), _URL_PATTERN, group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    parsed_pages = pages.withColumns({"host": _ascii_lower(host), "path": path})

    valid_verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
    rules = rules.filter(F.length("host").between(1, _MAX_DOMAIN_LENGTH)).select(
        valid_verdict.otherwise(
            F.raise_error(f"A rule's verdict must be one of {VERDICTS}.")
        ).alias("verdict"),
        _ascii_lower(F.col("host")).alias("domain"),
        sanitize_text("path").alias("prefix"),
    )
    match_rules = (
        _match_by_trie if estimate_size_bytes(rules) <= TRIE_BYTES else _match_by_join
    )
    return match_rules(parsed_pages, rules).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _match_by_trie(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    trie = WorkerCachedBroadcast(parsed_pages.sparkSession, RuleTrie(rules.collect()))

    @F.arrow_udf("rule string, verdict string")
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        result_type = pa.struct([("rule", pa.string()), ("verdict", pa.string())])
        return pa.array(
            [
                (match.rule, match.verdict) if match else (None, None)
                for match in matches
            ],
            result_type,
        )

    return with_struct_fields(parsed_pages, find_longest_match("host", "path"))


def _match_by_join(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best rule by joining each distinct (host, path) pair to the rules for its host and parent domains."""
    host = F.col("address.host")
    labels = F.split(F.right(host, F.lit(_MAX_DOMAIN_LENGTH + 1)), r"\.")
    domains = F.transform(
        labels,
        lambda _, i: F.call_function("substring_index", host, F.lit("."), -i - 1),
    )
    addresses = materialize(
        parsed_pages.select(F.struct("host", "path").alias("address")).distinct()
    )
    matches = salted_join(
        addresses.withColumn("domain", F.explode(domains)),
        rules,
        ["domain"],
        residual=F.col("address.path").startswith(F.col("prefix")),
        spread_by="address",
    )
    rule = F.concat("domain", "prefix")
    best_rule = F.max(
        F.struct(F.length(rule), F.length("domain"), "verdict", rule.alias("rule"))
    ).alias("best")
    best_matches = (
        matches.groupBy("address")
        .agg(best_rule)
        .select("address", "best.rule", "best.verdict")
    )
    # Pages may have no id, so salt skewed addresses (such as the empty one) by source partition.
    return look_up(
        parsed_pages,
        F.struct("host", "path"),
        best_matches,
        spread_by=F.spark_partition_id(),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
