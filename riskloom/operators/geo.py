"""IP geolocation against a range table that may contain overlaps, duplicates or gaps.

An address maps to the range with the greatest lower bound at or below it, with ties broken by greatest upper bound,
then greatest country. If it exceeds that range's upper bound, its country is unknown even if an earlier range covers it.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.addresses import address_from_number, address_from_text
from riskloom.functions.sql_text import array_literal
from riskloom.operators.coercion import coerce_types
from riskloom.operators.ordered import quantile_boundaries, with_bucket_index
from riskloom.operators.skew import join_lookup
from riskloom.schemas import LOWER_BOUND, ROW_ID, UPPER_BOUND
from riskloom.workspace import materialize

UNKNOWN_COUNTRY = "Unknown"
ADDRESSES = 2**32
RANGES_PER_BLOCK = 4
INDEX_ROW_BYTES = 96
# Fixed because the range table describes the address space and does not grow with purchase volume.
SORT_TASKS = 8


def with_address_integer(
    df: DataFrame, address_column: str = "ip_address"
) -> DataFrame:
    """Add ``ip_int`` from a numeric or string IP address column."""
    is_string = dict(df.dtypes)[address_column] == "string"
    return df.withColumn(
        "ip_int",
        (
            address_from_text(address_column)
            if is_string
            else address_from_number(F.col(address_column))
        ),
    )


@dataclass(frozen=True)
class CountryIndex:
    """An IP range index that turns the country lookup into an equi-join instead of a nested loop join.

    Each range is truncated where the next one starts, making the ranges disjoint, and is then keyed by the address
    blocks it overlaps. A block is as wide as a few average ranges, so each address has only a few join candidates
    and the index has at most a few rows per range, which bounds ``size_in_bytes``.
    """

    ranges: DataFrame
    block_width: int
    size_in_bytes: int

    @classmethod
    def build(cls, ranges: DataFrame) -> "CountryIndex":
        """Build the index from a range table, ignoring ranges with a missing bound."""
        bounded_ranges = _with_numeric_bounds(ranges).filter(
            "_lower IS NOT NULL AND _upper IS NOT NULL"
        )
        range_count, covered_addresses, max_country_bytes, boundaries = (
            bounded_ranges.agg(
                F.count("*"),
                F.expr(
                    f"least(sum(greatest({_clamp_address_sql('_upper')} - {_clamp_address_sql('_lower')}, 1)), {ADDRESSES})"
                ),
                F.expr("nvl(max(octet_length(country)), 0)"),
                quantile_boundaries("_lower", SORT_TASKS),
            ).first()
        )
        boundaries = boundaries or []
        boundaries_sql = array_literal(boundaries, "double")
        # Every boundary is itself a lower bound, so the range after a bucket's last one starts at that bucket's end.
        next_in_bucket = (
            "lead(_lower) OVER (PARTITION BY _slot ORDER BY _lower, _upper, country)"
        )
        disjoint_ranges = (
            with_bucket_index(
                bounded_ranges, "_slot", "_lower", boundaries_sql, len(boundaries)
            )
            .repartitionById(len(boundaries) + 1, "_slot")
            .withColumn(
                "_next",
                F.expr(
                    f"coalesce({next_in_bucket}, get({boundaries_sql}, _slot), DOUBLE('inf'))"
                ),
            )
            .filter("_lower <= _upper AND _lower < _next")
            .drop("_slot")
        )
        block_width = math.ceil(
            RANGES_PER_BLOCK * covered_addresses / max(range_count, 1)
        )
        max_index_rows = 2 * range_count + math.ceil(covered_addresses / block_width)
        return cls(
            disjoint_ranges,
            block_width,
            max_index_rows * (INDEX_ROW_BYTES + max_country_bytes),
        )

    def materialized(self) -> "CountryIndex":
        """Return a materialized copy of the index for reuse across batches."""
        return replace(self, ranges=materialize(self.ranges))

    def locate(self, df: DataFrame, spread_by: str = ROW_ID) -> DataFrame:
        """Look up ``country`` by ``ip_int`` (derived from ``ip_address`` if absent), returning one row per input row.

        Matched addresses get the range's country, even if it is null; unmatched addresses get ``'Unknown'``.
        """
        if "ip_int" not in df.columns:
            df = with_address_integer(df)
        overlapping_blocks = (
            f"sequence({self._block('_lower')}, {self._block('least(_upper, _next)')})"
        )
        joined_df = join_lookup(
            df.drop("country").withColumn("_block", F.expr(self._block("ip_int"))),
            self.ranges.withColumn(
                "_block", F.expr(f"explode_outer({overlapping_blocks})")
            ),
            ["_block"],
            "left",
            residual=F.expr("ip_int >= _lower AND ip_int <= _upper AND ip_int < _next"),
            spread_by=spread_by,
            lookup_bytes=self.size_in_bytes,
        )
        country = F.expr(f"IF(_lower IS NULL, '{UNKNOWN_COUNTRY}', country)")
        return joined_df.withColumn("country", country).drop(
            "_block", "_lower", "_upper", "_next"
        )

    def _block(self, address_sql: str) -> str:
        return f"floor({_clamp_address_sql(address_sql)} / {self.block_width})"


def audit_ranges(ranges: DataFrame) -> DataFrame:
    """Count each country's listed ranges, invalid ranges and the IPv4 addresses that actually resolve to it."""
    range_flags = _with_numeric_bounds(ranges).selectExpr(
        "country",
        "true AS listed",
        "_lower IS NULL OR _upper IS NULL AS missing_bound",
        "_lower > _upper AS inverted",
    )
    start = f"greatest(ceil({_clamp_address_sql('_lower')}), 0)"
    end_exclusive = f"least(floor({_clamp_address_sql('_upper')}) + 1, ceil({_clamp_address_sql('_next')}))"
    address_counts = CountryIndex.build(ranges).ranges.selectExpr(
        "country", f"greatest({end_exclusive} - {start}, 0) AS addresses"
    )
    return (
        range_flags.unionByName(address_counts, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            *[
                F.count_if(flag).alias(flag)
                for flag in ("listed", "missing_bound", "inverted")
            ],
            F.zeroifnull(F.sum("addresses")).alias("addresses"),
        )
    )


def _with_numeric_bounds(ranges: DataFrame) -> DataFrame:
    typed_df = coerce_types(ranges, {LOWER_BOUND: "double", UPPER_BOUND: "double"})
    return typed_df.selectExpr(
        f"{LOWER_BOUND} AS _lower", f"{UPPER_BOUND} AS _upper", "country"
    )


def _clamp_address_sql(address_sql: str) -> str:
    """Return SQL that clamps an address to ``[-1, 2**32]``, leaving out-of-range values just outside the IPv4 space."""
    return f"least(greatest({address_sql}, -1), {ADDRESSES})"
