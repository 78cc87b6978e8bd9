"""Conversion of IPv4 addresses to integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions import cells

DOTTED_PATTERN = r"\.".join([cells.INTEGER_PATTERN] * 4)
LONG_LIMIT = 2.0**63


def address_from_number(value: Column) -> Column:
    """Cast a numeric address to bigint, truncating toward zero. Return null for NaN or 64-bit overflow."""
    return F.when(
        (value >= -LONG_LIMIT) & (value < LONG_LIMIT), value.try_cast("bigint")
    )


def address_from_text(column: str) -> Column:
    """Parse a dotted quad or a decimal number. Return null for other text or 64-bit overflow.

    Octets are not range-checked, so they are accumulated as ``decimal(38,0)``.
    """
    octets = F.split(F.trim(column), r"\.")
    address = F.lit(0).cast("decimal(38,0)")
    for index in range(4):
        address = F.try_add(
            F.try_multiply(address, F.lit(256)),
            F.get(octets, index).try_cast("decimal(38,0)"),
        )
    is_dotted = F.expr(cells.full_match_sql(column, DOTTED_PATTERN))
    return F.when(is_dotted, address.try_cast("bigint")).otherwise(
        address_from_number(cells.number(column))
    )
