"""Deterministic pseudo-random numbers derived from a seeded hash of the row id.

Unlike ``rand``, the values are stable across reordering, repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
MANTISSA_BITS = 53


def draw(id_column: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values.

    Hashing a single 64-bit value is a bijection, so distinct bigint ids never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), id_column)


def uniform_random(id_column: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(
        draw(id_column, salt, seed), 64 - MANTISSA_BITS
    ) / float(2**MANTISSA_BITS)
