"""Deterministic pseudo-random values derived from a seed and a row key.

``rand()`` depends on a row's position in its partition, so a different file layout or a task retry can change
its result. Hashing the key avoids this. ``salt`` keeps the values of different steps independent under one seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def random_key(row_key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed signed 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), row_key)


def random_fraction(row_key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = F.shiftrightunsigned(random_key(row_key, salt, seed), 64 - _MANTISSA_BITS)
    return bits * 2.0**-_MANTISSA_BITS


def random_index(
    row_key: Column, size: int | Column, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer from 1 to ``size``, inclusive."""
    return F.pmod(random_key(row_key, salt, seed), F.lit(size)) + 1
