"""Deterministic random numbers hashed from row keys, independent of partitioning or timing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42

_MANTISSA_BITS = 53


def uniform_draw(salt: str, keys: Sequence[Column | str], seed: int = SEED) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different salts give independent draws."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
