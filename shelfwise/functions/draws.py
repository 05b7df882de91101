"""Deterministic pseudorandom values hashed from row keys, independent of row order, partitioning and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_MANTISSA_BITS = 53


def hash_uniform(salt: str, *keys: str, seed: int = SEED) -> Column:
    """Hash the keys to a deterministic value uniformly distributed over [0, 1).

    Different ``salt`` values give independent results, so that sampling is not correlated with splitting.
    """
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / 2.0**_MANTISSA_BITS


def hash_bucket(n_buckets: int, *keys: str | Column) -> Column:
    """Hash the keys to a deterministic, uniformly distributed bucket from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
