"""Deterministic pseudo-random values derived from a seed and a row key.

``rand(seed)`` depends on partitioning, so its output can change after executor loss. A hash of the key is stable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_long(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Different salts give independent values, even for the same seed and key."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def random_between(
    low: float, high: float, salt: str, seed: int, *key_cols: Column | str
) -> Column:
    """Return a uniform value in ``[low, high)``."""
    fraction = shiftrightunsigned(random_long(salt, seed, *key_cols), 11) / float(2**53)
    return low + (high - low) * fraction
