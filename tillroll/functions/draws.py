"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand()`, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def ticket(key: str, seed: int, purpose: str) -> Column:
    """Return a seeded 64-bit hash of the key. `purpose` acts as a salt, so each one gives independent values."""
    return xxhash64(lit(f"{seed}:{purpose}"), key)


def uniform(
    key: str, seed: int, purpose: str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniformly distributed double in `[low, high)`."""
    fraction = shiftrightunsigned(
        ticket(key, seed, purpose), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)
    return low + fraction * (high - low)


def uniform_integer(key: str, seed: int, purpose: str, low: int, high: int) -> Column:
    """Return a uniformly distributed integer in `[low, high]`."""
    return (low + pmod(ticket(key, seed, purpose), lit(high - low + 1))).cast("int")
