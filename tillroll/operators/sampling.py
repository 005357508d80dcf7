"""Exact-size uniform sampling without sorting or shuffling the rows."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright

from tillroll.functions.draws import ticket

DEFAULT_SEED = 42

# Each pass buckets the hashes by their next 14 bits, which gives at most 16,384 counts.
_BITS_PER_PASS = 14
_MAX_LISTED_TICKETS = 100_000


def sample_exact(
    rows: DataFrame, key: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `fraction` of the rows without replacement, rounding the sample size half to even.

    `key` must be a unique integer column. Each key gets a distinct hash and the rows with the lowest hashes are
    selected, so the sample is independent of row order and partitioning.
    """
    row_hash = ticket(key, seed, "sample")
    shift = 64 - _BITS_PER_PASS
    prefix_counts = _count_prefixes(rows, row_hash, shift)
    n_remaining = round(
        Fraction(str(fraction)) * sum(count for _, count in prefix_counts)
    )
    if n_remaining == 0:
        return rows.filter(lit(False))

    # Radix select: narrow down the bucket containing the cutoff hash until it is small enough to collect.
    while True:
        for prefix, count in prefix_counts:
            if n_remaining <= count:
                break
            n_remaining -= count
        bucket_df = rows.filter(shiftright(row_hash, shift) == prefix)
        if count <= _MAX_LISTED_TICKETS:
            hashes = sorted(row[0] for row in bucket_df.select(row_hash).collect())
            return rows.filter(row_hash <= hashes[n_remaining - 1])
        if shift == 0:
            raise ValueError(f"cannot sample by {key}: its values are not unique")
        shift = max(shift - _BITS_PER_PASS, 0)
        prefix_counts = _count_prefixes(bucket_df, row_hash, shift)


def _count_prefixes(
    rows: DataFrame, row_hash: Column, shift: int
) -> list[tuple[int, int]]:
    return sorted(
        tuple(row)
        for row in rows.groupBy(shiftright(row_hash, shift)).count().collect()
    )
