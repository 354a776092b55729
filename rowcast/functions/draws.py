"""Deterministic, seeded pseudo-random values derived from a hash of the row key.

`rand(seed)` and `randomSplit` depend on partitioning and row order, and can change on task retry.
A hash of the key is stable. Each `salt` gives an independent draw, so separate splits are
uncorrelated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def uniform_draw(key: str, salt: str, seed: int) -> Column:
    """Return a value in [0, 1). The key is hashed as a string so CSV and Parquet inputs match."""
    hashed = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key).cast("string"))
    return F.shiftrightunsigned(hashed, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)


def integer_draw(key: str, salt: str, seed: int, n_buckets: int) -> Column:
    """Return a uniformly distributed integer in [0, `n_buckets`)."""
    return F.floor(uniform_draw(key, salt, seed) * n_buckets).cast("int")
