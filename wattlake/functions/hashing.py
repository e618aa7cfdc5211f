"""Row hashing and deterministic pseudorandom values derived from hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so null flags are included."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in (0, 1]."""
    return (shiftrightunsigned(hash_value, 11) + 1) / float(2**53)
