"""Size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**48


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``keys``, so the result does not depend on partitioning.

    Rows are pre-filtered before the sort. Otherwise every task would send ``size`` rows to a single partition.
    """
    key_hash = pmod(xxhash64(*keys), lit(_HASH_RANGE))
    fraction = min(1.0, (1.1 * size + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *keys)
        .limit(size)
    )
