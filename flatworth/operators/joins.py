"""A join for keys that are known to be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_HOT_KEYS = 1000


def skew_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], weight: str
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per key with that key's row count in the ``weight`` column.

    The 1,000 most frequent keys use a broadcast join, so their rows are not shuffled. Any other key accounts for
    at most 0.1% of the rows, and is safe to shuffle.
    """
    join_keys = list(join_keys)
    hot_lookup = F.broadcast(
        lookup.orderBy(F.desc(weight), *join_keys).limit(_MAX_HOT_KEYS)
    )
    cold_joined = df.join(hot_lookup, join_keys, "left_anti").join(lookup, join_keys)
    return df.join(hot_lookup, join_keys).unionByName(cold_joined).drop(weight)
