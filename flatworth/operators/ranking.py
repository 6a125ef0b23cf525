"""Select the latest or top-N rows per key without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FEW, _TEAMS = 100, 256


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return the ``columns`` of each key's last row by ``order_by`` (nulls first), plus any ``aggregates``.

    All values come from that one row, including nulls. Partial aggregation reduces each task's output to one row
    per key before the shuffle.
    """
    last_row = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("winner")
    # Keys are given from low to high cardinality. The aggregate sorts, which is faster with the highest first.
    grouped = df.groupBy(*reversed(keys)).agg(*aggregates, last_row)
    return grouped.select(*keys, *grouped.columns[len(keys) : -1], "winner.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    Spark limits each task's rows to ``n`` per group before the shuffle. That is not enough for a large ``n``,
    and is skipped above ``windowGroupLimitThreshold``. For a large ``n``, the keys are therefore salted by
    partition id first, and only the top ``n`` rows of each salt bucket go into the final ranking.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > _FEW:
        df = take_top_n(
            df.withColumn("team", F.spark_partition_id() % _TEAMS), *keys, "team"
        ).drop("team")
    return take_top_n(df, *keys)
