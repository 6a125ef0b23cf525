"""Handle documents that are duplicated (same id and content) often enough to skew a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flatworth.llm.columns import unique_column_name
from flatworth.llm.tasks import ScratchSpace

_ROW_OVERHEAD_BYTES, _TOKEN_BYTES = 64, 4
_COPY_BATCH_SIZE = 4_096


class DuplicateGroups:
    """Detects skewed groups: two or more rows with the same ``doc_id`` and ``column``, totalling over ``pile_bytes``.

    ``column`` holds text or an array of tokens. A single pass, which shuffles hashes rather than content, finds the
    skewed groups and computes ``total_bytes`` across all rows.
    """

    def __init__(
        self, docs: DataFrame, column: str = "text", pile_bytes: int = 1 << 20
    ):
        self._docs = docs
        self._keys = ["doc_id", column]
        self._hash = unique_column_name(docs, "row_hash")
        if isinstance(docs.schema[column].dataType, ArrayType):
            size = F.array_size(column).cast("long") * _TOKEN_BYTES
        else:
            size = F.octet_length(column).cast("long")
        aggs = F.count("*").alias("count"), F.sum(
            F.coalesce(size, F.lit(0)) + _ROW_OVERHEAD_BYTES
        ).alias("bytes")
        stats = docs.groupBy(F.xxhash64(*self._keys).alias(self._hash)).agg(*aggs)
        skewed_key = F.when(
            (F.col("count") > 1) & (F.col("bytes") > pile_bytes), F.col(self._hash)
        ).alias(self._hash)
        # Materializing gives Spark the size statistics it needs to choose between a broadcast join and a skew join.
        totals = ScratchSpace(docs.sparkSession).materialize(
            stats.groupBy(skewed_key).agg(F.sum("bytes").alias("bytes"))
        )
        total_bytes, self._n_piles = totals.agg(
            F.sum("bytes"), F.count(self._hash)
        ).first()
        self.total_bytes, self._piles = (
            total_bytes or 0,
            totals.select(self._hash).dropna(),
        )

    def merged(self) -> DataFrame:
        """Deduplicate each skewed group to one row, preserving all other rows and all columns.

        Duplicates are reduced map-side, before the shuffle.
        """
        if not self._n_piles:
            return self._docs
        return self._rows("left_anti").union(
            self._rows("left_semi").dropDuplicates(self._keys)
        )

    def numbered(self) -> DataFrame:
        """Return each row's id, content and ``copy``: its zero-based index in a skewed group, otherwise null."""
        unnumbered_cols = *self._keys, F.lit(None).cast("long").alias("copy")
        if not self._n_piles:
            return self._docs.select(*unnumbered_cols)
        group_counts = self._rows("left_semi").groupBy(self._keys).count()
        batch_starts = F.explode(
            F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPY_BATCH_SIZE))
        )
        copy_indices = F.explode(
            F.sequence("first", F.least(F.col("first") + _COPY_BATCH_SIZE, "count") - 1)
        )
        # These few rows are about to be exploded, so set the partition count to stop AQE from coalescing them.
        n_partitions = self._docs.sparkSession.sparkContext.defaultParallelism
        batches = group_counts.withColumn("first", batch_starts).repartition(
            n_partitions, *self._keys, "first"
        )
        return (
            self._rows("left_anti")
            .select(*unnumbered_cols)
            .union(batches.select(*self._keys, copy_indices))
        )

    def _rows(self, join_type: str) -> DataFrame:
        hashed = self._docs.withColumn(self._hash, F.xxhash64(*self._keys))
        return hashed.join(self._piles, self._hash, join_type).drop(self._hash)
