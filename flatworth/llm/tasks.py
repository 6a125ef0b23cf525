"""Helpers for running NumPy code on size-limited Arrow batches and checkpointing jobs against executor loss."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.llm.arrays import run_offsets
from flatworth.sources.scratch import ScratchDir

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    The arrays derived from a batch of text are many times its size. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def batch_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    pinned: bool = True,
) -> Callable[..., Column]:
    """Create an Arrow UDF. ``func_factory`` runs once per task and returns the function to apply to the columns.

    ``pinned`` marks the UDF as nondeterministic, so filters on its result are not pushed down and do not
    evaluate it a second time.
    """
    limit_arrow_batch_size(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield func(*batch.flatten())

    udf = (
        F.arrow_udf(run, return_type).asNondeterministic()
        if pinned
        else F.arrow_udf(run, return_type)
    )
    return lambda *columns: udf(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (func(batch) for batch in batches if batch.num_rows), schema
    )


def map_group_batches(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but each batch holds complete groups, sorted by the integer column ``key``.

    The caller must ensure that group sizes are bounded. Many small groups are processed in a single call.
    """
    limit_arrow_batch_size(df.sparkSession)
    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return partitioned_df.mapInArrow(
        lambda batches: map(func, _align_batches_to_groups(batches, key)), schema
    )


def map_numbered_groups(
    df: DataFrame,
    key: str,
    n_groups: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Groups must be bounded in size and numbered from 0.

    Each group gets its own partition, up to a small multiple of the session's shuffle partitions. Beyond that,
    groups are assigned round-robin.
    """
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    max_tasks = 4 * max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )

    def run(batches: Batches) -> Batches:
        return (
            func(group)
            for batch in _align_batches_to_groups(batches, key)
            for group in groups(batch, key)
        )

    return (
        df.repartitionById(min(n_groups, max_tasks), key)
        .sortWithinPartitions(key)
        .mapInArrow(run, schema)
    )


def _align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    pending = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def groups(batch: pa.RecordBatch, key: str) -> Batches:
    """Split a batch into runs of consecutive rows with the same ``key``."""
    return (
        batch[start:end]
        for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist())
    )


class ScratchSpace(ScratchDir):
    """Scratch space for multi-step jobs. Spark cleans up a step's shuffle files once its output is materialized."""

    def materialize(self, df: DataFrame) -> DataFrame:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return super().materialize(df)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
