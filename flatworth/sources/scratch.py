"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there rather than cached on executors, so they survive executor loss.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from flatworth.sources.filesystem import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flatworth-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/flatworth/{prefix}-{uuid.uuid4().hex}"
    )


class ScratchDir(Folder):
    """A unique directory under the checkpoint directory for a job's intermediate results.

    When used as a context manager it is deleted on exit, so DataFrames that read from it must not outlive the block.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_workspace_path(spark, "scratch"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete(self._location, True)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so that it is computed only once.

        This truncates the lineage like a checkpoint, but also allows downstream column pruning and gives the
        planner accurate size statistics.
        """
        path = (self / uuid.uuid4().hex).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a scratch directory that is not cleaned up, so the result stays readable."""
    return ScratchDir(df.sparkSession).materialize(df)
