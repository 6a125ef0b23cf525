"""Packed archives: small files in one Parquet table of ``file_name``, ``content`` and optional ``modified_at``."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.sources.filesystem import Folder
from flatworth.sources.folders import (
    TASK_COMMIT_OPTIONS,
    UNPACKED_DIR,
    read_folder,
    encode_file_name,
)


def repartition_packed_files(files_df: DataFrame) -> DataFrame:
    """Repartition an archive to use every core if it compresses into fewer partitions than there are cores."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "file_name")
        if files_df.rdd.getNumPartitions() < parallelism
        else files_df
    )


def unpack_archive(files_df: DataFrame, folder: str) -> str:
    """Extract an archive's files into ``folder`` and return ``folder``. All per-file work runs on the executors.

    Files are written atomically, so a retried task or a streaming reader never sees a partial file. On a mounted
    file system each file keeps its name, and ``modified_at`` (as UTC) sets the mtime by which streams order files.
    """
    target = Folder(files_df.sparkSession, folder)
    target.create()
    modified_at = "modified_at" if "modified_at" in files_df.columns else "NULL"
    micros = F.expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', cast({modified_at} AS timestamp_ntz))"
    )
    encoded_df = repartition_packed_files(files_df).withColumn(
        "name", encode_file_name(F.col("file_name"))
    )
    if not (mount := target.mount):
        _write_through_hadoop(encoded_df, target)
    elif (
        _write_to_mount(
            encoded_df.select("name", "content", micros.alias("micros")), mount
        )
        > target.count_entries()
    ):
        raise OSError(
            f"Files are missing in {folder}. It must be the same folder on every machine."
        )
    return folder


def _write_to_mount(files_df: DataFrame, folder: Path) -> int:
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = folder / f".{uuid.uuid4().hex}"
        for batch in batches:
            for name, content, micros in zip(
                batch["name"].to_pylist(), batch["content"], batch["micros"].to_pylist()
            ):
                temp_path.write_bytes(content.as_buffer())
                if micros is not None:
                    os.utime(temp_path, ns=(1000 * micros, 1000 * micros))
                temp_path.replace(folder / name)
            yield batch.select(["name"])

    return files_df.mapInArrow(write_files, "name string").count()


def _write_through_hadoop(files_df: DataFrame, folder: Folder) -> None:
    """Write each file to a partition directory named after it, skipping files that already exist.

    Spark's writer supports any file system, but generates its own file names and appends a trailing newline. The
    directory therefore preserves the name, a layout that the readers in ``flatworth.sources.folders`` support.
    """
    new_files_df = files_df.join(
        read_folder(files_df.sparkSession, folder.path), "file_name", "left_anti"
    ).select("name", "content")
    new_files_df.write.options(**TASK_COMMIT_OPTIONS).partitionBy("name").text(
        (folder / UNPACKED_DIR / uuid.uuid4().hex).path
    )
