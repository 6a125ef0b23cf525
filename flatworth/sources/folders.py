"""Read directories of text files as DataFrames of ``(file_name, content, length)``."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.schemas import REJECTED_FILES_SCHEMA
from flatworth.sources.datasets import create_file_stream_reader
from flatworth.sources.filesystem import Folder
from flatworth.sources.frames import create_small_df

# When tasks cannot set output file names, an archive is unpacked to ``_unpacked/RUN/name=NAME/ANY``.
UNPACKED_DIR = "_unpacked"

# Output committer v2 moves files into place at task commit, instead of sequentially at job commit.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# File names that Spark would treat as hidden, interpret as a path or glob, or try to decompress.
_NEEDS_ESCAPE = r"^$|^[_.%]|[/:\\\x00-\x1f*?{}\[\]]|\.(_COPYING_|gz|gzip|bz2|zstd?|lz4|snappy|deflate)$"


def encode_file_name(name: Column) -> Column:
    """Return a Spark-readable file name: unchanged if safe, otherwise URL-encoded with a ``%`` prefix."""
    encoded = F.regexp_replace(
        F.regexp_replace(F.url_encode(name), r"\.", "%2E"), r"\*", "%2A"
    )
    return F.when(name.rlike(_NEEDS_ESCAPE), F.concat(F.lit("%"), encoded)).otherwise(
        name
    )


def decode_file_name(encoded: Column) -> Column:
    """Reverse ``encode_file_name``. Names that it could not have produced are returned unchanged."""
    decoded = F.try_url_decode(F.substr(encoded, F.lit(2)))
    return F.when(
        encoded.startswith("%") & (encode_file_name(decoded) == encoded), decoded
    ).otherwise(encoded)


def percent_decode(text: Column) -> Column:
    """Percent-decode a URI or partition directory name, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def extract_file_name(path: Column, nested: bool) -> Column:
    """Extract the original file name from the path's base name or, if ``nested``, its ``name=`` parent directory."""
    if nested:
        return decode_file_name(
            percent_decode(F.regexp_extract(path, "/name=([^/]*)/[^/]*$", 1))
        )
    return decode_file_name(F.substring_index(path, "/", -1))


def scan_folder(
    spark: SparkSession, folder: str, scan: Callable[[str, bool], DataFrame]
) -> DataFrame:
    """Union the results of ``scan(path, nested)`` for a directory's top-level files and any unpacked files."""
    unpacked_dir = Folder(spark, folder) / UNPACKED_DIR
    top_level_df = scan(folder, False)
    return (
        top_level_df.union(scan(f"{unpacked_dir.path}/*", True))
        if unpacked_dir.exists()
        else top_level_df
    )


def _decode_binary_files(binary_df: DataFrame, nested: bool) -> DataFrame:
    file_name = extract_file_name(F.col("path"), nested).alias("file_name")
    return binary_df.select(file_name, F.col("content").cast("string"), "length")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a directory regardless of extension, except those reported by ``list_skipped_files``."""

    def scan(path: str, nested: bool) -> DataFrame:
        return _decode_binary_files(
            spark.read.load(path, "binaryFile", recursiveFileLookup=nested), nested
        )

    return scan_folder(spark, folder, scan)


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``status`` of files that Spark's batch and streaming readers skip.

    The status is ``empty`` for zero-byte files, or ``hidden`` if the name indicates metadata or an incomplete upload.
    """
    source_dir = Folder(spark, folder)
    if source_dir.mount:
        statuses = dict(_list_skipped_files_on_mount(source_dir.mount))
    else:
        statuses = dict.fromkeys(source_dir.files("{[_.]*,*._COPYING_}"), "hidden")
        statuses |= dict.fromkeys(source_dir.empty_files(), "empty")
    rows = ({"file_name": name, "status": status} for name, status in statuses.items())
    return create_small_df(spark, REJECTED_FILES_SCHEMA, rows).withColumn(
        "file_name", decode_file_name(F.col("file_name"))
    )


def _list_skipped_files_on_mount(folder: Path) -> Iterator[tuple[str, str]]:
    for entry in os.scandir(folder):
        is_checksum = entry.name.startswith(".") and entry.name.endswith(".crc")
        if is_checksum or not entry.is_file():
            continue
        # An in-progress upload may be renamed while the directory is being listed.
        with suppress(FileNotFoundError):
            if not entry.stat().st_size:
                yield entry.name, "empty"
            elif entry.name.startswith(("_", ".")) or entry.name.endswith("._COPYING_"):
                yield entry.name, "hidden"


def stream_files(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream each file under ``path`` exactly once as it arrives. Unless it is a glob, the path must already exist."""
    reader = create_file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    return _decode_binary_files(
        reader.load(path, "binaryFile", recursiveFileLookup=nested), nested
    )


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same files as ``read_folder`` as they arrive."""
    unpacked_df = stream_files(
        spark, f"{folder}/{UNPACKED_DIR}/*", files_per_batch, nested=True
    )
    return stream_files(spark, folder, files_per_batch).union(unpacked_df)


@contextmanager
def small_file_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session for reading many small files, without overriding explicit settings.

    By default a task reads at most 32 files regardless of size, and a micro-batch launches one listing task
    per file.
    """
    cores = spark.sparkContext.defaultParallelism
    tuned_conf = {
        "spark.sql.files.openCostInBytes": 32 * 1024,
        "spark.sql.files.minPartitionNum": 3 * cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }
    unset_keys = [key for key in tuned_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, tuned_conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
