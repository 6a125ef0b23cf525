"""Readers for the seven input datasets, each stored as ``NAME.parquet`` (file or directory) in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flatworth import schemas

SCHEMAS = {
    "listing_feed": schemas.FEED_SCHEMA,
    "snapshot_files": schemas.PACKED_SNAPSHOTS_SCHEMA,
    "raw_data": schemas.RAW_SCHEMA,
    "processed_data": schemas.PROCESSED_SCHEMA,
    "training_files": schemas.PACKED_FILES_SCHEMA,
    "price_requests": schemas.REQUESTS_SCHEMA,
    "saved_models": schemas.SAVED_MODELS_SCHEMA,
}


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes files in arrival order and never skips a file because of its age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


@dataclass(frozen=True)
class Datasets:
    """Reads the datasets in a data directory with their declared schemas."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            dataset_path(self.data_dir, name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a dataset's files in place as a streaming DataFrame."""
        # A literal path must be a directory, whereas a glob pattern can also match a single file.
        return create_file_stream_reader(self.spark, SCHEMAS[name]).parquet(
            dataset_path(self.data_dir, "{" + name + "}")
        )

    @property
    def feed(self) -> DataFrame:
        return self.read("listing_feed")

    @property
    def raw(self) -> DataFrame:
        return self.read("raw_data")

    @property
    def processed(self) -> DataFrame:
        return self.read("processed_data")

    @property
    def requests(self) -> DataFrame:
        return self.read("price_requests")

    @property
    def saved_models(self) -> DataFrame:
        return self.read("saved_models")
