"""Read training CSVs from earlier runs. Columns are positional: an unnamed row index, four features and the price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.numbers import parse_cell
from flatworth.schemas import TEXT, TRAINING_FILE_SCHEMA, build_schema
from flatworth.sources.folders import extract_file_name, percent_decode, scan_folder


def read_training_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record as a typed row with its ``file_name``. Empty, missing and unparseable cells become null."""
    string_schema = build_schema(**dict.fromkeys(TRAINING_FILE_SCHEMA.names, TEXT))

    def scan(path: str, nested: bool) -> DataFrame:
        # The parser allocates a buffer per file, and the 1 MB default is far larger than these files.
        reader = spark.read.options(
            header=True, escape='"', inputBufferSize=4096, recursiveFileLookup=nested
        )
        return reader.csv(path, string_schema).select(
            extract_file_name(
                percent_decode(F.col("_metadata.file_path")), nested
            ).alias("file_name"),
            *(
                parse_cell(field.name, field.dataType).alias(field.name)
                for field in TRAINING_FILE_SCHEMA
            ),
        )

    return scan_folder(spark, folder, scan)
