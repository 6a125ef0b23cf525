"""Build small DataFrames from Python values, such as a fitted model or a job report."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing fields with null.

    Passing an Arrow table embeds the rows in the query plan, so no Python worker starts and the optimizer can
    eliminate joins with an empty side.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
