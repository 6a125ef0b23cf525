"""Conform incoming DataFrames to a declared schema."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flatworth.functions.numbers import is_finite, parse_cell
from flatworth.schemas import BIGINT, DOUBLE, INT


def normalize_headers(df: DataFrame, capitalize: bool = False) -> DataFrame:
    """Trim and lowercase column names, replace inner spaces with ``_``, and optionally capitalize them."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(
            f"Columns collide once their names are normalised: {', '.join(duplicates)}"
        )
    return df.toDF(*(map(str.capitalize, names) if capitalize else names))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark orders NaN above every number, so it would pass lower bounds."""
    double_columns = (field.name for field in df.schema if field.dataType == DOUBLE)
    return df.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in double_columns}
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in double columns, since snapshots cannot represent them."""
    double_columns = (field.name for field in df.schema if field.dataType == DOUBLE)
    return df.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in double_columns}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to ``schema``, matching by normalized name.

    Missing columns are filled with null and extra ones are dropped. Numeric columns with a mismatched type are
    parsed like CSV cells, so in an integer column 3.0 becomes 3 and 2.5 becomes null.
    """
    df = normalize_headers(df)
    source_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        field for field in schema if source_types.get(field.name) != field.dataType
    ]

    def cast_to_string(field: StructField) -> Column:
        return (F.col(field.name) if field.name in source_types else F.lit(None)).cast(
            "string"
        )

    def cast_to_target_type(field: StructField) -> Column:
        is_numeric = field.dataType in (INT, BIGINT, DOUBLE)
        return (
            parse_cell(field.name, field.dataType)
            if is_numeric
            else F.col(field.name).try_cast(field.dataType)
        )

    for convert in (cast_to_string, cast_to_target_type):
        df = df.withColumns({field.name: convert(field) for field in mismatched_fields})
    return nan_to_null(df.select(*schema.names))
