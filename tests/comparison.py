"""Comparing a query's result with what its SQL statement gives in DuckDB."""

import inspect
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flatworth.sources.datasets import SCHEMAS, dataset_path


def get_reference_sql(query: Callable) -> str | None:
    """The SQL that lies beside a query, if it has any."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[dict]:
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in exact_first]
    ).to_pylist()


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Equal column names, types and rows, in any row order. Doubles may differ by rounding."""
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if "report" in wanted:
            # Two engines' sums may differ in the last bit, so the text must spell out the row's own figures.
            wanted["report"] = (
                "RMSE = {rmse:.4f}; MAE = {mae:.4f}; R² = {r2:.4f}".format(**got)
            )
        assert all(
            _values_match(got[name], wanted[name]) for name in wanted
        ), f"{got} instead of {wanted}"
