"""Strict numeric parsing for string columns.

A plain cast is both too lenient (``nan``, ``3F`` and ``0x1p3`` become doubles) and too strict (``3.0`` is rejected
as an integer), so values are validated against the decimal grammar first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_PLAIN_INTEGER = r"^ *+[+-]?[0-9]++(?:\.0*+)? *+\z"


def is_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    checks = " AND ".join(
        f"abs(double(`{name}`)) < double('Infinity')" for name in columns
    )
    return F.expr(f"coalesce({checks}, false)")


def parse_double(column: str) -> Column:
    """Parse a decimal string as a finite double, ignoring leading and trailing spaces. Return null if invalid."""
    value = f"try_cast(`{column}` AS double)"
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{_DECIMAL}' AND abs({value}) < double('Infinity') THEN {value} END"
    )


def parse_integer(column: str, data_type: IntegralType) -> Column:
    """Parse a string (``3``, ``3.0``, ``1.2e7``) as an integer. Return null if invalid or it overflows ``data_type``.

    Values other than plain digits are rounded to a zero-scale decimal, which is accepted only if it has the same
    significant digits as the input. Unlike a double, this is exact for any number of digits.
    """
    quoted_col = f"`{column}`"
    sql_type = data_type.simpleString()
    in_range = f"abs(try_cast({quoted_col} AS double)) BETWEEN 1 AND 1e19"
    rounded = f"try_cast(try_cast(if({in_range}, {quoted_col}, '0') AS decimal(38, 0)) AS {sql_type})"
    significant_digits = (
        f"btrim(regexp_replace({quoted_col}, '[eE].*|[^0-9]', ''), '0')"
    )
    plain = f"try_cast(substring_index({quoted_col}, '.', 1) AS {sql_type})"
    # The lambda also excludes this rare branch from codegen, whose output would be too large to JIT for wide rows.
    exact = f"get(filter(array({rounded}), n -> btrim(string(n), '-0') = {significant_digits}), 0)"
    return F.expr(
        f"CASE WHEN {quoted_col} RLIKE r'{_PLAIN_INTEGER}' THEN {plain} WHEN {quoted_col} RLIKE r'{_DECIMAL}' THEN {exact} END"
    )


def parse_cell(column: str, data_type: DataType) -> Column:
    """Parse a CSV cell as ``data_type``. Empty cells and invalid numbers become null; other strings are unchanged."""
    if isinstance(data_type, IntegralType):
        return parse_integer(column, data_type)
    if isinstance(data_type, DoubleType):
        return parse_double(column)
    return F.expr(f"nullif(`{column}`, '')")
