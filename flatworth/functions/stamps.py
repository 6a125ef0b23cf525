"""Parse and format timestamps in snapshot and model names, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format strings and regex patterns for the two timestamp formats: 2025-05-19_20-08 and 20250519_200800.
MINUTE_TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M"
SECOND_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
_MINUTE_PATTERN = r"(\d{4})-(\d\d)-(\d\d)_(\d\d)-(\d\d)"
_SECOND_PATTERN = r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"


def _extract_first_timestamp(column: str, pattern: str, iso_replacement: str) -> Column:
    iso = F.regexp_replace(
        F.regexp_extract(column, pattern, 0), pattern, iso_replacement
    )
    return F.when(iso >= "0001", iso.try_cast("timestamp_ntz"))


def extract_minute_timestamp(column: str) -> Column:
    """Extract the first minute-precision timestamp from a string column. Return null if missing or invalid."""
    return _extract_first_timestamp(column, _MINUTE_PATTERN, "$1-$2-$3 $4:$5:00")


def extract_timestamp(column: str) -> Column:
    """Extract the first minute-precision timestamp, falling back to second precision if there is no match.

    Returns null if the timestamp is missing or invalid.
    """
    return F.when(
        F.col(column).rlike(_MINUTE_PATTERN), extract_minute_timestamp(column)
    ).otherwise(_extract_first_timestamp(column, _SECOND_PATTERN, "$1-$2-$3 $4:$5:$6"))


def format_minute_timestamp(column: str) -> Column:
    """Format a timestamp column as ``yyyy-MM-dd_HH-mm``, truncating seconds."""
    hour, minute = (
        F.lpad(extract(column).cast("string"), 2, "0") for extract in (F.hour, F.minute)
    )
    return F.concat(
        F.col(column).cast("date").cast("string"), F.lit("_"), hour, F.lit("-"), minute
    )


def parse_minute_timestamp(column: str) -> Column:
    """Parse a string produced by ``format_minute_timestamp``.

    Equivalent to ``extract_minute_timestamp`` on such input, but skips the regex search for four-digit years.
    """
    date, hour, minute = (
        F.substring(column, *pos_and_len) for pos_and_len in ((1, 10), (12, 2), (15, 2))
    )
    has_four_digit_year = (F.octet_length(column) == 16) & (F.col(column) >= "0001")
    timestamp = F.concat(date, F.lit(" "), hour, F.lit(":"), minute).try_cast(
        "timestamp_ntz"
    )
    return F.when(has_four_digit_year, timestamp).otherwise(
        extract_minute_timestamp(column)
    )
