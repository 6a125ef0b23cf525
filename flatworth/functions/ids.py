"""Listing id extraction. The id is the URL's last path segment: ASCII digits with an optional trailing slash."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel key shared by all URLs without a valid id.
NO_ID = 0

# The '-' prefix stops a string with no slash from matching as a segment. substring_index is far cheaper than a regex.
_LAST_SEGMENT = "substring_index(substring_index('-' || url, '/', if(endswith(url, '/'), -2, -1)), '/', 1)"
_HAS_DIGITS = rf"{_LAST_SEGMENT} RLIKE r'^[0-9]++\z'"
_NUMBER = f"try_cast({_LAST_SEGMENT} AS bigint)"


def listing_id() -> Column:
    """Extract the id from ``url``, or return ``NO_ID`` if the URL is null or its id is missing or overflows bigint."""
    return F.expr(f"coalesce(CASE WHEN {_HAS_DIGITS} THEN {_NUMBER} END, {NO_ID})")


def id_status() -> Column:
    """Return ``ok`` if ``url`` has a valid id, else the failure reason: ``null_url``, ``no_id`` or ``too_large``."""
    return F.expr(
        f"""CASE WHEN url IS NULL THEN 'null_url' WHEN NOT {_HAS_DIGITS} THEN 'no_id'
                 WHEN {_NUMBER} IS NULL THEN 'too_large' ELSE 'ok' END"""
    )
