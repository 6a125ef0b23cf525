"""Data quality jobs that quarantine suspect data for manual review."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from flatworth.functions.ids import id_status
from flatworth.operators.constraints import key_verdicts, value_census
from flatworth.operators.selection import with_listing_id
from flatworth.sources.scratch import materialize
from flatworth.sources.tables import write_table


def quarantine_missing_ids(feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Write full records without a valid id to ``quarantine_path`` and return every record's id and status."""
    keyed_df = with_listing_id(feed).withColumn("id_status", id_status())
    write_table(keyed_df.filter("id_status <> 'ok'").distinct(), quarantine_path)
    records = feed.select("src_seq", "url").distinct()
    return with_listing_id(records).withColumn("id_status", id_status())


def check_keys(tables: Mapping[str, DataFrame], duplicates_path: str) -> DataFrame:
    """Validate each table's ``url_id`` and ``url``, and write duplicates with their counts to ``duplicates_path``."""
    value_counts = materialize(value_census(tables))
    write_table(value_counts.filter("kind = 'repeated'").drop("kind"), duplicates_path)
    return key_verdicts(value_counts, tables)
