"""Queries on the listing feed: key extraction, deduplication, history and profiling."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.operators import cleaning, history, profiles
from flatworth.operators.selection import (
    ROOM_GROUPS,
    SNAPSHOT_FILTER,
    filter_valid_listing_ids,
    with_listing_id,
)
from flatworth.plans.quality import quarantine_missing_ids
from flatworth.queries import sql_parts as sql
from flatworth.schemas import FETCH_ORDER
from flatworth.sources.conform import nan_to_null
from flatworth.sources.datasets import Datasets
from flatworth.sources.scratch import ScratchDir, new_workspace_path
from flatworth.sources.tables import write_table


def listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing id from each record's URL and quarantine records whose key would default to 0."""
    return quarantine_missing_ids(
        Datasets(spark, data_dir).feed, new_workspace_path(spark, "unkeyed_records")
    )


LISTING_IDS_SQL = f"""
    SELECT src_seq, url, url_id,
           CASE WHEN url IS NULL THEN 'null_url' WHEN digits = '' THEN 'no_id'
                WHEN try_cast(digits AS BIGINT) IS NULL THEN 'too_large' ELSE 'ok' END AS id_status
    FROM (SELECT *, regexp_extract(url, '/([0-9]+)/?$', 1) AS digits FROM {sql.FEED})"""


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the most recently fetched record per listing and room group."""
    return nan_to_null(
        cleaning.get_latest_fetched_records(
            with_listing_id(Datasets(spark, data_dir).feed)
        )
    )


DEDUP_LISTINGS_SQL = f"""
    SELECT src_group, url_id, count(*) OVER (PARTITION BY src_group, url_id) AS n_records,
           src_seq, load_date, {sql.ATTRIBUTES}
    FROM {sql.FEED}
    QUALIFY row_number() OVER (PARTITION BY src_group, url_id ORDER BY load_date DESC, src_seq DESC) = 1"""


def latest_valid_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest record within the cleaning limits, across the raw table and the feed."""
    datasets = Datasets(spark, data_dir)
    return cleaning.get_latest_valid_rows(datasets.raw, with_listing_id(datasets.feed))


LATEST_VALID_PER_LISTING_SQL = f"""
    SELECT url_id, load_date, src_seq, {sql.VALUES}
    FROM (SELECT * FROM raw_data UNION ALL BY NAME SELECT * FROM {sql.FEED})
    WHERE {sql.WITHIN_LIMITS}
    QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY load_date DESC NULLS LAST, src_seq DESC NULLS LAST) = 1"""


def prepare_training_set_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a training set from the full feed with no row cap, so that models train on every listing."""
    records = with_listing_id(SNAPSHOT_FILTER.apply(Datasets(spark, data_dir).feed))
    return write_table(
        cleaning.build_training_set(records, FETCH_ORDER),
        new_workspace_path(spark, "training_set"),
    )


PREPARE_TRAINING_SET_UNCAPPED_SQL = f"""
    SELECT src_group, url_id, {sql.VALUES}
    FROM (SELECT * FROM {sql.FEED} WHERE {sql.CITY_RESALE} AND {sql.ROOM_GROUPS}
          QUALIFY row_number() OVER (PARTITION BY src_group, url_id ORDER BY load_date DESC, src_seq DESC) = 1)
    WHERE {sql.WITHIN_FILE_LIMITS}"""


def room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected records per room count before any cleaning."""
    return profiles.rank_room_counts(
        Datasets(spark, data_dir).feed.select("src_seq", "rooms_count").distinct()
    )


ROOM_COUNTS_SQL = """
    SELECT rooms_count, count(DISTINCT src_seq) AS n_records,
           row_number() OVER (ORDER BY n_records DESC, rooms_count)::INT AS count_rank
    FROM listing_feed WHERE rooms_count IS NOT NULL GROUP BY rooms_count"""


def cross_group_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that appear in multiple room groups and are therefore duplicated in a training set."""
    return profiles.listings_in_several_groups(
        filter_valid_listing_ids(Datasets(spark, data_dir).feed), ROOM_GROUPS
    )


CROSS_GROUP_LISTINGS_SQL = f"""
    SELECT url_id, count(*)::INT AS n_groups, string_agg(src_group, ',' ORDER BY src_group) AS src_groups,
           sum(n)::BIGINT AS n_records, first(src_group ORDER BY n DESC, src_group) AS main_group
    FROM (SELECT url_id, src_group, count(*) AS n FROM {sql.FEED}
          WHERE url_id <> 0 AND {sql.ROOM_GROUPS} GROUP BY ALL)
    GROUP BY url_id HAVING count(*) > 1"""


def listing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each listing's author, price and area, keeping values that upserts overwrite."""
    with ScratchDir(spark) as scratch:
        versions = history.listing_versions(
            filter_valid_listing_ids(nan_to_null(Datasets(spark, data_dir).feed)),
            scratch,
        )
        return write_table(versions, new_workspace_path(spark, "listing_versions"))


LISTING_VERSION_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, (author, price, total_meters) IS DISTINCT FROM
                  lag((author, price, total_meters)) OVER (PARTITION BY url_id ORDER BY load_date, src_seq) AS is_new
        FROM {sql.FEED} WHERE url_id <> 0),
    numbered AS (
        SELECT *, (sum(is_new::INT) OVER (PARTITION BY url_id ORDER BY load_date, src_seq))::BIGINT AS version_no
        FROM marked)
    SELECT url_id, version_no, author, price, total_meters, count(*) AS n_records, min(load_date) AS valid_from,
           lead(min(load_date)) OVER (PARTITION BY url_id ORDER BY version_no) AS valid_to
    FROM numbered GROUP BY url_id, version_no, author, price, total_meters"""


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each listing was first and last seen, to find stale listings, which are never deleted."""
    datasets = Datasets(spark, data_dir)
    return history.lifetimes(datasets.raw, filter_valid_listing_ids(datasets.feed))


LISTING_LIFETIMES_SQL = f"""
    SELECT *, (last_seen::DATE - first_seen::DATE)::INT AS days_listed,
           ((max(last_seen) OVER ())::DATE - last_seen::DATE)::INT AS days_absent
    FROM (SELECT url_id, min(load_date) AS first_seen, max(load_date) AS last_seen, count(src_seq) AS n_records,
                 count(DISTINCT load_date::DATE) FILTER (src_seq IS NOT NULL) AS n_days_seen
          FROM (SELECT * FROM raw_data UNION ALL BY NAME SELECT * FROM {sql.FEED})
          WHERE url_id <> 0 GROUP BY url_id)"""


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listings collected per room group, by day, month and overall."""
    return profiles.estimate_reach(
        filter_valid_listing_ids(Datasets(spark, data_dir).feed)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings and sellers that account for at least 0.5% of the feed, such as pinned adverts."""
    return profiles.estimate_frequent_values(
        with_listing_id(Datasets(spark, data_dir).feed), ["url_id", "author"]
    )


def approx_price_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw table's price and area percentiles per room count, to choose the cleaning limits."""
    return profiles.estimate_percentiles(Datasets(spark, data_dir).raw)
