"""Queries that maintain and validate the stored raw and processed tables."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.operators import upserts
from flatworth.operators.constraints import orphans
from flatworth.operators.selection import filter_valid_listing_ids, with_listing_id
from flatworth.plans import tables as jobs
from flatworth.plans.quality import check_keys
from flatworth.queries import sql_parts as sql
from flatworth.queries.inputs import open_listing_tables, unpacked_folder
from flatworth.sources.conform import nan_to_null
from flatworth.sources.datasets import Datasets
from flatworth.sources.scratch import new_workspace_path


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the raw table: insert new keys, and update only author, price and area for existing keys."""
    tables = open_listing_tables(spark, data_dir)
    jobs.load_raw(tables, Datasets(spark, data_dir).feed)
    return tables.raw.read()


LOAD_RAW_TABLE_SQL = f"SELECT * FROM {sql.LOADED_RAW}"


def refresh_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw rows that are within the limits into the processed table, without deleting any rows."""
    tables = open_listing_tables(spark, data_dir)
    jobs.refresh_processed(tables)
    return tables.processed.read()


REFRESH_PROCESSED_TABLE_SQL = f"SELECT * FROM {sql.refresh_processed('raw_data')}"


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the raw and processed tables as one batch, and return each listing's state in both."""
    tables = open_listing_tables(spark, data_dir)
    jobs.refresh(tables, Datasets(spark, data_dir).feed)
    return tables.overview()


REFRESH_TABLES_SQL = f"WITH loaded AS {sql.LOADED_RAW} {sql.overview('loaded', sql.refresh_processed('loaded'))}"


def rebuild_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the processed table from the raw table, deleting stale and orphaned rows; return the action per key."""
    return jobs.rebuild_processed(open_listing_tables(spark, data_dir))


REBUILD_PROCESSED_TABLE_SQL = f"""
    SELECT url_id,
           CASE WHEN p.url_id IS NULL THEN 'inserted' WHEN r IS NOT DISTINCT FROM p THEN 'unchanged'
                WHEN r.url_id IS NOT NULL THEN 'updated'
                WHEN url_id IN (SELECT url_id FROM raw_data) THEN 'deleted_stale' ELSE 'deleted_orphan' END AS action,
           r.* EXCLUDE (url_id)
    FROM (SELECT url_id, {sql.VALUES} FROM raw_data WHERE {sql.WITHIN_LIMITS}) r
    FULL JOIN (SELECT url_id, {sql.VALUES} FROM processed_data) p USING (url_id)"""


def backfill_raw_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from scratch by replaying the snapshot archive, e.g. to recover a lost table."""
    tables = jobs.ListingTables(spark, new_workspace_path(spark, "tables"))
    with unpacked_folder(spark, data_dir, "snapshot_files") as folder:
        jobs.backfill_raw(tables, folder)
    return tables.raw.read()


BACKFILL_RAW_FROM_SNAPSHOTS_SQL = f"""
    SELECT * FROM {sql.upsert(sql.SNAPSHOT_RECORDS, "load_date NULLS FIRST, file_name, record_no")}"""


def upsert_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview upserting the feed into the raw table, returning the action and the old and new values per key."""
    datasets = Datasets(spark, data_dir)
    return upserts.preview_upsert(
        nan_to_null(datasets.raw), jobs.table_records(datasets.feed)
    )


UPSERT_MATCH_SQL = f"""
    SELECT url_id,
           CASE WHEN o.url_id IS NULL THEN 'inserted' WHEN b.n IS NULL THEN 'untouched'
                WHEN (o.author, o.price, o.total_meters) IS DISTINCT FROM (n.author, n.price, n.total_meters)
                THEN 'updated' ELSE 'unchanged' END AS action,
           coalesce(b.n, 0) AS n_records, o.author AS old_author, n.author AS new_author, o.price AS old_price,
           n.price AS new_price, o.total_meters AS old_total_meters, n.total_meters AS new_total_meters
    FROM {sql.LOADED_RAW} n LEFT JOIN {sql.RAW} o USING (url_id)
    LEFT JOIN (SELECT url_id, count(*) AS n FROM {sql.RAW_LOAD_BATCH} GROUP BY url_id) b USING (url_id)"""


def frozen_column_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller corrections missing from the raw table because upserts update only author, price and area."""
    datasets = Datasets(spark, data_dir)
    return upserts.ignored_amendments(
        datasets.raw, filter_valid_listing_ids(datasets.feed)
    )


FROZEN_COLUMN_CONFLICTS_SQL = f"""
    WITH latest AS (
        SELECT * FROM {sql.FEED} WHERE url_id <> 0
        QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY batch_date DESC, src_seq DESC) = 1),
    kept AS (
        SELECT * FROM (SELECT * FROM raw_data UNION ALL BY NAME SELECT * FROM {sql.FEED})
        QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY batch_date NULLS FIRST, src_seq) = 1)
    """ + " UNION ALL ".join(
    f"""
    SELECT url_id, '{name}' AS column_name, kept.{name}::TEXT AS kept_value, latest.{name}::TEXT AS latest_value
    FROM kept JOIN latest USING (url_id) WHERE kept.{name} IS DISTINCT FROM latest.{name}"""
    for name in upserts.AMENDED_ATTRIBUTES
)


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each daily load: records, late records, keys inserted, updated or unchanged, and table size."""
    datasets = Datasets(spark, data_dir)
    return upserts.summarize_loads(
        nan_to_null(datasets.raw), jobs.table_records(datasets.feed)
    )


DAILY_LOAD_SUMMARY_SQL = f"""
    WITH states AS (
        SELECT run, url_id, (author, price, total_meters) AS now, count(*) OVER (PARTITION BY run) AS raw_rows,
               lag((author, price, total_meters)) OVER (PARTITION BY url_id ORDER BY run) AS yesterday
        FROM {sql.RAW_BY_RUN}),
    stored AS (SELECT url_id, (author, price, total_meters) AS at_start FROM {sql.RAW}),
    touched AS (
        SELECT batch_date AS run, url_id, count(*) AS n, count(*) FILTER (load_date::DATE < batch_date) AS late
        FROM {sql.RAW_LOAD_BATCH} GROUP BY ALL)
    SELECT run AS batch_date, sum(n)::BIGINT AS n_records, sum(late)::BIGINT AS n_late,
           count(*) FILTER (earlier IS NULL) AS n_inserted,
           count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM now) AS n_updated,
           count(*) FILTER (earlier IS NOT DISTINCT FROM now) AS n_unchanged, max(raw_rows) AS raw_rows
    FROM (SELECT *, coalesce(yesterday, at_start) AS earlier
          FROM touched JOIN states USING (run, url_id) LEFT JOIN stored USING (url_id))
    GROUP BY run"""


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the primary-key and unique-URL constraints on both stored tables and on the incoming feed."""
    datasets = Datasets(spark, data_dir)
    tables = {name: datasets.read(name) for name in ("raw_data", "processed_data")}
    tables["listing_feed"] = with_listing_id(datasets.feed)
    return check_keys(tables, new_workspace_path(spark, "repeated_keys"))


KEY_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
           count(value) FILTER (n > 1) AS n_repeated_values, n_rows - n_null - count(value) AS n_surplus_rows,
           n_repeated_values = 0 AND (n_null = 0 OR column_name = 'url') AS passed
    FROM (SELECT {key_expr} AS value, count(*) AS n FROM {table} GROUP BY ALL)"""
    for table, column, key_expr in (
        ("raw_data", "url_id", "url_id"),
        ("raw_data", "url", "url"),
        ("processed_data", "url_id", "url_id"),
        ("listing_feed", "url_id", sql.URL_ID),
        ("listing_feed", "url", "url"),
    )
)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the processed rows that violate the foreign key to the raw table."""
    datasets = Datasets(spark, data_dir)
    return orphans(datasets.processed, datasets.raw)


ORPHAN_CHECK_SQL = (
    f"SELECT url_id, {sql.VALUES} FROM processed_data ANTI JOIN raw_data USING (url_id)"
)
