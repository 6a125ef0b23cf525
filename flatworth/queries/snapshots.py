"""Queries on the CSV archives: listing snapshots and training files from earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.operators.cleaning import GROUP_CAP, Limits, count_funnel_stages
from flatworth.operators.constraints import reconcile
from flatworth.operators.ranking import last_per_key
from flatworth.operators.selection import filter_by_groups
from flatworth.plans import snapshots as jobs
from flatworth.queries import sql_parts as sql
from flatworth.queries.inputs import unpacked_folder
from flatworth.schemas import (
    ATTRIBUTE_TYPES,
    ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    SNAPSHOT_ORDER,
    TRAINING_COLUMNS,
)
from flatworth.sources.archives import repartition_packed_files, unpack_archive
from flatworth.sources.conform import nan_to_null
from flatworth.sources.datasets import Datasets
from flatworth.sources.scratch import new_workspace_path
from flatworth.sources.snapshots import bad_cells, inventory, snapshot_records
from flatworth.sources.tables import write_table
from flatworth.sources.training_files import read_training_files


def _read_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the packed snapshot archive directly, since reports do not need the files unpacked."""
    return repartition_packed_files(Datasets(spark, data_dir).read("snapshot_files"))


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filtered feed records as CSV snapshots, one per room group and fetch minute, and read them back."""
    folder = new_workspace_path(spark, "snapshots")
    jobs.land_snapshots(Datasets(spark, data_dir).feed, folder)
    return jobs.landed_snapshots(spark, folder)


COLLECT_SNAPSHOTS_SQL = f"""
    SELECT src_group, strftime(load_date, '%Y-%m-%d_%H-%M') AS snapshot,
           {", ".join(f"if({name}::TEXT = '', NULL, {name}) AS {name}" for name in ATTRIBUTES)}
    FROM {sql.FEED} WHERE {sql.CITY_RESALE} AND {sql.ROOM_GROUPS}"""


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of snapshot CSVs with differing headers into one typed table."""
    with unpacked_folder(spark, data_dir, "snapshot_files") as folder:
        return jobs.ingest_snapshots(
            spark, folder, new_workspace_path(spark, "snapshot_records")
        )


SNAPSHOT_SCAN_SQL = f"SELECT * FROM {sql.SNAPSHOT_RECORDS}"


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot before loading, reporting its group, timestamp, record count and header mismatches."""
    return inventory(_read_snapshot_archive(spark, data_dir))


SNAPSHOT_INVENTORY_SQL = f"""
    SELECT file_name, src_group, load_date, status,
           if(status = 'ok', len(records), NULL) AS n_records,
           if(status = 'ok', len([r FOR r IN records IF len(r) <> len(names)]), NULL) AS n_ragged,
           if(status = 'ok', array_to_string(list_sort(missing), ','), NULL) AS missing_columns,
           if(status = 'ok', array_to_string(list_sort(extra), ','), NULL) AS extra_columns
    FROM (SELECT *, [n FOR n IN {list(ATTRIBUTES)} IF NOT list_contains(names, n)] AS missing,
                 [n FOR n IN names IF NOT list_contains({list(ATTRIBUTES)}, n)] AS extra
          FROM {sql.SNAPSHOT_FILES})"""


def snapshot_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine numeric cells that fail to parse, so that no value silently becomes null."""
    return write_table(
        bad_cells(_read_snapshot_archive(spark, data_dir)),
        new_workspace_path(spark, "bad_cells"),
    )


SNAPSHOT_BAD_CELLS_SQL = f"WITH records AS {sql.SNAPSHOT_CELLS}" + " UNION ALL ".join(
    f"""
    SELECT file_name, record_no, '{name}' AS column_name, cells[list_position(names, '{name}')] AS cell_text
    FROM records
    WHERE cell_text <> '' AND {sql.number("cell_text", ATTRIBUTE_TYPES[name].simpleString())} IS NULL"""
    for name in NUMERIC_ATTRIBUTES
)


def combine_snapshot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each group's snapshots into one sorted CSV of its 1,500 newest distinct listings."""
    with unpacked_folder(spark, data_dir, "snapshot_files") as folder:
        return jobs.combine_groups(
            spark, folder, new_workspace_path(spark, "combined_groups")
        )


COMBINE_SNAPSHOT_GROUPS_SQL = f"""
    SELECT src_group, url_id, id_rank, {sql.ATTRIBUTES} FROM {sql.cap_listings_per_group(sql.SNAPSHOT_RECORDS)}"""


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from the snapshot folder: derive keys, deduplicate, cap, filter and project."""
    with unpacked_folder(spark, data_dir, "snapshot_files") as folder:
        training_df = jobs.write_training_set(
            spark, folder, new_workspace_path(spark, "training_set"), cap=GROUP_CAP
        )
    return training_df.drop("is_collected")


PREPARE_TRAINING_SET_SQL = f"SELECT * FROM {sql.TRAINING_SET}"


def prepare_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory training set: all snapshot records except those with an unknown room count."""
    with unpacked_folder(spark, data_dir, "snapshot_files") as folder:
        return jobs.write_exploratory_set(
            spark, folder, new_workspace_path(spark, "exploratory_set")
        )


PREPARE_MINIMAL_SQL = f"""
    SELECT url_id, {sql.VALUES} FROM {sql.SNAPSHOT_RECORDS}
    WHERE {sql.ROOM_GROUPS} AND rooms_count IS DISTINCT FROM -1"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot records remaining after each cleaning stage, per room group."""
    return count_funnel_stages(
        snapshot_records(_read_snapshot_archive(spark, data_dir)), SNAPSHOT_ORDER
    )


CLEANING_FUNNEL_SQL = f"""
    WITH records AS {sql.SNAPSHOT_RECORDS},
    uncapped AS (
        SELECT src_group, count(*) AS n_records, count(DISTINCT url_id) AS n_distinct FROM records GROUP BY ALL),
    capped AS (
        SELECT src_group, count(*) AS n_capped, count(*) FILTER (total_meters <= 90) AS n_area_ok,
               count(*) FILTER (total_meters <= 90 AND price <= 55000000) AS n_price_ok,
               count(*) FILTER ({sql.WITHIN_FILE_LIMITS}) AS n_rooms_ok,
               count(*) FILTER ({sql.WITHIN_FILE_LIMITS} AND {sql.USABLE}) AS n_complete
        FROM {sql.cap_listings_per_group("records")} GROUP BY ALL)
    SELECT src_group, coalesce(COLUMNS('^n_'), 0)
    FROM (VALUES ('1'), ('2'), ('3'), ('4')) wanted(src_group)
    LEFT JOIN uncapped USING (src_group) LEFT JOIN capped USING (src_group)"""


def training_path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the training rows derived from snapshots with the stored processed table, by listing ID."""
    records = filter_by_groups(
        snapshot_records(_read_snapshot_archive(spark, data_dir))
    )
    latest_df = last_per_key(records, ["url_id"], SNAPSHOT_ORDER, TRAINING_COLUMNS)
    processed_df = nan_to_null(Datasets(spark, data_dir).processed)
    return reconcile(
        latest_df.filter(Limits().passed(keep_null_rooms=True)), processed_df
    )


TRAINING_PATH_RECONCILIATION_SQL = f"""
    WITH filed AS (
        SELECT * FROM (SELECT * FROM {sql.SNAPSHOT_RECORDS} WHERE {sql.ROOM_GROUPS}
                       QUALIFY row_number() OVER (PARTITION BY url_id ORDER BY {sql.NEWEST_SNAPSHOT_FIRST}) = 1)
        WHERE {sql.WITHIN_FILE_LIMITS}),
    compared AS (
        SELECT url_id, f.url_id IS NULL AS not_filed, p.url_id IS NULL AS not_stored,
               f.price AS file_price, p.price AS table_price, concat_ws(',',
               {", ".join(f"if(f.{c} IS DISTINCT FROM p.{c}, '{c}', NULL)" for c in TRAINING_COLUMNS)}) AS unequal
        FROM filed f FULL JOIN processed_data p USING (url_id))
    SELECT url_id,
           CASE WHEN not_filed THEN 'only_table' WHEN not_stored THEN 'only_files'
                WHEN unequal = '' THEN 'equal' ELSE 'different' END AS status,
           if(status = 'different', unequal, NULL) AS differing_columns, file_price, table_price
    FROM compared"""


def training_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of training CSVs, whose unnamed first column is a row index, into one typed table."""
    folder = unpack_archive(
        Datasets(spark, data_dir).read("training_files"),
        new_workspace_path(spark, "training_files"),
    )
    return read_training_files(spark, folder)


TRAINING_FILE_SCAN_SQL = f"SELECT * FROM {sql.TRAINING_RECORDS}"
