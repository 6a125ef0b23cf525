"""Helpers that set up the directories and tables used by the queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from flatworth.models.store import ModelStore
from flatworth.plans.tables import ListingTables
from flatworth.sources.archives import unpack_archive
from flatworth.sources.datasets import Datasets, dataset_path
from flatworth.sources.scratch import ScratchDir, new_workspace_path


@contextmanager
def unpacked_folder(spark: SparkSession, data_dir: str, name: str) -> Iterator[str]:
    """Unpack an archive into a temporary directory that is removed when the context exits."""
    with ScratchDir(spark) as scratch:
        yield unpack_archive(Datasets(spark, data_dir).read(name), scratch.path)


def open_listing_tables(spark: SparkSession, data_dir: str) -> ListingTables:
    """Open the raw and processed tables, initialized from the input datasets. Commits go to a new directory."""
    base_paths = (
        dataset_path(data_dir, name) for name in ("raw_data", "processed_data")
    )
    return ListingTables(spark, new_workspace_path(spark, "tables"), *base_paths)


def create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_workspace_path(spark, "models"))
