"""Compare each stream, run over several micro-batches with injected failures, against batch SQL on the full input."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from flatworth.queries.sql_parts import SNAPSHOT_FILES
from flatworth.sources.datasets import (
    SCHEMAS,
    Datasets,
    dataset_path,
    create_file_stream_reader,
)
from flatworth.sources.filesystem import Folder
from flatworth.sources.tables import read_table
from flatworth.sources.versions import VersionLog
from flatworth.streaming import requests
from tests.builders import day, values


class LandingZone:
    """A directory that receives a dataset file by file, with a stream that reads one file per micro-batch."""

    def __init__(self, spark, data_dir: str, name: str, folder: Path):
        folder.mkdir()
        self.folder, self.landed = folder, 0
        self.table = pq.read_table(dataset_path(data_dir, name))
        self.stream = create_file_stream_reader(
            spark, SCHEMAS[name], files_per_batch=1
        ).parquet(str(folder))

    def land(self, *batches: pa.Table) -> None:
        for batch in batches:
            self.landed += 1
            staging_path = self.folder / ".unfinished"
            pq.write_table(batch, staging_path)
            os.utime(staging_path, (self.landed, self.landed))
            staging_path.rename(self.folder / f"{self.landed}.parquet")

    def interleaved(self) -> list[pa.Table]:
        """Return three batches that each span the full time range, with a sixth of the rows duplicated across two."""
        row_indices = range(self.table.num_rows)
        return [
            self.table.take([i for i in row_indices if i % 6 in remainders])
            for remainders in ((4, 5), (2, 3), (0, 1, 5))
        ]

    def by_day(self, *end_days: int) -> list[pa.Table]:
        batch_date = pc.field("batch_date")
        day_ranges = zip((0, *end_days), end_days)
        return [
            self.table.filter((batch_date > day(start)) & (batch_date <= day(end)))
            for start, end in day_ranges
        ]


@pytest.fixture
def feed(spark, data_dir, tmp_path) -> LandingZone:
    return LandingZone(spark, data_dir, "listing_feed", tmp_path / "feed")


@pytest.fixture
def asked(spark, data_dir, tmp_path) -> LandingZone:
    return LandingZone(spark, data_dir, "price_requests", tmp_path / "requests")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def stop_after_first_commit(job) -> None:
    """Run the job and fail it after a micro-batch's first commit, before the checkpoint records that batch."""
    original_commit = VersionLog.commit

    def commit_then_fail(self, write, tag=None):
        original_commit(self, write, tag)
        if tag:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(VersionLog, "commit", commit_then_fail)
        job()


def run_with_restarts(job, landing_zone: LandingZone, batches: list[pa.Table]):
    landing_zone.land(batches[0])
    job()
    landing_zone.land(*batches[1:])
    stop_after_first_commit(job)
    return job()


def test_micro_batch_does_not_list_or_read_all_previous_batches(
    spark, data_dir, asked, output, monkeypatch
):
    listed_paths, original_glob = [], Folder.glob
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda *args: listed_paths.extend(matches := original_glob(*args)) or matches,
    )
    asked.land(*(asked.table.slice(10 * batch_index, 15) for batch_index in range(18)))
    scored_df = requests.score_request_stream(
        asked.stream, Datasets(spark, data_dir).saved_models, output
    )
    assert values(scored_df, "request_id") == sorted(
        set(asked.table["request_id"][:185].to_pylist())
    )
    assert (
        len(listed_paths) <= 1
        and len({file.rpartition("/")[0] for file in scored_df.inputFiles()}) == 4
    )
