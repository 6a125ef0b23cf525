from collections.abc import Iterator

import pytest


@pytest.fixture
def small_batches(spark) -> Iterator[None]:
    """Use small Arrow batches to exercise groups and texts at batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
