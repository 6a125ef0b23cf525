import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flatworth.models import trees
from flatworth.session import build_session
from tests.builders import FAST_FITS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to catch code that applies the session time zone to naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the datasets sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs are distributed across tasks like a large table."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def short_fits(monkeypatch) -> None:
    for model_type, fit_fn in FAST_FITS.items():
        monkeypatch.setattr(trees, f"fit_{model_type}", fit_fn)
