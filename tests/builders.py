"""Test data builders. All listings, sellers and requests here are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from functools import partial
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flatworth import schemas
from flatworth.models import trees
from flatworth.sources.datasets import SCHEMAS, dataset_path
from flatworth.sources.frames import create_small_df

DEFAULT_FLAT = {
    "rooms_count": 1,
    "floor": 3,
    "floors_count": 9,
    "total_meters": 40.0,
    "price": 10_000_000,
}
FAST_FITS = {
    "forest": partial(trees.fit_forest, trees=5),
    "boosting": partial(trees.fit_boosting, stages=5),
}


def day(offset: int) -> date:
    return date(2025, 3, 31) + timedelta(days=offset)


def noon(offset: int) -> datetime:
    return datetime(2025, 3, 31, 12) + timedelta(days=offset)


def url(listing_id: int) -> str:
    return f"https://listings.example/sale/flat/{listing_id}/"


def make_feed_record(
    src_seq: int, listing_id: int, on: int = 1, **overrides: object
) -> dict:
    """Build a feed record that passes all filters, fetched and delivered on day offset ``on``."""
    search_fields = {
        "src_group": "1",
        "object_type": "secondary",
        "location": "Москва",
        "deal_type": "sale",
    }
    ingestion_fields = {
        "src_seq": src_seq,
        "batch_date": day(on),
        "load_date": noon(on),
    }
    return {
        **ingestion_fields,
        **search_fields,
        "url": url(listing_id),
        "author": "A",
        **DEFAULT_FLAT,
        **overrides,
    }


def make_table_row(listing_id: int, **overrides: object) -> dict:
    """Build a row for the raw or processed table."""
    return {
        "url_id": listing_id,
        "load_date": noon(-30),
        "url": url(listing_id),
        "author": "A",
        **DEFAULT_FLAT,
        **overrides,
    }


def make_request(
    request_id: int, received_at: datetime = noon(1), **fields: object
) -> dict:
    body = {"area": "50", "rooms": "2", "total_floors": "9", "floor": "3", **fields}
    return {
        "request_id": request_id,
        "received_at": received_at,
        "caller": "web",
        "body": json.dumps(body),
    }


def make_saved_model(
    name: str, intercept: float = 0.0, per_metre: float = 100_000.0
) -> dict:
    weights = {**dict.fromkeys(schemas.WEIGHTS, 0.0), "w_total_meters": per_metre}
    return {"model_name": name, "intercept": intercept, **weights}


def random_flats(count: int, seed: int = 0) -> list[dict]:
    """Generate table rows with noisy prices that increase with area and are lower on the ground floor."""
    rng, flats = random.Random(seed), []
    for listing_id in range(1, count + 1):
        floors = rng.choice([5, 9, 12, 17])
        area = round(rng.uniform(20, 90), 1)
        floor = rng.randint(1, floors)
        price = int(area * (200_000 if floor == 1 else 300_000) + rng.gauss(0, 500_000))
        features = {
            "rooms_count": rng.randint(1, 4),
            "floor": floor,
            "floors_count": floors,
        }
        flats.append(
            make_table_row(listing_id, **features, total_meters=area, price=price)
        )
    return flats


def random_texts(alphabet: str, max_length: int, count: int = 5000) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def digest(listing_id: int) -> str:
    return md5(f"42:{listing_id}".encode()).hexdigest()


def is_test(listing_id: int) -> bool:
    return digest(listing_id) < "33333333"


def make_feed_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_small_df(spark, schemas.FEED_SCHEMA, rows)


def make_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_small_df(spark, schemas.RAW_SCHEMA, rows)


def make_processed_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_small_df(spark, schemas.PROCESSED_SCHEMA, rows)


def make_requests_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_small_df(spark, schemas.REQUESTS_SCHEMA, rows)


def make_models_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_small_df(spark, schemas.SAVED_MODELS_SCHEMA, rows)


def make_files_df(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    rows = ({"file_name": name, "content": content} for name, content in files.items())
    return create_small_df(spark, schemas.PACKED_FILES_SCHEMA, rows)


def make_snapshot_csv(rows: Iterable[Mapping]) -> str:
    """Return snapshot CSV text containing the URL, features and price of each row."""
    columns = ("url", *schemas.TRAINING_COLUMNS)
    lines = [
        columns,
        *(
            [("" if row[name] is None else str(row[name])) for name in columns]
            for row in rows
        ),
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def write_folder(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def write_datasets(folder: Path, **rows_by_dataset: list[dict]) -> str:
    """Write every dataset as Parquet and return the folder path. Unspecified datasets are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_dataset.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, dataset_path(str(folder), name))
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples (nulls first), or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows
