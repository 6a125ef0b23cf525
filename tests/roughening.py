"""Copy the datasets and inject synthetic edge cases for testing.

Adds nulls, extreme values and timestamps in a daylight-saving gap. To create skew, one feed record and one request
are duplicated until they make up a third of their tables. Each dataset is shuffled and split across several files.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flatworth.sources.datasets import SCHEMAS, dataset_path

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
EDGE_CASE_TEXTS = [None, "", " ", "null", 'a "b",\r\nc\\']
EDGE_CASE_VALUES = {
    "url": [None, "", "123", "/0/", "/77\n", f"/{2**63 - 1}", f"/{2**63}/"],
    "author": EDGE_CASE_TEXTS,
    "district": EDGE_CASE_TEXTS,
    "location": [None, "москва"],
    "floor": [None, -1, 5000],
    "floors_count": [None, 0],
    "rooms_count": [None, -1, -2],
    "total_meters": [None, float("nan"), float("inf"), float("-inf"), 90.0, 0.0],
    "price": [None, 55_000_000, 55_000_001, -2_000_000, 2**62],
    "caller": EDGE_CASE_TEXTS,
    "body": [
        None,
        "{}",
        '{"area": 1e6, "rooms": -3, "total_floors": ".5", "floor": " -2. "}',
    ],
    "received_at": [DST_GAP_TIMESTAMP, datetime(2031, 1, 1)],
}
EDGE_CASES_BY_DATASET = {
    "listing_feed": {"load_date": [DST_GAP_TIMESTAMP], "src_group": ["", "01", " 1"]},
    "raw_data": {"load_date": [None, datetime(2025, 5, 1)]},
}
EDGE_CASE_PREFIXES = [
    "_",
    ".",
    "1_2025-03-09_02-30 a+b:c ",
    "2_2025-02-30_10-00",
    "дом/",
]


def inject_edge_cases(data_dir: str, output_dir: Path) -> str:
    rng = random.Random(0)
    for name in SCHEMAS:
        table = pq.read_table(dataset_path(data_dir, name))
        key_column, edge_cases = table.column_names[0], {
            **EDGE_CASE_VALUES,
            **EDGE_CASES_BY_DATASET.get(name, {}),
        }
        rows = list({row[key_column]: row for row in table.to_pylist()}.values())
        for row in rows:
            row.update(
                {
                    column: rng.choice(edge_cases[column])
                    for column in row
                    if column in edge_cases and rng.random() < 0.04
                }
            )
            if "batch_date" in row and rng.random() < 0.04:
                row["batch_date"] += timedelta(days=rng.randint(-3, 3))
            if "file_name" in row and rng.random() < 0.2:
                row["file_name"] = rng.choice(EDGE_CASE_PREFIXES) + row["file_name"]
        if name in ("listing_feed", "price_requests"):
            rows += [rng.choice(rows)] * (len(rows) // 2)
        rng.shuffle(rows)
        dataset_dir = Path(dataset_path(str(output_dir), name))
        dataset_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                dataset_dir / f"{part}.parquet",
            )
    return str(output_dir)
