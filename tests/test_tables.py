import pytest
from flatworth.operators.cleaning import get_latest_valid_rows
from flatworth.operators.selection import with_listing_id
from flatworth.plans.quality import check_keys, quarantine_missing_ids
from flatworth.schemas import PROCESSED_SCHEMA, RAW_SCHEMA
from flatworth.sources.conform import conform_to_schema, normalize_headers
from flatworth.sources.tables import read_table
from tests.builders import (
    make_feed_df,
    noon,
    make_processed_df,
    make_raw_df,
    make_feed_record,
    make_table_row,
    url,
    values,
)

BATCH = [
    make_feed_record(1, 1, author="B", floor=9, total_meters=41.0, price=60_000_000),
    make_feed_record(2, 2, author="C", floor=2, total_meters=50.0, price=20_000_000),
    make_feed_record(
        3,
        2,
        author=None,
        floor=7,
        total_meters=51.0,
        price=21_000_000,
        load_date=noon(-5),
    ),
    make_feed_record(4, 3, src_group="4"),
]
RAW_AFTER_BATCH = [
    (1, noon(-30), "B", 3, 41.0, 60_000_000),
    (2, noon(1), None, 2, 51.0, 21_000_000),
]
RAW_COLUMNS = ("url_id", "load_date", "author", "floor", "total_meters", "price")


def test_conforming_nulls_invalid_values_and_rejects_duplicate_column_names(spark):
    conformed_df = conform_to_schema(
        spark.sql("VALUES (2.5D, double('NaN'), 7) AS (floor, total_meters, price)"),
        PROCESSED_SCHEMA,
    )
    assert values(conformed_df, "floor", "total_meters", "price") == [(None, None, 7)]
    with pytest.raises(ValueError, match="price"):
        normalize_headers(spark.sql("VALUES (1, 2) AS (price, `Price `)"))


def test_older_valid_row_takes_precedence_over_newer_invalid_row(spark):
    raw_df = make_raw_df(
        spark, [make_table_row(1), make_table_row(2, load_date=noon(1))]
    )
    latest_valid_df = get_latest_valid_rows(
        raw_df, with_listing_id(make_feed_df(spark, BATCH[:3]))
    )
    assert values(latest_valid_df, "url_id", "src_seq", "price") == [
        (1, None, 10_000_000),
        (2, 2, 20_000_000),
    ]


def test_key_check_writes_duplicate_keys(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        [
            make_table_row(1),
            make_table_row(1),
            make_table_row(1, url=None),
            make_table_row(2, url=None),
        ],
    )
    processed_df = make_processed_df(spark, [make_table_row(1), make_table_row(None)])
    report_df = check_keys({"raw": raw_df, "processed": processed_df}, str(tmp_path))
    assert values(report_df, *report_df.columns) == [
        ("processed", "url_id", 2, 1, 0, 0, False),
        ("raw", "url", 4, 2, 1, 1, False),
        ("raw", "url_id", 4, 0, 1, 2, False),
    ]
    assert values(read_table(spark, str(tmp_path)), "value", "n_rows") == [
        ("1", 3),
        (url(1), 2),
    ]


def test_quarantines_full_records_with_missing_ids(spark, tmp_path):
    feed_df = make_feed_df(
        spark,
        [
            make_feed_record(1, 1),
            make_feed_record(2, 0, url=None),
            make_feed_record(3, 0, url="/draft"),
        ]
        * 2,
    )
    assert values(
        quarantine_missing_ids(feed_df, str(tmp_path)), "src_seq", "url_id"
    ) == [(1, 1), (2, 0), (3, 0)]
    assert values(
        read_table(spark, str(tmp_path)), "src_seq", "id_status", "author"
    ) == [
        (2, "null_url", "A"),
        (3, "no_id", "A"),
    ]
