"""Queries on a few made-up rows, against results worked out by hand or with NumPy."""

from datetime import date, datetime, timedelta

import pytest

from flatworth.queries.registry import QUERIES
from tests.brute_force import compute_least_squares_metrics, predict_by_least_squares
from tests.builders import (
    digest,
    is_test,
    noon,
    random_flats,
    make_feed_record,
    make_request,
    make_saved_model,
    make_snapshot_csv,
    make_table_row,
    values,
    write_datasets,
)

NAN = float("nan")
NEW_MODEL = "model_20250502_000000"
OLD_MODEL = "model_20250501_000000"
MODELS = [
    make_saved_model(NEW_MODEL),
    make_saved_model(OLD_MODEL, intercept=1_000_000.0, per_metre=80_000.0),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **rows: QUERIES[name](
        spark, write_datasets(tmp_path, saved_models=MODELS, **rows)
    )


def make_snapshot_archive(files: dict[str, list[dict]]) -> list[dict]:
    """Snapshot files that landed in the given order."""
    landed = enumerate(files.items())
    return [
        {"file_name": name, "modified_at": noon(i), "content": make_snapshot_csv(rows)}
        for i, (name, rows) in landed
    ]


def assert_fit(row, train: list[dict], test: list[dict]) -> None:
    expected = {
        "n_train": len(train),
        "n_test": len(test),
        **compute_least_squares_metrics(train, test),
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def split_train_test(flats: list[dict]) -> list[list[dict]]:
    return [
        [flat for flat in flats if is_test(flat["url_id"]) == side]
        for side in (False, True)
    ]


FEED_RECORDS = [
    *[make_feed_record(1, 7, on=2, price=1)] * 2,
    make_feed_record(2, 7, on=2, price=2, total_meters=NAN),
    make_feed_record(3, 7, on=3, load_date=noon(1), price=3),
    make_feed_record(4, 7, src_group="2", price=4, rooms_count=None),
    make_feed_record(5, 0, url=None, price=5),
    make_feed_record(6, 9, deal_type="rent", price=6),
]


def test_the_latest_fetch_wins_and_copies_count_once(run):
    result = run("dedup_listings", listing_feed=FEED_RECORDS)
    assert values(
        result, "src_group", "url_id", "n_records", "price", "total_meters"
    ) == [
        ("1", 0, 1, 5, 40),
        ("1", 7, 3, 2, None),
        ("1", 9, 1, 6, 40),
        ("2", 7, 1, 4, 40),
    ]


def test_a_listing_whose_newest_record_fails_leaves_the_uncapped_set(run):
    result = run("prepare_training_set_uncapped", listing_feed=FEED_RECORDS)
    assert values(result, "src_group", "url_id", "price") == [("1", 0, 5), ("2", 7, 4)]


def test_each_stage_of_the_funnel_takes_its_own_rows(run):
    faults = [
        {"total_meters": 91.0},
        {"price": None},
        {"rooms_count": -1},
        {"rooms_count": None},
        {"floor": None},
    ]
    flats = [make_table_row(i) for i in (1, *range(1, 1501))] + [
        make_table_row(2000 + i, **fault) for i, fault in enumerate(faults)
    ]
    result = run(
        "cleaning_funnel",
        snapshot_files=make_snapshot_archive({"1_a.csv": flats, "5_a.csv": flats[:3]}),
    )
    nothing = [(group, 0, 0, 0, 0, 0, 0, 0) for group in "234"]
    assert values(result, *result.columns) == [
        ("1", 1506, 1505, 1500, 1499, 1498, 1497, 1495),
        *nothing,
    ]


def test_reconciliation_names_the_columns_that_differ(run):
    files = {
        "1_a.csv": [
            make_table_row(1, floor=None),
            make_table_row(2),
            make_table_row(3, price=3),
        ],
        "2_a.csv": [make_table_row(2, floor=8, price=2)],
    }
    table = [
        make_table_row(1, floor=None),
        make_table_row(2, price=20),
        make_table_row(4, price=4),
    ]
    result = run(
        "training_path_reconciliation",
        snapshot_files=make_snapshot_archive(files),
        processed_data=table,
    )
    assert values(result, *result.columns) == [
        (1, "equal", None, 10_000_000, 10_000_000),
        (2, "different", "floor,price", 2, 20),
        (3, "only_files", None, 3, None),
        (4, "only_table", None, None, 4),
    ]


def test_the_preview_tells_each_key_s_action(run):
    feed = [
        *[make_feed_record(1, 1, on=2, price=None)] * 2,
        make_feed_record(2, 1, price=5),
        make_feed_record(3, 2),
        make_feed_record(4, 4, price=4),
    ]
    result = run(
        "upsert_match",
        listing_feed=feed,
        raw_data=[
            make_table_row(1, price=1),
            make_table_row(2),
            make_table_row(3, price=3),
        ],
    )
    assert values(
        result, "url_id", "action", "n_records", "old_price", "new_price"
    ) == [
        (1, "updated", 2, 1, None),
        (2, "unchanged", 1, 10_000_000, 10_000_000),
        (3, "untouched", 0, 3, 3),
        (4, "inserted", 1, None, 4),
    ]


def test_conflicts_compare_the_kept_with_the_latest_value(run):
    feed = [
        make_feed_record(1, 1, floor=5),
        make_feed_record(2, 1, street=""),
        make_feed_record(3, 2, floor=1),
        make_feed_record(4, 2, floor=2, price=1),
    ]
    feed.append(make_feed_record(5, 0, floor=7))
    result = run(
        "frozen_column_conflicts",
        listing_feed=feed,
        raw_data=[make_table_row(0), make_table_row(1)],
    )
    assert values(result, *result.columns) == [
        (1, "street", None, ""),
        (2, "floor", "1", "2"),
    ]


def test_linear_predictions(run):
    train, test = split_train_test(flats := random_flats(100))
    result = (
        run("linear_predict", processed_data=[*flats, make_table_row(101, floor=None)])
        .orderBy("url_id")
        .collect()
    )
    assert [row.prediction for row in result] == pytest.approx(
        predict_by_least_squares(train, test)
    )


def test_each_fold_is_tested_on_a_fit_to_the_others(run):
    flats = random_flats(100)
    bounds = ("33333333", "66666666", "99999999", "cccccccc")
    folds = [sum(bound < digest(flat["url_id"]) for bound in bounds) for flat in flats]
    result = run("linear_cross_validation", processed_data=flats).collect()
    assert sorted(row.fold for row in result) == [0, 1, 2, 3, 4]
    for row in result:
        assert_fit(
            row,
            *(
                [f for f, fold in zip(flats, folds) if (fold == row.fold) == side]
                for side in (False, True)
            ),
        )


def test_each_pair_of_limits_has_its_own_rows_and_fit(run):
    flats = [
        {**f, "total_meters": f["total_meters"] + 15, "price": f["price"] + 30_000_000}
        for f in random_flats(300)
    ]
    result = run(
        "filter_limit_sweep", raw_data=[*flats, make_table_row(301, rooms_count=-1)]
    ).collect()
    assert len({row.n_train for row in result}) == 4
    for row in result:
        assert_fit(
            row,
            *split_train_test(
                [
                    f
                    for f in flats
                    if f["total_meters"] <= row.max_area and f["price"] <= row.max_price
                ]
            ),
        )


def test_a_month_is_tested_on_a_fit_to_at_least_ten_earlier_rows(run):
    flats = random_flats(61)
    months = [1] * 9 + [2] * 21 + [4] * 20 + [5] * 10
    raw = [
        {**flat, "load_date": datetime(2024, month, 28)}
        for flat, month in zip(flats, months)
    ]
    april, may = (
        run("monthly_backtest", processed_data=flats, raw_data=raw)
        .orderBy("month_start")
        .collect()
    )
    assert (april.month_start, may.month_start) == (date(2024, 4, 1), date(2024, 5, 1))
    assert_fit(april, flats[:30], flats[30:50])
    assert_fit(may, flats[:50], flats[50:60])


def test_the_three_stages_report_their_own_rows_and_errors(run):
    train, test = split_train_test(flats := random_flats(60))
    files = {
        "1_a.csv": [
            *flats,
            flats[0],
            make_table_row(61, floor=None),
            make_table_row(62, price=None),
        ],
        "5_a.csv": flats,
    }
    prepare, tested, trained = (
        run("prepare_then_train", snapshot_files=make_snapshot_archive(files))
        .orderBy("stage")
        .collect()
    )
    assert tuple(prepare) == ("prepare", 63, 61, *[None] * 9)
    for row, own in ((tested, test), (trained, train)):
        expected = {
            "n_read": 61,
            "n_used": len(own),
            **compute_least_squares_metrics(train, own),
        }
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_a_model_swap_moves_each_caller_s_quotes(run):
    asked = [
        *[make_request(1, area="40")] * 2,
        make_request(2, area="80"),
        make_request(3, area="x"),
        {**make_request(4), "caller": None},
    ]
    result = run("model_swap_impact", price_requests=asked)
    assert values(result, *result.columns) == [
        (None, NEW_MODEL, OLD_MODEL, 1, 0, 0, 0),
        ("web", NEW_MODEL, OLD_MODEL, 2, 200_000, 400_000, 600_000),
    ]


def test_only_train_rows_set_the_ranges_and_their_ends_are_inside(run):
    train, test = (
        [flat["url_id"] for flat in side] for side in split_train_test(random_flats(20))
    )
    table = [
        make_table_row(train[0]),
        make_table_row(train[1], rooms_count=2, total_meters=50.0),
        make_table_row(test[0], total_meters=89.0),
    ]
    asked = [
        make_request(1),
        make_request(2, area="51", rooms="0"),
        make_request(3, area="-1"),
    ]
    result = run("request_range_check", processed_data=table, price_requests=asked)
    assert values(result, *result.columns) == [
        (2, "rooms_count", 0, 1, 2),
        (2, "total_meters", 51, 40, 50),
    ]


def test_each_district_lists_its_ten_largest_gaps(run):
    north = [
        make_table_row(i, district="north", price=3_000_000 - i // 2) for i in range(12)
    ]
    others = [
        make_table_row(20, price=3_999_999),
        make_table_row(21, price=4_000_000),
        make_table_row(22, price=1, total_meters=91.0),
    ]
    result = (
        run("underpriced_listings", raw_data=north + others)
        .orderBy("district", "gap_rank")
        .collect()
    )
    assert [row.url_id for row in result] == [20, 10, 11, 8, 9, 6, 7, 4, 5, 2, 3]
    assert [row.gap for row in result[:2]] == [1, 1_000_005]


def test_errors_by_segment_have_subtotals(run):
    table = [
        make_table_row(1, price=3_999_999),
        make_table_row(2, price=4_000_007),
        make_table_row(3, floor=None),
    ]
    result = run(
        "served_model_error_by_segment",
        processed_data=table,
        raw_data=[make_table_row(1, district="north")],
    )
    assert values(result, *result.columns) == [
        ("all", None, None, 2, -3, 4, 5),
        ("district", None, None, 1, -7, 7, 7),
        ("district", "north", None, 1, 1, 1, 1),
        ("district_rooms", None, 1, 1, -7, 7, 7),
        ("district_rooms", "north", 1, 1, 1, 1, 1),
        ("rooms", None, 1, 2, -3, 4, 5),
    ]


def test_every_stored_listing_is_valued(run):
    raw = [
        make_table_row(1),
        make_table_row(2, rooms_count=-1, price=None),
        make_table_row(3, floor=None),
        make_table_row(4, total_meters=NAN),
    ]
    assert values(
        run("value_listings", raw_data=raw),
        "url_id",
        "prediction",
        "residual",
        "within_limits",
    ) == [
        (1, 4_000_000, 6_000_000, True),
        (2, 4_000_000, None, False),
        (3, None, None, True),
        (4, None, None, False),
    ]


PRICE_REQUESTS = [
    *[make_request(1, area="50.5")] * 2,
    make_request(2, noon(1) + timedelta(hours=1), floor="10"),
    make_request(3, noon(1) + timedelta(minutes=59), area="-1"),
    make_request(4, area="47,5"),
]
