"""Compare skew-aware operators, which split hot keys, with plain Python reference implementations."""

import random
from hashlib import md5
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from flatworth.operators.history import lifetimes, listing_versions
from flatworth.operators.joins import skew_join
from flatworth.operators.profiles import listings_in_several_groups
from flatworth.operators.ranking import top_per_group
from flatworth.operators.runs import _runs_within_slices, value_runs
from flatworth.operators.selection import filter_valid_listing_ids
from flatworth.operators.splits import Holdout, exact_split
from flatworth.plans.training import write_split
from flatworth.schemas import BIGINT, build_schema
from flatworth.sources.conform import nan_to_null
from flatworth.sources.frames import create_small_df
from flatworth.sources.scratch import ScratchDir
from tests.builders import (
    make_feed_df,
    is_test,
    noon,
    make_raw_df,
    make_feed_record,
    make_table_row,
    values,
)


@pytest.mark.parametrize("chance_of_change", [0.0, 0.01, 0.5])
def test_runs_are_merged_across_partitions(spark, uncoalesced, chance_of_change):
    rng, rows, value = random.Random(1), [], None
    for position in range(900):
        value = rng.choice([None, 1, 2]) if rng.random() < chance_of_change else value
        rows.append(
            {
                "key": rng.choice([5] * 6 + [6] * 2 + [rng.randrange(40)]),
                "place": position,
                "value": value,
            }
        )
    expected = []
    for key in sorted({row["key"] for row in rows}):
        runs = [
            list(run)
            for _, run in groupby(
                (r for r in rows if r["key"] == key), lambda row: row["value"]
            )
        ]
        starts = [run[0]["place"] for run in runs] + [None]
        expected += [
            (key, i + 1, len(run), starts[i], starts[i + 1])
            for i, run in enumerate(runs)
        ]

    df = create_small_df(
        spark, build_schema(key=BIGINT, place=BIGINT, value=BIGINT), rows
    )
    with ScratchDir(spark) as scratch:
        runs_df = value_runs(df, "key", ["place"], ["value"], scratch)
        runs_df = runs_df.selectExpr(
            "key",
            "run_no",
            "n_rows",
            "opening.place AS start",
            "successor.place AS end",
        )
        assert values(runs_df, *runs_df.columns) == expected


def test_hot_key_is_split_across_partitions(spark, uncoalesced):
    df = spark.range(24_000).selectExpr(
        "if(id % 2 = 0, 5000, id) AS key", "id AS place", "id AS value"
    )
    partition_counts_df = (
        _runs_within_slices(df, "key", ["place"], ["value"]).groupBy("slice").count()
    )
    assert max(values(partition_counts_df, "count")) < 24_000 / 5


def test_versions_are_ordered_by_fetch_time_and_can_revert_to_earlier_values(spark):
    records = [
        make_feed_record(1, 7, on=1, total_meters=None),
        make_feed_record(2, 7, on=2, total_meters=float("nan")),
        make_feed_record(3, 7, on=4, total_meters=None),
        make_feed_record(4, 7, on=9, load_date=noon(3)),
        make_feed_record(5, 0, url=None),
    ]
    with ScratchDir(spark) as scratch:
        versions_df = listing_versions(
            filter_valid_listing_ids(nan_to_null(make_feed_df(spark, records * 2))),
            scratch,
        )
        assert values(
            versions_df,
            "version_no",
            "total_meters",
            "n_records",
            "valid_from",
            "valid_to",
        ) == [
            (1, None, 2, noon(1), noon(3)),
            (2, 40.0, 1, noon(3), noon(4)),
            (3, None, 1, noon(4), None),
        ]


def test_lifetimes_combine_raw_table_and_feed(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_table_row(0, load_date=noon(50)),
            make_table_row(1),
            make_table_row(2, load_date=None),
            make_table_row(3),
        ],
    )
    feed_df = make_feed_df(
        spark,
        [make_feed_record(1, 1), make_feed_record(2, 1), make_feed_record(3, 1, on=5)]
        * 2,
    )
    result_df = lifetimes(raw_df, filter_valid_listing_ids(feed_df))
    assert values(result_df, *result_df.columns) == [
        (1, noon(-30), noon(5), 3, 2, 35, 0),
        (2, None, None, 0, 0, None, None),
        (3, noon(-30), noon(-30), 0, 0, 0, 35),
    ]


def test_main_group_tie_resolves_to_lowest_group(spark):
    records = [
        make_feed_record(i, 1, src_group=group) for i, group in enumerate("4422315")
    ] + [make_feed_record(9, 2)]
    result_df = listings_in_several_groups(
        filter_valid_listing_ids(make_feed_df(spark, [*records, records[0]])),
        ["4", "3", "2", "1"],
    )
    assert values(result_df, *result_df.columns) == [(1, 4, "1,2,3,4", 6, "2")]


@pytest.mark.parametrize("n", [3, 1500])
def test_top_per_group_with_single_and_two_stage_ranking(spark, n):
    df = spark.range(5000).selectExpr("id", "if(id < 2, NULL, 'hot') AS group")
    top_df = top_per_group(df, ["group"], [F.desc("id")], n, "rank")
    hot_key_rows = [("hot", rank, 5000 - rank) for rank in range(1, n + 1)]
    assert values(top_df, "group", "rank", "id") == [
        (None, 1, 1),
        (None, 2, 0),
        *hot_key_rows,
    ]


def test_skew_join_does_not_drop_or_duplicate_rows(spark):
    df = spark.range(6000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    lookup_df = df.groupBy("key").count().selectExpr("*", "-key AS found")
    joined_df = skew_join(df, lookup_df, ["key"], weight="count")
    assert values(joined_df, "id", "found") == [
        (i, 0 if i < 2000 else -i) for i in range(6000)
    ]


def test_split_assignment_depends_only_on_key(spark, tmp_path):
    split_df = write_split(
        spark.range(-50, 450).toDF("url_id").repartition(7), str(tmp_path)
    )
    assert values(split_df, "url_id", "split") == [
        (i, "test" if is_test(i) else "train") for i in range(-50, 450)
    ]
    assert sorted(path.name for path in tmp_path.glob("*/split=*")) == [
        "split=test",
        "split=train",
    ]


def test_split_depends_on_seed_and_test_share(spark):
    def get_test_ids(holdout):
        return set(
            values(
                spark.range(4000).toDF("url_id").filter(holdout.side() == "test"),
                "url_id",
            )
        )

    default_ids = get_test_ids(Holdout())
    half_split_ids = get_test_ids(Holdout(test_share=0.5))
    assert default_ids < half_split_ids and len(half_split_ids) == pytest.approx(
        2000, abs=100
    )
    assert default_ids != get_test_ids(Holdout(seed=7))
    with pytest.raises(ValueError, match="share"):
        Holdout(test_share=1).side()


@pytest.mark.parametrize(("count", "test_rows"), [(1, 1), (15, 3), (1001, 201)])
def test_exact_split_holds_out_twenty_percent_rounded_up(spark, count, test_rows):
    shuffled_keys = sorted(
        range(count), key=lambda key: md5(f"42:{key}".encode()).hexdigest()
    )
    assert values(
        exact_split(spark.range(count).toDF("url_id")), "shuffle_no", "url_id", "split"
    ) == [
        (rank, key, "test" if rank <= test_rows else "train")
        for rank, key in enumerate(shuffled_keys, start=1)
    ]
