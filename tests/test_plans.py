"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from flatworth.models.catalogue import with_model_as_of
from flatworth.operators.cleaning import prefilter_by_cap, build_training_set
from flatworth.operators.requests import filter_valid_requests
from flatworth.operators.selection import SNAPSHOT_FILTER, with_listing_id
from flatworth.queries.registry import QUERIES
from flatworth.queries.tables import REFRESH_TABLES_SQL
from flatworth.schemas import FETCH_ORDER
from flatworth.sources.datasets import Datasets
from tests.builders import values

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def unbroadcast(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    records_df = with_listing_id(SNAPSHOT_FILTER.apply(Datasets(spark, data_dir).feed))
    plan = plan_of(build_training_set(records_df, FETCH_ORDER, cap=None))
    assert "EqualTo(deal_type,sale)" in re.search("PushedFilters.*", plan)[0]
    assert "street" not in re.search("ReadSchema.*", plan)[0]
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "dedup_listings",
        "latest_valid_per_listing",
        "upsert_match",
        "frozen_column_conflicts",
    ],
)
def test_listing_records_are_partially_aggregated_before_shuffle(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert "partial_max_by" in plan and "Window" not in plan


def test_district_ranking_uses_partial_window_group_limit(spark, data_dir, plan_of):
    assert re.search(
        "row_number.*10, Partial",
        plan_of(QUERIES["underpriced_listings"](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_requests_as_of",
        "saved_model_leaderboard",
        "request_range_check",
        "standard_scale",
    ],
)
def test_models_and_statistics_are_applied_without_nested_loop_join(
    spark, data_dir, plan_of, name
):
    assert not re.search(
        "NestedLoop|Cartesian|Python", plan_of(QUERIES[name](spark, data_dir))
    )


def test_model_as_of_join_avoids_skew_by_broadcasting_or_salting(
    spark, data_dir, plan_of, unbroadcast
):
    datasets = Datasets(spark, data_dir)
    broadcast_df, salted_df = (
        with_model_as_of(
            datasets.requests, "received_at", datasets.saved_models, threshold
        )
        for threshold in (1000, 10)
    )
    assert "BroadcastHashJoin" in plan_of(broadcast_df)
    assert re.search(r"hashpartitioning\(day#\d+, salt", plan_of(salted_df))
    assert values(broadcast_df, "request_id", "model_name") == values(
        salted_df, "request_id", "model_name"
    )


def test_prefilter_by_cap_prunes_records_before_deduplication(spark):
    records_df = spark.range(20_000).selectExpr(
        "if(id < 10, '2', '1') AS src_group", "id div 2 AS url_id"
    )
    url_ids = values(prefilter_by_cap(records_df, 50), "url_id")
    assert (
        url_ids[:10] + url_ids[-100:] == sorted([*range(5), *range(9_950, 10_000)] * 2)
        and len(url_ids) < 200
    )


def test_request_json_is_parsed_once_when_filtered(spark, data_dir, plan_of):
    assert (
        plan_of(filter_valid_requests(Datasets(spark, data_dir).requests)).count(
            "from_json"
        )
        == 1
    )
