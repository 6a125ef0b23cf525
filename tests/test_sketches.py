"""Compare sketch-based estimates with exact results."""

import pytest

from flatworth.operators import profiles
from flatworth.queries import feed
from flatworth.queries import sql_parts as sql
from tests.builders import values
from tests.comparison import run_sql


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT src_group, period, count(DISTINCT url_id) AS n
            FROM (SELECT *, unnest([strftime(load_date, '%Y-%m-%d'), strftime(load_date, '%Y-%m'), 'all']) AS period
                  FROM {sql.FEED} WHERE url_id <> 0)
            GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        (group, period): n
        for group, period, n in feed.approx_distinct_listings(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {(r["src_group"], r["period"]): r["n"] for r in exact.to_pylist()}, rel=0.05
    )


def test_distinct_count_rollups_deduplicate_listings_across_days(spark):
    records_df = spark.range(1_200_000).selectExpr(
        "'1' AS src_group",
        "id % 400000 AS url_id",
        "DATE '2025-04-30' + int(id / 400000) AS load_date",
    )
    estimates = dict(
        values(profiles.estimate_reach(records_df), "period_label", "approx_listings")
    )
    periods = ["2025-04-30", "2025-05-01", "2025-05-02", "2025-04", "2025-05", "all"]
    assert estimates == pytest.approx(dict.fromkeys(periods, 400_000), rel=0.03)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    raw_rows = run_sql(f"SELECT * FROM {sql.RAW}", data_dir).to_pylist()
    estimates = feed.approx_price_area_quantiles(spark, data_dir).collect()
    assert {row.rooms_count for row in estimates} == {
        row["rooms_count"] for row in raw_rows
    }
    for rooms, measure, percentile, n, estimate in estimates:
        observed = [
            row[measure]
            for row in raw_rows
            if row["rooms_count"] == rooms and row[measure] is not None
        ]
        assert n == len(observed) and estimate in observed
        assert (
            sum(value < estimate for value in observed)
            <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            sum(value <= estimate for value in observed)
            >= (percentile / 100 - 0.001) * n - 1
        )


def test_detects_frequent_values_in_high_cardinality_columns(spark):
    records_df = spark.range(1_000_000).selectExpr(
        """CASE WHEN id % 3 = 0 THEN NULL WHEN id % 600 IN (1, 2, 4) THEN 'just frequent'
                WHEN id % 258 = 5 THEN 'too rare' ELSE string(id) END AS author""",
        "if(id % 10 = 0, 0, id) AS url_id",
    )
    estimates = profiles.estimate_frequent_values(
        records_df, ["url_id", "author"]
    ).collect()
    expected = {("url_id", "0"): 100_000, ("author", "just frequent"): 5001}
    assert {(name, value): n for name, value, n in estimates} == pytest.approx(
        expected, abs=500
    )


def test_detects_frequent_keys_in_feed(spark, data_dir):
    exact = run_sql(
        f"""SELECT name, value, count(*) AS n, n / (SELECT count(*) FROM listing_feed) AS share
            FROM (UNPIVOT (SELECT {sql.URL_ID}::TEXT AS url_id, author FROM listing_feed) ON url_id, author)
            GROUP BY name, value""",
        data_dir,
    ).to_pylist()
    actual = {
        (name, value)
        for name, value, _ in feed.approx_frequent_keys(spark, data_dir).collect()
    }
    required, allowed = (
        {(r["name"], r["value"]) for r in exact if r["share"] >= threshold}
        for threshold in (0.005, 0.004)
    )
    assert required and required <= actual <= allowed
