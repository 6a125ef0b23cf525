import numpy as np
import pytest
from pyspark.sql import functions as F

from flatworth.llm import queries
from flatworth.llm.urls import beta_lower_bound, judge_urls, label_by_content
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, query_sql

SCHEMA = "page_id long, url string, bad boolean"


def make_pages_df(spark, hosts: dict[str, tuple[int, int]]):
    """Build synthetic pages from each host's (bad, good) counts, plus one unlabelled page per host."""
    labels = {
        host: [True] * n_bad + [False] * n_good + [None]
        for host, (n_bad, n_good) in hosts.items()
    }
    return spark.createDataFrame(
        [(1, f"http://{host}/", is_bad) for host in hosts for is_bad in labels[host]],
        SCHEMA,
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "https://A.Example.COM/en/X?u=http://b/#c": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
    }
    pages_df = spark.createDataFrame(
        [(i or None, url, None) for i, url in enumerate(cases)], SCHEMA
    )
    verdicts_df = judge_urls(
        pages_df.withColumns({"host": F.lit("extra"), "n": F.lit("extra")}),
        queries.URL_RULES,
    )
    assert [row[1:5] for row in verdicts_df.orderBy("page_id").collect()] == list(
        cases.values()
    )


def test_blocks_bad_hosts_and_uses_domain_prior_for_small_samples(spark):
    hosts = {f"h{i}.good.co.uk": (1, 39) for i in range(12)} | {
        f"h{i}.spam.co.uk": (19, 1) for i in range(4)
    }
    hosts |= {
        "rogue.good.co.uk": (60, 2),
        "unlucky.good.co.uk": (1, 0),
        "new.good.co.uk": (0, 0),
        "192.0.2.1": (0, 1),
    }
    hosts |= {"me@new.spam.co.uk:8080": (0, 0)}
    pages_df = make_pages_df(spark, hosts)
    verdicts = judge_urls(pages_df).collect()
    assert len(verdicts) == pages_df.count()
    assert {row.host for row in verdicts if row.verdict == "block"} == {
        h for h in hosts if "spam" in h or "rogue" in h
    }


def test_smoothed_rates_approximate_posterior_means_under_true_prior(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(20, rng.beta(3, 7, 600)).tolist()
    verdicts_df = judge_urls(
        make_pages_df(
            spark,
            {
                f"h{i}.example.org": (n_bad, 20 - n_bad)
                for i, n_bad in enumerate(bad_counts)
            },
        )
    )
    rates = dict(verdicts_df.select("host", "bad_rate").distinct().collect())
    assert rates == pytest.approx(
        {f"h{i}.example.org": (3 + n_bad) / 30 for i, n_bad in enumerate(bad_counts)},
        abs=0.03,
    )


@pytest.mark.parametrize("confidence", [0.8, 0.95, 0.99])
def test_beta_lower_bound_matches_quantile_including_skewed_posteriors(
    spark, confidence
):
    shapes = [
        (3.0, 1.0),
        (2.8, 0.2),
        (5.0, 0.5),
        (20.0, 0.1),
        (0.1, 1.9),
        (1.0, 1.0),
        (30.0, 70.0),
        (1e9, 2e9),
    ]
    posteriors_df = spark.createDataFrame(
        [*shapes, (0.0, 9.0), (9.0, 0.0)], "alpha double, beta double"
    )
    bounds_df = posteriors_df.select(
        beta_lower_bound(F.col("alpha"), F.col("beta"), confidence)
    )
    rng = np.random.default_rng(0)
    quantiles = [
        np.quantile(rng.beta(*shape, 400_000), 1 - confidence) for shape in shapes
    ]
    assert [row[0] for row in bounds_df.collect()] == pytest.approx(
        [*quantiles, 0, 1], abs=0.025
    )


def test_pages_are_labelled_by_their_visible_text(spark):
    text = generate_text(0, 60)
    cases = {
        None: None,
        "": True,
        f"<p>{text} &amp;</p>": False,
        f"<SCRIPT>{text}</script><!-- {text}": True,
    }
    cases[text.replace(" ", " | ")] = True
    labelled_df = label_by_content(
        spark.createDataFrame([(html,) for html in cases], "html string")
    )
    assert dict(labelled_df.collect()) == cases


def test_empty_input_returns_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    expected = query_sql(queries.URL_VERDICTS_SQL, data_dir, "pages")
    assert_same_rows(
        queries.url_verdicts(spark, data_dir).select(expected.column_names), expected
    )
