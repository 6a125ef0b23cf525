"""URL filtering by explicit rules, falling back to the host's empirical-Bayes reputation when no rule matches.

A site's bad-page rate has a beta prior centred on its parent's rate: a host is shrunk towards its registered
domain, the domain towards its suffix, and the suffix towards the whole crawl. Prior strength is estimated per
level from the variance between siblings. A host is blocked only if its posterior lower bound exceeds the
threshold, so a few bad pages are not enough, while an unseen host under a consistently bad domain is blocked.

Implemented entirely with Spark expressions. Pages are counted per host before any shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.llm.columns import lower_ascii, sanitize_text
from flatworth.llm.quality import SYMBOL_PATTERN
from flatworth.llm.words import WORD_PATTERN
from flatworth.operators.joins import skew_join
from flatworth.sources.scratch import ScratchDir, materialize

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_LEVELS = ("crawl", "suffix", "domain", "site")
# Prior strength in pseudo-counts of pages: minimum, maximum, and the default when no two siblings have labels.
_WEAKEST_PRIOR = 2.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 20.0


class UrlRule(NamedTuple):
    """Assigns ``verdict`` (allow or block) to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad-page rate exceeds ``max_bad_rate`` with posterior probability ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES

    def __post_init__(self):
        if not 0.5 <= self.confidence < 1:
            raise ValueError(
                "The confidence of a lower bound is at least 0.5 and below 1."
            )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Assign a verdict to each row of ``pages`` (``page_id``, ``url``, and boolean ``bad``, null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``bad_rate`` and
    ``bad_rate_bound``. The longest matching rule takes precedence, with ties going to the first listed.

    A URL that is null or lacks ``://`` has an empty host and path; such pages share one reputation. There is one
    output row per input row, including null ids and duplicates, and every labelled row is counted. Other
    columns are ignored.
    """
    parsed_df = materialize(_parse_urls(pages))
    scored_df = skew_join(
        parsed_df, host_reputations(parsed_df, settings), ["host"], "n_pages"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    matched = F.coalesce(
        *map(_match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > settings.max_bad_rate, "block"
    ).otherwise("allow")
    verdict = F.coalesce(matched.verdict, reputation_verdict).alias("verdict")
    return scored_df.select(
        "page_id",
        "host",
        "path",
        matched.rule.alias("rule"),
        verdict,
        "bad_rate",
        "bad_rate_bound",
    )


def label_by_content(pages: DataFrame) -> DataFrame:
    """Add ``bad``: whether the visible text of ``html`` is too short or symbol-heavy. Null if ``html`` is null."""
    markup_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
    visible_text = F.array(F.regexp_replace("html", markup_pattern, " "))

    def is_low_quality(text: Column) -> Column:
        n_words = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
        return (n_words < 50) | (
            10 * F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long") > n_words
        )

    return pages.withColumn("bad", F.exists(visible_text, is_low_quality))


def host_reputations(
    pages: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Return ``n_pages``, the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound`` per ``host``."""
    counts = (
        F.count("*").alias("n_pages"),
        F.count("bad").alias("n"),
        F.count_if("bad").alias("n_bad"),
    )
    with ScratchDir(pages.sparkSession) as scratch:
        hosts = scratch.materialize(
            pages.groupBy("host").agg(*counts).withColumns(_host_hierarchy(settings))
        )
        totals = [
            F.count("*").alias("n_hosts"),
            F.sum("n").alias("n"),
            F.sum("n_bad").alias("n_bad"),
        ]
        # Each posterior is Beta(alpha, mass - alpha), where alpha counts bad pages. The crawl-level prior is uniform.
        posteriors = (
            hosts.groupBy("crawl")
            .agg(*totals)
            .select("*", *_posterior(F.lit(0.5), 2.0))
        )
        for depth in range(1, len(_LEVELS)):
            parents = posteriors.withColumnsRenamed(
                {"n": "family_n", "n_bad": "family_bad", "n_hosts": "weight"}
            )
            nodes = hosts.groupBy(*_LEVELS[: depth + 1]).agg(*totals)
            nodes = scratch.materialize(
                skew_join(nodes, parents, _LEVELS[:depth], "weight")
            )
            # Exclude the node's own pages from the parent's rate to avoid double counting.
            prior_rate = (F.col("alpha") - F.col("n_bad")) / (
                F.col("mass") - F.col("n")
            )
            posterior = _posterior(prior_rate, _estimate_prior_strength(nodes))
            posteriors = nodes.select(
                *_LEVELS[: depth + 1], "n_hosts", "n", "n_bad", *posterior
            )
        rate = F.col("alpha") / F.col("mass")
        bound = beta_lower_bound(
            F.col("alpha"), F.col("mass") - F.col("alpha"), settings.confidence
        )
        scored_df = skew_join(hosts.drop("n", "n_bad"), posteriors, _LEVELS, "n_hosts")
        return materialize(
            scored_df.select(
                "host", "n_pages", rate.alias("bad_rate"), bound.alias("bad_rate_bound")
            )
        )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the lower bound of a beta distribution at ``confidence``, using Paulson's approximation (1942).

    The odds are a ratio of two gamma variables, whose cube roots are nearly normal, so the bound is the root of a
    quadratic. Unlike a normal approximation, this captures the long lower tail of a host with few pages.
    """
    z = NormalDist().inv_cdf(confidence)
    alpha, beta = (F.greatest(shape, F.lit(1e-9)) for shape in (alpha, beta))
    bad_variance = 1 / (9 * alpha)
    good_variance = 1 / (9 * beta)
    bad_mean = 1 - bad_variance
    good_mean = 1 - good_variance
    bad_root = bad_mean**2 - z**2 * bad_variance
    good_root = bad_mean * good_mean + z * F.sqrt(
        bad_variance * good_mean**2 + good_variance * bad_root
    )
    odds_against = beta / alpha * (F.greatest(good_root, F.lit(0.0)) / bad_root) ** 3
    return F.when((bad_mean > 0) & (bad_root > 0), 1 / (1 + odds_against)).otherwise(
        0.0
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.select(
        "page_id",
        lower_ascii(host).alias("host"),
        path.alias("path"),
        F.col("bad").cast("boolean"),
    )


def _match_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)
    return F.when(
        is_match,
        F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        ),
    )


def _host_hierarchy(settings: ReputationSettings) -> dict[str, Column]:
    """Build the crawl, suffix, domain and site columns from ``host``.

    The site is the host without user info, port or trailing dot. An IP address is its own domain, with an
    empty suffix.
    """
    site = F.regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])\z")
    last, last_two, last_three = (F.substring_index(site, ".", -n) for n in (1, 2, 3))
    has_two_label_suffix = last_two.isin(*settings.two_label_suffixes)
    return {
        "crawl": F.lit("all"),
        "suffix": F.when(is_ip_address, "")
        .when(has_two_label_suffix, last_two)
        .otherwise(last),
        "domain": F.when(is_ip_address, site)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
        "site": site,
    }


def _posterior(prior_rate: Column, strength: float) -> list[Column]:
    return [
        (prior_rate * strength + F.col("n_bad")).alias("alpha"),
        (F.col("n") + strength).alias("mass"),
    ]


def _estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate the beta-binomial concentration of one level by the method of moments (Kleinman, 1973).

    Compares the variance of siblings around their pooled rate with the variance expected from sampling alone.
    """
    n = F.col("n")
    share = F.col("n") / F.col("family_n")
    pooled_rate = F.col("family_bad") / F.col("family_n")
    sampling_variance = pooled_rate * (1 - pooled_rate) * (1 - share)
    excess_variance = F.sum(
        n * (F.col("n_bad") / n - pooled_rate) ** 2 - sampling_variance
    )
    siblings = nodes.filter((n > 0) & (n < F.col("family_n")))
    correlation = siblings.agg(
        F.try_divide(excess_variance, F.sum(sampling_variance * (n - 1)))
    ).first()[0]
    if correlation is None:
        return _DEFAULT_PRIOR
    return max(1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR)
