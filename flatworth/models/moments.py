"""Least squares from sufficient statistics, for any number of groups in one pass.

A linear regression depends only on the count, means and covariances of its rows: its *moments*. One aggregation
computes them per group, and the moments of disjoint groups can be pooled into those of their union. Fitting a
model per district, fold, month or day therefore takes a single scan, whereas MLlib would need a job for each.

Moments are a struct of ``n``, ``mean_I`` and ``cov_I_J``, where I and J index the features followed by the price.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.schemas import COEFFICIENTS, FEATURES, TRAINING_COLUMNS, WEIGHTS

_PRICE_INDEX = len(FEATURES)
_VARIABLE_INDICES = range(_PRICE_INDEX + 1)
_COVARIANCE_PAIRS = list(combinations_with_replacement(_VARIABLE_INDICES, 2))

# Variance below this fraction of the squared mean is floating-point error, so the column is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-13
# A feature is collinear if the preceding features leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def _moments_struct(n: str, means: Sequence[str], covariances: Sequence[str]) -> Column:
    fields = [f"{n} AS n"]
    fields += [f"{mean} AS mean_{i}" for i, mean in enumerate(means)]
    fields += [
        f"{covariance} AS cov_{i}_{j}"
        for (i, j), covariance in zip(_COVARIANCE_PAIRS, covariances)
    ]
    return F.expr(f"struct({', '.join(fields)})")


def _is_constant(moments: str, i: int) -> str:
    return f"{moments}.cov_{i}_{i} <= {_ZERO_VARIANCE_TOLERANCE} * pow({moments}.mean_{i}, 2)"


def compute_moments(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the ``moments`` struct for each group. ``df`` must contain only usable rows."""
    means = [f"avg({name})" for name in TRAINING_COLUMNS]
    covariances = [
        f"covar_pop({TRAINING_COLUMNS[i]}, {TRAINING_COLUMNS[j]})"
        for i, j in _COVARIANCE_PAIRS
    ]
    return df.groupBy(*keys).agg(
        _moments_struct("count(*)", means, covariances).alias("moments")
    )


def pool_moments(clause: str = "") -> Column:
    """Return an aggregate that pools the ``moments`` column, with an optional ``FILTER`` or ``OVER`` clause."""

    def weighted_mean(expr: str) -> str:
        return f"(sum(moments.n * ({expr})) {clause} / sum(moments.n) {clause})"

    means = [weighted_mean(f"moments.mean_{i}") for i in _VARIABLE_INDICES]
    covariances = [
        weighted_mean(f"moments.cov_{i}_{j} + moments.mean_{i} * moments.mean_{j}")
        + f" - {means[i]} * {means[j]}"
        for i, j in _COVARIANCE_PAIRS
    ]
    return _moments_struct(f"coalesce(sum(moments.n) {clause}, 0)", means, covariances)


def solve_least_squares(df: DataFrame, moments: str = "moments") -> DataFrame:
    """Add the least squares ``intercept``, weights and ``is_singular`` flag computed from each row's moments.

    The normal equations are solved by Gaussian elimination. A feature that is constant, or collinear with the
    preceding ones, gets weight 0, which is still an optimal solution. Empty groups yield nulls.
    """
    exprs = []
    for i in range(_PRICE_INDEX):
        for j in range(i, _PRICE_INDEX + 1):
            elimination_terms = "".join(
                f" - rest_{p}_{i} * rest_{p}_{j} * inverse_{p}" for p in range(i)
            )
            exprs.append(f"{moments}.cov_{i}_{j}{elimination_terms} AS rest_{i}_{j}")
        is_redundant = f"{_is_constant(moments, i)} OR rest_{i}_{i} <= {_COLLINEARITY_TOLERANCE} * {moments}.cov_{i}_{i}"
        exprs.append(f"if({is_redundant}, 0, 1 / rest_{i}_{i}) AS inverse_{i}")
    for i in reversed(range(_PRICE_INDEX)):
        substitution_terms = "".join(
            f" - rest_{i}_{j} * {WEIGHTS[j]}" for j in range(i + 1, _PRICE_INDEX)
        )
        weight = f"(rest_{i}_{_PRICE_INDEX}{substitution_terms}) * inverse_{i}"
        exprs.append(
            f"if(inverse_{i} = 0 OR {_is_constant(moments, _PRICE_INDEX)}, 0, {weight}) AS {WEIGHTS[i]}"
        )
    mean_terms = "".join(
        f" - {weight} * {moments}.mean_{i}" for i, weight in enumerate(WEIGHTS)
    )
    exprs.append(f"{moments}.mean_{_PRICE_INDEX}{mean_terms} AS intercept")
    exprs.append(
        " OR ".join(f"inverse_{i} = 0" for i in range(_PRICE_INDEX)) + " AS is_singular"
    )
    return df.selectExpr("*", *exprs).select(*df.columns, *COEFFICIENTS, "is_singular")


def _mse(moments: str, prefix: str) -> str:
    coefs = [f"{prefix}{weight}" for weight in WEIGHTS] + ["-1"]
    bias = f"{prefix}intercept" + "".join(
        f" + {coefs[i]} * {moments}.mean_{i}" for i in _VARIABLE_INDICES
    )
    variance = " + ".join(
        (
            f"if({_is_constant(moments, i)}, 0, {coefs[i]} * {coefs[i]} * {moments}.cov_{i}_{i})"
            if i == j
            else f"2 * {coefs[i]} * {coefs[j]} * {moments}.cov_{i}_{j}"
        )
        for i, j in _COVARIANCE_PAIRS
    )
    return f"(pow({bias}, 2) + greatest({variance}, 0))"


def rmse_from_moments(moments: str, prefix: str = "") -> Column:
    """Compute RMSE from ``moments`` for the model whose coefficient columns start with ``prefix``."""
    return F.expr(f"sqrt({_mse(moments, prefix)})")


def r2_from_moments(moments: str) -> Column:
    """Compute R-squared from ``moments`` for the model in the coefficient columns."""
    mse = _mse(moments, "")
    variance = f"{moments}.cov_{_PRICE_INDEX}_{_PRICE_INDEX}"
    return F.expr(
        f"if({_is_constant(moments, _PRICE_INDEX)}, double({mse} = 0), 1 - {mse} / {variance})"
    )
