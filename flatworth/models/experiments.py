"""Evaluate the linear model across folds, cleaning limits, districts, months and daily runs.

Each experiment fits any number of models from a single aggregation of moments.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatworth.models.linear import fit_linear, per_row_model_prediction
from flatworth.models.metrics import ACCURACY_METRICS, metric_columns
from flatworth.models.moments import (
    compute_moments,
    pool_moments,
    r2_from_moments,
    rmse_from_moments,
    solve_least_squares,
)
from flatworth.operators.cleaning import Limits
from flatworth.operators.selection import TABLE_FILTER, SearchFilter, with_listing_id
from flatworth.operators.splits import Holdout, is_usable
from flatworth.operators.upserts import day_end_states
from flatworth.schemas import BIGINT, COEFFICIENTS, INT, build_schema
from flatworth.sources.frames import create_small_df
from flatworth.sources.scratch import materialize

# Periods are nodes of a segment tree over dates: period ``p`` has children ``2 p`` and ``2 p + 1``; leaves are days.
_DAYS, _LEVELS = 2**22, "sequence(0, 21)"

# Fitting five coefficients is unstable with fewer rows than this.
SMALL_SAMPLE_THRESHOLD = 10


def _fit_and_evaluate(
    train_moments: DataFrame, test: DataFrame, keys: list[str]
) -> DataFrame:
    """Fit one model per key from its training moments and evaluate it on that key's ``test`` rows.

    The keys are folds, settings or calendar months, so the table of models is small enough to broadcast.
    """
    models = materialize(
        solve_least_squares(train_moments, "train").selectExpr(
            *keys, "train.n AS n_train", *COEFFICIENTS
        )
    )
    metrics = (
        test.join(F.broadcast(models), keys)
        .withColumn("prediction", per_row_model_prediction())
        .groupBy(*keys)
        .agg(F.count("*").alias("n_test"), *metric_columns(*ACCURACY_METRICS))
    )
    return (
        models.select(*keys, "n_train")
        .join(metrics, keys, "left")
        .fillna(0, ["n_test"])
    )


def _pool_train_moments(partials: DataFrame, groups: DataFrame) -> DataFrame:
    """Pool partial moments into a ``train`` column for each row of ``groups``, including groups with no data."""
    return (
        partials.unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(pool_moments().alias("train"))
    )


def cross_validate(
    df: DataFrame, n_folds: int = 5, holdout: Holdout = Holdout()
) -> DataFrame:
    """Run k-fold cross-validation and return the accuracy metrics for each fold."""
    df = df.filter(is_usable()).withColumn("fold", holdout.fold(n_folds))
    other_folds = F.expr(f"explode(array_remove(sequence(0, {n_folds - 1}), fold))")
    partials = compute_moments(df, "fold").select(other_folds.alias("fold"), "moments")
    folds = create_small_df(
        df.sparkSession,
        build_schema(fold=INT),
        ({"fold": fold} for fold in range(n_folds)),
    )
    return _fit_and_evaluate(_pool_train_moments(partials, folds), df, ["fold"])


def sweep_limits(
    raw: DataFrame,
    max_areas: Sequence[int] = (90, 100),
    max_prices: Sequence[int] = (50_000_000, 55_000_000),
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Fit a model for each pair of area and price limits and return its training set size and accuracy."""
    settings = [
        {"max_area": area, "max_price": price}
        for area, price in product(max_areas, max_prices)
    ]
    structs = ", ".join(
        "struct({max_area:d} AS max_area, {max_price:d}L AS max_price)".format(**s)
        for s in settings
    )

    def explode_matching_settings(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("*", f"inline(array({structs}))")
        return exploded.filter("total_meters <= max_area AND price <= max_price")

    def bucket_by_limit(column: str, limits: Sequence[int]) -> Column:
        return F.coalesce(
            *(F.when(F.col(column) <= limit, limit) for limit in sorted(limits))
        ).alias(column)

    listings = raw.filter(Limits(max(max_areas), max(max_prices)).passed())
    # Aggregate rows that pass the same limits once, then pool each bucket into every setting it satisfies.
    bucket_moments = compute_moments(
        holdout.train(listings),
        bucket_by_limit("total_meters", max_areas),
        bucket_by_limit("price", max_prices),
    )
    param_grid = create_small_df(
        raw.sparkSession, build_schema(max_area=INT, max_price=BIGINT), settings
    )
    train_moments = _pool_train_moments(
        explode_matching_settings(bucket_moments), param_grid
    )
    return _fit_and_evaluate(
        train_moments,
        explode_matching_settings(holdout.test(listings)),
        param_grid.columns,
    )


def backtest_by_month(processed: DataFrame, raw: DataFrame) -> DataFrame:
    """Run an expanding-window backtest: for each month, train on earlier listings and test on its new ones."""
    months = raw.filter("load_date IS NOT NULL").selectExpr(
        "url_id", "trunc(date(load_date), 'MM') AS month_start"
    )
    listings = materialize(
        processed.filter(is_usable()).join(months, "url_id").drop("url_id")
    )
    prior_moments = pool_moments(
        "OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    train_moments = compute_moments(listings, "month_start").select(
        "month_start", prior_moments.alias("train")
    )
    return _fit_and_evaluate(
        train_moments.filter(f"train.n >= {SMALL_SAMPLE_THRESHOLD}"),
        listings,
        ["month_start"],
    )


def fit_per_district(
    processed: DataFrame, raw: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Fit one model per district and compare its test RMSE with that of the city-wide model.

    A district whose training set is ``empty``, ``small`` or ``singular`` gets that status and null coefficients.
    """
    city_model = fit_linear(holdout.train(processed), "city")
    city_row = city_model.as_row() if city_model else {}
    listings = holdout.label(processed).join(
        raw.select("url_id", "district"), "url_id", "left"
    )
    split_aggs = (
        F.expr(f"first(moments) FILTER (WHERE split = '{split}') AS {split}")
        for split in ("train", "test")
    )
    district_moments = (
        compute_moments(listings, "district", "split")
        .groupBy("district")
        .agg(*split_aggs)
    )
    status = f"""CASE WHEN train IS NULL THEN 'empty' WHEN train.n < {SMALL_SAMPLE_THRESHOLD} THEN 'small'
                      WHEN is_singular THEN 'singular' ELSE 'ok' END"""
    return (
        solve_least_squares(district_moments, "train")
        .withColumn("status", F.expr(status))
        .withColumns(
            {name: F.expr(f"if(status = 'ok', {name}, NULL)") for name in COEFFICIENTS}
        )
        .withColumns(
            {
                f"city_{name}": F.lit(city_row.get(name)).cast("double")
                for name in COEFFICIENTS
            }
        )
        .select(
            "district",
            "status",
            F.expr("coalesce(train.n, 0) AS n_train"),
            F.expr("coalesce(test.n, 0) AS n_test"),
            *COEFFICIENTS,
            rmse_from_moments("test").alias("local_rmse"),
            rmse_from_moments("test", prefix="city_").alias("global_rmse"),
        )
    )


def _moments_by_span(
    states: DataFrame, processed: DataFrame, limits: Limits, holdout: Holdout
) -> DataFrame:
    """Compute the moments of processed row versions by validity interval and ``split``.

    States that fail the limits are never written to the processed table. They are kept with a null split so
    they can still be counted.
    """
    # Existing processed rows have a null batch_date, so they sort before the versions written by the runs.
    versions = states.withColumn("is_written", limits.passed()).unionByName(
        processed.withColumn("is_written", F.lit(True)), allowMissingColumns=True
    )
    replaced_on = "lead(if(is_written, batch_date, NULL)) IGNORE NULLS OVER (PARTITION BY url_id ORDER BY batch_date)"
    split = F.when(
        F.col("is_written"), F.when(is_usable(), holdout.side()).otherwise("dropped")
    )
    versions = versions.withColumns(
        {"replaced_on": F.expr(replaced_on), "split": split}
    )
    return compute_moments(
        versions,
        F.col("batch_date").alias("written_on"),
        "replaced_on",
        "split",
        "is_first",
    )


def _day_period(date_col: str) -> str:
    return f"(unix_date({date_col}) + {_DAYS + _DAYS // 4})"


def _moments_by_period(span_moments: DataFrame) -> DataFrame:
    """Decompose each validity interval into the fewest segment tree periods and pool the moments by period.

    ``n_new`` counts each listing on the day it first appears.
    """
    start = f"coalesce({_day_period('written_on')}, {_DAYS + 1})"
    end = f"coalesce({_day_period('replaced_on')}, {2 * _DAYS - 1})"
    low = f"(shiftright({start} - 1, level) + 1)"
    high = f"shiftright({end}, level)"
    boundary_nodes = (
        f"array(if({low} % 2 = 1, {low}, NULL), if({high} % 2 = 1, {high} - 1, NULL))"
    )
    periods = f"array_compact(flatten(transform({_LEVELS}, level -> if({low} < {high}, {boundary_nodes}, array()))))"
    return (
        span_moments.selectExpr(
            "*", f"posexplode(array_prepend({periods}, {start})) AS (place, period)"
        )
        .groupBy("period", F.expr("if(place = 0, NULL, split) AS split"))
        .agg(
            F.expr("sum(if(place = 0 AND is_first, moments.n, 0)) AS n_new"),
            pool_moments().alias("moments"),
        )
    )


def replay_daily_training(
    feed: DataFrame,
    raw: DataFrame,
    processed: DataFrame,
    search_filter: SearchFilter = TABLE_FILTER,
    limits: Limits = Limits(),
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Return the row counts, model and metrics that the daily job would have produced on each ``batch_date``.

    All days are computed together. Each version of a processed row is valid between two runs, so moments are
    aggregated by validity interval and then by segment tree period. Each run pools the few periods that
    contain its date.
    """
    states = day_end_states(
        raw,
        with_listing_id(search_filter.apply(feed)),
        feed.agg(F.min("batch_date")).first()[0],
    )
    period_moments = _moments_by_period(
        _moments_by_span(states, processed, limits, holdout)
    )
    ancestors = f"explode(transform({_LEVELS}, level -> shiftright({_day_period('batch_date')}, level))) AS period"
    daily_totals = (
        feed.select("batch_date")
        .distinct()
        .selectExpr("batch_date", ancestors)
        .join(period_moments, "period", "left")
        .groupBy("batch_date")
        .agg(
            F.expr("coalesce(sum(n_new), 0) AS n_new"),
            F.expr("sum(if(split IS NULL, 0, moments.n)) AS processed_rows"),
            *(
                pool_moments(f"FILTER (WHERE split = '{split}')").alias(split)
                for split in ("train", "test")
            ),
        )
    )
    return solve_least_squares(daily_totals, "train").select(
        "batch_date",
        F.sum("n_new").over(Window.orderBy("batch_date")).alias("raw_rows"),
        "processed_rows",
        F.col("train.n").alias("n_train"),
        F.col("test.n").alias("n_test"),
        *COEFFICIENTS,
        r2_from_moments("train").alias("train_r2"),
        r2_from_moments("test").alias("test_r2"),
    )
