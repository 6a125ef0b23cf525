"""Evaluate saved models against stored listings and past requests, without retraining."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatworth.functions.numbers import is_finite
from flatworth.models.catalogue import get_latest_models, rank_models, with_model_as_of
from flatworth.models.linear import (
    LinearModel,
    coefficients_array,
    per_row_model_prediction,
)
from flatworth.models.metrics import (
    ACCURACY_METRICS,
    DRIFT_METRICS,
    metric_columns,
    format_metrics_report,
)
from flatworth.operators.cleaning import Limits
from flatworth.operators.ranking import top_per_group
from flatworth.operators.requests import (
    filter_valid_requests,
    validate,
    with_prediction,
)
from flatworth.operators.splits import is_usable
from flatworth.schemas import BIGINT, DOUBLE, FEATURES, TEXT, build_schema
from flatworth.sources.frames import create_small_df

_MODELS_PER_PASS = 256

_SWAP_IMPACT_SCHEMA = build_schema(
    caller=TEXT,
    new_model=TEXT,
    old_model=TEXT,
    n_requests=BIGINT,
    mean_change=DOUBLE,
    mean_abs_change=DOUBLE,
    max_abs_change=DOUBLE,
)


def valuations(
    raw: DataFrame, model: LinearModel, limits: Limits = Limits()
) -> DataFrame:
    """Return each listing's asking price and predicted price. The prediction is null if a feature is missing."""
    prediction = F.when(is_finite(*FEATURES), model.prediction())
    return raw.select(
        "url_id",
        F.lit(model.name).alias("model_name"),
        "price",
        prediction.alias("prediction"),
        (F.col("price") - prediction).alias("residual"),
        F.coalesce(limits.passed(), F.lit(False)).alias("within_limits"),
    )


def most_underpriced(
    raw: DataFrame,
    model: LinearModel,
    per_district: int = 10,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return the most underpriced listings per district, ranked by ``gap`` (prediction minus price)."""
    underpriced = (
        raw.filter(limits.passed() & is_usable())
        .select("url_id", "district", "price", model.prediction().alias("prediction"))
        .withColumn("gap", F.expr("round(prediction - price, 2)"))
        .filter("gap > 0")
    )
    order_by = [F.desc("gap"), F.asc("url_id")]
    ranked = top_per_group(
        underpriced, ["district"], order_by, per_district, "gap_rank"
    )
    return ranked.select("url_id", "district", "gap_rank", "price", "prediction", "gap")


def error_by_segment(
    processed: DataFrame, raw: DataFrame, model: LinearModel
) -> DataFrame:
    """Compute error metrics overall, by district, by room count and by both."""
    segment_level = "element_at(array('district_rooms', 'district', 'rooms', 'all'), int(grouping_id()) + 1)"
    return (
        processed.filter(is_usable())
        .select(
            "url_id", "rooms_count", "price", model.prediction().alias("prediction")
        )
        .join(raw.select("url_id", "district"), "url_id", "left")
        .cube("district", "rooms_count")
        .agg(
            F.expr(f"{segment_level} AS segment_level"),
            F.count("*").alias("n_rows"),
            *metric_columns(*DRIFT_METRICS),
        )
        .select("segment_level", "district", "rooms_count", "n_rows", *DRIFT_METRICS)
    )


def leaderboard(test: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Evaluate every saved model on the test set and rank the models by R-squared.

    Each scan evaluates up to 256 models. Errors are aggregated map-side, so only one row per model
    and task is shuffled.
    """

    def evaluate_batch(models: tuple[LinearModel, ...]) -> DataFrame:
        model_names = F.lit([model.name for model in models]).cast("array<string>")
        return (
            test.select(
                "*", F.posexplode(coefficients_array(models)).alias("place", "model")
            )
            .select("*", "model.*")
            .withColumn("prediction", per_row_model_prediction())
            .groupBy("place")
            .agg(F.count("*").alias("n_test"), *metric_columns(*ACCURACY_METRICS))
            .withColumn("model_name", F.get(model_names, "place"))
        )

    catalogue = rank_models(saved_models).orderBy("model_rank").collect()
    model_batches = list(
        batched(map(LinearModel.from_row, catalogue), _MODELS_PER_PASS)
    ) or [()]
    return reduce(DataFrame.unionByName, map(evaluate_batch, model_batches)).select(
        "model_name",
        F.row_number()
        .over(Window.orderBy(F.desc("r2"), "model_name"))
        .alias("model_rank"),
        F.col("model_name")
        .isin([row["model_name"] for row in catalogue[:1]])
        .alias("is_served"),
        "n_test",
        *ACCURACY_METRICS,
        format_metrics_report().alias("report"),
    )


def quotes_as_of(requests: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score each request with the latest model as of the time it was received."""
    matched = with_model_as_of(
        validate(requests, "received_at"), "received_at", saved_models
    )
    scored = with_prediction(matched, per_row_model_prediction())
    return scored.select(
        "request_id", "received_at", "model_name", "status", "prediction"
    )


def swap_impact(requests: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Summarise, per caller, the change in predictions from the previous model to the latest.

    The result is empty if there are fewer than two saved models.
    """
    models = get_latest_models(saved_models, 2)
    if len(models) < 2:
        return create_small_df(requests.sparkSession, _SWAP_IMPACT_SCHEMA)
    new_model, old_model = models
    change = new_model.prediction() - old_model.prediction()
    by_caller = filter_valid_requests(requests, "caller").groupBy("caller")
    return by_caller.agg(
        F.lit(new_model.name).alias("new_model"),
        F.lit(old_model.name).alias("old_model"),
        F.count("*").alias("n_requests"),
        F.avg(change).alias("mean_change"),
        F.avg(F.abs(change)).alias("mean_abs_change"),
        F.max(F.abs(change)).alias("max_abs_change"),
    )
