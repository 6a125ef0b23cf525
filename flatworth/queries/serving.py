"""Queries that score price requests and evaluate saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.prices import Amount
from flatworth.models import audits
from flatworth.models.catalogue import get_served_model
from flatworth.models.comparables import find_comparables
from flatworth.operators.requests import (
    filter_valid_requests,
    outside_training_range,
    validate,
)
from flatworth.operators.splits import Holdout, is_usable
from flatworth.plans import serving as jobs
from flatworth.queries import sql_parts as sql
from flatworth.queries.inputs import create_model_store
from flatworth.schemas import FEATURES
from flatworth.sources.datasets import Datasets
from flatworth.sources.scratch import new_workspace_path

_PRICED_STATUS = """CASE WHEN status <> 'ok' THEN status WHEN prediction IS NULL THEN 'no_model'
    WHEN prediction < 0 THEN 'negative_prediction' ELSE 'ok' END"""
_REQUEST_PREDICTION = f"if(status = 'ok', {sql.PREDICTION}, NULL)"


def model_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank saved models by the timestamp in their names and publish the latest as ``best_model``."""
    saved_models = Datasets(spark, data_dir).saved_models
    return jobs.publish_served_model(
        saved_models, create_model_store(spark), new_workspace_path(spark, "catalogue")
    )


MODEL_CATALOGUE_SQL = f"SELECT model_name, trained_at, model_rank, model_rank = 1 AS is_served FROM {sql.CATALOGUE}"


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each price request, validate it against the service's rules, and map its fields to model features."""
    return validate(Datasets(spark, data_dir).requests)


VALIDATE_REQUESTS_SQL = f"SELECT * EXCLUDE (received_at, caller) FROM {sql.REQUESTS}"


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each price request with the latest saved model, returning a price label or ``error``."""
    datasets = Datasets(spark, data_dir)
    return jobs.answer_requests(
        datasets.requests, datasets.saved_models, new_workspace_path(spark, "responses")
    )


SCORE_REQUESTS_SQL = f"""
    SELECT request_id, {_PRICED_STATUS} AS status, model_name, prediction,
           coalesce({sql.format_price_label("kopecks")}, 'error') AS result
    FROM (SELECT *, {_REQUEST_PREDICTION} AS prediction, try_cast(prediction * 100 AS BIGINT) AS kopecks
          FROM {sql.REQUESTS}, {sql.SERVED_MODEL})"""


def retrain_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model, save it as the latest version and use it to score the requests."""
    datasets = Datasets(spark, data_dir)
    output_path = new_workspace_path(spark, "responses")
    return jobs.retrain_and_score(
        datasets.processed, datasets.requests, create_model_store(spark), output_path
    ).drop("model_name")


def score_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each historical request with the latest model as of its arrival time, to audit earlier quotes."""
    datasets = Datasets(spark, data_dir)
    return audits.quotes_as_of(datasets.requests, datasets.saved_models)


SCORE_REQUESTS_AS_OF_SQL = f"""
    SELECT request_id, received_at, model_name, {_PRICED_STATUS} AS status, prediction
    FROM (SELECT *, {_REQUEST_PREDICTION} AS prediction
          FROM {sql.REQUESTS} LEFT JOIN {sql.CATALOGUE} ON trained_at <= received_at
          QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY model_rank) = 1)"""


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per caller, how much quotes change when the latest model replaces the previous one."""
    datasets = Datasets(spark, data_dir)
    return audits.swap_impact(datasets.requests, datasets.saved_models)


MODEL_SWAP_IMPACT_SQL = f"""
    WITH quotes AS (SELECT *, {sql.PREDICTION} AS quote FROM {sql.REQUESTS}, {sql.CATALOGUE} WHERE status = 'ok')
    SELECT n.caller, n.model_name AS new_model, o.model_name AS old_model, count(*) AS n_requests,
           avg(n.quote - o.quote) AS mean_change, avg(abs(n.quote - o.quote)) AS mean_abs_change,
           max(abs(n.quote - o.quote)) AS max_abs_change
    FROM quotes n JOIN quotes o USING (request_id) WHERE n.model_rank = 1 AND o.model_rank = 2
    GROUP BY ALL"""


def request_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid requests whose features fall outside the ranges seen in training."""
    datasets = Datasets(spark, data_dir)
    return outside_training_range(
        filter_valid_requests(datasets.requests), Holdout().train(datasets.processed)
    )


REQUEST_RANGE_CHECK_SQL = f"WITH requests AS {sql.REQUESTS}" + " UNION ALL ".join(
    f"""
    SELECT request_id, '{name}' AS feature, {name} AS request_value, train_min, train_max
    FROM requests, (SELECT min({name})::DOUBLE AS train_min, max({name})::DOUBLE AS train_max
                    FROM {sql.SPLIT_ROWS} WHERE split = 'train')
    WHERE status = 'ok' AND ({name} < train_min OR {name} > train_max)"""
    for name in FEATURES
)


def request_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar stored listings and their mean price for each valid request."""
    datasets = Datasets(spark, data_dir)
    return find_comparables(
        filter_valid_requests(datasets.requests), datasets.processed.filter(is_usable())
    )


REQUEST_COMPARABLES_SQL = f"""
    WITH valid AS (SELECT * FROM {sql.REQUESTS} WHERE status = 'ok'), listings AS {sql.SPLIT_ROWS}
    SELECT query_key AS request_id, neighbour_rank, url_id, distance, price,
           avg(price) OVER (PARTITION BY query_key) AS estimate
    FROM {sql.find_nearest_neighbours("valid", "request_id", "listings")}"""


def price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format stored prices as customer-facing labels in millions, thousands and roubles."""
    raw = Datasets(spark, data_dir).raw
    amount = Amount.of_whole(F.col("price"))
    return raw.select("url_id", "price").withColumns(
        {
            "millions": amount.millions,
            "thousands": amount.thousands,
            "roubles": amount.roubles,
            "label": amount.label,
        }
    )


PRICE_LABELS_SQL = f"""
    SELECT url_id, price, ((price::HUGEINT - rest) // 1000000)::BIGINT AS millions, (rest // 1000)::INT AS thousands,
           (rest % 1000)::DOUBLE AS roubles, {sql.format_price_label("price::HUGEINT * 100")} AS label
    FROM (SELECT *, (price % 1000000 + 1000000) % 1000000 AS rest FROM raw_data)"""


def value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the served model's prediction and the asking price for every stored listing."""
    datasets = Datasets(spark, data_dir)
    return jobs.write_valuations(
        datasets.raw, datasets.saved_models, new_workspace_path(spark, "valuations")
    )


VALUE_LISTINGS_SQL = f"""
    SELECT url_id, model_name, price, if(isfinite(total_meters), {sql.PREDICTION}, NULL) AS prediction,
           price - prediction AS residual, coalesce({sql.WITHIN_LIMITS}, false) AS within_limits
    FROM raw_data, {sql.SERVED_MODEL}"""


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings per district priced furthest below their prediction. These may be bargains or typos."""
    datasets = Datasets(spark, data_dir)
    return audits.most_underpriced(
        datasets.raw, get_served_model(datasets.saved_models)
    )


UNDERPRICED_LISTINGS_SQL = f"""
    SELECT url_id, district, row_number() OVER (PARTITION BY district ORDER BY gap DESC, url_id)::INT AS gap_rank,
           price, prediction, gap
    FROM (SELECT *, {sql.PREDICTION} AS prediction, round(prediction - price, 2) AS gap
          FROM raw_data, {sql.SERVED_MODEL} WHERE {sql.WITHIN_LIMITS} AND {sql.USABLE})
    WHERE gap > 0 QUALIFY gap_rank <= 10"""


def saved_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models on the current test split, to check whether the latest is also the best."""
    datasets = Datasets(spark, data_dir)
    return audits.leaderboard(Holdout().test(datasets.processed), datasets.saved_models)


SAVED_MODEL_LEADERBOARD_SQL = f"""
    SELECT model_name, row_number() OVER (ORDER BY r2 DESC, model_name)::INT AS model_rank, is_served, n_test,
           mae, mse, rmse, r2, printf('RMSE = %.4f; MAE = %.4f; R² = %.4f', rmse, mae, r2) AS report
    FROM (SELECT model_name, model_rank = 1 AS is_served, count(*) AS n_test, {sql.ACCURACY}
          FROM (SELECT *, {sql.PREDICTION} AS prediction FROM {sql.SPLIT_ROWS}, {sql.CATALOGUE} WHERE split = 'test')
          GROUP BY ALL)"""


def served_model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the served model's error down by district and room count, with subtotals."""
    datasets = Datasets(spark, data_dir)
    return audits.error_by_segment(
        datasets.processed, datasets.raw, get_served_model(datasets.saved_models)
    )


SERVED_MODEL_ERROR_BY_SEGMENT_SQL = f"""
    SELECT ['district_rooms', 'district', 'rooms', 'all'][grouping(district, rooms_count) + 1] AS segment_level,
           district, rooms_count, count(*) AS n_rows, {sql.DRIFT}
    FROM (SELECT *, {sql.PREDICTION} AS prediction FROM {sql.SPLIT_ROWS}, {sql.SERVED_MODEL})
    LEFT JOIN (SELECT url_id, district FROM raw_data) USING (url_id)
    GROUP BY CUBE (district, rooms_count) HAVING n_rows > 0"""
