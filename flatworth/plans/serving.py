"""Batch scoring and model publishing jobs."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from flatworth.models.audits import valuations
from flatworth.models.catalogue import get_latest_models, rank_models, get_served_model
from flatworth.models.linear import model_prediction
from flatworth.models.store import PUBLISHED_NAME, ModelStore
from flatworth.operators.cleaning import Limits
from flatworth.operators.requests import build_responses, validate
from flatworth.operators.splits import Holdout
from flatworth.plans.training import build_table_model_name, train
from flatworth.sources.tables import write_table

logger = logging.getLogger(__name__)


def answer_requests(
    requests: DataFrame, saved_models: DataFrame, output_path: str
) -> DataFrame:
    """Score requests with the served model and write one response per request. Fails if there is no model."""
    model = get_served_model(saved_models)
    return write_table(
        build_responses(validate(requests), model.name, model.prediction()), output_path
    )


def retrain_and_score(
    processed: DataFrame,
    requests: DataFrame,
    store: ModelStore,
    output_path: str,
    run_time: datetime | None = None,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Train and save a new model, then score the requests with the latest model in the store.

    If the train split is empty, valid requests get the status ``no_model`` even if the store has other models.
    To fall back on an earlier model, call ``answer_requests``.
    """
    model = (
        train(processed, store, build_table_model_name(run_time), holdout)
        and store.load_newest()
    )
    return write_table(
        build_responses(
            validate(requests), model and model.name, model_prediction(model)
        ),
        output_path,
    )


def write_valuations(
    raw: DataFrame, saved_models: DataFrame, output_path: str, limits: Limits = Limits()
) -> DataFrame:
    """Write the served model's prediction for every stored listing. Fails if there is no model."""
    return write_table(
        valuations(raw, get_served_model(saved_models), limits), output_path
    )


def publish_served_model(
    saved_models: DataFrame, target_store: ModelStore, output_path: str
) -> DataFrame:
    """Write the ranked catalogue and copy the served model to ``target_store`` as ``best_model``."""
    for model in get_latest_models(saved_models, 1):
        target_store.save(replace(model, name=PUBLISHED_NAME))
        logger.info(
            "Published %s as %s in %s", model.name, PUBLISHED_NAME, target_store.path
        )
    return write_table(
        rank_models(saved_models).select(
            "model_name", "trained_at", "model_rank", "is_served"
        ),
        output_path,
    )
