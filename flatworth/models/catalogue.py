"""Select the model to serve: the one with the latest timestamp in its name.

Selection ignores model quality and file modification times, which change when files are copied. The saved
models table has one row per training run and is therefore small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatworth.functions.stamps import extract_timestamp
from flatworth.models.linear import LinearModel
from flatworth.operators.ranking import last_per_key
from flatworth.schemas import SAVED_MODELS_SCHEMA

_SALT_BUCKETS = 256


class NoModelError(LookupError):
    """Raised when a job requires a saved model and none exists."""


def _with_trained_at(saved_models: DataFrame) -> DataFrame:
    return saved_models.withColumn("trained_at", extract_timestamp("model_name"))


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("trained_at"), F.desc("model_name")]


def rank_models(saved_models: DataFrame) -> DataFrame:
    """Add ``trained_at``, ``model_rank`` (newest first, null timestamps last) and ``is_served``."""
    rank = F.row_number().over(Window.orderBy(*_newest_first()))
    return _with_trained_at(saved_models).withColumns(
        {"model_rank": rank, "is_served": rank == 1}
    )


def get_latest_models(saved_models: DataFrame, count: int) -> list[LinearModel]:
    return [
        LinearModel.from_row(row)
        for row in _with_trained_at(saved_models).orderBy(*_newest_first()).take(count)
    ]


def get_served_model(saved_models: DataFrame) -> LinearModel:
    models = get_latest_models(saved_models, 1)
    if not models:
        raise NoModelError("There is no saved model to serve. Train one first.")
    return models[0]


def with_model_as_of(
    df: DataFrame,
    time_col: str,
    saved_models: DataFrame,
    max_broadcast_rows: int = 500_000,
) -> DataFrame:
    """Add the name and coefficients of the latest timestamped model as of ``time_col``, or nulls if there is none.

    Each model's validity interval is exploded into one row per day, which turns the range join into an equi-join.
    All dates after the last training day share one join key, which can be heavily skewed. The intervals are
    therefore broadcast, with a salted join as the fallback if they may exceed ``max_broadcast_rows``.
    """
    timestamped_models = _with_trained_at(saved_models).filter("trained_at IS NOT NULL")
    last_training_day, max_interval_rows = timestamped_models.selectExpr(
        "unix_date(date(max(trained_at)))",
        "count(*) + coalesce(datediff(max(trained_at), min(trained_at)), 0) + 1",
    ).first()
    max_day_key = F.lit(last_training_day).cast("int") + 1

    def to_day_key(column: str) -> Column:
        return F.least(F.unix_date(F.col(column).cast("date")), max_day_key)

    intervals = (
        last_per_key(
            timestamped_models,
            ["trained_at"],
            ["model_name"],
            SAVED_MODELS_SCHEMA.names,
        )
        .withColumn(
            "retired_at", F.lead("trained_at").over(Window.orderBy("trained_at"))
        )
        .withColumn(
            "day",
            F.explode(F.sequence(to_day_key("trained_at"), to_day_key("retired_at"))),
        )
    )
    join_condition = F.expr(
        f"{time_col} >= trained_at AND (retired_at IS NULL OR {time_col} < retired_at)"
    )
    if max_interval_rows <= max_broadcast_rows:
        intervals = F.broadcast(intervals)
    else:
        intervals = intervals.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
        )
        join_condition &= F.pmod(F.hash(*df.columns), F.lit(_SALT_BUCKETS)) == F.col(
            "salt"
        )
    joined = df.join(
        intervals, (to_day_key(time_col) == F.col("day")) & join_condition, "left"
    )
    return joined.select(*df.columns, *SAVED_MODELS_SCHEMA.names)
