"""Streaming jobs for price requests. Requests are deduplicated no matter how late a duplicate arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.models.catalogue import get_served_model
from flatworth.operators.requests import STATUSES, build_responses, validate
from flatworth.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP_NTZ, build_schema
from flatworth.sources.tables import AppendTable, VersionedTable
from flatworth.streaming.runner import run_batches, unseen

_COUNT_COLUMNS = ("n_requests", *(f"n_{status}" for status in STATUSES))

RESPONSES_SCHEMA = build_schema(
    request_id=BIGINT, status=TEXT, model_name=TEXT, prediction=DOUBLE, result=TEXT
)
OUTCOMES_SCHEMA = build_schema(
    request_id=BIGINT, received_at=TIMESTAMP_NTZ, status=TEXT
)
HOURLY_OUTCOMES_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)


def score_request_stream(
    requests: DataFrame, saved_models: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append one response per new request to ``responses``, scored with the model served at startup."""
    model = get_served_model(saved_models)
    responses_table = AppendTable(
        requests.sparkSession, f"{output}/responses", RESPONSES_SCHEMA
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_requests_df = unseen(
            validate(batch_df), responses_table.read(before=tag), "request_id"
        )
        responses_table.commit(
            build_responses(new_requests_df, model.name, model.prediction()), tag
        )

    run_batches(
        requests.select("request_id", "body"),
        f"{output}/checkpoint",
        process_batch,
        every,
    )
    return responses_table.read()


def count_outcomes_by_hour(
    requests: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain ``hourly_outcomes``: request counts by hour and status. Late requests update their event-time window."""
    outcomes_table = AppendTable(
        requests.sparkSession, f"{output}/outcomes", OUTCOMES_SCHEMA
    )
    hourly_table = VersionedTable(
        requests.sparkSession, f"{output}/hourly_outcomes", HOURLY_OUTCOMES_SCHEMA
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        outcomes_table.commit(
            unseen(
                validate(batch_df, "received_at"),
                outcomes_table.read(before=tag),
                "request_id",
            ),
            tag,
        )
        increments_df = outcomes_table.read_commit(tag).selectExpr(
            "window(received_at, '1 hour').start AS hour_start",
            "1 AS n_requests",
            *(f"int(status = '{status}') AS n_{status}" for status in STATUSES),
        )
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        hourly_table.commit(
            hourly_table.read(before=tag)
            .unionByName(increments_df)
            .groupBy("hour_start")
            .agg(*sum_exprs),
            tag,
        )

    run_batches(
        requests.select("request_id", "received_at", "body"),
        f"{output}/checkpoint",
        process_batch,
        every,
    )
    return hourly_table.read()
