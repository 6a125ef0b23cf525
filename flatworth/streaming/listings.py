"""Market views maintained incrementally from the listing feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.models.catalogue import get_served_model
from flatworth.models.metrics import DRIFT_METRICS, metric_columns
from flatworth.operators.cleaning import (
    GROUP_CAP,
    GROUP_KEY,
    Limits,
    get_latest_listings,
)
from flatworth.operators.history import price_changes
from flatworth.operators.ranking import last_per_key
from flatworth.operators.selection import filter_valid_listing_ids, with_listing_id
from flatworth.operators.splits import is_usable
from flatworth.operators.upserts import replace_by_key
from flatworth.schemas import (
    ARRIVAL_ORDER,
    BIGINT,
    DATE,
    DOUBLE,
    FETCH_ORDER,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    TRAINING_COLUMNS,
    TRAINING_TYPES,
    build_schema,
)
from flatworth.sources.conform import nan_to_null
from flatworth.sources.ranged import RangedTable
from flatworth.sources.scratch import ScratchDir
from flatworth.sources.tables import AppendTable, VersionedTable
from flatworth.streaming.runner import run_batches, unseen

NEWEST_LISTINGS_SCHEMA = build_schema(
    src_group=TEXT,
    url_id=BIGINT,
    id_rank=INT,
    src_seq=BIGINT,
    load_date=TIMESTAMP_NTZ,
    **TRAINING_TYPES,
)
PRICE_OBSERVATIONS_SCHEMA = build_schema(
    src_seq=BIGINT,
    batch_date=DATE,
    url_id=BIGINT,
    load_date=TIMESTAMP_NTZ,
    price=BIGINT,
)
KNOWN_PRICES_SCHEMA = build_schema(url_id=BIGINT, price=BIGINT)
PRICE_CHANGES_SCHEMA = build_schema(
    src_seq=BIGINT,
    url_id=BIGINT,
    load_date=TIMESTAMP_NTZ,
    old_price=BIGINT,
    new_price=BIGINT,
)
LISTINGS_BY_DAY_SCHEMA = build_schema(
    load_day=DATE,
    url_id=BIGINT,
    load_date=TIMESTAMP_NTZ,
    src_seq=BIGINT,
    **TRAINING_TYPES,
)
DAILY_ERROR_SCHEMA = build_schema(
    load_day=DATE, n_listings=BIGINT, **dict.fromkeys(DRIFT_METRICS, DOUBLE)
)


def track_newest_listings(
    feed: DataFrame, output: str, cap: int = GROUP_CAP, every: str | None = None
) -> DataFrame:
    """Maintain ``newest_listings``: the most recently fetched record for each of the ``cap`` highest IDs per group.

    An ID that drops out of the top N can never re-enter it, so the output table is the only state needed.
    """
    listings_table = VersionedTable(
        feed.sparkSession, f"{output}/newest_listings", NEWEST_LISTINGS_SCHEMA
    )
    columns = (*FETCH_ORDER, *TRAINING_COLUMNS)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        candidates_df = (
            listings_table.read(before=tag).drop("id_rank").unionByName(batch_df)
        )
        listings_table.commit(
            get_latest_listings(candidates_df, FETCH_ORDER, columns, cap), tag
        )

    run_batches(
        nan_to_null(with_listing_id(feed).select(*GROUP_KEY, *columns)),
        f"{output}/checkpoint",
        process_batch,
        every,
    )
    return listings_table.read()


def emit_price_changes(
    feed: DataFrame, raw: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append each record that changes a listing's known price to ``price_changes``, in arrival order.

    Known prices are initialized from ``raw``. A listing's first price does not count as a change.
    """
    spark = feed.sparkSession
    observations_table = AppendTable(
        spark, f"{output}/sightings", PRICE_OBSERVATIONS_SCHEMA
    )
    changes_table = AppendTable(spark, f"{output}/price_changes", PRICE_CHANGES_SCHEMA)
    prices_table = RangedTable(
        spark, f"{output}/known_prices", KNOWN_PRICES_SCHEMA, "url_id"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        observations_table.commit(
            unseen(batch_df.distinct(), observations_table.read(before=tag), "src_seq"),
            tag,
        )
        new_observations_df = observations_table.read_commit(tag)
        previous_df = prices_table.read_near(new_observations_df, before=tag)
        latest_df = last_per_key(
            new_observations_df, ["url_id"], ARRIVAL_ORDER, ["price"]
        )
        # Known prices have null arrival-order columns, so they sort before the new observations.
        history_df = new_observations_df.unionByName(
            previous_df.join(latest_df, "url_id", "left_semi"), allowMissingColumns=True
        )
        with ScratchDir(spark) as scratch:
            changes_table.commit(price_changes(history_df, scratch), tag)
        prices_table.update(
            new_observations_df,
            lambda prices_df: replace_by_key(prices_df, latest_df, "url_id"),
            tag,
        )

    if not prices_table.exists():
        prices_table.commit(raw.filter("price IS NOT NULL"))
    valid_df = filter_valid_listing_ids(feed.filter("price IS NOT NULL"))
    run_batches(
        valid_df.select(*PRICE_OBSERVATIONS_SCHEMA.names),
        f"{output}/checkpoint",
        process_batch,
        every,
    )
    return changes_table.read()


def track_model_error(
    feed: DataFrame,
    saved_models: DataFrame,
    output: str,
    limits: Limits = Limits(),
    every: str | None = None,
) -> DataFrame:
    """Maintain ``daily_error``: the served model's daily error metrics, on records deduplicated by listing and day.

    Only the days present in a batch are recomputed, which also handles late-arriving records.
    Restarting with a different model recomputes all days, so the table never mixes metrics from different models.
    """
    model = get_served_model(saved_models)
    listings_table = AppendTable(
        feed.sparkSession, f"{output}/listings_by_day", LISTINGS_BY_DAY_SCHEMA
    )
    metrics_table = VersionedTable(
        feed.sparkSession, f"{output}/daily_error", DAILY_ERROR_SCHEMA
    )

    def deduplicate_daily_listings(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, ["load_day", "url_id"], FETCH_ORDER, (*FETCH_ORDER, *TRAINING_COLUMNS)
        )

    def compute_daily_metrics(df: DataFrame) -> DataFrame:
        predictions_df = deduplicate_daily_listings(df).withColumn(
            "prediction", model.prediction()
        )
        return predictions_df.groupBy("load_day").agg(
            F.count("*").alias("n_listings"), *metric_columns(*DRIFT_METRICS)
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        listings_table.commit(deduplicate_daily_listings(batch_df), tag)
        affected_days = [
            day
            for (day,) in listings_table.read_commit(tag)
            .select("load_day")
            .distinct()
            .collect()
        ]
        is_affected = F.col("load_day").isin(affected_days)
        metrics_df = (
            metrics_table.read()
            .filter(~is_affected)
            .unionByName(
                compute_daily_metrics(listings_table.read().filter(is_affected))
            )
        )
        metrics_table.commit(metrics_df, tag, **model.as_row())

    if metrics_table.exists() and metrics_table.note() != model.as_row():
        metrics_table.commit(
            compute_daily_metrics(listings_table.read()), **model.as_row()
        )
    valid_df = filter_valid_listing_ids(
        feed.filter(limits.passed() & is_usable())
    ).withColumn("load_day", F.expr("date(load_date)"))
    run_batches(
        valid_df.select(*LISTINGS_BY_DAY_SCHEMA.names),
        f"{output}/checkpoint",
        process_batch,
        every,
    )
    return metrics_table.read()
