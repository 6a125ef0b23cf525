"""Incrementally update the raw and processed tables from a stream of daily batches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.models.store import ModelStore
from flatworth.operators.cleaning import Limits
from flatworth.operators.ranking import last_per_key
from flatworth.operators.selection import TABLE_FILTER, SearchFilter
from flatworth.operators.splits import Holdout
from flatworth.operators.upserts import day_end_states, upsert_raw
from flatworth.plans.tables import ListingTables, refresh_processed, table_records
from flatworth.plans.training import Evaluation, train_on_table
from flatworth.schemas import TRAINING_COLUMNS
from flatworth.sources.conform import nan_to_null
from flatworth.sources.scratch import ScratchDir
from flatworth.streaming.runner import run_batches


def refresh_and_retrain(
    feed: DataFrame,
    tables: ListingTables,
    store: ModelStore,
    *,
    selection: SearchFilter = TABLE_FILTER,
    limits: Limits = Limits(),
    holdout: Holdout = Holdout(),
    run_time: datetime | None = None,
) -> Evaluation:
    """Apply all available daily batches, then retrain once.

    Each ``batch_date`` must arrive complete and in ascending order. Dates in the same micro-batch are applied in
    one pass, with the same result as applying them sequentially.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        min_batch_date = batch_df.agg(F.min("batch_date")).first()[0]
        if min_batch_date is None:
            return
        updates_df = table_records(batch_df, selection, run_time)
        tables.raw.update(
            updates_df, lambda raw_df: upsert_raw(nan_to_null(raw_df), updates_df), tag
        )
        # Only listings in this batch change between days. For all others, the refresh uses the final state.
        previous_df = nan_to_null(tables.raw.read_near(updates_df, before=tag))
        affected_df = previous_df.join(
            updates_df.select("url_id").distinct(), "url_id", "left_semi"
        )
        valid_states_df = day_end_states(
            affected_df, updates_df, min_batch_date
        ).filter(limits.passed())
        with ScratchDir(tables.spark) as scratch:
            latest_valid_df = scratch.materialize(
                last_per_key(
                    valid_states_df, ["url_id"], ["batch_date"], TRAINING_COLUMNS
                )
            )
            refresh_processed(tables, limits, latest_valid_df, tag)

    tables.create_if_absent()
    run_batches(feed, f"{tables.path}/checkpoint", process_batch)
    return train_on_table(tables.processed.read(), store, run_time, holdout)
