"""Jobs that train, save and evaluate the linear model, standalone or as the final stages of a pipeline."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.stamps import MINUTE_TIMESTAMP_FORMAT, SECOND_TIMESTAMP_FORMAT
from flatworth.models.experiments import SMALL_SAMPLE_THRESHOLD
from flatworth.models.linear import LinearModel, model_prediction
from flatworth.models.metrics import ACCURACY_METRICS, REPORT_FORMAT, metric_columns
from flatworth.models.moments import compute_moments, solve_least_squares
from flatworth.models.store import ModelStore
from flatworth.operators.cleaning import Limits
from flatworth.operators.selection import SNAPSHOT_FILTER, TABLE_FILTER, SearchFilter
from flatworth.operators.splits import Holdout, is_usable
from flatworth.plans.snapshots import land_snapshots, write_training_set
from flatworth.plans.tables import ListingTables, refresh
from flatworth.schemas import BIGINT, COEFFICIENTS, DOUBLE, TEXT, build_schema
from flatworth.sources.frames import create_small_df
from flatworth.sources.tables import VersionedTable, is_table, read_table
from flatworth.sources.training_files import read_training_files

logger = logging.getLogger(__name__)

# Name of the model saved by the train stage and loaded by the test stage.
CANDIDATE_NAME = "candidate"

# Training CSVs have no listing id, so rows are keyed by file name and row index.
FILE_ROW_KEY = ("file_name", "row_index")

LIFE_CYCLE_STAGES = ("prepare", "train", "evaluate")

STAGE_REPORT_SCHEMA = build_schema(
    stage=TEXT,
    n_read=BIGINT,
    n_used=BIGINT,
    **dict.fromkeys((*COEFFICIENTS, *ACCURACY_METRICS), DOUBLE),
)
_EVALUATION_REPORT_SCHEMA = build_schema(
    status=TEXT,
    **dict.fromkeys(("n_dropped", "n_train", "n_test"), BIGINT),
    **dict.fromkeys((*COEFFICIENTS, *ACCURACY_METRICS, "train_r2"), DOUBLE),
)


@dataclass(frozen=True)
class Evaluation:
    """Model evaluation results. Unprefixed metrics are for the test split. Metrics are None without rows or a model."""

    model: LinearModel | None
    n_dropped: int
    n_train: int
    n_test: int
    mae: float | None
    mse: float | None
    rmse: float | None
    r2: float | None
    train_mae: float | None
    train_mse: float | None
    train_rmse: float | None
    train_r2: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with the data ``status``, row counts, coefficients and metrics."""
        status = get_data_status(self.n_train + self.n_test)
        coefficients = self.model.as_row() if self.model else {}
        return create_small_df(
            spark,
            _EVALUATION_REPORT_SCHEMA,
            [{"status": status, **vars(self), **coefficients}],
        )

    def by_stage(self, spark: SparkSession) -> DataFrame:
        """Return one row each for ``train`` and ``test`` with read and used row counts, coefficients and metrics."""
        fields = vars(self)
        coefficients = self.model.as_row() if self.model else {}
        shared = {"n_read": self.n_dropped + self.n_train + self.n_test, **coefficients}
        stage_rows = (
            {
                "stage": stage,
                "n_used": fields[f"n_{stage}"],
                **shared,
                **{n: fields[prefix + n] for n in ACCURACY_METRICS},
            }
            for stage, prefix in (("train", "train_"), ("test", ""))
        )
        return create_small_df(spark, STAGE_REPORT_SCHEMA, stage_rows)


def get_data_status(usable_count: int) -> str:
    return (
        "empty"
        if not usable_count
        else "small" if usable_count < SMALL_SAMPLE_THRESHOLD else "ok"
    )


def write_split(
    df: DataFrame, output_path: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Write all rows, usable or not, to ``split=train`` or ``split=test``. One commit overwrites both partitions."""
    non_key_columns = (name for name in df.columns if name not in holdout.key)
    split_df = df.select(*holdout.key, holdout.side().alias("split"), *non_key_columns)
    table = VersionedTable(
        df.sparkSession, output_path, split_df.schema, partition_by=["split"]
    )
    table.commit(split_df)
    return table.read()


def train(
    df: DataFrame, store: ModelStore, name: str, holdout: Holdout = Holdout()
) -> LinearModel | None:
    """Fit on the train split, save the model and return it reloaded. If the split is empty, nothing is saved."""
    fits_df = solve_least_squares(compute_moments(holdout.label(df), "split"))
    fits = fits_df.select(
        "split", "moments.n", F.lit(name).alias("model_name"), *COEFFICIENTS
    ).collect()
    usable_count = sum(fit["n"] for fit in fits)
    if get_data_status(usable_count) == "small":
        logger.warning("Only %d usable rows: the model may be unstable", usable_count)
    train_fit = next((fit for fit in fits if fit["split"] == "train"), None)
    if train_fit is None:
        logger.error("No usable train rows: no model was saved")
        return None
    store.save(LinearModel.from_row(train_fit))
    logger.info("Saved the model %s in %s", name, store.path)
    return store.load(name)


def evaluate(
    df: DataFrame, model: LinearModel | None, holdout: Holdout = Holdout()
) -> Evaluation:
    """Evaluate a model on the train and test splits in a single pass and log the metrics."""
    metrics_df = (
        df.withColumn("prediction", model_prediction(model))
        .groupBy(F.when(is_usable(), holdout.side()).otherwise("dropped").alias("side"))
        .agg(F.count("*").alias("n"), *metric_columns(*ACCURACY_METRICS))
    )
    metrics_by_split = {row["side"]: row.asDict() for row in metrics_df.collect()}
    result = Evaluation(
        model,
        *(
            metrics_by_split.get(split, {}).get("n", 0)
            for split in ("dropped", "train", "test")
        ),
        *(
            metrics_by_split.get(split, {}).get(name)
            for split in ("test", "train")
            for name in ACCURACY_METRICS
        ),
    )
    if result.r2 is not None:
        logger.info(REPORT_FORMAT, result.rmse, result.mae, result.r2)
        if result.train_r2 is not None:
            logger.info("Train R² = %.3f; test R² = %.3f", result.train_r2, result.r2)
    return result


def build_table_model_name(run_time: datetime | None = None) -> str:
    return f"model_{run_time or datetime.now():{SECOND_TIMESTAMP_FORMAT}}"


def train_on_table(
    processed: DataFrame,
    store: ModelStore,
    run_time: datetime | None = None,
    holdout: Holdout = Holdout(),
) -> Evaluation:
    """Train, save and evaluate a model named after ``run_time``, so a rerun overwrites it instead of adding another."""
    return evaluate(
        processed,
        train(processed, store, build_table_model_name(run_time), holdout),
        holdout,
    )


def read_training_rows(
    spark: SparkSession, path: str, holdout: Holdout = Holdout()
) -> tuple[DataFrame, Holdout]:
    """Read a stored training set or a directory of training CSVs; return it and ``holdout`` with the matching key."""
    if is_table(spark, path):
        return read_table(spark, path), holdout
    return read_training_files(spark, path), replace(holdout, key=FILE_ROW_KEY)


def train_on_files(
    store: ModelStore, path: str, holdout: Holdout = Holdout()
) -> LinearModel | None:
    """Run the train stage on any input ``read_training_rows`` supports, overwriting the previous candidate model."""
    df, holdout = read_training_rows(store.spark, path, holdout)
    return train(df, store, CANDIDATE_NAME, holdout)


def evaluate_on_files(
    store: ModelStore, path: str, holdout: Holdout = Holdout()
) -> Evaluation:
    """Run the test stage, which depends on the train stage only through the model store.

    If the train split is empty, any stored candidate must have been trained on other data and is not evaluated.
    """
    df, holdout = read_training_rows(store.spark, path, holdout)
    return evaluate(
        df, None if holdout.train(df).isEmpty() else store.load(CANDIDATE_NAME), holdout
    )


def run_life_cycle(
    store: ModelStore,
    snapshot_dir: str,
    output_path: str,
    *,
    collect_from: DataFrame | None = None,
    start_at: str = "prepare",
    selection: SearchFilter = SNAPSHOT_FILTER,
    cap: int | None = None,
    limits: Limits = Limits(),
    holdout: Holdout = Holdout(),
    run_time: datetime | None = None,
) -> Evaluation:
    """Prepare a training set from snapshots, then train and evaluate ``best_model_<run_time to the minute>``.

    If ``collect_from`` provides a feed, its snapshots are first written alongside the archived ones. Each stage reads
    the previous stage's stored output, so an interrupted run resumes with the same ``run_time`` and a later ``start_at``.
    """
    spark = store.spark
    stages = LIFE_CYCLE_STAGES[LIFE_CYCLE_STAGES.index(start_at) :]
    name = f"best_model_{run_time or datetime.now():{MINUTE_TIMESTAMP_FORMAT}}"
    if "prepare" in stages:
        if collect_from is not None:
            land_snapshots(collect_from, snapshot_dir, selection)
        write_training_set(
            spark, snapshot_dir, output_path, selection.groups, cap, limits
        )
    df = read_table(spark, f"{output_path}/training_set")
    model = train(df, store, name, holdout) if "train" in stages else store.load(name)
    return evaluate(df, model, holdout)


def run_daily_job(
    tables: ListingTables,
    feed: DataFrame,
    store: ModelStore,
    *,
    selection: SearchFilter = TABLE_FILTER,
    limits: Limits = Limits(),
    holdout: Holdout = Holdout(),
    run_time: datetime | None = None,
) -> Evaluation:
    """Load the feed, refresh the processed table and retrain on the committed data."""
    refresh(tables, feed, selection, limits, run_time)
    return train_on_table(tables.processed.read(), store, run_time, holdout)
