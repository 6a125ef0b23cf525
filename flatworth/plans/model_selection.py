"""Model selection jobs for alternatives to the linear model. Independent fits run concurrently on the cluster."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatworth.models import trees
from flatworth.models.comparables import predict_by_neighbours
from flatworth.models.linear import fit_linear
from flatworth.models.metrics import ACCURACY_METRICS, metric_columns
from flatworth.models.store import PUBLISHED_NAME, ModelStore
from flatworth.operators.splits import Holdout, is_usable
from flatworth.plans.training import read_training_rows
from flatworth.schemas import (
    BIGINT,
    DOUBLE,
    FEATURES,
    BOOLEAN,
    INT,
    TEXT,
    TRAINING_COLUMNS,
    build_schema,
)
from flatworth.sources.frames import create_small_df
from flatworth.sources.scratch import ScratchDir

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
NEIGHBOURS = "K-Neighbors"

# Takes the train and test DataFrames and returns the test rows with a ``prediction`` column.
FitPredictFn = Callable[[DataFrame, DataFrame], DataFrame]

_STAGE_CURVE_SCHEMA = build_schema(
    stage=INT,
    n_train=BIGINT,
    n_test=BIGINT,
    train_rmse=DOUBLE,
    test_rmse=DOUBLE,
    is_best=BOOLEAN,
)
_TUNING_TRIALS_SCHEMA = build_schema(
    max_depth=INT,
    stages=INT,
    n_train=BIGINT,
    n_validation=BIGINT,
    n_test=BIGINT,
    validation_rmse=DOUBLE,
    is_best=BOOLEAN,
    test_rmse=DOUBLE,
)
_MODEL_SCORES_SCHEMA = build_schema(
    model=TEXT,
    n_dropped=BIGINT,
    n_train=BIGINT,
    n_test=BIGINT,
    **dict.fromkeys((*ACCURACY_METRICS, "train_rmse"), DOUBLE),
)


@dataclass(frozen=True)
class _DataSplits:
    """Materialized splits of the usable rows, with their row counts."""

    rows: DataFrame
    sizes: Mapping[str, int]
    n_dropped: int

    def __getitem__(self, split: str) -> DataFrame:
        return self.rows.filter(F.col("split") == split).drop("split")

    def any_empty(self) -> bool:
        return not all(self.sizes.values())


@contextmanager
def _materialize_splits(
    rows: DataFrame, holdout: Holdout, validation_share: float = 0
) -> Iterator[_DataSplits]:
    split_names = (
        ("train", "validation", "test") if validation_share else ("train", "test")
    )
    with ScratchDir(rows.sparkSession) as scratch:
        split_col = F.when(is_usable(), holdout.side(validation_share))
        rows = scratch.materialize(
            rows.select(*holdout.key, *TRAINING_COLUMNS, split_col.alias("split"))
        )
        counts = dict(rows.groupBy("split").count().collect())
        sizes = {f"n_{name}": counts.get(name, 0) for name in split_names}
        yield _DataSplits(rows.filter("split IS NOT NULL"), sizes, counts.get(None, 0))


def _run_concurrently[Key, Result](
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
        return {key: future.result() for key, future in futures.items()}


def predict_with_ensemble(
    rows: DataFrame,
    fit: Callable[[DataFrame], trees.Ensemble],
    store: ModelStore,
    name: str,
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Fit on the train split and save the model, then return the test split with the reloaded model's predictions."""
    rows = rows.select(*holdout.key, *TRAINING_COLUMNS)
    train_df = holdout.train(rows)
    test_df = holdout.test(rows)
    if train_df.isEmpty():
        return train_df.withColumn("prediction", F.lit(None).cast("double"))
    model = fit(train_df)
    store.save_ensemble(name, model)
    return trees.predict(store.load_ensemble(name, type(model)), test_df)


def compute_stage_curve(
    rows: DataFrame, stages: int = 100, holdout: Holdout = Holdout()
) -> DataFrame:
    """Compute train and test RMSE after each boosting stage and flag the stage with the lowest test RMSE."""
    with _materialize_splits(rows, holdout) as splits:
        if splits.any_empty():
            return create_small_df(rows.sparkSession, _STAGE_CURVE_SCHEMA)
        model = trees.fit_boosting(splits["train"], stages)
        train_rmse, test_rmse = (
            trees.rmse_by_stage(model, splits[split]) for split in ("train", "test")
        )
    best_index = test_rmse.index(min(test_rmse))
    curve = (
        {
            "stage": i + 1,
            **splits.sizes,
            "train_rmse": train_rmse[i],
            "test_rmse": test_rmse[i],
            "is_best": i == best_index,
        }
        for i in range(stages)
    )
    return create_small_df(rows.sparkSession, _STAGE_CURVE_SCHEMA, curve)


def tune_boosting(
    rows: DataFrame,
    store: ModelStore,
    name: str = "tuned_boosting",
    depths: Sequence[int] = (2, 3, 5),
    stage_counts: Sequence[int] = (25, 50, 100),
    holdout: Holdout = Holdout(),
    validation_share: float = 0.2,
) -> DataFrame:
    """Grid search depth and stage count by validation RMSE, then save and test only the best model.

    A model with fewer stages is a prefix of one with more, so one fit per depth covers all stage counts.
    """
    spark = rows.sparkSession
    with _materialize_splits(rows, holdout, validation_share) as splits:
        if splits.any_empty():
            return create_small_df(spark, _TUNING_TRIALS_SCHEMA)
        fit = partial(trees.fit_boosting, splits["train"])
        full_models = _run_concurrently(
            spark, {depth: partial(fit, max(stage_counts), depth) for depth in depths}
        )
        curves = {
            depth: trees.rmse_by_stage(model, splits["validation"])
            for depth, model in full_models.items()
        }
        trials = [
            {
                "max_depth": depth,
                "stages": stages,
                **splits.sizes,
                "validation_rmse": curves[depth][stages - 1],
            }
            for depth in sorted(depths)
            for stages in sorted(stage_counts)
        ]
        best = min(trials, key=lambda trial: trial["validation_rmse"])
        # MLlib cannot truncate a model, but refitting with the same seed and data reproduces the initial stages.
        uses_max_stages = best["stages"] == max(stage_counts)
        best_model = (
            full_models[best["max_depth"]]
            if uses_max_stages
            else fit(best["stages"], best["max_depth"])
        )
        store.save_ensemble(name, best_model)
        best["test_rmse"] = trees.rmse_by_stage(best_model, splits["test"])[-1]
    return create_small_df(
        spark,
        _TUNING_TRIALS_SCHEMA,
        ({**trial, "is_best": trial is best} for trial in trials),
    )


def compute_feature_importance(
    rows: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Compute each feature's share of the squared error reduction in the random forest and boosted models."""
    spark = rows.sparkSession
    train_df = holdout.train(rows.select(*holdout.key, *TRAINING_COLUMNS))
    fit_tasks = {
        FOREST: partial(trees.fit_forest, train_df),
        BOOSTING: partial(trees.fit_boosting, train_df),
    }
    models = {} if train_df.isEmpty() else _run_concurrently(spark, fit_tasks)
    importances = (
        {"model": name, "feature": feature, "importance": importance}
        for name, model in models.items()
        for feature, importance in zip(FEATURES, trees.importances(model, train_df))
    )
    rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    )
    importance_df = create_small_df(
        spark, build_schema(model=TEXT, feature=TEXT, importance=DOUBLE), importances
    )
    return importance_df.withColumn("importance_rank", rank)


def compare_models(
    rows: DataFrame,
    store: ModelStore,
    holdout: Holdout = Holdout(),
    extra_models: Mapping[str, FitPredictFn] | None = None,
) -> DataFrame:
    """Fit four model types and any ``extra_models`` on the same split and rank them by test R-squared.

    The linear model is saved as ``best_model`` regardless of rank, since it is the only type that can be served.
    ``train_rmse`` is reported for the linear and tree models. It would be meaningless for k-NN, where each
    training row is its own nearest neighbour.
    """

    def fit_predict_linear(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        store.save(fit_linear(train_df, PUBLISHED_NAME))
        return test_df.withColumn("prediction", store.load(PUBLISHED_NAME).prediction())

    candidates = {
        LINEAR: fit_predict_linear,
        FOREST: lambda train_df, test_df: trees.predict(
            trees.fit_forest(train_df), test_df
        ),
        BOOSTING: lambda train_df, test_df: trees.predict(
            trees.fit_boosting(train_df), test_df
        ),
        NEIGHBOURS: partial(predict_by_neighbours, key=holdout.key),
        **(extra_models or {}),
    }

    def evaluate_candidate(name: str, splits: _DataSplits) -> dict:
        summary = {"model": name, "n_dropped": splits.n_dropped, **splits.sizes}
        if name not in (LINEAR, FOREST, BOOSTING):
            return (
                summary
                | candidates[name](splits["train"], splits["test"])
                .agg(*metric_columns(*ACCURACY_METRICS))
                .first()
                .asDict()
            )
        metrics_df = (
            candidates[name](splits["train"], splits.rows)
            .groupBy("split")
            .agg(*metric_columns(*ACCURACY_METRICS))
        )
        test_metrics, train_metrics = sorted(metrics_df.collect())
        return summary | test_metrics.asDict() | {"train_rmse": train_metrics.rmse}

    with _materialize_splits(rows, holdout) as splits:
        tasks = {name: partial(evaluate_candidate, name, splits) for name in candidates}
        scores = (
            {} if splits.any_empty() else _run_concurrently(rows.sparkSession, tasks)
        )
    rank = F.row_number().over(Window.orderBy(F.desc("r2"), "model"))
    scores_df = create_small_df(
        rows.sparkSession, _MODEL_SCORES_SCHEMA, scores.values()
    )
    return scores_df.select(
        "model", rank.alias("model_rank"), *_MODEL_SCORES_SCHEMA.names[1:]
    )


def compare_models_on_files(
    store: ModelStore, path: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Run the model comparison stage on a stored training set or a directory of training CSVs."""
    rows, holdout = read_training_rows(store.spark, path, holdout)
    return compare_models(rows, store, holdout)
