"""Queries that compare random forests, gradient boosting and k-NN with the linear model."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.models import trees
from flatworth.models.comparables import approximate_neighbours, predict_by_neighbours
from flatworth.operators.splits import Holdout
from flatworth.plans import model_selection as jobs
from flatworth.plans.snapshots import write_exploratory_set
from flatworth.queries import sql_parts as sql
from flatworth.queries.inputs import create_model_store, unpacked_folder
from flatworth.sources.datasets import Datasets
from flatworth.sources.scratch import new_workspace_path


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest of 100 trees, and predict the price of each test listing."""
    df = Datasets(spark, data_dir).processed
    predictions = jobs.predict_with_ensemble(
        df, trees.fit_forest, create_model_store(spark), "forest"
    )
    return predictions.select("url_id", "price", "prediction")


def boosting_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save 100 stages of gradient-boosted trees, and predict the price of each test listing."""
    df = Datasets(spark, data_dir).processed
    predictions = jobs.predict_with_ensemble(
        df, trees.fit_boosting, create_model_store(spark), "boosting"
    )
    return predictions.select("url_id", "price", "prediction")


def boosting_stage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test RMSE after each boosting stage, to help choose the number of stages."""
    return jobs.compute_stage_curve(Datasets(spark, data_dir).processed)


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the boosted model's depth and stage count on the validation split, then save and test the best model."""
    return jobs.tune_boosting(
        Datasets(spark, data_dir).processed, create_model_store(spark)
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature importances for the random forest and gradient boosting models."""
    return jobs.compute_feature_importance(Datasets(spark, data_dir).processed)


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test listing's price as the mean price of its five exact nearest neighbours in the train split."""
    df = Datasets(spark, data_dir).processed
    predictions = predict_by_neighbours(Holdout().train(df), Holdout().test(df))
    return predictions.select("url_id", "price", "prediction", "last_distance")


KNN_PREDICT_SQL = f"""
    WITH train AS (SELECT * FROM {sql.SPLIT_ROWS} WHERE split = 'train'),
    test AS (SELECT * FROM {sql.SPLIT_ROWS} WHERE split = 'test')
    SELECT test.url_id, test.price, avg(near.price) AS prediction, max_by(distance, neighbour_rank) AS last_distance
    FROM test JOIN {sql.find_nearest_neighbours("test", "url_id", "train")} near ON query_key = test.url_id
    GROUP BY ALL"""


def approx_knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test listing's five approximate nearest neighbours in the train split and predict their mean price."""
    df = Datasets(spark, data_dir).processed
    return approximate_neighbours(Holdout().train(df), Holdout().test(df))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear, random forest, gradient boosting and k-NN models on the training CSVs and rank them by R-squared."""
    with unpacked_folder(spark, data_dir, "training_files") as training_dir:
        return jobs.compare_models_on_files(
            create_model_store(spark), training_dir
        ).drop("n_dropped", "train_rmse")


def explore_then_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory training set from the snapshots, then fit and rank four model types on it."""
    output_path = new_workspace_path(spark, "exploration")
    with unpacked_folder(spark, data_dir, "snapshot_files") as snapshot_dir:
        write_exploratory_set(spark, snapshot_dir, output_path)
    return jobs.compare_models_on_files(
        create_model_store(spark), f"{output_path}/exploratory_set"
    )
