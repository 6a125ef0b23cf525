"""Random forest and MLlib gradient-boosted tree models, fitted on the full training set."""

import math

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.models.forest import Forest
from flatworth.schemas import FEATURES
from flatworth.sources.scratch import ScratchDir

Ensemble = Forest | GBTRegressionModel

_ROWS_FOR_ONE_TASK = 1_500
_MOST_ROWS_PER_TASK = 2_000_000


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def _fit_deterministically[Kind: Ensemble](
    estimator: Estimator[Kind], df: DataFrame
) -> Kind:
    """Fit the estimator with partitioning and row order that depend only on the data.

    MLlib's random sampling depends on row position, so a seed alone is not reproducible across clusters. Each
    task sends its own split statistics, so the partition count initially grows as the square root of the row count.
    """
    with ScratchDir(df.sparkSession) as scratch:
        df = scratch.materialize(df)
        row_count = df.count()
        num_partitions = max(
            1,
            math.isqrt(row_count // _ROWS_FOR_ONE_TASK),
            math.ceil(row_count / _MOST_ROWS_PER_TASK),
        )
        partitioned_df = df.repartition(
            num_partitions, *df.columns
        ).sortWithinPartitions(*df.columns)
        return estimator.fit(_assemble_features(partitioned_df))


def fit_forest(
    train: DataFrame,
    trees: int = 100,
    depth: int = 10,
    leaf_rows: int = 5,
    seed: int = 42,
) -> Forest:
    """Fit a random forest on bootstrap samples, using all features per split and at least ``leaf_rows`` per leaf."""
    return Forest.fit(train, trees, depth, leaf_rows, seed)


def fit_boosting(
    train: DataFrame,
    stages: int = 100,
    depth: int = 3,
    rate: float = 0.1,
    leaf_rows: int = 10,
    seed: int = 42,
) -> GBTRegressionModel:
    """Fit gradient-boosted trees with squared loss, applying learning rate ``rate`` after the first stage.

    Boosting scans its input once per stage and tree level. Under squared loss, rows with identical features are
    equivalent to a single row with their mean price, weighted by their count. Pre-aggregating limits those hundreds
    of passes to the distinct feature vectors, whose cardinality plateaus as the table grows. Each leaf covers at
    least ``leaf_rows`` training rows, so a single mistyped price cannot be isolated in its own leaf.
    """
    aggregated_df = train.groupBy(*FEATURES).agg(
        F.avg("price").alias("price"), F.count("*").alias("weight")
    )
    estimator = GBTRegressor(
        labelCol="price",
        weightCol="weight",
        maxIter=stages,
        maxDepth=depth,
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=rate / 2,
        maxBins=128,
        minWeightFractionPerNode=min((leaf_rows - 0.5) / train.count(), 0.49),
        seed=seed,
    )
    return _fit_deterministically(estimator, aggregated_df)


def predict(model: Ensemble, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column to a DataFrame of valid rows."""
    if isinstance(model, Forest):
        return df.withColumn("prediction", model.prediction())
    return model.transform(_assemble_features(df)).drop("features")


def rmse_by_stage(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    """Return the RMSE on ``df`` after each boosting stage, computed in a single pass."""
    weighted_df = _assemble_features(df).withColumn("weight", F.lit(1.0))
    return [
        math.sqrt(mse) for mse in model.evaluateEachIteration(weighted_df, "squared")
    ]


def importances(model: Ensemble, train: DataFrame) -> list[float]:
    """Return feature importances as each feature's share of the squared error reduction on ``train``.

    MLlib's built-in GBT importances weight all trees equally, although the first takes a full step and the rest
    are scaled by the learning rate. Here each tree is weighted by the error reduction at its stage.
    """
    if isinstance(model, Forest):
        return model.importances()
    mse_by_stage = [
        train.agg(F.var_pop("price")).first()[0],
        *np.square(rmse_by_stage(model, train)),
    ]
    feature_gains = -np.diff(mse_by_stage) @ [
        tree.featureImportances.toArray() for tree in model.trees
    ]
    return (feature_gains / (feature_gains.sum() or 1)).tolist()
