"""Compare least-squares fits computed from moments with NumPy and MLlib fits on row-level data."""

import logging
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from flatworth.models import experiments
from flatworth.models.linear import fit_linear
from flatworth.models.metrics import ACCURACY_METRICS, metric_columns
from flatworth.models.scaling import Scaler
from flatworth.queries import sql_parts as sql
from flatworth.queries.training import linear_fit_per_district
from flatworth.schemas import COEFFICIENTS, FEATURES, TRAINING_COLUMNS
from tests.brute_force import build_design_matrix, fit_least_squares, rmse
from tests.builders import (
    make_processed_df,
    random_flats,
    make_raw_df,
    make_table_row,
    values,
)
from tests.comparison import run_sql


def test_fit_matches_numpy_and_mllib(spark):
    flats = random_flats(500)
    df = make_processed_df(spark, flats).repartition(5)
    model = fit_linear(df, "model")
    mllib_model = LinearRegression(labelCol="price", solver="normal").fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
    )
    assert [model.intercept, *model.weights] == pytest.approx(
        fit_least_squares(flats), rel=1e-9
    )
    assert [model.intercept, *model.weights] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-8
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda flat: {"total_meters": 33.3},
        lambda flat: {"floors_count": flat["floor"]},
        lambda flat: {"total_meters": 20.1 * flat["rooms_count"] + 0.7 * flat["floor"]},
        lambda flat: {"floor": 2**31 - 1} if flat["url_id"] == 1 else {},
    ],
    ids=["constant", "repeated", "dependent", "outlier"],
)
def test_fit_is_optimal_with_ill_conditioned_features(spark, change):
    flats = [{**flat, **change(flat)} for flat in random_flats(200)]
    model = fit_linear(make_processed_df(spark, flats), "model")
    assert rmse([model.intercept, *model.weights], flats) == pytest.approx(
        rmse(fit_least_squares(flats), flats)
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ("(1, 2), (2, 3), (3, 4)", (1, 1, 1, -0.5)),
        ("(5, 5), (5, 5)", (0, 0, 0, 1)),
        ("(5, 7)", (2, 4, 2, 0)),
    ],
)
def test_metrics(spark, pairs, expected):
    df = spark.sql(
        f"SELECT price, double(prediction) FROM VALUES {pairs} AS (price, prediction)"
    )
    assert tuple(df.agg(*metric_columns(*ACCURACY_METRICS)).first()) == pytest.approx(
        expected
    )


def test_scaler_uses_population_stddev_and_maps_constant_features_to_zero(spark):
    df = make_processed_df(
        spark,
        [make_table_row(i, floor=1 + i % 3, total_meters=33.3) for i in range(21)],
    )
    scaled_df = df.select(*Scaler.fit(df).scaled()).distinct()
    assert values(scaled_df, "z_floor") == pytest.approx([-1.224745, 0, 1.224745])
    assert values(scaled_df, "z_total_meters") == [0, 0, 0]


def test_district_models_match_independent_fits(spark, data_dir):
    table = run_sql(
        f"SELECT p.*, district FROM {sql.SPLIT_ROWS} p LEFT JOIN raw_data USING (url_id)",
        data_dir,
    )
    district_splits = defaultdict(list)
    for row in table.to_pylist():
        district_splits[row["district"], row["split"]].append(row)
    global_coefficients = fit_least_squares(
        [row for row in table.to_pylist() if row["split"] == "train"]
    )
    district_fits = linear_fit_per_district(spark, data_dir).collect()
    assert {row.district for row in district_fits} == {
        district for district, _ in district_splits
    }
    for row in district_fits:
        train = district_splits[row.district, "train"]
        test = district_splits[row.district, "test"]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.global_rmse == pytest.approx(rmse(global_coefficients, test))
        if len(train) >= 10 and np.linalg.matrix_rank(build_design_matrix(train)) == 5:
            assert [row[name] for name in COEFFICIENTS] == pytest.approx(
                fit_least_squares(train)
            )
            assert (row.status, row.local_rmse) == (
                "ok",
                pytest.approx(rmse(fit_least_squares(train), test)),
            )
        else:
            assert row.status == (
                "empty" if not train else "small" if len(train) < 10 else "singular"
            )
            assert row.intercept is None and row.local_rmse is None


def test_district_with_collinear_features_is_singular(spark):
    flats = [
        {**flat, "total_meters": 0.1 + 17.3 * flat["rooms_count"], "district": "A"}
        for flat in random_flats(40)
    ]
    fits_df = experiments.fit_per_district(
        make_processed_df(spark, flats), make_raw_df(spark, flats)
    )
    assert values(fits_df, "district", "status", "intercept") == [
        ("A", "singular", None)
    ]
