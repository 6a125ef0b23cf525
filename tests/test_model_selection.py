"""Forests and boosting, measured by held-out accuracy."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from flatworth.models import trees
from flatworth.models.metrics import metric_columns
from flatworth.plans import model_selection as jobs
from flatworth.queries import model_selection as queries
from flatworth.queries import sql_parts as sql
from flatworth.queries.snapshots import PREPARE_MINIMAL_SQL
from flatworth.queries.training import TRAIN_FROM_FILES_SQL
from flatworth.schemas import TRAINING_COLUMNS
from tests.brute_force import (
    find_nearest_neighbours,
    compute_least_squares_metrics,
    build_feature_matrix,
)
from tests.builders import (
    digest,
    is_test,
    make_processed_df,
    random_flats,
    make_table_row,
    values,
)
from tests.comparison import run_sql


@pytest.mark.parametrize("query", [queries.forest_predict, queries.boosting_predict])
def test_trees_beat_least_squares(spark, data_dir, query):
    (linear,) = run_sql(
        f"SELECT * FROM {sql.build_training_report('processed_data')}", data_dir
    ).to_pylist()
    count, rmse = (
        query(spark, data_dir)
        .agg(F.count_distinct("url_id"), *metric_columns("rmse"))
        .first()
    )
    assert count == linear["n_test"] and rmse < linear["rmse"]


def test_a_stage_corrects_a_tenth_of_the_mean_residual(spark):
    flats = random_flats(200)
    rows = make_processed_df(
        spark, flats + [{**flat, "price": 2 * flat["price"]} for flat in flats[:50]]
    )
    once = trees.predict(trees.fit_boosting(rows, stages=1), rows).withColumnRenamed(
        "prediction", "first"
    )
    twice = trees.predict(trees.fit_boosting(rows, stages=2), once)
    leaves = (
        twice.groupBy(F.expr("round(prediction - first, 2)"))
        .agg(F.expr("avg(price - first)"))
        .collect()
    )
    assert len(leaves) > 1 and all(
        step == pytest.approx(residual / 10, abs=0.01) for step, residual in leaves
    )


def test_boosting_tells_a_few_distinct_flats_apart_if_they_have_many_rows(spark):
    areas = (20 + i % 18 for i in range(5000))
    rows = make_processed_df(
        spark,
        (
            make_table_row(1, total_meters=float(area), price=area * 300_000)
            for area in areas
        ),
    )
    model = trees.fit_boosting(rows, stages=40)
    assert len(set(values(trees.predict(model, rows), "prediction"))) == 18
    assert trees.importances(model, rows) == pytest.approx([0, 0, 0, 1])


def test_the_forest_is_the_same_on_any_number_of_cores(spark, monkeypatch):
    rows = make_processed_df(spark, random_flats(25_000))
    predictions = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        predictions.append(
            values(
                trees.predict(trees.fit_forest(rows, trees=2, depth=4), rows),
                "prediction",
            )
        )
    assert predictions[0] == predictions[1]


def test_a_deeper_forest_takes_no_more_passes_over_the_rows(spark):
    rows = make_processed_df(spark, random_flats(2_000))
    context = spark.sparkContext
    n_jobs = []
    for depth in (1, 10):
        context.setLocalProperty(
            "spark.jobGroup.id", group := f"forest of depth {depth}"
        )
        trees.fit_forest(rows, trees=3, depth=depth)
        context.setLocalProperty("spark.jobGroup.id", None)
        n_jobs.append(len(context.statusTracker().getJobIdsForGroup(group)))
    assert n_jobs[0] == n_jobs[1] > 0


def test_a_forest_finds_exact_steps_and_gives_no_leaf_to_too_few_rows(spark):
    flats = [(floor, area) for floor in (1, 2, 3) for area in (30, 40, 50, 60)] * 40
    rows = make_processed_df(
        spark,
        (
            make_table_row(1, floor=f, total_meters=float(a), price=f * a)
            for f, a in flats
        ),
    )
    model = trees.fit_forest(rows, trees=7)
    assert all(
        price == found
        for price, found in values(trees.predict(model, rows), "price", "prediction")
    )
    assert (
        len({node["price"] for node in model.nodes.to_pylist() if node["node"] == 0})
        == 7
    )
    (unsplit,) = set(
        values(trees.predict(trees.fit_forest(rows, leaf_rows=400), rows), "prediction")
    )
    assert unsplit == pytest.approx(90, rel=0.01)
    single = make_processed_df(spark, [make_table_row(1, price=5)])
    assert values(trees.predict(trees.fit_forest(single), single), "prediction") == [5]


def split_usable_rows(data_dir: str, *bounds: str) -> list[list[dict]]:
    """The usable processed rows whose digest lies below each bound and not below the one before."""
    rows = run_sql(
        f"SELECT * FROM processed_data WHERE {sql.USABLE}", data_dir
    ).to_pylist()
    return [
        [row for row in rows if low <= digest(row["url_id"]) < high]
        for low, high in zip(("", *bounds), bounds)
    ]


def test_a_hundred_stages_never_raise_the_train_error_and_beat_least_squares(
    spark, data_dir
):
    test, train = split_usable_rows(data_dir, "33333333", "g")
    curve = queries.boosting_stage_curve(spark, data_dir).orderBy("stage").collect()
    errors = [
        np.std([row["price"] for row in train]),
        *(row.train_rmse for row in curve),
    ]
    assert len(curve) == 100 and errors == sorted(errors, reverse=True)
    assert curve[-1].test_rmse < compute_least_squares_metrics(train, test)["rmse"]


def test_the_tuned_model_beats_least_squares_on_the_validation_rows(spark, data_dir):
    _, validation, train = split_usable_rows(data_dir, "33333333", "66666666", "g")
    trials = queries.tune_boosting(spark, data_dir).collect()
    (best,) = (trial for trial in trials if trial.is_best)
    assert (
        len(trials) == 9
        and best.validation_rmse
        < compute_least_squares_metrics(train, validation)["rmse"]
    )


def test_train_error_falls_with_every_stage(spark):
    curve = (
        jobs.compute_stage_curve(make_processed_df(spark, random_flats(400)), stages=12)
        .orderBy("stage")
        .collect()
    )
    train = [row.train_rmse for row in curve]
    assert [row.stage for row in curve] == list(range(1, 13)) and train == sorted(
        train, reverse=True
    )
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.test_rmse)
    ]


def test_area_matters_most(spark, short_fits):
    importance = jobs.compute_feature_importance(
        make_processed_df(spark, random_flats(400))
    )
    assert (
        values(importance.filter("importance_rank = 1"), "feature")
        == ["total_meters"] * 2
    )
    assert sum(values(importance, "importance")) == pytest.approx(2)


def test_comparison_agrees_with_independent_fits(spark, data_dir):
    ranking = queries.compare_models(spark, data_dir).orderBy("model_rank").collect()
    rmse = {row.model: row.rmse for row in ranking}
    assert list(rmse.values()) == sorted(rmse.values())
    assert rmse[jobs.LINEAR] == pytest.approx(
        run_sql(TRAIN_FROM_FILES_SQL, data_dir)["rmse"][0].as_py()
    )
    assert (
        rmse[jobs.BOOSTING] < rmse[jobs.LINEAR]
        and rmse[jobs.FOREST] < 1.1 * rmse[jobs.LINEAR]
    )

    rows = run_sql(
        f"""SELECT *, md5(concat('42:', file_name, ':', row_index)) < '33333333' AS is_test
            FROM {sql.TRAINING_RECORDS} WHERE {sql.USABLE} ORDER BY file_name, row_index NULLS FIRST, price""",
        data_dir,
    ).to_pylist()
    train, test = (
        [row for row in rows if row["is_test"] == side] for side in (False, True)
    )
    nearest = find_nearest_neighbours(
        build_feature_matrix(train),
        build_feature_matrix(test),
        build_feature_matrix(train).std(axis=0),
    )
    errors = np.array([row["price"] for row in train])[nearest].mean(axis=1) - [
        row["price"] for row in test
    ]
    assert rmse[jobs.NEIGHBOURS] == pytest.approx(np.sqrt(np.mean(errors**2)))


def test_comparison_on_the_exploratory_set_agrees_with_independent_fits(
    spark, data_dir
):
    ranking = {
        row.model: row
        for row in queries.explore_then_compare(spark, data_dir).collect()
    }
    rows = run_sql(
        f"SELECT * FROM ({PREPARE_MINIMAL_SQL}) ORDER BY url_id, price", data_dir
    ).to_pylist()
    usable = [row for row in rows if None not in row.values()]
    train, test = (
        [row for row in usable if is_test(row["url_id"]) == side]
        for side in (False, True)
    )
    linear = ranking[jobs.LINEAR]
    neighbours = ranking[jobs.NEIGHBOURS]
    assert (linear.n_dropped, linear.n_train, linear.n_test) == (
        len(rows) - len(usable),
        len(train),
        len(test),
    )
    expected = [
        compute_least_squares_metrics(train, side)["rmse"] for side in (test, train)
    ]
    assert [linear.rmse, linear.train_rmse] == pytest.approx(expected)
    assert (
        max(ranking[jobs.FOREST].train_rmse, ranking[jobs.BOOSTING].train_rmse)
        < linear.train_rmse
    )

    nearest = find_nearest_neighbours(
        build_feature_matrix(train),
        build_feature_matrix(test),
        build_feature_matrix(train).std(axis=0),
    )
    errors = np.array([row["price"] for row in train])[nearest].mean(axis=1) - [
        row["price"] for row in test
    ]
    assert (
        neighbours.rmse == pytest.approx(np.sqrt(np.mean(errors**2)))
        and neighbours.train_rmse is None
    )
