"""Queries that split the data and train, save and evaluate the linear model."""

from pyspark.sql import DataFrame, SparkSession

from flatworth.models import experiments
from flatworth.models.linear import fit_linear, model_prediction
from flatworth.models.metrics import ACCURACY_METRICS
from flatworth.models.scaling import Scaler
from flatworth.operators.cleaning import GROUP_CAP
from flatworth.operators.splits import Holdout, exact_split
from flatworth.plans import training as jobs
from flatworth.plans.snapshots import write_training_set
from flatworth.queries import sql_parts as sql
from flatworth.queries.inputs import (
    create_model_store,
    open_listing_tables,
    unpacked_folder,
)
from flatworth.schemas import COEFFICIENTS, FEATURES
from flatworth.sources.datasets import Datasets
from flatworth.sources.frames import create_small_df
from flatworth.sources.scratch import new_workspace_path
from flatworth.sources.tables import read_commit_metadata, read_table, write_table

_FIT_COLUMNS = ("n_dropped", "n_train", "n_test", *COEFFICIENTS)
_TEST_REPORT = (*_FIT_COLUMNS, *ACCURACY_METRICS)
_TABLE_REPORT = ("status", *_FIT_COLUMNS, "train_r2", "r2 AS test_r2")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an approximate 80/20 train/test split in which each listing's assignment is stable as the table grows."""
    return jobs.write_split(
        Datasets(spark, data_dir).processed, new_workspace_path(spark, "split")
    )


HOLDOUT_SPLIT_SQL = (
    f"SELECT url_id, {sql.SPLIT} AS split, {sql.VALUES} FROM processed_data"
)


def holdout_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the processed table deterministically and split it exactly 80/20."""
    return exact_split(Datasets(spark, data_dir).processed.select("url_id"))


HOLDOUT_SPLIT_EXACT_SQL = """
    SELECT url_id, row_number() OVER (ORDER BY md5('42:' || url_id), url_id) AS shuffle_no,
           if(shuffle_no <= (count(*) OVER () + 4) // 5, 'test', 'train') AS split
    FROM processed_data"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the four features using means and standard deviations from the train split only."""
    processed_df = Datasets(spark, data_dir).processed
    return (
        Holdout()
        .label(processed_df)
        .select("url_id", "split", *Scaler.fit(Holdout().train(processed_df)).scaled())
    )


STANDARD_SCALE_SQL = f"""
    SELECT url_id, split, {", ".join(f"({c} - mean_{c}) / if(sd_{c} = 0, 1, sd_{c}) AS z_{c}" for c in FEATURES)}
    FROM {sql.SPLIT_ROWS},
         (SELECT {", ".join(f"avg({c}) AS mean_{c}, stddev_pop({c}) AS sd_{c}" for c in FEATURES)}
          FROM {sql.SPLIT_ROWS} WHERE split = 'train')"""


def train_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored processed table, save the model, and report train and test R²."""
    evaluation = jobs.train_on_table(
        Datasets(spark, data_dir).processed, create_model_store(spark)
    )
    return evaluation.to_frame(spark).selectExpr(*_TABLE_REPORT)


TRAIN_FROM_TABLE_SQL = f"SELECT {', '.join(_TABLE_REPORT)} FROM {sql.build_training_report('processed_data')}"


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on the train split and predict the price of each test listing."""
    datasets = Datasets(spark, data_dir)
    model = fit_linear(Holdout().train(datasets.processed), "linear")
    return (
        Holdout()
        .test(datasets.processed)
        .select("url_id", "price", model_prediction(model).alias("prediction"))
    )


LINEAR_PREDICT_SQL = f"""
    SELECT url_id, price, {sql.PREDICTION} AS prediction
    FROM {sql.SPLIT_ROWS}, {sql.build_training_report("processed_data")} WHERE split = 'test'"""


def train_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the train and test stages on the stored training CSVs: fit, save, reload and evaluate."""
    model_store = create_model_store(spark)
    with unpacked_folder(spark, data_dir, "training_files") as folder:
        jobs.train_on_files(model_store, folder)
        evaluation = jobs.evaluate_on_files(model_store, folder)
    return evaluation.to_frame(spark).select(*_TEST_REPORT)


_FILE_SPLIT = (
    "if(md5(concat('42:', file_name, ':', row_index)) < '33333333', 'test', 'train')"
)
TRAIN_FROM_FILES_SQL = f"""
    SELECT {", ".join(_TEST_REPORT)} FROM {sql.build_training_report(sql.TRAINING_RECORDS, _FILE_SPLIT)}"""


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline on each group's 1,500 newest listings: prepare, split, fit, save, reload and report."""
    output_dir = new_workspace_path(spark, "life_cycle")
    with unpacked_folder(spark, data_dir, "snapshot_files") as folder:
        evaluation = jobs.run_life_cycle(
            create_model_store(spark), folder, output_dir, cap=GROUP_CAP
        )
    return evaluation.to_frame(spark).select(*_TEST_REPORT)


TRAIN_AND_EVALUATE_SQL = f"SELECT {', '.join(_TEST_REPORT)} FROM {sql.build_training_report(sql.TRAINING_SET)}"


def prepare_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run prepare, train and test as separate stages on all snapshot listings, and report on each stage."""
    model_store = create_model_store(spark)
    output_dir = new_workspace_path(spark, "stages")
    with unpacked_folder(spark, data_dir, "snapshot_files") as folder:
        n_prepared = write_training_set(spark, folder, output_dir).count()
    training_path = f"{output_dir}/training_set"
    prepare_report = {
        "stage": "prepare",
        "n_read": read_commit_metadata(spark, training_path)["n_records"],
        "n_used": n_prepared,
    }
    jobs.train_on_files(model_store, training_path)
    evaluation = jobs.evaluate_on_files(model_store, training_path)
    return create_small_df(spark, jobs.STAGE_REPORT_SCHEMA, [prepare_report]).union(
        evaluation.by_stage(spark)
    )


PREPARE_THEN_TRAIN_SQL = f"""
    WITH records AS (SELECT * FROM {sql.SNAPSHOT_RECORDS} WHERE {sql.ROOM_GROUPS}),
    prepared AS (
        SELECT *, if({sql.USABLE}, {sql.SPLIT}, NULL) AS stage
        FROM (SELECT * FROM records
              QUALIFY row_number() OVER (PARTITION BY src_group, url_id ORDER BY {sql.NEWEST_SNAPSHOT_FIRST}) = 1)
        WHERE {sql.WITHIN_FILE_LIMITS}),
    model AS {sql.fit_least_squares("(SELECT * FROM prepared WHERE stage = 'train')")}
    SELECT 'prepare' AS stage, (SELECT count(*) FROM records) AS n_read, count(*) AS n_used FROM prepared
    UNION ALL BY NAME
    SELECT stage, (SELECT count(*) FROM prepared) AS n_read, count(*) AS n_used, {sql.COEFFICIENTS}, {sql.ACCURACY}
    FROM (SELECT *, {sql.PREDICTION} AS prediction FROM prepared, model WHERE stage IS NOT NULL)
    GROUP BY stage, {sql.COEFFICIENTS}"""


def collect_train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline with feed collection enabled, and count archived and newly collected training rows."""
    feed = Datasets(spark, data_dir).feed
    output_dir = new_workspace_path(spark, "life_cycle")
    with unpacked_folder(spark, data_dir, "snapshot_files") as folder:
        evaluation = jobs.run_life_cycle(
            create_model_store(spark),
            folder,
            output_dir,
            collect_from=feed,
            cap=GROUP_CAP,
        )
    training_df = read_table(spark, f"{output_dir}/training_set")
    n_archived, n_collected = training_df.selectExpr(
        "count_if(NOT is_collected)", "count_if(is_collected)"
    ).first()
    return evaluation.to_frame(spark).selectExpr(
        f"{n_archived}L AS n_old", f"{n_collected}L AS n_new", *_TEST_REPORT
    )


_NEWEST_POOLED_FIRST = "load_date DESC NULLS LAST, is_new DESC, src_seq DESC, file_name DESC, record_no DESC"
COLLECT_TRAIN_AND_EVALUATE_SQL = f"""
    WITH pool AS (
        SELECT *, false AS is_new FROM {sql.SNAPSHOT_RECORDS}
        UNION ALL BY NAME
        SELECT * REPLACE (date_trunc('minute', load_date) AS load_date), true AS is_new
        FROM {sql.FEED} WHERE {sql.CITY_RESALE}),
    prepared AS (
        SELECT * FROM {sql.cap_listings_per_group("pool", _NEWEST_POOLED_FIRST)}
        WHERE {sql.ROOM_GROUPS} AND {sql.WITHIN_FILE_LIMITS})
    SELECT n_old, n_new, {", ".join(_TEST_REPORT)}
    FROM {sql.build_training_report("prepared")},
         (SELECT count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new FROM prepared)"""


def daily_refresh_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end: load the feed, refresh the processed table, retrain and save."""
    tables = open_listing_tables(spark, data_dir)
    evaluation = jobs.run_daily_job(
        tables, Datasets(spark, data_dir).feed, create_model_store(spark)
    )
    count_exprs = (
        f"{tables.raw.read().count()}L AS raw_rows",
        f"{tables.processed.read().count()}L AS processed_rows",
    )
    return evaluation.to_frame(spark).selectExpr(*count_exprs, *_TABLE_REPORT)


DAILY_REFRESH_AND_TRAIN_SQL = f"""
    WITH loaded AS {sql.LOADED_RAW}, processed AS {sql.refresh_processed("loaded")}
    SELECT (SELECT count(*) FROM loaded) AS raw_rows, (SELECT count(*) FROM processed) AS processed_rows,
           {", ".join(_TABLE_REPORT)}
    FROM {sql.build_training_report("processed")}"""


def daily_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily job over the feed and return each day's row counts, model coefficients and scores."""
    datasets = Datasets(spark, data_dir)
    return experiments.replay_daily_training(
        datasets.feed, datasets.raw, datasets.processed
    )


DAILY_MODEL_HISTORY_SQL = f"""
    WITH processed AS (SELECT *, if({sql.USABLE}, {sql.SPLIT}, NULL) AS split FROM {sql.PROCESSED_BY_RUN}),
    models AS {sql.fit_least_squares("(SELECT * FROM processed WHERE split = 'train')", "run")},
    scores AS (
        SELECT run, split, count(*) AS n, {sql.R2} AS r2
        FROM (SELECT *, {sql.PREDICTION} AS prediction FROM processed JOIN models USING (run))
        WHERE split IS NOT NULL GROUP BY ALL)
    SELECT run AS batch_date, raw_rows, processed_rows, n_train, n_test, {sql.COEFFICIENTS}, train_r2, test_r2
    FROM models
    JOIN (SELECT run, count(*) AS raw_rows FROM {sql.RAW_BY_RUN} GROUP BY run) USING (run)
    JOIN (SELECT run, count(*) AS processed_rows FROM processed GROUP BY run) USING (run)
    JOIN (SELECT run, r2 AS train_r2 FROM scores WHERE split = 'train') USING (run)
    JOIN (SELECT run, n AS n_test, r2 AS test_r2 FROM scores WHERE split = 'test') USING (run)"""


def _build_grouped_accuracy_sql(keys: str, source: str) -> str:
    return f"""
        WITH sides AS {source}
        SELECT {keys}, n_train, count(*) AS n_test, {sql.ACCURACY}
        FROM (SELECT *, {sql.PREDICTION} AS prediction
              FROM sides JOIN {sql.fit_least_squares("(SELECT * FROM sides WHERE split = 'train')", keys)} USING ({keys})
              WHERE split = 'test')
        GROUP BY {keys}, n_train"""


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the linear model over five folds to assess the reliability of a single holdout score."""
    return experiments.cross_validate(Datasets(spark, data_dir).processed)


LINEAR_CROSS_VALIDATION_SQL = _build_grouped_accuracy_sql(
    "fold",
    f"""(SELECT *, if(fold = len([b FOR b IN ['33333333', '66666666', '99999999', 'cccccccc']
                                  IF b < md5('42:' || url_id)]), 'test', 'train') AS split
         FROM processed_data, (SELECT range::INT AS fold FROM range(5)) WHERE {sql.USABLE})""",
)


def filter_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the area and price limits change the training set and the model's accuracy."""
    return experiments.sweep_limits(Datasets(spark, data_dir).raw)


FILTER_LIMIT_SWEEP_SQL = _build_grouped_accuracy_sql(
    "max_area, max_price",
    f"""(SELECT *, {sql.SPLIT} AS split
         FROM raw_data, (VALUES (90), (100)) a(max_area), (VALUES (50000000::BIGINT), (55000000)) p(max_price)
         WHERE total_meters <= max_area AND price <= max_price AND rooms_count <> -1 AND {sql.USABLE})""",
)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: evaluate on each month's new listings after training on those first seen earlier."""
    datasets = Datasets(spark, data_dir)
    return experiments.backtest_by_month(datasets.processed, datasets.raw)


_BACKTEST_SIDES = f"""(
    WITH dated AS (
        SELECT * FROM processed_data
        JOIN (SELECT url_id, date_trunc('month', load_date)::DATE AS first_month FROM raw_data) USING (url_id)
        WHERE {sql.USABLE})
    SELECT *, if(first_month = month_start, 'test', 'train') AS split
    FROM dated JOIN (SELECT DISTINCT first_month AS month_start FROM dated) ON first_month <= month_start)"""
MONTHLY_BACKTEST_SQL = f"{_build_grouped_accuracy_sql('month_start', _BACKTEST_SIDES)} HAVING n_train >= 10"


def linear_fit_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one linear model per district, each compared with the city-wide model on the district's test rows."""
    datasets = Datasets(spark, data_dir)
    models_df = experiments.fit_per_district(datasets.processed, datasets.raw)
    return write_table(models_df, new_workspace_path(spark, "district_models"))
