"""Compare queries with their reference SQL on dirty, skewed data and check that they handle empty input."""

import pytest

from flatworth.queries.registry import QUERIES
from tests.builders import make_saved_model, write_datasets
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.roughening import inject_edge_cases

# These reporting queries return a fixed number of rows, even for empty input.
FIXED_ROW_COUNTS = {
    "cleaning_funnel": 4,
    "collect_train_and_evaluate": 1,
    "daily_refresh_and_train": 1,
    "filter_limit_sweep": 4,
    "key_check": 5,
    "linear_cross_validation": 5,
    "model_catalogue": 1,
    "prepare_then_train": 3,
    "train_and_evaluate": 1,
    "train_from_files": 1,
    "train_from_table": 1,
}


@pytest.fixture(scope="module")
def empty_data_dir(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("empty"),
        saved_models=[make_saved_model("model_20250401_000000")],
    )


@pytest.fixture(scope="module")
def rough_data_dir(data_dir, tmp_path_factory) -> str:
    return inject_edge_cases(data_dir, tmp_path_factory.mktemp("rough"))


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, rough_data_dir, name):
    query = QUERIES[name]
    expected = run_sql(get_reference_sql(query), rough_data_dir)
    assert expected.num_rows
    assert_same_rows(query(spark, rough_data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_data_dir, name):
    rows = QUERIES[name](spark, empty_data_dir).collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    for row in rows:
        assert all(
            value == 0
            for column, value in row.asDict().items()
            if column.startswith("n_")
        )
        assert not any(isinstance(value, float) for value in row)
