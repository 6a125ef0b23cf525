import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatworth.llm import queries
from flatworth.llm.prefix_forest import ForestSettings, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result, vectors: np.ndarray, query_ids) -> float:
    """Validate the scores and ranking, then return recall@5 against exact cosine nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    result = result.orderBy("query_id", "rank").collect()
    assert [(row.query_id, row["rank"]) for row in result] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    for i, query_id in enumerate(query_ids):
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        ids, scores = zip(
            *((row.vec_id, row.score) for row in result[5 * i : 5 * i + 5])
        )
        assert scores == pytest.approx(
            sorted(similarities[list(ids)], reverse=True), abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / len(result)


@pytest.mark.parametrize("spread", [0.2, 50])
def test_recall_across_shards_and_blocks_with_and_without_clusters(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 32))[np.arange(3_000) % 30] + spread * rng.normal(
        size=(3_000, 32)
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = nearest_vectors(
        vectors_df.filter("vec_id % 31 = 0"),
        vectors_df,
        5,
        ForestSettings(shard_rows=1_000, block_rows=50),
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 3_000, 31)) >= 0.95


@pytest.mark.parametrize("spread", [0.2, 50])
def test_recall_when_later_search_rounds_reuse_earlier_results(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 32))[np.arange(3_000) % 30] + spread * rng.normal(
        size=(3_000, 32)
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = nearest_vectors(
        vectors_df.filter("vec_id % 31 = 0"),
        vectors_df,
        5,
        ForestSettings(shard_rows=40),
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 3_000, 31)) >= 0.95


def test_later_search_rounds_break_ties_by_id_and_fill_incomplete_top_k(spark):
    duplicate_rows = [(i, [0.1, 0.7, 0.3]) for i in range(200)]
    one_dim_rows = [(200, [1.0]), (201, [-1.0]), (202, [2.0])]
    vectors_df = spark.createDataFrame(duplicate_rows + one_dim_rows, SCHEMA)
    result_df = nearest_vectors(
        vectors_df.filter("vec_id IN (2, 200)"),
        vectors_df,
        3,
        ForestSettings(shard_rows=3),
    )
    neighbours = [
        (row.query_id, row.vec_id)
        for row in result_df.orderBy("query_id", "rank").collect()
    ]
    assert neighbours == [(2, 0), (2, 1), (2, 3), (200, 202), (200, 201)]


def test_handles_ties_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (4, [-1.0, 0.0]),
        (1, [0.0, 5.0]),
        (1, [0.0, 5.0]),
    ]
    rows += [(5, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 6)]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"shard": F.lit("extra"), "score": F.lit("extra")}
    )
    result_df = nearest_vectors(
        vectors_df.filter("vec_id = 0 OR vec_id > 4"), vectors_df
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.0),
        (0, 4, 4, -1.0),
    ]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = spark.createDataFrame(
        [(i, [0.1, 0.7, 0.3]) for i in range(900)], SCHEMA
    )
    result_df = nearest_vectors(
        vectors_df.filter("vec_id = 2"), vectors_df, 3, ForestSettings(shard_rows=200)
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 1, 3]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert (
        nearest_vectors(single_row_df, empty_df).collect()
        == nearest_vectors(empty_df, single_row_df).collect()
        == []
    )


def test_query_recall(spark, data_dir):
    rows = (
        queries.read_dataset(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        validate_and_compute_recall(
            queries.similar_embeddings(spark, data_dir),
            vectors,
            range(0, len(rows), 50),
        )
        >= 0.9
    )
