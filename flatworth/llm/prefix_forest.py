"""Approximate nearest neighbour search by cosine similarity with an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a 56-bit random-hyperplane signature and stores the signatures in a sorted array. A
query starts at the longest prefix it shares with any signature, then shortens the prefix in all trees at once and
scores the new candidates. It stops once any vector nearer than its k-th result would have been found with the target
probability (Aumüller et al., 2019), so recall needs no tuning for the dataset or its size.

The index is sharded by id, which distributes duplicate vectors evenly too. Blocks of queries search progressively
larger batches of shards. Each batch uses the k-th best score so far as a lower bound, so in a large index a query
terminates early in most shards instead of searching each one for k neighbours.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.llm.arrays import from_list_array, concat_ranges
from flatworth.operators.ranking import top_per_group
from flatworth.sources.scratch import materialize

_HASH_BITS = 56
_MAX_TREES = 1 << 64 - _HASH_BITS
_HASH_BATCH_SIZE = 512
_SHARD_BATCH_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class ForestSettings:
    """LSH Forest settings. ``recall`` is the minimum probability of finding each true neighbour.

    Each task holds about ``shard_rows`` indexed vectors and ``block_rows`` queries.
    """

    trees: int = 128
    recall: float = 0.95
    shard_rows: int = 32_768
    block_rows: int = 16_384
    seed: int = 42

    def __post_init__(self):
        if not (1 <= self.trees <= _MAX_TREES and 0 < self.recall < 1):
            raise ValueError(
                f"A forest has 1 to {_MAX_TREES} trees and a recall between 0 and 1."
            )


def nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact cosine
    similarity in double precision. Ranks start at 1, with ties going to the smaller id. A query never matches its
    own id or a vector of a different dimension, and returns all candidates if there are fewer than ``k``.

    Rows are skipped if the id is null or the vector is null, zero, or has a null or non-finite component. Rows
    that share an id are deduplicated to the lexicographically greatest vector. An empty input produces no rows.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    n_blocks = max(1, math.ceil(queries.count() / settings.block_rows))
    n_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    queries, vectors = queries.withColumn(
        "block", _hash_bucket(n_blocks)
    ), vectors.withColumn("shard", _hash_bucket(n_shards))

    def search_group(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, settings)

    def search_shards(bounded_queries: DataFrame, shards: range) -> DataFrame:
        group_keys = ["shard", "block", "dimensions"]
        shard_vectors = vectors.filter(F.col("shard").between(shards[0], shards[-1]))
        query_groups = bounded_queries.withColumn(
            "shard", _explode_range(shards)
        ).groupBy(group_keys)
        vector_groups = shard_vectors.withColumn(
            "block", _explode_range(range(n_blocks))
        ).groupBy(group_keys)
        return query_groups.cogroup(vector_groups).applyInArrow(
            search_group, "query_id long, vec_id long, score double"
        )

    first_batch, *remaining_batches = _iter_shard_batches(n_shards)
    top_k = _rank_top_k(
        search_shards(queries.withColumn("least", F.lit(-math.inf)), first_batch), k
    )
    for shards in remaining_batches:
        top_k = materialize(top_k)
        kth_scores = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS least"
        )
        candidates = search_shards(
            queries.join(kth_scores, "vec_id", "left").fillna(-math.inf, "least"),
            shards,
        )
        top_k = _rank_top_k(candidates.unionByName(top_k.drop("rank")), k)
    return top_k


def _iter_shard_batches(n_shards: int) -> Iterator[range]:
    start, end = 0, _SHARD_BATCH_GROWTH_FACTOR
    while start < n_shards:
        yield range(start, min(end, n_shards))
        start, end = end, end * _SHARD_BATCH_GROWTH_FACTOR


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(
        candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    df = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    deduplicated = df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimensions", F.size("embedding"))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    query_ids, vec_ids, scores = [], [], []
    if block.num_rows and shard.num_rows:
        block = block.sort_by("vec_id")
        shard = shard.sort_by("vec_id")
        forest = Forest(*_extract_ids_and_vectors(shard), settings)
        ids, vectors = _extract_ids_and_vectors(block)
        queries = zip(
            ids, vectors, forest.hash_strings(vectors), block["least"].to_pylist()
        )
        for query_id, vector, signatures, min_score in queries:
            neighbour_ids, similarities = forest.search(
                vector, signatures, k, query_id, min_score
            )
            query_ids += [query_id] * len(neighbour_ids)
            vec_ids += neighbour_ids.tolist()
            scores += similarities.tolist()
    columns = [
        pa.array(query_ids, pa.int64()),
        pa.array(vec_ids, pa.int64()),
        pa.array(scores, pa.float64()),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = (
        from_list_array(table["embedding"].combine_chunks())[1]
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)


class Forest:
    """LSH Forest for one shard. Signatures are prefixed with their tree index, so one sorted array holds all trees."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._norms = np.sqrt((vectors * vectors).sum(axis=1))
        shape = vectors.shape[1], settings.trees * _HASH_BITS
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        signatures = self.hash_strings(vectors).ravel()
        self._rows = (np.argsort(signatures) // settings.trees).astype(np.int32)
        signatures.sort()
        self._strings = signatures

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute one signature per vector and tree."""
        n_trees = self._settings.trees
        signatures = np.empty((len(vectors), n_trees, 8), np.uint8)
        signatures[:, :, -1] = np.arange(n_trees)
        for start in range(0, len(vectors), _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE)
            signs = vectors[batch].astype(np.float32) @ self._planes > 0
            signatures[batch, :, :-1] = np.packbits(
                signs.reshape(-1, n_trees, _HASH_BITS), axis=2
            )
        return signatures.view("<u8")[:, :, 0]

    def search(
        self,
        vector: np.ndarray,
        signatures: np.ndarray,
        k: int,
        query_id: int,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` candidates that score at least ``min_score``."""
        norm = np.sqrt((vector * vector).sum())
        seen = self._ids == query_id
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        low = high = np.searchsorted(self._strings, signatures)
        while (depth := self._longest_prefix_outside(signatures, low, high)) >= 0:
            if (
                depth < _HASH_BITS
                and self._chance_of_reaching(min_score, depth + 1)
                >= self._settings.recall
            ):
                break
            suffix_mask = np.uint64((1 << _HASH_BITS - depth) - 1)
            next_low = np.searchsorted(self._strings, signatures & ~suffix_mask)
            next_high = np.searchsorted(
                self._strings, signatures | suffix_mask, "right"
            )
            is_candidate = np.zeros_like(seen)
            is_candidate[self._rows[concat_ranges(next_low, low - next_low)]] = True
            is_candidate[self._rows[concat_ranges(high, next_high - high)]] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen[new_rows], low, high = True, next_low, next_high

            scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), vector
            ) / (self._norms[new_rows] * norm)
            eligible = scores >= min_score
            top_ids = np.append(top_ids, self._ids[new_rows[eligible]])
            top_scores = np.append(top_scores, scores[eligible])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            if len(top_ids) == k:
                min_score = top_scores[-1]
        return top_ids, top_scores

    def _longest_prefix_outside(
        self, signatures: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> int:
        """Return the query's longest common prefix with any unvisited signature, in bits, or -1 if none remain."""
        tree_starts = np.arange(len(signatures)) * len(self._ids)
        has_prev = low > tree_starts
        has_next = high < tree_starts + len(self._ids)
        differences = np.concatenate(
            [
                self._strings[low[has_prev] - 1] ^ signatures[has_prev],
                self._strings[high[has_next]] ^ signatures[has_next],
            ]
        )
        return (
            _HASH_BITS - int(differences.min()).bit_length() if len(differences) else -1
        )

    def _chance_of_reaching(self, similarity: float, depth: int) -> float:
        bit_collision_prob = 1 - math.acos(min(max(similarity, -1), 1)) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self._settings.trees
