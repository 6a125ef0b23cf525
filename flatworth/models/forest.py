"""A histogram-based random forest trained in a fixed number of passes, regardless of tree count and depth.

1. Bin each feature at the quantiles of a bounded sample. Rows with the same bin for every feature form a *cell*.
   Splits fall on bin edges, so no tree can separate the rows of a cell.
2. Draw a bootstrap weight for each training row and tree, then sum the weights and prices per tree and cell.
   Under squared error these sums yield exactly the same splits as the individual rows.
3. Grow the trees in parallel from their sums. There are at most ``32 ** 4`` cells, regardless of table size.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.schemas import FEATURES
from flatworth.sources.filesystem import Folder
from flatworth.sources.scratch import ScratchDir

_BINS, _SAMPLED_FLATS = 32, 20_000
_GRID_SHAPE = (_BINS,) * len(FEATURES)
_OFFERS_FOR_ONE_TASK = 10_000
_MOST_OFFERS_PER_TASK = 2_000_000
_SUMS_SCHEMA = "tree long, cell long, weight double, total double"
_NODES_SCHEMA = "tree long, node long, feature long, last_left_bin long, left_child long, price double, gain double"


@dataclass(frozen=True)
class Forest:
    """A fitted random forest regressor.

    ``cuts`` holds each feature's bin edges. ``nodes`` is sorted by tree and node ID. A right child directly
    follows its left sibling, and a leaf's ``left_child`` is 0.
    """

    settings: Mapping[str, int]
    cuts: Sequence[Sequence[float]]
    nodes: pa.Table

    @classmethod
    def fit(
        cls, train: DataFrame, trees: int, max_depth: int, min_leaf_rows: int, seed: int
    ) -> Self:
        def fit_tree(cell_sums: pa.Table) -> pa.Table:
            return _grow_tree(cell_sums, max_depth, min_leaf_rows)

        bin_edges = _quantile_bin_edges(train, seed)
        parallelism = train.sparkSession.sparkContext.defaultParallelism
        with ScratchDir(train.sparkSession) as scratch:
            price_counts = scratch.materialize(
                train.select(_cell_id_column(bin_edges), "price")
                .groupBy("cell", "price")
                .count()
            )
            by_tree = _bootstrap_sums(price_counts, trees, seed).repartition(
                min(trees, parallelism), "tree"
            )
            nodes = (
                by_tree.groupBy("tree").applyInArrow(fit_tree, _NODES_SCHEMA).toArrow()
            )
        settings = {
            "trees": trees,
            "depth": max_depth,
            "leaf_rows": min_leaf_rows,
            "seed": seed,
        }
        return cls(settings, bin_edges, _sort_nodes(nodes))

    def prediction(self) -> Column:
        """Return the mean prediction across trees. Each task traverses the trees once per cell and caches the result."""
        bin_edges = self.cuts
        nodes = self.nodes.drop_columns(["tree", "gain"])

        @F.arrow_udf("double")
        def predict_price(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            price_cache = np.full(math.prod(_GRID_SHAPE), np.nan)
            for features in batches:
                cell_ids = _compute_cell_ids(features, bin_edges)
                uncached_ids = np.unique(cell_ids[np.isnan(price_cache[cell_ids])])
                price_cache[uncached_ids] = _predict_cell_prices(nodes, uncached_ids)
                yield pa.array(price_cache[cell_ids])

        return predict_price(F.struct(*FEATURES))

    def importances(self) -> list[float]:
        """Return each feature's share of the reduction in squared error, averaged over the trees."""
        tree, feature, gain = (
            self.nodes[name].to_numpy() for name in ("tree", "feature", "gain")
        )
        shares = np.bincount(
            feature,
            gain / np.where(gain > 0, np.bincount(tree, gain)[tree], 1),
            len(FEATURES),
        )
        return (shares / (shares.sum() or 1)).tolist()

    def save(self, path: str) -> None:
        folder = Folder(SparkSession.active(), path)
        folder.spark.createDataFrame(self.nodes).write.parquet((folder / "nodes").path)
        folder.write_text(
            "forest.json", json.dumps({"settings": self.settings, "cuts": self.cuts})
        )

    @classmethod
    def load(cls, path: str) -> Self:
        folder = Folder(SparkSession.active(), path)
        nodes = (
            folder.spark.read.schema(_NODES_SCHEMA)
            .parquet((folder / "nodes").path)
            .toArrow()
        )
        return cls(
            **json.loads(folder.read_text("forest.json")), nodes=_sort_nodes(nodes)
        )


def _sort_nodes(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by(
        [("tree", "ascending"), ("node", "ascending")]
    ).combine_chunks()


def _quantile_bin_edges(train: DataFrame, seed: int) -> list[list[float]]:
    """Return quantile bin edges for each feature. Low-cardinality features get one bin per distinct value."""
    feature_counts = train.groupBy(*FEATURES).count()
    sample = (
        feature_counts.orderBy(F.xxhash64(F.lit(seed), *FEATURES), *FEATURES)
        .limit(_SAMPLED_FLATS)
        .toArrow()
    )
    if not len(sample):
        raise ValueError("A forest needs at least one train row.")

    def compute_edges(feature: str) -> list[float]:
        values, value_idx = np.unique(
            sample[feature].to_numpy().astype(float), return_inverse=True
        )
        edge_idx = steps = np.arange(_BINS - 1)
        if len(values) > _BINS:
            cum_counts = np.bincount(value_idx, sample["count"].to_numpy()).cumsum()
            # If a value spans several quantiles, shift the duplicate edges to the following values.
            edge_idx = (
                np.maximum.accumulate(
                    np.searchsorted(cum_counts, cum_counts[-1] * (steps + 1) / _BINS)
                    - steps
                )
                + steps
            )
        edge_idx = edge_idx[edge_idx < len(values) - 1]
        return (values[edge_idx] / 2 + values[edge_idx + 1] / 2).tolist()

    return [compute_edges(feature) for feature in FEATURES]


def _compute_cell_ids(
    features: pa.StructArray, bin_edges: Sequence[Sequence[float]]
) -> np.ndarray:
    bins = [
        np.searchsorted(edges, values.to_numpy())
        for edges, values in zip(bin_edges, features.flatten())
    ]
    return np.ravel_multi_index(bins, _GRID_SHAPE)


def _cell_id_column(bin_edges: Sequence[Sequence[float]]) -> Column:
    @F.arrow_udf("long")
    def to_cell_id(features: pa.Array) -> pa.Array:
        return pa.array(_compute_cell_ids(features, bin_edges))

    return to_cell_id(F.struct(*FEATURES)).alias("cell")


def _bootstrap_sums(price_counts: DataFrame, trees: int, seed: int) -> DataFrame:
    """Compute the Poisson bootstrap ``weight`` and weighted price ``total`` per tree and cell.

    Each input row represents ``count`` training rows with the same cell and price, so their Poisson(1) draws sum
    to one Poisson(``count``) draw. Draws are assigned by row position, and the partitioning and sort order depend
    only on the data, so a given seed is reproducible on any cluster.
    """

    def bootstrap_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed % 2**64, TaskContext.get().partitionId()])
        for batch in filter(len, batches):
            cell_ids, prices, counts = (column.to_numpy() for column in batch.columns)
            draws = rng.poisson(counts[:, None], (len(batch), trees)).astype(float)
            if len(batch) == n_rows:
                # On a tiny table a tree's bootstrap sample can be empty; fall back to all rows.
                draws[:, ~draws.any(axis=0)] = counts[:, None]
            cell_ids, offsets = np.unique(cell_ids, return_index=True)
            weights = np.add.reduceat(draws, offsets)
            totals = np.add.reduceat(draws * prices[:, None], offsets)
            nonzero = cell_idx, tree_ids = np.nonzero(weights)
            yield pa.record_batch(
                dict(
                    tree=tree_ids,
                    cell=cell_ids[cell_idx],
                    weight=weights[nonzero],
                    total=totals[nonzero],
                )
            )

    n_rows = price_counts.count()
    n_salt_buckets = math.ceil(n_rows / _MOST_OFFERS_PER_TASK)
    n_partitions = max(n_salt_buckets, math.isqrt(n_rows // _OFFERS_FOR_ONE_TASK))
    partitioned = price_counts.repartition(
        n_partitions, "cell", F.pmod(F.hash("price"), F.lit(n_salt_buckets))
    )
    partial_sums = partitioned.sortWithinPartitions("cell", "price").mapInArrow(
        bootstrap_partition, _SUMS_SCHEMA
    )
    return partial_sums.groupBy("tree", "cell").agg(
        F.sum("weight").alias("weight"), F.sum("total").alias("total")
    )


def _grow_tree(cell_sums: pa.Table, max_depth: int, min_leaf_rows: int) -> pa.Table:
    """Grow one tree level by level, choosing the splits with the highest ``gain`` (reduction in squared error)."""
    cell_sums = cell_sums.sort_by("cell")
    bins = np.column_stack(np.unravel_index(cell_sums["cell"].to_numpy(), _GRID_SHAPE))
    stats = np.stack([cell_sums["weight"].to_numpy(), cell_sums["total"].to_numpy()])
    node_idx = np.zeros(len(bins), np.int64)
    level_offset = 0
    n_nodes = 1
    levels = []
    while n_nodes:
        shape = (n_nodes, len(FEATURES), _BINS)
        histogram_idx = np.ravel_multi_index(
            (node_idx[:, None], np.arange(len(FEATURES)), bins), shape
        ).ravel()
        histograms = (
            np.bincount(histogram_idx, stat.repeat(len(FEATURES)), math.prod(shape))
            for stat in stats
        )
        left_weight, left_total = (
            histogram.reshape(shape).cumsum(axis=2) for histogram in histograms
        )
        weight = left_weight[..., -1:]
        total = left_total[..., -1:]
        right_weight = weight - left_weight
        mean_diff = left_total / left_weight.clip(1) - (
            total - left_total
        ) / right_weight.clip(1)
        can_split = (np.minimum(left_weight, right_weight) >= min_leaf_rows) & (
            len(levels) < max_depth
        )
        gains = np.where(
            can_split, mean_diff**2 * left_weight * right_weight / weight, 0
        ).reshape(n_nodes, -1)
        best_gain, (feature, last_left_bin) = gains.max(axis=1), np.divmod(
            gains.argmax(axis=1), _BINS
        )
        is_split = best_gain > 0
        left_child_idx = 2 * (is_split.cumsum() - 1)
        level = {
            "tree": np.full(n_nodes, cell_sums["tree"][0].as_py()),
            "node": level_offset + np.arange(n_nodes),
            "feature": feature,
            "last_left_bin": last_left_bin,
            "left_child": np.where(
                is_split, level_offset + n_nodes + left_child_idx, 0
            ),
            "price": (total / weight)[:, 0, 0],
            "gain": best_gain,
        }
        levels.append(pa.table(level))
        is_active = is_split[node_idx]
        node_idx, bins, stats = (
            node_idx[is_active],
            bins[is_active],
            stats[:, is_active],
        )
        node_idx = left_child_idx[node_idx] + (
            bins[np.arange(len(bins)), feature[node_idx]] > last_left_bin[node_idx]
        )
        level_offset = level_offset + n_nodes
        n_nodes = 2 * int(is_split.sum())
    return pa.concat_tables(levels)


def _predict_cell_prices(nodes: pa.Table, cell_ids: np.ndarray) -> np.ndarray:
    node_id, feature, last_left_bin, left_child, price = (
        column.to_numpy() for column in nodes.columns
    )
    bins = np.column_stack(np.unravel_index(cell_ids, _GRID_SHAPE))
    roots = np.flatnonzero(node_id == 0)
    total = np.zeros(len(cell_ids))
    for root in roots:
        node_idx = np.full(len(cell_ids), root)
        while len(active := np.flatnonzero(left_child[node_idx])):
            parents = node_idx[active]
            node_idx[active] = (
                root
                + left_child[parents]
                + (bins[active, feature[parents]] > last_left_bin[parents])
            )
        total += price[node_idx]
    return total / len(roots)
