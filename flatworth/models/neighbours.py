"""Distributed k-nearest-neighbour join in which neither side needs to fit on one machine.

1. Deduplicate by feature vector. Only the first ``k`` candidates with identical features can ever be selected, and
   queries with identical features are searched once.
2. Partition the feature space into regions with equal candidate counts, splitting at the medians of a bounded sample.
3. Search each query's home region. The ``k``-th distance there is an upper bound on the true ``k``-th distance.
4. Search any other regions whose bounding boxes are within that bound, and merge the results.

The result is exact after two passes, even for outlying queries. A region with many queries is sharded across
several tasks. The number of regions is capped, so the candidates of a very large table are also hashed into layers:
the first pass searches one layer, and the second searches the rest.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flatworth.models import kdtree
from flatworth.models.scaling import Scaler
from flatworth.operators.joins import skew_join
from flatworth.operators.ranking import top_per_group
from flatworth.schemas import BIGINT, DOUBLE, FEATURES, build_schema
from flatworth.sources.scratch import ScratchDir, materialize

N_NEIGHBOURS = 5

_SMALLEST_REGION, _LARGEST_REGION = 4_096, 65_536
_QUERIES_PER_SHARD = 20_000
# Together these limit the sample to a million points, and the per-region tables to 16,384 rows.
_MOST_LEVELS, _SAMPLE_PER_REGION = 14, 64
_ROUTING_COLUMNS = ("region", "layer", "shard", "bound")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str] = ("url_id", "price"),
    k: int = N_NEIGHBOURS,
    reach: float = 1.0,
    region_size: int | None = None,
) -> DataFrame:
    """Add a ``neighbours`` array with each query's ``k`` nearest candidates, nearest first.

    Both inputs must have four finite features. Distance is Euclidean, with each difference divided by the
    candidates' standard deviation. Each neighbour is a struct of the candidate's ``columns``, which also break
    ties in that order, and its ``distance``. A ``reach`` below 1 searches fewer regions at the cost of exactness.
    With 0, only the home region is searched, which takes one pass and no merge. Returns no rows if there are no
    candidates.
    """
    double_features = {name: F.col(name).cast("double") for name in FEATURES}
    scales = np.array(Scaler.fit(candidates).scales)
    candidates = candidates.select(*FEATURES, *columns).withColumns(double_features)
    eligible = top_per_group(
        candidates, FEATURES, [F.asc(name) for name in columns], k, "place"
    )
    queries = queries.withColumns(double_features)
    with ScratchDir(queries.sparkSession) as scratch:
        regions = _Regions(eligible.drop("place"), scales, region_size, scratch)
        if not reach and regions.layers == 1:
            return materialize(
                regions.find_at_home(queries, k).filter("size(neighbours) > 0")
            )
        queries = materialize(queries)
        points = queries.groupBy(*FEATURES).agg(F.count("*").alias("n_queries"))
        matches = materialize(
            regions.find(points, k, reach).filter("size(neighbours) > 0")
        )
    return skew_join(queries, matches, FEATURES, "n_queries")


def _to_feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in FEATURES])


def _group_into_lists(
    values: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _search_region(
    points: pa.Table,
    candidates: pa.Table,
    boxes: kdtree.BoundingBoxes,
    k: int,
    reach: float,
) -> pa.Table:
    """Return each point's ``neighbours`` in one region, its updated ``bound``, and the ``other_regions`` to search.

    A bound is a squared distance within which ``k`` candidates are known to lie.
    """
    columns = [
        name
        for name in candidates.column_names
        if name not in (*FEATURES, *_ROUTING_COLUMNS)
    ]
    candidates = candidates.sort_by(
        [(name, "ascending") for name in columns], null_placement="at_start"
    )
    x_query = _to_feature_matrix(points)
    x_candidate = _to_feature_matrix(candidates)
    bounds = points["bound"].to_numpy().copy()
    query_idx, candidate_idx = kdtree.find_k_nearest(
        x_candidate, x_query, boxes.scales, k, bounds
    )
    sq_distances = kdtree.squared_distance(
        x_query[query_idx], x_candidate[candidate_idx], boxes.scales
    )
    fields = {
        "rank_key": pa.array(kdtree.round_for_ranking(sq_distances)),
        **{
            name: candidates[name].take(candidate_idx).combine_chunks()
            for name in columns
        },
        "distance": pa.array(np.sqrt(sq_distances)),
    }
    neighbours = pa.StructArray.from_arrays(list(fields.values()), list(fields))

    is_kth = kdtree.positions_within_group(query_idx) == k - 1
    bounds[query_idx[is_kth]] = sq_distances[is_kth]
    probe_idx, regions = boxes.leaves_near(
        x_query, kdtree.add_tie_tolerance(bounds * reach**2)
    )
    is_other = regions != points["region"].to_numpy()[probe_idx]
    return (
        points.drop_columns(list(_ROUTING_COLUMNS))
        .append_column(
            "neighbours", _group_into_lists(neighbours, query_idx, len(x_query))
        )
        .append_column("bound", pa.array(bounds))
        .append_column("region", points["region"])
        .append_column(
            "other_regions",
            _group_into_lists(
                pa.array(regions[is_other]), probe_idx[is_other], len(x_query)
            ),
        )
    )


class _Regions:
    """Candidates partitioned into spatial regions with equal row counts."""

    def __init__(
        self,
        candidates: DataFrame,
        scales: np.ndarray,
        size: int | None,
        scratch: ScratchDir,
    ):
        self._scratch = scratch
        self._neighbour = StructType(
            [
                *build_schema(rank_key=DOUBLE),
                *(
                    field
                    for field in candidates.schema.toNullable()
                    if field.name not in FEATURES
                ),
                *build_schema(distance=DOUBLE),
            ]
        )
        candidates = scratch.materialize(candidates)
        n_candidates = max(candidates.count(), 1)
        rows_per_core = (
            n_candidates / candidates.sparkSession.sparkContext.defaultParallelism
        )
        size = size or min(max(rows_per_core / 2, _SMALLEST_REGION), _LARGEST_REGION)
        self._depth = min(
            math.ceil(math.log2(max(n_candidates / size, 1))), _MOST_LEVELS
        )
        sample_fraction = min(1.0, 2**self._depth * _SAMPLE_PER_REGION / n_candidates)
        self._sample = candidates.sample(sample_fraction, seed=0).toArrow()
        self._cuts = kdtree.KdPartitioner(
            _to_feature_matrix(self._sample), scales, self._depth
        )
        self.layers = math.ceil(n_candidates / size / 2**self._depth)
        layer = F.pmod(F.hash(*candidates.columns), F.lit(self.layers))
        self._candidates = self._with_region(candidates).withColumn("layer", layer)

    def find_at_home(self, queries: DataFrame, k: int) -> DataFrame:
        """Add ``neighbours`` from each query's home region, falling back to the sample if the region has too few."""
        fallback = self._sample.take(np.arange(min(k, len(self._sample))))
        empty_boxes = kdtree.BoundingBoxes(np.empty(0), np.empty(0), self._cuts.scales)

        def search(points: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_region(
                points, max(candidates, fallback, key=len), empty_boxes, k, 1
            )

        return self._search(self._at_home(queries), self._candidates, search).drop(
            *_ROUTING_COLUMNS, "other_regions"
        )

    def find(self, points: DataFrame, k: int, reach: float) -> DataFrame:
        """Add the ``neighbours`` of each distinct point."""
        candidates = self._scratch.materialize(self._candidates)
        boxes = self._bounding_boxes(candidates)

        def search(probes: DataFrame, targets: DataFrame) -> DataFrame:
            return self._search(
                probes,
                targets,
                lambda left, right: _search_region(left, right, boxes, k, reach),
            )

        first_pass = search(self._at_home(points), candidates.filter("layer = 0"))
        if not self._depth:
            return first_pass.select(*points.columns, "neighbours")
        first_pass = self._scratch.materialize(first_pass)
        is_resolved = (F.size("other_regions") == 0) & (self.layers == 1)
        unresolved = first_pass.filter(~is_resolved)
        second_pass = search(
            self._further_visits(unresolved, points.columns), candidates
        )
        matches = unresolved.unionByName(second_pass.filter("size(neighbours) > 0"))
        # A point has at most k matches per probe, all within its bound.
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k)
        merged = matches.groupBy(*points.columns).agg(top_k.alias("neighbours"))
        return (
            first_pass.filter(is_resolved).select(*merged.columns).unionByName(merged)
        )

    def _at_home(self, points: DataFrame) -> DataFrame:
        assigned = self._scratch.materialize(self._with_region(points))
        return assigned.withColumns({"layer": F.lit(0), "bound": F.lit(math.inf)})

    def _further_visits(
        self, first_pass: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Build a probe for every layer of a point's ``other_regions`` and each remaining layer of its home region."""
        region_probes = first_pass.withColumn(
            "reached", F.explode(F.array_append("other_regions", F.col("region")))
        )
        layer_probes = region_probes.withColumn(
            "layer", F.explode(F.sequence(F.lit(0), F.lit(self.layers - 1)))
        )
        remaining = layer_probes.filter("reached != region OR layer > 0")
        return remaining.select(
            *columns, "bound", F.col("reached").alias("region"), "layer"
        )

    def _with_region(self, df: DataFrame) -> DataFrame:
        partitioner = self._cuts

        def add_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "region", pa.array(partitioner.leaf_of(_to_feature_matrix(batch)))
                )

        return df.mapInArrow(
            add_region, StructType([*df.schema, *build_schema(region=BIGINT)])
        )

    def _bounding_boxes(self, candidates: DataFrame) -> kdtree.BoundingBoxes:
        extents = candidates.groupBy("region").agg(
            F.array(*map(F.min, FEATURES)), F.array(*map(F.max, FEATURES))
        )
        lows = np.full((2**self._depth, len(FEATURES)), np.inf)
        highs = -lows
        for region, low, high in extents.collect():
            lows[region], highs[region] = low, high
        return kdtree.BoundingBoxes(lows, highs, self._cuts.scales)

    def _search(
        self,
        probes: DataFrame,
        candidates: DataFrame,
        search_fn: Callable[..., pa.Table],
    ) -> DataFrame:
        """Hash each region's probes into shards of bounded size, and search the region once per shard."""
        query_schema = StructType(
            [field for field in probes.schema if field.name not in _ROUTING_COLUMNS]
        )

        def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
            probes_per_layer = F.count("*") / (F.max("layer") + 1)
            shard_counts = probes.groupBy("region").agg(
                F.ceil(probes_per_layer / _QUERIES_PER_SHARD).alias("shards")
            )
            sharded = df.join(F.broadcast(shard_counts), "region").withColumn(
                "shard", shard
            )
            return sharded.drop("shards").groupBy("region", "layer", "shard")

        neighbours_type = ArrayType(self._neighbour)
        regions_type = ArrayType(BIGINT)
        match_schema = build_schema(
            neighbours=neighbours_type,
            bound=DOUBLE,
            region=BIGINT,
            other_regions=regions_type,
        )
        return (
            group_by_shard(probes, F.pmod(F.xxhash64(*query_schema.names), "shards"))
            .cogroup(
                group_by_shard(candidates, F.expr("explode(sequence(0, shards - 1))"))
            )
            .applyInArrow(search_fn, StructType([*query_schema, *match_schema]))
        )
