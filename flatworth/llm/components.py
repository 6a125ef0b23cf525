"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.sources.scratch import ScratchDir

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` must be materialized and have two id columns. Each iteration hooks a node to the minimum neighbour of
    its minimum neighbour and moves its other edges to its own minimum neighbour, so paths shrink geometrically and
    the edge count never grows. Iterations are materialized in ``scratch``. Joining materialized tables lets adaptive
    query execution split the skewed partition that holds a giant component's root.
    """
    # The graph is far smaller than the corpus for which the session's shuffle partitions are sized.
    n_partitions = max(
        edges.count() // _EDGES_PER_TASK,
        edges.sparkSession.sparkContext.defaultParallelism,
    )

    def materialize(df: DataFrame) -> DataFrame:
        return scratch.materialize(df.coalesce(n_partitions))

    links = materialize(
        _orient_edges(edges, *(edges[name] for name in edges.columns), F.lit(True))
    )
    while not links.filter("has_moved").isEmpty():
        min_neighbours = materialize(
            links.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        joined = links.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "above"), "root", "left"
        )
        is_hook = F.col("root") == F.col("lowest")
        src = F.when(is_hook, F.col("node")).otherwise(F.col("lowest"))
        links = materialize(
            _orient_edges(
                joined,
                src,
                F.coalesce("above", "root"),
                ~is_hook | F.isnotnull("above"),
            )
        )
    return links.drop("has_moved")


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, has_moved: Column
) -> DataFrame:
    """Orient edges from the higher id (``node``) to the lower (``root``), dropping duplicates and self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return (
        edges.filter(src != dst)
        .groupBy(*endpoints)
        .agg(F.some(has_moved).alias("has_moved"))
    )
