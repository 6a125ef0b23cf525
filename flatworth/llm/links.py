"""Find links between shingle sets by verifying candidate pairs in tiles of bounded size.

Sets are grouped by anchor, a blocking key that similar sets tend to share, and each group is split into as many
blocks as needed. An inverted index lists each signature once per block, however many of its sets have it. Blocks
that share a signature are co-located in a tile, with smaller blocks routed to a larger host block, and the pairs
that share a signature are verified there. A tile emits only link counts and a spanning forest, so no group is
ever expanded into all of its pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatworth.llm.components import connected_components
from flatworth.llm.shingles import verify_candidates
from flatworth.llm.tasks import ScratchSpace, groups, map_group_batches

# Fixed overhead added to each set's shingle count, which bounds the number of sets in a block.
_SET_WEIGHT = 1024
_SIGNATURE_COLUMNS = ("set_id", "size", "copies", "shingles", "signatures")
_RANK_COLUMNS = ("leads", "weight", "block")


@dataclass(frozen=True)
class LinkSearch:
    """Search for similar sets. Both methods return ``set_id``, a connected ``root`` and a per-tile ``links`` count."""

    similarity: Fraction
    block_weight: int
    steps: ScratchSpace

    def all_links(self, set_signatures: DataFrame) -> DataFrame:
        """Verify every candidate pair exactly once."""
        blocks, index = self._gather(
            set_signatures.withColumn("is_connected", F.lit(False))
        )
        return self._verify(blocks, index.join(_alias_as_hosts(index), "signature"))

    def spanning_links(self, set_signatures: DataFrame) -> DataFrame:
        """Find enough links to get the same components as ``all_links``, in time linear in a dense cluster's size.

        The first pass uses only each anchor's leading block as a host. The second pass regroups the remaining sets
        by the components found so far and skips comparisons between blocks of the same component.
        """
        blocks, index = self._gather(
            set_signatures.withColumn("is_connected", F.lit(False))
        )
        links = self._verify(
            blocks, index.join(_alias_as_hosts(index.filter("leads")), "signature")
        )
        remaining_sets = blocks.filter("NOT leads")
        if remaining_sets.isEmpty():
            return links

        blocks, index = self._gather(self._anchored_by_component(remaining_sets, links))
        hosts = _alias_as_hosts(index)
        candidates = index.join(
            hosts.select("signature", "host_anchor").distinct(), "signature"
        )
        candidates = candidates.filter("anchor != host_anchor OR NOT is_connected")
        return links.union(
            self._verify(blocks, candidates.join(hosts, ["signature", "host_anchor"]))
        )

    def _anchored_by_component(self, sets: DataFrame, links: DataFrame) -> DataFrame:
        """Give each component that fills at least a quarter of a block its own anchor, flagged ``is_connected``."""
        roots = connected_components(
            links.select("set_id", "root"), self.steps
        ).withColumnRenamed("node", "set_id")
        weights = (
            sets.join(roots, "set_id")
            .groupBy("root")
            .agg(F.sum(F.col("size") + _SET_WEIGHT).alias("total"))
        )
        large_components = self.steps.materialize(
            weights.filter(F.col("total") * 4 >= self.block_weight)
        )
        sets_with_roots = sets.join(
            roots.join(large_components, "root", "left_semi"), "set_id", "left"
        )
        anchor = F.when(F.isnull("root"), F.col("anchor")).otherwise(F.xxhash64("root"))
        return sets_with_roots.withColumns(
            {"anchor": anchor, "is_connected": F.isnotnull("root")}
        )

    def _gather(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the sets with their ``block``, its expected ``weight`` and ``leads`` flag, plus the inverted index."""
        total_weight = F.sum(F.col("size") + _SET_WEIGHT).alias("total")
        weighted_sets = sets.join(
            self.steps.materialize(sets.groupBy("anchor").agg(total_weight)), "anchor"
        )
        n_blocks = F.ceil(F.col("total") / self.block_weight)
        salt = F.pmod(F.xxhash64("set_id"), n_blocks)
        weight = F.ceil(F.col("total") / n_blocks)
        block_columns = {
            "block": F.xxhash64("anchor", salt),
            "weight": weight,
            "leads": salt == 0,
        }
        blocks = self.steps.materialize(
            weighted_sets.withColumns(block_columns).select(
                *_SIGNATURE_COLUMNS, "anchor", "is_connected", *block_columns
            )
        )
        index = blocks.select(
            *_RANK_COLUMNS,
            "anchor",
            "is_connected",
            F.explode("signatures").alias("signature"),
        )
        return blocks, self.steps.materialize(index.distinct())

    def _routes(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Assign blocks to tiles, splitting the blocks paired with each host into batches of bounded weight."""
        ranks_below_host = F.struct(*_RANK_COLUMNS) < F.struct(
            *(F.col(f"host_{name}").alias(name) for name in _RANK_COLUMNS)
        )
        distinct_pairs = (
            block_pairs.filter(ranks_below_host)
            .select("host_block", "block", "weight")
            .distinct()
        )
        preceding_weight = F.sum("weight").over(
            Window.partitionBy("host_block").orderBy("block")
        ) - F.col("weight")
        probe_routes = distinct_pairs.select(
            "block",
            "host_block",
            F.floor(preceding_weight / self.block_weight).alias("turn"),
        )
        host_batches = (
            probe_routes.select("host_block", "turn")
            .union(blocks.select("block", F.lit(0)))
            .distinct()
        )
        routes = probe_routes.unionByName(
            host_batches.withColumn("block", F.col("host_block"))
        )
        return routes.selectExpr(
            "block",
            "turn",
            "block = host_block AS is_host",
            "xxhash64(host_block, turn) AS tile",
        )

    def _verify(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        similarity = self.similarity
        routes = self.steps.materialize(self._routes(blocks, block_pairs))
        tiles = blocks.select(*_SIGNATURE_COLUMNS, "block").join(routes, "block")
        schema = "set_id long, root long, links long"
        return self.steps.materialize(
            map_group_batches(
                tiles, "tile", lambda batch: _verify(batch, similarity), schema
            )
        )


def _alias_as_hosts(index: DataFrame) -> DataFrame:
    return index.select(
        "signature",
        *(F.col(name).alias(f"host_{name}") for name in (*_RANK_COLUMNS, "anchor")),
    )


def _verify(tiles: pa.RecordBatch, similarity: Fraction) -> pa.RecordBatch:
    roots, link_counts = [], []
    for tile in groups(tiles, "tile"):
        # Compare a host block with itself only in its first batch.
        component_labels, counts = verify_candidates(
            tile, similarity, among_hosts=tile["turn"][0].as_py() == 0
        )
        set_ids = tile["set_id"].to_numpy()
        min_set_ids = set_ids.copy()
        np.minimum.at(min_set_ids, component_labels, set_ids)
        roots.append(min_set_ids[component_labels])
        link_counts.append(counts)
    roots = np.concatenate(roots)
    link_counts = np.concatenate(link_counts)
    return pa.record_batch(
        {"set_id": tiles["set_id"], "root": roots, "links": link_counts}
    ).filter(link_counts > 0)
