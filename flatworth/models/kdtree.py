"""A k-d tree for nearest neighbour search, using median splits and bounding box pruning.

Points are rows of unscaled features; per-axis differences are divided by ``scales``. Nodes are numbered per
level, and the children of node ``i`` are ``2 i`` and ``2 i + 1``.
"""

import math

import numpy as np

# Squared distances are compared to this many decimals, so that floating-point error does not break ties.
TIE_DECIMALS = 9

_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 1024
_DISTANCE_BATCH_SIZE = 2_000_000


def squared_distance(a: np.ndarray, b: np.ndarray, scales: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return sum(
            ((a[..., axis] - b[..., axis]) / scale) ** 2
            for axis, scale in enumerate(scales)
        )


def round_for_ranking(sq_dists: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.where(sq_dists < 1e290, np.round(sq_dists, TIE_DECIMALS), sq_dists)


def add_tie_tolerance(sq_dists: np.ndarray) -> np.ndarray:
    """Return upper bounds that include every distance tied with ``sq_dists`` after rounding."""
    return sq_dists * (1 + 1e-15) + 2 * 10.0**-TIE_DECIMALS


def positions_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group. ``group_ids`` must be sorted in ascending order."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


class KdPartitioner:
    """Partitions space into ``2 ** depth`` leaves with an equal number of ``points``.

    ``members`` holds the point indexes of each leaf. Some points are duplicated to pad the leaves to equal size,
    and ``is_repeat`` flags the duplicates.
    """

    def __init__(self, points: np.ndarray, scales: np.ndarray, depth: int):
        self.scales, self.levels = scales, []
        padded_size = math.ceil(len(points) / 2**depth) * 2**depth
        point_idx = np.arange(padded_size) * len(points) // max(padded_size, 1)
        sheared = self._sheared(points)[point_idx]
        node_rows = np.arange(padded_size)[None, :]
        for _ in range(depth):
            axes = sheared[node_rows].var(axis=1).argmax(axis=1)
            node_rows = np.take_along_axis(
                node_rows, sheared[node_rows, axes[:, None]].argsort(axis=1), axis=1
            )
            node_rows = node_rows.reshape(2 * len(node_rows), -1)
            self.levels.append(
                (
                    axes,
                    (
                        sheared[node_rows[0::2, -1], axes]
                        + sheared[node_rows[1::2, 0], axes]
                    )
                    / 2,
                )
            )
        self.members = point_idx[node_rows]
        self.is_repeat = (np.diff(point_idx, prepend=-1) == 0)[node_rows]

    def _sheared(self, points: np.ndarray) -> np.ndarray:
        """Scale the points and apply a small shear, so a split can separate tied values such as room counts."""
        scaled = points / self.scales
        return scaled + (scaled * 1e-3 ** np.arange(len(self.scales), 0, -1)).sum(
            axis=1, keepdims=True
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        sheared = self._sheared(points)
        point_idx = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for axes, thresholds in self.levels:
            nodes = 2 * nodes + (sheared[point_idx, axes[nodes]] > thresholds[nodes])
        return nodes


class BoundingBoxes:
    """A hierarchy of node bounding boxes, built bottom-up from the leaves."""

    def __init__(self, mins: np.ndarray, maxes: np.ndarray, scales: np.ndarray):
        self.scales, self.levels = scales, []
        while len(mins) > 1:
            self.levels.insert(0, (mins, maxes))
            mins = np.minimum(mins[0::2], mins[1::2])
            maxes = np.maximum(maxes[0::2], maxes[1::2])

    def leaves_near(
        self, queries: np.ndarray, sq_radii: np.ndarray, tighten: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) index pairs within each query's squared radius, sorted by query.

        ``tighten`` shrinks ``sq_radii`` in place to the farthest corner of each visited box. This is only valid
        if every leaf holds enough neighbours on its own.
        """
        query_idx = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        for mins, maxes in self.levels:
            query_idx = np.repeat(query_idx, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            coords = queries[query_idx]
            box_min = mins[nodes]
            box_max = maxes[nodes]
            if tighten:
                far_corner = np.where(
                    coords - box_min > box_max - coords, box_min, box_max
                )
                np.minimum.at(
                    sq_radii,
                    query_idx,
                    add_tie_tolerance(
                        squared_distance(coords, far_corner, self.scales)
                    ),
                )
            in_range = (
                squared_distance(coords, np.clip(coords, box_min, box_max), self.scales)
                <= sq_radii[query_idx]
            )
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
        return query_idx, nodes


def find_k_nearest(
    points: np.ndarray,
    queries: np.ndarray,
    scales: np.ndarray,
    k: int,
    max_sq_dists: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, point) index pairs for each query's ``k`` nearest points within its maximum squared distance.

    Pairs are sorted by query and then by distance, with ties broken by lowest point index.
    """
    if not len(points) or not len(queries):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    k = min(k, len(points))
    tree = KdPartitioner(
        points,
        scales,
        depth=max(0, (len(points) // max(_LEAF_SIZE, 2 * k)).bit_length() - 1),
    )
    leaves = points[tree.members]
    boxes = BoundingBoxes(leaves.min(axis=1), leaves.max(axis=1), scales)

    def search_batch(batch_idx: np.ndarray) -> np.ndarray:
        batch = queries[batch_idx]
        own_leaf = tree.leaf_of(batch)
        leaf_sq_dists = np.where(
            tree.is_repeat[own_leaf],
            np.inf,
            squared_distance(batch[:, None], leaves[own_leaf], scales),
        )
        sq_radii = add_tie_tolerance(
            np.minimum(
                np.partition(leaf_sq_dists, k - 1, axis=1)[:, k - 1],
                max_sq_dists[batch_idx],
            )
        )
        query_idx, leaf_idx = boxes.leaves_near(batch, sq_radii, tighten=True)
        if (
            len(query_idx) * leaves.shape[1] > _DISTANCE_BATCH_SIZE
            and len(batch_idx) > 1
        ):
            return np.hstack(
                [search_batch(half) for half in np.array_split(batch_idx, 2)]
            )
        sq_dists = squared_distance(batch[query_idx, None], leaves[leaf_idx], scales)
        pair_idx, member_idx = np.nonzero(
            (sq_dists <= sq_radii[query_idx, None]) & ~tree.is_repeat[leaf_idx]
        )
        query_idx = query_idx[pair_idx]
        point_idx = tree.members[leaf_idx[pair_idx], member_idx]
        point_idx = point_idx[
            np.lexsort(
                (
                    point_idx,
                    round_for_ranking(sq_dists[pair_idx, member_idx]),
                    query_idx,
                )
            )
        ]
        return np.stack([batch_idx[query_idx], point_idx])[
            :, positions_within_group(query_idx) < k
        ]

    batches = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERY_BATCH_SIZE)
    )
    query_idx, point_idx = np.hstack([search_batch(batch_idx) for batch_idx in batches])
    return query_idx, point_idx
