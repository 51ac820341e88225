"""Per-task decision tree routines: build histograms, find the best splits and route rows.

A tree is an array of nodes sorted by ``id``. The root is 1, and the children of ``n`` are ``2n``
and ``2n + 1``; a row goes right if its bin for ``feature`` is greater than ``cut``. ``totals``
holds a node's total row weight, followed by the per-class weights or the weighted target sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

N_BINS = 32
_NO_SPLIT = 255
_HISTOGRAM_CELLS = 1 << 19

# The binned features, labels and weights of the sampled rows.
BootstrapSample = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. Splits minimise Gini impurity, or variance if ``n_classes`` is 0."""

    n_features: int
    n_classes: int
    max_depth: int
    min_leaf_rows: int
    seed: int

    @property
    def n_totals(self) -> int:
        return 1 + max(self.n_classes, 1)

    def nodes(self, node_ids: Sequence[int]) -> np.ndarray:
        """Create empty leaf nodes with the given ids."""
        totals = ("totals", "f8", (self.n_totals,))
        fields = [
            ("id", "i4"),
            ("feature", "i4"),
            ("cut", "u1"),
            ("is_open", "?"),
            totals,
        ]
        nodes = np.zeros(len(node_ids), fields)
        nodes["id"], nodes["cut"] = node_ids, _NO_SPLIT
        return nodes

    def features(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample a third of the features for each node, deterministically across tasks."""
        keys = np.random.default_rng([self.seed, tree_id]).bit_generator.random_raw(
            self.n_features
        )
        hashes = node_ids.astype(np.uint64)[:, None] + keys
        for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(multiplier)
        return hashes.argsort(axis=1)[:, : math.ceil(self.n_features / 3)]

    def histograms(
        self,
        tree_id: int,
        node_ids: np.ndarray,
        sample: BootstrapSample,
        node_indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of ``node_ids`` with their totals by node, feature and bin.

        ``node_indices`` holds each row's index into ``node_ids``; negative for rows in other nodes.
        """
        bins, labels, weights = sample
        features = self.features(tree_id, node_ids)
        batch_size = max(
            1, _HISTOGRAM_CELLS // (features.shape[1] * N_BINS * self.n_totals)
        )
        for start in range(0, len(node_ids), batch_size):
            batch_features = features[start : start + batch_size]
            rows = np.flatnonzero(
                (node_indices >= start) & (node_indices < start + batch_size)
            )
            local_indices = node_indices[rows] - start
            row_offsets = rows * self.n_features
            n_cells, cell_offsets = len(batch_features) * N_BINS, local_indices * N_BINS
            row_stats = [weights[rows].astype(float)]
            if self.n_classes:
                cell_offsets += (1 + labels[rows].astype(np.intp)) * n_cells
                n_cells *= self.n_totals
            else:
                row_stats.append(row_stats[0] * labels[rows])
            totals = np.empty((self.n_totals, *batch_features.shape, N_BINS))
            for slot, feature_ids in enumerate(batch_features.T):
                cells = cell_offsets + bins.take(
                    row_offsets + feature_ids.take(local_indices)
                )
                sums = [np.bincount(cells, stat, n_cells) for stat in row_stats]
                totals[:, :, slot] = np.reshape(sums, (self.n_totals, -1, N_BINS))
            if self.n_classes:
                totals[0] = totals[1:].sum(axis=0)
            yield node_ids[start : start + batch_size], totals

    def split(
        self, tree_id: int, node_ids: np.ndarray, histogram: np.ndarray
    ) -> np.ndarray:
        """Return the given nodes with their best splits, followed by any resulting children."""
        cum_left = histogram.cumsum(axis=3)
        cum_right = cum_left[..., -1:] - cum_left
        is_valid = (histogram[0] > 0) & (
            np.minimum(cum_left[0], cum_right[0]) >= self.min_leaf_rows
        )
        candidates = np.flatnonzero(is_valid)
        gains = np.zeros(is_valid.size)
        left, right = (
            side.reshape(len(side), -1).take(candidates, axis=1)
            for side in (cum_left, cum_right)
        )
        mean_diffs = left[1:] / left[0] - right[1:] / right[0]
        gains[candidates] = left[0] * right[0] * np.square(mean_diffs).sum(axis=0)
        gains = gains.reshape(len(node_ids), -1)
        parents = np.flatnonzero(gains.max(axis=1) > 0)
        slots, thresholds = np.divmod(gains.argmax(axis=1)[parents], N_BINS)

        nodes = self.nodes(node_ids)
        nodes["totals"] = cum_left[:, :, 0, -1].T
        nodes["feature"][parents] = self.features(tree_id, node_ids)[parents, slots]
        nodes["cut"][parents] = thresholds
        children = self.nodes(
            np.concatenate([2 * node_ids[parents], 2 * node_ids[parents] + 1])
        )
        totals = np.hstack(
            [side[:, parents, slots, thresholds] for side in (cum_left, cum_right)]
        )
        is_pure = (totals[1:].max(axis=0) == totals[0]) & bool(self.n_classes)
        can_split = (children["id"] < 2**self.max_depth) & (
            totals[0] >= 2 * self.min_leaf_rows
        )
        children["totals"], children["is_open"] = totals.T, can_split & ~is_pure
        return np.concatenate([nodes, children])

    def branch(self, tree_id: int, node_id: int, sample: BootstrapSample) -> np.ndarray:
        """Grow the subtree rooted at ``node_id``. ``sample`` must hold all of the node's rows."""
        levels = []
        node_ids = np.array([node_id])
        node_indices = np.zeros(len(sample[0]), np.intp)
        while len(node_ids):
            histograms = self.histograms(tree_id, node_ids, sample, node_indices)
            level = merge_nodes([self.split(tree_id, *batch) for batch in histograms])
            levels.append(level)
            node_ids = level["id"][level["is_open"]]
            is_open = level["is_open"]
            node_indices = index_selected_nodes(is_open)[
                route_rows(level, sample[0], node_indices, 1)
            ]
            is_active = node_indices >= 0
            sample, node_indices = (
                tuple(array.compress(is_active, axis=0) for array in sample),
                node_indices[is_active],
            )
        return merge_nodes(levels)


def merge_nodes(node_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Merge node arrays, sorting and deduplicating by id. Later arrays take precedence."""
    nodes = np.concatenate(node_arrays[::-1])
    return nodes[np.unique(nodes["id"], return_index=True)[1]]


def index_selected_nodes(is_selected: np.ndarray) -> np.ndarray:
    """Assign consecutive indices from 0 to the selected nodes, and -1 to the rest."""
    return np.where(is_selected, is_selected.cumsum() - 1, -1)


def route_rows(
    nodes: np.ndarray, bins: np.ndarray, node_indices: np.ndarray, n_levels: int
) -> np.ndarray:
    """Route rows ``n_levels`` down from their ``node_indices`` in ``nodes``, stopping at leaves."""
    node_ids, features, thresholds = (
        np.ascontiguousarray(nodes[name]) for name in ("id", "feature", "cut")
    )
    left_children = np.where(
        thresholds == _NO_SPLIT,
        np.arange(len(node_ids)),
        node_ids.searchsorted(2 * node_ids),
    )
    row_offsets = np.arange(len(bins)) * bins.shape[1]
    for _ in range(n_levels):
        node_indices = left_children[node_indices] + (
            bins.take(row_offsets + features[node_indices]) > thresholds[node_indices]
        )
    return node_indices


def find_leaf_indices(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the index in ``tree`` of each row's leaf."""
    return route_rows(
        tree, bins, np.zeros(len(bins), np.intp), int(tree["id"][-1]).bit_length() - 1
    )
