"""Distributed random forests for large datasets.

MLlib scans all rows for every tree level and shuffles one histogram per node and partition. For
the thousands of small nodes in a deep tree, the histograms cost far more than the rows themselves.
Here only large nodes are split that way. The rows of each small node are shuffled to a single
task, which builds the subtree locally.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.learning.trees import (
    N_BINS,
    BootstrapSample,
    TreeParams,
    find_leaf_indices,
    merge_nodes,
    index_selected_nodes,
)
from gaugeflow.session import checkpoint_dataframe, create_small_dataframe

# Approximate sample size for computing bin edges, as in MLlib. The trees train on all rows.
_BIN_SAMPLE_ROWS = 10_000
_BLOCKS_PER_BATCH = 16
# Each tree shuffles its own bootstrap sample, so limit how many trees are completed at once.
_TREES_PER_SHUFFLE = 16
_TASK_BYTES = 32 << 20


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted random forest: per-feature bin edges and the trees that split on those bins."""

    edges: np.ndarray
    trees: list[np.ndarray]

    def answer(self, features_col: str) -> Column:
        """Return the mean prediction over all trees: class probabilities or a regression value."""

        @F.arrow_udf("array<double>")
        def mean_of_leaves(vectors: pa.Array) -> pa.Array:
            bins = _bin_features(vectors, self.edges)
            leaf_totals = (
                tree["totals"][find_leaf_indices(tree, bins)] for tree in self.trees
            )
            means = sum(totals[:, 1:] / totals[:, :1] for totals in leaf_totals) / len(
                self.trees
            )
            offsets = np.arange(len(means) + 1, dtype=np.int32) * means.shape[1]
            return pa.ListArray.from_arrays(offsets, means.ravel())

        return mean_of_leaves(vector_to_array(features_col))

    def save(self, spark: SparkSession, path: str) -> None:
        parts = list(enumerate(map(_serialize_array, [self.edges, *self.trees])))
        create_small_dataframe(
            spark, parts, "part_no int, content binary"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        parts = sorted(spark.read.parquet(path).collect())
        edges, *trees = (_deserialize_array(content) for _, content in parts)
        return cls(edges, trees)


@dataclass(frozen=True)
class ForestEstimator:
    """Fit a random forest on ``_features`` and ``_label``. ``n_classes`` is 0 for regression.

    Each tree uses a Poisson bootstrap that samples every row ``draws_per_row`` times on average.
    A node's subtree is built locally once its rows fit in ``branch_bytes``; this threshold does
    not affect the resulting splits.
    """

    n_classes: int
    n_trees: int
    max_depth: int
    draws_per_row: float
    min_leaf_rows: int
    seed: int
    branch_bytes: int = 8 << 20

    def fit(self, df: DataFrame) -> Forest:
        examples_df = df.select(vector_to_array("_features").alias("vector"), "_label")
        n_rows = examples_df.count()
        sample = examples_df.sample(
            min(1.0, _BIN_SAMPLE_ROWS / n_rows), self.seed
        ).toArrow()
        edges = np.array(
            [
                _compute_bin_edges(values)
                for values in _to_matrix(sample["vector"].combine_chunks()).T
            ]
        )
        params = TreeParams(
            len(edges), self.n_classes, self.max_depth, self.min_leaf_rows, self.seed
        )
        root = params.nodes([1])
        root["is_open"], root["totals"][:, 0] = True, n_rows * self.draws_per_row
        trees = dict.fromkeys(range(self.n_trees), root)

        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(n_cores, n_rows * _row_bytes(params) // _TASK_BYTES)
        blocks = checkpoint_dataframe(
            _pack_blocks(examples_df, edges).repartition(n_partitions)
        ).rdd
        while trees_to_split := {
            i: tree for i, tree in trees.items() if self._is_large(params, tree).any()
        }:
            trees |= _merge_grown_nodes(
                trees_to_split, self._split_large_nodes(blocks, params, trees_to_split)
            )
        pending_trees = iter(
            [(i, tree) for i, tree in trees.items() if tree["is_open"].any()]
        )
        while tree_batch := dict(islice(pending_trees, _TREES_PER_SHUFFLE)):
            trees |= _merge_grown_nodes(
                tree_batch, self._finish_branches(blocks, params, tree_batch)
            )
        return Forest(edges, [tree for tree in trees.values() if tree["totals"][0, 0]])

    def _is_large(self, params: TreeParams, tree: np.ndarray) -> np.ndarray:
        return tree["is_open"] & (
            tree["totals"][:, 0] * _row_bytes(params) > self.branch_bytes
        )

    def _bags(
        self, blocks: Iterator[tuple], tree_ids: Iterable[int]
    ) -> Iterator[tuple[int, BootstrapSample]]:
        """Yield each tree's bootstrap sample per batch of blocks, identical on every pass."""
        blocks = iter(blocks)
        while batch := list(islice(blocks, _BLOCKS_PER_BATCH)):
            keys, sizes, *serialized = zip(*batch)
            bins, labels = (
                np.concatenate([*map(_deserialize_array, chunks)])
                for chunks in serialized
            )
            for tree_id in tree_ids:
                rngs = (
                    np.random.default_rng([self.seed, tree_id, key]) for key in keys
                )
                sample_counts = [
                    rng.poisson(self.draws_per_row, n) for rng, n in zip(rngs, sizes)
                ]
                weights = np.concatenate(sample_counts).astype(np.uint8)
                yield tree_id, _take_rows(
                    (bins, labels, weights), np.flatnonzero(weights)
                )

    def _split_large_nodes(self, blocks: RDD, params: TreeParams, trees: dict) -> RDD:
        def compute_histograms(partition: Iterator[tuple]) -> Iterator[tuple]:
            for tree_id, sample in self._bags(partition, trees):
                tree = trees[tree_id]
                is_large = self._is_large(params, tree)
                node_indices = index_selected_nodes(is_large)[
                    find_leaf_indices(tree, sample[0])
                ]
                for node_ids, histogram in params.histograms(
                    tree_id, tree["id"][is_large], sample, node_indices
                ):
                    yield (tree_id, *node_ids.tolist()), histogram

        def split_nodes(keyed_histogram: tuple) -> tuple[int, np.ndarray]:
            (tree_id, *node_ids), histogram = keyed_histogram
            return tree_id, params.split(tree_id, np.array(node_ids), histogram)

        n_partitions = min(len(trees), blocks.context.defaultParallelism)
        return (
            blocks.mapPartitions(compute_histograms)
            .reduceByKey(np.add, n_partitions)
            .map(split_nodes)
        )

    def _finish_branches(self, blocks: RDD, params: TreeParams, trees: dict) -> RDD:
        node_bytes = {
            (tree_id, int(node["id"])): node["totals"][0] * _row_bytes(params)
            for tree_id, tree in trees.items()
            for node in tree[tree["is_open"]]
        }
        # Assign subtrees to partitions round-robin, largest first.
        size_ranks = {
            key: i
            for i, key in enumerate(
                sorted(node_bytes, key=node_bytes.get, reverse=True)
            )
        }

        def key_by_node(partition: Iterator[tuple]) -> Iterator[tuple]:
            for tree_id, sample in self._bags(partition, trees):
                leaf_indices = find_leaf_indices(trees[tree_id], sample[0])
                order = leaf_indices.argsort()
                unique_leaves, starts = np.unique(
                    leaf_indices[order], return_index=True
                )
                for node, row_indices in zip(
                    trees[tree_id][unique_leaves], np.split(order, starts[1:])
                ):
                    if node["is_open"]:
                        yield (tree_id, int(node["id"])), _take_rows(
                            sample, row_indices
                        )

        def build_subtree(group: tuple) -> tuple[int, np.ndarray]:
            (tree_id, node_id), samples = group
            return tree_id, params.branch(
                tree_id, node_id, tuple(map(np.concatenate, zip(*samples)))
            )

        n_partitions = max(
            blocks.context.defaultParallelism,
            int(sum(node_bytes.values()) // _TASK_BYTES),
        )
        return (
            blocks.mapPartitions(key_by_node)
            .groupByKey(n_partitions, size_ranks.get)
            .map(build_subtree)
        )


def _merge_grown_nodes(
    trees: dict[int, np.ndarray], nodes_rdd: RDD
) -> dict[int, np.ndarray]:
    """Merge new nodes into their trees and clean up the shuffle files to free disk space."""
    new_nodes = defaultdict(list)
    for tree_id, nodes in nodes_rdd.collect():
        new_nodes[tree_id].append(nodes)
    nodes_rdd.cleanShuffleDependencies()
    # A tree has no new nodes only if its bootstrap sample is empty.
    return {
        i: merge_nodes([t, *new_nodes[i]]) if new_nodes[i] else np.zeros_like(t)
        for i, t in trees.items()
    }


def _pack_blocks(examples_df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Pack each Arrow batch into a single row, with a key that seeds its bootstrap sampling."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = {
                "key": batch["row_key"][0].as_py(),
                "n_rows": len(batch),
                "bins": _serialize_array(_bin_features(batch["vector"], edges)),
                "labels": _serialize_array(batch["_label"].to_numpy()),
            }
            yield pa.RecordBatch.from_pylist([block])

    keyed_df = examples_df.select(
        "vector",
        F.col("_label").cast("double"),
        F.monotonically_increasing_id().alias("row_key"),
    )
    return keyed_df.mapInArrow(
        pack_batches, "key bigint, n_rows bigint, bins binary, labels binary"
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, or quantile edges above ``N_BINS`` such values."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > N_BINS:
        ranks = np.arange(1, N_BINS) * len(values) / N_BINS
        edges = np.unique(
            edges[abs(counts.cumsum()[:-1] - ranks[:, None]).argmin(axis=1)]
        )
    return np.pad(edges, (0, N_BINS - 1 - len(edges)), constant_values=np.inf)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _bin_features(vectors: pa.Array, edges: np.ndarray) -> np.ndarray:
    columns = zip(edges, _to_matrix(vectors).T, strict=True)
    return np.column_stack(
        [
            col_edges.searchsorted(values).astype(np.uint8)
            for col_edges, values in columns
        ]
    )


def _take_rows(sample: BootstrapSample, row_indices: np.ndarray) -> BootstrapSample:
    return tuple(array.take(row_indices, axis=0) for array in sample)


def _row_bytes(params: TreeParams) -> int:
    """Return the size of a sampled row: 1 byte per feature, 8 for the label, 1 for the weight."""
    return params.n_features + 8 + 1


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := BytesIO(), array, allow_pickle=False)
    return buffer.getvalue()


def _deserialize_array(content: bytes) -> np.ndarray:
    return np.load(BytesIO(content))
