"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.skew import salted_join
from gaugeflow.session import checkpoint_dataframe

STAR_SCHEMA = "node bigint, root bigint"


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in a two-column edge list of 64-bit ids.

    The root is the smallest node in the component. The iteration count is logarithmic in the length
    of the longest path. No task has to hold a whole component or all edges to a high-degree node.
    """
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        edges_df = checkpoint_dataframe(_small_star_step(edges_df))
        if _has_converged(edges_df):
            return edges_df
        edges_df = _large_star_step(edges_df)


def compute_local_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce an in-memory edge list to one star per connected component, sorted by ``node``."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum, or a smaller connected node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            chunks = [*pending, batch]
            stars = compute_local_stars(
                *(np.concatenate([chunk[i] for chunk in chunks]) for i in (0, 1))
            )
            # Carry over the last node, since it may have more edges in the next batch.
            n_complete = max(len(stars) - 1, 0)
            pending = [stars.slice(n_complete)]
            yield stars.slice(0, n_complete)
        yield from pending

    partitioned_df = edges_df.repartition("node").sortWithinPartitions("node", "root")
    return partitioned_df.mapInArrow(contract_partition, STAR_SCHEMA)


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest neighbour, if it has a smaller one."""
    parents_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "parent")
    joined_df = salted_join(edges_df, parents_df, "root", "node")
    return joined_df.select("node", F.coalesce("parent", "root").alias("root"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_leaf)"
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("n"), F.bool_or("is_leaf").alias("is_leaf")
    )
    return degrees_df.filter("is_leaf AND n > 1").count() == 0
