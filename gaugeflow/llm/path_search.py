"""Sample distinct paths through the lattices of a batch of texts.

Adding Gumbel noise to the log-probability of every path and taking the top k samples k paths
without replacement (Kool et al., 2019). A* search finds them without enumerating all paths
(Maddison et al., 2014). A search node is a set of paths whose value is their maximum perturbed
score, a Gumbel variable located at the set's exact log mass. When a node is split, one child,
chosen in proportion to its mass, inherits the value, and the others draw values truncated at it.
Each node popped from the priority queue can therefore be extended directly to the end of the text,
vectorized across all texts and words.
"""

from __future__ import annotations

import heapq
import math
import random
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gaugeflow.llm.batches import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    to_struct_array,
)
from gaugeflow.llm.lattice import COST_SCALE, Lattice, LatticeCache


class _SampledPaths(NamedTuple):
    """One path per text, concatenated: each step's byte offset, edge and cumulative cost before it."""

    at: np.ndarray
    edge: np.ndarray
    spent: np.ndarray


def sample_paths(
    texts: pa.Array, seeds: np.ndarray, lattice_cache: LatticeCache, k: int
) -> pa.ListArray:
    """Return up to ``k`` ``piece_ids, log_prob, log_inclusion`` structs per text, in draw order."""
    search = _PathSearch(texts, lattice_cache)
    queues = [
        _SearchQueue(seed, search.lattice, search.samples) for seed in seeds.tolist()
    ]
    active, branch_points, draws = np.arange(len(texts)), None, []
    for sample_index in range(k):
        if sample_index:
            active = active[[bool(queues[i].nodes) for i in active.tolist()]]
            if not len(active):
                break
            branch_points = np.array([queues[i].pop() for i in active.tolist()])
        paths = search.complete(
            active, branch_points, mix64(seeds[active] + sample_index)
        )
        starts, ends = np.searchsorted(
            paths.at, search.text_start[[active, active + 1]]
        )
        for i, start, end in zip(
            active.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            queues[i].add_sample(start, end)
        log_prob = (paths.spent[starts] - paths.spent[ends]) / COST_SCALE
        draws.append(
            (
                active,
                to_list_array(search.lattice.piece[paths.edge], ends - starts),
                log_prob,
            )
        )

    # The inclusion threshold is the best unsampled perturbed score, now at the top of the queue.
    threshold = np.array(
        [-queue.nodes[0][0] if queue.nodes else -np.inf for queue in queues]
    )
    text_index_chunks, piece_id_chunks, log_prob_chunks = zip(*draws, strict=True)
    text_indices = np.concatenate(text_index_chunks)
    log_prob = np.concatenate(log_prob_chunks)
    margin = log_prob - threshold[text_indices]
    log_inclusion = np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    )
    samples = to_struct_array(
        piece_ids=pa.concat_arrays(piece_id_chunks),
        log_prob=log_prob,
        log_inclusion=log_inclusion,
    )
    return to_list_array(
        samples.take(np.argsort(text_indices, kind="stable")), np.bincount(text_indices)
    )


class _SearchQueue:
    """A priority queue of one text's search nodes, stored as ``-value, parent, low, high, edge``.

    A node represents the paths that diverge from sample ``parent`` at a step in ``[low, high)``,
    either via ``edge`` or, if ``edge`` is -1, via any edge other than the one the sample took.
    """

    def __init__(self, seed: int, lattice: Lattice, samples: list[_SampledPaths]):
        self._random = random.Random(seed % 2**64)
        self._lattice = lattice
        self._samples = samples
        self._first_steps: list[int] = []
        self._value, self._n_settled = self._gumbel(), 0
        self.nodes: list[tuple[float, int, int, int, int]] = []

    def add_sample(self, start: int, end: int) -> None:
        """Record the sample that completed the last popped node and enqueue its alternatives."""
        self._first_steps.append(start)
        self._push(len(self._first_steps) - 1, start + self._n_settled, end)

    def pop(self) -> tuple[int, int, int]:
        """Pop the best node, split it down to a single edge, and return ``parent, step, edge``."""
        neg_value, parent, step, high, edge = heapq.heappop(self.nodes)
        self._value = -neg_value
        if edge < 0:
            paths = self._samples[parent]
            first_edge = self._lattice.first_edge
            low = step
            span_cost = int(paths.spent[high] - paths.spent[low])
            offset_nats = -math.log1p(
                self._random.random() * math.expm1(-span_cost / COST_SCALE)
            )
            branch_cost = paths.spent[low] + min(
                int(offset_nats * COST_SCALE), span_cost - 1
            )
            step = int(paths.spent.searchsorted(branch_cost, "right")) - 1
            node = first_edge.searchsorted(paths.edge[step], "right") - 1
            alt_edges = [
                e for e in range(*first_edge[node : node + 2]) if e != paths.edge[step]
            ]
            edge = max(
                alt_edges,
                key=lambda e: self._gumbel() - self._lattice.cost[e] / COST_SCALE,
            )
            self._push(parent, low, step)
            self._push(parent, step + 1, high)
            for alt_edge in alt_edges:
                if alt_edge != edge:
                    self._push(parent, step, step + 1, alt_edge)
        self._n_settled = step + 1 - self._first_steps[parent]
        return parent, step, edge

    def _push(self, parent: int, low: int, high: int, edge: int = -1) -> None:
        cum_cost = self._samples[parent].spent
        log_mass = int(cum_cost[self._first_steps[parent]] - cum_cost[low]) / COST_SCALE
        if edge >= 0:
            log_mass -= int(self._lattice.cost[edge]) / COST_SCALE
        elif span_cost := int(cum_cost[high] - cum_cost[low]):
            log_mass += math.log(-math.expm1(-span_cost / COST_SCALE))
        else:
            return
        untruncated = log_mass + self._gumbel()
        value = min(untruncated, self._value) - math.log1p(
            math.exp(-abs(untruncated - self._value))
        )
        heapq.heappush(self.nodes, (-value, parent, low, high, edge))

    def _gumbel(self) -> float:
        return -math.log(-math.log(self._random.random() or 0.5))


class _PathSearch:
    """Search state for a batch of texts: their words, lattice and samples drawn so far."""

    def __init__(self, texts: pa.Array, lattice_cache: LatticeCache):
        data, lengths = raw_bytes(texts)
        self.text_start = lengths_to_offsets(lengths)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[self.text_start] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        self.lattice, start_nodes = lattice_cache.covering(words.dictionary)
        self._word_at = word_offsets[:-1]
        self._word_node = start_nodes[words.indices.to_numpy()]
        self.samples: list[_SampledPaths] = []

    def complete(
        self,
        text_indices: np.ndarray,
        branch_points: np.ndarray | None,
        seeds: np.ndarray,
    ) -> _SampledPaths:
        """Sample and store one path per given text, from its start or from its branch point."""
        start = self.text_start[text_indices]
        end = self.text_start[text_indices + 1]
        rng_streams = seeds - start
        last_fixed_pos = start - 1
        edge_by_pos = np.full(self.text_start[-1], -1, np.int32)
        if branch_points is not None:
            parents, steps, edges = branch_points.T
            for parent, paths in enumerate(self.samples):
                children = np.flatnonzero(parents == parent)
                first_step = np.searchsorted(paths.at, start[children])
                prefix_steps = concat_ranges(first_step, steps[children] - first_step)
                edge_by_pos[paths.at[prefix_steps]] = paths.edge[prefix_steps]
                last_fixed_pos[children] = paths.at[steps[children]]
            edge_by_pos[last_fixed_pos] = edges
            next_pos = last_fixed_pos + self.lattice.length[edges]
            self._walk(edge_by_pos, self.lattice.target[edges], next_pos, rng_streams)
        first_word = np.searchsorted(self._word_at, last_fixed_pos, "right")
        n_words = np.searchsorted(self._word_at, end) - first_word
        words = concat_ranges(first_word, n_words)
        self._walk(
            edge_by_pos,
            self._word_node[words],
            self._word_at[words],
            np.repeat(rng_streams, n_words),
        )

        positions = np.flatnonzero(edge_by_pos >= 0)
        path_edges = edge_by_pos[positions].astype(np.int64)
        self.samples.append(
            _SampledPaths(
                positions, path_edges, lengths_to_offsets(self.lattice.cost[path_edges])
            )
        )
        return self.samples[-1]

    def _walk(
        self,
        edge_by_pos: np.ndarray,
        node: np.ndarray,
        pos: np.ndarray,
        rng_stream: np.ndarray,
    ):
        """Sample edges to the end of each word and record them in ``edge_by_pos``.

        Each random draw is determined by the RNG stream and the byte position.
        """
        lattice = self.lattice
        while len(active := np.flatnonzero(node >= 0)):
            edge = lattice.first_edge.take(node[active])
            pos = pos[active]
            rng_stream = rng_stream[active]
            residual = (mix64(rng_stream + pos) & (1 << 53) - 1) / (
                1 << 53
            ) - lattice.chance[edge]
            pending = np.flatnonzero(residual > 0)
            while len(pending):
                edge[pending] += 1
                residual[pending] -= lattice.chance[edge[pending]]
                pending = pending[residual[pending] > 0]
            edge_by_pos[pos] = edge
            node = lattice.target[edge]
            pos = pos + lattice.length[edge]
