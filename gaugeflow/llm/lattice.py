"""Build lattices of all possible segmentations of a word into subword pieces.

No piece extends from a word into the following space, so a text's lattice is the concatenation of
its word lattices, and identical words share a lattice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gaugeflow.llm.batches import lengths_to_offsets, raw_bytes

# Fixed-point units per nat. Costs are integers so that their sums do not depend on batching.
COST_SCALE = 1 << 36
# About 20 MB. The first words seen, which tend to be frequent, are cached; the rest are rebuilt.
MAX_CACHED_EDGES = 750_000


class PieceTrie(NamedTuple):
    """A byte trie of pieces. Transition ``steps[i] = 256 * parent + byte`` leads to node ``i + 1``."""

    steps: pd.Index
    piece_at: np.ndarray
    byte_pieces: np.ndarray
    log_probs: np.ndarray


class Lattice(NamedTuple):
    """A lattice with one node per byte of each word. Edges are grouped by node, longest first.

    An edge's ``chance`` is its conditional probability over all paths from its source node, and
    ``cost`` is the negative log of that probability. ``target`` is -1 at the end of the word.
    """

    word_start: np.ndarray
    first_edge: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    cost: np.ndarray
    chance: np.ndarray


class LatticeCache:
    """A per-task cache of word lattices that grows as new words are seen."""

    def __init__(self, trie: PieceTrie, max_cached_edges: int = MAX_CACHED_EDGES):
        self._trie = trie
        self._max_edges = max_cached_edges
        self._words = pa.array([], pa.binary())
        self._lattice = _build_lattice(self._words, trie)
        self._n_nodes = self._n_edges = 0

    def covering(self, words: pa.Array) -> tuple[Lattice, np.ndarray]:
        """Return a lattice, valid until the next call, and the start node of each distinct word."""
        word_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = word_indices < 0
        new_words = words.filter(is_new)
        word_indices[is_new] = len(self._words) + np.arange(len(new_words))
        new_lattice = _build_lattice(
            new_words, self._trie, self._n_nodes, self._n_edges
        )
        cached_sizes = [len(self._words), self._n_nodes, *[self._n_edges] * 5]
        self._lattice = Lattice(
            *map(_append_to_buffer, self._lattice, cached_sizes, new_lattice)
        )
        first_edge = self._lattice.first_edge[
            : self._n_nodes + len(new_lattice.first_edge)
        ]
        if first_edge[-1] <= self._max_edges:
            self._words = pa.concat_arrays([self._words, new_words])
            self._n_nodes, self._n_edges = len(first_edge) - 1, int(first_edge[-1])
        return (
            self._lattice._replace(first_edge=first_edge),
            self._lattice.word_start[word_indices],
        )


def _append_to_buffer(array: np.ndarray, n_kept: int, values: np.ndarray) -> np.ndarray:
    end = n_kept + len(values)
    if end > len(array):
        array, existing = np.empty(2 * end, array.dtype), array[:n_kept]
        array[:n_kept] = existing
    array[n_kept:end] = values
    return array


def _build_lattice(
    words: pa.Array, trie: PieceTrie, node_offset: int = 0, edge_offset: int = 0
) -> Lattice:
    data, lengths = raw_bytes(words)
    word_offsets = lengths_to_offsets(lengths)
    # Sort nodes by distance from the end of the word, the order in which the backward pass runs.
    remaining = np.repeat(word_offsets[1:], lengths) - np.arange(len(data))
    node_to_byte = np.argsort(
        remaining.astype(np.min_scalar_type(remaining.max(initial=0))), kind="stable"
    )
    remaining = remaining[node_to_byte]
    byte_to_node = np.zeros(len(data) + 1, np.int32)
    byte_to_node[node_to_byte] = np.arange(len(data))

    matches = []
    out_degree = np.zeros(len(data), np.int64)
    nodes = np.arange(len(data))
    state = np.zeros(len(data), np.int64)
    while len(nodes):
        state = (
            trie.steps.get_indexer(
                256 * state + data[node_to_byte[nodes] + len(matches)]
            )
            + 1
        )
        pieces = trie.piece_at[state]
        match_indices = np.flatnonzero(pieces >= 0)
        matched_nodes = nodes[match_indices]
        out_degree[matched_nodes] += 1
        matches.append(
            (matched_nodes, pieces[match_indices], out_degree[matched_nodes])
        )
        active = np.flatnonzero((state > 0) & (remaining[nodes] > len(matches)))
        nodes, state = nodes[active], state[active]

    # Use byte fallback at nodes where no piece matches.
    out_degree = np.maximum(out_degree, 1)
    first_edge = lengths_to_offsets(out_degree)
    piece = np.repeat(trie.byte_pieces[data[node_to_byte]], out_degree)
    length = np.ones(len(piece), np.int16)
    for n_bytes, (matched_nodes, pieces, rank_from_end) in enumerate(matches, start=1):
        edges = first_edge[matched_nodes + 1] - rank_from_end
        piece[edges], length[edges] = pieces, n_bytes
    has_target = length < np.repeat(remaining, out_degree)
    target = np.where(
        has_target, byte_to_node[np.repeat(node_to_byte, out_degree) + length], -1
    )

    # Backward pass. The last element is the log mass of the final state, indexed by target -1.
    log_mass = np.zeros(len(data) + 1)
    edge_log_mass = trie.log_probs[piece]
    level_offsets = lengths_to_offsets(np.bincount(remaining)[1:]).tolist()
    for low, high in zip(level_offsets, level_offsets[1:], strict=False):
        edges = slice(first_edge[low], first_edge[high])
        edge_log_mass[edges] += log_mass[target[edges]]
        segment_starts = first_edge[low:high] - edges.start
        log_mass[low:high] = np.logaddexp.reduceat(edge_log_mass[edges], segment_starts)
    neg_log_prob = np.repeat(log_mass[:-1], out_degree) - edge_log_mass
    edge_prob = np.exp(-neg_log_prob, dtype=np.float32)
    # Set each node's last edge to 1 so that it absorbs all remaining probability when sampling.
    edge_prob[first_edge[1:] - 1] = 1
    return Lattice(
        byte_to_node[word_offsets[:-1]] + node_offset,
        first_edge + edge_offset,
        np.where(has_target, target + node_offset, -1),
        piece,
        length,
        np.ceil(neg_log_prob * COST_SCALE).astype(np.int64),
        edge_prob,
    )
