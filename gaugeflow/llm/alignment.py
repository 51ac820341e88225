"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.llm.batches import iter_slices

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


def alignment_score(left: Column | str, right: Column | str) -> Column:
    """Return the best local alignment score of two short, null-free arrays of word hashes."""

    def align(left_seqs: pa.Array, right_seqs: pa.Array) -> pa.Array:
        pairs = pa.StructArray.from_arrays([left_seqs, right_seqs], ["left", "right"])
        chunks = iter_slices(pairs, right_seqs.value_lengths(), max_rows=256)
        return pa.array(
            np.concatenate(
                [_smith_waterman_scores(*chunk.flatten()) for chunk in chunks]
            )
        )

    return F.arrow_udf(align, "int")(left, right)


def _smith_waterman_scores(left_seqs: pa.Array, right_seqs: pa.Array) -> np.ndarray:
    """Score all pairs at once, computing one row of each scoring matrix per left-side word."""
    (left, left_mask), (right, right_mask) = _pad_sequences(left_seqs), _pad_sequences(
        right_seqs
    )
    gap_scores = GAP_SCORE * np.arange(right.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(right), len(gap_scores)), np.int32)
    best_scores = np.zeros(len(right), np.int32)
    for word, has_word in zip(left.T, left_mask.T, strict=True):
        is_match = (right == word[:, None]) & right_mask & has_word[:, None]
        diagonal = row[:, :-1] + np.where(
            is_match, np.int32(MATCH_SCORE), np.int32(MISMATCH_SCORE)
        )
        row[:, 1:] = np.maximum(diagonal, row[:, 1:] + GAP_SCORE).clip(0)
        # Horizontal gaps: take the running maximum of earlier cells, minus a gap penalty per step.
        row = np.maximum.accumulate(row - gap_scores, axis=1) + gap_scores
        best_scores = np.maximum(best_scores, row.max(1))
    return best_scores


def _pad_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = sequences.value_lengths().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(mask.shape, np.int64)
    padded[mask] = sequences.flatten().to_numpy()
    return padded, mask
