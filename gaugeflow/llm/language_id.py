"""Language identification by kernel ridge regression with a blended-spectrum presence kernel.

The kernel of two texts is the number of character n-grams, of all lengths up to four, that occur in
both, normalised to 1 for equal sets (Ionescu, Popescu and Cahill, 2014). N-grams are hashed into a
fixed number of buckets, so the kernel values for a batch take a single matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.batches import (
    fold_code_points,
    build_case_fold_table,
    to_list_array,
    map_text_batches,
    segment_ids,
    iter_slices,
    to_struct_array,
)
from gaugeflow.llm.fitting import hash_uniform, sum_matrices, sampling_threshold
from gaugeflow.session import checkpoint_dataframe, collect_bounded

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 512
_HASH_BITS = 16
_N_HASH_BUCKETS = 1 << _HASH_BITS
_TEXTS_PER_MATMUL = 64


@dataclass(frozen=True)
class LanguageIdentifier:
    """One regression per language, with landmark coefficients expanded to per-bucket weights."""

    languages: list[str]
    weights: np.ndarray
    table: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang`` and ``score``, its share of all positive decision values.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the language that sorts first. Each row is scored independently on its
        full text, so duplicate rows and other columns do not affect the result.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        def predict_batch(texts: pa.Array) -> pa.Array:
            decision_values = (
                _ngram_presence(texts, self.table).astype(np.float32) @ self.weights
            )
            clipped_values = decision_values.astype(float).clip(1e-12)
            lang = pa.array(self.languages).take(decision_values.argmax(1))
            return to_struct_array(
                lang=lang, score=clipped_values.max(1) / clipped_values.sum(1)
            )

        prediction = map_text_batches(
            text, predict_batch, "lang string, score double", _TEXTS_PER_MATMUL
        )
        return F.when(_has_letter(text), prediction).otherwise(undetermined)


def fit_language_identifier(
    examples: DataFrame,
    texts_per_language: int = 4000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageIdentifier:
    """Fit one-versus-rest regressions to rows of ``text, lang``.

    Training uses at most ``texts_per_language`` distinct texts per language, sampled by hash, which
    also keeps a dominant language or a heavily duplicated text from outweighing the rest. The first
    samples of each language serve as the Nystrom landmarks, ``n_landmarks`` or slightly more in
    total. Rows with a null language or no letters are dropped. More than :data:`MAX_LANGUAGES`
    languages raises an error.
    """
    fold_table = build_case_fold_table("LM")
    valid_examples = examples.filter(F.col("lang").isNotNull() & _has_letter("text"))
    valid_examples = valid_examples.select(
        "lang", "text", hash_uniform("text").alias("lot")
    )
    sample_keys = checkpoint_dataframe(valid_examples.select("lang", "lot").distinct())
    counts = collect_bounded(
        sample_keys.groupBy("lang").count(), MAX_LANGUAGES, "the list of languages"
    )
    counts = dict(sorted(counts))
    if not counts:
        return LanguageIdentifier(
            [], np.zeros((_N_HASH_BUCKETS, 0), np.float32), fold_table
        )

    def lookup_by_language(values: list) -> Column:
        return F.map_from_arrays(F.lit(list(counts)), F.lit(values))[F.col("lang")]

    def extract_bucket_ids(texts: pa.Array) -> pa.Array:
        presence = _ngram_presence(texts, fold_table)
        return to_list_array(
            (np.flatnonzero(presence) % _N_HASH_BUCKETS).astype(np.int32),
            presence.sum(1),
        )

    thresholds = [sampling_threshold(texts_per_language, n) for n in counts.values()]
    selected_keys = (
        sample_keys.filter(F.col("lot") < lookup_by_language(thresholds))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(F.col("place") <= texts_per_language)
    )
    samples = checkpoint_dataframe(
        valid_examples.join(F.broadcast(selected_keys), ["lang", "lot"])
        .dropDuplicates(["lang", "place"])
        .select(
            lookup_by_language(list(range(len(counts)))).alias("label"),
            map_text_batches(
                "text", extract_bucket_ids, "array<int>", _TEXTS_PER_MATMUL
            ).alias("slots"),
            "place",
        )
    )
    landmarks = samples.filter(
        F.col("place") <= math.ceil(n_landmarks / len(counts))
    ).toArrow()
    landmarks = landmarks.sort_by([("label", "ascending"), ("place", "ascending")])
    weights = _fit_weights(
        samples, landmarks["slots"].combine_chunks(), len(counts), ridge
    )
    return LanguageIdentifier(list(counts), weights, fold_table)


def _fit_weights(
    samples: DataFrame, landmarks: pa.ListArray, n_languages: int, ridge: float
) -> np.ndarray:
    """Solve (Knm^T Knm + ridge Kmm) a = Knm^T Y for n texts and m landmarks."""
    active_buckets = pc.unique(landmarks.flatten()).to_numpy()
    n_landmarks = len(landmarks)

    def compute_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        basis = None
        for batch in batches:
            basis = (
                _normalize_rows(landmarks, active_buckets) if basis is None else basis
            )
            rows = batch.to_struct_array()
            sizes = batch["slots"].value_lengths()
            for batch_slice in iter_slices(rows, sizes, max_rows=2 * _TEXTS_PER_MATMUL):
                kernels = (
                    _normalize_rows(batch_slice.field("slots"), active_buckets)
                    @ basis.T
                ).astype(float)
                targets = np.eye(n_languages)[batch_slice.field("label").to_numpy()]
                yield kernels.T @ np.hstack([kernels, targets])

    sums = sum_matrices(
        samples, compute_normal_equations, (n_landmarks, n_landmarks + n_languages)
    )
    basis = _normalize_rows(landmarks, active_buckets)
    penalty = ridge * (basis @ basis.T + 1e-3 * np.eye(n_landmarks))
    coefficients = np.linalg.solve(
        sums[:, :n_landmarks] + penalty, sums[:, n_landmarks:]
    )
    weights = np.zeros((_N_HASH_BUCKETS, n_languages), np.float32)
    weights[active_buckets] = basis.T @ coefficients.astype(np.float32)
    return weights


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _ngram_presence(texts: pa.Array, fold_table: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of each text's n-gram buckets. Non-letters are treated as spaces."""
    code_points, lengths = fold_code_points(texts, fold_table)
    ends = np.cumsum(lengths)
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) * _N_HASH_BUCKETS, lengths
    )
    # An extra row, dropped on return, absorbs the n-grams that run past the end of their text.
    presence = np.zeros((len(texts) + 1) * _N_HASH_BUCKETS, bool)
    ngram_hashes = np.ones(len(code_points), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (
            (ngram_hashes ^ ngram_hashes >> 15) + np.roll(code_points, -offset)
        ) * np.uint32(0x9E3779B1)
        presence[row_offsets + (ngram_hashes >> 32 - _HASH_BITS)] = True
        row_offsets[np.maximum(ends - offset - 1, ends - lengths)] = (
            len(texts) * _N_HASH_BUCKETS
        )
    return presence.reshape(-1, _N_HASH_BUCKETS)[:-1]


def _normalize_rows(bucket_ids: pa.ListArray, active_buckets: np.ndarray) -> np.ndarray:
    """Return the active columns of unit-norm presence vectors; dot products give kernel values."""
    bucket_to_column = np.full(_N_HASH_BUCKETS, -1)
    bucket_to_column[active_buckets] = np.arange(len(active_buckets))
    sizes = bucket_ids.value_lengths().to_numpy()
    columns = bucket_to_column[bucket_ids.flatten().to_numpy()]
    rows = segment_ids(sizes)[columns >= 0]
    vectors = np.zeros((len(bucket_ids), len(active_buckets)), np.float32)
    vectors[rows, columns[columns >= 0]] = (1 / np.sqrt(sizes))[rows]
    return vectors
