"""A log-bilinear language model trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed into a predicted
vector. A symbol's score is the dot product of its embedding with that vector, plus its unigram
log-probability. Symbols are grouped into frequency classes and the softmax is factored as
P(class) * P(symbol | class), so exact normalisation takes two small matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gaugeflow.llm.batches import segment_ids

_MINIBATCH_SIZE = 2048
# Number of consecutive tokens that share noise samples, so noise scores are one matrix product.
_RUN_LENGTH = 32
_N_NOISE_SAMPLES = 8
_LEARNING_RATE = 0.15
_MAX_SCORE = 30
_SCORES_PER_MATMUL = 1 << 16


@dataclass(frozen=True)
class LogBilinear:
    """A model over symbols numbered from 0 by descending frequency.

    ``shares`` holds the unigram probabilities, and ``len(shares)`` is the start-of-text symbol.
    All learned parameters are in ``table``, so independently trained replicas can be averaged. Its
    rows are the context embeddings, the symbol and class target embeddings, and the position
    matrices. The last column holds each row's sum of squared gradients for AdaGrad.
    """

    shares: np.ndarray
    n_previous: int
    table: np.ndarray

    @classmethod
    def untrained(
        cls, unigram_probs: np.ndarray, n_previous: int, width: int, seed: int
    ) -> LogBilinear:
        """Return an initial model that predicts the unigram distribution regardless of context."""
        if width % 2:
            raise ValueError("the width of the vectors must be even")
        n_symbols = len(unigram_probs)
        n_classes = _frequency_class(len(unigram_probs) - 1) + 1
        contexts = np.random.default_rng(seed).normal(0, 0.1, (n_symbols + 1, width))
        targets = np.zeros((n_symbols + n_classes, width))
        positions = np.tile(np.eye(width), (n_previous, 1)) / np.sqrt(n_previous)
        weights = np.vstack([contexts, targets, positions])
        grad_sq_sums = np.full(len(weights), 0.1)
        grad_sq_sums[-len(positions) :] = 1e4
        return cls(
            unigram_probs,
            n_previous,
            np.column_stack([weights, grad_sq_sums]).astype(np.float32),
        )

    def log_probs(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of each symbol in concatenated texts."""
        weights = np.ascontiguousarray(self.table[:, :-1])
        stream = self._stream(symbols, lengths)
        positions = np.flatnonzero(stream < len(self.shares))
        contexts = np.column_stack(
            [stream[positions - k] for k in range(self.n_previous, 0, -1)]
        )

        symbol_to_class = _frequency_class(np.arange(len(self.shares))).astype(
            np.uint16
        )
        (symbol_offset, unigram_probs), (class_offset, class_probs) = self._heads()
        class_vectors = weights[class_offset : class_offset + len(class_probs)]
        classes = symbol_to_class[symbols]
        result = np.zeros(len(symbols))
        indices_by_class = np.split(
            np.argsort(classes, kind="stable"), np.bincount(classes).cumsum()[:-1]
        )
        for class_id, token_indices in enumerate(indices_by_class):
            low, high = np.searchsorted(symbol_to_class, [class_id, class_id + 1])
            symbol_vectors = weights[symbol_offset + low : symbol_offset + high]
            chunk_size = (
                _SCORES_PER_MATMUL // max(len(symbol_vectors), len(class_vectors)) + 1
            )
            for chunk in np.split(
                token_indices, range(chunk_size, len(token_indices), chunk_size)
            ):
                _, predicted = _predict(weights, contexts.take(chunk, axis=0))
                within_class = _log_softmax_at(
                    symbols[chunk] - low,
                    symbol_vectors,
                    unigram_probs[low:high],
                    predicted,
                )
                result[chunk] = within_class + _log_softmax_at(
                    class_id, class_vectors, class_probs, predicted
                )
        return result

    def trained(
        self, symbols: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> LogBilinear:
        """Return a copy trained for one pass over concatenated texts, in short shuffled runs."""
        weights = self.table[:, :-1].copy()
        grad_sq_sums = self.table[:, -1].copy()
        start_symbol = len(self.shares)
        stream = np.append(
            self._stream(symbols, lengths), np.full(_RUN_LENGTH - 1, start_symbol)
        )
        runs = rng.permutation(
            sliding_window_view(stream, self.n_previous + _RUN_LENGTH)[::_RUN_LENGTH]
        )
        target_mask = runs[:, self.n_previous :] != start_symbol
        targets = runs[:, self.n_previous :] * target_mask
        target_rows, noise_rows = [], []
        for (offset, probs), labels in zip(
            self._heads(), [targets, _frequency_class(targets)], strict=True
        ):
            noise = segment_ids(rng.multinomial(len(runs) * _N_NOISE_SAMPLES, probs))
            target_rows.append(offset + labels)
            noise_rows.append(
                offset + rng.permutation(noise).reshape(-1, _N_NOISE_SAMPLES)
            )
        target_rows = np.stack(target_rows)
        noise_rows = np.stack(noise_rows)
        for batch_start in range(0, len(runs), _MINIBATCH_SIZE // _RUN_LENGTH):
            batch = slice(batch_start, batch_start + _MINIBATCH_SIZE // _RUN_LENGTH)
            examples = (
                runs[batch, :-1],
                target_rows[:, batch],
                noise_rows[:, batch],
                target_mask[batch],
            )
            _adagrad_step(weights, grad_sq_sums, *_nce_gradients(weights, *examples))
        return replace(self, table=np.column_stack([weights, grad_sq_sums]))

    def _stream(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Left-pad each text with start symbols so that contexts never cross text boundaries."""
        text_starts = np.cumsum(lengths) - lengths
        return np.insert(
            symbols, np.repeat(text_starts, self.n_previous), len(self.shares)
        )

    def _heads(self) -> list[tuple[int, np.ndarray]]:
        """Return the row offset and unigram probabilities of the symbol and class output heads."""
        n_symbols = len(self.shares)
        class_probs = np.bincount(_frequency_class(np.arange(n_symbols)), self.shares)
        return [(n_symbols + 1, self.shares), (2 * n_symbols + 1, class_probs)]


def _frequency_class(symbols: np.ndarray | int) -> np.ndarray:
    """Map symbols to classes. Frequent symbols get small classes, which are cheap to normalise."""
    return np.ceil(np.sqrt(symbols) / 2).astype(np.int64)


def _predict(
    weights: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated context embeddings and the predicted vectors.

    The last component of each prediction is fixed at 1 to act as the bias input.
    """
    inputs = weights.take(contexts, axis=0).reshape(
        -1, contexts.shape[1] * weights.shape[1]
    )
    predicted = inputs @ weights[-inputs.shape[1] :]
    predicted[:, -1] = 1
    return inputs, predicted


def _log_softmax_at(
    labels: np.ndarray | int,
    target_vectors: np.ndarray,
    priors: np.ndarray,
    predicted: np.ndarray,
) -> np.ndarray:
    scores = predicted @ target_vectors.T
    np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores), out=scores)
    normaliser = scores @ priors.astype(scores.dtype)
    return np.log(scores[np.arange(len(scores)), labels] * priors[labels] / normaliser)


def _nce_gradients(
    weights: np.ndarray,
    context_rows: np.ndarray,
    target_rows: np.ndarray,
    noise_rows: np.ndarray,
    target_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return table row indices, possibly repeated, and the log-likelihood gradient for each.

    The NCE objective discriminates the targets selected by ``target_mask`` from unigram noise. The
    unigram term of a score cancels against the noise distribution, leaving only the dot product.
    """
    width = weights.shape[1]
    n_previous = context_rows.shape[1] - _RUN_LENGTH + 1
    targets = weights.take(target_rows, axis=0)
    noise = weights.take(noise_rows, axis=0)
    contexts = np.dstack(
        [context_rows[:, k : k + _RUN_LENGTH] for k in range(n_previous)]
    )
    inputs, predicted = _predict(weights, contexts.reshape(-1, n_previous))
    predicted = predicted.reshape(-1, _RUN_LENGTH, width)

    def nce_posterior(scores: np.ndarray) -> np.ndarray:
        return 1 / (
            1 + _N_NOISE_SAMPLES * np.exp(-scores.clip(-_MAX_SCORE, _MAX_SCORE))
        )

    loss_mask = target_mask.astype(weights.dtype)
    grad_positive = loss_mask * (
        1 - nce_posterior(np.einsum("hged,ged->hge", targets, predicted))
    )
    grad_positive = grad_positive.repeat(width).reshape(targets.shape)
    grad_negative = -loss_mask[:, None] * nce_posterior(
        noise @ predicted.swapaxes(1, 2)
    )
    grad_predicted = (
        (grad_positive * targets + grad_negative.swapaxes(2, 3) @ noise)
        .sum(0)
        .reshape(-1, width)
    )
    grad_predicted[:, -1] = 0

    # Each symbol is context for the next few; summing those gradients first shrinks the scatter.
    position_rows = np.arange(len(weights) - n_previous * width, len(weights))
    grad_contexts = np.zeros((*context_rows.shape, width), weights.dtype)
    for k, position_matrix in enumerate(
        weights[position_rows].reshape(-1, width, width)
    ):
        grad_contexts[:, k : k + _RUN_LENGTH] += (
            grad_predicted @ position_matrix.T
        ).reshape(predicted.shape)
    sparse_grads = [
        (target_rows, grad_positive * predicted),
        (noise_rows, grad_negative @ predicted),
        (context_rows, grad_contexts),
        (position_rows, inputs.T @ grad_predicted),
    ]
    return (
        np.concatenate([rows.ravel() for rows, _ in sparse_grads]),
        np.vstack([gradient.reshape(-1, width) for _, gradient in sparse_grads]),
    )


def _adagrad_step(
    weights: np.ndarray,
    grad_sq_sums: np.ndarray,
    rows: np.ndarray,
    gradients: np.ndarray,
):
    """Apply one in-place AdaGrad update to the rows that have a gradient."""
    unique_rows = np.flatnonzero(np.bincount(rows) > 0)
    row_to_slot = np.empty(len(weights), np.int64)
    row_to_slot[unique_rows] = np.arange(len(unique_rows))
    slots = row_to_slot[rows]
    grad_sums = np.zeros((len(unique_rows), weights.shape[1]), np.float32)
    # View as complex64 to scatter-add two float32 columns at a time.
    for pair_index, column in enumerate(gradients.view(np.complex64).T):
        np.add.at(grad_sums.view(np.complex64)[:, pair_index], slots, column)
    grad_sq_sums[unique_rows] += (
        np.einsum("rd,rd->r", grad_sums, grad_sums) / grad_sums.shape[1]
    )
    grad_sums *= (_LEARNING_RATE / np.sqrt(grad_sq_sums[unique_rows]))[:, None]
    weights[unique_rows] = weights.take(unique_rows, axis=0) + grad_sums
