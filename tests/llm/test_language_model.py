"""Test the log-bilinear network against its definition, and document scores against token counts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gaugeflow.llm.language_model import fit_language_model
from gaugeflow.llm.log_bilinear import LogBilinear, _nce_gradients, _predict
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, make_documents, prose


def reference_tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


def make_sequential_words(seed, n_words):
    start = random.Random(seed).randrange(30)
    return [f"w{(start + i) % 30}" for i in range(n_words)]


def test_nce_gradients_match_finite_differences():
    rng = np.random.default_rng(15)
    vectors, direction = rng.normal(size=(2, 40, 4))
    contexts = rng.integers(0, 10, (2, 33))
    mask = rng.random((2, 32)) < 0.8
    targets = rng.integers(10, 30, (2, 2, 32))
    noise = rng.integers(10, 30, (2, 2, 8))

    def log_likelihood(embeddings):
        histories = np.dstack([contexts[:, :-1], contexts[:, 1:]]).reshape(64, 2)
        predicted = _predict(embeddings, histories)[1].reshape(2, 32, 4)
        target_logits = (embeddings[targets] * predicted).sum(3) - math.log(8)
        noise_logits = predicted @ embeddings[noise].swapaxes(2, 3) - math.log(8)
        return -(
            mask
            * (np.logaddexp(0, -target_logits) + np.logaddexp(0, noise_logits).sum(3))
        ).sum()

    row_indices, gradients = _nce_gradients(vectors, contexts, targets, noise, mask)
    slope = (
        log_likelihood(vectors + 1e-6 * direction)
        - log_likelihood(vectors - 1e-6 * direction)
    ) / 2e-6
    assert (gradients * direction[row_indices]).sum() == pytest.approx(slope, rel=1e-5)


def test_trained_network_is_normalised_and_predicts_next_symbol():
    symbols = np.arange(100_000) % 50
    network = LogBilinear.untrained(np.full(50, 1 / 50), n_previous=2, width=16, seed=0)
    network = network.trained(symbols, np.full(100, 1000), np.random.default_rng(16))
    trigrams = np.ravel([(7, 8, last) for last in range(50)])
    probs = np.exp(network.log_probs(trigrams, np.full(50, 3))[2::3])
    assert probs.sum() == pytest.approx(1, abs=1e-5) and probs[9] > 0.5


def test_base_scores_match_unigram_counts_in_and_out_of_network_vocabulary(spark):
    train_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(20)), prose(20, 30_000)]),
        (3, "one"),
    ]
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = fit_language_model(make_documents(spark, train_rows), n_symbols=40)
    assert model.n_tokens == counts.total()

    rows = [(None, "ONE unseen unseen </s>"), *train_rows[:-1], (99, prose(99))]
    actual = collect_sorted(model.score(make_documents(spark, rows + rows[-3:])))
    for (doc_id, text), (*id_and_counts, base_score, score) in zip(
        rows, actual, strict=True
    ):
        tokens = reference_tokenize(text)
        assert id_and_counts == [
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
        ]
        probs = [(counts[token] + 0.1) / smoothed_total for token in tokens]
        assert base_score == pytest.approx(sum(map(math.log10, probs)))
        assert -math.inf < score < 0


def test_model_beats_unigram_baseline_on_held_out_text_but_not_on_shuffled_text(spark):
    train_rows = [(n, " ".join(make_sequential_words(n, 400))) for n in range(300)]
    model = fit_language_model(make_documents(spark, train_rows))
    words = make_sequential_words(1000, 90)
    texts = [" ".join(words), " ".join(random.Random(17).sample(words, 90))]
    scored_df = model.score(make_documents(spark, [*enumerate(texts)]))
    ordered, shuffled = (row[-2:] for row in collect_sorted(scored_df))
    assert ordered[0] == pytest.approx(shuffled[0])
    assert ordered[1] > ordered[0] / 2 and shuffled[1] < shuffled[0]
