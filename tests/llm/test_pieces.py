"""Test sampled segmentations against exhaustive enumeration, and check lossless round trips."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gaugeflow.llm.lattice import LatticeCache
from gaugeflow.llm.path_search import sample_paths
from gaugeflow.llm.pieces import DEFAULT_MODEL, PieceModel
from tests.building import apply_column_function, collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, make_documents, prose


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def enumerate_segmentations(model, trie, text):
    """Return the probability of every segmentation of an ASCII text into normal pieces."""
    piece_ids = {
        model.surfaces[i].as_py().decode(): i for i in trie.piece_at.tolist() if i >= 0
    }

    def segment(suffix):
        prefix_lengths = [
            n for n in range(1, len(suffix) + 1) if suffix[:n] in piece_ids
        ]
        return [
            (piece_ids[suffix[:n]], *tail)
            for n in prefix_lengths
            for tail in segment(suffix[n:])
        ] or [()]

    weights = {
        path: math.exp(trie.log_probs[list(path)].sum()) for path in segment(text)
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def sample_segmentations(trie, texts, k):
    seeds = np.random.default_rng(8).integers(-(2**63), 2**63, len(texts))
    return sample_paths(pa.array(texts), seeds, LatticeCache(trie), k).to_pylist()


def test_returns_each_segmentation_once_when_k_exceeds_total(model):
    expected = enumerate_segmentations(model, model.trie, " then  an")
    (samples,) = sample_segmentations(model.trie, [" then  an"], len(expected) + 3)
    assert len(samples) == len(expected) > 50
    actual = {
        tuple(sample["piece_ids"]): math.exp(sample["log_prob"]) for sample in samples
    }
    assert actual == pytest.approx(expected, rel=1e-6, abs=0)
    assert {sample["log_inclusion"] for sample in samples} == {0}


def test_samples_without_replacement_with_unbiased_importance_weights(model):
    smoothed_trie = model.trie._replace(log_probs=model.trie.log_probs / 12)
    probs = enumerate_segmentations(model, smoothed_trie, " at a")
    n = 40_000
    trials = sample_segmentations(smoothed_trie, [" at a"] * n, 3)
    pair_counts = Counter(
        tuple(tuple(s["piece_ids"]) for s in samples[:2]) for samples in trials
    )
    for a in probs:
        for b in probs:
            expected = 0 if a == b else probs[a] * probs[b] / (1 - probs[a])
            assert pair_counts[a, b] / n == pytest.approx(
                expected, abs=4 * math.sqrt(expected / n)
            )
    estimates = Counter()
    for sample in (s for samples in trials for s in samples):
        weight = math.exp(sample["log_prob"] - sample["log_inclusion"])
        estimates[tuple(sample["piece_ids"])] += weight / n
    assert dict(estimates) == pytest.approx(probs, abs=0.01)


@pytest.mark.parametrize("max_kept_edges", [0, 3000, 10**6])
def test_reusing_lattice_cache_across_batches_does_not_change_results(
    model, max_kept_edges
):
    cache = LatticeCache(model.trie, max_kept_edges)
    for n in (0, 1, 2, 3, 0):
        batch = pa.array([prose(n)]), np.array([n])
        expected = sample_paths(*batch, LatticeCache(model.trie), 4)
        assert sample_paths(*batch, cache, 4).equals(expected)


def test_every_sample_decodes_to_original_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "  a   b ", "<s> <0x41> \0 ▁x 梦𐍈 ﬁ", prose(9, 200_000)]
    df = make_documents(spark, [*enumerate(texts)])
    df = df.select("text", F.inline(model.sample("text", "doc_id", 3)))
    actual = df.select(
        "text", "piece_ids", model.decode("piece_ids").alias("back")
    ).toArrow()
    reference = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    for row in actual.to_pylist():
        assert row["back"] == reference.decode(row["piece_ids"]) == (row["text"] or "")
    distinct = {(row["text"], tuple(row["piece_ids"])) for row in actual.to_pylist()}
    assert len(distinct) == len(actual)
    assert [Counter(text for text, _ in distinct)[text] for text in texts] == [
        1,
        1,
        2,
    ] + [3] * 6


def test_samples_depend_only_on_text_and_key(spark, model):
    rows = [(key, prose(n)) for n in range(8) for key in (None, 1, 1, 2)]
    columns = ["doc_id", "text", model.sample("text", "doc_id").alias("samples")]
    baseline = collect_sorted(make_documents(spark, rows).select(*columns))
    assert (
        collect_sorted(
            make_documents(spark, rows[::-1]).repartition(3).select(*columns)
        )
        == baseline
    )
    assert len({str(row[2]) for row in baseline}) == 8 * 3


def test_decode_handles_edge_case_ids(spark, model):
    utf8_lead_byte_id = int(model.trie.byte_pieces[0xC3])
    id_lists = [None, [], [1, None, -5, 10**6, 2], [utf8_lead_byte_id]]
    assert apply_column_function(spark, model.decode, id_lists, "array<int>") == [
        None,
        "",
        "",
        "�",
    ]
