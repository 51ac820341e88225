"""Test text statistics against a reference implementation, and quality filters on held-out texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.fitting import with_labels
from gaugeflow.llm.quality_classifier import fit_quality_classifier, isotonic_regression
from gaugeflow.llm.quality_rules import IsolationForest, drop_low_quality
from gaugeflow.llm.statistics import COUNT_FIELDS, text_statistics
from gaugeflow.session import checkpoint_dataframe, create_small_dataframe
from tests.building import apply_column_function, collect_sorted
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
)

# Synthetic corruptions that turn prose into low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "#$ "),
    lambda text: text.upper().replace(" ", "!!! "),
    lambda text: " ".join(word for word in text.split() for _ in range(6)),
]


def labelled_text(n):
    text = prose(n, 60 + n * 7 % 300)
    return (
        (text, 1)
        if n % 7
        else (TEXT_CORRUPTIONS[n // 7 % len(TEXT_CORRUPTIONS)](text), 0)
    )


TEXTS, LABELS = zip(*map(labelled_text, range(500)))


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.fixture(scope="module")
def measured(spark):
    docs_df = make_documents(
        spark, [*enumerate([*TEXTS, *EDGE_CASE_TEXTS]), (None, TEXTS[1]), (1, TEXTS[1])]
    )
    return checkpoint_dataframe(
        docs_df.withColumn("statistics", text_statistics("text"))
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0c",
        "\x1f",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "a a a a", prose(5, 200_000)]
    for text, stats in zip(texts, apply_column_function(spark, text_statistics, texts)):
        assert [stats[name] for name in COUNT_FIELDS] == reference_counts(text or "")
        assert np.isfinite(list(stats.values())).all()


def test_isolation_forest_scores_outliers_higher():
    features = np.random.default_rng(6).normal(size=(500, 3))
    forest = IsolationForest.grow(features, n_trees=50, rows_per_tree=128, seed=0)
    inlier_score, outlier_score = forest.anomaly(np.array([[0.0, 0, 0], [5, -5, 5]]))
    assert inlier_score < 0.45 and outlier_score > 0.7
    constant_forest = IsolationForest.grow(
        np.ones((9, 3)), n_trees=5, rows_per_tree=8, seed=0
    )
    assert constant_forest.anomaly(features) == pytest.approx(0.5)


def test_rules_keep_unlabelled_prose_and_drop_low_quality_text(spark, capsys):
    rows = [*enumerate([*TEXTS, *EDGE_CASE_TEXTS]), (None, TEXTS[1]), (1, TEXTS[1])]
    labels_df = make_labels_df(
        spark, [*enumerate(LABELS[:300]), (1, 1), (None, 0), (400, None)]
    )
    filtered_df = drop_low_quality(make_documents(spark, rows), labels_df)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    high_quality_ids = [doc_id for doc_id, label in enumerate(LABELS) if label]
    assert [row[0] for row in collect_sorted(filtered_df)] == [
        None,
        1,
        *high_quality_ids,
    ]


def test_only_fixed_thresholds_apply_without_labels(spark):
    rows = [
        (0, TEXTS[0]),
        (1, prose(1, 49)),
        (2, prose(1, 50)),
        (3, prose(1, 30) + " a" * 31),
    ]
    filtered_df = drop_low_quality(
        make_documents(spark, rows), make_labels_df(spark, [])
    )
    assert [row[0] for row in collect_sorted(filtered_df)] == [0, 2]


def test_rules_drop_unseen_corruptions_but_tolerate_minor_noise(spark):
    text = prose(1000, 150)
    # Both the corrupted texts and the benign additions are synthetic.
    corrupted_texts = [
        text.upper(),
        " ".join(str(n * 7919 % 100_000) for n in range(150)),
    ]
    benign_texts = [
        f"{text} Really!",
        f"{text} It costs $5 at NASA.",
        f"{text}\n{text[:80]}",
    ]
    docs_df = make_documents(
        spark, [*enumerate([*TEXTS, *corrupted_texts, *benign_texts])]
    )
    filtered_df = drop_low_quality(docs_df, make_labels_df(spark, [*enumerate(LABELS)]))
    assert [
        row[1] for row in collect_sorted(filtered_df.filter(f"doc_id >= {len(TEXTS)}"))
    ] == benign_texts


def test_anomaly_score_increases_beyond_training_range_and_is_batch_independent():
    features = np.random.default_rng(8).normal(size=(500, 6))
    forest = IsolationForest.grow(features, n_trees=50, rows_per_tree=128, seed=0)
    assert (
        np.diff(forest.anomaly(np.outer([0, 5, 10, 100], np.eye(6)[0]))) > 0.02
    ).all()
    per_row_scores = np.concatenate(
        [forest.anomaly(row[None]) for row in features[:100]]
    )
    assert forest.anomaly(features[:100]) == pytest.approx(per_row_scores)
    assert forest.anomaly(features[:0]).size == 0


def test_rules_drop_nothing_with_only_negative_labels(spark):
    docs_df = make_documents(spark, [*enumerate(TEXTS[:8])])
    assert (
        drop_low_quality(docs_df, make_labels_df(spark, [(0, 0), (7, 0)])).count() == 8
    )


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(7)
    values = rng.random(15)
    weights = rng.integers(1, 9, 15)

    def weighted_mean(low, high):
        return np.average(values[low : high + 1], weights=weights[low : high + 1])

    expected = [
        max(min(weighted_mean(a, b) for b in range(i, 15)) for a in range(i + 1))
        for i in range(15)
    ]
    assert isotonic_regression(values, weights) == pytest.approx(expected)


def test_classifier_generalises_regardless_of_partitioning(spark, measured):
    train_df = with_labels(
        measured, make_labels_df(spark, [*enumerate(LABELS[:300])]), "quality"
    )
    score_cols = [
        fit_quality_classifier(df).score(F.col("statistics")).alias(name)
        for name, df in {"whole": train_df, "dealt": train_df.repartition(3)}.items()
    ]
    _, scores, repartitioned_scores = zip(
        *collect_sorted(measured.filter("doc_id >= 300").select("doc_id", *score_cols))
    )
    assert (
        scores == pytest.approx(repartitioned_scores, abs=1e-6)
        and 0 <= min(scores) <= max(scores) <= 1
    )
    assert tuple(int(score >= 0.7) for score in scores[:200]) == LABELS[300:]
    assert scores[200:203] == (0, 0, 0)


def test_scores_are_calibrated_to_noisy_labels(spark, measured):
    noisy_labels = [
        (doc_id, int(label and doc_id % 5 > 0)) for doc_id, label in enumerate(LABELS)
    ]
    classifier = fit_quality_classifier(
        with_labels(measured, make_labels_df(spark, noisy_labels), "quality")
    )
    high_quality_df = measured.filter("doc_id < 500 AND doc_id % 7 > 0")
    (mean_score,) = high_quality_df.select(
        F.avg(classifier.score(F.col("statistics")))
    ).first()
    assert mean_score == pytest.approx(0.8, abs=0.05)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 1.0)])
def test_insufficient_labels_produce_constant_score(spark, measured, labels, score):
    classifier = fit_quality_classifier(
        with_labels(measured, make_labels_df(spark, labels), "quality")
    )
    scores_df = measured.select(
        classifier.score(F.col("statistics")).alias("score")
    ).distinct()
    assert collect_sorted(scores_df) == [(0.0,), (score,)]
