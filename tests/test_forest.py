"""Tests for subtree-based random forest training against brute force and MLlib, on synthetic data."""

import time
from dataclasses import replace

import numpy as np
import pytest

from gaugeflow.learning.candidates import Candidate
from gaugeflow.learning.forest import ForestEstimator
from gaugeflow.learning.objectives import Objective
from gaugeflow.learning.search import _run_wave
from gaugeflow.learning.tabular import (
    TASK_OBJECTIVES,
    Problem,
    TabularModel,
    TrainingSet,
)
from gaugeflow.learning.trees import N_BINS, TreeParams
from tests.building import collect_sorted


def make_noisy_df(spark, n_rows, target_expr):
    feature_exprs = [
        f"hash(id, {i}) / 2147483648D AS {name}" for i, name in enumerate("abe")
    ]
    return (
        spark.range(0, n_rows, 1, 3)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", f"{target_expr} AS y")
    )


@pytest.mark.parametrize("n_classes", [0, 2, 3])
def test_each_node_picks_valid_split_with_lowest_impurity(n_classes):
    rng = np.random.default_rng(3)
    bins = rng.integers(N_BINS, size=(400, 7), dtype=np.uint8)
    weights = rng.integers(1, 4, 400)
    labels = rng.integers(n_classes, size=400) if n_classes else rng.normal(size=400)
    targets = np.eye(n_classes)[labels] if n_classes else labels[:, None]
    params = TreeParams(7, n_classes, max_depth=6, min_leaf_rows=5, seed=1)
    nodes = {node["id"]: node for node in params.branch(0, 1, (bins, labels, weights))}

    def split_rows(rows, feature, threshold):
        return (
            rows[bins[rows, feature] <= threshold],
            rows[bins[rows, feature] > threshold],
        )

    def impurity(*groups):
        return sum(len(rows) * targets[rows].var(axis=0).sum() for rows in groups)

    queue = [(1, np.arange(400).repeat(weights))]
    for node_id, rows in queue:
        node = nodes.pop(node_id)
        assert node["totals"] == pytest.approx([len(rows), *targets[rows].sum(axis=0)])
        features = params.features(0, np.array([node_id]))[0] if node_id < 2**6 else []
        splits = [
            split_rows(rows, feature, threshold)
            for feature in features
            for threshold in range(N_BINS)
        ]
        valid_splits = [
            [rows],
            *[split for split in splits if min(map(len, split)) >= 5],
        ]
        chosen_split = [rows]
        if node["cut"] < N_BINS:
            chosen_split = split_rows(rows, node["feature"], node["cut"])
            queue += enumerate(chosen_split, start=2 * node_id)
        assert impurity(*chosen_split) == pytest.approx(
            min(impurity(*split) for split in valid_splits)
        )
    assert not nodes and len(queue) > 15


@pytest.mark.parametrize(
    "task, target",
    [
        ("multiclass", "string(int(a + b + e / 2))"),
        ("regression", "round(20 * a * b + 9 * e)"),
    ],
)
def test_forest_is_independent_of_partitioning_and_round_trips(
    spark, tmp_path, task, target
):
    df = make_noisy_df(spark, 6000, target)
    training_set = TrainingSet.prepare(df, Problem("id", "y", ["a", "b"], task))
    train_df = training_set.examples.filter("split = 'train'")
    estimator = ForestEstimator(
        len(training_set.baseline.classes), 18, 6, 1.0, 5, seed=1
    )
    unpartitioned = estimator.fit(train_df)
    partitioned = replace(estimator, branch_bytes=30_000).fit(train_df)
    assert [tree.tobytes() for tree in unpartitioned.trees] == [
        tree.tobytes() for tree in partitioned.trees
    ]
    bootstrap_sizes = [tree["totals"][0, 0] for tree in partitioned.trees]
    assert bootstrap_sizes == pytest.approx([training_set.n_train] * 18, rel=0.06)

    model = training_set.model(partitioned)
    objective = Objective(TASK_OBJECTIVES[task][0])
    mllib_forest = (
        Candidate("forest", {"numTrees": 18, "maxDepth": 6})
        .estimator(task)
        .fit(train_df)
    )
    mllib_error = sum(
        training_set.evaluate(training_set.model(mllib_forest), objective)
    )
    assert sum(training_set.evaluate(model, objective)) <= 1.05 * mllib_error
    model.save(spark, str(tmp_path), "m", {})
    loaded_model = TabularModel.load(spark, str(tmp_path), "m")
    assert collect_sorted(loaded_model.predict(df)) == collect_sorted(model.predict(df))


def test_deep_forest_trial_runs_fewer_spark_jobs_than_tree_levels(spark):
    df = make_noisy_df(spark, 30_000, "int(a * b + e / 2 > 0)")
    training_set = TrainingSet.prepare(df, Problem("id", "y", ["a", "b"]))
    deep_forest = Candidate("forest", {"numTrees": 16, "maxDepth": 16})
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "deep forest")
    try:
        (trial,) = _run_wave(
            training_set, Objective("log_loss"), [deep_forest], time.monotonic() + 600
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("deep forest")) < 16
    assert trial.validation_value < 0.65
