"""Tests for feature encoders, metrics and models against brute-force results and held-out data."""

import math
import random
import time
from dataclasses import replace
from itertools import islice, repeat
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.jobs import training
from gaugeflow.learning import encoding, objectives
from gaugeflow.learning.bundle import ModelBundle, ScalingParams, fit_bundle
from gaugeflow.learning.candidates import Candidate, generate_candidates
from gaugeflow.learning.kernel import KernelModel
from gaugeflow.learning.scoring import user_model_score
from gaugeflow.learning.search import FAST_STOP_BUDGET, SearchBudget, Trial, search
from gaugeflow.learning.splits import Fractions, assign_split
from gaugeflow.learning.statistics import profile_columns, robust_scaler
from gaugeflow.learning.tabular import (
    NothingLearned,
    Problem,
    TabularModel,
    TrainingSet,
)
from gaugeflow.plans import learning as plans
from gaugeflow.plans.sql import build_statement
from gaugeflow.session import create_small_dataframe
from gaugeflow.sources.tables import read_table
from tests.building import at, collect_sorted
from tests.comparing import run_sql


@pytest.fixture
def inspections(spark, data_dir):
    return read_table(spark, data_dir, "inspections")


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def collect_predictions(model, df, key_col):
    return np.array(
        [
            value
            for _, value in collect_sorted(
                model.predict(df).select(key_col, "prediction")
            )
        ]
    )


def test_splits_match_fractions_and_depend_only_on_key(spark):
    splits = collect_sorted(spark.range(10_000).select("id", assign_split("id")))
    for half in (splits[:5000], splits[5000:]):
        for name, fraction in {"train": 0.8, "validation": 0.1, "test": 0.1}.items():
            assert abs(
                sum(split == name for _, split in half) - 5000 * fraction
            ) < 2 * math.sqrt(5000)
    assert (
        collect_sorted(spark.range(100).repartition(7).select("id", assign_split("id")))
        == splits[:100]
    )
    with pytest.raises(ValueError, match="add up to 1"):
        Fractions(0.8, 0.2, 0.1)


def test_encoder_preserves_order_and_distinguishes_frequent_categories(spark, tmp_path):
    numbers = [
        -1e100,
        -1.0,
        0.0,
        1e-30,
        2e-30,
        1.0,
        math.nextafter(1, 2),
        None,
        math.nan,
        math.inf,
    ]
    n_categories = 120
    rows = [
        (i, numbers[i % 10], f"it's {i % n_categories}", at(i / 1e6), None)
        for i in range(5 * n_categories)
    ]
    schema = "n int, x double, `na.me` string, t timestamp, flag boolean"
    fitted_encoder = encoding.TableEncoder.fit(
        create_small_dataframe(spark, rows, schema), ["x", "na.me", "t", "flag"]
    )
    fitted_encoder.save(spark, str(tmp_path))
    loaded_encoder = encoding.TableEncoder.load(spark, str(tmp_path))

    unseen_row = (9999, 7.0, "new", None, True)
    encoded = {"x": [], "na.me": [], "t": [], "flag": []}
    input_df = create_small_dataframe(spark, [*rows, unseen_row], schema)
    for _, column, values in collect_sorted(loaded_encoder.encode_each(input_df, "n")):
        encoded[column].append(tuple(values))
    assert all(np.isfinite(np.array(arrays)).all() for arrays in encoded.values())
    assert (np.diff([values[0] for values in encoded["x"][:7]]) > 0).all()
    assert (np.diff([values[0] for values in encoded["t"][:-1]]) > 0).all()
    assert len(set(encoded["x"][7:10])) == 1
    assert len(set(encoded["na.me"][:-1])) == n_categories


def test_profile_columns(spark):
    values = [*map(float, range(1000)), -0.0, None, math.nan, -math.inf]
    rows = [(x, ["a", "A", "a "][i % 3], None) for i, x in enumerate(values)]
    df = create_small_dataframe(spark, rows, "x double, word string, empty bigint")
    assert collect_sorted(profile_columns(df, df.columns)) == [
        ("empty", 1004, 0, 0, None),
        ("word", 0, 1004, 3, None),
        ("x", 3, 1001, pytest.approx(1000, rel=0.02), pytest.approx(499, abs=5)),
    ]


def test_robust_scaler(spark):
    rows = [("A b", float(i)) for i in range(10_000)]
    rows += [("A b", 1e30), ("A b", None), ("Flat", 2.0)]
    readings_df = create_small_dataframe(
        spark, rows, "signal_name string, signal_value double"
    )
    assert collect_sorted(robust_scaler(readings_df)) == [
        ("a_b", 10_001, *[pytest.approx(x, abs=30) for x in (2500, 5000, 7500, 5000)]),
        ("flat", 1, 2.0, 2.0, 2.0, 1.0),
    ]


def test_objectives_match_numpy_reference(spark):
    rng = random.Random(11)
    rows = [
        (score, int(rng.random() < score / 2 + 0.1))
        for score in rng.choices(np.linspace(0, 1, 21), k=300)
    ]
    scores, labels = map(np.array, zip(*rows))
    pairwise_diffs = scores[labels == 1, None] - scores[labels == 0]
    thresholds = np.unique(scores)[::-1]
    precision = np.array(
        [labels[scores >= threshold].mean() for threshold in thresholds]
    )
    recall = (
        np.array([labels[scores >= threshold].sum() for threshold in thresholds])
        / labels.sum()
    )
    expected = (
        300,
        -np.log(np.maximum(np.where(labels, scores, 1 - scores), 1e-15)).mean(),
        (np.sign(pairwise_diffs).mean() + 1) / 2,
        precision @ np.diff(recall, prepend=0),
        precision[recall >= 0.5].max(),
        recall[precision >= 0.5].max(initial=0),
    )
    scored_df = create_small_dataframe(spark, rows, "score double, label int")
    assert collect_sorted(objectives.binary_objectives(scored_df)) == [
        pytest.approx(expected)
    ]
    assert collect_sorted(
        objectives.binary_objectives(scored_df.where("label = 0"))
    ) == [((labels == 0).sum(), *[None] * 5)]
    assert collect_sorted(
        objectives.evaluate_decision_scores(scored_df.where("label = 2"))
    ) == [(0, 0, 0, 0, None)]


@pytest.mark.parametrize("decimals", [0, 9])
def test_approximate_roc_auc_is_within_error_bound_with_and_without_ties(
    spark, decimals
):
    rng = np.random.default_rng(13)
    labels = (rng.random(8000) < 0.3).astype(int)
    scores = np.round(rng.normal(labels), decimals)
    scored_df = create_small_dataframe(
        spark, list(zip(scores, labels)), "score double, label int"
    )
    exact_auc = (
        np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1
    ) / 2
    assert objectives.evaluate_decision_scores(
        scored_df
    ).first().roc_area == pytest.approx(exact_auc, abs=0.0028)


def test_kernel_model_metrics_are_close_to_exact_values(spark, data_dir):
    (exact,) = run_sql(build_statement("exact_kernel_quality"), data_dir).to_pylist()
    estimate = plans.kernel_model_quality(spark, data_dir).first().asDict()
    assert estimate == pytest.approx(exact, abs=0.0028)


def test_fitted_weights_minimize_regularized_log_loss(spark, data_dir, inspections):
    rows = (
        inspections.select(*plans.MEASUREMENT_COLUMNS, "faulty")
        .toPandas()
        .dropna()
        .to_numpy(float)
    )
    features, labels = rows[:, :4], rows[:, 4]
    design = np.column_stack(
        [(features - features.mean(0)) / features.std(0), np.ones(len(rows))]
    )
    penalty = np.diag([0.001] * 4 + [0])
    coefs = np.zeros(5)
    for _ in range(20):
        p = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (p - labels) / len(rows) + penalty @ coefs
        coefs -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design / len(rows) + penalty, gradient
        )
    expected = dict(zip([*plans.MEASUREMENT_COLUMNS, "intercept"], coefs))
    weights = dict(collect_sorted(plans.fit_log_loss_weights(spark, data_dir)))
    assert weights == pytest.approx(expected, abs=1e-5)


def test_fit_handles_constant_feature_missing_class_and_non_convergence(spark):
    df = spark.range(40).selectExpr(
        "0.1D AS flat", "id AS x", "int(id % 7 + id > 22) AS y"
    )
    result = fit_bundle(df, ["flat", "x"], "y")
    assert (
        result.converged
        and result.bundle.weights["flat"] == 0 < result.bundle.weights["x"]
    )
    assert not fit_bundle(df, ["flat", "x"], "y", max_iterations=1).converged
    assert not fit_bundle(df.where("y = 1"), ["x"], "y").has_both_classes


def test_fit_handles_values_whose_squares_overflow(spark):
    df = spark.range(40).selectExpr(
        "(id - 20) * 8e306 AS x", "int(id % 7 + id > 22) AS y"
    )
    assert fit_bundle(df, ["x"], "y").bundle.weights["x"] > 0


def test_loaded_bundle_scores_match_fitted_bundle(spark, data_dir, inspections):
    scored = plans.model_bundle_round_trip(spark, data_dir).join(
        inspections, "inspection_id"
    )
    scored = scored.select(
        "faulty", "fitted_probability", "loaded_probability"
    ).toPandas()
    assert scored.fitted_probability.between(0, 1).all()
    assert scored.fitted_probability.equals(scored.loaded_probability)
    labeled = scored.dropna()
    baseline_loss = log_loss(labeled.faulty, labeled.faulty.mean())
    assert log_loss(labeled.faulty, labeled.loaded_probability) <= 0.9 * baseline_loss


def test_bundle_load_reports_missing_artifact(spark, tmp_path):
    ModelBundle({"a": ScalingParams(1, 2)}, {"a": 0.5}, 0.1).save(spark, str(tmp_path))
    (tmp_path / "scaler_features.json").unlink()
    with pytest.raises(FileNotFoundError, match="lacks: scaler_features"):
        ModelBundle.load(spark, str(tmp_path))


def test_kernel_decisions_are_exact_and_independent_of_batch_position():
    rng = np.random.default_rng(12)
    model = KernelModel(rng.normal(size=(37, 50)), rng.normal(size=37), 0.02, 0.05)
    vectors = np.vstack(
        [rng.normal(size=(500, 50)), np.full((1, 50), 3e38), model.supports[:1]]
    )
    sq_distances = np.square(vectors[:, None] - model.supports).sum(axis=2)
    decisions = model.decide(vectors)
    assert decisions == pytest.approx(
        np.exp(-0.02 * sq_distances) @ model.coefs + 0.05, abs=1e-12
    )
    assert decisions.tolist() == [model.decide(vector[None])[0] for vector in vectors]


def test_user_model_is_loaded_once_and_receives_only_valid_vectors(spark, tmp_path):
    def load_model(path):
        with open(path, "a") as load_log:
            load_log.write("loaded\n")
        return lambda matrix: np.asarray_chkfinite(matrix).sum(axis=1)

    invalid_vectors = [None, [1.0], [1.0, 2.0, 3.0], [1.0, None], [1.0, math.inf]]
    df = create_small_dataframe(
        spark,
        list(enumerate(invalid_vectors + [[1.0, 2.0]] * 25_000)),
        "n int, v array<float>",
    )
    scored_df = df.coalesce(1).select(
        "n", user_model_score("v", 2, f"{tmp_path}/loads", load_model)
    )
    assert [score for _, score in collect_sorted(scored_df)] == [None] * 5 + [
        3.0
    ] * 25_000
    assert (tmp_path / "loads").read_text() == "loaded\n"


def test_kernel_classifier_generalizes_and_round_trips(spark, inspections, tmp_path):
    examples_df = training.build_sensor_examples(inspections)
    scored_df = training.train_kernel(examples_df, str(tmp_path)).join(
        examples_df.drop("label"), "key"
    )
    test_pdf = scored_df.where("split = 'test'").toPandas()
    assert (test_pdf.predicted == test_pdf.label).mean() >= 0.85
    loaded_model = KernelModel.load(spark, str(tmp_path))
    assert loaded_model.decide(np.stack(test_pdf.vector)) == pytest.approx(
        test_pdf.decision, abs=1e-9
    )


def test_trained_model_streaming_predictions_agree_with_current_model(spark, data_dir):
    scores = plans.stream_score_trained_model(spark, data_dir).toPandas()
    assert (
        np.sign(scores.prediction) == np.sign(scores.present_prediction)
    ).mean() >= 0.85


def test_classifier_beats_constant_baseline_on_test_split(spark, data_dir, inspections):
    pdf = plans.train_tabular_classifier(spark, data_dir).toPandas()
    assert len(pdf) == inspections.count() and pdf.probability.between(0, 1).all()
    assert (pdf.split == "unlabelled").equals(pdf.faulty.isna())
    test_pdf = pdf[pdf.split == "test"]
    base_rate = pdf[pdf.split == "train"].faulty.mean()
    assert log_loss(test_pdf.faulty, test_pdf.probability) <= 0.85 * log_loss(
        test_pdf.faulty, base_rate
    )


def test_regressor_beats_constant_baseline_on_test_split(spark, data_dir):
    pdf = plans.train_tabular_regressor(spark, data_dir).toPandas()
    assert np.isfinite(pdf.prediction).all()
    test_pdf = pdf[pdf.split == "test"]
    train_mean = pdf[pdf.split == "train"].life_days.mean()
    baseline_error = np.linalg.norm(train_mean - test_pdf.life_days)
    assert (
        np.linalg.norm(test_pdf.prediction - test_pdf.life_days) <= 0.6 * baseline_error
    )


def test_multiclass_classifier_beats_constant_baseline_on_test_split(
    spark, data_dir, inspections
):
    predictions_df = plans.train_multiclass_classifier(spark, data_dir)
    labels_df = inspections.select("inspection_id", "fault_kind")
    pdf = predictions_df.join(labels_df, "inspection_id").toPandas()
    assert np.allclose(pdf.groupby("inspection_id").probability.sum(), 1)
    true_class_pdf = pdf[pdf.class_name == pdf.fault_kind]
    class_priors = true_class_pdf[
        true_class_pdf.split == "train"
    ].class_name.value_counts(normalize=True)
    test_pdf = true_class_pdf[true_class_pdf.split == "test"]
    assert (
        -np.log(test_pdf.probability).mean()
        <= 0.75 * -np.log(class_priors[test_pdf.class_name]).mean()
    )


def test_saved_model_matches_fitted_model_without_test_set_leakage(
    spark, inspections, tmp_path
):
    is_test = plans.FAULT_PROBLEM.split() == "test"
    corrupted_df = inspections.withColumns(
        {
            "faulty": F.when(is_test, 1 - F.col("faulty")).otherwise(F.col("faulty")),
            "ambient_c": F.when(is_test, 1e6).otherwise(F.col("ambient_c")),
        }
    )
    roc_auc = objectives.Objective("roc_area")
    fitted_model = search(
        TrainingSet.prepare(inspections, plans.FAULT_PROBLEM), roc_auc, FAST_STOP_BUDGET
    ).best.model
    training.train_tabular(
        corrupted_df,
        plans.FAULT_PROBLEM,
        str(tmp_path),
        "Fault model",
        roc_auc,
        FAST_STOP_BUDGET,
    )
    loaded_model = TabularModel.load(spark, str(tmp_path), "Fault model")
    expected = collect_predictions(fitted_model, inspections, "inspection_id")
    assert collect_predictions(
        loaded_model, inspections, "inspection_id"
    ) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "task, target, width",
    [
        ("binary", "1", 2),
        ("binary", "int(NULL)", 2),
        ("multiclass", "if(split = 'test', 'only in test', string(id % 2))", 3),
    ],
)
def test_handles_class_missing_from_training_split(spark, task, target, width):
    df = spark.range(60).withColumn("split", assign_split("id"))
    df = df.selectExpr("id", "id AS x", f"{target} AS y")
    training_set = TrainingSet.prepare(df, Problem("id", "y", ["x"], task))
    best_trial = search(training_set, budget=SearchBudget(patience=2, min_gain=9)).best
    assert (best_trial is None) == (task == "binary")
    predictions = collect_predictions(
        best_trial.model if best_trial else training_set.baseline, df, "id"
    )
    assert predictions.shape == (60, width) and np.allclose(predictions.sum(axis=1), 1)


def test_fit_exceeding_time_budget_is_cancelled(spark, inspections):
    training_set = TrainingSet.prepare(inspections, plans.FAULT_PROBLEM)
    slow_candidate = Candidate(
        "boosting", {"maxIter": 100_000, "stepSize": 1e-4, "validationTol": 0.0}
    )
    three_second_budget = SearchBudget(
        node_hours=3 / 3600 * SearchBudget().nodes(spark)
    )
    start_time = time.monotonic()
    result = search(
        training_set, budget=three_second_budget, candidates=repeat(slow_candidate)
    )
    assert (result.stop_reason, result.best) == ("budget", None)
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "target, budget", [("id % 2", 0), ("1", 8), ("string(id % 3)", 8)]
)
def test_raises_and_saves_nothing_when_no_model_is_trained(
    spark, tmp_path, target, budget
):
    df = spark.range(60).selectExpr("id", "id AS x", f"{target} AS y")
    problem = Problem("id", "y", ["x"])
    with pytest.raises(NothingLearned):
        training.train_tabular(
            df, problem, str(tmp_path), "m", budget=SearchBudget(budget)
        )
    assert not list(tmp_path.iterdir())


def test_candidates_are_unbounded_and_larger_budget_runs_more_trials(
    spark, monkeypatch
):
    candidates = generate_candidates("binary", leader=lambda: None)
    assert len({candidate.name for candidate in islice(candidates, 5000)}) == 5000
    elapsed_node_hours = []

    def fake_run_wave(training, objective, wave, deadline):
        elapsed_node_hours.append(1)
        return [Trial(candidate, None, 0.5, 0.5) for candidate in wave]

    fake_clock = SimpleNamespace(
        monotonic=lambda: 3600 * len(elapsed_node_hours) / SearchBudget().nodes(spark)
    )
    monkeypatch.setattr("gaugeflow.learning.search._run_wave", fake_run_wave)
    monkeypatch.setattr("gaugeflow.learning.search.time", fake_clock)
    df = spark.range(60).selectExpr("id", "id AS x", "id % 2 AS y")
    training_set = TrainingSet.prepare(df, Problem("id", "y", ["x"]))
    budgets = (
        SearchBudget(1.5, stop_early=False),
        SearchBudget(99.5, stop_early=False),
        SearchBudget(99.5),
    )
    results = [search(training_set, budget=budget) for budget in budgets]
    outcomes = [(len(result.trials), result.stop_reason) for result in results]
    assert outcomes == [(6, "budget"), (300, "budget"), (9, "plateau")]


def test_learns_high_cardinality_categories_without_overfitting_noise(spark, tmp_path):
    label_expr = "if(hash(id % 300) > 0, 'on', 'off') AS y"
    df = spark.range(9000).selectExpr(
        "id", "id % 300 AS code", "id div 7 AS noise", label_expr
    )
    feature_types = {"code": "category", "noise": "category"}
    problem = Problem("id", "y", list(feature_types), kinds=feature_types)
    training.train_tabular(
        df, problem, str(tmp_path), "m", budget=SearchBudget(patience=2, min_gain=9)
    )
    model = TabularModel.load(spark, str(tmp_path), "m")
    non_broadcast_categories = replace(model.encoder.categories, n_numbers=10**9)
    model = replace(
        model, encoder=replace(model.encoder, categories=non_broadcast_categories)
    )
    unseen_df = spark.range(300).selectExpr("id AS code", "id * 4 AS noise", label_expr)
    assert (
        model.predict(unseen_df).where(model.predicted_class() == F.col("y")).count()
        == 300
    )


def test_search_stops_on_plateau_and_selects_lowest_validation_loss(spark, data_dir):
    trials = plans.budgeted_model_search(spark, data_dir).toPandas()
    losses = trials.validation_loss
    assert set(trials.family) == {"linear", "forest", "boosting"}
    assert (
        set(trials.stop_reason) == {"plateau"}
        and losses[-8:].min() > losses[:-8].min() - 0.001
    )
    assert trials.is_best.equals(trials.test_loss.notna())
    assert trials[trials.is_best].trial_no.tolist() == [losses.idxmin() + 1]
    labels = (
        read_table(spark, data_dir, "inspections")
        .select("faulty")
        .dropna()
        .toPandas()
        .faulty
    )
    assert trials.test_loss.min() <= 0.85 * log_loss(labels, labels.mean())


def test_selects_best_candidate_per_objective(spark, data_dir):
    metrics = plans.select_model_by_objective(spark, data_dir).toPandas()
    assert (
        set(metrics.objective) == set(objectives.OBJECTIVES)
        and metrics.candidate.nunique() >= 3
    )
    for name, group in metrics.groupby("objective"):
        best_value = min(group.validation_value, key=objectives.Objective(name).cost)
        assert group[group.is_chosen].validation_value.tolist() == [best_value]
    assert (
        metrics.query("is_chosen and objective == 'roc_area'").test_value.item() >= 0.75
    )


def test_early_stopping_after_three_rounds_without_improvement(
    spark, inspections, tmp_path
):
    history = training.train_until_stalled(
        inspections, plans.FAULT_PROBLEM, str(tmp_path), "m"
    ).toPandas()
    losses = history.validation_loss
    improvement_flags = "".join(
        "+" if losses[:i].min() - losses[i] >= 0.001 else "-"
        for i in history.round_no[1:]
    )
    assert improvement_flags.index("---") == len(improvement_flags) - 3
    assert history.round_no[history.is_best].tolist() == [losses.idxmin()]
    assert losses.min() <= 0.85 * losses[0]

    validation_df = inspections.where(plans.FAULT_PROBLEM.split() == "validation")
    predictions = TabularModel.load(spark, str(tmp_path), "m").predict(validation_df)
    predictions = predictions.selectExpr("faulty", "prediction[1] AS p").toPandas()
    assert log_loss(predictions.faulty, predictions.p) == pytest.approx(losses.min())
    single_round_df = training.train_until_stalled(
        inspections, plans.FAULT_PROBLEM, str(tmp_path), "m", 1
    )
    assert single_round_df.count() == 2
