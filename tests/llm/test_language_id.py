"""Test language identification on held-out texts in synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.llm.batches import build_case_fold_table
from gaugeflow.llm.language_id import _ngram_presence, fit_language_identifier
from gaugeflow.session import create_small_dataframe
from tests.building import apply_column_function
from tests.llm.building import EDGE_CASE_TEXTS, prose

SYLLABLES = {
    "north": "sk or ri ka st en ul".split(),
    "south": "ks ro ir ak ts ne lu".split(),
    "east": "ко да ри мо ве".split(),
}


def test_presence_vector_dot_products_count_shared_ngrams():
    texts = ["Banana band", "bandana", "", "b", "nab 42 BAN"]
    padded = [" " + text.lower().replace("42", "  ") + " " for text in texts]
    ngrams = [
        {t[i : i + n] for n in range(1, 5) for i in range(len(t) - n + 1)}
        for t in padded
    ]
    vectors = _ngram_presence(pa.array(texts), build_case_fold_table("L")).astype(
        np.float32
    )
    assert (vectors @ vectors.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_predicts_held_out_and_edge_case_texts(spark):
    rows = [
        (prose(n, 5 + n, s), lang, "x")
        for lang, s in SYLLABLES.items()
        for n in range(60)
    ]
    rows += (
        [rows[0]] * 300
        + [(text, "none", "x") for text in EDGE_CASE_TEXTS[:3]]
        + [("abc", None, "x")]
    )
    train_df = create_small_dataframe(
        spark, rows, "text string, lang string, lot string"
    )
    identifier = fit_language_identifier(
        train_df, texts_per_language=40, n_landmarks=30
    )
    assert identifier.languages == sorted(SYLLABLES)

    cases = {
        prose(n, 4, s): lang for lang, s in SYLLABLES.items() for n in range(100, 140)
    }
    cases[prose(0, 10, SYLLABLES["north"]) + prose(1, 200_000, SYLLABLES["east"])] = (
        "east"
    )
    predictions = apply_column_function(
        spark, identifier.predict, [*cases, None, "", "12 😀 ?", "梦"]
    )
    assert [pred["lang"] for pred in predictions[:-1]] == [
        *cases.values(),
        "und",
        "und",
        "und",
    ]
    assert predictions[-1]["lang"] in SYLLABLES
    assert [pred["score"] for pred in predictions] == pytest.approx(
        [0.5] * len(predictions), abs=0.5
    )


def test_empty_training_set_predicts_undetermined(spark):
    identifier = fit_language_identifier(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    assert apply_column_function(spark, identifier.predict, ["text"]) == [
        {"lang": "und", "score": 0.0}
    ]
