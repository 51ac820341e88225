"""Test the corpus queries and pipeline on the smallest dataset and on empty tables."""

import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gaugeflow.llm import queries
from gaugeflow.llm.pieces import PieceModel
from gaugeflow.plans.sql import build_statement
from gaugeflow.session import checkpoint_dataframe, create_small_dataframe
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS

SQL_DIR = Path(queries.__file__).parent


def to_pandas_by_doc_id(df):
    return df.toPandas().set_index("doc_id").sort_index()


def read_stored_table(data_dir, table_name):
    table = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return table.set_index(table.columns[0]).sort_index()


def get_fold_mask(doc_ids, n_folds, fold):
    return [zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in doc_ids]


@pytest.fixture(scope="module")
def empty_dir(small_data_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{small_data_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.near_duplicates, "doc_id fingerprint component_id"),
        (queries.quality_scores, "doc_id held_out score predicted"),
        (
            queries.sampled_segmentations,
            "doc_id sample_no piece_ids log_prob log_inclusion",
        ),
        (queries.secret_spans, "doc_id n_assign n_access n_hex base_sha256 spans"),
        (queries.benchmark_leaks, "doc_id contaminated n_items item_id similarity"),
        (
            queries.personal_data_spans,
            "doc_id n_email n_ip n_card n_phone base_sha256 spans",
        ),
        (queries.document_languages, "doc_id held_out lang_pred score"),
        (
            queries.rule_verdicts,
            "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
        ),
        (
            queries.language_model_scores,
            "doc_id held_out n_tokens n_known train_tokens base_score",
        ),
        (queries.page_texts, "page_id url text n_chars"),
        (corpus_pipeline.run, "doc_id segmentations"),
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query, columns):
    result_df = query(spark, empty_dir)
    assert " ".join(result_df.columns).startswith(columns) and result_df.collect() == []


@pytest.mark.parametrize(
    "query, relation",
    [
        (queries.rule_verdicts, "rule_counts"),
        (queries.language_model_scores, "unigram_scores"),
    ],
)
def test_exact_columns_match_sql(spark, small_data_dir, query, relation):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(build_statement(relation, SQL_DIR)).df().set_index("doc_id")
        )
    actual = to_pandas_by_doc_id(query(spark, small_data_dir))[expected.columns]
    pd.testing.assert_frame_equal(actual, expected.sort_index(), rtol=1e-10)


@pytest.mark.parametrize(
    "query, n_python_steps",
    [
        (queries.sampled_segmentations, 2),
        (queries.page_texts, 1),
        (queries.secret_spans, 0),
    ],
)
def test_plan_has_no_shuffle_or_redundant_udf_evaluation(
    spark, empty_dir, capsys, query, n_python_steps
):
    query(spark, empty_dir).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (
        0,
        n_python_steps,
    )


def test_predicts_quality_for_held_out_documents(spark, small_data_dir):
    scores = to_pandas_by_doc_id(queries.quality_scores(spark, small_data_dir))
    assert scores.held_out.tolist() == get_fold_mask(scores.index, 4, 2)
    test_set = scores[scores.held_out].join(
        read_stored_table(small_data_dir, "labels"), how="inner"
    )
    assert (test_set.predicted == test_set.quality).mean() >= 0.9


def test_predicts_language_for_held_out_documents(spark, small_data_dir):
    predictions = to_pandas_by_doc_id(queries.document_languages(spark, small_data_dir))
    assert predictions.held_out.tolist() == get_fold_mask(predictions.index, 3, 1)
    test_set = predictions[predictions.held_out].join(
        read_stored_table(small_data_dir, "documents")
    )
    assert (test_set.lang_pred == test_set.lang).mean() >= 0.97


def test_each_pipeline_stage_filters_or_transforms_documents(spark, small_data_dir):
    texts = read_stored_table(small_data_dir, "documents").text
    benchmark_items = read_stored_table(small_data_dir, "benchmark").text
    high_quality_ids = (
        read_stored_table(small_data_dir, "labels").query("quality == 1").index
    )
    clean_texts = texts[high_quality_ids][lambda t: t.str.fullmatch(r"\D{2000,}")]
    clean_texts = clean_texts[
        [not any(item in text for item in benchmark_items) for text in clean_texts]
    ]
    a, b, c = (" ".join(text.split()[::-1]) for text in clean_texts.iloc[:3])
    # The password is a dummy value for this test.
    injected_texts = [
        a,
        a.replace(" ", "  "),
        f"{b} {benchmark_items[0]}",
        f"{c} password=hunter22",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*texts.items(), *enumerate(injected_texts, start=1000), (1000, a)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, key int"
    docs_df = create_small_dataframe(
        spark, [(*row, None, None, None, 1) for row in rows], schema
    ).coalesce(2)

    retained_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "key"]
        docs_df = checkpoint_dataframe(stage(spark, docs_df, small_data_dir))
        retained_by_stage.append(
            [
                doc_id - 1000
                for (doc_id,) in collect_sorted(docs_df.select("doc_id"))
                if doc_id >= 1000
            ]
        )
    assert retained_by_stage == [[0, 0, 1, 2, 3], [0, 2, 3], [0, 3], [0, 3], [0, 3]]
    decoded_col = (
        PieceModel.load().decode(docs_df.segmentations[0].piece_ids).alias("text")
    )
    assert collect_sorted(
        docs_df.where("doc_id >= 1000").select("doc_id", decoded_col)
    ) == [
        (1000, a),
        (1003, f"{c} password=[SECRET]"),
    ]
