"""Query entry points for the corpus operators, each taking a SparkSession and a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.columns import assign_fold, text_or_empty
from gaugeflow.llm.decontamination import find_leaks
from gaugeflow.llm.fitting import with_labels
from gaugeflow.llm.language_id import fit_language_identifier
from gaugeflow.llm.language_model import fit_language_model
from gaugeflow.llm.main_text import main_text
from gaugeflow.llm.personal_data import find_personal_data
from gaugeflow.llm.pieces import PieceModel
from gaugeflow.llm.quality_classifier import fit_quality_classifier
from gaugeflow.llm.quality_rules import anomaly, violates_hard_limits, fit_quality_rules
from gaugeflow.llm.secret_scan import find_secrets
from gaugeflow.llm.simhash import find_near_duplicate_groups
from gaugeflow.llm.spans import format_spans
from gaugeflow.llm.statistics import COUNT_FIELDS, text_statistics
from gaugeflow.llm.tables import read_corpus_table
from gaugeflow.session import checkpoint_dataframe

MIN_QUALITY = 0.7


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training with 1 of 4 folds held out."""
    held_out = assign_fold(F.col("doc_id"), 4) == 2
    stats_df = _load_document_statistics(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    classifier = fit_quality_classifier(with_labels(stats_df, labels, "quality"))
    return stats_df.select(
        "doc_id",
        held_out.alias("held_out"),
        classifier.score(F.col("statistics")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled segmentation of each document, with a round-trip decode check."""
    model = PieceModel.load()
    samples = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        F.xxhash64(text_or_empty("text")).alias("digest"),
        model.sample("text", "doc_id").alias("samples"),
    )
    # With an inner explode, Spark would evaluate the UDF again just to filter out empty arrays.
    exploded = F.posexplode_outer("samples").alias("sample_no", "sample")
    samples = samples.select("doc_id", "digest", exploded)
    return samples.select(
        "doc_id",
        "sample_no",
        "sample.*",
        F.size("sample.piece_ids").alias("n_pieces"),
        (F.xxhash64(model.decode("sample.piece_ids")) == F.col("digest")).alias(
            "decodes_to_text"
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the signature matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _build_span_report(
        documents, find_secrets("text"), ["assign", "access", "hex"]
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and most similar item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
    best_match = F.min(F.struct(-F.col("similarity"), "item_id"))["item_id"]
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.count("*").alias("n_items"),
        best_match.alias("item_id"),
        F.max("similarity").alias("best"),
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "item_id",
            F.zeroifnull("best").alias("similarity"),
        )
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the four main PII types."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _build_span_report(
        documents, find_personal_data("text"), ["email", "ip", "card", "phone"]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training with 1 of 3 folds held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 3) == 1
    identifier = fit_language_identifier(documents.filter(~held_out))
    return documents.select("doc_id", identifier.predict("text").alias("guess")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes the hard limits and the forest."""
    stats_df = _load_document_statistics(spark, data_dir)
    statistics = F.col("statistics")
    labels = read_corpus_table(spark, data_dir, "labels")
    rules = fit_quality_rules(with_labels(stats_df, labels, "quality"))
    return stats_df.withColumn("anomaly", anomaly(rules.forest, statistics)).select(
        "doc_id",
        *[statistics[name].alias(name) for name in COUNT_FIELDS],
        violates_hard_limits(statistics).alias("base_failed"),
        rules.accepts(statistics, F.col("anomaly")).alias("kept"),
        "anomaly",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with 1 of 10 folds held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(F.col("doc_id"), 10) == 0
    model = fit_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _load_document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_corpus_table(spark, data_dir, "documents")
    return checkpoint_dataframe(
        documents.select("doc_id", text_statistics("text").alias("statistics"))
    )


def _build_span_report(
    documents: DataFrame, spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))

    return documents.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )
