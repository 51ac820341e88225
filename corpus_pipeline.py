"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Every stage takes a SparkSession, the output of the previous stage, and the input table directory.
All but the last preserve the input schema. The first stage drops null and empty texts and the
second drops duplicate rows, but every stage accepts such rows, as well as an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.decontamination import drop_contaminated
from gaugeflow.llm.pieces import PieceModel
from gaugeflow.llm.quality_rules import drop_low_quality
from gaugeflow.llm.secret_scan import redact_secrets
from gaugeflow.llm.simhash import drop_near_duplicates
from gaugeflow.llm.tables import limit_arrow_batch_size, read_corpus_table
from gaugeflow.session import new_work_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that violate a fixed threshold or are isolation forest outliers."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each document and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, segmentations``: each text's distinct sampled SentencePiece encodings."""
    limit_arrow_batch_size(spark)
    return docs.select(
        "doc_id", PieceModel.load().sample("text", "doc_id").alias("segmentations")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared storage and read back to truncate the lineage, so
    losing an executor does not recompute earlier stages.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
