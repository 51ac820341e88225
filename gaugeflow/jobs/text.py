"""Batch jobs over text files, text messages and JSON documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.json_values import extract_json_values
from gaugeflow.operators.text import (
    count_words,
    extract_string_members,
    parse_documents,
)
from gaugeflow.operators.work_logs import encode_envelopes
from gaugeflow.session import checkpoint_dataframe
from gaugeflow.sources.files import (
    append_new_rows,
    read_lines,
    append_rejects,
    materialize_parquet,
    write_lines,
)

logger = logging.getLogger(__name__)


def write_word_counts(spark: SparkSession, pattern: str, folder: str) -> None:
    """Count the words in the files matching ``pattern`` and write ``<word>: <n>`` lines."""
    counts_df = count_words(read_lines(spark, pattern))
    write_lines(
        counts_df.select(F.concat_ws(": ", "word", "n").alias("line")), "line", folder
    )


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_word_counts` as ``word, n, out_line``."""
    return read_lines(spark, folder).selectExpr(
        "substring_index(line_text, ': ', 1) AS word",
        "bigint(substring_index(line_text, ': ', -1)) AS n",
        "line_text AS out_line",
    )


def publish_envelopes(
    df: DataFrame, key_col: str, text_col: str, folder: str
) -> DataFrame:
    """Append a message envelope for each row with a new key and return all stored messages."""
    return append_new_rows(
        encode_envelopes(df.select(key_col, text_col), text_col), folder, [key_col]
    )


def store_documents(documents_df: DataFrame, key_col: str, folder: str) -> DataFrame:
    """Append the raw ``document`` for each new key and return all stored documents."""
    non_null_df = documents_df.filter("document IS NOT NULL").select(
        key_col, "document"
    )
    return append_new_rows(non_null_df.distinct(), folder, [key_col])


def load_documents(
    documents_df: DataFrame, key_col: str, rejects_folder: str
) -> DataFrame:
    """Return the string members of each ``document`` and write parse failures as rejects."""
    document_if_invalid = F.expr("nvl2(members, NULL, document) AS document")
    parsed_df = checkpoint_dataframe(
        parse_documents(documents_df).select(key_col, "members", document_if_invalid)
    )
    append_rejects(
        parsed_df.filter("members IS NULL").select(key_col, "document"),
        rejects_folder,
        [key_col],
    )
    logger.info("documents that are not a JSON object are listed in %s", rejects_folder)
    return extract_string_members(parsed_df, key_col)


def load_values(documents_df: DataFrame, folder: str) -> DataFrame:
    """Flatten each ``document`` into one row per JSON value, of any type and nesting depth.

    Documents are parsed once and written to a new folder. Parse failures go to ``status=broken``.
    """
    parsed_df = documents_df.withColumn(
        "values", extract_json_values("document")
    ).withColumns(
        {
            "document": F.expr("nvl2(values, NULL, document)"),
            "status": F.expr("nvl2(values, 'ok', 'broken')"),
        }
    )
    valid_df = materialize_parquet(parsed_df, folder, ["status"]).filter(
        "status = 'ok'"
    )
    logger.info(
        "documents that are not strict JSON are listed in %s/status=broken", folder
    )
    return valid_df.selectExpr("* EXCEPT (document, values, status)", "inline(values)")
