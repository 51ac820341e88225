"""Read the corpus tables.

- ``documents``: ``doc_id, text, lang, source, n_chars``
- ``labels``: ``doc_id, quality, toxic`` for a subset of the documents; each label is 0 or 1
- ``benchmark``: ``item_id, text``, the test items that must be excluded from training data
- ``pages``: ``page_id, url, html``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply :func:`limit_arrow_batch_size` and read ``<data_dir>/<table_name>.parquet``."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows; with documents, each task would hold several times 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
