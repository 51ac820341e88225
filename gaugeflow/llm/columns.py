"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes only treat ASCII as whitespace: the space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def lower_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, lowercasing ASCII letters only."""
    lowercased = F.translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def document_key(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> Column:
    """Build a key that distinguishes documents with null or reused ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull(doc_id).alias("lacks_id"),
        F.coalesce(doc_id).alias("doc_id"),
        F.hash(text).alias("text_hash"),
    )


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Assign a stable fold in ``[0, n_folds)`` from the CRC-32 of the id string; 0 for null."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % n_folds


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; Spark otherwise re-evaluates it in array lambdas."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's prefix sums, or its inclusive scan with another associative ``combine``.

    Doubling the stride takes O(n log n) steps; appending to an accumulator would take O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_level = F.log2(F.size(array) + 0.5).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_level), array, scan_step)

    return bind_once(values, scan)
