"""Case-sensitive word tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII letters and apostrophes.
ASCII_WORD_PATTERN = r"[A-Za-z']+"
# Runs of Unicode letters and numbers, underscores and apostrophes.
UNICODE_WORD_PATTERN = r"[\p{L}\p{N}_']+"


def words(text: Column | str, pattern: str = ASCII_WORD_PATTERN) -> Column:
    """Tokenize text into an array of words, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)
