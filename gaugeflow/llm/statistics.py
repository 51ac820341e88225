"""Surface-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.llm.batches import (
    TokenizedTexts,
    byte_histograms,
    map_text_batches,
    segment_ids,
    raw_bytes,
    split_words,
    to_struct_array,
)

SYMBOLS = "#*$%&|<>"
COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_FIELDS = (
    "log_words",
    "mean_word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "punctuation_share",
    "digit_share",
    "top_mark_share",
    "odd_word_share",
    "capitals_word_share",
    "top_word_share",
    "stutter_share",
    "repeat_word_share",
    "dup_line_share",
    "word_variety",
)
# Letters, optionally joined by hyphens or apostrophes, with limited punctuation on either side.
_PLAIN_WORD_PATTERN = r"""^[("'\p{Pi}¿¡„]?[\pL\pM]+([-'’][\pL\pM]+)*[)"'\p{Pf}“]?[.,;:!?]?[)"'\p{Pf}“]?$"""


def text_statistics(text: Column | str) -> Column:
    """Return a struct of :data:`COUNT_FIELDS` and :data:`RATIO_FIELDS` for the full text.

    All fields are 0 for null or empty text. Words are split on ASCII whitespace. Counts are exact:

    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in :data:`SYMBOLS`.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once.
    """
    fields = [f"{name} bigint" for name in COUNT_FIELDS] + [
        f"{name} double" for name in RATIO_FIELDS
    ]
    return map_text_batches(text, _compute_statistics, ", ".join(fields))


def statistics_to_vector(statistics: Column, field_names: Sequence[str]) -> Column:
    """Return the given fields of a :func:`text_statistics` struct as an array."""
    return F.array(*[statistics[name] for name in field_names])


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    n_texts = len(texts)
    data, n_bytes = raw_bytes(texts)
    histogram = byte_histograms(data, segment_ids(n_bytes), n_texts)
    words = split_words(texts)

    def count_chars(chars: str) -> np.ndarray:
        return histogram[:, list(chars.encode())]

    def count_words(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_no[word_mask], minlength=n_texts)

    def count_vocab_matches(vocab_mask: pa.Array) -> np.ndarray:
        return count_words(vocab_mask.to_numpy(zero_copy_only=False)[words.ids])

    continuation_bytes = histogram[:, 0x80:0xC0].sum(1)
    word_chars = n_bytes - continuation_bytes - count_chars(string.whitespace).sum(1)
    n_symbols = count_chars(SYMBOLS).sum(1)
    n_lines, n_dup_lines = _count_lines(texts)

    # A term is a distinct (text, word) pair.
    vocab_size = max(len(words.distinct), 1)
    term_ids, term_keys = pd.factorize(words.text_no * vocab_size + words.ids)
    term_text_idx = term_keys // vocab_size
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, term_text_idx, np.bincount(term_ids) - 1)
    n_repeat_words = count_words(_flag_repeated_ngrams(words, term_ids))

    n_words = words.per_text
    per_word = 1 / np.maximum(n_words, 1)
    per_char = 1 / np.maximum(word_chars, 1)
    is_long = pc.greater(pc.utf8_length(words.distinct), 2)
    is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
    return to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        log_words=np.log1p(n_words),
        mean_word_length=word_chars * per_word,
        symbols_per_word=n_symbols * per_word,
        exclamations_per_word=count_chars("!").sum(1) * per_word,
        punctuation_share=count_chars(string.punctuation).sum(1) * per_char,
        digit_share=count_chars(string.digits).sum(1) * per_char,
        top_mark_share=count_chars(SYMBOLS + "!?+=@^_~/\\[]{}").max(1) * per_char,
        odd_word_share=(n_words - count_vocab_matches(is_plain)) * per_word,
        capitals_word_share=count_vocab_matches(
            pc.and_(pc.utf8_is_upper(words.distinct), is_long)
        )
        * per_word,
        top_word_share=max_repeats * per_word,
        stutter_share=count_words(np.diff(term_ids, prepend=-1) == 0) * per_word,
        repeat_word_share=n_repeat_words * per_word,
        dup_line_share=n_dup_lines / np.maximum(n_lines, 1),
        word_variety=np.log1p(np.bincount(term_text_idx, minlength=n_texts))
        / np.log1p(np.maximum(n_words, 1)),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text counts of non-blank lines and of those that duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )[line_ids]
    text_idx = segment_ids(lines_per_text.value_lengths().to_numpy())[has_word]
    is_duplicate = pd.Index(
        text_idx * len(lines.dictionary) + line_ids[has_word]
    ).duplicated()
    return (
        np.bincount(text_idx, minlength=len(texts)),
        np.bincount(text_idx[is_duplicate], minlength=len(texts)),
    )


def _flag_repeated_ngrams(words: TokenizedTexts, term_ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams, factorizing word by word to keep ids small and exact."""
    starts = np.flatnonzero(words.text_no[:-2] == words.text_no[2:])
    ngram_ids = term_ids[starts]
    for offset in (1, 2):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.distinct) + words.ids[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(term_ids), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(3)] = True
    return in_repeated_ngram
