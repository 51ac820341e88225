"""Secret scanning using regex signatures and sliding-window entropy, with native Spark functions."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import bind_once, text_or_empty
from gaugeflow.llm.spans import mask_spans, find_matches

MASK = "[SECRET]"
ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class Signature:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must be at the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags strings matching ``pattern`` if any window reaches ``min_bits`` bits per character."""

    name: str
    pattern: str
    min_bits: float


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Signature("access", r"AKIA[A-Z0-9]{16,}"),
    Signature("hex", r"[0-9a-f]{24,}"),
)

WINDOW = 20
# The first matching class applies. Most windows of a random string reach its class's threshold.
# Digit-only strings and single-case letter strings match no class and are never flagged.
CHARACTER_CLASSES = (
    CharacterClass("hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    CharacterClass("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.+[A-Z])", 3.8),
    CharacterClass("base36", r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.6),
    CharacterClass("letters", r"^(?>.*?[a-z][A-Z]){3}", 3.9),
)
# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # UUIDs
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # integrity digests of packages and scripts
    r"^(md5|sha1|sha256|sha384|sha512)-",
    # placeholders in documentation
    r"(?i:example|placeholder|changeme|dummy|redacted|your[-_]|xxxxx)",
    # sequential characters and keyboard rows
    r"(?i:abcdefgh|01234567|12345678|qwertyui)",
    # paths, slugs and identifiers made of words and short numbers
    r"^(?>[A-Z]?[a-z]{3,}+|[A-Z][a-z]{1,2}+(?=[A-Z][a-z]{3})|[A-Z]{2,5}(?=[A-Z][a-z]{3})"
    r"|(?<![A-Za-z0-9])(?>[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]?(?![A-Za-z0-9])"
    r"|(?<=[a-z]{3})[0-9]{1,4}+|[/_=+-])++$",
)
_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{WINDOW},}}+={{0,2}}"


def find_secrets(
    text: Column | str,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> Column:
    """Return all secrets in a text as ``start, rank, kind, end, secret_start, bits`` structs.

    Each of the :data:`SIGNATURES` is matched independently, so spans of different kinds may
    overlap. Candidate tokens that reach the entropy threshold of their character class are reported
    with kind ``entropy`` unless they match an ``allow_list`` pattern; ``bits`` is their peak
    entropy. The allow list never suppresses signature matches. For assignments, ``secret_start`` is
    the offset of the assigned value.

    Spans are sorted by start offset, then by ``rank``: signatures in order, followed by entropy.
    Null or empty text yields no spans. Rows are processed independently, so duplicate rows and
    other columns do not affect the result.
    """

    def find_all_spans(full_text: Column) -> Column:
        signature_spans = [
            _find_signature_spans(full_text, rank, sig)
            for rank, sig in enumerate(SIGNATURES)
        ]
        return F.sort_array(
            F.concat(
                *signature_spans, _find_entropy_spans(full_text, allow_list, classes)
            )
        )

    return bind_once(text_or_empty(text), find_all_spans)


def redact_secrets(
    df: DataFrame, text: str = "text", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each secret in a column with :data:`MASK`, masking only the value in assignments.

    Nulls and texts without secrets are unchanged.
    """
    value_spans = F.transform(
        find_secrets(text, allow_list),
        lambda span: span.withField("start", span["secret_start"]),
    )
    return mask_spans(df, text, value_spans, lambda kind: F.lit(MASK))


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window``.

    A window's entropy is ``log2(window) - sum(c * log2(c)) / window`` over its character counts c.
    Each step changes only two counts, so the sum is updated incrementally. Returns null if the
    candidate is shorter than the window.
    """
    terms = [c * math.log2(c) if c else 0.0 for c in range(window + 1)]
    term_deltas = F.lit([terms[c + 1] - terms[c] for c in range(window)])

    def find_min_window_sum(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[i]
            outgoing = F.get(symbols, i - window)
            incoming_count = counts[incoming] - incoming.eqNullSafe(outgoing).cast(
                "int"
            )
            outgoing_delta = F.when(
                i >= window, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            total = state["total"] + term_deltas[incoming_count] - outgoing_delta
            return F.struct(
                _increment_count(
                    _increment_count(counts, incoming, 1), outgoing, -1
                ).alias("counts"),
                total.alias("total"),
                F.least(state["lowest"], F.when(i >= window - 1, total)).alias(
                    "lowest"
                ),
            )

        initial_state = F.struct(
            F.array_repeat(F.lit(0), len(_ALPHABET) + 1).alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(None).cast("double").alias("lowest"),
        )
        return F.aggregate(
            F.transform(symbols, lambda _, i: i), initial_state, slide_window
        )["lowest"]

    symbols = F.transform(
        F.split(candidate, ""), lambda c: F.instr(F.lit(_ALPHABET), c)
    )
    return math.log2(window) - bind_once(symbols, find_min_window_sum) / window


def _increment_count(counts: Column, index: Column, delta: int) -> Column:
    """Add ``delta`` to the count at ``index``. A null index leaves the counts unchanged."""
    return bind_once(
        index,
        lambda k: F.transform(
            counts, lambda c, i: F.when(i == k, c + delta).otherwise(c)
        ),
    )


def _build_span(
    match: Column, rank: int, kind: str, length: Column, bits: Column
) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        F.lit(kind).alias("kind"),
        match["end"].alias("end"),
        (match["end"] - length).alias("secret_start"),
        bits.cast("double").alias("bits"),
    )


def _find_signature_spans(text: Column, rank: int, signature: Signature) -> Column:
    def match_to_span(match: Column) -> Column:
        length = F.length(
            F.regexp_extract(match["value"], signature.pattern, signature.group)
        )
        return _build_span(match, rank, signature.kind, length, F.lit(None))

    spans = F.transform(find_matches(text, signature.pattern), match_to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["secret_start"] >= signature.min_length
    )


def _find_entropy_spans(
    text: Column, allow_list: Sequence[str], classes: Sequence[CharacterClass]
) -> Column:
    def match_to_span(match: Column) -> Column:
        value = match["value"]
        is_allowed = F.array_contains(
            F.array(F.lit(False), *map(value.rlike, allow_list)), True
        )
        thresholds = [
            F.when(value.rlike(char_class.pattern), char_class.min_bits)
            for char_class in classes
        ]

        def check_entropy(min_bits: Column) -> Column:
            def apply_threshold(bits: Column) -> Column:
                span = _build_span(
                    match, len(SIGNATURES), ENTROPY_KIND, F.length(value), bits
                )
                return F.when(bits >= min_bits, span)

            return F.when(
                min_bits.isNotNull() & ~is_allowed,
                bind_once(peak_entropy(value), apply_threshold),
            )

        return bind_once(
            F.coalesce(*thresholds, F.lit(None).cast("double")), check_entropy
        )

    return F.array_compact(
        F.transform(find_matches(text, _CANDIDATE_PATTERN), match_to_span)
    )
