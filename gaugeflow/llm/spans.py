"""Locate and mask regex matches in text using only built-in Spark functions.

Spans are zero-based, end-exclusive code point offsets. Runtime is close to linear in the text
length regardless of the number of matches, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import bind_once, prefix_scan, text_or_empty

_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as ``start, end, value, before, after`` structs.

    ``before`` and ``after`` hold up to ``context_chars`` characters on either side and may include
    other matches. ``pattern`` must not match the empty string.
    """

    def build_matches(
        values: Column, gaps: Column, utf32_text: Column | None = None
    ) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            start = end - F.length(values[i])
            before = after = F.lit("")
            if context_chars:
                before = _slice_utf32(
                    utf32_text, F.greatest(start - context_chars, F.lit(0)), start
                )
                after = _slice_utf32(utf32_text, end, end + context_chars)
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                before.alias("before"),
                after.alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas), build_match)

    def locate_matches(values: Column) -> Column:
        def locate_from_gaps(gaps: Column) -> Column:
            if not context_chars:
                return build_matches(values, gaps)
            return bind_once(
                F.encode(text, "UTF-32"),
                lambda utf32_text: build_matches(values, gaps, utf32_text),
            )

        matches = bind_once(F.split(text, pattern), locate_from_gaps)
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def mask_spans(
    df: DataFrame, text_col: str, spans: Column, mask_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace each span in ``text_col`` with the result of ``mask_fn`` for its kind.

    Overlapping spans share one mask. Null texts and texts without spans are left unchanged.
    """

    def build_masked_text(
        sorted_spans: Column, running_max_end: Column, utf32_text: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(running_max_end, i - 1))
            starts_new_mask = span["start"] >= prev_end
            unmasked_text = _slice_utf32(utf32_text, prev_end, span["start"])
            return F.when(
                starts_new_mask, F.concat(unmasked_text, mask_fn(span["kind"]))
            )

        suffix = _slice_utf32(
            utf32_text,
            F.element_at(running_max_end, -1),
            F.shiftright(F.length(utf32_text), 2),
        )
        return F.concat_ws("", F.transform(sorted_spans, build_segment), suffix)

    def apply_masks(sorted_spans: Column) -> Column:
        bindings = F.struct(
            prefix_scan(sorted_spans["end"], F.greatest).alias("reach"),
            F.encode(text_or_empty(text_col), "UTF-32").alias("wide"),
        )
        masked_text = bind_once(
            bindings, lambda b: build_masked_text(sorted_spans, b["reach"], b["wide"])
        )
        return F.coalesce(F.when(F.size(sorted_spans) > 0, masked_text), text_col)

    sortable_spans = F.transform(
        spans,
        lambda s: F.struct(*[s[name].alias(name) for name in ("start", "end", "kind")]),
    )
    # Spark cannot plan a Python UDF whose argument contains nested lambdas. The generator stops
    # the optimizer from collapsing these lambdas into the next operator.
    return df.withColumn(
        text_col,
        F.explode(F.transform(F.array(F.sort_array(sortable_spans)), apply_masks)),
    )


def _slice_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Return a substring of UTF-32 text. The fixed-width encoding avoids a scan from the start."""
    slice_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(_UTF32_BOM), slice_bytes), "UTF-32")
