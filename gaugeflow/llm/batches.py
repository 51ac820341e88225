"""Working on Arrow batches of texts inside tasks, in slices of bounded size."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.llm.columns import text_or_empty

# Working arrays take some tens of bytes per byte of text. A longer text is a slice by itself.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048


def iter_slices(
    rows: pa.Array,
    sizes: pa.Array,
    max_size: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.Array]:
    """Cut ``rows`` into consecutive parts whose ``sizes`` add up to at most ``max_size``."""
    bounds = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(rows):
        fitting = np.searchsorted(bounds, bounds[start] + max_size, "right") - 1 - start
        length = int(np.clip(fitting, 1, max_rows))
        yield rows.slice(start, length)
        start += length


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The column ``text`` of a partition, in slices."""
    for batch in batches:
        yield from iter_slices(batch["text"], pc.binary_length(batch["text"]))


def map_text_batches(
    text: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``compute``, which gives a value per text, to slices of a column. Null is empty."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = iter_slices(texts, pc.binary_length(texts), max_rows=max_rows)
        return pa.concat_arrays([compute(part) for part in parts])

    return F.arrow_udf(apply, return_type)(text_or_empty(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for every pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip equally long arrays into named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, without a copy, and the length of each."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The parts of ``data`` between consecutive offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_histograms(data: np.ndarray, owner: np.ndarray, n_owners: int) -> np.ndarray:
    """How often each owner has each of the 256 byte values."""
    return np.bincount(owner * 256 + data, minlength=n_owners * 256).reshape(
        n_owners, 256
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return (bits ^ bits >> 31).view(np.int64)


class TokenizedTexts(NamedTuple):
    """The words of some texts in order, each as an index into ``distinct``."""

    distinct: pa.Array
    ids: np.ndarray
    text_no: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    ids = coded.indices.to_numpy()
    is_word = (pc.binary_length(coded.dictionary).to_numpy() > 0)[ids]
    text_no = segment_ids(pieces.value_lengths().to_numpy())[is_word]
    per_text = np.bincount(text_no, minlength=len(texts))
    return TokenizedTexts(coded.dictionary, ids[is_word], text_no, per_text)


def build_case_fold_table(categories: str) -> np.ndarray:
    """Maps 16-bit code points to lower case if their major category is listed, else to 0."""
    characters = map(chr, range(1 << 16))
    folded = [
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in categories)
        for c in characters
    ]
    return np.array(folded, np.uint16)


def fold_code_points(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The folded code points of all texts, each between two zeros, and how many each then has."""
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    points = np.frombuffer(
        str(raw_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    folded = np.where(points < len(table), table.take(points, mode="clip"), points)
    return folded, pc.utf8_length(padded).to_numpy()
