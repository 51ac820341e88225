"""SentencePiece tokenization: sampling distinct segmentations and decoding piece IDs."""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Iterator, Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gaugeflow.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    raw_bytes,
    iter_slices,
    to_struct_array,
)
from gaugeflow.llm.columns import text_or_empty
from gaugeflow.llm.lattice import PieceTrie, LatticeCache
from gaugeflow.llm.path_search import sample_paths

DEFAULT_MODEL = "piece_bpe_32k.model"
N_SAMPLES = 2
# The path search uses over 100 bytes of memory per byte of input text.
_BYTES_PER_CHUNK = 1 << 17
_SAMPLES_TYPE = (
    "array<struct<piece_ids: array<int>, log_prob: double, log_inclusion: double>>"
)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with byte fallback.

    The vocabulary is serialized with the tasks, so executors do not need the model file. Text is
    not normalized, so encoding and decoding round-trip exactly.
    """

    surfaces: pa.BinaryArray
    trie: PieceTrie
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``.

        Unigram model scores are already log-probabilities. BPE models only provide ranks, which
        are converted to probabilities using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        surfaces = []
        normal_ids = []
        byte_pieces = np.full(256, -1, np.int32)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_pieces[surfaces[i][0]] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace("▁", " ").encode())
                normal_ids.append(i)
        if byte_pieces.min() < 0 or any(
            b" " in surfaces[i].lstrip(b" ") for i in normal_ids
        ):
            raise ValueError(
                f"{path} needs byte fallback, and no piece that spans two words"
            )

        log_probs = np.zeros(len(model))
        log_probs[normal_ids] = model.get_score(normal_ids)
        if np.array_equal(log_probs, np.rint(log_probs)):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            log_probs[normal_ids] = np.log(weights / weights.sum())
        trie = PieceTrie(*_build_trie(surfaces, normal_ids), byte_pieces, log_probs)
        prefix = " " if model.encode("a", out_type=str)[0].startswith("▁") else ""
        return cls(pa.array(surfaces, pa.binary()), trie, prefix)

    def sample(
        self,
        text: Column | str,
        key: Column | str,
        n_samples: int = N_SAMPLES,
        seed: int = 0,
    ) -> Column:
        """Sample segmentations of the full text without replacement, as an array of structs.

        ``piece_ids`` is the segmentation, ``log_prob`` is its log-probability over all
        segmentations of the text, and ``log_inclusion`` is its log inclusion probability. Use
        ``exp(log_prob - log_inclusion)`` as the importance weight for unbiased estimates. All
        logarithms are natural.

        Sampling is deterministic given ``text``, ``key`` and ``seed``, so task retries and
        duplicate rows produce the same samples. A null key is valid. If a text has fewer than
        ``n_samples`` segmentations, all are returned. Null or empty text yields a single empty
        segmentation.
        """
        if n_samples < 1:
            raise ValueError("n_samples must be at least 1")
        trie = self.trie

        def sample_batches(
            batches: Iterator[Tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            lattice_cache = LatticeCache(trie)
            for texts, seeds in batches:
                rows, sizes = to_struct_array(text=texts, seed=seeds), pc.binary_length(
                    texts
                )
                yield pa.concat_arrays(
                    sample_paths(
                        chunk.field(0),
                        chunk.field(1).to_numpy(),
                        lattice_cache,
                        n_samples,
                    )
                    for chunk in iter_slices(rows, sizes, _BYTES_PER_CHUNK)
                )
            pa.default_memory_pool().release_unused()

        sample_udf = F.arrow_udf(sample_batches, _SAMPLES_TYPE)
        prefixed = text_or_empty(
            F.concat(F.lit(self.prefix), F.nullif(text, F.lit("")))
        )
        return sample_udf(prefixed, F.xxhash64(key, F.lit(seed)))

    def decode(self, piece_ids: Column | str) -> Column:
        """Decode an array of piece IDs to text. A null array decodes to null.

        Control pieces, null elements and out-of-vocabulary IDs are skipped. Byte pieces that form
        invalid UTF-8 are replaced with U+FFFD.
        """
        surfaces, prefix = self.surfaces, self.prefix

        def decode_chunk(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces)))
            data, lengths = raw_bytes(surfaces.take(valid_ids))
            row_offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            texts = to_binary_array(data, lengths_to_offsets(lengths)[row_offsets])
            unprefixed = pc.binary_replace_slice(texts, 0, len(prefix), "")
            texts = pc.if_else(pc.starts_with(texts, prefix), unprefixed, texts)
            return pc.if_else(id_lists.is_valid(), texts, None)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                map(decode_chunk, iter_slices(id_lists, id_lists.value_lengths()))
            )

        return F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")(piece_ids).cast("string")
        )


def _build_trie(
    surfaces: list[bytes], piece_ids: list[int]
) -> tuple[pd.Index, np.ndarray]:
    children: dict[int, int] = {}
    terminal_nodes = []
    for piece_id in piece_ids:
        node = 0
        for byte in surfaces[piece_id]:
            node = children.setdefault(256 * node + byte, len(children) + 1)
        terminal_nodes.append(node)
    node_to_piece = np.full(len(children) + 1, -1, np.int32)
    node_to_piece[terminal_nodes] = piece_ids
    return pd.Index(list(children)), node_to_piece
