"""Score documents with a neural language model trained on the corpus itself.

Texts are tokenized into ASCII-lowercased words followed by an end-of-text token. The network
predicts the most frequent tokens and one shared symbol for all rare tokens. That symbol's
probability is split among the rare tokens by their counts, which are kept in a DataFrame that can
grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    split_words,
    to_struct_array,
    iter_text_slices,
)
from gaugeflow.llm.columns import text_or_empty
from gaugeflow.llm.fitting import hash_uniform, coalesce_small_partitions, sum_matrices
from gaugeflow.llm.log_bilinear import LogBilinear
from gaugeflow.session import checkpoint_dataframe

SMOOTHING = 0.1
# Words never contain whitespace, so these end-of-text and rare-token markers cannot collide.
_END, _RARE = "\n", " "
# Longer tokens are treated as rare, which bounds the size of the vocabulary sent to tasks.
_MAX_TOKEN_BYTES = 64
_TOKENS_PER_REPLICA = 5_000_000


@dataclass(frozen=True)
class _Vocabulary:
    """Symbol table: 0 for rare tokens, 1 for end-of-text, then words by descending count."""

    tokens: pa.Array
    counts: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the tokenized words and their symbol IDs, with end-of-text after each text."""
        words = split_words(pc.ascii_lower(texts))
        word_to_symbol = (
            pc.index_in(words.distinct, self.tokens).fill_null(0).to_numpy()
        )
        symbols = np.insert(
            word_to_symbol[words.ids], np.cumsum(words.per_text), 1
        ).astype(np.int64)
        return words, symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its per-token counts and total (N) and distinct (V) token counts."""

    network: LogBilinear
    vocabulary: _Vocabulary
    counts: DataFrame
    n_tokens: int
    n_distinct: int

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for rows of ``doc_id, text``.

        ``score`` is the log10 probability of the whole text. ``base_score`` is the same under the
        unigram model (c + 0.1) / (N + 0.1 (V + 1)). Both models normalise over the V training
        tokens and one unseen token. ``n_known`` counts the tokens that were seen in training.

        A null or empty text is scored as a single end-of-text token. Rows are deduplicated on ID
        and text, and null IDs are kept. Other columns are ignored, and empty input gives empty
        output. Frequent tokens are scored map-side, so only rare tokens are shuffled for the join
        with their counts.
        """
        exploded_df = documents_df.select(
            "doc_id",
            F.hash("text").alias("text_hash"),
            self._network_scores().alias("s"),
        ).select("doc_id", "text_hash", "s.sums", F.posexplode_outer("s.rare"))
        # Keep sums only on each text's first row. Texts without rare tokens get a placeholder join
        # key that never matches.
        exploded_df = exploded_df.selectExpr(
            "doc_id",
            "text_hash",
            "nvl(col.token, concat_ws(' ', '', doc_id, '')) AS token",
            "nvl(col.times, 0) AS times",
            "if(pos > 0, NULL, sums) AS sums",
        )
        term_freq = F.col("times")
        corpus_freq = F.zeroifnull("count")
        n_copies = F.count("sums")
        totals_df = (
            exploded_df.join(self.counts, "token", "left")
            .groupBy("doc_id", "text_hash")
            .agg(
                *[
                    F.max(f"sums.{n}").alias(n)
                    for n in ("n_tokens", "n_rare", "counts", "net")
                ],
                (F.sum(term_freq * F.log10(corpus_freq + SMOOTHING)) / n_copies).alias(
                    "rare"
                ),
                (F.sum(term_freq * (corpus_freq == 0).cast("int")) / n_copies).alias(
                    "n_unseen"
                ),
            )
        )
        total_mass = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        rare_mass = total_mass * float(self.network.shares[0])
        rare_log_sum = F.col("rare")
        n_tokens = F.col("n_tokens")
        n_unseen = F.col("n_unseen").cast("bigint") + int(not self.n_tokens)
        return totals_df.select(
            "doc_id",
            n_tokens,
            (n_tokens - n_unseen).alias("n_known"),
            (F.col("counts") + rare_log_sum - n_tokens * math.log10(total_mass)).alias(
                "base_score"
            ),
            (
                F.col("net") + rare_log_sum - F.col("n_rare") * math.log10(rare_mass)
            ).alias("score"),
        )

    def _network_scores(self) -> Column:
        """Return a struct column of each text's partial sums and rare-token frequencies."""
        network = self.network
        vocabulary = self.vocabulary
        log_counts = np.log10(vocabulary.counts + SMOOTHING)
        log_counts[0] = 0

        def score_batch(texts: pa.Array) -> pa.Array:
            words, symbols = vocabulary.encode(texts)
            log_probs = network.log_probs(symbols, words.per_text + 1)
            text_starts = lengths_to_offsets(words.per_text + 1)[:-1]
            is_rare = symbols[symbols != 1] == 0
            n_ids = max(len(words.distinct), 1)
            pair_keys = words.text_no[is_rare] * n_ids + words.ids[is_rare]
            pair_keys, term_freqs = np.unique(pair_keys, return_counts=True)
            rare_tokens = to_struct_array(
                token=words.distinct.take(pair_keys % n_ids), times=term_freqs
            )
            sums = to_struct_array(
                n_tokens=words.per_text + 1,
                n_rare=np.bincount(words.text_no[is_rare], minlength=len(texts)),
                counts=np.add.reduceat(log_counts[symbols], text_starts),
                net=np.add.reduceat(log_probs, text_starts) / math.log(10),
            )
            n_distinct_rare = np.bincount(pair_keys // n_ids, minlength=len(texts))
            return to_struct_array(
                sums=sums, rare=to_list_array(rare_tokens, n_distinct_rare)
            )

        return map_text_batches(
            "text",
            score_batch,
            "sums struct<n_tokens: bigint, n_rare: bigint, counts: double, net: double>, "
            "rare array<struct<token: string, times: bigint>>",
        )


def fit_language_model(
    documents_df: DataFrame,
    n_symbols: int = 16_384,
    n_previous: int = 4,
    width: int = 16,
    phases: Sequence[float] = (0.1, 1.0),
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in the ``text`` column and train the network on them for one epoch.

    Each partition trains its own replica, and the replicas are averaged, weighted by token count.
    ``phases`` are the cumulative corpus fractions at which averaging happens; a short first phase
    gives the replicas a shared warm start. Duplicate rows are counted every time they occur, and
    null text is treated as empty. If the input is empty, every token is unseen.
    """
    texts_df = documents_df.select(text_or_empty("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_tokens, "token string, count bigint"
    ).filter("count > 0")
    counts_df = checkpoint_dataframe(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct, n_texts = counts_df.selectExpr(
        "nvl(sum(count), 0)", "count(*)", r"nvl(max(if(token = '\n', count, 0)), 0)"
    ).first()
    top_tokens = (
        counts_df.filter(
            (F.col("token") != _END) & (F.octet_length("token") <= _MAX_TOKEN_BYTES)
        )
        .filter("count > 1")
        .orderBy(F.desc("count"), "token")
        .limit(n_symbols - 2)
        .toArrow()
    )
    symbol_counts = np.concatenate([[0, n_texts], top_tokens["count"].to_numpy()])
    symbol_counts[0] = n_tokens - symbol_counts.sum()
    vocabulary = _Vocabulary(
        pa.array([_RARE, _END, *top_tokens["token"].to_pylist()]), symbol_counts
    )

    smoothed_counts = symbol_counts + SMOOTHING
    smoothed_counts[0] += SMOOTHING * max(n_distinct - len(top_tokens) - 1, 0)
    network = LogBilinear.untrained(
        smoothed_counts / smoothed_counts.sum(), n_previous, width, seed
    )
    for phase, (low, high) in enumerate(zip([0, *phases], phases, strict=False)):
        phase_df = texts_df.filter(
            (hash_uniform("text") >= low) & (hash_uniform("text") < high)
        )
        phase_df = coalesce_small_partitions(
            phase_df, int((high - low) * n_tokens / _TOKENS_PER_REPLICA)
        )
        network = _train_and_average(phase_df, network, vocabulary, [seed, phase])
    return LanguageModel(network, vocabulary, counts_df, n_tokens, n_distinct)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_slices(batches):
        words = split_words(pc.ascii_lower(texts))
        counts = np.bincount(words.ids, minlength=len(words.distinct))
        tokens = pa.concat_arrays([words.distinct, pa.array([_END], texts.type)])
        yield pa.record_batch({"token": tokens, "count": np.append(counts, len(texts))})


def _train_and_average(
    texts_df: DataFrame, network: LogBilinear, vocabulary: _Vocabulary, seed: list[int]
) -> LogBilinear:
    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        replica, n_tokens = network, 0
        for texts in iter_text_slices(batches):
            words, symbols = vocabulary.encode(texts)
            replica = replica.trained(symbols, words.per_text + 1, rng)
            n_tokens += len(symbols)
        yield n_tokens * np.column_stack([replica.table, np.ones(len(replica.table))])

    n_rows, n_columns = network.table.shape
    weighted_sums = sum_matrices(texts_df, train_replica, (n_rows, n_columns + 1))
    if not weighted_sums.any():
        return network
    return replace(
        network,
        table=(weighted_sums[:, :-1] / weighted_sums[:, -1:]).astype(np.float32),
    )
