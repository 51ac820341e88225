"""Detect test set contamination in training documents with rare n-gram seeds and local alignment.

Text is tokenized case-insensitively into runs of letters and digits, or single ideographs and kana.
The corpus is scanned twice and never shuffled; only the passages around seed hits leave their task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.alignment import MATCH_SCORE, alignment_score
from gaugeflow.llm.batches import (
    fold_code_points,
    build_case_fold_table,
    to_list_array,
    mix64,
    lengths_to_offsets,
    map_text_batches,
    segment_ids,
    concat_ranges,
    to_struct_array,
    iter_text_slices,
)
from gaugeflow.llm.bloom import BloomFilter
from gaugeflow.llm.columns import document_key, text_or_empty
from gaugeflow.llm.fitting import sum_matrices
from gaugeflow.operators.skew import salted_join, anti_join_keys
from gaugeflow.session import checkpoint_dataframe

# Longer items are split into overlapping chunks to bound the cost of a single alignment.
CHUNK_WORDS = 128
_CHUNK_STRIDE = 96
# Padding for insertions, which can extend a match beyond the range its outermost seeds imply.
_SLACK_WORDS = 32
_TILE_WORDS = 256
_WORD_HASH_BUCKETS = 1 << 16
# Smoothing term added to the corpus size, so words do not look common just because it is tiny.
_PRIOR_WORDS = 100_000
_UNSPACED_SCRIPT_RANGE = (0x3040, 0x9FFF)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for selecting seed n-grams and classifying alignments as leaks.

    An n-gram has either ``seed_words`` words or two, and may skip one word between any two of them,
    in the item or in the document. Every leak therefore shares n-grams with its item, and is
    detected only if one of them is a seed.

    An n-gram is rare if the product of its words' corpus frequencies is at most ``max_chance``. Its
    observed frequency, in the corpus or among the items, is ignored because using it would hide the
    most heavily leaked items. The ``min_seeds`` rarest n-grams of an item's unshared text, and of
    each passage it shares, are always seeds, so no verbatim copy is missed.

    An alignment scores +1 per matching word and -1/2 per substitution, insertion or deletion. It is
    a leak if the score reaches ``sure_words``, or reaches both ``min_similarity`` of the item's
    length and ``min_words``. Items shorter than ``min_words`` must match in full.

    A run of words shared by more than ``max_sharing`` distinct items is aligned once for all of
    them, and counts as a leak under the same thresholds. The exception is a template, such as an
    instruction before each question: a shared run shorter than both ``template_words`` and
    ``min_similarity`` of the item. A template match is a leak only if ``seed_words`` of the item's
    other words also align.
    """

    seed_words: int = 3
    max_chance: float = 1e-9
    max_sharing: int = 16
    min_seeds: int = 4
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    template_words: int = 26

    def similar_from(self, n_words: Column) -> Column:
        """Return the minimum score that meets the similarity threshold for this item length."""
        return F.least(
            F.greatest(self.min_similarity * n_words, F.lit(self.min_words)), n_words
        )

    def leak_from(self, n_words: Column) -> Column:
        """Return the minimum score that counts as a leak for this item length."""
        return F.least(self.similar_from(n_words), F.lit(self.sure_words))


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_broadcast: int = 500_000,
) -> DataFrame:
    """Return ``doc_id, item_id, aligned_words, similarity`` for each item found in a document.

    ``documents`` needs ``doc_id, text`` and ``items`` needs ``item_id, text``; other columns are
    ignored. Both may be of any size: tables are counted before joining, and one larger than
    ``max_broadcast`` narrow rows uses a shuffle join with skewed keys salted.

    ``similarity`` is 1 for a verbatim copy. Each id pair, including null ids, appears once with its
    highest scores, regardless of duplicate rows or passages. Null texts and texts with fewer than
    ``seed_words`` words never match, and an empty input yields an empty result.
    """
    hasher = _NgramHasher(build_case_fold_table("LMN"), rule.seed_words)
    item_chunks = checkpoint_dataframe(
        _chunk_items(items, hasher, _compute_word_log_probs(documents, hasher))
    )
    chunks = checkpoint_dataframe(_deduplicate_chunks(item_chunks, rule))
    seeds = checkpoint_dataframe(_select_rare_seeds(chunks, rule))
    candidates = checkpoint_dataframe(
        _find_candidate_passages(
            documents, BloomFilter.of(seeds.select("seed")), hasher
        )
    )
    # Passages are keyed by content hash, so one that occurs in many documents is aligned only once.
    passages = checkpoint_dataframe(
        candidates.drop("doc_id").dropDuplicates(["passage"])
    )

    search = _LeakSearch(passages, chunks, rule, max_broadcast)
    leaks = search.meet(
        search.leaks(seeds), item_chunks.select("part", "item_id"), "part"
    )
    return (
        search.meet(candidates.select("doc_id", "passage"), leaks, "passage")
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("aligned_words").alias("aligned_words"),
            F.max(F.col("aligned_words") / F.col("n_words")).alias("similarity"),
        )
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` finds an item, preserving all columns."""
    keyed_docs = documents.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    leaks = find_leaks(
        keyed_docs.select(F.col("key").alias("doc_id"), "row.text"), items, rule
    )
    contaminated_keys = checkpoint_dataframe(
        leaks.select(F.col("doc_id").alias("key")).distinct()
    )
    return anti_join_keys(keyed_docs, contaminated_keys, "key", "row.text").select(
        "row.*"
    )


@dataclass(frozen=True)
class _LeakSearch:
    """Aligns candidate passages with the item chunks (``parts``) whose seeds they contain."""

    passages: DataFrame
    parts: DataFrame
    rule: LeakRule
    max_broadcast: int

    def meet(
        self, left: DataFrame, right: DataFrame, join_key: str, row_weight: int = 1
    ) -> DataFrame:
        if right.count() * row_weight <= self.max_broadcast:
            return left.join(F.broadcast(right), join_key)
        return salted_join(
            checkpoint_dataframe(left), right, join_key, left.columns[0], how="inner"
        )

    def leaks(self, seeds: DataFrame) -> DataFrame:
        """Return ``passage, part, n_words, aligned_words``; use the maximum if a pair repeats."""
        unshared_seeds = seeds.filter(F.isnull("run"))
        shared_seeds = seeds.filter(F.isnotnull("run"))
        chunk_positions = self._placed(
            unshared_seeds.select("seed", "part", "offset"), "part"
        )
        if shared_seeds.isEmpty():
            return self._part_leaks(chunk_positions)

        run_chunks = checkpoint_dataframe(
            shared_seeds.select("part", "run", "start", "length")
            .distinct()
            .join(self.parts.select("part", "words", "template"), "part")
        )
        run_seeds = shared_seeds.selectExpr(
            "seed", "run", "offset - start AS offset"
        ).distinct()
        run_positions = checkpoint_dataframe(
            self._in_context(self._placed(run_seeds, "run"), "run")
        )
        chunk_positions = chunk_positions.unionByName(
            self._placed_beyond_runs(run_positions, run_chunks)
        )
        return self._part_leaks(chunk_positions).unionByName(
            self._run_leaks(run_positions, run_chunks)
        )

    def _placed(self, seeds: DataFrame, id_col: str) -> DataFrame:
        """Return the start position of the chunk or run that each seed hit implies in a passage."""
        hits = self.meet(
            self.passages.select("passage", F.inline("hits")), seeds, "seed"
        )
        return hits.selectExpr(
            "passage", id_col, "at - offset AS low", "at - offset AS high"
        )

    def _in_context(self, positions: DataFrame, id_col: str) -> DataFrame:
        return (
            positions.groupBy("passage", id_col)
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .join(self.passages.select("passage", "context"), "passage")
        )

    def _placed_beyond_runs(
        self, run_positions: DataFrame, run_chunks: DataFrame
    ) -> DataFrame:
        """Return start positions for the chunks that may score higher than their shared run.

        Extending an alignment to the next matching word raises the score only if it skips at most
        one word on either side. A chunk therefore scores the same as its run unless such a
        skip-bigram outside the run also matches.
        """
        run_bounds = F.col("start"), F.col("start") + F.col("length")
        chunk_bigrams = run_chunks.select(
            "part",
            "start",
            F.explode(_skip_bigram_hashes("words", *run_bounds)).alias("link"),
        )
        passage_bigrams = run_positions.select(
            "passage",
            "low",
            "high",
            F.explode(_skip_bigram_hashes("context")).alias("link"),
        )
        matches = self.meet(
            passage_bigrams, checkpoint_dataframe(chunk_bigrams), "link"
        )
        return matches.selectExpr(
            "passage", "part", "low - start AS low", "high - start AS high"
        )

    def _run_leaks(self, run_positions: DataFrame, run_chunks: DataFrame) -> DataFrame:
        """Align each shared run once and propagate its score to the chunks that contain it."""
        score = F.col("aligned_words")
        n_words = F.col("n_words")
        run_chunks = run_chunks.filter(F.isnull("template")).withColumn(
            "n_words", F.size("words")
        )
        runs = run_chunks.groupBy("run").agg(
            F.first(F.slice("words", F.col("start") + 1, "length")).alias("words"),
            F.min(self.rule.leak_from(n_words)).alias("needed"),
        )
        alignments = self.meet(run_positions, runs, "run", CHUNK_WORDS // 4).select(
            "passage",
            "run",
            "needed",
            _score_alignment(F.col("words")).alias("aligned_words"),
        )
        leaked_runs = checkpoint_dataframe(alignments).filter(score >= F.col("needed"))
        return (
            self.meet(leaked_runs, run_chunks.select("run", "part", "n_words"), "run")
            .filter(score >= self.rule.leak_from(n_words))
            .select("passage", "part", "n_words", "aligned_words")
        )

    def _part_leaks(self, positions: DataFrame) -> DataFrame:
        """Align whole chunks and return the leaks, excluding template-only matches."""
        rule = self.rule
        score = F.col("aligned_words")
        n_words = F.col("n_words")

        def mask_template(word: Column, i: Column) -> Column:
            in_template = (i - F.col("template.start")).between(
                0, F.col("template.length") - 1
            )
            return F.when(in_template, 0).otherwise(word)

        has_template = F.isnotnull("template")
        masked_words = F.when(
            has_template, F.transform("words", mask_template)
        ).otherwise(F.array())
        chunks = self.parts.select("part", "words", "template")
        pairs = self.meet(
            self._in_context(positions, "part"), chunks, "part", CHUNK_WORDS // 4
        )
        alignments = pairs.select(
            "passage",
            "part",
            F.size("words").alias("n_words"),
            _score_alignment(F.col("words")).alias("aligned_words"),
            (has_template & (_score_alignment(masked_words) < rule.seed_words)).alias(
                "only_template"
            ),
        )
        threshold = F.when(F.col("only_template"), rule.similar_from(n_words))
        is_leak = score >= threshold.otherwise(rule.leak_from(n_words))
        return checkpoint_dataframe(alignments).filter(is_leak).drop("only_template")


def _score_alignment(words: Column) -> Column:
    """Score ``words`` against ``context``, given a start position between ``low`` and ``high``."""
    start = F.greatest(F.col("low") - _SLACK_WORDS, F.lit(0))
    length = F.greatest(F.col("high") + _SLACK_WORDS - start + F.size(words), F.lit(0))
    return alignment_score(words, F.slice("context", start + 1, length)) / MATCH_SCORE


def _skip_bigram_hashes(
    words_col: str, exclude_start: Column | int = 0, exclude_end: Column | int = 0
) -> Column:
    """Hash ``run`` with each bigram that skips at most one word, except in the excluded range."""
    words = F.col(words_col)

    def hash_bigrams(distance: int) -> Column:
        def hash_bigram(word: Column, i: Column) -> Column:
            is_included = (i + distance < F.size(words)) & (
                (i < exclude_start) | (i + distance >= exclude_end)
            )
            return F.when(is_included, F.xxhash64("run", word, words[i + distance]))

        return F.transform(words, hash_bigram)

    return F.array_compact(F.array_union(hash_bigrams(1), hash_bigrams(2)))


@dataclass(frozen=True)
class _NgramHasher:
    table: np.ndarray
    seed_words: int

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per word, and the offsets that delimit each text's words."""
        code_points, lengths = fold_code_points(texts, self.table)
        is_letter = code_points > 0
        is_joinable = is_letter & (
            (code_points < _UNSPACED_SCRIPT_RANGE[0])
            | (code_points > _UNSPACED_SCRIPT_RANGE[1])
        )
        word_starts = (
            np.flatnonzero(is_letter[1:] & ~(is_joinable[1:] & is_joinable[:-1])) + 1
        )
        segment_lengths = np.diff(word_starts, prepend=0, append=len(code_points))
        position_weights = mix64(np.arange(1, segment_lengths.max() + 1))
        terms = (
            code_points
            * position_weights[
                concat_ranges(np.zeros_like(segment_lengths), segment_lengths)
            ]
        )
        return mix64(np.add.reduceat(terms, word_starts)), np.searchsorted(
            word_starts, lengths_to_offsets(lengths)
        )

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The skip-gram patterns, each as word offsets relative to the first word."""
        sizes = sorted({min(2, self.seed_words), self.seed_words})
        step_patterns = [
            steps for size in sizes for steps in product((1, 2), repeat=size - 1)
        ]
        return [tuple(accumulate(steps, initial=0)) for steps in step_patterns]

    def grams(self, words: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Hash the n-gram starting at each word. Hashes that overrun a text's end are invalid.

        The same words hash equally in any shape, so n-grams match across insertions and deletions.
        """
        hashes = words
        for offset in shape[1:]:
            hashes = mix64(hashes) + np.roll(words, -offset)
        return hashes


def _compute_word_log_probs(documents: DataFrame, hasher: _NgramHasher) -> np.ndarray:
    """Return each word's log probability in the corpus, indexed by the low bits of its hash.

    Bucket collisions slightly overestimate word frequencies, which at worst loses a seed.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for texts in iter_text_slices(batches):
            yield np.bincount(
                hasher.words(texts)[0] & _WORD_HASH_BUCKETS - 1,
                minlength=_WORD_HASH_BUCKETS,
            )

    texts = documents.select(text_or_empty("text").alias("text"))
    (counts,) = sum_matrices(texts, count_words, (1, _WORD_HASH_BUCKETS))
    return np.log((counts + 1) / (counts.sum() + _PRIOR_WORDS))


def _chunk_items(
    items: DataFrame, hasher: _NgramHasher, word_log_probs: np.ndarray
) -> DataFrame:
    """Return ``item_id, text_hash, words, grams, part`` per chunk; ``part`` hashes its words."""

    def split_into_chunks(texts: pa.Array) -> pa.Array:
        words, text_offsets = hasher.words(texts)
        log_probs = word_log_probs[words & _WORD_HASH_BUCKETS - 1]
        shapes = hasher.shapes
        ngram_log_probs = np.stack(
            [sum(np.roll(log_probs, -offset) for offset in shape) for shape in shapes]
        )
        ngram_hashes = np.stack([hasher.grams(words, shape) for shape in shapes])
        sizes, spans = np.array(
            [(len(shape), shape[-1] + 1) for shape in shapes], np.int32
        ).T
        lengths = np.diff(text_offsets)
        excess = np.maximum(lengths - CHUNK_WORDS, 0)
        n_chunks = (1 + np.ceil(excess / _CHUNK_STRIDE).astype(int)) * (
            lengths >= hasher.seed_words
        )
        item_idx = segment_ids(n_chunks)
        chunk_in_item = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = text_offsets[item_idx] + np.minimum(
            chunk_in_item * _CHUNK_STRIDE, excess[item_idx]
        )
        n_words = (lengths - excess)[item_idx]
        word_idx = concat_ranges(starts, n_words)
        chunk_idx = segment_ids(n_words)
        word_offsets = (word_idx - starts[chunk_idx]).astype(np.int32)
        ngram_starts, shape_idx = np.nonzero(
            spans <= (n_words[chunk_idx] - word_offsets)[:, None]
        )
        ngrams = to_struct_array(
            offset=word_offsets[ngram_starts],
            size=sizes[shape_idx],
            span=spans[shape_idx],
            seed=ngram_hashes[shape_idx, word_idx[ngram_starts]],
            log_chance=ngram_log_probs[shape_idx, word_idx[ngram_starts]],
        )
        n_ngrams = np.bincount(chunk_idx[ngram_starts], minlength=len(starts))
        return to_list_array(
            to_struct_array(
                words=to_list_array(words[word_idx], n_words),
                grams=to_list_array(ngrams, n_ngrams),
            ),
            n_chunks,
        )

    ngram_schema = (
        "struct<offset: int, size: int, span: int, seed: bigint, log_chance: double>"
    )
    chunks_schema = f"array<struct<words: array<bigint>, grams: array<{ngram_schema}>>>"
    text_hash = F.xxhash64("text").alias("text_hash")
    chunks = items.select(
        "item_id",
        text_hash,
        F.inline(map_text_batches("text", split_into_chunks, chunks_schema)),
    )
    return chunks.withColumn("part", F.xxhash64("words"))


def _deduplicate_chunks(item_chunks: DataFrame, rule: LeakRule) -> DataFrame:
    """Return ``part, words, grams, runs, template`` for each distinct chunk.

    ``runs`` lists the ``start, length`` of each run of words shared by many items, and ``template``
    is the run that qualifies as a template, if any.
    """
    is_contiguous = (F.col("size") == rule.seed_words) & (
        F.col("span") == rule.seed_words
    )
    shared_ngrams = (
        item_chunks.select("text_hash", F.inline("grams"))
        .filter(is_contiguous)
        .groupBy("seed")
        .agg(F.count_distinct("text_hash").alias("n_items"))
        .filter(F.col("n_items") > rule.max_sharing)
    )
    chunks = checkpoint_dataframe(
        item_chunks.select("part", "words", "grams").dropDuplicates(["part"])
    )
    ngrams = chunks.select("part", F.inline("grams")).filter(is_contiguous)
    offset_window = Window.partitionBy("part").orderBy("offset")
    runs = (
        salted_join(ngrams, shared_ngrams, "seed", "part", how="inner")
        .withColumn("stretch", F.col("offset") - F.row_number().over(offset_window))
        .groupBy("part", "stretch")
        .agg(
            F.min("offset").alias("start"),
            (F.max("offset") + rule.seed_words).alias("end"),
        )
        .groupBy("part")
        .agg(F.expr("collect_list(struct(start, end - start AS length)) AS runs"))
    )
    long_runs = F.filter("runs", lambda run: run["length"] >= rule.sure_words)
    single_long_run = F.when(F.size(long_runs) == 1, F.get(long_runs, 0))
    length_limit = F.least(
        rule.similar_from(F.size("words")), F.lit(rule.template_words)
    )
    template = F.when(single_long_run["length"] < length_limit, single_long_run)
    return chunks.join(runs, "part", "left").withColumn("template", template)


def _select_rare_seeds(chunks: DataFrame, rule: LeakRule) -> DataFrame:
    """Return ``seed, part, offset`` per seed, plus ``run, start, length`` if in a shared run."""

    def contains_ngram(run: Column) -> Column:
        return (F.col("offset") - run["start"]).between(
            0, run["length"] - F.col("span")
        )

    ngrams = chunks.select("part", "words", "runs", F.inline("grams"))
    ngrams = ngrams.withColumn("run", F.get(F.filter("runs", contains_ngram), 0))
    run_words = F.slice("words", F.col("run.start") + 1, F.col("run.length"))
    run_hash = F.when(F.isnotnull("run"), F.xxhash64(run_words)).alias("run")
    shared_passage_start = F.when(F.col("length") >= rule.min_words, F.col("start"))
    rarity_window = Window.partitionBy(
        "part", shared_passage_start, "size", "span"
    ).orderBy(F.isnotnull("run"), "log_chance", "offset")
    is_rare = F.col("log_chance") <= math.log(rule.max_chance)
    return (
        ngrams.select(
            "seed", "part", "offset", "size", "span", "log_chance", "run.*", run_hash
        )
        .withColumn("place", F.row_number().over(rarity_window))
        .filter(
            is_rare
            | ((F.col("place") <= rule.min_seeds) & (F.col("size") == rule.seed_words))
        )
        .select("seed", "part", "offset", "run", "start", "length")
    )


def _find_candidate_passages(
    documents: DataFrame, seed_filter: BloomFilter, hasher: _NgramHasher
) -> DataFrame:
    """Return ``doc_id, context, hits, passage`` for each text tile that may contain a seed.

    The context spans the tile's first to last hit, padded by the maximum extent of a match.
    """
    padding = CHUNK_WORDS + _SLACK_WORDS

    def extract_passages(texts: pa.Array) -> pa.Array:
        words, text_offsets = hasher.words(texts)

        def find_hits(shape: tuple[int, ...]) -> np.ndarray:
            ngram_hashes = hasher.grams(words, shape)
            hits = seed_filter.passing(ngram_hashes)
            text_idx = np.searchsorted(text_offsets, hits, "right") - 1
            in_bounds = hits + shape[-1] < text_offsets[text_idx + 1]
            return np.stack([hits, text_idx, ngram_hashes[hits]])[:, in_bounds]

        all_hits = np.hstack([find_hits(shape) for shape in hasher.shapes])
        hits, text_idx, ngram_hashes = all_hits[
            :, np.argsort(all_hits[0], kind="stable")
        ]
        tile_start = hits - (hits - text_offsets[text_idx]) % _TILE_WORDS
        _, first_hit_idx, n_hits = np.unique(
            tile_start, return_index=True, return_counts=True
        )
        text_idx = text_idx[first_hit_idx]
        starts = np.maximum(hits[first_hit_idx] - padding, text_offsets[text_idx])
        ends = np.minimum(
            hits[first_hit_idx + n_hits - 1] + padding, text_offsets[text_idx + 1]
        )
        hit_offsets = (hits - np.repeat(starts, n_hits)).astype(np.int32)
        passages = to_struct_array(
            context=to_list_array(
                words[concat_ranges(starts, ends - starts)], ends - starts
            ),
            hits=to_list_array(
                to_struct_array(at=hit_offsets, seed=ngram_hashes), n_hits
            ),
        )
        return to_list_array(passages, np.bincount(text_idx, minlength=len(texts)))

    passage_schema = (
        "struct<context: array<bigint>, hits: array<struct<at: int, seed: bigint>>>"
    )
    passages_col = map_text_batches(
        "text", extract_passages, f"array<{passage_schema}>"
    )
    passages = documents.select("doc_id", F.inline(passages_col))
    return passages.withColumn("passage", F.xxhash64("context", "hits"))
