"""Near-duplicate detection with SimHash (Charikar, 2002) and Golay-code blocking keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm import golay
from gaugeflow.llm.batches import byte_histograms, segment_ids, iter_slices
from gaugeflow.llm.columns import document_key, bind_once, lower_words
from gaugeflow.llm.components import (
    STAR_SCHEMA,
    find_connected_components,
    compute_local_stars,
)
from gaugeflow.operators.skew import salted_join, with_keys, anti_join_keys
from gaugeflow.session import checkpoint_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 512
# (bit offset, width) of the three fingerprint segments. Each fits in one Golay word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SHINGLES_PER_CHUNK = 1 << 17
_FINGERPRINTS_PER_CHUNK = 1 << 14


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row of ``doc_id, text``.

    Two documents are connected if their fingerprints are within Hamming distance ``max_distance``,
    and ``component_id`` is the smallest id in the connected component. The search has no false
    negatives. Fingerprints are deduplicated first, so any number of copies adds only one row to it.

    Null texts and texts without words have fingerprint 0 and therefore form one group. Duplicate
    rows are preserved. Rows with a null id are grouped normally, but ``component_id`` is null only
    if every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = checkpoint_dataframe(compute_fingerprints(documents, shingle_words))
    distinct_fingerprints = checkpoint_dataframe(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    with_roots = distinct_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    fingerprint_components = salted_join(
        with_roots, component_ids, "root", "fingerprint"
    ).drop("root", "first_id")
    return salted_join(
        fingerprints, fingerprint_components, "fingerprint", "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all its columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties between rows with
    the same id and text are broken arbitrarily.
    """
    keyed_df = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    groups = find_near_duplicate_groups(
        keyed_df.select(F.col("key").alias("doc_id"), "row.text"),
        shingle_words,
        max_distance,
    )
    duplicate_keys = checkpoint_dataframe(
        groups.groupBy(
            F.col("doc_id").alias("key"), F.expr("doc_id = component_id AS stays")
        )
        .count()
        .filter("count > 1 OR NOT stays")
    )
    deduplicated_df = anti_join_keys(keyed_df, duplicate_keys, "key", "row.text")
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        deduplicated_df = deduplicated_df.union(
            with_keys(keyed_df, tied_keys, "key", "row.text").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, fingerprint``, the bitwise majority of each text's XXH64 shingle hashes.

    Shingles are space-joined n-grams of lowercased words, including duplicates. A text shorter than
    ``shingle_words`` is a single shingle, a text without words has fingerprint 0, and ties give 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )

        def hash_shingle_at(start: Column) -> Column:
            shingle = [F.get(words, start + k) for k in range(shingle_words)]
            return F.xxhash64(F.concat_ws(" ", *shingle))

        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(F.array())

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = iter_slices(
                batch["hashes"], batch["hashes"].value_lengths(), _SHINGLES_PER_CHUNK
            )
            fingerprints = np.concatenate(
                [_compute_majority_bits(chunk) for chunk in chunks]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    hashes_df = documents.select(
        "doc_id", bind_once(lower_words("text"), hash_shingles).alias("hashes")
    )
    return hashes_df.mapInArrow(
        fingerprint_batches,
        documents.select("doc_id").schema.add("fingerprint", "long"),
    )


def build_blocking_keys(fingerprint: Column) -> Column:
    """Build about 50 blocking keys such that fingerprints within Hamming distance 3 share a key.

    An even-parity segment maps to all nearby codewords and an odd-parity segment only to its own,
    so segments that differ in at most one bit share a codeword. With three bit errors across three
    segments, either no segment has more than one, or one has none and another at most one. A key
    therefore combines either one codeword per segment, or an exact segment and another's codeword.
    """
    segments = [
        F.shiftrightunsigned(fingerprint, offset).bitwiseAND((1 << width) - 1)
        for offset, width in _SEGMENTS
    ]
    parities = [F.bit_count(segment) % 2 for segment in segments]
    segment_codewords = [
        F.slice(
            golay.nearby_codewords(segment),
            1,
            F.when(parity == 1, 1).otherwise(golay.WORD_BITS),
        )
        for segment, parity in zip(segments, parities, strict=True)
    ]

    def extend_prefixes(prefixes: Column, codewords: Column) -> Column:
        def append_codewords(prefix: Column) -> Column:
            return F.transform(
                codewords, lambda c: F.shiftleft(prefix, golay.INDEX_BITS) + c
            )

        return F.flatten(F.transform(prefixes, append_codewords))

    def build_keys(codewords: Column) -> Column:
        exact_segment_keys = [
            extend_prefixes(
                F.array(segments[exact_idx] + (key_type << 32)), codewords[fuzzy_idx]
            )
            for key_type, (exact_idx, fuzzy_idx) in enumerate(
                permutations(range(3), 2), start=1
            )
        ]
        # The only remaining case is one bit error per segment, which flips all three parities.
        relative_parity = (parities[0] + parities[1]) % 2 * 2 + (
            parities[1] + parities[2]
        ) % 2
        initial_prefixes = F.array(relative_parity.cast("bigint"))
        return F.concat(
            *exact_segment_keys,
            reduce(extend_prefixes, [codewords[i] for i in range(3)], initial_prefixes),
        )

    return bind_once(F.array(*segment_codewords), build_keys)


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all near-duplicate pairs.

    Candidates are grouped by blocking key and verified within each group. A hot key is split into
    blocks of about ``block_size``, and each pair of blocks forms a tile, so all candidates are
    compared but no task holds more than a tile. A tile yields fewer edges than it has members.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    blocking_keys = build_blocking_keys(F.col("fingerprint")).alias("keys")
    keyed_df = checkpoint_dataframe(
        distinct_fingerprints.select("fingerprint", blocking_keys)
    )
    keyed_df = keyed_df.select("fingerprint", F.explode("keys").alias("key")).filter(
        "key IS NOT NULL"
    )
    shared_keys = keyed_df.groupBy("key").count().filter("count > 1")
    shared_keys = shared_keys.select(
        "key", F.ceil(F.col("count") / block_size).alias("n_blocks")
    )
    tiles = (
        salted_join(keyed_df, shared_keys, "key", "fingerprint", how="inner")
        .selectExpr(
            "key",
            "fingerprint",
            "pmod(xxhash64(fingerprint), n_blocks) AS own",
            "explode(sequence(0L, n_blocks - 1)) AS other",
        )
        .groupBy("key", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            for chunk in iter_slices(
                members, members.value_lengths(), _FINGERPRINTS_PER_CHUNK
            ):
                yield compute_local_stars(*_find_close_pairs(chunk, max_distance))

    # A tile's edges depend on batch boundaries, so checkpoint them before any shuffle.
    return checkpoint_dataframe(
        tiles.select("members").mapInArrow(verify_candidates, STAR_SCHEMA)
    ).distinct()


def _compute_majority_bits(hashes: pa.ListArray) -> np.ndarray:
    shingle_counts = hashes.value_lengths().to_numpy()
    text_idx = segment_ids(shingle_counts)
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = np.hstack(
        [
            byte_histograms(b, text_idx, len(shingle_counts)) @ byte_to_bits
            for b in hash_bytes.T
        ]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def _find_close_pairs(tiles: pa.ListArray, max_distance: int) -> np.ndarray:
    """Find pairs within ``max_distance`` in each tile, comparing members at increasing offsets."""
    tile_sizes = tiles.value_lengths().to_numpy()
    members = tiles.flatten().to_numpy().view(np.uint64)
    tile_end = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    left_idx = np.arange(len(members))
    pairs = []
    for offset in range(1, tile_sizes.max() + 1):
        left_idx = left_idx[left_idx + offset < tile_end[left_idx]]
        match_idx = left_idx[
            np.bitwise_count(members[left_idx] ^ members[left_idx + offset])
            <= max_distance
        ]
        pairs.append([members[match_idx], members[match_idx + offset]])
    return np.hstack(pairs).view(np.int64)
