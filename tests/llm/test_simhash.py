"""Test SimHash fingerprints, blocking keys and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from gaugeflow.llm import golay, simhash
from gaugeflow.llm.components import find_connected_components
from gaugeflow.session import default_settings, create_small_dataframe
from tests.building import (
    CLUSTER_LIKE_CONFIG,
    apply_column_function,
    simulate_executor_loss,
    collect_sorted,
)
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    )


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def is_within_hamming_distance(a, b, max_distance=3):
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_golay_decoding_returns_codewords_within_four_bits_nearest_first(spark):
    codewords = [0]
    for shift in range(12):
        codewords += [word ^ 0xC75 << shift for word in codewords]
    words = random.Random(1).sample(range(1 << 23), 200)
    for word, actual_indices in zip(
        words, apply_column_function(spark, golay.nearby_codewords, words, "bigint")
    ):
        by_distance = sorted(((word ^ c).bit_count(), c >> 11) for c in codewords)
        assert actual_indices[0] == by_distance[0][1]
        assert sorted(actual_indices) == sorted(
            index for distance, index in by_distance if distance <= 4
        )


def test_fingerprints_within_three_bits_share_a_blocking_key(spark):
    error_masks = [
        sum(1 << b for b in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    df = create_small_dataframe(
        spark, [(to_signed_int64(mask),) for mask in error_masks], "error bigint"
    )
    df = df.selectExpr(
        "xxhash64(error) AS a", "xxhash64(error) ^ error AS b"
    ).repartition(4)
    shares_key = F.arrays_overlap(
        simhash.build_blocking_keys(F.col("a")), simhash.build_blocking_keys(F.col("b"))
    )
    assert df.filter(~shares_key).count() == 0


def test_blocking_keys_rarely_collide_for_unrelated_fingerprints(spark):
    fingerprints_df = spark.range(4000).select(F.xxhash64("id").alias("bits"))
    keys_df = fingerprints_df.select(
        F.explode(simhash.build_blocking_keys(F.col("bits"))).alias("key")
    )
    assert keys_df.groupBy("key").count().filter("count > 1").count() <= 30


def test_splitting_skewed_keys_into_blocks_preserves_connectivity(spark):
    rng = random.Random(2)
    fingerprints = set()
    while len(fingerprints) < 150:
        fingerprints.add(
            to_signed_int64(
                sum(1 << b for b in rng.sample(range(44, 64), rng.randint(0, 7)))
            )
        )
    fingerprints_df = create_small_dataframe(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted(simhash.find_spanning_edges(fingerprints_df, block_size=8))
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair)
    ]
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, similar_pairs
    )


def test_connected_components_of_chain_and_star_across_partitions(spark):
    chain = random.Random(3).sample(range(-100, 100), 40)
    edges = [*zip(chain, chain[1:]), *[(5000, leaf) for leaf in range(1000, 1100)]]
    with default_settings(spark, CLUSTER_LIKE_CONFIG):
        actual = dict(
            collect_sorted(
                find_connected_components(
                    create_small_dataframe(spark, edges, "a bigint, b bigint")
                )
            )
        )
    expected = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a b", "A  B", "a b c d", prose(0, 30_000)]
    texts += [
        prose(seed, 400) + " more" * n_extra
        for seed in range(6)
        for n_extra in (0, 0, 1, 2, 3)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    roots = reference_component_roots(range(len(texts)), edges)
    expected = [
        (doc_id, fingerprints[doc_id], roots[doc_id])
        for doc_id in [0, *range(len(texts))]
    ]
    rows = [(None, "one"), (0, None), *enumerate(texts)]
    groups_df = simhash.find_near_duplicate_groups(make_documents(spark, rows))
    for _ in range(2):
        simulate_executor_loss(spark)
        assert collect_sorted(groups_df) == [(None, fingerprints[3], 3), *expected]


def test_skewed_group_is_not_split(spark):
    docs_df = spark.range(33_000).selectExpr(
        "id doc_id", "string(if(id % 3 = 0, 0, id % 300)) text"
    )
    group_sizes = collect_sorted(
        simhash.find_near_duplicate_groups(docs_df).groupBy("component_id").count()
    )
    assert group_sizes == [(0, 11_000), *[(n, 110) for n in range(300) if n % 3]]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = map(prose, range(3))
    rows = [(4, a), (2, a.upper()), (2, a.upper()), (None, a), (None, b), (4, c)]
    rows += [(7, None), (8, "")]
    deduplicated_df = simhash.drop_near_duplicates(make_documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [row[:2] for row in collect_sorted(deduplicated_df)] == [
        (None, b),
        (2, a.upper()),
        (4, c),
        (7, None),
    ]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 3"):
        simhash.find_spanning_edges(spark.range(1), max_distance=4)
