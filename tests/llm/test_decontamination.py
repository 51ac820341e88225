"""Test seeded leak search against brute-force alignment, using synthetic items and edited copies."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.alignment import alignment_score
from gaugeflow.llm.bloom import BloomFilter
from gaugeflow.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from gaugeflow.session import create_small_dataframe
from tests.building import collect_sorted
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
)


def reference_alignment(left, right):
    row, best_score = [0] * (len(right) + 1), 0
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            diagonal = prev_row[j] + (2 if left_word == right_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[j] - 1))
        best_score = max(best_score, *row)
    return best_score


def words_of(text):
    return re.findall("[a-z]+", text.lower())


def make_items(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_leaks(texts, items):
    """Find leaks by aligning every document-item pair. Valid for items of 26 to 128 words."""
    return [
        (doc_id, item_id, score, score / len(item))
        for doc_id, text in enumerate(map(words_of, texts))
        for item_id, item in enumerate(map(words_of, items))
        if (score := reference_alignment(item, text) / 2) >= 13
    ]


def collect_leaks(spark, texts, items, **options):
    input_dfs = make_documents(spark, [*enumerate(texts)]), make_items(
        spark, [*enumerate(items)]
    )
    return collect_sorted(find_leaks(*input_dfs, **options))


def test_alignment_score_matches_reference_smith_waterman(spark):
    rng = random.Random(14)
    pairs = [
        [rng.choices(range(4), k=rng.randint(0, 25)) for _ in "lr"] for _ in range(300)
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = create_small_dataframe(
        spark, rows, "n int, l array<bigint>, r array<bigint>"
    ).coalesce(1)
    actual = collect_sorted(df.select("n", alignment_score("l", "r")))
    assert [score for _, score in actual] == [
        reference_alignment(*pair) for pair in pairs
    ]


def test_bloom_filter_has_no_false_negatives_even_when_over_capacity(spark):
    hashes_df = spark.range(1000).select(F.xxhash64("id").alias("hash"))
    keys = hashes_df.toArrow()["hash"].to_numpy()
    assert len(BloomFilter.of(hashes_df, max_bits=1024).passing(keys)) == 1000
    assert len(BloomFilter.of(hashes_df).passing(np.concatenate([keys, ~keys]))) < 1005


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_find_leaks_matches_brute_force_alignment(spark, max_broadcast):
    items = [prose(100 + n, 24) for n in range(7)]
    words = list(map(words_of, items))
    copies = [
        items[0],
        " -- ".join(words[1]).upper(),
        " ".join("other" if i % 5 == 4 else word for i, word in enumerate(words[2])),
        " ".join(word + " well" * (i % 4 == 3) for i, word in enumerate(words[3])),
        " ".join(word for i, word in enumerate(words[4]) if i % 6 != 5),
        " ".join(words[5][:14]),
        " ".join(words[6][:6]),
        "",
    ]
    texts = [
        f"{prose(n, 245)} {copy} {prose(50 + n, 30)}" for n, copy in enumerate(copies)
    ]
    texts += [items[0], texts[0], f"{items[1]} {items[2]} {prose(60, 300)} {items[1]}"]
    expected = [
        (doc_id, item_id, score, score / 24)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(words)
        if (score := reference_alignment(item, words_of(text)) / 2) >= 12
    ]
    assert {row[0] for row in expected} == {0, 1, 2, 3, 4, 5, 8, 9, 10}
    input_dfs = make_documents(spark, [*enumerate(texts)]), make_items(
        spark, [*enumerate(items)]
    )
    assert (
        collect_sorted(find_leaks(*input_dfs, max_broadcast=max_broadcast)) == expected
    )


def test_drop_contaminated_handles_long_templated_and_skewed_items_and_edge_cases(
    spark,
):
    template = prose(70, 15)
    long_item = prose(71, 1000)
    chinese = "天地玄黄宇宙洪荒日月盈昃"
    questions = [f"{template} {prose(200 + n, 20)}" for n in range(30)]
    items = [*enumerate([*questions, long_item, *EDGE_CASE_TEXTS[:4]])]
    items += [(None, chinese), (0, questions[0])]
    clean = [
        (None, prose(72)),
        *enumerate([*EDGE_CASE_TEXTS, f"{template} {prose(73)}"]),
    ]
    clean += [(8, "a"), (8, "a")]
    contaminated = [(100 + n, questions[3]) for n in range(200)]
    contaminated += [
        (None, f"序{chinese}。"),
        (8, f"{prose(74, 200_000)} {long_item[-150:]}"),
    ]
    result_df = drop_contaminated(
        make_documents(spark, clean + contaminated), make_items(spark, items)
    )
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [row[:2] for row in collect_sorted(result_df)] == clean


@pytest.mark.parametrize("n_items, max_broadcast", [(17, 0), (1000, 500_000)])
def test_detects_leaked_passage_shared_by_many_items(spark, n_items, max_broadcast):
    passage = prose(80, 50)
    items = [f"{passage} {prose(300 + n, 12)}" for n in range(n_items)]
    excerpt = " ".join(words_of(passage)[20:33])
    texts = [
        f"{prose(81, 20)} {passage} {prose(82, 20)}",
        items[5],
        excerpt,
        excerpt[:40],
    ]
    expected = reference_leaks(texts, items)
    assert len(expected) == 3 * n_items
    assert collect_leaks(spark, texts, items, max_broadcast=max_broadcast) == expected


def test_shared_text_is_scored_with_its_context_even_without_rare_words(spark):
    segments = [prose(83 + n, 10) for n in range(3)]
    template = prose(86, 15)
    variants = [f" x{letter} ".join(segments) for letter in "abcdefghijklmnopqrst"]
    items = variants + [f"{template} {prose(400 + n, 30)}" for n in range(20)]
    texts = [" other ".join(segments), " ".join(words_of(items[25])[:19]), template]
    expected = [
        row
        for row in reference_leaks(texts, items)
        if row[0] == 0 or row[:2] == (1, 25)
    ]
    assert len(expected) == 21
    assert (
        collect_leaks(spark, texts, items, rule=LeakRule(max_chance=1e-99)) == expected
    )


def test_detects_edited_copies_with_no_intact_trigram(spark):
    items = [prose(500 + n, 60) for n in range(5)]
    edits = [
        lambda i, word: "other" if i % 3 == 2 else word,
        lambda i, word: "other" if i % 2 else word,
        lambda i, word: "other" if i % 4 > 1 else word,
        lambda i, word: "" if i % 3 == 2 else word,
        lambda i, word: word + " well" * (i % 2),
    ]
    texts = [
        " ".join(edit(i, word) for i, word in enumerate(words_of(item)))
        for edit, item in zip(edits, items, strict=True)
    ]
    expected = reference_leaks(texts, items)
    assert [row[:2] for row in expected] == [(n, n) for n in range(5)]
    assert collect_leaks(spark, texts, items) == expected
