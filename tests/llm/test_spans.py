"""Test secret and PII detection against reference regular expressions.

All credentials, addresses and numbers in this module are synthetic test data.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from gaugeflow.llm import queries
from gaugeflow.llm.personal_data import find_personal_data, redact_personal_data
from gaugeflow.llm.secret_scan import find_secrets, peak_entropy, redact_secrets
from gaugeflow.llm.statistics import text_statistics
from tests.building import apply_column_function, collect_sorted
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    has_python_operator,
    prose,
    write_table,
)


def extract_digits(match):
    return [int(c) for c in match[0] if c.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(match)[::-1])
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ": ",
    '"',
    "AKIA",
    "ZQ7X2M9P",
    "0a1b2c3d4e5f",
]
PII_FRAGMENTS = [
    "a",
    "@b.c",
    "_",
    ".",
    "-",
    "+1",
    "(0)",
    "255.",
    "0.",
    "256",
    "4111 1111",
    "1111",
]


@pytest.mark.parametrize(
    "query, kinds, parts, by_start",
    [
        (queries.secret_spans, SECRET_RULES, SECRET_FRAGMENTS, True),
        (queries.personal_data_spans, PII_RULES, PII_FRAGMENTS, False),
    ],
)
def test_spans_match_reference_regexes(spark, tmp_path, query, kinds, parts, by_start):
    rng = random.Random(10)
    lengths = [rng.randint(0, 40) for _ in range(1500)] + [30_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices([*parts, " ", "😀"], k=n)) for n in lengths],
    ]
    rows = [(None, texts[-2]), (0, None), *enumerate(texts)]
    result_df = query(
        spark, write_table(make_documents(spark, rows), tmp_path, "documents")
    )
    assert not has_python_operator(result_df)
    total_counts = Counter()
    for (doc_id, text), actual in zip(rows, collect_sorted(result_df), strict=True):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in kinds.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        ]
        spans.sort(key=lambda span: span[1] * by_start)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert actual[:-1] == (doc_id, *[counts[kind] for kind in kinds], digest)
        assert [
            span for span in actual[-1].split(",") if span.split(":")[0] in kinds
        ] == serialized_spans
        total_counts += counts
    assert set(total_counts) == set(kinds)


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["7" * 300_000, "1 " * 150_000, "a@" + "b." * 150_000, "a" * 300_000 + " @"]
    assert [
        len(spans) for spans in apply_column_function(spark, find_personal_data, texts)
    ] == [0, 0, 1, 0]
    assert [
        len(spans) for spans in apply_column_function(spark, find_secrets, texts)
    ] == [1, 0, 0, 1]


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(11)
    texts = [
        "".join(rng.choices(string.hexdigits[:n], k=17 + 3 * n)) for n in range(1, 23)
    ]
    expected_peaks = [
        max(entropy(text[i : i + 20]) for i in range(len(text) - 19)) for text in texts
    ]
    assert apply_column_function(
        spark, peak_entropy, [*texts, "short"]
    ) == pytest.approx([*expected_peaks, None], abs=1e-9)


@pytest.mark.parametrize(
    "alphabet", ["ABCDEF", string.ascii_lowercase, string.ascii_letters + "+/"]
)
def test_detects_random_keys_for_each_alphabet(spark, alphabet):
    rng = random.Random(12)
    texts = [
        f"use {''.join(rng.choices(string.digits + alphabet, k=40))} here"
        for _ in range(200)
    ]
    detections = apply_column_function(spark, find_secrets, texts)
    span_counts = Counter(
        (span["kind"], span["start"], span["end"])
        for spans in detections
        for span in spans
    )
    assert span_counts["entropy", 4, 44] >= 194


def test_entropy_detector_ignores_benign_strings(spark):
    benign_texts = [
        prose(13),
        "3F2504E0-4F89-41D3-9A0C-0305E82C3301",
        "sha512-Zk3vQp8LmW1xT7yRb2NcJ5hGd9sE4uAo",
        "Zk3vQp8LmW1xT7yRb2NcEXAMPLE",
        "AbstractSingletonProxyFactoryBean2",
        "org/wiki/Quick-Brown_Fox/2024/v2/jumps",
        "thequickbrownfoxjumpsoverthelazydog",
        "8402957163950284716395028",
    ]
    detections = apply_column_function(spark, find_secrets, benign_texts)
    assert [
        span for spans in detections for span in spans if span["kind"] == "entropy"
    ] == []
    without_allow_list = apply_column_function(
        spark, lambda text: find_secrets(text, allow_list=[]), benign_texts[2:4]
    )
    assert [len(spans) for spans in without_allow_list] == [1, 1]


def test_redacts_secrets_and_composes_with_downstream_operators(spark):
    key = "04dbebab91ab85687d33eeaaf9ac699e"
    rows = [
        (1, f'😀 token = "{key}"\ufeff, {key}'),
        (2, None),
        (3, ""),
        (None, "plain"),
    ]
    redacted_df = redact_secrets(make_documents(spark, rows))
    assert redacted_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and not has_python_operator(redacted_df)
    expected_texts = ["plain", '😀 token = "[SECRET]"\ufeff, [SECRET]', None, ""]
    assert [row[1] for row in collect_sorted(redacted_df)] == expected_texts
    word_counts_df = redacted_df.select(text_statistics("text")["n_words"].alias("n"))
    assert collect_sorted(word_counts_df) == [(0,), (0,), (1,), (5,)]


def test_pii_detection_uses_checksums_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 NOW": [("iban", 0.8)],
        "IBAN: GB82WEST12345698765432.": [("iban", 1.0)],
        "IBAN: GB82WEST12345698765431.": [],
        "AO06004400006729503010102": [("iban", 0.8)],
        "my Visa 4111-1111-1111-1111": [("card", 1.0)],
        "my Visa 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "SSN 219-09-9999": [("ssn", 0.8)],
        "order 219-09-9999": [],
        "SSN 666-09-9999": [],
        "call (212) 555-0147": [("local_phone", 0.6)],
        "recall (212) 555-0147": [],
        "call +1 (212) 555-0147": [("phone", 1.0)],
    }
    detections = apply_column_function(spark, find_personal_data, list(cases))
    assert {
        t: [(s["kind"], s["score"]) for s in spans]
        for t, spans in zip(cases, detections)
    } == cases


def test_context_window_spans_forty_characters_across_other_numbers(spark):
    cases = {
        "Call 555-123-4567 or 555-987-6543.": "Call [LOCAL_PHONE] or [LOCAL_PHONE].",
        "555-123-4567 or 555-987-6543 (fax)": "[LOCAL_PHONE] or [LOCAL_PHONE] (fax)",
        "Call 10-12 on 555-987-6543": "Call 10-12 on [LOCAL_PHONE]",
        f"Call 10-12 {'😀' * 28} 555-987-6543": f"Call 10-12 {'😀' * 28} [LOCAL_PHONE]",
        f"Call 10-12 {'😀' * 29} 555-987-6543": f"Call 10-12 {'😀' * 29} 555-987-6543",
        f"555-987-6543 {'😀' * 29} 10-12 fax": f"[LOCAL_PHONE] {'😀' * 29} 10-12 fax",
        f"555-987-6543 {'😀' * 30} 10-12 fax": f"555-987-6543 {'😀' * 30} 10-12 fax",
    }
    redacted_df = redact_personal_data(make_documents(spark, [*enumerate(cases)]))
    assert [row[1] for row in collect_sorted(redacted_df)] == list(cases.values())


def test_redacts_personal_data_by_kind(spark):
    docs_df = make_documents(
        spark, [(1, "é ann@mail.example.com from 10.0.0.1"), (2, None)]
    )
    assert [row[1] for row in collect_sorted(redact_personal_data(docs_df))] == [
        "é [EMAIL] from [IP]",
        None,
    ]
