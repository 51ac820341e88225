"""Tests for column functions against Python's standard parsers. Malformed inputs are synthetic."""

import base64
import csv
import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.can_text import frame_number, payload_digits, payload_word
from gaugeflow.functions.csv_lines import split_fields, unquote
from gaugeflow.functions.json_text import string_members
from gaugeflow.functions.names import clean_names, feature_name
from gaugeflow.functions.numbers import parse_integer
from gaugeflow.functions.times import format_utc, parse_epoch_seconds, parse_utc
from gaugeflow.functions.words import UNICODE_WORD_PATTERN, words
from tests.building import apply_column_function, at


def check(spark, function, cases: dict):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases)))) == cases
    )


def test_csv_fields_match_stdlib_reader(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('"",,a é\\', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    lines.append('"' + 'long ""field"", ' * 5000 + '",end')
    fields = apply_column_function(
        spark, lambda line: F.transform(split_fields(line), unquote), lines
    )
    assert fields == [next(csv.reader([line])) for line in lines]


def reference_json_members(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        pairs = json.loads(
            document, object_pairs_hook=tuple, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(pairs, tuple):
        return None
    return [
        {"name": name, "text": value if isinstance(value, str) else None}
        for name, value in pairs
    ]


def test_json_members_match_stdlib_parser(spark):
    valid_json = (
        r'{"a": "1", "a": -1.5e3, "b c": "ü\"\\", "end": {"x": [null, "y"]}, "": ""}'
    )
    documents = [valid_json[:end] for end in range(len(valid_json) + 1)]
    documents += [
        "{}",
        ' {"a": null,\n "b": true} ',
        "[]",
        "null",
        '"a"',
        "1",
        '[{"a": "b"}]',
    ]
    documents += [
        "{'a': 'b'}",
        '{"a": NaN}',
        '{"a": "b",}',
        '{"a": 01}',
        '{"a": "tab\there"}',
    ]
    documents += [
        '{"a": "b"}' + suffix
        for suffix in (" x", "]", ",{}", ',{"end": 0}]', "/* note */")
    ]
    rng = random.Random(2)
    for _ in range(2000):
        pos = rng.randrange(len(valid_json))
        documents.append(
            valid_json[:pos]
            + rng.choice('{}[]",:\\ 1x')
            + valid_json[pos + rng.randint(0, 2) :]
        )
    check(
        spark,
        string_members,
        {document: reference_json_members(document) for document in documents},
    )


def test_parses_frame_ids(spark):
    valid = {
        "807": 807,
        " 0X32f ": 815,
        "0o17": 15,
        "0B101": 5,
        "0": 0,
        "0x" + "0" * 30: 0,
    }
    max_int64 = dict.fromkeys(
        [formatter(2**63 - 1) for formatter in (str, hex, oct, bin)], 2**63 - 1
    )
    too_large = [
        formatter(number)
        for formatter in (str, hex, oct, bin)
        for number in (2**63, 2**70)
    ]
    malformed = [
        None,
        "",
        "0x",
        "017",
        "-1",
        "+1",
        "0x3Z7",
        "0b2",
        "1_0",
        "1\n",
        "\t1",
        "١",
    ]
    check(spark, frame_number, valid | max_int64 | dict.fromkeys(too_large + malformed))


def test_parses_frame_payloads(spark):
    valid = {
        "0x01a2": "01a2",
        " zz00 ": "00",
        "0x": "",
        "😀é0F": "0F",
        "0x" + "F" * 16: "F" * 16,
    }
    malformed = [None, "", "0", "0x1", "0x1G", "0x 01", "0x01\n", "0x" + "F" * 18]
    check(spark, payload_digits, valid | dict.fromkeys(malformed))
    check(
        spark,
        payload_word,
        {"": 0, "01a2": 0x1A2, "F" * 16: -1, "8" + "0" * 15: -(2**63)},
    )


def test_timestamps_use_utc_even_in_local_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 250000, UTC)
    valid = {
        "2024-03-10 02:30:00.25": dst_gap_time,
        "1969-12-31T23:59:59.999999": at(-0.000001),
    }
    out_of_range = ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60"]
    malformed = [
        "2024-01-01",
        "2024-1-1 00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00:00.",
    ]
    check(spark, parse_utc, valid | dict.fromkeys(out_of_range + malformed))
    formatted = apply_column_function(
        spark,
        lambda x: format_utc(x, "%d %d %d %d %d %d %d"),
        [dst_gap_time, None],
        "timestamp",
    )
    assert formatted == ["2024 3 10 2 30 0 250000", None]


def test_parses_epoch_seconds(spark):
    valid = {
        "0": at(0),
        "9999999999.000001": datetime(2286, 11, 20, 17, 46, 39, 1, UTC),
    }
    check(
        spark,
        parse_epoch_seconds,
        valid | dict.fromkeys(["-1", "1.", ".5", "1e3", "1.1234567"]),
    )


def test_parses_integers(spark):
    valid = {" +7 ": 7, "-0003": -3, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    check(
        spark,
        parse_integer,
        valid | dict.fromkeys(["1.0", "1e3", "2_0", "\t1", "", str(2**63)]),
    )


def test_tokenizes_words(spark):
    line = "L'été don't a_1 Über ’ e\u0301 ½"
    check(spark, words, {line: ["L'", "t", "don't", "a", "ber", "e"]})
    check(
        spark,
        lambda x: words(x, UNICODE_WORD_PATTERN),
        {line: ["L'été", "don't", "a_1", "Über", "e", "½"]},
    )


def test_normalizes_feature_names(spark):
    names = {"Temp (C)": "temp__c_", "Coolant°C": "coolant_c", "A😀1": "a_1"}
    check(spark, feature_name, names)
    assert clean_names(names) == list(names.values())
    with pytest.raises(ValueError, match="both become 'a_b'"):
        clean_names(["A-B", "a b"])
