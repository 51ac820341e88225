"""Flatten JSON documents of unknown schema into one record per value.

Spark's JSON functions alter long integers and accept trailing text after the first value, so
documents are parsed with Python's ``json`` module on the executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_VALUES_TYPE = pa.list_(
    pa.struct(
        {
            "value_path": pa.list_(pa.string()),
            "value_type": pa.string(),
            "value_text": pa.string(),
            "number_value": pa.float64(),
        }
    )
)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class _IntegerLiteral(NamedTuple):
    digits: str


def extract_json_values(document: Column | str) -> Column:
    """Return an array of ``value_path, value_type, value_text, number_value`` structs, root first.

    ``value_text`` is set for strings, booleans and integers (as written). Duplicate object keys
    keep the last value. The result is null unless the document is exactly one strict JSON value.
    """

    def parse_batch(documents: pa.Array) -> pa.Array:
        return pa.array(map(_flatten_document, documents.to_pylist()), _VALUES_TYPE)

    return F.arrow_udf(parse_batch, from_arrow_type(_VALUES_TYPE))(
        F.try_validate_utf8(document)
    )


def _flatten_document(document: str | None) -> list[tuple] | None:
    try:
        # int() rejects NaN and Infinity, which json.loads accepts by default.
        root = json.loads(document or "", parse_int=_IntegerLiteral, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    return list(_walk(root))


def _walk(root: Any) -> Iterator[tuple]:
    stack = [([], root)]
    while stack:
        path, value = stack.pop()
        match value:
            case dict():
                stack += [
                    ([*path, _replace_lone_surrogates(key)], child)
                    for key, child in value.items()
                ]
                yield path, "object", None, None
            case list():
                stack += [([*path, str(i)], element) for i, element in enumerate(value)]
                yield path, "array", None, None
            case str():
                yield path, "string", _replace_lone_surrogates(value), None
            case bool():
                yield path, "boolean", json.dumps(value), None
            case _IntegerLiteral(digits):
                yield path, "number", digits, float(digits)
            case float():
                yield path, "number", None, value
            case None:
                yield path, "null", None, None


def _replace_lone_surrogates(text: str) -> str:
    return _LONE_SURROGATE.sub("�", text)
