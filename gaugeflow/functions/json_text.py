"""Parse JSON objects whose keys are not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_LITERAL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def string_members(document: Column | str) -> Column:
    """Return the top-level members as ``array<struct<name, text>>``, keeping order and duplicates.

    ``text`` is null where the value is not a string. The result is null unless the document is
    exactly one strict JSON object.

    ``from_json`` alone parses ``1`` and ``"1"`` to the same string and ignores trailing content
    after the first value. To work around this, every string literal is prefixed with the marker
    ``s``, which no other value starts with, and the document is wrapped in an array ending with an
    unprefixed sentinel key. The parser reaches the sentinel only if the document is complete and
    has no trailing content.
    """
    prefixed = F.regexp_replace(document, _STRING_LITERAL_PATTERN, '"s$1')
    wrapped = F.concat(F.lit("["), prefixed, F.lit(',{"end":0}]'))
    parsed = F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    return F.get(F.transform(F.array(parsed), _members_if_valid), 0)


def _members_if_valid(objects: Column) -> Column:
    has_sentinel = F.map_contains_key(F.get(objects, 1), "end")
    return F.when(
        has_sentinel,
        F.transform(F.map_entries(F.get(objects, 0)), _strip_member_markers),
    )


def _strip_member_markers(member: Column) -> Column:
    text = F.when(member["value"].startswith("s"), F.substr(member["value"], F.lit(2)))
    return F.struct(F.substr(member["key"], F.lit(2)).alias("name"), text.alias("text"))
