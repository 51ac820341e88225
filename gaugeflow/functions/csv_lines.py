"""Parse CSV lines whose field count and order are unknown at planning time.

Fields are comma-delimited. A field that starts with a quote is quoted up to its closing quote or
the end of the line, and a doubled quote inside it is an escaped quote. Any other quote is literal.
Splitting and unquoting are separate steps, so a job only unquotes the fields it needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
_QUOTED_PREFIX_PATTERN = rf'^"({_QUOTED_CONTENT_PATTERN})"?'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_fields` field and unescape doubled quotes."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PREFIX_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, _QUOTED_PREFIX_PATTERN, "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
