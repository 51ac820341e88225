"""Normalize feature names: lowercase, then replace each character outside a-z and 0-9 with ``_``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"


def feature_name(name: Column | str) -> Column:
    """Normalize a column of names."""
    return F.regexp_replace(F.lower(name), _NON_ALPHANUMERIC_PATTERN, "_")


def clean_name(name: str) -> str:
    """Normalize a single name."""
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "_", name.lower())


def clean_names(names: Iterable[str]) -> list[str]:
    """Normalize names for use as columns, raising ``ValueError`` if two of them collide."""
    original_names: dict[str, str] = {}
    for name in names:
        normalized = clean_name(name)
        if normalized in original_names:
            raise ValueError(
                f"{original_names[normalized]!r} and {name!r} both become {normalized!r}"
            )
        original_names[normalized] = name
    return list(original_names)


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in SQL, or where a dot would select a struct field."""
    return "`" + name.replace("`", "``") + "`"
