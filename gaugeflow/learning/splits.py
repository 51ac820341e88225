"""Deterministic train/validation/test splits."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.names import quoted


@dataclass(frozen=True)
class Fractions:
    """The fraction of rows assigned to each split."""

    train: float = 0.8
    validation: float = 0.1
    test: float = 0.1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not math.isclose(sum(astuple(self)), 1):
            raise ValueError(
                f"fractions must not be negative and must add up to 1: {self}"
            )


def assign_split(key: str, fractions: Fractions = Fractions()) -> Column:
    """Assign each row to ``train``, ``validation`` or ``test`` based only on a hash of its key.

    Assignments are stable across reruns, repartitioning and added rows. MD5 is used so that other
    tools can reproduce the split.
    """
    hash_fraction = (
        f"bigint(conv(left(md5(string({quoted(key)})), 8), 16, 10)) / {2**32}"
    )
    return F.expr(f"""CASE WHEN {hash_fraction} < {fractions.train}D THEN 'train'
                 WHEN {hash_fraction} < {fractions.train + fractions.validation}D THEN 'validation'
                 ELSE 'test' END""")


def assign_labelled_split(
    key: str, is_labelled: Column, fractions: Fractions = Fractions()
) -> Column:
    """Like :func:`assign_split`, but return ``unlabelled`` for rows without a usable label."""
    return F.when(is_labelled, assign_split(key, fractions)).otherwise("unlabelled")
