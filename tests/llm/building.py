"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.session import create_small_dataframe

SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve wi zo the and of".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "É😀 a\xa0b c\x0bD\x1cE\r\nİ",
    "x" * 20_000,
]
# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "label",
    "statistics",
    "fingerprint",
    "lot",
    "_salt",
    "a.b",
)


def prose(seed: int, n_words: int = 120, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns that collide with internal ones."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(2)
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def write_table(df: DataFrame, output_dir, name: str) -> str:
    df.coalesce(1).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def has_python_operator(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
