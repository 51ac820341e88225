"""Test skew-handling operators, with thresholds low enough for small tables to hit every path."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.skew import add_running_totals, salted_join, anti_join_keys
from gaugeflow.session import default_settings, create_small_dataframe
from tests.building import CLUSTER_LIKE_CONFIG, collect_sorted

RNG = random.Random(8)
FACT_ROWS = sorted(
    (RNG.choice([0, RNG.randint(1, 40)]), n, RNG.randint(-9, 9)) for n in range(600)
)


@pytest.fixture
def facts(spark):
    with default_settings(spark, CLUSTER_LIKE_CONFIG):
        yield create_small_dataframe(
            spark, FACT_ROWS, "key bigint, n bigint, amount bigint"
        ).repartition(5)


def test_running_totals_per_key(facts):
    expected = []
    for _, group in groupby(FACT_ROWS, key=lambda fact: fact[0]):
        group = list(group)
        totals = list(accumulate(amount for _, _, amount in group))
        expected += [
            (*fact, running_total, totals[-1])
            for fact, running_total in zip(group, totals)
        ]
    assert (
        collect_sorted(
            add_running_totals(facts, ["key"], ["n"], ["amount"], rows_per_slice=16)
        )
        == expected
    )


def test_global_running_totals_use_multiple_partitions(facts):
    totals_df = add_running_totals(
        facts, [], [F.desc("n")], ["amount"], rows_per_slice=16
    )
    descending_rows = sorted(FACT_ROWS, key=lambda fact: -fact[1])
    expected = list(accumulate(amount for _, _, amount in descending_rows))
    actual_rows = collect_sorted(totals_df.select(-F.col("n"), "amount_so_far"))
    assert [running_total for _, running_total in actual_rows] == expected
    assert totals_df.select(F.spark_partition_id()).distinct().count() > 4


def test_salted_join_matches_left_join_and_distributes_hot_key(spark, facts):
    lookup_df = spark.range(0, 40, 2).selectExpr("id AS key", "id * 10 AS found")
    joined_df = salted_join(facts, lookup_df, "key", "n", rows_per_salt=10)
    assert collect_sorted(joined_df) == collect_sorted(
        facts.join(lookup_df, "key", "left")
    )
    hot_key_partitions = {
        partition_id
        for key, _, partition_id in joined_df.select(
            "key", "found", F.spark_partition_id()
        ).collect()
        if key == 0
    }
    assert len(hot_key_partitions) > 4


@pytest.mark.parametrize("n_excluded", [0, 3, 20])
def test_anti_join_drops_keys_with_and_without_broadcast(spark, facts, n_excluded):
    filtered_df = anti_join_keys(
        facts, spark.range(n_excluded).toDF("key"), "key", "n", max_broadcast=5
    )
    assert collect_sorted(filtered_df) == [
        fact for fact in FACT_ROWS if fact[0] >= n_excluded
    ]
