"""Compare ranks, totals and quantiles with plain Python when groups and ties span partitions."""

from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import desc, lit

from tests.builders import create_df
from tests.comparison import assert_same_rows, get_physical_plan, rows_per_task
from tillroll.operators import ordering

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

ROW_SCHEMA = {"group": "string", "key": "bigint", "value": "bigint"}

_random = Random(3)
ROWS = [
    (_random.choice(["big", "big", "big", None, f"rare {key % 9}"]), key, value)
    for key, value in enumerate(_random.choices([5] * 20 + list(range(20)), k=400))
]


def get_group_values(group):
    return [value for row_group, _, value in ROWS if row_group == group]


def test_ranks_with_many_ties(spark):
    ranked_df = ordering.with_rank(
        create_df(spark, ROWS, ROW_SCHEMA), "value", "key", ["group"]
    )
    expected = [
        (
            group,
            key,
            value,
            1 + sum(v > value for v in get_group_values(group)),
            sum(get_group_values(group)),
        )
        for group, key, value in ROWS
    ]
    assert_same_rows(ranked_df, expected)


def test_running_totals(spark):
    totals_df = ordering.with_running_total(
        create_df(spark, ROWS, ROW_SCHEMA), "value", ["key"], ["group"]
    )
    expected = [
        (
            *row,
            sum(v for g, k, v in ROWS if g == row[0] and k <= row[1]),
            sum(get_group_values(row[0])),
        )
        for row in ROWS
    ]
    assert_same_rows(totals_df, expected)


def test_exact_quantiles_use_nearest_rank(spark):
    quantiles = {"low": Fraction(1, 5), "median": Fraction(1, 2), "top": Fraction(1)}
    expected = []
    for group in {row[0] for row in ROWS}:
        values = sorted(get_group_values(group))
        ranks = (ceil(quantile * len(values)) for quantile in quantiles.values())
        expected.append((group, len(values), *(values[rank - 1] for rank in ranks)))
    df = create_df(spark, ROWS, ROW_SCHEMA)
    assert_same_rows(
        ordering.compute_exact_quantiles(df, "value", ["group"], quantiles), expected
    )


def test_rank_uses_multiple_partitions_when_all_rows_tie(spark):
    ranked_df = ordering.with_rank(
        spark.range(8000).withColumn("value", lit(1)), "value", "id"
    )
    assert ranked_df.select("rank", "group_total").distinct().collect() == [(1, 8000)]
    assert max(rows_per_task(ranked_df)) < 4000


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_n_df = ordering.get_top_n_per_group(
        create_df(spark, ROWS, ROW_SCHEMA), ["group"], [desc("key")], 2
    )
    assert get_physical_plan(top_n_df).count("WindowGroupLimit") == 2
    big_group_rows = [row for row in ROWS if row[0] == "big"]
    assert_same_rows(
        top_n_df.filter("group = 'big'"),
        [(*big_group_rows[-1], 1), (*big_group_rows[-2], 2)],
    )


def test_latest_record_per_key_preserves_nulls(spark):
    df = create_df(
        spark,
        [("a", None, 1), ("a", 2, None), ("a", 1, 3), (None, None, 4)],
        ROW_SCHEMA,
    )
    latest_df = ordering.get_latest_per_key(df, ["group"], ["key"])
    assert_same_rows(latest_df, [("a", 2, None), (None, None, 4)])
