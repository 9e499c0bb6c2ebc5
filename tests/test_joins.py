"""Join operators match a plain join under every strategy and spread hot keys across tasks."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from tests.builders import NAN, create_df
from tests.comparison import assert_same_rows, get_physical_plan, rows_per_task
from tillroll.operators.copies import repeat_rows
from tillroll.operators.joins import as_of_join, fits_broadcast, lookup_join
from tillroll.operators.pricing import with_backfilled_price

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, configure, how, limit):
    configure(BROADCAST_THRESHOLD_KEY, limit)
    facts_df = create_df(
        spark, [(1,)] * 50 + [(2,), (3,), (None,)] * 2, {"key": "bigint"}
    )
    lookup_rows = [(1, "a"), (1, "a"), (2, None), (4, "d"), (None, "e")]
    lookup_df = create_df(spark, lookup_rows, {"key": "bigint", "value": "string"})
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_lookup_join_spreads_skewed_key_across_partitions(spark, as_on_a_cluster):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts_df = spark.range(60_000, numPartitions=64).select(skewed_key)
    lookup_df = spark.range(99).toDF("key")
    assert max(rows_per_task(facts_df.join(lookup_df, "key", "left"))) > 20_000
    assert max(rows_per_task(lookup_join(facts_df, lookup_df, ["key"]))) < 15_000


def test_fits_broadcast_uses_uncompressed_size_not_file_size(
    spark, configure, tmp_path
):
    spark.range(100).select(repeat(lit("x"), 10_000)).write.parquet(
        str(tmp_path / "texts")
    )
    text_df = spark.read.parquet(str(tmp_path / "texts"))
    assert fits_broadcast(text_df)
    configure(BROADCAST_THRESHOLD_KEY, "900k")
    assert not fits_broadcast(text_df)
    assert fits_broadcast(text_df.limit(0))


@pytest.mark.parametrize(
    ("limit", "steps"),
    [("10m", []), ("200", ["SortMergeJoin", "Union"]), ("-1", ["SortMergeJoin"])],
)
def test_price_backfill_is_consistent_across_join_strategies(
    spark, configure, limit, steps
):
    configure(BROADCAST_THRESHOLD_KEY, limit)
    schema = {"product_id": "bigint", "price": "double"}
    catalog_rows = [(1, 5.0), (2, 6.0), (2, 7.0), (3, NAN), (None, 9.0), (None, 9.0)]
    catalog_df = create_df(
        spark, catalog_rows + [(key, 1.0) for key in range(100, 150)], schema
    )
    sales = [
        (1, 0.0),
        (1, NAN),
        (2, -1.0),
        (2, None),
        (3, None),
        (4, NAN),
        (None, None),
    ]
    backfilled_df = with_backfilled_price(create_df(spark, sales, schema), catalog_df)
    assert [
        step
        for step in ("SortMergeJoin", "Union")
        if step in get_physical_plan(backfilled_df)
    ] == steps
    expected = [(1, 0.0, "feed"), (2, -1.0, "feed"), (2, -1.0, "feed")]
    expected += [(1, 5.0, "catalog"), (2, 6.0, "catalog"), (2, 7.0, "catalog")]
    assert_same_rows(
        backfilled_df, expected + [(key, None, "none") for key in (3, 4, None)]
    )


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = Random(2)
    days = [None, *(date(2024, 1, 1) + timedelta(days=offset) for offset in range(12))]
    key_day_pairs = [(key, day) for key in (1, 2, 3, None) for day in days]
    events = rng.choices(key_day_pairs, k=120)
    states = [
        (*pair, rng.choice([None, 1, 2, 3])) for pair in rng.sample(key_day_pairs, 20)
    ]

    def get_value_as_of(key, day):
        history = [
            state for state in states if key and day and state[1] and state[0] == key
        ]
        values_by_start = {start: value for _, start, value in history if start <= day}
        return values_by_start[max(values_by_start)] if values_by_start else None

    schema = {"key": "bigint", "day": "date"}
    joined_df = as_of_join(
        create_df(spark, events, schema),
        create_df(spark, states, schema | {"n": "int"}),
        ["key"],
        "day",
    )
    assert_same_rows(joined_df, [(*event, get_value_as_of(*event)) for event in events])


def test_repeat_rows_spreads_copies_across_partitions(spark):
    repeat_counts = [
        ("hot", 4001),
        ("even", 100),
        ("few", 2),
        ("none", 0),
        ("unknown", None),
    ]
    df = create_df(spark, repeat_counts, {"name": "string", "times": "bigint"})
    repeated_df = repeat_rows(df, col("times"), block=50)
    expected = [(*row, i + 1) for row in repeat_counts for i in range(row[1] or 0)]
    assert_same_rows(repeated_df, expected)
    assert max(rows_per_task(repeated_df)) < 1500
