"""Tests that clustered deduplication matches ``distinct`` and co-locates each customer's rows."""

from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.builders import NAN, create_df, product, sale, write_tables
from tests.comparison import assert_matches_sql, get_physical_plan, rows_per_task
from tillroll.operators import distinct
from tillroll.plans.expected_sql import SILVER_ROWS
from tillroll.plans.silver import build_silver_from_feeds


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 50)


def test_matches_distinct_for_nulls_nans_and_signed_zeros(spark):
    prices = (None, NAN, -0.0, 0.0)
    notes = (None, "", "a", "A")
    rows = [
        (key, price, note)
        for key in (None, *range(99))
        for price in prices
        for note in notes
    ]
    rows = create_df(
        spark, rows * 2, {"key": "bigint", "unit.price": "double", "note": "string"}
    )
    deduped_df = distinct.deduplicate_clustered(rows, col("key"))
    assert sorted(map(repr, deduped_df.collect())) == sorted(
        map(repr, rows.distinct().collect())
    )


def test_hot_key_is_spread_across_partitions(spark, as_on_a_cluster):
    rows = [(i if i % 2 else None, i) for i in range(1000)]
    rows = create_df(
        spark, rows + [(None, 0)] * 200, {"key": "bigint", "number": "bigint"}
    )
    partition_sizes = rows_per_task(distinct.deduplicate_clustered(rows, col("key")))
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 200


def test_clustered_silver_matches_reference_sql(spark, awkward_tables):
    assert_matches_sql(
        build_silver_from_feeds(spark, awkward_tables), SILVER_ROWS, awkward_tables
    )


@pytest.mark.parametrize("limit", ["10m", "200"])
def test_clusters_sales_by_customer_in_one_shuffle(spark, configure, tmp_path, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    sales = [sale(i, email=f"buyer{i % 500}@example.com") for i in range(1000)]
    sales += [sale(-1, price=None), sale(-2, email=" BUYER7@example.com")]
    products = map(product, [2, *range(50)])
    data_dir = write_tables(tmp_path, txn_feed_a=sales, product_catalog=products)
    silver_df = build_silver_from_feeds(spark, data_dir)
    customers = [row.email_masked for row in silver_df.collect()]
    assert len(customers) == 1002 and len(list(groupby(customers))) == 501
    final_plan = get_physical_plan(silver_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("- Exchange hashpartitioning(_cluster") == 1


def test_packed_strings_round_trip_without_collisions(spark):
    # The control characters and invalid UTF-8 are synthetic test data.
    texts = (
        None,
        b"",
        b"a",
        b"a\x1f",
        b"\x1fa",
        b"\x1e",
        b"\xff",
        b"\xfe",
        "é😀\0".encode(),
    )
    rows = [
        (key, a, b) for key in (*range(60), *[None] * 40) for a in texts for b in texts
    ]
    rows = create_df(spark, rows, {"key": "bigint", "one": "binary", "two": "binary"})
    string_df = rows.selectExpr("string(one) AS `a.b`", "key", "string(two) AS two")
    deduped_df = distinct.deduplicate_clustered(string_df.union(string_df), col("key"))
    assert deduped_df.dtypes == string_df.dtypes
    binary_df = deduped_df.selectExpr(
        "key", "binary(`a.b`) AS one", "binary(two) AS two"
    )
    assert sorted(map(repr, binary_df.collect())) == sorted(
        map(repr, rows.distinct().collect())
    )


def test_sales_with_missing_prices_stay_clustered_with_large_catalog(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", 200)
    sales = [
        sale(i, email=f"buyer{i}@example.com", product_id=i % 5, price=price)
        for i in range(400)
        for price in (10.0, None, NAN)
    ]
    products = [*map(product, [2, *range(50)]), product(3, 7.0)]
    data_dir = write_tables(
        tmp_path, txn_feed_a=sales, txn_feed_b=sales, product_catalog=products
    )
    silver_df = build_silver_from_feeds(spark, data_dir)
    assert len(list(groupby(row.email_masked for row in silver_df.collect()))) == 400
    assert_matches_sql(silver_df, SILVER_ROWS, data_dir)


@pytest.mark.parametrize("limit", ["1", "-1"])
def test_silver_with_price_lookup_before_deduplication_matches_reference_sql(
    spark, configure, awkward_tables, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert_matches_sql(
        build_silver_from_feeds(spark, awkward_tables), SILVER_ROWS, awkward_tables
    )
