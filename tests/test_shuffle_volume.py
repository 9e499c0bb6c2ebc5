"""Tests that jobs shuffle no more rows or bytes than necessary."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha512

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, lit, sha2, when

from tests.builders import NAN, create_df, product, sale, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tillroll import schemas
from tillroll.incremental.loads import MonthlyTrendLoader
from tillroll.operators import distinct, joins
from tillroll.plans.erasure import erase_customers
from tillroll.plans.expected_sql import PUBLISHED_TABLES, SILVER_ROWS
from tillroll.plans.gold import revenue_by_city
from tillroll.plans.refresh import publish_layers
from tillroll.plans.silver import SILVER_TABLE, build_silver, silver_csv_export
from tillroll.quality.keys import duplicates_after_cleaning
from tillroll.sinks.warehouse import Warehouse

NUM_SALES = 20_000


@contextmanager
def shuffles(spark) -> Iterator[Counter]:
    """Yield the block's shuffle write metrics (``rows`` and ``bytes``), populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    jobs = map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    for stage_id in {
        job_stage_id for job in jobs if job for job_stage_id in job.stageIds
    }:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )


def create_sales_df(spark, num_customers: int = 1000) -> DataFrame:
    """Create distinct sales of 10.00 each for synthetic customers."""
    columns = {
        name: lit(value).cast(schemas.TRANSACTION[name])
        for name, value in sale().items()
    }
    columns["transaction_id"] = col("id")
    columns["email"] = format_string("buyer%d@example.com", col("id") % num_customers)
    return spark.range(NUM_SALES).withColumns(columns).drop("id")


def create_single_product_df(spark) -> DataFrame:
    return create_df(spark, [product()], schemas.PRODUCT)


def test_bulk_erasure_does_not_shuffle_unaffected_customers(spark, configure, tmp_path):
    sales_df = create_sales_df(spark)
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace(
        SILVER_TABLE, build_silver(sales_df, create_single_product_df(spark))
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 200)
    with shuffles(spark) as metrics:
        silver_df = erase_customers(
            warehouse, sales_df.filter("transaction_id < 30").select("email")
        )
    erasure_flags_df = silver_df.select(
        "transaction_id", col("email_masked") == "MASKED_NONE"
    )
    assert_same_rows(
        erasure_flags_df, [(txn_id, txn_id % 1000 < 30) for txn_id in range(NUM_SALES)]
    )
    assert 0 < metrics["rows"] < NUM_SALES / 3


def test_sparse_lookup_join_handles_null_duplicate_and_narrower_type_keys(
    spark, as_on_a_cluster
):
    facts_df = create_df(
        spark, enumerate([None, 1, *range(300)]), {"number": "int", "key": "bigint"}
    )
    lookup_rows = list(enumerate([None, 1, 1, 2, 999]))
    for key_type in ("bigint", "int"):
        lookup_df = create_df(spark, lookup_rows, {"entry": "int", "key": key_type})
        expected = facts_df.join(lookup_df, "key", "left").collect()
        assert_same_rows(
            joins.sparse_lookup_join(facts_df, lookup_df, ["key"]), expected
        )


@pytest.mark.parametrize("rows_per_task", [NUM_SALES, NUM_SALES // 4])
def test_many_duplicate_products_do_not_reshuffle_feeds(
    spark, configure, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", rows_per_task)
    configure("spark.sql.autoBroadcastJoinThreshold", 200)
    txn_id = col("transaction_id")
    overrides = {"product_id": txn_id % 500, "price": when(txn_id >= 100, 10.0)}
    create_sales_df(spark).withColumns(overrides).write.parquet(
        feed_path := str(tmp_path / "feed")
    )
    catalog_df = create_df(
        spark, [product(n, 7.0) for n in (*range(500), *range(20))], schemas.PRODUCT
    )
    with shuffles(spark) as metrics:
        silver_rows = build_silver(spark.read.parquet(feed_path), catalog_df).collect()
    expected = {
        (n, 10 if n >= 100 else 7): 1 + (n % 500 < 20) for n in range(NUM_SALES)
    }
    assert Counter((row.transaction_id, row.revenue) for row in silver_rows) == expected
    assert NUM_SALES <= metrics["rows"] < 1.4 * NUM_SALES


def test_customer_count_is_exact_without_shuffling_digests_as_strings(spark):
    digests_df = spark.range(NUM_SALES).select(sha2(col("id").cast("string"), 256))
    edge_cases = ["6a" * 32, "6a" * 32, "6A" * 32, "j" * 32, "MASKED_NONE", "", None]
    customers_df = create_df(spark, zip(edge_cases), {"email_masked": "string"}).union(
        digests_df
    )
    sale_columns = {
        "city": lit("Northby"),
        "revenue": lit(1).cast(schemas.SILVER["revenue"]),
    }
    with shuffles(spark) as metrics:
        (city_row,) = revenue_by_city(customers_df.withColumns(sale_columns)).collect()
    assert city_row.unique_customers == NUM_SALES + 5
    assert 32 < metrics["bytes"] / NUM_SALES < 56


def test_export_deduplicates_without_shuffling_full_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 5000)
    sales = [sale(n, remarks=sha512(b"%d" % n).hexdigest()) for n in range(NUM_SALES)]
    data_dir = write_tables(tmp_path, txn_feed_a=sales, txn_feed_b=sales[:200])
    with shuffles(spark) as metrics:
        exported_df = silver_csv_export(spark, data_dir)
    assert sorted(row.transaction_id for row in exported_df.collect()) == list(
        range(NUM_SALES)
    )
    assert 0 < metrics["bytes"] / NUM_SALES < 40


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_large_export_matches_reference_sql(
    spark, configure, awkward_tables, monkeypatch, limit
):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert_matches_sql(
        silver_csv_export(spark, awkward_tables), SILVER_ROWS, awkward_tables
    )


def test_minimal_shuffle_deduplication_matches_distinct(spark, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 50)
    prices = (None, NAN, -0.0, 0.0, 1.0)
    rows = [(key, old, new) for key in (None, 1, 2) for old in prices for new in prices]
    rows += rows[:30] + [(key, -0.0, None) for key in range(3, 20)]
    rows = create_df(
        spark, rows, {"hash": "bigint", "old.price": "double", "count": "double"}
    )
    deduplicated_df = distinct.deduplicate_with_minimal_shuffle(rows)
    assert sorted(map(repr, deduplicated_df.collect())) == sorted(
        map(repr, rows.distinct().collect())
    )


def test_finds_duplicates_without_shuffling_all_of_silver(spark, tmp_path):
    sales = [
        sale(txn_id, email=f"buyer{txn_id}@example.com") for txn_id in range(NUM_SALES)
    ]
    data_dir = write_tables(
        tmp_path, txn_feed_a=sales, txn_feed_b=[sales[7] | {"city": "NORTHBY"}]
    )
    with shuffles(spark) as metrics:
        duplicates = duplicates_after_cleaning(spark, data_dir).collect()
    assert [
        (row.transaction_id, row.copies, row.excess_revenue) for row in duplicates
    ] == [(7, 2, 10)]
    assert 0 < metrics["bytes"] / NUM_SALES < 64


def test_monthly_trend_loader_deduplicates_without_shuffling_full_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 5000)
    sales_df = create_sales_df(spark).withColumn(
        "remarks", expr("sha2(string(transaction_id), 512)")
    )
    loader = MonthlyTrendLoader(
        Warehouse(spark, tmp_path), create_single_product_df(spark)
    )
    with shuffles(spark) as metrics:
        loader.apply(sales_df.union(sales_df.filter("transaction_id < 200")), 0)
    assert_same_rows(loader.growth(), [(2024, 1, 10 * NUM_SALES, NUM_SALES, 0, 0)])
    assert 0 < metrics["bytes"] / NUM_SALES < 100


def test_silver_shuffles_fewer_bytes_than_plain_distinct(spark, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 5000)
    text_columns = (
        "customer_name",
        "city",
        "product_name",
        "category",
        "payment_method",
        "remarks",
    )
    overrides = {
        name: expr(
            f"left('Miscellaneous', 2 + pmod(hash(transaction_id, '{name}'), 4) * 3)"
        )
        for name in text_columns
    }
    sales_df = create_sales_df(spark).withColumns(overrides)
    with shuffles(spark) as baseline_metrics:
        sales_df.repartition("email").distinct().collect()
    with shuffles(spark) as metrics:
        silver_rows = (
            build_silver(sales_df, create_single_product_df(spark))
            .select("transaction_id", *text_columns)
            .collect()
        )
    assert sorted(silver_rows) == sorted(
        sales_df.select("transaction_id", *text_columns).collect()
    )
    assert 0 < metrics["bytes"] < 0.8 * baseline_metrics["bytes"]


def test_refresh_does_not_shuffle_sales_with_invalid_revenue(spark, tmp_path):
    invalid_overrides = (
        {"discount": None},
        {"discount": NAN},
        {"discount": 1.5},
        {"price": -1.0},
    )
    invalid_sales = [
        sale(txn_id, **invalid_overrides[txn_id % 4]) for txn_id in range(NUM_SALES)
    ]
    edge_case_sales = [
        sale(product_id=product_id, price=price, discount=discount)
        for product_id in (1, 2, 3)
        for price in (None, NAN, -10.0, -0.001, 0.0, 10.0, float("inf"))
        for discount in (None, NAN, -0.5, 0.0, 1.0, 1.00001, 1.5)
    ]
    catalog_rows = [product(1, 10.0), product(2, -10.0)]
    data_dir = write_tables(
        tmp_path,
        txn_feed_a=invalid_sales,
        txn_feed_b=edge_case_sales,
        product_catalog=catalog_rows,
    )
    with shuffles(spark) as metrics:
        published_df = publish_layers(spark, data_dir)
    assert_matches_sql(published_df, PUBLISHED_TABLES, data_dir)
    assert 0 < metrics["rows"] < NUM_SALES / 10
