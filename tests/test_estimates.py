"""Tests that sketches and samples match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, rand, sort_array, when

from tests.builders import create_df, make_silver_row
from tests.comparison import assert_same_rows, run_sql
from tillroll import schemas
from tillroll.plans.expected_sql import REVENUE_BY_CITY
from tillroll.plans.silver import read_silver
from tillroll.quality.samples import stratified_audit_sample, stratified_sample
from tillroll.reports import sketches
from tillroll.reports.expected_sql import TRAILING_CUSTOMERS
from tillroll.sinks.warehouse import Warehouse


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(exact / 10, 3) for error, exact in errors)
    assert (
        sum(error <= max(exact / 20, 1) for error, exact in errors)
        >= 0.95 * len(errors)
        > 0
    )


def test_estimated_customers_per_city(spark, large_tables, large_silver):
    exact = {
        city: metrics
        for city, *metrics in run_sql(REVENUE_BY_CITY, large_tables).fetchall()
    }
    rows = sketches.approx_unique_customers_by_city(spark, large_silver).collect()
    totals = {row.city: [row.total_revenue, row.transaction_count] for row in rows}
    assert totals == {city: metrics[:2] for city, metrics in exact.items()}
    assert_close_counts([(row.approx_customers, exact[row.city][2]) for row in rows])


def test_trailing_customers_from_stored_sketches(
    spark, large_tables, large_silver, tmp_path
):
    exact = {
        row[:2]: row[2:] for row in run_sql(TRAILING_CUSTOMERS, large_tables).fetchall()
    }
    rows = sketches.rolling_customer_sketches(
        spark, large_silver, str(tmp_path)
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    pairs = [pair for row in rows for pair in zip(row[2:], exact[row[:2]], strict=True)]
    assert_close_counts(pairs)
    sketches_df = Warehouse(spark, tmp_path).table(sketches.SKETCH_TABLE)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000


def test_trailing_customers_skips_months_without_sales(spark):
    visits = [
        ("a", "2023-11-05"),
        ("a", "2024-01-31"),
        ("b", "2023-11-30"),
        ("c", "2024-02-01"),
    ]
    visits += [("MASKED_NONE", "2024-03-01"), ("d", None)]
    rows = [make_silver_row(day=day, email_masked=customer) for customer, day in visits]
    monthly_df = sketches.build_monthly_customer_sketches(
        create_df(spark, rows, schemas.SILVER)
    )
    expected = [
        (date(2023, 11, 1), 2, 2),
        (date(2024, 1, 1), 1, 2),
        (date(2024, 2, 1), 1, 2),
    ]
    assert_same_rows(
        sketches.estimate_trailing_customers(monthly_df).drop("category"), expected
    )


@pytest.mark.parametrize("tables", ["large_silver", "awkward_tables"])
def test_quantiles_are_observed_values_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sorted_revenue = sort_array(collect_list("revenue"))
    revenues = dict(
        read_silver(spark, data_dir).groupBy("category").agg(sorted_revenue).collect()
    )
    for category, count, *quantiles in sketches.approx_order_value_quantiles(
        spark, data_dir
    ).collect():
        values = revenues.pop(category)
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.002) * count
            assert bisect_right(values, value) >= (probability - 0.002) * count
    assert not revenues


def test_audit_sample_is_one_percent_of_each_category(spark, large_silver):
    sample_df = stratified_audit_sample(spark, large_silver)
    silver_df = read_silver(spark, large_silver)
    sizes = silver_df.groupBy("category").count().collect()
    counts_df = sample_df.groupBy("category", "category_rows").count()
    assert_same_rows(
        counts_df, [(category, size, ceil(size / 100)) for category, size in sizes]
    )
    records_df = sample_df.drop("category_rows")
    assert records_df.exceptAll(silver_df.select(*records_df.columns)).count() == 0


def test_sample_is_order_independent_and_represents_duplicates_proportionally(spark):
    row_id = col("id")
    stratum = (
        when(row_id < 3, None).when(row_id < 14, "").otherwise("large").alias("stratum")
    )
    df = spark.range(30_014).select(
        stratum, when(row_id % 3 > 0, row_id).alias("value")
    )
    sample = stratified_sample(df, "stratum", one_in=10).collect()
    assert Counter(row.stratum for row in sample) == {None: 1, "": 2, "large": 3000}
    assert sum(row.value is None for row in sample) == pytest.approx(1000, abs=100)
    assert sum((row.value or 0) > 15_000 for row in sample) == pytest.approx(
        1000, abs=100
    )
    assert_same_rows(
        stratified_sample(df.orderBy(rand(1)), "stratum", one_in=10), sample
    )
