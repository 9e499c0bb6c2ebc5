"""Tests for reports and audits, using datasets small enough to verify by hand."""

import re
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tests.builders import make_arrival, create_df, product, sale, make_silver_row
from tests.comparison import assert_same_rows, get_physical_plan
from tillroll import schemas
from tillroll.quality.dates import detect_daily_volume_spikes
from tillroll.quality.deliveries import find_delivery_gaps
from tillroll.quality.keys import reconcile_feeds
from tillroll.quality.privacy import count_reidentifiable_customers
from tillroll.reports.dashboard import (
    compute_revenue_shares,
    build_executive_page,
    build_slicer_cube,
)
from tillroll.reports.returns import revenue_after_returns
from tillroll.reports.trends import month_over_month, build_revenue_bridge


def create_silver_df(spark, *rows):
    return create_df(spark, rows, schemas.SILVER)


def test_month_over_month_compares_only_consecutive_months(spark):
    revenue_by_month = {
        "2023-12": 8000,
        "2024-01": "7999.60",
        "2024-03": 0,
        "2024-04": 5,
    }
    silver_df = create_silver_df(
        spark,
        *(
            make_silver_row(revenue, f"{month}-09")
            for month, revenue in revenue_by_month.items()
        ),
    )
    expected = [(12, None), (1, Decimal("-0.01")), (3, None), (4, None)]
    assert_same_rows(
        month_over_month(silver_df).select("month_num", "mom_pct"), expected
    )


def test_revenue_bridge_reconciles_consecutive_years(spark):
    silver_df = create_silver_df(
        spark,
        make_silver_row(100, "2023-05-01", quantity=10),
        make_silver_row(180, "2024-05-01", quantity=15),
        make_silver_row(7, "2023-05-01", product_name="Stool"),
        make_silver_row(9, "2024-05-01", product_name=None),
        make_silver_row(1, "2021-05-01"),
    )
    assert_same_rows(
        build_revenue_bridge(silver_df), [("Furniture", 2024, 107, 50, 30, 9, -7, 189)]
    )


def test_revenue_bridge_includes_launched_and_discontinued_categories(spark):
    silver_df = create_silver_df(
        spark,
        make_silver_row(100, "2023-05-01"),
        make_silver_row(120, "2024-05-01"),
        make_silver_row(500, "2024-05-01", category="Toys"),
        make_silver_row(300, "2023-05-01", category="Books"),
    )
    expected = [
        ("Furniture", 2024, 100, 0, 20, 0, 0, 120),
        ("Toys", 2024, 0, 0, 0, 500, 0, 500),
        ("Books", 2024, 300, 0, 0, 0, -300, 0),
    ]
    assert_same_rows(build_revenue_bridge(silver_df), expected)


def test_dashboards_and_audits_handle_missing_optional_columns(spark):
    silver_df = create_silver_df(spark, make_silver_row()).drop("sales_channel")
    assert_same_rows(
        build_executive_page(silver_df, [2024]).select("panel"),
        [("total",), ("month",)],
    )
    assert_same_rows(
        compute_revenue_shares(silver_df), [("category", "Furniture", 10, 100.0)]
    )
    assert_same_rows(
        build_slicer_cube(silver_df).select("sales_channel"), [(None,)] * 8
    )
    feed_df = create_df(spark, [sale()], schemas.TRANSACTION).drop("discount")
    assert_same_rows(reconcile_feeds(feed_df, feed_df), [(1, 1, 1, 1, "agree")])


def test_returns_are_priced_like_sales_and_deduplicated(spark):
    return_row = sale(2, quantity=-1, price=None, discount=0.5)
    transactions_df = create_df(
        spark, [sale(1, quantity=4), return_row, return_row], schemas.TRANSACTION
    )
    catalog_df = create_df(spark, [product(price=8.0)], schemas.PRODUCT)
    assert_same_rows(
        revenue_after_returns(transactions_df, catalog_df), [(2024, 1, 40, 4, 36, 10.0)]
    )


def test_slicer_cube_does_not_shuffle_by_customer_after_explode(spark):
    plan = get_physical_plan(
        build_slicer_cube(
            create_silver_df(spark, make_silver_row(), make_silver_row(day=None))
        )
    )
    nodes_after_explode = plan.partition("Generate explode")[0].splitlines()
    shuffles = [node for node in nodes_after_explode if "Exchange" in node]
    assert len(shuffles) == 1 and "email_masked" not in shuffles[0]


def test_slicer_cube_counts_exactly_without_grouping_by_customer_after_explode(spark):
    days = [None, "2023-01-09", "2023-05-09", "2024-05-09"]
    labels = [None, "", "A"]
    rows = [
        make_silver_row(
            n, days[n % 4], category=labels[n % 3], sales_channel=labels[n % 5 % 3]
        )
        | {"email_masked": str(n * n % 23) if n % 11 else None}
        for n in range(200)
    ]
    rows = create_silver_df(spark, *rows)
    cube = rows.cube("year", "quarter", "category", "sales_channel")
    expected_df = cube.agg(F.sum("revenue"), count("*"), count_distinct("email_masked"))
    actual_df = build_slicer_cube(rows)
    plan_after_explode = get_physical_plan(actual_df).partition("Generate explode")[0]
    assert not re.search(r"keys=\[[^]]*email_masked", plan_after_explode)
    assert_same_rows(actual_df.drop("grouped_by"), expected_df)


def test_spike_detection_flags_default_date_but_not_busy_day(spark):
    january_rows = [
        make_silver_row(day=f"2024-01-{day:02}") for day in range(1, 32)
    ] * 2
    busy_day_rows = [make_silver_row(day="2024-01-16")] * 8
    default_date_rows = [make_silver_row(day="2020-01-01")] * 5
    spikes_df = detect_daily_volume_spikes(
        create_silver_df(
            spark,
            *january_rows,
            *busy_day_rows,
            *default_date_rows,
            *[make_silver_row(day=None)] * 9,
        )
    )
    assert_same_rows(spikes_df, [(date(2020, 1, 1), 50, 5, 0.0)])


def test_finds_closed_and_ongoing_delivery_gaps(spark):
    times = ["00:30", "02:29:59.9", "04:29:59.9", "05:00"]
    rows = [make_arrival(1, f"2025-01-01 {time}") for time in times]
    rows.append(make_arrival(2, "2025-01-01 01:00", source_system=schemas.FEED_B))
    expected = [
        ("feed_a", rows[1]["arrived_at"], rows[2]["arrived_at"], 7200),
        ("feed_b", datetime(2025, 1, 1, 1), None, 14_400),
    ]
    assert_same_rows(
        find_delivery_gaps(create_df(spark, rows, schemas.ARRIVAL), hours=2), expected
    )


def test_finds_initial_delivery_gap_for_late_or_missing_source(spark):
    hourly_arrivals = [
        make_arrival(hour, f"2025-01-01 0{hour}:00") for hour in range(6)
    ]
    start = hourly_arrivals[0]["arrived_at"]
    end = hourly_arrivals[-1]["arrived_at"]
    missing_source_gaps_df = find_delivery_gaps(
        create_df(spark, hourly_arrivals, schemas.ARRIVAL), hours=2
    )
    assert_same_rows(missing_source_gaps_df, [("feed_b", start, None, 18_000)])
    late_arrival = make_arrival(9, str(end), source_system=schemas.FEED_B)
    late_source_gaps_df = find_delivery_gaps(
        create_df(spark, [*hourly_arrivals, late_arrival], schemas.ARRIVAL), hours=2
    )
    assert_same_rows(late_source_gaps_df, [("feed_b", start, end, 18_000)])


def test_customers_with_shared_or_missing_names_are_not_reidentifiable(spark):
    customers = [
        ("a", "Ada"),
        ("a", "A."),
        ("b", "Bo"),
        ("c", "Bo"),
        ("d", "Not Provided"),
    ]
    rows = [
        make_silver_row(email_masked=digest, customer_name=name)
        for digest, name in customers
    ]
    rows.append(make_silver_row(email_masked="MASKED_NONE", customer_name="Ada"))
    assert_same_rows(
        count_reidentifiable_customers(create_silver_df(spark, *rows)),
        [("Northby", 4, 1, 25.0)],
    )
