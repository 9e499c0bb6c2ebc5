"""Tests for building silver from raw feeds: cleaning rules, input validation and query plans."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, rand

from tests.builders import (
    NAN,
    create_df,
    append_parquet_file,
    product,
    sale,
    schema_without,
    write_tables,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tillroll import schemas
from tillroll.operators.feeds import count_duplicates, normalize_headers, union_feeds
from tillroll.operators.selections import filter_dated_rows
from tillroll.plans.silver import build_silver, read_silver, build_silver_from_feeds
from tillroll.quality.accounting import compute_stage_counts
from tillroll.reports.rankings import top_ten_cities
from tillroll.rules import CleaningRules, load_rules
from tillroll.schemas import SchemaError
from tillroll.sinks.batches import BatchTable
from tillroll.sources.tables import conform_to_schema, read_catalog, read_feeds


@pytest.fixture
def catalog(spark):
    return create_df(
        spark, [product(1, 7.0), product(2, 3.0), product(2, 4.0)], schemas.PRODUCT
    )


def feed(spark, *rows):
    return create_df(spark, rows, schemas.TRANSACTION)


def test_cleans_dirty_row_end_to_end(spark, catalog):
    raw_row = sale(
        customer_name=None,
        email=" Not Provided",
        phone=None,
        city=None,
        product_name=" desk LAMP",
        category="elec ",
        price=NAN,
        quantity=3,
        discount=0.125,
        payment_method="UPI",
        sales_channel=" ",
        transaction_date="04/02/2024",
    )
    silver_df = build_silver(feed(spark, raw_row), catalog)
    assert silver_df.dtypes == list(schemas.SILVER.items())
    text_values = ("Not Provided", "Unknown", "Desk Lamp", "Electronics")
    date_values = (date(2024, 4, 2), 2024, 4, "April", 2, "Tuesday")
    expected = (
        1,
        1,
        *text_values,
        7.0,
        3,
        0.125,
        "Upi",
        "",
        None,
        *date_values,
        "MASKED_NONE",
        "MASKED_NONE",
    )
    assert silver_df.collect() == [(*expected, Decimal("18.38"))]


def test_silver_drops_invalid_rows_and_exact_duplicates(spark, catalog):
    valid_rows = [
        sale(1),
        sale(1),
        sale(2),
        sale(2, city="NORTHBY"),
        sale(3, discount=1.0),
    ]
    valid_rows += [
        sale(4, product_id=2, price=None),
        sale(5, product_id=None, transaction_date="soon"),
    ]
    invalid_rows = [sale(6, quantity=quantity) for quantity in (0, -1, None)]
    invalid_rows += [sale(7, discount=discount) for discount in (None, NAN, 1.5)]
    invalid_rows += [sale(8, product_id=9, price=None)]
    silver_df = build_silver(feed(spark, *valid_rows, *invalid_rows), catalog)
    expected_revenues = [
        (1, "10"),
        (2, "10"),
        (2, "10"),
        (3, "0"),
        (4, "3"),
        (4, "4"),
        (5, "10"),
    ]
    expected_rows = [
        (txn_id, Decimal(f"{revenue}.00")) for txn_id, revenue in expected_revenues
    ]
    assert_same_rows(silver_df.select("transaction_id", "revenue"), expected_rows)


def test_silver_is_independent_of_feed_column_and_row_order(spark, awkward_tables):
    reordered_feeds = {
        name: df.select(*sorted(df.columns)).orderBy(rand(1))
        for name, df in reversed(read_feeds(spark, awkward_tables).items())
    }
    silver_df = build_silver(
        union_feeds(reordered_feeds), read_catalog(spark, awkward_tables)
    )
    assert_same_rows(
        silver_df.select(*schemas.SILVER),
        build_silver_from_feeds(spark, awkward_tables),
    )


def test_supports_custom_rules_and_extra_columns(spark, catalog):
    rules = CleaningRules(
        null_fills={"till no.": "None"},
        category_names={"Furniture": "Living"},
        date_formats=("dd.MM.yyyy",),
        contact_columns=("email", "phone", "customer_name"),
    )
    raw_df = feed(spark, sale(transaction_date="04.02.2024"))
    row = build_silver(
        raw_df.withColumn("till no.", col("remarks")), catalog, rules
    ).first()
    assert (row["till no."], row.category, row.month_name) == (
        "None",
        "Living",
        "February",
    )
    assert "customer_name" not in row and len(row.customer_name_masked) == 64


@pytest.mark.parametrize(
    "text", ["formats = []", 'contact_columns = "email"', "null_fills = []"]
)
def test_rejects_invalid_rules_file(tmp_path, text):
    (tmp_path / "rules.toml").write_text(text)
    with pytest.raises(ValueError, match=text.split()[0]):
        load_rules(tmp_path / "rules.toml")


def test_rejects_feeds_with_mismatched_columns(spark):
    feed_df = feed(spark, sale())
    with pytest.raises(SchemaError, match="east lacks phone; west lacks city"):
        union_feeds({"east": feed_df.drop("phone"), "west": feed_df.drop("city")})


def test_schema_error_lists_missing_required_columns(spark, catalog):
    with pytest.raises(SchemaError, match="lacks required columns: email, price"):
        build_silver(feed(spark, sale()).drop("price", "email"), catalog)


def test_rejects_headers_that_collide_after_normalization(spark):
    with pytest.raises(SchemaError, match="more than once: unit_price"):
        normalize_headers(
            create_df(spark, [], {"Unit Price": "double", "unit-price": "double"})
        )


def test_conform_to_schema_renames_casts_and_reorders_columns(spark):
    source_schema = {
        "Note": "string",
        " Phone": "bigint",
        "PRODUCT-ID": "int",
        "(Price)": "int",
    }
    conformed_df = conform_to_schema(
        create_df(spark, [("x", 5550100, 1, 2)], source_schema),
        schemas.TRANSACTION,
        [],
        "feed",
    )
    assert conformed_df.schema.simpleString() == (
        "struct<phone:string,product_id:bigint,price:double,note:string>"
    )
    assert conformed_df.collect() == [("5550100", 1, 2.0, "x")]


@pytest.mark.parametrize("column", ["quantity", "phone"])
def test_conform_to_schema_rejects_lossy_casts(spark, column):
    with pytest.raises(SchemaError, match=f"feed holds {column} as double"):
        conform_to_schema(
            create_df(spark, [(1.5,)], {column: "double"}),
            schemas.TRANSACTION,
            [],
            "feed",
        )


def test_stage_counts_fail_if_union_loses_rows(spark, catalog):
    feed_df = feed(spark, sale())
    counts_df = compute_stage_counts(
        {"east": feed_df, "west": feed_df}, count_duplicates(feed_df), catalog
    )
    with pytest.raises(SparkRuntimeException, match="hold 2 rows, but 1 were combined"):
        counts_df.collect()


def test_silver_plan_has_one_shuffle_and_no_python_udfs(spark, small_tables):
    plan = get_physical_plan(build_silver_from_feeds(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("GreaterThan(quantity,0)") == 2
    assert "Python" not in plan


def test_silver_shuffles_feeds_once_with_large_catalog(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", 200)
    sales = [sale(1), sale(2, price=None)]
    products = map(product, [2, *range(50)])
    data_dir = write_tables(tmp_path, txn_feed_a=sales, product_catalog=products)
    silver_df = build_silver_from_feeds(spark, data_dir)
    assert [row.revenue for row in silver_df.collect()] == [10, 10]
    final_plan = get_physical_plan(silver_df).partition("== Initial Plan ==")[0]
    shuffles = [
        node
        for node in final_plan.splitlines()
        if "- Exchange hashpartitioning" in node
    ]
    assert sum("transaction_id" in node for node in shuffles) == 1


def test_report_on_published_silver_prunes_columns(spark, large_silver):
    plan = get_physical_plan(top_ten_cities(spark, large_silver))
    assert "ReadSchema: struct<city:string,revenue:decimal(18,2)>" in plan
    assert "Join" not in plan


def test_date_filter_on_published_silver_is_pushed_down(spark, large_silver):
    dated_df = filter_dated_rows(read_silver(spark, large_silver))
    assert "PushedFilters: [IsNotNull(transaction_date)]" in get_physical_plan(dated_df)


def test_feed_files_allow_header_variants_but_not_missing_columns(spark, tmp_path):
    landing_dir = tmp_path / "odd name+%20"
    schema_without_discount = schema_without(schemas.TRANSACTION, "discount")
    data_dir = write_tables(landing_dir, txn_feed_a=[sale(1)])
    header_variant_row = sale(2) | {"(Discount)": 0.5}
    append_parquet_file(
        landing_dir,
        "txn_feed_a",
        [header_variant_row],
        schema_without_discount | {"(Discount)": "double"},
    )
    assert_same_rows(read_silver(spark, data_dir).select("revenue"), [(10,), (5,)])

    append_parquet_file(landing_dir, "txn_feed_a", [sale(3)], schema_without_discount)
    with pytest.raises(SchemaError, match=r"\.parquet lacks discount"):
        read_silver(spark, data_dir)


def test_read_silver_returns_only_committed_batches(spark, catalog, tmp_path):
    silver_dir = tmp_path / "retail_silver"
    (silver_dir / "batch_id=0" / "_temporary").mkdir(parents=True)
    with pytest.raises(LookupError, match="only partly written"):
        read_silver(spark, str(tmp_path))

    silver_df = build_silver(create_df(spark, [sale()], schemas.TRANSACTION), catalog)
    for batch_id in range(2):
        BatchTable(spark, str(silver_dir), schemas.SILVER).write(silver_df, batch_id)
    (silver_dir / "batch_id=1" / "_SUCCESS").unlink()
    assert_same_rows(read_silver(spark, str(tmp_path)), silver_df)
