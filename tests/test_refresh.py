"""Test full refreshes: reruns, failure recovery, dropped feed columns and workbook ingestion."""

import logging
from pathlib import Path

import pytest

from tests.builders import create_df, product, sale, make_upload, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.workbook_files import build_workbook_from_records
from tillroll import schemas
from tillroll.plans import bronze, gold, refresh
from tillroll.plans.analyst import register_published_tables, validate_gold
from tillroll.plans.expected_sql import FEEDS, build_published_tables_sql
from tillroll.plans.silver import CSV_EXPORT, SILVER_TABLE, build_silver
from tillroll.quality.expected_sql import STAGE_COUNTS
from tillroll.session import get_shared_folder
from tillroll.sinks.warehouse import Warehouse

TABLES = [SILVER_TABLE, *(table.name for table in gold.GOLD_TABLES)]

INITIAL_SALES = [sale(1)]
UPDATED_SALES = [
    sale(1),
    sale(2, city="Southby", product_name=None, transaction_date=None),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "tables")


@pytest.fixture
def catalog(spark):
    return create_df(spark, [product()], schemas.PRODUCT)


@pytest.fixture
def run(spark, warehouse, catalog):
    def run_refresh(rows, without=(), **options):
        feeds = {"feed": create_df(spark, rows, schemas.TRANSACTION).drop(*without)}
        return refresh.refresh_from_feeds(feeds, catalog, warehouse, **options)

    return run_refresh


def get_revenue_totals(warehouse) -> dict:
    tables = {name: warehouse.table(name) for name in warehouse.table_names()}
    return {
        row[0]: row.total_revenue for row in refresh.summarize_outputs(tables).collect()
    }


@pytest.mark.parametrize(
    ("finished", "run_id"), [(1, "tonight"), (4, "tonight"), (3, None)]
)
def test_rerun_completes_interrupted_refresh(run, warehouse, finished, run_id):
    def interrupt_refresh(table_name: str) -> None:
        if table_name == TABLES[finished - 1]:
            raise InterruptedError

    run(INITIAL_SALES, run_id="last night")
    with pytest.raises(InterruptedError):
        run(UPDATED_SALES, run_id=run_id, on_written=interrupt_refresh)
    written_tables = []
    run(UPDATED_SALES, run_id=run_id, on_written=written_tables.append)
    assert written_tables == (TABLES[finished:] if run_id else TABLES)
    assert get_revenue_totals(warehouse) == dict.fromkeys(TABLES, 20)


def test_reused_run_id_rewrites_tables_built_from_different_input(
    spark, run, warehouse, catalog
):
    run(INITIAL_SALES, run_id="today")
    run(UPDATED_SALES, run_id="today")
    assert get_revenue_totals(warehouse) == dict.fromkeys(TABLES, 20)

    other_silver_df = build_silver(
        create_df(spark, [sale(quantity=5)], schemas.TRANSACTION), catalog
    )
    warehouse.replace(SILVER_TABLE, other_silver_df)
    written_tables = []
    run(UPDATED_SALES, run_id="today", on_written=written_tables.append)
    assert written_tables == TABLES and get_revenue_totals(warehouse) == dict.fromkeys(
        TABLES, 20
    )


def test_refresh_with_fewer_feed_columns_drops_stale_columns_and_tables(
    spark, run, warehouse
):
    run(UPDATED_SALES)
    run(
        [sale(discount=0.5), sale(phone=None)],
        without=["discount", "phone", "sales_channel"],
    )
    dropped_columns = {"discount", "phone_masked", "sales_channel"}
    assert warehouse.table(SILVER_TABLE).columns == [
        c for c in schemas.SILVER if c not in dropped_columns
    ]
    assert get_revenue_totals(warehouse) == dict.fromkeys(TABLES[:-1], 10)

    reopened_warehouse = Warehouse(
        spark, warehouse.location, "narrow_tables_seen_afresh"
    )
    register_published_tables(reopened_warehouse)
    assert reopened_warehouse.table_names() == warehouse.table_names()
    assert gold.gold_revenue_by_channel(spark, warehouse.location).isEmpty()


def test_validation_finds_stale_and_missing_groups(spark, run, warehouse, catalog):
    run(INITIAL_SALES)
    assert {row.status for row in validate_gold(warehouse).collect()} == {"ok"}

    updated_sales_df = create_df(spark, UPDATED_SALES, schemas.TRANSACTION)
    warehouse.replace(SILVER_TABLE, build_silver(updated_sales_df, catalog))
    mismatches_df = validate_gold(warehouse).filter("status <> 'ok'")
    expected = [
        ("gold_revenue_by_category", "Furniture", 10, 20, "differs"),
        ("gold_revenue_by_channel", "Online", 10, 20, "differs"),
        ("gold_revenue_by_city", "Southby", None, 10, "missing"),
        ("gold_top_products", None, None, 10, "missing"),
        ("gold_monthly_trend", None, None, 10, "missing"),
    ]
    assert_same_rows(mismatches_df, expected)

    warehouse.withdraw(gold.BY_CITY.name)
    with pytest.raises(LookupError, match="lacks gold_revenue_by_city"):
        validate_gold(warehouse)


def test_nightly_refresh_matches_sql_over_bronze_tables(spark, small_tables, tmp_path):
    summary_df = refresh.nightly_full_refresh(
        spark, small_tables, str(tmp_path / "tables")
    )

    warehouse = Warehouse(spark, tmp_path / "tables")
    bronze_rows = warehouse.table(bronze.TRANSACTIONS_TABLE).toArrow().to_pylist()
    feeds_dir = write_tables(
        tmp_path / "feeds",
        txn_feed_a=[
            row for row in bronze_rows if row["source_system"] == schemas.FEED_A
        ],
        txn_feed_b=[
            row for row in bronze_rows if row["source_system"] == schemas.FEED_B
        ],
        product_catalog=warehouse.table(bronze.PRODUCTS_TABLE).toArrow().to_pylist(),
    )
    query = (
        f"SELECT * EXCLUDE (column_count) FROM ({build_published_tables_sql(FEEDS)})"
    )
    expected = {
        name: metrics for name, *metrics in run_sql(query, feeds_dir).fetchall()
    }
    expected[CSV_EXPORT] = expected[SILVER_TABLE]
    assert bronze_rows
    assert_same_rows(
        summary_df, [(name, *metrics) for name, metrics in expected.items()]
    )
    expected_counts = run_sql(STAGE_COUNTS, feeds_dir).fetchall()
    assert_same_rows(warehouse.table(refresh.QUALITY_TABLE), expected_counts)


def test_nightly_refresh_is_idempotent_with_duplicate_uploads(spark, tmp_path, caplog):
    def run_nightly_refresh(dir_name: str, *extra_uploads) -> list:
        uploads = [
            make_upload(1, build_workbook_from_records(sales)),
            make_upload(
                2, build_workbook_from_records([product(price=2.5)]), schemas.PRODUCTS
            ),
            *extra_uploads,
        ]
        data_dir = write_tables(tmp_path / dir_name, bronze_workbooks=uploads)
        return refresh.nightly_full_refresh(
            spark, data_dir, str(tmp_path / "tables")
        ).collect()

    caplog.set_level(logging.INFO, "tillroll")
    sales = [sale(1), sale(2, price=None)]
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    temp_paths_before = set(shared_dir.rglob("*"))
    first_result = run_nightly_refresh("first")
    assert set(shared_dir.rglob("*")) <= temp_paths_before
    reordered_upload = make_upload(
        3, build_workbook_from_records(sales, reversed(sale())), schemas.FEED_B
    )
    assert (
        run_nightly_refresh("second", reordered_upload, make_upload(4, b""))
        == first_result
    )
    assert [row.total_revenue for row in first_result] == [12.5] * 7
    assert "workbooks set aside: 1" in caplog.text
    assert (
        "total_revenue=12.50, total_transactions=2, avg_order_value=6.25" in caplog.text
    )
    exported_csv = "".join(
        map(Path.read_text, (tmp_path / "tables" / CSV_EXPORT).glob("*.csv"))
    )
    assert "Northby" in exported_csv and sale()["email"] not in exported_csv


def test_nightly_refresh_without_uploads_produces_empty_tables(spark, empty_tables):
    summary_df = refresh.nightly_full_refresh(spark, empty_tables)
    assert_same_rows(summary_df, [(name, 0, None) for name in (*TABLES, CSV_EXPORT)])


def test_extra_workbook_columns_and_ids_keep_inferred_types(spark, tmp_path):
    def make_outlet_sale(transaction_id, **overrides) -> dict:
        return (
            sale(transaction_id, till=7, weight=None, shelf=" top LEFT", blank=None)
            | overrides
        )

    uploads = [
        make_upload(
            1,
            build_workbook_from_records(
                [make_outlet_sale(1), make_outlet_sale(1, till=8, weight=2)]
            ),
        ),
        make_upload(2, build_workbook_from_records([sale(9, other=1)])),
        make_upload(3, build_workbook_from_records([sale(9, other=2)])),
        make_upload(
            4,
            build_workbook_from_records(
                [make_outlet_sale("TX-2", weight=0.5, price=None)]
            ),
            schemas.FEED_B,
        ),
        make_upload(
            5,
            build_workbook_from_records([product(1, 4.0), product("PRD-2")]),
            schemas.PRODUCTS,
        ),
    ]
    data_dir = write_tables(tmp_path / "in", outlet_workbooks=uploads)
    cells_df = refresh.refresh_with_inferred_columns(
        spark, data_dir, str(tmp_path / "out")
    )

    def make_expected_cells(revenue, transaction_id, till, weight) -> list:
        return [
            (revenue, "product_id", "string", None, None, "1"),
            (revenue, "transaction_id", "string", None, None, transaction_id),
            (revenue, "till", "bigint", till, None, None),
            (revenue, "weight", "double", None, weight, None),
            (revenue, "shelf", "string", None, None, "Top Left"),
            (revenue, "blank", "string", None, None, None),
        ]

    expected = (
        make_expected_cells(10, "1", 7, None)
        + make_expected_cells(10, "1", 8, 2.0)
        + make_expected_cells(4, "Tx-2", 7, 0.5)
    )
    assert_same_rows(cells_df.select(cells_df.columns[5:]), expected)
    rejected_df = Warehouse(spark, tmp_path / "out").table(bronze.REJECTED_TABLE)
    assert_same_rows(rejected_df.select("file_id"), [(2,), (3,)])


def test_sample_outlet_workbooks_produce_consistent_tables(
    spark, small_tables, tmp_path
):
    cells_df = refresh.refresh_with_inferred_columns(spark, small_tables, str(tmp_path))
    warehouse = Warehouse(spark, tmp_path)
    silver_df = warehouse.table(SILVER_TABLE)
    inferred_columns = {"product_id", "transaction_id"} | set(silver_df.columns) - set(
        schemas.SILVER
    )
    expected = [
        (name, dtype, silver_df.count())
        for name, dtype in silver_df.dtypes
        if name in inferred_columns
    ]
    assert len(inferred_columns) > 2
    assert_same_rows(cells_df.groupBy("column_name", "column_type").count(), expected)
    assert validate_gold(warehouse).filter("status <> 'ok'").isEmpty()
