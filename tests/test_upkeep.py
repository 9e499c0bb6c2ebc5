"""Tests for table maintenance: compaction, erasure, format migration and the dashboard."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    make_arrival,
    create_df,
    append_parquet_file,
    product,
    sale,
    make_silver_row,
    make_upload,
    write_tables,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.workbook_files import build_workbook_from_records
from tillroll import schemas
from tillroll.incremental import compaction, loads
from tillroll.plans import bronze, gold, refresh
from tillroll.plans.changes import diff_rows
from tillroll.plans.erasure import erase_customers
from tillroll.plans.silver import CSV_EXPORT, SILVER_TABLE, read_silver
from tillroll.reports.dashboard import regional_insights_map
from tillroll.reports.published import build_dashboard_metrics
from tillroll.sinks.rewrite import StagedRewrite
from tillroll.sinks.warehouse import Warehouse


@pytest.fixture
def stop_in_rewrite(monkeypatch):
    """Interrupt the next rewrite at the worst point, right after its table is truncated."""

    def truncate_and_fail(rewrite: StagedRewrite, staged_df) -> None:
        monkeypatch.undo()
        staged_df.limit(0).write.parquet(
            rewrite.copy_folder.removesuffix(".copy"), "overwrite"
        )
        raise InterruptedError

    monkeypatch.setattr(StagedRewrite, "_finish", truncate_and_fail)


def publish(spark, warehouse: Warehouse, *sales) -> dict:
    feeds = {"feed": create_df(spark, sales, schemas.TRANSACTION)}
    return refresh.refresh_from_feeds(
        feeds, create_df(spark, [product()], schemas.PRODUCT), warehouse
    )


def test_compaction_recovers_from_interruption_without_affecting_rows_or_later_loads(
    spark, tmp_path, stop_in_rewrite
):
    feed = [
        sale(1),
        sale(2, transaction_date=None),
        sale(3, transaction_date="2024-02-01"),
    ]
    arrivals = [make_arrival(number, f"2025-01-0{number}") for number in (4, 5, 6)]
    tables = {
        "txn_feed_a": feed,
        "txn_arrivals": arrivals,
        "product_catalog": [product()] * 2,
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    rows = loads.incremental_silver_load(spark, data_dir, output_dir).collect()
    table_dir = tmp_path / "out" / "incremental_silver" / SILVER_TABLE

    with pytest.raises(InterruptedError):
        compaction.compact_silver(spark, str(table_dir))
    with pytest.raises(LookupError, match="has stopped"):
        read_silver(spark, str(table_dir.parent))
    stats_df = compaction.silver_compaction(spark, data_dir, output_dir)
    expected = [(2024, 1, 8, 80, 1), (2024, 2, 2, 20, 1), (None, None, 2, 20, 1)]
    assert_same_rows(stats_df.drop("files_before", "bytes_after"), expected)
    assert_same_rows(read_silver(spark, str(table_dir.parent)), rows)

    files = set(table_dir.rglob("*.parquet"))
    compaction.compact_silver(spark, str(table_dir))
    assert set(table_dir.rglob("*.parquet")) == files and len(files) == 3

    append_parquet_file(tmp_path / "in", "txn_arrivals", [*arrivals, make_arrival(7)])
    assert (
        loads.incremental_silver_load(spark, data_dir, output_dir, batches=1).count()
        == 14
    )


def test_compacted_files_are_near_the_target_size(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", txn_feed_a=map(sale, range(6000)))
    (stats,) = compaction.silver_compaction(
        spark, data_dir, str(tmp_path), 50_000
    ).collect()
    ideal_files = stats.bytes_after / 50_000
    assert (
        stats.row_count == 6000
        and max(2, ideal_files / 2) <= stats.files_after <= 1 + 2 * ideal_files
    )
    assert not list(tmp_path.rglob("*.copy"))


@pytest.mark.parametrize(("scans", "shuffles"), [(3, 0), (1, 1)])
def test_compaction_shuffles_only_partitions_without_a_dedicated_scan(
    spark, tmp_path, monkeypatch, scans, shuffles
):
    table_dir = str(tmp_path / SILVER_TABLE)
    plans = []
    original_write = DataFrameWriter.parquet
    sales = [
        sale(number, transaction_date=f"2024-0{number % 3 + 1}-01")
        for number in range(9)
    ]
    loader = loads.SilverLoader(
        table_dir, create_df(spark, [product()], schemas.PRODUCT)
    )
    loader.apply(create_df(spark, sales, schemas.TRANSACTION), 0)
    loader.settle()

    def capture_plan_and_write(writer, *args) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(compaction, "_MAX_SCANS", scans)
    stats_df = compaction.compact_silver(spark, table_dir).select(
        "month_num", "row_count", "files_after"
    )
    assert_same_rows(stats_df, [(month, 3, 1) for month in (1, 2, 3)])
    assert len(list(Path(table_dir).rglob("*.parquet"))) == 3
    assert [plan.count("- Exchange") for plan in plans] == [0, shuffles]


def test_compaction_rejects_table_with_interrupted_load(spark, tmp_path, stop_at_write):
    data_dir = write_tables(tmp_path / "in", txn_feed_a=[sale()])
    stop_at_write(1)
    with pytest.raises(InterruptedError):
        loads.incremental_silver_load(spark, data_dir, str(tmp_path))
    with pytest.raises(LookupError, match="has not finished"):
        compaction.compact_silver(
            spark, str(tmp_path / "incremental_silver" / SILVER_TABLE)
        )


def test_erasure_removes_pii_from_all_outputs_after_interruption(
    spark, tmp_path, stop_in_rewrite
):
    pii_to_erase = {
        "customer_name": "Bo Reed",
        "email": "bo@example.com",
        "remarks": "ring twice",
    }
    sales = [
        sale(1),
        sale(2, **pii_to_erase),
        sale(3, email=None, customer_name="Cy Moss"),
    ]
    warehouse = Warehouse(spark, tmp_path, None, "orc", {SILVER_TABLE: ["year"]})
    uploads_df = create_df(
        spark, [make_upload(1, build_workbook_from_records(sales))], schemas.UPLOAD
    )
    refresh.refresh_from_workbooks(uploads_df, warehouse)

    emails = [
        " BO@example.com ",
        "bo@example.com",
        "nobody@example.com",
        "Not Provided",
        None,
    ]
    requests_df = create_df(spark, zip(emails), {"email": "string"})
    with pytest.raises(InterruptedError):
        erase_customers(Warehouse(spark, tmp_path), requests_df)
    silver_df = erase_customers(Warehouse(spark, tmp_path), requests_df)

    actual_df = silver_df.selectExpr(
        "customer_name", "remarks", "phone_masked = 'MASKED_NONE'", "revenue"
    )
    unchanged_rows = [("Ada Vale", None, False, 10), ("Cy Moss", None, False, 10)]
    assert_same_rows(actual_df, [*unchanged_rows, ("Not Provided", None, True, 10)])
    assert_same_rows(warehouse.table(gold.BY_CITY.name), [("Northby", 30, 3, 2)])
    bronze_df = warehouse.table(bronze.TRANSACTIONS_TABLE).select(
        "email", "customer_name"
    )
    assert_same_rows(
        bronze_df, [("ada@example.com", "Ada Vale"), (None, None), (None, "Cy Moss")]
    )
    assert "Reed" not in "".join(
        map(Path.read_text, (tmp_path / CSV_EXPORT).glob("*.csv"))
    )
    assert list((tmp_path / SILVER_TABLE).glob("year=2024/*.orc"))
    assert not list(tmp_path.rglob("*.parquet"))


def test_tables_are_readable_after_format_migration(spark, tmp_path):
    sales = [sale(1, remarks=""), sale(2)]
    rows = publish(spark, Warehouse(spark, tmp_path), *sales)[SILVER_TABLE].collect()
    publish(spark, Warehouse(spark, tmp_path, table_format="orc"), *sales)
    assert not list(tmp_path.rglob("*.parquet"))
    assert_same_rows(read_silver(spark, str(tmp_path)), rows)

    new_warehouse = Warehouse(spark, tmp_path, "orc_tables_seen_afresh")
    assert new_warehouse.attach(SILVER_TABLE)
    assert_same_rows(new_warehouse.sql("SELECT * FROM retail_silver"), rows)


def test_dashboard_requires_only_complete_published_tables_and_city_directory(
    spark, tmp_path
):
    tables_dir = tmp_path / "tables"
    lookup_dir = tmp_path / "places"
    warehouse = Warehouse(spark, tables_dir)
    publish(spark, warehouse, sale(1), sale(2, city="Southby", quantity=3))
    append_parquet_file(
        lookup_dir, "city_directory", [("Northby", "Coast", "Arden", 1.0, 2.0)]
    )

    def build_metrics():
        return build_dashboard_metrics(spark, str(tables_dir), str(lookup_dir))

    cities_df = (
        build_metrics()
        .filter("panel = 'city'")
        .select("label", "revenue_rank", "region_name")
    )
    assert_same_rows(cities_df, [("Southby", 1, None), ("Northby", 2, "Coast")])
    regional_df = regional_insights_map(spark, str(lookup_dir), str(tables_dir))
    assert_same_rows(
        regional_df.select("city", "region_revenue"), [("Northby", 10), ("Southby", 30)]
    )

    gold.BY_CITY.publish(
        create_df(spark, [make_silver_row()], schemas.SILVER), warehouse
    )
    with pytest.raises(LookupError, match="different refreshes"):
        build_metrics()
    (tables_dir / gold.BY_MONTH.name / "_SUCCESS").unlink()
    with pytest.raises(LookupError, match="gold_monthly_trend is only partly written"):
        build_metrics()


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    schema = {"name": "string", "price": "double"}
    before_df = create_df(
        spark, [(None, 1.0), ("a", 1.0), ("a", 1.0), ("b", 1.0)], schema
    )
    after_df = create_df(spark, [(None, 1.0), ("a", 1.0), ("b", 2.0)], schema)
    expected = [("a", 1.0, 2, 1), ("b", 1.0, 1, 0), ("b", 2.0, 0, 1)]
    assert_same_rows(diff_rows(before_df, after_df), expected)
