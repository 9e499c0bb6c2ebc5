"""End-to-end CLI tests, from standalone workbooks to a saved report."""

import pytest

from tests.builders import product, sale, write_tables
from tests.comparison import assert_same_rows
from tests.workbook_files import build_workbook_from_records
from tillroll import cli
from tillroll.jobs import JOBS
from tillroll.plans.silver import silver_transactions

pytestmark = pytest.mark.usefixtures("spark")


def tillroll(*args) -> int:
    return cli.main([str(arg) for arg in args])


def test_refresh_and_report_from_workbooks_with_inferred_columns(
    spark, tmp_path, capsys
):
    overrides = {
        "product_id": "PRD001",
        "transaction_date": "04/02/2024",
        "store": "old TOWN",
    }
    sheets = {
        "feed-a": [sale(1, **overrides), sale(2, price=None, **overrides)],
        "feed-b": [sale(1, **overrides)],
        "products": [product("PRD001", 2.5)],
    }
    options = ["--output-dir", tmp_path / "tables"]
    refresh_args = ["refresh", *options, "--infer-columns", "--partition-by", "year"]
    for source, records in sheets.items():
        (tmp_path / f"{source}.xlsx").write_bytes(build_workbook_from_records(records))
        refresh_args += [f"--{source}", tmp_path / f"{source}.xlsx"]
    (tmp_path / "rules.toml").write_text('date_formats = ["dd/MM/yyyy"]')

    assert tillroll(*refresh_args, "--rules", tmp_path / "rules.toml") == cli.SUCCESS
    assert capsys.readouterr().out.count("12.50") == 7
    assert tillroll("validate", *options) == cli.SUCCESS

    query = "SELECT store || ' in ' || month_name FROM retail_silver"
    assert (
        tillroll("sql", *options, "--namespace", "another_session", query)
        == cli.SUCCESS
    )
    assert capsys.readouterr().out.count("Old Town in February") == 2

    report_args = [
        "run",
        "executive_summary_by_year",
        "--data-dir",
        tmp_path / "tables",
    ]
    assert (
        tillroll(*report_args, "--years", 2024, "--save", tmp_path / "page")
        == cli.SUCCESS
    )
    report_df = spark.read.parquet(str(tmp_path / "page")).select(
        "label", "transaction_count"
    )
    assert_same_rows(report_df, [("all", 2), ("2024-02", 2), ("Online", 2)])
    assert tillroll(*report_args, "--save", tmp_path / "page") == cli.BAD_INPUT


def test_validate_fails_while_gold_is_stale(spark, tmp_path, capsys):
    options = ["--output-dir", tmp_path / "tables"]
    old_data_dir = write_tables(tmp_path / "old", txn_feed_a=[sale()])
    new_data_dir = write_tables(tmp_path / "new", txn_feed_a=[sale(quantity=2)])
    assert tillroll("publish", "--data-dir", old_data_dir, *options) == cli.SUCCESS
    silver_transactions(spark, new_data_dir, str(tmp_path / "tables"))
    assert tillroll("validate", *options) == cli.STALE_TABLES
    assert capsys.readouterr().out.count("differs") == 5


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("validate --output-dir", "no refresh has published retail_silver"),
        ("refresh --feed-a sales.xlsx --output-dir", "give either --data-dir"),
        ("run kpi_summary --data-dir", "txn_feed_a.parquet"),
    ],
)
def test_bad_input_is_reported_without_a_traceback(
    tmp_path, caplog, command, complaint
):
    assert tillroll(*command.split(), tmp_path) == cli.BAD_INPUT
    assert complaint in caplog.text


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        tillroll("run", "--help")
    assert set(JOBS) <= set(capsys.readouterr().out.split())
