"""Tests for the sinks and the shared folder. The edge-case strings are synthetic."""

import os
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tests.builders import NAN, create_df
from tests.comparison import assert_same_rows, get_physical_plan
from tillroll.scratch import ScratchSpace
from tillroll.session import SHARED_FOLDER_CONFIG_KEY, new_run_folder, get_shared_folder
from tillroll.sinks.batches import (
    DELETED_COLUMN,
    BatchTable,
    RunningTotals,
    UpsertTable,
    compute_id_range_bits,
)
from tillroll.sinks.csv_export import export_csv
from tillroll.sinks.key_index import KeyIndex, build_range_filter
from tillroll.sinks.warehouse import Warehouse


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    fragments = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "\0",
        "\ufeff",
        "é😀",
        "null",
    ]
    strings = [None, "long " * 5000, *map("".join, product(fragments, repeat=3))]
    df = create_df(
        spark,
        zip(strings, reversed(strings), strict=True),
        {"a": "string", "b": "string"},
    )
    assert_same_rows(export_csv(df, str(tmp_path)), df)


def test_csv_export_round_trips_doubles_and_dates(spark, tmp_path):
    prices = [None, NAN, float("inf"), float("-inf"), 0.1 + 0.2, 5e-324]
    days = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    df = create_df(spark, product(prices, days), {"price": "double", "day": "date"})
    exported_df = export_csv(df, str(tmp_path))
    assert sorted(map(repr, exported_df.collect())) == sorted(map(repr, df.collect()))


def test_csv_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    export_csv(spark.range(50), str(tmp_path))
    assert export_csv(spark.range(2), str(tmp_path)).count() == 2
    assert all(file.read_text().startswith("id\n") for file in tmp_path.glob("*.csv"))

    (tmp_path / "budget.csv").write_text("not ours")
    with pytest.raises(FileExistsError, match="budget.csv"):
        export_csv(spark.range(2), str(tmp_path))
    assert (tmp_path / "budget.csv").exists()


def test_replace_overwrites_data_and_schema_of_unregistered_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's a folder")
    warehouse.replace("figures", spark.range(9))
    warehouse.withdraw("figures")
    assert warehouse.table_names() == []
    replaced_df = warehouse.replace("figures", spark.sql("SELECT 'new' AS label"))
    assert [row.asDict() for row in replaced_df.collect()] == [{"label": "new"}]
    assert list((tmp_path / "it's a folder" / "figures").glob("*.parquet"))


def test_replace_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "figures" / "2024" / "letter.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    with pytest.raises(FileExistsError, match="letter.txt"):
        Warehouse(spark, tmp_path).replace("figures", spark.range(9))
    assert unrelated_file.exists()


def test_relative_warehouse_path_resolves_against_working_directory(spark, tmp_path):
    Warehouse(spark, os.path.relpath(tmp_path)).replace("figures", spark.range(9))
    assert list((tmp_path / "figures").glob("*.parquet"))
    assert Warehouse(spark, tmp_path).table_names() == ["figures"]


def test_sql_resolves_unqualified_names_and_restores_current_database(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("figures", spark.range(9))
    count_df = warehouse.sql("SELECT count(*) FROM figures WHERE id < :top", {"top": 4})
    assert spark.catalog.currentDatabase() == "default"
    assert count_df.collect() == [(4,)]


def test_attached_table_supports_partition_pruning(spark, tmp_path):
    df = spark.range(9).withColumn("year", (2022 + col("id") % 3).cast("int"))
    Warehouse(spark, tmp_path, partitioning={"sales": ["year"]}).replace("sales", df)
    (tmp_path / "half_written" / "_temporary").mkdir(parents=True)

    new_warehouse = Warehouse(spark, tmp_path, "partitions_seen_afresh")
    assert new_warehouse.attach("sales") and not new_warehouse.attach("half_written")
    filtered_df = new_warehouse.sql("SELECT id FROM sales WHERE year = 2023")
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, [(1,), (4,), (7,)])


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), {"id": "bigint"})
    assert table.rows().isEmpty()
    for batch_id, num_rows in [(0, 1), (1, 5), (1, 2)]:
        table.write(spark.range(num_rows), batch_id)
    assert (table.rows().count(), table.rows(before=1).count()) == (3, 1)


def test_running_totals_are_idempotent_on_batch_replay(spark, tmp_path):
    key_schema = {"key": "string"}
    sum_schema = {"amount": "bigint"}
    totals = RunningTotals(Warehouse(spark, tmp_path), "totals", key_schema, sum_schema)
    totals.add(
        create_df(spark, [("a", 1), ("b", 2), (None, 3)], key_schema | sum_schema), 0
    )
    for _ in range(2):
        totals.add(create_df(spark, [("b", -2), (None, 4)], key_schema | sum_schema), 1)
    assert_same_rows(totals.rows(), [("a", 1), (None, 7)])

    for batch_id in (2, 3, 3):
        totals.add(create_df(spark, [("a", 1)], key_schema | sum_schema), batch_id)
    assert_same_rows(totals.rows(), [("a", 3), (None, 7)])
    assert len(list((tmp_path / "totals_versions").iterdir())) == 3


def test_upsert_rewrites_only_affected_partitions_and_keeps_keys_deleted(
    spark, tmp_path
):
    schema = {"key": "bigint", "version": "int"}
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], ["version"], col("key"))

    def merge(batch_id: int, *changes) -> None:
        table.merge(
            create_df(spark, changes, schema | {DELETED_COLUMN: "boolean"}), batch_id
        )

    merge(0, (1, 1, False), (2, 1, False), (3, 1, False))
    unaffected_files = list(tmp_path.rglob("bucket=1/*.parquet"))
    merge(1, (2, 2, False), (3, 5, True), (4, 1, False))
    merge(2, (2, 0, False), (3, 4, False), (4, 2, True))
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    assert_same_rows(table.rows(), [(1, 1), (2, 2)])
    assert_same_rows(table.rows(before=2), [(1, 1), (2, 2), (4, 1)])

    merge(2, (5, 1, False))
    assert_same_rows(table.rows(), [(1, 1), (2, 2), (4, 1), (5, 1)])
    assert all(file.exists() for file in unaffected_files)

    merge(2, (6, 1, False))
    assert_same_rows(table.rows(), [(1, 1), (2, 2), (4, 1), (6, 1)])

    files_before_merge = set((tmp_path / "current").rglob("*.parquet"))
    merge(3, (1, 1, False), (2, 1, True))
    assert set((tmp_path / "current").rglob("*.parquet")) == files_before_merge


def test_id_range_bits_scale_with_id_spacing_and_ignore_outliers(spark):
    outliers_df = create_df(
        spark, [(-(2**63),), (2**63 - 1,), (None,)], {"id": "bigint"}
    )
    assert compute_id_range_bits(spark.range(48_000).union(outliers_df), "id") == 12
    assert compute_id_range_bits(spark.range(0, 48_000 * 1024, 1024), "id") == 22


def test_key_index_is_read_from_few_files_and_not_shuffled(
    spark, tmp_path, as_on_a_cluster
):
    index = KeyIndex(spark, str(tmp_path), {"id": "bigint"}, ["id"], "id")
    for batch_id in [*range(9), 8]:
        index.add(spark.range(100 * batch_id, 100 * batch_id + 100), batch_id)
    assert_same_rows(index.rows(before=9), zip(range(900)))
    assert_same_rows(index.rows(before=8), zip(range(800)))
    assert len(list((tmp_path / "keys").glob("digit=*"))) == 5

    matched_df = index.matching(
        create_df(spark, zip([5, 850, 850, 900]), {"id": "bigint"}), before=9
    )
    assert get_physical_plan(matched_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_physical_plan(matched_df)
    assert_same_rows(matched_df, [(5,), (850,)])


def test_range_filter_skips_id_ranges_absent_from_batch(spark):
    batch_df = spark.range(90_000, 90_100).union(
        create_df(spark, [(7,), (None,)], {"id": "bigint"})
    )
    assert (
        spark.range(100_000).filter(build_range_filter(batch_df, "id")).count() == 101
    )
    sparse_ids_df = spark.range(0, 100_000, 999)
    assert (
        sparse_ids_df.filter(build_range_filter(sparse_ids_df, "id")).count()
        == sparse_ids_df.count()
    )


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), ScratchSpace(spark) as scratch:
        file = Path(scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
        raise InterruptedError
    assert not file.parents[1].exists()


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Mock a cluster session, since a running session cannot change its master or shared folder."""
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_intermediate_results_use_configured_shared_folder():
    session = mock_cluster_session({SHARED_FOLDER_CONFIG_KEY: "hdfs:///shared/"})
    assert new_run_folder(session).startswith("hdfs:///shared/tillroll_")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_session_requires_configured_shared_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(mock_cluster_session({}))
