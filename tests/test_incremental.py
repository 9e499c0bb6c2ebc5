"""Incremental loads match a full load, regardless of batching or interruptions."""

from datetime import datetime
from functools import partial

import pytest

from tests.builders import (
    make_arrival,
    create_df,
    append_parquet_file,
    product,
    sale,
    update,
    schema_without,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tillroll import schemas
from tillroll.incremental import expected_sql, loads, upserts
from tillroll.incremental.journal import LoadJournal
from tillroll.plans.gold import kpi_summary
from tillroll.plans.silver import build_silver
from tillroll.sinks.folders import list_data_files
from tillroll.sources.tables import read_arrivals


@pytest.mark.parametrize(
    ("job", "expected", "write"),
    [
        (loads.incremental_silver_load, expected_sql.SILVER_WITH_ARRIVALS, 5),
        (loads.incremental_gold_monthly, expected_sql.MONTHLY_GROWTH, 7),
        (upserts.transaction_upsert, expected_sql.CURRENT_TRANSACTIONS, 5),
    ],
    ids=["silver", "monthly", "transactions"],
)
def test_interrupted_load_resumes_with_different_batch_count(
    spark, awkward_tables, tmp_path, stop_at_write, job, expected, write
):
    stop_at_write(write)
    with pytest.raises(InterruptedError):
        job(spark, awkward_tables, str(tmp_path), batches=20)
    resumed_df = job(spark, awkward_tables, str(tmp_path), batches=2)
    assert_matches_sql(resumed_df, expected, awkward_tables)
    assert_matches_sql(
        job(spark, awkward_tables, str(tmp_path)), expected, awkward_tables
    )


def test_next_run_appends_new_arrivals_without_rewriting_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", txn_feed_a=[sale(1)], txn_arrivals=[make_arrival(2)]
    )
    output_dir = tmp_path / "out"
    loads.incremental_silver_load(spark, data_dir, str(output_dir), batches=1)
    existing_files = set(output_dir.rglob("*.parquet"))

    duplicates = [
        make_arrival(10 + txn_id, "2025-03-01", transaction_id=txn_id)
        for txn_id in (1, 2)
    ]
    case_variant = make_arrival(20, "2025-03-01", transaction_id=1, city="NORTHBY")
    append_parquet_file(tmp_path / "in", "txn_arrivals", [*duplicates, case_variant])
    silver_df = loads.incremental_silver_load(
        spark, data_dir, str(output_dir), batches=1
    )
    assert_same_rows(silver_df.select("transaction_id"), [(1,), (1,), (2,)])
    assert existing_files < set(output_dir.rglob("*.parquet"))
    assert kpi_summary(spark, str(output_dir / "incremental_silver")).collect() == [
        (30, 3, 10)
    ]


def test_rows_replayed_with_new_batch_id_are_deduplicated(spark, tmp_path):
    duplicate_products_df = create_df(spark, [product(), product()], schemas.PRODUCT)
    loader = loads.SilverLoader(str(tmp_path / "silver"), duplicate_products_df)
    batch_df = create_df(
        spark, [sale(1), sale(2, transaction_date=None)], schemas.TRANSACTION
    )
    for batch_id in range(2):
        loader.apply(batch_df, batch_id)
    assert (loader.rows().count(), loader.added_by(1).count()) == (4, 0)
    assert not {"email", "phone"} & set(
        spark.read.parquet(str(tmp_path / "silver")).columns
    )


def test_dropping_few_duplicates_does_not_reshuffle_batch(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", 200)
    plans, original_write = [], loads.BatchTable.write

    def capture_plan_and_write(table, df, batch_id) -> None:
        plans.append(get_physical_plan(df))
        original_write(table, df, batch_id)

    monkeypatch.setattr(loads.BatchTable, "write", capture_plan_and_write)
    catalog_df = create_df(spark, [product()], schemas.PRODUCT)
    loader = loads.SilverLoader(str(tmp_path / "silver"), catalog_df)
    for batch_id in range(2):
        loader.apply(
            create_df(spark, [sale(batch_id), sale(9)], schemas.TRANSACTION), batch_id
        )
    assert_same_rows(loader.rows().select("transaction_id"), [(0,), (1,), (9,)])
    assert "- Exchange" not in plans[1]


def test_journal_delivers_each_arrival_exactly_once(spark, tmp_path):
    def record_batch(batch_df, batch_id):
        ids_by_batch[batch_id] = sorted(row.arrival_id for row in batch_df.collect())

    ids_by_batch = {}
    landing_dir = tmp_path / "odd name+%20"
    append_parquet_file(
        landing_dir,
        "txn_arrivals",
        [make_arrival(day, f"2025-01-0{day}") for day in (1, 2, 3, 7)],
    )
    for _ in range(2):
        files_df = list_data_files(spark, str(landing_dir / "txn_arrivals.parquet"))
        journal = LoadJournal(spark, str(tmp_path), record_batch)
        journal.catch_up(
            files_df, partial(read_arrivals, spark, str(landing_dir)), batches=3
        )
    assert ids_by_batch == {0: [1, 2, 3], 1: [], 2: [7]}


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (loads.incremental_silver_load, "transaction_id", [1, 2, 3, 4, 5, 6, 7]),
        (loads.incremental_gold_monthly, "monthly_revenue", [70]),
        (upserts.transaction_upsert, "transaction_id", [1, 2, 3, 4, 5, 6, 7]),
    ],
    ids=["silver", "monthly", "transactions"],
)
def test_late_arriving_file_is_loaded_regardless_of_timestamps(
    spark, tmp_path, stop_at_write, job, column, expected
):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    initial_rows = [
        make_arrival(1, "2025-01-01"),
        make_arrival(2, "2025-01-02"),
        make_arrival(3, "2025-01-02 10:00"),
    ]
    data_dir = write_tables(landing_dir, txn_arrivals=initial_rows)
    job(spark, data_dir, output_dir, batches=1)

    late_rows = [
        make_arrival(4, "2025-01-02 10:00"),
        make_arrival(5, "2025-01-02 09:59"),
    ]
    append_parquet_file(
        landing_dir, "txn_arrivals", [*late_rows, make_arrival(6, "2025-01-03")]
    )
    stop_at_write(4)
    with pytest.raises(InterruptedError):
        job(spark, data_dir, output_dir, batches=3)
    append_parquet_file(landing_dir, "txn_arrivals", [make_arrival(7, "2024-12-31")])
    result_df = job(spark, data_dir, output_dir, batches=1)
    assert_same_rows(result_df.select(column), zip(expected))


def test_load_preserves_input_columns_and_rejects_schema_drift(spark, tmp_path):
    raw_schema = schema_without(
        schemas.TRANSACTION, "discount", "phone", "sales_channel"
    ) | {"till": "bigint"}
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    rows = [
        sale(1, till=1),
        make_arrival(1, till=1),
        make_arrival(2, transaction_id=1, till=2),
    ]
    append_parquet_file(landing_dir, "txn_feed_a", rows[:1], raw_schema)
    append_parquet_file(landing_dir, "txn_feed_b", [], raw_schema)
    append_parquet_file(landing_dir, "product_catalog", [])
    append_parquet_file(
        landing_dir, "txn_arrivals", rows[1:], {**schemas.LANDING, **raw_schema}
    )
    incremental_df = loads.incremental_silver_load(
        spark, str(landing_dir), output_dir, batches=1
    )
    full_load_df = build_silver(
        create_df(spark, rows, raw_schema), create_df(spark, [], schemas.PRODUCT)
    )
    assert incremental_df.dtypes == full_load_df.dtypes
    assert_same_rows(incremental_df.select("transaction_id", "till"), [(1, 1), (1, 2)])

    append_parquet_file(landing_dir, "txn_arrivals", [make_arrival(3)])
    with pytest.raises(
        schemas.SchemaError, match="discount, phone, sales_channel, till"
    ):
        loads.incremental_silver_load(spark, str(landing_dir), output_dir)


def test_reading_individual_files_preserves_partition_columns(spark, tmp_path):
    table_path = str(tmp_path / "day=1" / "txn_arrivals.parquet")
    arrivals_df = create_df(
        spark,
        [make_arrival(1), make_arrival(2, source_system=schemas.FEED_B)],
        schemas.ARRIVAL,
    )
    arrivals_df.write.partitionBy("source_system").parquet(table_path)
    paths = [file.path for file in list_data_files(spark, table_path).collect()]
    assert_same_rows(read_arrivals(spark, str(tmp_path / "day=1"), paths), arrivals_df)


def test_transaction_upsert_handles_corrections_voids_and_null_ids(spark, tmp_path):
    def make_version(
        arrival_id: int, transaction_id: int | None, hour: int, **overrides
    ) -> dict:
        sent_at = datetime(2025, 1, 1, hour)
        return make_arrival(
            arrival_id, transaction_id=transaction_id, sent_at=sent_at, **overrides
        )

    batches = [
        [
            make_version(1, 1, 5),
            make_version(2, 2, 5),
            make_version(3, 3, 5, quantity=0),
            make_version(4, None, 5),
        ],
        [
            make_version(5, 1, 5, quantity=None),
            make_version(6, 2, 6, quantity=0),
            make_version(7, 3, 6),
        ],
        [make_version(8, 1, 4), make_version(9, 2, 5)],
    ]
    merger = upserts.TransactionMerger(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        merger.apply(create_df(spark, batch, schemas.ARRIVAL), batch_id)
    assert_same_rows(
        merger.rows().select("transaction_id", "arrival_id"), [(1, 5), (3, 7)]
    )
    assert_same_rows(merger.set_aside().select("arrival_id"), [(4,)])


def test_catalog_upsert_handles_backdated_and_duplicate_updates(spark, tmp_path):
    removal = update(2, "2024-05-01", product_id=2, is_removed=True)
    updates = [update(1, "2024-05-01", 11.0), removal]
    products = [product(1), product(2), product(3)]
    data_dir = write_tables(
        tmp_path / "in", product_catalog=products, product_updates=updates
    )
    upserts.product_catalog_upsert(spark, data_dir, str(tmp_path / "out"))

    backdated = [
        update(3 + key, "2024-04-01", 12.0, product_id=key) for key in (1, 2, 4)
    ]
    append_parquet_file(tmp_path / "in", "product_updates", updates + backdated)
    current_df = upserts.product_catalog_upsert(spark, data_dir, str(tmp_path / "out"))
    expected = [(1, 11.0, 1), (3, 10.0, None), (4, 12.0, 7)]
    assert_same_rows(
        current_df.select("product_id", "price", "last_update_id"), expected
    )

    existing_files = set((tmp_path / "out").rglob("*.parquet"))
    upserts.product_catalog_upsert(spark, data_dir, str(tmp_path / "out"))
    assert set((tmp_path / "out").rglob("*.parquet")) == existing_files
