"""Tests that streaming results match batch results regardless of file order or restarts."""

import hashlib
from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrival,
    create_df,
    append_parquet_file,
    sale,
    make_upload,
    schema_without,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.workbook_files import build_workbook_from_records
from tillroll import schemas
from tillroll.streaming import expected_sql, monitors, sales, uploads, visits

# Maps each job to its reference SQL and the write in its second micro-batch to fail after.
STREAMS = {
    sales.stream_silver_append: (expected_sql.ARRIVED_SILVER_ROWS, 1),
    sales.stream_gold_by_city: (expected_sql.ARRIVED_REVENUE_BY_CITY, 4),
    sales.stream_sliding_channel_revenue: (expected_sql.SLIDING_CHANNEL_REVENUE, 2),
    monitors.stream_hourly_quality: (expected_sql.HOURLY_QUALITY, 1),
    monitors.stream_late_rows: (expected_sql.LATE_ROWS, None),
    monitors.stream_cross_feed_match: (expected_sql.CROSS_FEED_PAIRS, 2),
    visits.stream_customer_sessions: (expected_sql.CUSTOMER_VISITS, 2),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_files_and_restart(
    job, spark, awkward_tables, tmp_path, stop_at_write
):
    reference_sql, fail_after_write = STREAMS[job]
    arrivals, catalog_rows = (
        pq.read_table(f"{awkward_tables}/{table}.parquet").to_pylist()
        for table in ("txn_arrivals", "product_catalog")
    )
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(
        landing_dir, product_catalog=catalog_rows, txn_arrivals=arrivals[0::3]
    )
    job(spark, data_dir, output_dir)

    append_parquet_file(landing_dir, "txn_arrivals", arrivals[1::3])
    if fail_after_write:
        stop_at_write(fail_after_write)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dir, output_dir)

    append_parquet_file(landing_dir, "txn_arrivals", arrivals[2::3])
    assert_matches_sql(job(spark, data_dir, output_dir), reference_sql, data_dir)


def test_late_arrival_merges_two_sessions(spark, tmp_path):
    def apply_batch(batch_id: int, *times: str) -> list:
        rows = [make_arrival(1, f"2025-01-31 {time}") for time in times]
        tracker.apply(create_df(spark, rows, schemas.ARRIVAL), batch_id)
        sessions = tracker.rows().orderBy("session_start").collect()
        return [
            (f"{row[1]:%H:%M}-{row[2]:%H:%M}", row.arrivals, row.transactions)
            for row in sessions
        ]

    tracker = visits.VisitTracker(spark, str(tmp_path))
    separate_sessions = [("10:00-10:30", 2, 1), ("11:00-11:00", 1, 1)]
    assert apply_batch(0, "10:00", "10:30", "11:00:00.000001") == separate_sessions
    assert apply_batch(1, "10:45") == [("10:00-11:00", 4, 1)]
    assert apply_batch(2, "09:30", "12:00") == [
        ("09:30-11:00", 5, 1),
        ("12:00-12:00", 1, 1),
    ]


def test_merged_sessions_count_shared_transaction_once(spark, tmp_path):
    rng = Random(4)
    tracker = visits.VisitTracker(spark, str(tmp_path / "out"))
    rows = [
        make_arrival(
            arrival_id,
            str(datetime(2025, 1, 1, 18) + timedelta(minutes=rng.randrange(700))),
            email=f"buyer{rng.randrange(3)}@example.com",
            transaction_id=rng.choice([None, *range(12)]),
        )
        for arrival_id in range(160)
    ]
    for batch_id in (0, 1, 2, 2, 3):
        tracker.apply(create_df(spark, rows[batch_id::4], schemas.ARRIVAL), batch_id)
    data_dir = write_tables(tmp_path / "in", txn_arrivals=rows)
    assert_matches_sql(tracker.rows(), expected_sql.CUSTOMER_VISITS, data_dir)


@pytest.mark.parametrize("job", [sales.stream_silver_append, monitors.stream_late_rows])
def test_stream_fails_on_file_missing_required_columns(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, txn_arrivals=[make_arrival(1, discount=None)])
    append_parquet_file(
        tmp_path,
        "txn_arrivals",
        [make_arrival(2)],
        schema_without(schemas.ARRIVAL, "sent_at", "discount"),
    )
    with pytest.raises(
        StreamingQueryException, match="lacks required columns: sent_at, discount"
    ):
        job(spark, data_dir)


def test_cross_feed_matcher_pairs_arrivals_at_most_one_day_apart(spark, tmp_path):
    def make_feed_b_arrival(arrival_id: int, timestamp: str, **overrides) -> dict:
        return make_arrival(
            arrival_id,
            timestamp,
            transaction_id=1,
            source_system=schemas.FEED_B,
            **overrides,
        )

    batches = [
        [
            make_feed_b_arrival(2, "2025-01-01 12:00"),
            make_feed_b_arrival(3, "2025-01-01 11:59:59.999999"),
        ],
        [
            make_arrival(1, "2025-01-02 12:00"),
            make_feed_b_arrival(4, "2025-01-03 12:00", city="NORTHBY"),
        ],
        [
            make_feed_b_arrival(5, "2025-01-02 11:59:59.5"),
            make_feed_b_arrival(6, "2025-01-03 12:00:00.000001"),
        ],
    ]
    matcher = monitors.CrossFeedMatcher(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        matcher.apply(create_df(spark, batch, schemas.ARRIVAL), batch_id)
    expected = [(1, 2, 1, -86_400, True), (1, 4, 1, 86_400, False), (1, 5, 1, -1, True)]
    assert_same_rows(matcher.rows(), expected)


@pytest.mark.parametrize("writes", [1, 3], ids=["after bronze", "after the index"])
def test_each_distinct_workbook_is_ingested_exactly_once(
    spark, tmp_path, stop_at_write, writes
):
    first_workbook = build_workbook_from_records([sale(1)])
    second_workbook = build_workbook_from_records([sale(2), sale(2)])
    mismatched_workbook = build_workbook_from_records([sale(3, till=4)])
    earlier_upload_time = datetime(2024, 6, 1)
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    first_batch = [
        make_upload(1, first_workbook),
        make_upload(2, first_workbook),
        make_upload(3, b""),
        make_upload(4, first_workbook, schemas.PRODUCTS),
    ]
    data_dir = write_tables(landing_dir, bronze_workbooks=first_batch)
    uploads.stream_workbook_ingest(spark, data_dir, str(output_dir))

    append_parquet_file(
        landing_dir,
        "bronze_workbooks",
        [
            make_upload(5, first_workbook, uploaded_at=earlier_upload_time),
            make_upload(6, second_workbook),
        ],
    )
    stop_at_write(writes)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        uploads.stream_workbook_ingest(spark, data_dir, str(output_dir))

    last_batch = [
        make_upload(7, second_workbook),
        make_upload(8, first_workbook, schemas.FEED_B),
        make_upload(9, mismatched_workbook),
    ]
    append_parquet_file(landing_dir, "bronze_workbooks", last_batch)
    ledger_df = uploads.stream_workbook_ingest(spark, data_dir, str(output_dir))

    def make_ledger_row(
        source,
        content,
        upload_count,
        status,
        row_count,
        first_uploaded_at=datetime(2025, 1, 1),
    ):
        return (
            source,
            hashlib.sha256(content).hexdigest(),
            upload_count,
            first_uploaded_at,
            status,
            row_count,
        )

    expected = [
        make_ledger_row(
            "feed_a", first_workbook, 3, "accepted", 1, earlier_upload_time
        ),
        make_ledger_row("feed_a", second_workbook, 2, "accepted", 2),
        make_ledger_row("feed_b", first_workbook, 1, "accepted", 1),
        make_ledger_row("feed_a", b"", 1, "unreadable", 0),
        make_ledger_row("feed_a", mismatched_workbook, 1, "mismatched", 0),
    ]
    assert_same_rows(ledger_df, expected)
    bronze_df = uploads.WorkbookLoader(
        spark, str(output_dir / "streamed_workbooks")
    ).bronze_rows()
    assert_same_rows(
        bronze_df.select("file_id", "transaction_id"), [(1, 1), (6, 2), (6, 2), (8, 1)]
    )
