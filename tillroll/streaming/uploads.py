"""Load transaction workbooks into bronze as they are uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2

from tillroll import schemas
from tillroll.operators.joins import broadcast_if_small
from tillroll.plans.bronze import (
    LINEAGE_SCHEMA,
    TRANSACTIONS_TABLE,
    is_transaction_upload,
)
from tillroll.scratch import ScratchSpace
from tillroll.session import get_job_folder, join_path
from tillroll.sinks.batches import BatchTable
from tillroll.sinks.key_index import KeyIndex
from tillroll.sources import workbooks
from tillroll.sources.tables import stream_uploads
from tillroll.streaming.runner import run_batches

_FILE_KEY = ["source_system", "content_sha256"]
_LEDGER_SCHEMA = {
    "source_system": "string",
    "content_sha256": "string",
    "uploads": "bigint",
    "first_uploaded_at": "timestamp_ntz",
    "status": "string",
    "rows_loaded": "bigint",
}
_BRONZE_SCHEMA = {**LINEAGE_SCHEMA, **schemas.TRANSACTION}


class WorkbookLoader:
    """Ingests each distinct file into a bronze table once and records all uploads in a ledger.

    Files are deduplicated by source system and content hash, regardless of file name. An index of
    processed files avoids shuffling the ledger on every batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._entries = BatchTable(
            spark, join_path(folder, "upload_ledger"), _LEDGER_SCHEMA
        )
        self._bronze = BatchTable(
            spark, join_path(folder, TRANSACTIONS_TABLE), _BRONZE_SCHEMA
        )
        key_schema = {name: _LEDGER_SCHEMA[name] for name in _FILE_KEY}
        self._known = KeyIndex(
            spark, join_path(folder, "known_files"), key_schema, _FILE_KEY
        )

    def apply(self, uploads: DataFrame, batch_id: int) -> None:
        """Record a batch of uploads in the ledger and ingest only the new files."""
        with ScratchSpace(uploads.sparkSession) as scratch:
            self._load(uploads, batch_id, scratch)

    def _load(self, uploads: DataFrame, batch_id: int, scratch: ScratchSpace) -> None:
        files = scratch.keep(
            uploads.withColumn("content_sha256", sha2("file_bytes", 256))
            .groupBy(*_FILE_KEY)
            .agg(
                count("*").alias("uploads"),
                F.min("uploaded_at").alias("first_uploaded_at"),
                F.min("file_id").alias("file_id"),
            )
        )
        new_files = scratch.keep(
            files.join(self._known.matching(files, batch_id), _FILE_KEY, "left_anti")
        )
        new_ids = broadcast_if_small(new_files.select("file_id"))
        new_uploads = uploads.join(new_ids, "file_id", "left_semi")
        sheets = workbooks.validate_headers(
            scratch.keep(workbooks.read_sheets(new_uploads))
        )
        self._bronze.write(
            workbooks.extract_typed_rows(sheets, schemas.TRANSACTION), batch_id
        )

        statuses = workbooks.build_header_report(sheets).select("file_id", "status")
        loaded_rows = self._bronze.batch(batch_id)
        row_counts = loaded_rows.groupBy("file_id").agg(count("*").alias("rows_loaded"))
        entries = files.join(statuses, "file_id", "left").join(
            row_counts, "file_id", "left"
        )
        self._entries.write(entries.fillna({"rows_loaded": 0}), batch_id)
        self._known.add(new_files, batch_id)

    def bronze_rows(self) -> DataFrame:
        """Return the typed rows of every accepted file."""
        return self._bronze.rows()

    def ledger(self) -> DataFrame:
        """Return each distinct file's upload count, first upload time, status and rows loaded."""
        return (
            self._entries.rows()
            .groupBy(*_FILE_KEY)
            .agg(
                F.sum("uploads").alias("uploads"),
                F.min("first_uploaded_at").alias("first_uploaded_at"),
                F.max("status").alias("status"),
                F.sum("rows_loaded").alias("rows_loaded"),
            )
        )


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each new transaction workbook to bronze, and return the ledger of files."""
    folder = get_job_folder(spark, output_dir, "streamed_workbooks")
    loader = WorkbookLoader(spark, folder)
    uploads = stream_uploads(spark, data_dir).filter(is_transaction_upload())
    run_batches(uploads, loader.apply, folder, every)
    return loader.ledger()
