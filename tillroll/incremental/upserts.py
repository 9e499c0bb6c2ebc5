"""Upsert transactions and products into tables that hold the latest version of each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillroll import schemas
from tillroll.functions.money import nan_to_null
from tillroll.incremental.journal import LoadJournal
from tillroll.operators.cleaning import with_dates, with_masked_contacts
from tillroll.session import get_job_folder, join_path
from tillroll.sinks.batches import (
    DELETED_COLUMN,
    ID_RANGE_BITS,
    BatchTable,
    UpsertTable,
    id_bucket,
    compute_id_range_bits,
)
from tillroll.sinks.folders import list_data_files, get_or_create_layout_param
from tillroll.sources import tables

_RANGE_BITS_METADATA_KEY = "id_range_bits"
_TRANSACTION_VALUE_SCHEMA = {
    "arrival_id": "bigint",
    "product_id": "bigint",
    "price": "double",
    "quantity": "bigint",
    "discount": "double",
    "transaction_date": "date",
    "email_masked": "string",
}


class TransactionMerger:
    """Keeps the latest version of each transaction by sender timestamp; quantity 0 deletes it."""

    def __init__(
        self, spark: SparkSession, job_dir: str, range_bits: int = ID_RANGE_BITS
    ) -> None:
        self._table = UpsertTable(
            spark,
            join_path(job_dir, "transactions"),
            {
                "transaction_id": "bigint",
                **_TRANSACTION_VALUE_SCHEMA,
                "version_time": "timestamp_ntz",
            },
            keys=["transaction_id"],
            version=["version_time", "arrival_id"],
            bucket=id_bucket("transaction_id", range_bits),
        )
        self._without_id = BatchTable(
            spark, join_path(job_dir, "without_id"), _TRANSACTION_VALUE_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of arrivals, quarantining rows with a null transaction ID."""
        changes_df = with_masked_contacts(with_dates(batch_df)).withColumns(
            {
                "price": nan_to_null(col("price")),
                "discount": nan_to_null(col("discount")),
                "version_time": coalesce("sent_at", "arrived_at"),
                DELETED_COLUMN: col("quantity").eqNullSafe(0),
            }
        )
        has_id = col("transaction_id").isNotNull()
        self._without_id.write(changes_df.filter(~has_id), batch_id)
        self._table.merge(changes_df.filter(has_id), batch_id)

    def rows(self) -> DataFrame:
        """Return the current transactions."""
        return self._table.rows().drop("version_time")

    def set_aside(self) -> DataFrame:
        """Return the distinct arrivals quarantined for having a null transaction ID."""
        return self._without_id.rows().distinct()


class CatalogMerger:
    """Keeps the latest row per product by effective date, breaking ties by update ID."""

    def __init__(
        self, spark: SparkSession, job_dir: str, range_bits: int = ID_RANGE_BITS
    ) -> None:
        self._table = UpsertTable(
            spark,
            join_path(job_dir, "products"),
            {**schemas.PRODUCT, "update_id": "bigint", "effective_date": "date"},
            keys=["product_id"],
            # The manually maintained catalog has no effective date or update ID, so any update
            # takes precedence. The remaining columns break ties between duplicate product IDs.
            version=[
                "effective_date",
                "update_id",
                "price",
                "product_name",
                "category",
            ],
            bucket=id_bucket("product_id", range_bits),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch from the change log or the initial product catalog."""
        missing_cols = [
            name for name in schemas.PRODUCT_UPDATE if name not in batch_df.columns
        ]
        changes_df = (
            batch_df.filter(col("product_id").isNotNull())
            .withColumns(
                {
                    name: lit(None).cast(schemas.PRODUCT_UPDATE[name])
                    for name in missing_cols
                }
            )
            .withColumn("price", nan_to_null(col("price")))
            .withColumn(DELETED_COLUMN, col("is_removed").eqNullSafe(True))
        )
        self._table.merge(changes_df, batch_id)

    def rows(self) -> DataFrame:
        """Return the current products, each with the ``last_update_id`` of its current version."""
        current_df = self._table.rows().drop("effective_date")
        return current_df.withColumnRenamed("update_id", "last_update_id")


def transaction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert arrivals, applying corrections and voids, and return the current transactions.

    Rerunning with the same ``output_dir`` resumes after the last committed batch.
    """
    job_dir = get_job_folder(spark, output_dir, "current_transactions")
    read_arrivals = partial(tables.read_arrivals, spark, data_dir)
    metadata_path = join_path(job_dir, _RANGE_BITS_METADATA_KEY)
    range_bits = get_or_create_layout_param(
        spark,
        metadata_path,
        lambda: compute_id_range_bits(read_arrivals(), "transaction_id"),
    )
    merger = TransactionMerger(spark, job_dir, range_bits)
    arrival_files = list_data_files(
        spark, tables.table_path(data_dir, tables.ARRIVALS_TABLE)
    )
    LoadJournal(spark, job_dir, merger.apply).catch_up(
        arrival_files, read_arrivals, batches
    )
    return merger.rows()


def product_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the product catalog and return one current row per product.

    Rerunning with the same ``output_dir`` merges only new change log files.
    """
    job_dir = get_job_folder(spark, output_dir, "current_products")
    catalog_df = tables.read_catalog(spark, data_dir)
    metadata_path = join_path(job_dir, _RANGE_BITS_METADATA_KEY)
    range_bits = get_or_create_layout_param(
        spark, metadata_path, lambda: compute_id_range_bits(catalog_df, "product_id")
    )
    merger = CatalogMerger(spark, job_dir, range_bits)
    journal = LoadJournal(spark, job_dir, merger.apply)
    catalog_files, update_files = (
        list_data_files(spark, tables.table_path(data_dir, table))
        for table in (tables.CATALOG_TABLE, tables.UPDATES_TABLE)
    )
    if not journal.batch_count:
        journal.load(catalog_files, lambda _: catalog_df)
    journal.load(update_files, partial(tables.read_product_updates, spark, data_dir))
    return merger.rows()
