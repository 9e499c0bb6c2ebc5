"""Apply right-to-erasure requests to all outputs published by a refresh."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillroll.functions.digests import mask_contact
from tillroll.operators.joins import sparse_lookup_join
from tillroll.plans.bronze import TRANSACTIONS_TABLE
from tillroll.plans.changes import CHANGES_TABLE, PREVIOUS_TABLE
from tillroll.plans.gold import BY_CITY
from tillroll.plans.silver import CSV_EXPORT, SILVER_TABLE
from tillroll.rules import CONTACT_COLUMNS, NO_CONTACT, NOT_PROVIDED
from tillroll.schemas import quoted, require_columns
from tillroll.scratch import ScratchSpace
from tillroll.sinks import folders
from tillroll.sinks.csv_export import export_csv
from tillroll.sinks.rewrite import StagedRewrite
from tillroll.sinks.warehouse import Warehouse

# Replacement value for each PII column in an erased row.
_SILVER_ERASURE_VALUES = {
    "customer_name": NOT_PROVIDED,
    "remarks": None,
    **{f"{name}_masked": NO_CONTACT for name in (*CONTACT_COLUMNS, "customer_name")},
}
_BRONZE_ERASURE_VALUES = dict.fromkeys(("customer_name", "remarks", *CONTACT_COLUMNS))


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the names, contact details and remarks of customers whose ``email`` is in ``requests``.

    Their rows and revenue are preserved. Silver is rewritten with its existing format and
    partitioning, then returned. The gold city table is rebuilt, and the CSV export, bronze
    transactions, previous silver snapshot and changes table are updated if they exist.

    Emails are matched by hash; placeholder and unknown emails have no effect. The operation is
    idempotent, and rerunning it completes an interrupted erasure. Raw feeds are not modified, so
    the requests must be reapplied after each refresh from those feeds.
    """
    require_columns(requests.columns, ["email"], "the table of requests")
    spark = warehouse.spark
    email_hash = mask_contact(col("email"))
    with ScratchSpace(spark) as scratch:
        request_hashes = requests.select(
            email_hash.alias("_digest"), lit(True).alias("_erased")
        )
        request_hashes = scratch.keep(
            request_hashes.filter(col("_digest") != NO_CONTACT).distinct()
        )
        silver_args = col("email_masked"), _SILVER_ERASURE_VALUES, request_hashes
        target_warehouse = _erase_from_table(warehouse, SILVER_TABLE, *silver_args)
        args_by_table = dict.fromkeys((PREVIOUS_TABLE, CHANGES_TABLE), silver_args)
        args_by_table[TRANSACTIONS_TABLE] = (
            email_hash,
            _BRONZE_ERASURE_VALUES,
            request_hashes,
        )
        for table_name, args in args_by_table.items():
            if folders.folder_exists(spark, warehouse.path(table_name)):
                _erase_from_table(warehouse, table_name, *args)
    silver = target_warehouse.table(SILVER_TABLE)
    BY_CITY.publish(silver, target_warehouse)
    if folders.folder_exists(spark, warehouse.path(CSV_EXPORT)):
        export_csv(silver, warehouse.path(CSV_EXPORT))
    return silver


def _erase_from_table(
    warehouse: Warehouse,
    table_name: str,
    email_hash: Column,
    replacements: Mapping[str, str | None],
    request_hashes: DataFrame,
) -> Warehouse:
    """Erase the requested PII from a table and return a warehouse with its format and partitioning."""
    spark = warehouse.spark
    table_path = warehouse.path(table_name)
    # An interrupted rewrite may leave no files from which to detect the format and partitioning.
    metadata_path = folders.sibling_path(table_path, "storage")

    def build_target_warehouse() -> Warehouse:
        table_format, partition_columns = json.loads(
            folders.read_marker(spark, metadata_path)
        )
        location_args = warehouse.location, warehouse.namespace
        return Warehouse(
            spark, *location_args, table_format, {table_name: partition_columns}
        )

    rewrite = StagedRewrite(
        spark,
        table_path,
        lambda staged: build_target_warehouse().replace(table_name, staged),
    )
    rewrite.resume()
    df = folders.read_committed(spark, table_path)
    warehouse.attach(table_name)
    metadata = folders.detect_file_format(
        spark, table_path
    ), warehouse.partition_columns(table_name)
    folders.write_marker(spark, metadata_path, json.dumps(metadata))

    redacted_columns = {
        column: when(col("_erased"), lit(replacement)).otherwise(col(column))
        for column, replacement in replacements.items()
        if column in df.columns
    }
    flagged = sparse_lookup_join(
        df.withColumn("_digest", email_hash), request_hashes, ["_digest"]
    )
    rewrite.run(flagged.withColumns(redacted_columns).select(*map(quoted, df.columns)))
    return build_target_warehouse()
