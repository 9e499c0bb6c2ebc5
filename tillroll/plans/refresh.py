"""Full refreshes: overwrite silver, then derive all downstream outputs from the stored table.

Every write overwrites a whole table, so a refresh interrupted at any point can be recovered by
rerunning it. A rerun with the same ``run_id`` and input skips tables that are already complete.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, xxhash64

from tillroll import schemas
from tillroll.functions.money import sum_amounts
from tillroll.functions.text import recode
from tillroll.operators.feeds import Feeds, count_duplicates, union_feeds, union_all
from tillroll.plans import bronze
from tillroll.plans.gold import GOLD_TABLES, compute_summary_metrics
from tillroll.plans.silver import (
    CSV_EXPORT,
    SILVER_TABLE,
    build_silver,
    clean_and_price,
    read_stored_silver,
)
from tillroll.quality.accounting import compute_stage_counts
from tillroll.rules import DEFAULT_RULES, CleaningRules
from tillroll.scratch import ScratchSpace, materialize_to_storage
from tillroll.session import new_run_folder
from tillroll.sinks.csv_export import export_csv
from tillroll.sinks.folders import read_committed, detect_file_format
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import (
    OUTLET_UPLOADS_TABLE,
    read_catalog,
    read_feeds,
    read_uploads,
)
from tillroll.sources.workbooks import INFERRED_TYPES

QUALITY_TABLE = "quality_report"

_REVENUE_COLUMNS = {table.name: table.revenue_column for table in GOLD_TABLES}

log = logging.getLogger(__name__)


def publish(
    silver: DataFrame,
    warehouse: Warehouse,
    input_fingerprint: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Write silver and the gold tables its schema supports, and return them keyed by name.

    ``input_fingerprint`` must change whenever the silver rows would. Silver is not rewritten if its
    fingerprint matches, nor is any gold table that was built from exactly the current silver files.
    ``on_written`` is called with each table's name immediately after the table is overwritten.
    """

    def write_if_stale(name: str, df: DataFrame, fingerprint: str | None) -> DataFrame:
        if fingerprint and warehouse.is_stamped(name, fingerprint):
            log.info("kept %s, which this run has already written", name)
            return warehouse.table(name)
        table = warehouse.replace(name, df)
        if fingerprint:
            warehouse.stamp(name, fingerprint)
        log.info("wrote %s", name)
        if on_written:
            on_written(name)
        return table

    silver = write_if_stale(SILVER_TABLE, silver, input_fingerprint)
    silver_fingerprint = input_fingerprint and " ".join(
        [input_fingerprint, *sorted(silver.inputFiles())]
    )
    tables = {SILVER_TABLE: silver}
    for gold in GOLD_TABLES:
        if gold.applies_to(silver):
            tables[gold.name] = write_if_stale(
                gold.name, gold.aggregate(silver), silver_fingerprint
            )
        else:
            log.info("skipped %s: the input lacks %s", gold.name, ", ".join(gold.keys))
            warehouse.withdraw(gold.name)
    return tables


def refresh_from_feeds(
    feeds: Feeds,
    catalog: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    run_id: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Clean any number of feeds and ``publish`` the result.

    Passing a ``run_id`` costs one extra input scan to compute a checksum, which distinguishes a
    retry from a rerun with corrected data.
    """
    transactions = union_feeds(feeds)
    input_fingerprint = run_id and repr(
        (run_id, rules, _compute_checksum(transactions), _compute_checksum(catalog))
    )
    return publish(
        build_silver(transactions, catalog, rules),
        warehouse,
        input_fingerprint,
        on_written,
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the schema and a sum of row hashes that is independent of row order and file layout."""
    columns = [col(schemas.quoted(name)) for name in df.columns]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    return df.dtypes, df.agg(F.sum(row_hash.cast("decimal(28,0)"))).first()[0]


def refresh_from_workbooks(
    uploads: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    layouts: bronze.WorkbookSchemas | None = bronze.DECLARED_SCHEMAS,
) -> dict[str, DataFrame]:
    """Build silver, gold and the CSV export from uploaded workbooks, and return them keyed by name.

    The bronze tables, rejected file list and stage counts are written alongside them.
    If ``layouts`` is None, the schemas are inferred from the files.
    """
    uploads = uploads.filter(
        bronze.is_transaction_upload() | bronze.is_product_upload()
    )
    with ScratchSpace(warehouse.spark) as scratch:
        loader = bronze.BronzeLoader(uploads, warehouse, scratch, layouts)
        log.info("workbooks set aside: %d", loader.set_aside_unusable().count())
        transactions = loader.land_transactions()
        catalog = loader.land_products()

        deduplicated = scratch.keep(
            count_duplicates(transactions.drop(*bronze.LINEAGE_SCHEMA))
        )
        feeds = {
            source: transactions.filter(col("source_system") == source)
            for source in (schemas.FEED_A, schemas.FEED_B)
        }
        counts = warehouse.replace(
            QUALITY_TABLE, compute_stage_counts(feeds, deduplicated, catalog, rules)
        )
        log.info("rows by stage: %s", _format_single_row(counts))
        outputs = publish(
            clean_and_price(deduplicated.drop("copies"), catalog, rules), warehouse
        )

    silver = outputs[SILVER_TABLE]
    outputs[CSV_EXPORT] = export_csv(silver, warehouse.path(CSV_EXPORT))
    log.info(
        "headline figures: %s", _format_single_row(compute_summary_metrics(silver))
    )
    log.info(
        "tables in %s: %s", warehouse.namespace, ", ".join(warehouse.table_names())
    )
    return outputs


def summarize_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each output's size and total revenue. The totals match after a correct refresh."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            sum_amounts(_REVENUE_COLUMNS.get(name, "revenue")).alias("total_revenue"),
        )
        for name, df in outputs.items()
    )


def _format_single_row(df: DataFrame) -> str:
    return ", ".join(f"{name}={value}" for name, value in df.first().asDict().items())


def publish_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish silver and gold from the landed feeds, and return each table's size and revenue."""
    warehouse = Warehouse(spark, output_dir, namespace)
    feeds = read_feeds(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    tables = refresh_from_feeds(feeds, catalog, warehouse, run_id=run_id)
    table_names = warehouse.table_names()
    log.info("tables in %s: %s", warehouse.namespace, ", ".join(table_names))
    return summarize_outputs(
        {name: tables[name] for name in table_names if name in tables}
    )


def nightly_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild silver, gold and the CSV export from uploads, and return totals for reconciliation."""
    warehouse = Warehouse(spark, output_dir, namespace)
    summary = summarize_outputs(
        refresh_from_workbooks(read_uploads(spark, data_dir), warehouse)
    )
    return summary.withColumnRenamed("table_name", "output_name").drop("column_count")


def refresh_with_inferred_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    uploads_table: str = OUTLET_UPLOADS_TABLE,
) -> DataFrame:
    """Refresh from workbooks with custom columns and IDs, and unpivot silver's inferred columns.

    Returns one row per silver row and inferred column, with the value in its ``<type>_value`` column.
    """
    uploads = read_uploads(spark, data_dir, uploads_table)
    warehouse = Warehouse(spark, output_dir, namespace)
    silver = refresh_from_workbooks(uploads, warehouse, layouts=None)[SILVER_TABLE]
    bronze_columns = warehouse.table(bronze.TRANSACTIONS_TABLE).columns

    def build_column_struct(name: str, dtype: str) -> Column:
        by_type = dict.fromkeys(INFERRED_TYPES, lit(None)) | {
            dtype: col(schemas.quoted(name))
        }
        values = (
            value.cast(value_type).alias(f"{value_type}_value")
            for value_type, value in by_type.items()
        )
        return struct(
            lit(name).alias("column_name"), lit(dtype).alias("column_type"), *values
        )

    column_structs = [
        build_column_struct(name, dtype)
        for name, dtype in silver.dtypes
        if name in bronze_columns and bronze.should_infer_type(name)
    ]
    context_columns = (
        "transaction_date",
        "city",
        "category",
        "email_masked",
        "revenue",
    )
    return silver.select(
        col("product_id").cast("string"),
        *context_columns,
        inline(array(*column_structs)),
    )


def publish_in_chosen_format(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    formats: Sequence[str] = ("parquet", "orc"),
) -> DataFrame:
    """Publish the tables in each format in turn, summarizing the stored output after each run."""
    feeds = read_feeds(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    location = output_dir or new_run_folder(spark)
    summaries = []
    for table_format in formats:
        warehouse = Warehouse(spark, location, namespace, table_format.lower())
        tables = refresh_from_feeds(feeds, catalog, warehouse)
        summaries.append(
            materialize_to_storage(_summarize_stored_tables(warehouse, tables))
        )
    return union_all(summaries)


def _summarize_stored_tables(
    warehouse: Warehouse, table_names: Iterable[str]
) -> DataFrame:
    """Return each stored table's format, row count and revenue, plus silver's summary metrics."""
    spark = warehouse.spark
    paths = {name: warehouse.path(name) for name in table_names}
    formats = {name: detect_file_format(spark, path) for name, path in paths.items()}
    summary = summarize_outputs(
        {name: read_committed(spark, path) for name, path in paths.items()}
    )
    metrics = compute_summary_metrics(read_stored_silver(spark, paths[SILVER_TABLE]))
    return summary.select(
        recode(col("table_name"), formats).alias("table_format"),
        col("table_name").alias("output_name"),
        "row_count",
        "total_revenue",
    ).unionByName(
        metrics.withColumnRenamed("total_transactions", "row_count").withColumns(
            {
                "table_format": lit(formats[SILVER_TABLE]),
                "output_name": lit("kpi_summary"),
            }
        ),
        allowMissingColumns=True,
    )
