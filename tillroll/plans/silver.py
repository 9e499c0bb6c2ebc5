"""Build and read silver: the cleaned, masked and priced transactions used by all reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.digests import normalize_contact
from tillroll.operators import cleaning
from tillroll.operators.distinct import (
    deduplicate_clustered,
    deduplicate_with_minimal_shuffle,
)
from tillroll.operators.pricing import (
    deduplicate_and_backfill_price,
    has_valid_revenue,
    drop_unrecoverable_revenue_rows,
    with_backfilled_price,
    with_revenue,
)
from tillroll.operators.selections import mark_as_stored
from tillroll.rules import DEFAULT_RULES, CleaningRules
from tillroll.schemas import (
    REQUIRED_TRANSACTION_COLUMNS,
    ROW_IDENTITY,
    SILVER,
    TableSchema,
    quoted,
    require_columns,
)
from tillroll.session import get_job_folder, join_path
from tillroll.sinks.batches import list_committed_batch_ids
from tillroll.sinks.csv_export import export_csv
from tillroll.sinks.folders import folder_exists, read_committed
from tillroll.sinks.rewrite import check_no_unfinished_rewrite
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import (
    FEED_A_TABLE,
    read_catalog,
    read_transactions,
    table_path,
)

SILVER_TABLE = "retail_silver"
CSV_EXPORT = "csv_export"


def build_silver(
    transactions: DataFrame,
    catalog: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    by_customer: bool = True,
) -> DataFrame:
    """Build silver from raw transactions, dropping exact duplicates.

    Deduplication runs before cleaning, so rows that differ only in spelling are both kept.
    It is the only full shuffle, unless most catalog ids are duplicated.
    See ``without_copies`` for ``by_customer``.
    """
    if not by_customer:
        deduplicated = without_copies(transactions, by_customer)
        return clean_and_price(deduplicated, catalog, rules, key_source=transactions)
    require_columns(
        transactions.columns, REQUIRED_TRANSACTION_COLUMNS, "the transaction input"
    )
    candidates = drop_unrecoverable_revenue_rows(cleaning.filter_sales(transactions))
    sales = deduplicate_and_backfill_price(
        candidates, catalog, partial(without_copies, key_source=transactions)
    )
    return _clean_sales(sales, transactions.columns, rules)


def without_copies(
    transactions: DataFrame,
    by_customer: bool = True,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Drop exact duplicates from raw transactions.

    With ``by_customer``, a full shuffle clusters rows by customer so that the hashed contact
    columns compress well. Otherwise, most rows are not shuffled. See ``deduplicate_clustered``
    for ``key_source``.
    """
    require_columns(
        transactions.columns, REQUIRED_TRANSACTION_COLUMNS, "the transaction input"
    )
    if not by_customer:
        return deduplicate_with_minimal_shuffle(transactions)
    return deduplicate_clustered(
        transactions, normalize_contact(col("email")), key_source
    )


def clean_and_price(
    deduplicated: DataFrame,
    catalog: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Build silver from raw transactions that are already deduplicated.

    See ``lookup_join`` for ``key_source``.
    """
    require_columns(
        deduplicated.columns, REQUIRED_TRANSACTION_COLUMNS, "the transaction input"
    )
    sales = with_backfilled_price(
        cleaning.filter_sales(deduplicated), catalog, key_source
    )
    return _clean_sales(sales, deduplicated.columns, rules)


def _clean_sales(
    sales: DataFrame, raw_columns: list[str], rules: CleaningRules
) -> DataFrame:
    silver = (
        with_revenue(sales.drop("price_source"))
        .filter(has_valid_revenue())
        .transform(cleaning.with_clean_text, rules)
        .transform(cleaning.with_dates, rules)
        .transform(cleaning.with_calendar)
        .transform(cleaning.with_masked_contacts, rules)
    )
    passthrough = [name for name in silver.columns if name in raw_columns]
    derived = [name for name in silver.columns if name not in passthrough]
    column_order = _move_to_end(passthrough, "transaction_date") + _move_to_end(
        derived, "revenue"
    )
    return silver.select(*map(quoted, column_order))


def _move_to_end(columns: list[str], last_column: str) -> list[str]:
    return sorted(columns, key=lambda name: name == last_column)


def derive_silver_schema(
    raw: TableSchema, rules: CleaningRules = DEFAULT_RULES
) -> TableSchema:
    """Return the silver schema for the given raw input schema."""
    contact_cols = [name for name in rules.contact_columns if name in raw]
    date_cols = (
        "transaction_date",
        "year",
        "month_num",
        "month_name",
        "quarter",
        "day_of_week",
    )
    return {
        "product_id": raw["product_id"],
        **{
            name: dtype
            for name, dtype in raw.items()
            if name not in (*contact_cols, *date_cols)
        },
        **{name: SILVER[name] for name in date_cols},
        **{f"{name}_masked": "string" for name in contact_cols},
        "revenue": SILVER["revenue"],
    }


def build_silver_from_feeds(
    spark: SparkSession, data_dir: str, by_customer: bool = True
) -> DataFrame:
    """Build silver lazily from the raw feeds, so that reports benefit from column pruning."""
    transactions = read_transactions(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return build_silver(transactions, catalog, by_customer=by_customer)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the raw feeds in ``data_dir``, or read the stored table if there are none.

    Reading the stored table is much cheaper.
    """
    table_dir = join_path(data_dir, SILVER_TABLE)
    if folder_exists(spark, table_path(data_dir, FEED_A_TABLE)) or not folder_exists(
        spark, table_dir
    ):
        return build_silver_from_feeds(spark, data_dir)
    return read_stored_silver(spark, table_dir)


def read_stored_silver(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read silver from a full refresh, in either file format, or from a load's committed batches.

    Raises ``LookupError`` if the table has no completed write.
    """
    check_no_unfinished_rewrite(spark, table_dir)
    if batch_ids := list_committed_batch_ids(spark, table_dir):
        df = spark.read.parquet(table_dir).filter(col("batch_id") <= batch_ids[-1])
        return mark_as_stored(df.drop("batch_id", *ROW_IDENTITY))
    return mark_as_stored(read_committed(spark, table_dir))


def silver_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the table of cleaned, masked and priced transactions from the raw feeds."""
    silver = build_silver_from_feeds(spark, data_dir)
    return Warehouse(spark, output_dir, namespace).replace(SILVER_TABLE, silver)


def silver_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export silver as CSV for downstream tools and return the data read back from the export."""
    # Skip clustering by customer: row order does not affect the size of uncompressed text.
    silver = build_silver_from_feeds(spark, data_dir, by_customer=False)
    return export_csv(silver, get_job_folder(spark, output_dir, CSV_EXPORT))
