"""Reconcile row counts across the cleaning stages and report the rejected rows."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnan,
    lit,
    raise_error,
    when,
    zeroifnull,
)

from tillroll import schemas
from tillroll.functions.dates import resolve_date
from tillroll.functions.digests import mask_contact
from tillroll.functions.money import nan_to_null, sum_amounts
from tillroll.operators.cleaning import filter_sales
from tillroll.operators.copies import repeat_rows
from tillroll.operators.feeds import Feeds, count_duplicates, union_feeds, union_all
from tillroll.operators.pricing import (
    has_valid_revenue,
    with_backfilled_price,
    with_revenue,
)
from tillroll.plans.silver import SILVER_TABLE, build_silver
from tillroll.rules import DEFAULT_RULES, CleaningRules
from tillroll.session import materialize
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import tables

QUARANTINE_TABLE = "rejected_rows"

_PRICING_COLUMNS = ("product_id", "price", "quantity", "discount")


def compute_stage_counts(
    feeds: Feeds,
    merged: DataFrame,
    catalog: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a single-row summary of the row counts at each silver stage.

    ``merged`` is the output of ``count_duplicates`` on the unioned feeds and is scanned once. The
    feeds are also counted separately, and evaluating the result fails if the totals differ.
    """
    is_undated = resolve_date(col("transaction_date"), rules.date_formats).isNull()
    df = merged.select(
        *_get_existing_columns(merged, *_PRICING_COLUMNS),
        "copies",
        is_undated.alias("undated"),
    )
    df = df.withColumn("raw_price", col("price"))
    key_source = union_all(
        feed.select("product_id", "price") for feed in feeds.values()
    )
    priced = with_revenue(with_backfilled_price(df, catalog, key_source, numbered=True))

    quantity = col("quantity")
    price = col("raw_price")
    revenue = col("revenue")
    is_sale = quantity > 0
    is_first_match = col("listing") == 1
    is_valid = is_sale & has_valid_revenue()
    occurrences = when(is_first_match, col("copies"))
    feed_counts = [
        feed.agg(count("*").alias(f"rows_{name}")) for name, feed in feeds.items()
    ]
    stage_counts = priced.agg(
        zeroifnull(F.sum(occurrences)).alias("rows_combined"),
        zeroifnull(F.sum(occurrences - 1)).alias("duplicates_removed"),
        count_if(is_first_match & ~is_sale).alias("invalid_quantity"),
        count_if(is_first_match & quantity.isNull()).alias("missing_quantity"),
        count_if(is_first_match & is_sale).alias("rows_valid"),
        count_if(is_first_match & is_sale & col("undated")).alias("null_dates"),
        count_if(is_first_match & is_sale & isnan(price)).alias("nan_prices"),
        count_if(is_first_match & is_sale & price.isNull()).alias("null_prices"),
        count_if(~is_first_match & is_sale).alias("rows_added"),
        count_if(is_sale & ~has_valid_revenue()).alias("negative_revenue"),
        count_if(is_sale & revenue.isNull()).alias("missing_revenue"),
        count_if(is_valid).alias("silver_rows"),
        sum_amounts(when(is_valid, revenue)).alias("total_revenue"),
    )

    actual = col("rows_combined")
    expected = reduce(add, (col(f"rows_{name}") for name in feeds))
    message = format_string(
        "the feeds hold %d rows, but %d were combined", expected, actual
    )
    validated = when(actual == expected, actual).otherwise(raise_error(message))
    return _combine_single_rows([*feed_counts, stage_counts]).withColumn(
        "rows_combined", validated
    )


def find_rejected_rows(merged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows dropped from silver with raw values, masked email and the first ``reason``.

    ``merged`` is the output of ``count_duplicates`` on the raw transactions.
    """
    double_columns = {name for name, dtype in merged.dtypes if dtype == "double"}
    raw_values = [
        nan_to_null(col(name)).alias(name) if name in double_columns else name
        for name in _get_existing_columns(merged, "transaction_id", *_PRICING_COLUMNS)
    ]
    masked_email = mask_contact(col("email")).alias("email_masked")
    quantity = col("quantity")
    revenue = col("revenue")
    occurrences = col("copies")
    # Most rows are unique and valid at their raw price, so they can skip the catalog join.
    is_valid = (occurrences == 1) & (quantity > 0) & has_valid_revenue()
    candidates = with_revenue(merged).filter(~is_valid.eqNullSafe(True))
    flagged = materialize(candidates.select(*raw_values, masked_email, occurrences))
    output_columns = flagged.drop("copies").columns

    def select_rejected(df: DataFrame, reason: Column) -> DataFrame:
        return df.select(*output_columns, reason.alias("reason")).dropna(
            subset=["reason"]
        )

    sales = filter_sales(flagged).withColumn("raw_price", col("price"))
    priced = with_revenue(with_backfilled_price(sales, catalog))
    quantity_reason = when(quantity.isNull(), "missing_quantity").when(
        quantity <= 0, "invalid_quantity"
    )
    revenue_reason = when(revenue.isNull(), "missing_revenue").when(
        revenue < 0, "negative_revenue"
    )
    return union_all(
        [
            select_rejected(repeat_rows(flagged, occurrences - 1), lit("duplicate")),
            select_rejected(flagged, quantity_reason),
            select_rejected(
                priced.withColumn("price", col("raw_price")), revenue_reason
            ),
        ]
    )


def compute_table_shapes(tables_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables_by_name.items()
    )


def _get_existing_columns(df: DataFrame, *columns: str) -> list[str]:
    return [name for name in columns if name in df.columns]


def _combine_single_rows(dfs: list[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled counts of all cleaning stages for the raw feeds as a single row."""
    raw_feeds = tables.read_feeds(spark, data_dir)
    feeds = {
        schemas.FEED_A: raw_feeds[tables.FEED_A_TABLE],
        schemas.FEED_B: raw_feeds[tables.FEED_B_TABLE],
    }
    merged = count_duplicates(union_feeds(raw_feeds))
    return compute_stage_counts(feeds, merged, tables.read_catalog(spark, data_dir))


def rejected_rows_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Overwrite the quarantine table with the rejected rows so they can be fixed upstream."""
    merged = count_duplicates(tables.read_transactions(spark, data_dir))
    rejected = find_rejected_rows(merged, tables.read_catalog(spark, data_dir))
    return Warehouse(spark, output_dir, namespace).replace(QUARANTINE_TABLE, rejected)


def table_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts of the inputs and silver to help detect incomplete exports."""
    feeds = tables.read_feeds(spark, data_dir)
    catalog = tables.read_catalog(spark, data_dir)
    silver = build_silver(union_feeds(feeds), catalog)
    return compute_table_shapes(
        feeds | {tables.CATALOG_TABLE: catalog, SILVER_TABLE: silver}
    )
