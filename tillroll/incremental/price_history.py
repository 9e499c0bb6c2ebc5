"""Build each product's standard price history (SCD Type 2) from the change log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, when

from tillroll.functions.money import nan_to_null
from tillroll.operators.cleaning import with_dates
from tillroll.operators.joins import as_of_join
from tillroll.operators.pricing import with_revenue
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import read_product_updates, read_transactions

PRICE_HISTORY_TABLE = "product_price_history"


def build_price_history(updates_df: DataFrame) -> DataFrame:
    """Return one row per product and ``[valid_from, valid_to)`` period of unchanged price.

    Only the highest ``update_id`` per product and day is used, so a product has at most one row
    per day. A removal or a missing price closes a period without opening a new one.
    """
    effective_price = when(~col("is_removed"), nan_to_null(col("price")))
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        updates_df.groupBy("product_id", col("effective_date").alias("valid_from"))
        .agg(max_by(effective_price, "update_id").alias("price"))
        .withColumn("price_before", lag("price").over(product_window))
        .filter(~col("price").eqNullSafe(col("price_before")))
        .withColumn("valid_to", lead("valid_from").over(product_window))
        .filter(col("price").isNotNull())
        .select("product_id", "valid_from", "valid_to", "price")
    )


def join_price_as_of_sale(
    transactions_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Join distinct unpriced transactions to the price in effect on their transaction date."""
    unpriced_df = with_dates(
        transactions_df.filter(nan_to_null(col("price")).isNull()).distinct()
    )
    base_cols = ["transaction_id", "product_id", "transaction_date"]
    revenue_inputs = [
        name for name in ("quantity", "discount") if name in unpriced_df.columns
    ]
    sales_df = unpriced_df.select(*base_cols, *revenue_inputs)
    prices_df = history_df.withColumn("transaction_date", col("valid_from"))
    joined_df = as_of_join(sales_df, prices_df, ["product_id"], "transaction_date")
    is_in_effect = coalesce(col("transaction_date") < col("valid_to"), lit(True))
    price_exprs = {
        name: when(is_in_effect, col(name)) for name in ("price", "valid_from")
    }
    return with_revenue(joined_df.withColumns(price_exprs)).select(
        *base_cols, "price", "valid_from", "revenue"
    )


def product_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the history table of each product's standard price."""
    history_df = build_price_history(read_product_updates(spark, data_dir))
    return Warehouse(spark, output_dir, namespace).replace(
        PRICE_HISTORY_TABLE, history_df
    )


def backfill_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing prices with the standard price as of the sale date, not the current one."""
    history_df = build_price_history(read_product_updates(spark, data_dir))
    return join_price_as_of_sale(read_transactions(spark, data_dir), history_df)
