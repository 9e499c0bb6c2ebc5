"""Product return reports. Silver excludes returns (negative quantities), so these use raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    greatest,
    lit,
    try_divide,
    try_subtract,
    when,
)

from tillroll.functions.money import TOTAL_TYPE, or_zero, percent_share
from tillroll.operators.cleaning import filter_sales, with_dates, with_masked_contacts
from tillroll.operators.joins import as_of_join
from tillroll.operators.selections import filter_complete_purchases
from tillroll.plans.silver import clean_and_price
from tillroll.sources.tables import read_catalog, read_transactions


def compute_return_rates(transactions: DataFrame) -> DataFrame:
    """Compute units sold, units returned and return rate per product ID from distinct raw rows."""
    quantity, zero = col("quantity"), lit(0)
    return (
        transactions.filter(quantity != 0)
        .distinct()
        .groupBy("product_id")
        .agg(
            F.sum(greatest(quantity, zero)).alias("units_sold"),
            F.sum(greatest(-quantity, zero)).alias("units_returned"),
            count_if(quantity < 0).alias("return_rows"),
        )
        .withColumn("return_rate", try_divide("units_returned", "units_sold"))
    )


def match_returns(transactions: DataFrame) -> DataFrame:
    """As-of join each distinct return to the customer's latest purchase of that product.

    Purchases on or before the return date are eligible; the highest transaction ID breaks same-day
    ties. Returns with no customer, product or date stay unmatched.
    """
    join_keys = ["email_masked", "product_id"]
    date_col = "transaction_date"
    raw_returns = transactions.filter(col("quantity") < 0).distinct()
    returns = with_masked_contacts(with_dates(raw_returns)).select(
        *join_keys, date_col, "transaction_id"
    )
    purchases = (
        filter_complete_purchases(
            with_masked_contacts(with_dates(filter_sales(transactions)))
        )
        .groupBy(*join_keys, date_col)
        .agg(F.max("transaction_id").alias("purchase_id"))
        .withColumn("purchase_date", col(date_col))
    )
    return as_of_join(returns, purchases, join_keys, date_col).select(
        col("transaction_id").alias("return_id"),
        "product_id",
        "email_masked",
        col(date_col).alias("return_date"),
        "purchase_id",
        "purchase_date",
        datediff(date_col, "purchase_date").alias("days_kept"),
    )


def revenue_after_returns(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute monthly gross (silver) revenue, ``refunds`` for the month's returns and net revenue.

    Returns are cleaned and priced as sales of the same absolute quantity. Undated rows are grouped
    under a null year and month.
    """
    quantity = col("quantity")
    is_return = col("is_return")
    abs_quantity = greatest(quantity, try_subtract(lit(0), quantity))
    normalized_df = transactions.distinct().withColumns(
        {"is_return": quantity < 0, "quantity": abs_quantity}
    )
    gross = col("gross_revenue")
    refunds = col("refunds")
    return (
        clean_and_price(normalized_df, catalog, key_source=transactions)
        .groupBy("year", "month_num")
        .agg(
            or_zero(F.sum(when(~is_return, col("revenue")))).alias("gross_revenue"),
            or_zero(F.sum(when(is_return, col("revenue")))).alias("refunds"),
        )
        .withColumn("net_revenue", (gross - refunds).cast(TOTAL_TYPE))
        .withColumn("refund_pct", percent_share(refunds, gross))
    )


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly net revenue and how much silver overstates it by excluding returns."""
    return revenue_after_returns(
        read_transactions(spark, data_dir), read_catalog(spark, data_dir)
    )


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return counts and rates per product."""
    return compute_return_rates(read_transactions(spark, data_dir))


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each return with its matching purchase and the number of days between them."""
    return match_returns(read_transactions(spark, data_dir))
