"""Named aggregate measures over silver rows, shared by gold tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillroll.functions.digests import pack_digest
from tillroll.functions.money import AMOUNT_TYPE, rounded_ratio, sum_amounts


def total_revenue(alias: str = "total_revenue") -> Column:
    """Sum revenue as an exact decimal."""
    return sum_amounts("revenue").alias(alias)


def transaction_count(alias: str = "transaction_count") -> Column:
    """Count rows, including duplicates."""
    return count("*").alias(alias)


def avg_order_value() -> Column:
    """Average revenue per row, to the cent. The feeds have no order ID, so each row is an order."""
    return (
        rounded_ratio(sum_amounts("revenue"), count("*"))
        .cast(AMOUNT_TYPE)
        .alias("avg_order_value")
    )


def units_sold() -> Column:
    """Sum the quantity sold."""
    return F.sum("quantity").alias("units_sold")


def unique_customers() -> Column:
    """Count distinct masked emails exactly; all customers without an email count as one."""
    return count_distinct(pack_digest(col("email_masked"))).alias("unique_customers")
