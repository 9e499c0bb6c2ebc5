"""Discount cost and the relationship between discount rate and quantity sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regr_intercept, regr_r2, regr_slope, when

from tillroll.functions import measures
from tillroll.functions.money import TOTAL_TYPE, discount_rate, line_amount, or_zero
from tillroll.plans.silver import read_silver


def compute_discount_costs(silver: DataFrame) -> DataFrame:
    """Compute gross revenue, net revenue and discount cost per category and discount rate."""
    gross_amount = line_amount(col("price"), col("quantity"))
    return (
        silver.groupBy(
            "category", discount_rate(col("discount")).alias("discount_rate")
        )
        .agg(
            measures.transaction_count(),
            measures.units_sold(),
            or_zero(F.sum(gross_amount)).alias("gross_revenue"),
            measures.total_revenue("net_revenue"),
        )
        .withColumn(
            "discount_cost",
            (col("gross_revenue") - col("net_revenue")).cast(TOTAL_TYPE),
        )
    )


def regress_quantity_on_discount(silver: DataFrame) -> DataFrame:
    """Fit a least squares regression of quantity on discount per category, for rates in [0, 1)."""
    rate, quantity = col("rate"), col("quantity")
    # Comparing min and max is exact, whereas rounding error can give a constant nonzero variance.
    rate_varies = F.min(rate) < F.max(rate)
    quantity_varies = F.min(quantity) < F.max(quantity)
    return (
        silver.withColumn("rate", discount_rate(col("discount")).cast("double"))
        .filter((rate >= 0) & (rate < 1))
        .groupBy("category")
        .agg(
            measures.transaction_count(),
            when(rate_varies, regr_slope(quantity, rate)).alias("slope"),
            when(rate_varies, regr_intercept(quantity, rate)).alias("intercept"),
            when(rate_varies & quantity_varies, regr_r2(quantity, rate)).alias(
                "r_squared"
            ),
        )
    )


def discount_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue lost to discounts per category and discount rate."""
    return compute_discount_costs(read_silver(spark, data_dir))


def discount_quantity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how units per sale change with the discount rate in each category."""
    return regress_quantity_on_discount(read_silver(spark, data_dir))
