"""Approximate metrics that use fixed-size sketches to avoid shuffling customer or order rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    when,
)

from tillroll.functions import measures
from tillroll.operators.selections import filter_dated_customer_rows
from tillroll.plans.silver import read_silver
from tillroll.sinks.warehouse import Warehouse

SKETCH_TABLE = "monthly_customer_sketches"

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _customer_sketch_agg() -> Column:
    return hll_sketch_agg("email_masked", _HLL_LG_CONFIG_K)


def estimate_city_metrics(silver: DataFrame) -> DataFrame:
    """Compute exact transaction count and revenue, and approximate unique customers, per city."""
    return silver.groupBy("city").agg(
        measures.transaction_count(),
        measures.total_revenue(),
        hll_sketch_estimate(_customer_sketch_agg()).alias("approx_customers"),
    )


def build_monthly_customer_sketches(silver: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of known customers per category and month."""
    month_start = trunc("transaction_date", "month").alias("month_start")
    by_month = filter_dated_customer_rows(silver).groupBy("category", month_start)
    return by_month.agg(_customer_sketch_agg().alias("sketch"))


def estimate_trailing_customers(sketches: DataFrame, months: int = 3) -> DataFrame:
    """Estimate unique customers per month and over the trailing ``months`` from monthly sketches."""
    is_current_month = col("months_later") == 0
    monthly_estimate = F.max(when(is_current_month, hll_sketch_estimate("sketch")))
    return (
        sketches.withColumn("months_later", explode(lit(list(range(months)))))
        .groupBy(
            "category", add_months("month_start", "months_later").alias("month_start")
        )
        .agg(
            monthly_estimate.alias("customers_month"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"customers_{months}m"),
        )
        .dropna(subset=["customers_month"])
    )


def estimate_order_value_quantiles(silver: DataFrame) -> DataFrame:
    """Compute the transaction count and approximate p50, p90 and p99 revenue per category."""
    quantiles = percentile_approx(
        "revenue", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (
        col("values")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        silver.groupBy("category")
        .agg(measures.transaction_count(), quantiles.alias("values"))
        .select("category", "transaction_count", *quantile_cols)
    )


def approx_unique_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city metrics, approximating unique customers to reduce shuffle size."""
    return estimate_city_metrics(read_silver(spark, data_dir))


def rolling_customer_sketches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Store monthly customer sketches and use them to estimate trailing three-month customers."""
    sketches = build_monthly_customer_sketches(read_silver(spark, data_dir))
    stored_sketches = Warehouse(spark, output_dir, namespace).replace(
        SKETCH_TABLE, sketches
    )
    return estimate_trailing_customers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate order value quantiles per category to show the spread the mean hides."""
    return estimate_order_value_quantiles(read_silver(spark, data_dir))
