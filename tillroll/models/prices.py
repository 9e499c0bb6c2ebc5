"""Estimate a product's monthly price from the selling prices observed in the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    last,
    lit,
    log,
    median,
    nullif,
    percentile,
    trunc,
    when,
)

from tillroll.functions.dates import resolve_date
from tillroll.functions.money import is_valid_price, nan_to_null
from tillroll.functions.text import clean_label
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import compute_medians
from tillroll.rules import UNKNOWN
from tillroll.session import materialize
from tillroll.sources.tables import read_transactions

_PRODUCT_MONTH = ["product_id", "month_start"]
# A rolling median over this many monthly prices tracks price changes but ignores a single outlier.
_RECENT_MONTHS = 3


def compute_monthly_prices(transactions: DataFrame) -> DataFrame:
    """Deduplicate raw rows and return the missing-price count and median price per product-month."""
    price = col("price")
    cleaned = (
        transactions.filter(col("product_id").isNotNull())
        .distinct()
        .select(
            "product_id",
            trunc(resolve_date(col("transaction_date")), "month").alias("month_start"),
            nullif(clean_label(col("category"), "category"), lit(UNKNOWN)).alias(
                "category"
            ),
            nan_to_null(price).alias("price"),
        )
    )
    cleaned = materialize(cleaned).filter(col("month_start").isNotNull())
    product_months = cleaned.groupBy(*_PRODUCT_MONTH).agg(
        count_if(price.isNull()).alias("missing_rows"),
        F.max("category").alias("category"),
    )
    median_prices = compute_medians(
        cleaned.filter(is_valid_price(price)), "price", _PRODUCT_MONTH, "observed_price"
    )
    return product_months.join(median_prices.drop("row_count"), _PRODUCT_MONTH, "left")


def estimate_prices(transactions: DataFrame, held_out_from: date) -> DataFrame:
    """Add ``estimated_price`` to ``compute_monthly_prices``, using months before ``held_out_from``.

    The estimate is the rolling median of the product's latest monthly prices, or its overall median
    for months before its first price. Products with no known price fall back to the geometric mean
    of their category, then to the global geometric mean.
    """
    is_held_out = col("month_start") >= held_out_from.replace(day=1)
    monthly_prices = materialize(
        compute_monthly_prices(transactions).withColumns(
            {
                "held_out": is_held_out,
                "known_price": when(~is_held_out, col("observed_price")),
            }
        )
    )
    known_price = col("known_price")
    geometric_mean = exp(avg(log(known_price)))
    category_prices = materialize(
        monthly_prices.groupBy("category").agg(geometric_mean.alias("category_price"))
    )

    product_window = Window.partitionBy("product_id")
    rolling_window = (
        Window.partitionBy("product_id", known_price.isNull())
        .orderBy("month_start")
        .rowsBetween(1 - _RECENT_MONTHS, Window.currentRow)
    )
    estimated_price = coalesce(
        last("recent_price", ignorenulls=True).over(
            product_window.orderBy("month_start")
        ),
        median(known_price).over(product_window),
        "category_price",
        lit(monthly_prices.agg(geometric_mean).first()[0]),
    )
    return (
        lookup_join(monthly_prices, category_prices, ["category"])
        .withColumn("recent_price", percentile(known_price, 0.5).over(rolling_window))
        .select(
            *_PRODUCT_MONTH,
            "missing_rows",
            "observed_price",
            "held_out",
            estimated_price.alias("estimated_price"),
        )
    )


def impute_missing_price(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Estimate monthly unit prices from the feeds, for rows that have no catalog price."""
    return estimate_prices(read_transactions(spark, data_dir), held_out_from)
