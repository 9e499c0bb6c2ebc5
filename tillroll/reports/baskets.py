"""Market basket analysis. A basket is the distinct products a known customer bought on one day."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    md5,
    size,
    try_divide,
    unhex,
    unix_date,
)

from tillroll.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillroll.operators.selections import filter_complete_purchases
from tillroll.plans.silver import read_silver
from tillroll.session import materialize


def _build_baskets(silver: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the total basket count.

    The basket key is a 16-byte hash, because an 8-byte hash would collide at billions of baskets.
    """
    customer_day_key = concat_ws(":", "email_masked", unix_date("transaction_date"))
    basket = unhex(md5(customer_day_key)).alias("basket")
    item = col("product_id").alias("item")
    items = materialize(
        filter_complete_purchases(silver).select(basket, item).distinct()
    )
    return items, items.select("basket").distinct().count()


def find_product_pairs(silver: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_baskets`` baskets. A ``lift`` of 1 means independence."""
    items, basket_count = _build_baskets(silver)
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(items, min_baskets).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("baskets").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        (col("baskets") * float(basket_count) / lift_denominator).alias("lift"),
    )


def find_product_bundles(
    silver: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent product itemsets that meet both ``min_support`` and ``min_baskets``."""
    items, basket_count = _build_baskets(silver)
    threshold = max(min_baskets, ceil(min_support * basket_count))
    return find_frequent_itemsets(items, threshold, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def product_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product pairs that co-occur in at least three baskets, for cross-selling."""
    return find_product_pairs(read_silver(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundles of two to four products with at least 0.1% support."""
    return find_product_bundles(read_silver(spark, data_dir))
