"""Product and city revenue rankings. Ties are broken by name for deterministic ordering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, desc, when

from tillroll.functions import measures
from tillroll.functions.money import TOTAL_TYPE
from tillroll.operators.ordering import (
    get_top_n,
    get_top_n_per_group,
    with_rank,
    with_running_total,
)
from tillroll.plans.gold import revenue_by_product
from tillroll.plans.silver import read_silver


def _order_by_revenue_desc(tiebreaker: str) -> list[Column]:
    return [desc("total_revenue"), asc_nulls_first(tiebreaker)]


def get_top_products(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` product names by revenue."""
    return get_top_n(
        revenue_by_product(silver), _order_by_revenue_desc("product_name"), n
    )


def get_top_cities(silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` cities by revenue."""
    cities = silver.groupBy("city").agg(
        measures.total_revenue(), measures.transaction_count()
    )
    return get_top_n(cities, _order_by_revenue_desc("city"), n)


def get_top_products_by_city(silver: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` product names by revenue in each city."""
    products = silver.groupBy("city", "product_name").agg(
        measures.units_sold(), measures.total_revenue()
    )
    top_products = get_top_n_per_group(
        products, ["city"], _order_by_revenue_desc("product_name"), n
    )
    return top_products.select(
        "city", "position", "product_name", "units_sold", "total_revenue"
    )


def rank_products(silver: DataFrame) -> DataFrame:
    """Rank product names by revenue; ties share a rank and leave a gap."""
    products = revenue_by_product(silver).drop("units_sold")
    ranked_df = with_rank(products, "total_revenue", "product_name")
    return ranked_df.select(*products.columns, col("rank").alias("revenue_rank"))


def classify_products(
    silver: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each product name as A, B or C by the revenue share of higher-ranked products."""
    products = revenue_by_product(silver).drop("units_sold")
    scaled_preceding_revenue = (col("running_total") - col("total_revenue")).cast(
        TOTAL_TYPE
    ) * 100
    grand_total = col("group_total").cast(TOTAL_TYPE)
    abc_class = (
        when(scaled_preceding_revenue < grand_total * a_percent, "A")
        .when(scaled_preceding_revenue < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return with_running_total(
        products, "total_revenue", _order_by_revenue_desc("product_name")
    ).select(
        *products.columns,
        col("running_total").cast(TOTAL_TYPE).alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue."""
    return get_top_products(read_silver(spark, data_dir))


def top_ten_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten cities by revenue."""
    return get_top_cities(read_silver(spark, data_dir))


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three products by revenue in each city."""
    return get_top_products_by_city(read_silver(spark, data_dir))


def product_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overall revenue rank of every product."""
    return rank_products(read_silver(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product ABC classes: the top 80% of revenue, the next 15%, and the remainder."""
    return classify_products(read_silver(spark, data_dir))
