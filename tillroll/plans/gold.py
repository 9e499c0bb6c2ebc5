"""Gold layer: the five KPI tables read by the dashboard, plus summary metrics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tillroll.functions import measures
from tillroll.plans.silver import read_silver
from tillroll.sinks.warehouse import Warehouse


def revenue_by_category(silver: DataFrame) -> DataFrame:
    """Aggregate revenue, transaction count and average order value by category."""
    return silver.groupBy("category").agg(
        measures.total_revenue(),
        measures.transaction_count(),
        measures.avg_order_value(),
    )


def revenue_by_city(silver: DataFrame) -> DataFrame:
    """Aggregate revenue, transaction count and exact distinct customer count by city."""
    return silver.groupBy("city").agg(
        measures.total_revenue(),
        measures.transaction_count(),
        measures.unique_customers(),
    )


def revenue_by_product(silver: DataFrame) -> DataFrame:
    """Aggregate units sold and revenue by product name, combining IDs with the same name."""
    return silver.groupBy("product_name").agg(
        measures.units_sold(), measures.total_revenue()
    )


def revenue_by_month(silver: DataFrame) -> DataFrame:
    """Aggregate revenue and transaction count by calendar month; undated rows form a null group."""
    return silver.groupBy("year", "month_num", "month_name").agg(
        measures.total_revenue("monthly_revenue"), measures.transaction_count()
    )


def revenue_by_channel(silver: DataFrame) -> DataFrame:
    """Aggregate revenue and transaction count by sales channel."""
    return silver.groupBy("sales_channel").agg(
        measures.total_revenue(), measures.transaction_count()
    )


def compute_summary_metrics(silver: DataFrame) -> DataFrame:
    """Return a single row with total revenue, total transactions and average order value."""
    return silver.agg(
        measures.total_revenue(),
        measures.transaction_count("total_transactions"),
        measures.avg_order_value(),
    )


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table: its name, dashboard panel, aggregation and sort order."""

    name: str
    panel: str
    aggregate: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    revenue_column: str = "total_revenue"
    best_first: bool = True

    def applies_to(self, silver: DataFrame) -> bool:
        """Return whether silver contains all of this table's grouping keys."""
        return set(self.keys) <= set(silver.columns)

    def publish(self, silver: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite and return the table. It is written unsorted, as tables don't preserve order."""
        return warehouse.replace(self.name, self.aggregate(silver))

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort for reporting: by descending revenue if ``best_first``, then by the grouping keys."""
        revenue_order = [desc(self.revenue_column)] if self.best_first else []
        return df.orderBy(*revenue_order, *self.keys)


BY_CATEGORY = GoldTable(
    "gold_revenue_by_category", "category", revenue_by_category, ("category",)
)
BY_CITY = GoldTable("gold_revenue_by_city", "city", revenue_by_city, ("city",))
BY_PRODUCT = GoldTable(
    "gold_top_products", "product", revenue_by_product, ("product_name",)
)
BY_MONTH = GoldTable(
    "gold_monthly_trend",
    "month",
    revenue_by_month,
    ("year", "month_num"),
    revenue_column="monthly_revenue",
    best_first=False,
)
BY_CHANNEL = GoldTable(
    "gold_revenue_by_channel", "channel", revenue_by_channel, ("sales_channel",)
)

GOLD_TABLES = (BY_CATEGORY, BY_CITY, BY_PRODUCT, BY_MONTH, BY_CHANNEL)


def _rebuild_gold_table(
    table: GoldTable, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Rebuild a gold table, or unpublish it and return no rows if silver lacks a grouping key."""
    silver = read_silver(warehouse.spark, data_dir)
    if table.applies_to(silver):
        return table.in_order(table.publish(silver, warehouse))
    warehouse.withdraw(table.name)
    empty_silver = silver.limit(0).withColumns(
        dict.fromkeys(table.keys, lit(None).cast("string"))
    )
    return table.aggregate(empty_silver)


def gold_revenue_by_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the category metrics table and return it sorted by descending revenue."""
    return _rebuild_gold_table(
        BY_CATEGORY, data_dir, Warehouse(spark, output_dir, namespace)
    )


def gold_revenue_by_city(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the city metrics table and return it sorted by descending revenue."""
    return _rebuild_gold_table(
        BY_CITY, data_dir, Warehouse(spark, output_dir, namespace)
    )


def gold_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the product metrics table and return all products sorted by descending revenue."""
    return _rebuild_gold_table(
        BY_PRODUCT, data_dir, Warehouse(spark, output_dir, namespace)
    )


def gold_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the monthly metrics table and return it in chronological order, nulls first."""
    return _rebuild_gold_table(
        BY_MONTH, data_dir, Warehouse(spark, output_dir, namespace)
    )


def gold_revenue_by_channel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild the channel metrics table if the feeds have a ``sales_channel`` column."""
    return _rebuild_gold_table(
        BY_CHANNEL, data_dir, Warehouse(spark, output_dir, namespace)
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, total transactions and average order value for the dashboard cards."""
    return compute_summary_metrics(read_silver(spark, data_dir))
