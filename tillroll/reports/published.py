"""Metrics for all dashboard pages, read from the gold tables published by a refresh."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tillroll.functions.dates import month_label
from tillroll.functions.money import AMOUNT_TYPE, TOTAL_TYPE, rounded_ratio, sum_amounts
from tillroll.operators.ordering import with_rank
from tillroll.plans import gold
from tillroll.plans.refresh import refresh_from_feeds, summarize_outputs
from tillroll.plans.silver import SILVER_TABLE
from tillroll.reports.dashboard import build_regional_page
from tillroll.session import join_path
from tillroll.sinks.folders import read_committed
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.tables import read_catalog, read_city_directory, read_feeds

_METRIC_TYPES = {
    "total_revenue": TOTAL_TYPE,
    "transaction_count": "bigint",
    "avg_order_value": AMOUNT_TYPE,
    "units_sold": "bigint",
    "unique_customers": "bigint",
}


def build_dashboard_metrics(
    spark: SparkSession, tables_dir: str, city_lookup_dir: str
) -> DataFrame:
    """Return the grand total and all gold rows, ranked per ``panel``, with regions for cities.

    ``tables_dir`` contains the published tables and ``city_lookup_dir`` the city directory. Silver
    is read only for its column names. Raises ``LookupError`` if a table is missing or partially
    written, or if revenue totals differ across tables, e.g. after an interrupted refresh.
    """
    silver = read_committed(spark, join_path(tables_dir, SILVER_TABLE))
    tables = {
        table: read_committed(spark, join_path(tables_dir, table.name))
        for table in gold.GOLD_TABLES
        if table.applies_to(silver)
    }
    summary = summarize_outputs({table.name: df for table, df in tables.items()})
    if len({row.total_revenue for row in summary.collect()}) > 1:
        raise LookupError(f"the gold tables in {tables_dir} are of different refreshes")

    panels = [
        _build_total_panel(tables[gold.BY_CATEGORY]),
        *(_build_panel(*entry) for entry in tables.items()),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), panels
    )
    ranked_df = with_rank(combined_df, "total_revenue", "label", ["panel"]).select(
        "panel",
        "label",
        *(col(name).cast(dtype) for name, dtype in _METRIC_TYPES.items()),
        col("rank").alias("revenue_rank"),
    )
    regions = build_regional_page(
        tables[gold.BY_CITY], read_city_directory(spark, city_lookup_dir)
    )
    return ranked_df.join(
        _build_panel(gold.BY_CITY, regions).drop(*_METRIC_TYPES),
        ["panel", "label"],
        "left",
    )


def _build_panel(table: gold.GoldTable, df: DataFrame) -> DataFrame:
    keys = [col(name) for name in table.keys]
    label = month_label(*keys) if table is gold.BY_MONTH else keys[0]
    labelled_df = df.withColumns({"panel": lit(table.panel), "label": label})
    return labelled_df.withColumnRenamed(table.revenue_column, "total_revenue").drop(
        *table.keys
    )


def _build_total_panel(categories: DataFrame) -> DataFrame:
    revenue = sum_amounts("total_revenue")
    transaction_count = zeroifnull(F.sum("transaction_count"))
    return categories.agg(
        lit("total").alias("panel"),
        lit("all").alias("label"),
        revenue.alias("total_revenue"),
        transaction_count.alias("transaction_count"),
        rounded_ratio(revenue, transaction_count)
        .cast(AMOUNT_TYPE)
        .alias("avg_order_value"),
    )


def dashboard_from_published_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish silver and gold, then build the metrics for all four dashboard pages from gold."""
    warehouse = Warehouse(spark, output_dir, namespace)
    refresh_from_feeds(
        read_feeds(spark, data_dir), read_catalog(spark, data_dir), warehouse
    )
    return build_dashboard_metrics(spark, warehouse.location, data_dir)
