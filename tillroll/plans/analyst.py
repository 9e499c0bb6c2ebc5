"""SQL over the published tables: gold-to-silver reconciliation and ad hoc queries."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.feeds import union_all
from tillroll.plans.bronze import PRODUCTS_TABLE, REJECTED_TABLE, TRANSACTIONS_TABLE
from tillroll.plans.gold import BY_MONTH, GOLD_TABLES, GoldTable
from tillroll.plans.refresh import QUALITY_TABLE, publish
from tillroll.plans.silver import SILVER_TABLE, read_silver
from tillroll.sinks.warehouse import Warehouse

_MONTH_LABEL_SQL = "if(year IS NULL, NULL, format_string('%04d-%02d', year, month_num))"

_GOLD_VALIDATION_TEMPLATE = """
WITH gold AS (
    SELECT {label} AS group_label, sum({revenue}) AS revenue FROM {table} GROUP BY {keys}
), silver AS (
    SELECT {label} AS group_label, sum(revenue) AS revenue FROM {silver} GROUP BY {keys}
)
SELECT '{table}' AS table_name,
       coalesce(gold.group_label, silver.group_label) AS group_label,
       CAST(gold.revenue AS DECIMAL(28, 2)) AS gold_revenue,
       CAST(silver.revenue AS DECIMAL(28, 2)) AS silver_revenue,
       CASE WHEN gold.revenue = silver.revenue THEN 'ok'
            WHEN gold.revenue <> silver.revenue THEN 'differs'
            ELSE 'missing' END AS status
FROM gold FULL JOIN silver ON gold.group_label <=> silver.group_label
"""

# Example query: compare each category's online sales with its totals across all channels.
ONLINE_SHARE_SQL = """
WITH online AS (
    SELECT category, sum(revenue) AS revenue, count(*) AS transactions
    FROM retail_silver
    WHERE sales_channel = 'Online'
    GROUP BY category
)
SELECT category,
       gold.total_revenue,
       CAST(coalesce(online.revenue, 0) AS DECIMAL(28, 2)) AS online_revenue,
       gold.transaction_count,
       coalesce(online.transactions, 0) AS online_transactions
FROM gold_revenue_by_category AS gold LEFT JOIN online USING (category)
ORDER BY gold.total_revenue DESC, category
"""


def register_published_tables(warehouse: Warehouse) -> None:
    """Register tables published by an earlier session so they can be queried by name."""
    if not warehouse.attach(SILVER_TABLE):
        raise LookupError(
            f"no refresh has published {SILVER_TABLE} in {warehouse.location}"
        )
    silver = warehouse.table(SILVER_TABLE)
    for table in GOLD_TABLES:
        # If the last refresh skipped a table, any files it still has are stale.
        if table.applies_to(silver):
            warehouse.attach(table.name)
    for name in (TRANSACTIONS_TABLE, PRODUCTS_TABLE, REJECTED_TABLE, QUALITY_TABLE):
        warehouse.attach(name)


def build_validation_sql(table: GoldTable) -> str:
    """Build the SQL that reconciles a gold table's revenue with silver for each group."""
    return _GOLD_VALIDATION_TEMPLATE.format(
        table=table.name,
        silver=SILVER_TABLE,
        keys=", ".join(table.keys),
        label=_MONTH_LABEL_SQL if table is BY_MONTH else table.keys[0],
        revenue=table.revenue_column,
    )


def validate_gold(warehouse: Warehouse) -> DataFrame:
    """Reconcile gold revenue with silver.

    Returns one row per gold table and group, with a ``status`` of ok, differs or missing.
    Raises ``LookupError`` if a gold table supported by silver's schema has not been published.
    """
    silver = warehouse.table(SILVER_TABLE)
    published = warehouse.table_names()
    tables = [table for table in GOLD_TABLES if table.applies_to(silver)]
    missing_tables = [table.name for table in tables if table.name not in published]
    if missing_tables:
        raise LookupError(
            f"namespace {warehouse.namespace} lacks {', '.join(missing_tables)}"
        )
    return union_all(warehouse.sql(build_validation_sql(table)) for table in tables)


def adhoc_sql_over_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str = ONLINE_SHARE_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Publish an isolated copy of silver and gold and run an ad hoc SQL statement against it.

    To query tables that are already published, use ``Warehouse.sql``.
    """
    warehouse = Warehouse(spark)
    publish(read_silver(spark, data_dir), warehouse)
    return warehouse.sql(statement, parameters)
