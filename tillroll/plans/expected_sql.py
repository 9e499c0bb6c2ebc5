"""Expected results for the stages, silver and gold, as DuckDB SQL over views of the landed tables."""

from tillroll.functions.expected_sql import (
    AVERAGE_ORDER_VALUE,
    RESOLVED_DATE,
    line_amount_sql,
    category,
    clean_label_sql,
    mask_contact_sql,
    nan_to_null_sql,
    title,
    sum_amounts_sql,
)

RAW_COLUMNS = """transaction_id, customer_name, email, phone, city, product_id, product_name,
    category, price, quantity, discount, payment_method, sales_channel, transaction_date, remarks"""

TAGGED_FEEDS = f"""(
    SELECT 'txn_feed_a' AS table_name, {RAW_COLUMNS} FROM txn_feed_a
    UNION ALL SELECT 'txn_feed_b', {RAW_COLUMNS} FROM txn_feed_b
)"""
FEEDS = f"(SELECT {RAW_COLUMNS} FROM {TAGGED_FEEDS})"
DISTINCT_FEEDS = f"(SELECT DISTINCT * FROM {FEEDS})"

STANDARD_PRICES = f"(SELECT product_id, {nan_to_null_sql('price')} AS standard_price FROM product_catalog)"
FILLED_PRICE = f"coalesce({nan_to_null_sql('price')}, standard_price)"

_CALENDAR_COLUMNS = """day AS transaction_date, year(day)::INT AS year, month(day)::INT AS month_num,
    monthname(day) AS month_name, quarter(day)::INT AS quarter, dayname(day) AS day_of_week"""

# Maps each gold table to its group label expression and column count.
GOLD_GROUPS = {
    "gold_revenue_by_category": ("category", 4),
    "gold_revenue_by_city": ("city", 4),
    "gold_top_products": ("product_name", 3),
    "gold_monthly_trend": ("strftime(transaction_date, '%Y-%m')", 5),
    "gold_revenue_by_channel": ("sales_channel", 3),
}


def build_silver_sql(
    raw_relation: str, *passthrough_columns: str, prices: str = STANDARD_PRICES
) -> str:
    """Build the SQL that derives silver from ``raw_relation``, keeping ``passthrough_columns``."""
    return f"""(
        SELECT product_id, transaction_id,
               {title("coalesce(customer_name, 'Not Provided')")} AS customer_name,
               {clean_label_sql("city")} AS city,
               {title("product_name")} AS product_name,
               {category("category")} AS category,
               filled_price AS price, quantity, discount,
               {clean_label_sql("payment_method")} AS payment_method,
               {clean_label_sql("sales_channel")} AS sales_channel,
               {title("remarks")} AS remarks,
               {_CALENDAR_COLUMNS},
               {mask_contact_sql("email")} AS email_masked,
               {mask_contact_sql("phone")} AS phone_masked,
               {", ".join((f"{line_amount_sql('filled_price')} AS revenue", *passthrough_columns))}
        FROM (
            SELECT *, {RESOLVED_DATE} AS day, {FILLED_PRICE} AS filled_price
            FROM (SELECT DISTINCT * FROM {raw_relation}) LEFT JOIN {prices} USING (product_id)
        )
        WHERE quantity > 0 AND revenue >= 0
    )"""


def build_published_tables_sql(raw_relation: str) -> str:
    """Build the SQL for the size and total revenue of the six tables derived from ``raw_relation``."""
    gold_sql = "".join(
        f"""UNION ALL SELECT '{name}', count(*), {column_count}, {sum_amounts_sql()}
            FROM (SELECT sum(revenue) AS revenue FROM silver GROUP BY {group_expr})"""
        for name, (group_expr, column_count) in GOLD_GROUPS.items()
    )
    return f"""
        WITH silver AS MATERIALIZED {build_silver_sql(raw_relation)}
        SELECT 'retail_silver' AS table_name, count(*) AS row_count, 21 AS column_count,
               {sum_amounts_sql()} AS total_revenue
        FROM silver {gold_sql}"""


WITH_SILVER = f"WITH silver AS MATERIALIZED {build_silver_sql(FEEDS)}"

DISTINCT_ROWS_WITH_COUNTS = f"""
SELECT {RAW_COLUMNS},
       count(*) FILTER (table_name = 'txn_feed_a') AS copies_a,
       count(*) FILTER (table_name = 'txn_feed_b') AS copies_b
FROM {TAGGED_FEEDS} GROUP BY ALL"""

CLEAN_TEXT = f"""
SELECT transaction_id,
       {title("coalesce(customer_name, 'Not Provided')")} AS customer_name,
       {clean_label_sql("city")} AS city,
       {title("product_name")} AS product_name,
       {category("category")} AS category,
       {clean_label_sql("payment_method")} AS payment_method,
       {clean_label_sql("sales_channel")} AS sales_channel,
       {title("remarks")} AS remarks
FROM {FEEDS}"""

RESOLVED_DATES = f"""
SELECT transaction_id, raw_date, {_CALENDAR_COLUMNS}
FROM (SELECT transaction_id, transaction_date AS raw_date, {RESOLVED_DATE} AS day FROM {FEEDS})"""

MASKED_CONTACTS = f"""
SELECT transaction_id, {mask_contact_sql("email")} AS email_masked, {mask_contact_sql("phone")} AS phone_masked
FROM {FEEDS}"""

BACKFILLED_PRICES = f"""
SELECT transaction_id, product_id, {FILLED_PRICE} AS price,
       CASE WHEN NOT isnan(feeds.price) THEN 'feed'
            WHEN standard_price IS NOT NULL THEN 'catalog' ELSE 'none' END AS price_source
FROM {FEEDS} AS feeds LEFT JOIN {STANDARD_PRICES} USING (product_id)"""

LINE_REVENUES = f"""
SELECT transaction_id, quantity, {line_amount_sql("price")} AS revenue,
       {line_amount_sql("price", discount="0")} AS plain_revenue
FROM {FEEDS}"""

PRODUCT_ATTRIBUTES = f"""
SELECT transaction_id, feeds.product_id,
       {title("coalesce(listed.product_name, feeds.product_name)")} AS product_name,
       {category("coalesce(listed.category, feeds.category)")} AS category,
       listed.product_id IS NOT NULL AS in_catalog
FROM {FEEDS} AS feeds
LEFT JOIN product_catalog AS listed ON feeds.product_id = listed.product_id"""

SILVER_ROWS = f"{WITH_SILVER} SELECT * FROM silver"

PUBLISHED_TABLES = build_published_tables_sql(FEEDS)

SUMMARY_METRICS = f"""{WITH_SILVER}
SELECT {sum_amounts_sql()} AS total_revenue, count(*) AS total_transactions,
       {AVERAGE_ORDER_VALUE} AS avg_order_value
FROM silver"""

TABLES_IN_BOTH_FORMATS = f"""
SELECT unnest(['parquet', 'orc']) AS table_format, * FROM (
    SELECT table_name AS output_name, row_count, total_revenue, NULL AS avg_order_value
    FROM ({PUBLISHED_TABLES})
    UNION ALL SELECT 'kpi_summary', total_transactions, total_revenue, avg_order_value
    FROM ({SUMMARY_METRICS})
)"""

REVENUE_BY_CATEGORY = f"""{WITH_SILVER}
SELECT category, {sum_amounts_sql()} AS total_revenue, count(*) AS transaction_count,
       {AVERAGE_ORDER_VALUE} AS avg_order_value
FROM silver GROUP BY category ORDER BY total_revenue DESC, category"""

REVENUE_BY_CITY = f"""{WITH_SILVER}
SELECT city, {sum_amounts_sql()} AS total_revenue, count(*) AS transaction_count,
       count(DISTINCT email_masked) AS unique_customers
FROM silver GROUP BY city ORDER BY total_revenue DESC, city"""

REVENUE_BY_PRODUCT = f"""{WITH_SILVER}
SELECT product_name, sum(quantity)::BIGINT AS units_sold, {sum_amounts_sql()} AS total_revenue
FROM silver GROUP BY product_name ORDER BY total_revenue DESC, product_name NULLS FIRST"""

REVENUE_BY_MONTH = f"""{WITH_SILVER}
SELECT year, month_num, month_name, {sum_amounts_sql()} AS monthly_revenue, count(*) AS transaction_count
FROM silver GROUP BY ALL ORDER BY year NULLS FIRST, month_num"""

REVENUE_BY_CHANNEL = f"""{WITH_SILVER}
SELECT sales_channel, {sum_amounts_sql()} AS total_revenue, count(*) AS transaction_count
FROM silver GROUP BY sales_channel ORDER BY total_revenue DESC, sales_channel"""

ONLINE_SHARE_BY_CATEGORY = f"""{WITH_SILVER}
SELECT category, {sum_amounts_sql()} AS total_revenue,
       {sum_amounts_sql("if(sales_channel = 'Online', revenue, 0)")} AS online_revenue,
       count(*) AS transaction_count,
       count(*) FILTER (sales_channel = 'Online') AS online_transactions
FROM silver GROUP BY category ORDER BY total_revenue DESC, category"""
