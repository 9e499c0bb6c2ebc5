"""DuckDB SQL over the landed tables for the actuals that the models return with their predictions."""

from tillroll.functions.expected_sql import (
    RESOLVED_DATE,
    nan_to_null_sql,
    sum_amounts_sql,
)
from tillroll.plans.expected_sql import DISTINCT_FEEDS, WITH_SILVER

_FROM_KNOWN_CUSTOMERS = (
    "FROM silver WHERE transaction_date IS NOT NULL AND email_masked <> 'MASKED_NONE'"
)

LABELLED_PRODUCT_NAMES = f"""{WITH_SILVER}
SELECT product_name,
       first(category ORDER BY uses DESC, category)
           FILTER (category NOT IN ('Unknown', '')) AS known_category,
       sum(if(category = 'Unknown', uses, 0))::BIGINT AS unknown_rows,
       sha256(product_name)[1] IN ('0', '1', '2') AS held_out
FROM (SELECT product_name, category, count(*) AS uses FROM silver GROUP BY ALL)
WHERE product_name <> '' GROUP BY product_name"""

OBSERVED_MONTHLY_PRICES = f"""
SELECT product_id, month_start, missing_rows, prices[(len(prices) + 1) // 2] AS observed_price,
       month_start >= DATE '2024-07-01' AS held_out
FROM (
    SELECT product_id, date_trunc('month', {RESOLVED_DATE})::DATE AS month_start,
           count(*) - count({nan_to_null_sql("price")}) AS missing_rows,
           list(price ORDER BY price) FILTER (isfinite(price) AND price > 0) AS prices
    FROM {DISTINCT_FEEDS} GROUP BY product_id, month_start
)
WHERE product_id IS NOT NULL AND month_start IS NOT NULL"""

ACTUAL_DAILY_REVENUE = f"""{WITH_SILVER},
quarter AS (
    SELECT category, DATE '2024-10-01' + unnest(range(92))::INT AS transaction_date
    FROM (SELECT DISTINCT category FROM silver WHERE transaction_date < DATE '2024-10-01')
)
SELECT category, transaction_date AS sale_date, {sum_amounts_sql("coalesce(revenue, 0)")} AS actual_revenue
FROM quarter LEFT JOIN silver USING (category, transaction_date) GROUP BY ALL"""

CUSTOMER_FEATURES = f"""{WITH_SILVER}
SELECT email_masked,
       (max(max(transaction_date)) OVER () - max(transaction_date))::INT AS recency_days,
       count(*) AS transaction_count, {sum_amounts_sql()} AS total_revenue
{_FROM_KNOWN_CUSTOMERS} GROUP BY email_masked"""

REPEAT_PURCHASES = f"""{WITH_SILVER},
ages AS (SELECT email_masked, (DATE '2024-07-01' - transaction_date)::INT AS age {_FROM_KNOWN_CUSTOMERS})
SELECT email_masked, count(DISTINCT age) FILTER (age > 0) AS purchase_days,
       min(age) FILTER (age > 0) AS recency_days, bool_or(age BETWEEN -89 AND 0) AS bought_again
FROM ages GROUP BY email_masked HAVING purchase_days > 0"""
