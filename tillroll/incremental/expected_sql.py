"""DuckDB reference queries that compute each incremental load's result from the full input."""

from tillroll.functions.expected_sql import (
    RESOLVED_DATE,
    line_amount_sql,
    mask_contact_sql,
    nan_to_null_sql,
    sum_amounts_sql,
)
from tillroll.plans.expected_sql import (
    DISTINCT_FEEDS,
    FEEDS,
    RAW_COLUMNS,
    build_silver_sql,
)

_FEEDS_AND_ARRIVALS = f"(FROM {FEEDS} UNION ALL SELECT {RAW_COLUMNS} FROM txn_arrivals)"

SILVER_WITH_ARRIVALS = f"SELECT * FROM {build_silver_sql(_FEEDS_AND_ARRIVALS)}"

MONTHLY_GROWTH = f"""
SELECT year, month_num, {sum_amounts_sql("if(sign = 1, revenue, 0)")} AS monthly_revenue,
       count(*) FILTER (sign = 1) AS transaction_count,
       {sum_amounts_sql("sign * revenue")} AS added_revenue, sum(sign)::BIGINT AS added_transactions
FROM (
    SELECT 1 AS sign, * FROM {build_silver_sql(_FEEDS_AND_ARRIVALS)}
    UNION ALL SELECT -1, * FROM {build_silver_sql(FEEDS)}
)
GROUP BY year, month_num"""

CURRENT_TRANSACTIONS = f"""
SELECT transaction_id, arrival_id, product_id, {nan_to_null_sql("price")} AS price, quantity,
       {nan_to_null_sql("discount")} AS discount, {RESOLVED_DATE} AS transaction_date,
       {mask_contact_sql("email")} AS email_masked
FROM txn_arrivals WHERE transaction_id IS NOT NULL
QUALIFY quantity IS DISTINCT FROM 0 AND 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY coalesce(sent_at, arrived_at) DESC, arrival_id DESC
)"""

CURRENT_PRODUCTS = f"""
WITH sheet AS (SELECT * REPLACE ({nan_to_null_sql("price")} AS price) FROM product_catalog)
(SELECT product_id, product_name, category, {nan_to_null_sql("price")} AS price, update_id AS last_update_id
 FROM product_updates
 QUALIFY NOT is_removed AND 1 = row_number() OVER (
     PARTITION BY product_id ORDER BY effective_date DESC, update_id DESC
 ))
UNION ALL
(SELECT product_id, product_name, category, price, NULL
 FROM sheet ANTI JOIN product_updates USING (product_id) WHERE product_id IS NOT NULL
 QUALIFY 1 = row_number() OVER (
     PARTITION BY product_id
     ORDER BY price DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST
 ))"""

_CURRENT_PRICES = (
    f"(SELECT product_id, price AS standard_price FROM ({CURRENT_PRODUCTS}))"
)

SILVER_DIFFERENCES = f"""
SELECT * EXCLUDE (is_later), count(*) FILTER (NOT is_later) AS copies_before,
       count(*) FILTER (is_later) AS copies_after
FROM (
    SELECT false AS is_later, * FROM {build_silver_sql(FEEDS)}
    UNION ALL SELECT true, * FROM {build_silver_sql(_FEEDS_AND_ARRIVALS, prices=_CURRENT_PRICES)}
)
GROUP BY ALL HAVING copies_before <> copies_after"""

PRICE_PERIODS = f"""
WITH days AS (
    SELECT product_id, effective_date, if(is_removed, NULL, {nan_to_null_sql("price")}) AS price
    FROM product_updates
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id, effective_date ORDER BY update_id DESC)
), runs AS (
    SELECT *, lead(effective_date) OVER timeline AS next_date,
           row_number() OVER timeline
               - row_number() OVER (PARTITION BY product_id, price ORDER BY effective_date) AS run
    FROM days WINDOW timeline AS (PARTITION BY product_id ORDER BY effective_date)
)
SELECT product_id, min(effective_date) AS valid_from,
       if(count(next_date) = count(*), max(next_date), NULL) AS valid_to, price
FROM runs WHERE price IS NOT NULL GROUP BY product_id, price, run"""

PRICES_ON_DAY_OF_SALE = f"""
SELECT transaction_id, sale.product_id, day AS transaction_date, price, valid_from,
       {line_amount_sql("price")} AS revenue
FROM (
    SELECT transaction_id, product_id, quantity, discount, {RESOLVED_DATE} AS day
    FROM {DISTINCT_FEEDS} WHERE price IS NULL OR isnan(price)
) AS sale
LEFT JOIN ({PRICE_PERIODS}) AS held
  ON sale.product_id = held.product_id AND valid_from <= day
 AND day < coalesce(valid_to, 'infinity'::DATE)"""
