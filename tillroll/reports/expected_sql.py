"""Expected report results, as DuckDB SQL over views of the landed tables."""

from tillroll.functions.dates import DAY_NAMES
from tillroll.functions.expected_sql import (
    AVERAGE_ORDER_VALUE,
    RESOLVED_DATE,
    line_amount_sql,
    mask_contact_sql,
    rate,
    rounded_ratio_sql,
    sum_amounts_sql,
)
from tillroll.plans.expected_sql import (
    DISTINCT_FEEDS,
    FEEDS,
    SUMMARY_METRICS,
    REVENUE_BY_CATEGORY,
    REVENUE_BY_CHANNEL,
    REVENUE_BY_CITY,
    REVENUE_BY_MONTH,
    REVENUE_BY_PRODUCT,
    WITH_SILVER,
    build_silver_sql,
)

_WITH_CUSTOMER_ROWS = f"""{WITH_SILVER},
known AS (
    SELECT * FROM silver WHERE transaction_date IS NOT NULL AND email_masked <> 'MASKED_NONE'
)"""

_WITH_BASKETS = f"""{_WITH_CUSTOMER_ROWS},
items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY email_masked, transaction_date) AS basket,
           product_id AS item
    FROM known WHERE product_id IS NOT NULL
)"""
_TOTAL_BASKET_COUNT = "(SELECT count(DISTINCT basket) FROM items)"

_ORDER_BY_PRODUCT_REVENUE = "ORDER BY total_revenue DESC, product_name NULLS FIRST"

EXECUTIVE_PAGE = f"""{WITH_SILVER},
chosen AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, sales_channel, revenue
    FROM silver WHERE year IN (2023, 2024)
)
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN sales_channel IS NOT NULL THEN 'channel'
            ELSE 'total' END AS panel,
       coalesce(month, sales_channel, 'all') AS label, {sum_amounts_sql()} AS total_revenue,
       count(*) AS transaction_count, {AVERAGE_ORDER_VALUE} AS avg_order_value
FROM chosen GROUP BY GROUPING SETS ((), (month), (sales_channel))"""

REVENUE_PAGE = f"""{WITH_SILVER}
SELECT if(city IS NULL, 'category', 'city') AS panel, coalesce(category, city) AS label,
       {sum_amounts_sql()} AS total_revenue, count(*) AS transaction_count
FROM silver WHERE quarter IN (1, 4) GROUP BY GROUPING SETS ((category), (city))"""

REVENUE_SHARES = f"""{WITH_SILVER}
SELECT if(category IS NULL, 'channel', 'category') AS dimension,
       coalesce(category, sales_channel) AS label, {sum_amounts_sql()} AS total_revenue,
       100 * sum(revenue) / nullif((SELECT sum(revenue) FROM silver), 0) AS share_pct
FROM silver GROUP BY GROUPING SETS ((category), (sales_channel))"""

PRODUCT_PAGE = f"""{WITH_SILVER}
SELECT *, (sum(total_revenue) OVER shelf)::DECIMAL(28, 2) AS category_revenue,
       100 * total_revenue / nullif(sum(total_revenue) OVER shelf, 0) AS share_pct,
       rank() OVER (shelf ORDER BY total_revenue DESC) AS category_rank
FROM (
    SELECT category, product_name, sum(quantity)::BIGINT AS units_sold, {sum_amounts_sql()} AS total_revenue
    FROM silver GROUP BY ALL
)
WINDOW shelf AS (PARTITION BY category)"""

REGIONAL_PAGE = f"""
SELECT city, country_name, region_name, latitude, longitude, total_revenue, unique_customers,
       (sum(total_revenue) OVER region)::DECIMAL(28, 2) AS region_revenue,
       rank() OVER (region ORDER BY total_revenue DESC) AS region_rank
FROM ({REVENUE_BY_CITY}) LEFT JOIN city_directory USING (city)
WINDOW region AS (PARTITION BY country_name, region_name)"""

DASHBOARD_PANELS = f"""
SELECT panel, label, total_revenue, transaction_count, avg_order_value, units_sold,
       unique_customers,
       rank() OVER (PARTITION BY panel ORDER BY total_revenue DESC) AS revenue_rank,
       country_name, region_name, latitude, longitude, region_revenue, region_rank
FROM (
    SELECT 'total' AS panel, 'all' AS label, total_transactions AS transaction_count, *
    FROM ({SUMMARY_METRICS})
    UNION ALL BY NAME
    SELECT 'category' AS panel, category AS label, * FROM ({REVENUE_BY_CATEGORY})
    UNION ALL BY NAME
    SELECT 'product' AS panel, product_name AS label, * FROM ({REVENUE_BY_PRODUCT})
    UNION ALL BY NAME
    SELECT 'channel' AS panel, sales_channel AS label, * FROM ({REVENUE_BY_CHANNEL})
    UNION ALL BY NAME
    SELECT 'month' AS panel, printf('%04d-%02d', year, month_num) AS label,
           monthly_revenue AS total_revenue, transaction_count
    FROM ({REVENUE_BY_MONTH})
    UNION ALL BY NAME
    SELECT 'city' AS panel, city AS label, regions.*, transaction_count
    FROM ({REGIONAL_PAGE}) AS regions JOIN ({REVENUE_BY_CITY}) USING (city)
)"""

SLICER_CUBE = f"""{WITH_SILVER}
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(year) = 0, 'year', NULL), if(grouping(quarter) = 0, 'quarter', NULL),
           if(grouping(category) = 0, 'category', NULL),
           if(grouping(sales_channel) = 0, 'sales_channel', NULL)), ''), 'all') AS grouped_by,
       year, quarter, category, sales_channel, {sum_amounts_sql()} AS total_revenue,
       count(*) AS transaction_count, count(DISTINCT email_masked) AS unique_customers
FROM silver GROUP BY CUBE (year, quarter, category, sales_channel) HAVING count(*) > 0"""

_WEEKDAY_COLUMNS = ", ".join(
    sum_amounts_sql(f"if(day_of_week = '{day}', revenue, 0)") + f" AS {day.lower()}"
    for day in DAY_NAMES
)

REVENUE_BY_WEEKDAY = f"""{WITH_SILVER}
SELECT sales_channel, payment_method, {_WEEKDAY_COLUMNS},
       {sum_amounts_sql("if(day_of_week IS NULL, revenue, 0)")} AS undated, {sum_amounts_sql()} AS total_revenue
FROM silver GROUP BY ALL"""

_PERCENT_CHANGE = rounded_ratio_sql(
    "100 * (now.monthly_revenue - past.monthly_revenue)", "past.monthly_revenue", 28
)

MONTH_OVER_MONTH = f"""{WITH_SILVER},
months AS (
    SELECT year, month_num, {sum_amounts_sql()} AS monthly_revenue
    FROM silver WHERE year IS NOT NULL GROUP BY ALL
)
SELECT now.*, past.monthly_revenue AS previous_revenue, {_PERCENT_CHANGE} AS mom_pct
FROM months AS now LEFT JOIN months AS past
  ON now.year * 12 + now.month_num = past.year * 12 + past.month_num + 1"""

YEAR_OVER_YEAR = f"""{WITH_SILVER},
months AS (
    SELECT category, year, month_num, {sum_amounts_sql()} AS monthly_revenue
    FROM silver WHERE year IS NOT NULL GROUP BY ALL
)
SELECT now.*, past.monthly_revenue AS prior_year_revenue, {_PERCENT_CHANGE} AS yoy_pct
FROM months AS now LEFT JOIN months AS past
  ON now.category = past.category AND now.year = past.year + 1 AND now.month_num = past.month_num"""

DAILY_SERIES = f"""{WITH_SILVER},
calendar AS (
    SELECT sales_channel,
           unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
               ::DATE AS transaction_date
    FROM silver GROUP BY sales_channel
)
SELECT *,
       (sum(daily_revenue) OVER (PARTITION BY sales_channel ORDER BY sale_date ROWS 6 PRECEDING))
           ::DECIMAL(28, 2) AS revenue_7d,
       (sum(daily_revenue) OVER (PARTITION BY sales_channel, year(sale_date) ORDER BY sale_date))
           ::DECIMAL(28, 2) AS revenue_ytd
FROM (
    SELECT sales_channel, transaction_date AS sale_date,
           {sum_amounts_sql("coalesce(revenue, 0)")} AS daily_revenue, count(revenue) AS transaction_count
    FROM calendar LEFT JOIN silver USING (sales_channel, transaction_date) GROUP BY ALL
)"""

_VOLUME_EFFECT = rounded_ratio_sql(
    "past.revenue * (now.units - past.units)", "past.units", 28
)

REVENUE_BRIDGE = f"""{WITH_SILVER},
now AS MATERIALIZED (
    SELECT category, year, product_name, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
    FROM silver WHERE year IS NOT NULL GROUP BY ALL
),
effects AS (
    SELECT coalesce(now.category, past.category) AS category,
           coalesce(now.year, past.year + 1) AS year,
           past.revenue AS earlier, now.revenue AS later, {_VOLUME_EFFECT} AS volume
    FROM now FULL JOIN now AS past ON now.category = past.category AND now.year = past.year + 1
         AND now.product_name IS NOT DISTINCT FROM past.product_name
)
SELECT category, year, {sum_amounts_sql("coalesce(earlier, 0)")} AS prior_revenue,
       {sum_amounts_sql("coalesce(volume, 0)")} AS volume_effect,
       {sum_amounts_sql("coalesce(later - earlier - volume, 0)")} AS price_effect,
       {sum_amounts_sql("if(earlier IS NULL, later, 0)")} AS new_products_effect,
       {sum_amounts_sql("if(later IS NULL, -earlier, 0)")} AS dropped_products_effect,
       {sum_amounts_sql("coalesce(later, 0)")} AS total_revenue
FROM effects WHERE year IN (SELECT year FROM now) AND year - 1 IN (SELECT year FROM now)
GROUP BY category, year"""

TOP_PRODUCTS = f"""
SELECT (row_number() OVER ({_ORDER_BY_PRODUCT_REVENUE}))::INT AS position, *
FROM ({REVENUE_BY_PRODUCT}) ORDER BY position LIMIT 10"""

TOP_CITIES = f"""
SELECT (row_number() OVER (ORDER BY total_revenue DESC, city))::INT AS position,
       city, total_revenue, transaction_count
FROM ({REVENUE_BY_CITY}) ORDER BY position LIMIT 10"""

TOP_PRODUCTS_BY_CITY = f"""{WITH_SILVER}
SELECT city, (row_number() OVER (PARTITION BY city {_ORDER_BY_PRODUCT_REVENUE}))::INT AS position,
       product_name, units_sold, total_revenue
FROM (
    SELECT city, product_name, sum(quantity)::BIGINT AS units_sold, {sum_amounts_sql()} AS total_revenue
    FROM silver GROUP BY ALL
)
QUALIFY position <= 3"""

PRODUCT_RANKS = f"""
SELECT product_name, total_revenue, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM ({REVENUE_BY_PRODUCT})"""

PRODUCT_CLASSES = f"""
SELECT product_name, total_revenue, through::DECIMAL(28, 2) AS cumulative_revenue,
       CASE WHEN through - total_revenue < 0.80 * everything THEN 'A'
            WHEN through - total_revenue < 0.95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(total_revenue) OVER ({_ORDER_BY_PRODUCT_REVENUE}) AS through,
           sum(total_revenue) OVER () AS everything
    FROM ({REVENUE_BY_PRODUCT})
)"""

DISCOUNT_COSTS = f"""{WITH_SILVER}
SELECT *, (gross_revenue - net_revenue)::DECIMAL(28, 2) AS discount_cost
FROM (
    SELECT category, {rate("discount")} AS discount_rate, count(*) AS transaction_count,
           sum(quantity)::BIGINT AS units_sold,
           {sum_amounts_sql(f"coalesce({line_amount_sql('price', discount='0')}, 0)")} AS gross_revenue,
           {sum_amounts_sql()} AS net_revenue
    FROM silver GROUP BY ALL
)"""

QUANTITY_DISCOUNT_REGRESSION = f"""{WITH_SILVER}
SELECT category, count(*) AS transaction_count,
       if(count(DISTINCT x) > 1, regr_slope(quantity, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(quantity, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT quantity) > 1, regr_r2(quantity, x), NULL)
           AS r_squared
FROM (SELECT *, {rate("discount")}::DOUBLE AS x FROM silver)
WHERE x >= 0 AND x < 1 GROUP BY category"""

RETURN_RATES = f"""
SELECT *, units_returned / nullif(units_sold, 0) AS return_rate
FROM (
    SELECT product_id, sum(if(quantity > 0, quantity, 0))::BIGINT AS units_sold,
           sum(if(quantity < 0, -quantity, 0))::BIGINT AS units_returned,
           count(*) FILTER (quantity < 0) AS return_rows
    FROM {DISTINCT_FEEDS} WHERE quantity <> 0 GROUP BY product_id
)"""

_NEGATED_QUANTITY_FEEDS = (
    f"(SELECT * REPLACE (try(-quantity) AS quantity) FROM {FEEDS})"
)

REVENUE_AFTER_RETURNS = f"""{WITH_SILVER},
movements AS (
    SELECT year, month_num, revenue AS sold, 0 AS refunded FROM silver
    UNION ALL SELECT year, month_num, 0, revenue FROM {build_silver_sql(_NEGATED_QUANTITY_FEEDS)}
)
SELECT year, month_num, {sum_amounts_sql("sold")} AS gross_revenue, {sum_amounts_sql("refunded")} AS refunds,
       {sum_amounts_sql("sold - refunded")} AS net_revenue,
       100 * refunds::DOUBLE / nullif(gross_revenue, 0) AS refund_pct
FROM movements GROUP BY year, month_num"""

MATCHED_RETURNS = f"""
WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, transaction_id, product_id, quantity,
           {mask_contact_sql("email")} AS email_masked, {RESOLVED_DATE} AS day
    FROM {DISTINCT_FEEDS}
)
SELECT back.transaction_id AS return_id, back.product_id, back.email_masked,
       back.day AS return_date, sale.transaction_id AS purchase_id, sale.day AS purchase_date,
       (back.day - sale.day)::INT AS days_kept
FROM (SELECT * FROM lines WHERE quantity < 0) AS back
LEFT JOIN (SELECT * FROM lines WHERE quantity > 0 AND email_masked <> 'MASKED_NONE') AS sale
  ON back.email_masked = sale.email_masked AND back.product_id = sale.product_id
 AND sale.day <= back.day
QUALIFY 1 = row_number() OVER (
    PARTITION BY back.line ORDER BY sale.day DESC, sale.transaction_id DESC NULLS LAST
)"""


def _build_score_sql(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


RFM_SCORES = f"""{_WITH_CUSTOMER_ROWS}
SELECT *, {_build_score_sql("recency_days DESC")} AS recency_score,
       {_build_score_sql("purchase_days")} AS frequency_score, {_build_score_sql("total_revenue")} AS spend_score
FROM (
    SELECT email_masked,
           ((SELECT max(transaction_date) FROM known) - max(transaction_date))::INT AS recency_days,
           count(DISTINCT transaction_date) AS purchase_days, {sum_amounts_sql()} AS total_revenue
    FROM known GROUP BY email_masked
)"""

COHORT_RETENTION = f"""{_WITH_CUSTOMER_ROWS},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT email_masked, date_trunc('month', min(transaction_date))::DATE AS cohort_month
        FROM known GROUP BY email_masked
    )
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since,
       cohort_size, count(DISTINCT email_masked) AS active_customers,
       count(DISTINCT email_masked) / cohort_size AS retention, {sum_amounts_sql()} AS total_revenue
FROM known JOIN cohorts USING (email_masked) GROUP BY cohort_month, months_since, cohort_size"""

CHANNEL_MIX = f"""{_WITH_CUSTOMER_ROWS}
SELECT year,
       CASE WHEN list_has_all(channels, ['Online', 'Offline']) THEN 'both'
            WHEN list_contains(channels, 'Online') THEN 'online'
            WHEN list_contains(channels, 'Offline') THEN 'offline' ELSE 'other' END AS channel_mix,
       count(*) AS customers, sum(len(channels))::BIGINT AS transaction_count,
       {sum_amounts_sql()} AS total_revenue
FROM (
    SELECT year, list(sales_channel) AS channels, sum(revenue) AS revenue
    FROM known GROUP BY year, email_masked
)
GROUP BY ALL"""

PRODUCT_PAIRS = f"""{_WITH_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM items)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * {_TOTAL_BASKET_COUNT} / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets HAVING count(*) >= 3"""

PRODUCT_BUNDLES = f"""{_WITH_BASKETS},
common AS MATERIALIZED (
    SELECT * FROM items QUALIFY count(*) OVER (PARTITION BY item) * 1000 >= {_TOTAL_BASKET_COUNT}
), twos AS (
    SELECT basket, [a.item, b.item] AS ids
    FROM common AS a JOIN common AS b USING (basket) WHERE a.item < b.item
), threes AS (
    SELECT basket, ids || [item] AS ids FROM twos JOIN common USING (basket)
    WHERE twos.ids[-1] < item
), fours AS (
    SELECT basket, ids || [item] AS ids FROM threes JOIN common USING (basket)
    WHERE threes.ids[-1] < item
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets,
       count(*) / {_TOTAL_BASKET_COUNT} AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids HAVING count(*) >= 3 AND count(*) * 1000 >= {_TOTAL_BASKET_COUNT}"""

# Exact distinct counts that the monthly customer sketches approximate.
TRAILING_CUSTOMERS = f"""{_WITH_CUSTOMER_ROWS},
months AS (
    SELECT DISTINCT category, date_trunc('month', transaction_date)::DATE AS month_start FROM known
)
SELECT category, month_start,
       count(DISTINCT email_masked) FILTER (transaction_date >= month_start) AS customers_month,
       count(DISTINCT email_masked) AS customers_3m
FROM months JOIN known USING (category)
WHERE date_diff('month', transaction_date, month_start) BETWEEN 0 AND 2 GROUP BY ALL"""
