"""DuckDB reference queries that compute the expected audit results from views of the raw tables."""

from tillroll import schemas
from tillroll.functions.expected_sql import (
    DATE_RULE,
    RESOLVED_DATE,
    line_amount_sql,
    category,
    clean_label_sql,
    mask_contact_sql,
    nan_to_null_sql,
    sum_amounts_sql,
)
from tillroll.plans.expected_sql import (
    DISTINCT_FEEDS,
    FEEDS,
    FILLED_PRICE,
    RAW_COLUMNS,
    STANDARD_PRICES,
    TAGGED_FEEDS,
    WITH_SILVER,
    build_silver_sql,
)

_WITH_STAGES = f"""
WITH merged AS MATERIALIZED {DISTINCT_FEEDS},
valid AS (SELECT * FROM merged WHERE quantity > 0),
priced AS MATERIALIZED (
    SELECT *, {line_amount_sql(FILLED_PRICE)} AS revenue
    FROM valid LEFT JOIN {STANDARD_PRICES} USING (product_id)
)"""

STAGE_COUNTS = f"""{_WITH_STAGES}
SELECT (SELECT count(*) FROM txn_feed_a) AS rows_feed_a,
       (SELECT count(*) FROM txn_feed_b) AS rows_feed_b,
       (SELECT count(*) FROM {FEEDS}) AS rows_combined,
       (SELECT count(*) FROM {FEEDS}) - (SELECT count(*) FROM merged) AS duplicates_removed,
       (SELECT count(*) FROM merged WHERE quantity <= 0) AS invalid_quantity,
       (SELECT count(*) FROM merged WHERE quantity IS NULL) AS missing_quantity,
       (SELECT count(*) FROM valid) AS rows_valid,
       (SELECT count(*) FROM valid WHERE {RESOLVED_DATE} IS NULL) AS null_dates,
       (SELECT count(*) FROM valid WHERE isnan(price)) AS nan_prices,
       (SELECT count(*) FROM valid WHERE price IS NULL) AS null_prices,
       (SELECT count(*) FROM priced) - (SELECT count(*) FROM valid) AS rows_added,
       (SELECT count(*) FROM priced WHERE revenue < 0) AS negative_revenue,
       (SELECT count(*) FROM priced WHERE revenue IS NULL) AS missing_revenue,
       (SELECT count(*) FROM priced WHERE revenue >= 0) AS silver_rows,
       (SELECT {sum_amounts_sql()} FROM priced WHERE revenue >= 0) AS total_revenue"""

REJECTED_ROWS = f"""{_WITH_STAGES}
SELECT transaction_id, product_id, {nan_to_null_sql("price")} AS price, quantity,
       {nan_to_null_sql("discount")} AS discount, {mask_contact_sql("email")} AS email_masked, reason
FROM (
    (SELECT *, 'duplicate' AS reason FROM {FEEDS}
     QUALIFY row_number() OVER (PARTITION BY {RAW_COLUMNS}) > 1)
    UNION ALL SELECT *, 'missing_quantity' FROM merged WHERE quantity IS NULL
    UNION ALL SELECT *, 'invalid_quantity' FROM merged WHERE quantity <= 0
    UNION ALL SELECT {RAW_COLUMNS}, 'missing_revenue' FROM priced WHERE revenue IS NULL
    UNION ALL SELECT {RAW_COLUMNS}, 'negative_revenue' FROM priced WHERE revenue < 0
)"""

TABLE_SHAPES = f"""{WITH_SILVER}
SELECT 'txn_feed_a' AS table_name, count(*) AS row_count, 15 AS column_count FROM txn_feed_a
UNION ALL SELECT 'txn_feed_b', count(*), 15 FROM txn_feed_b
UNION ALL SELECT 'product_catalog', count(*), 4 FROM product_catalog
UNION ALL SELECT 'retail_silver', count(*), 21 FROM silver"""


def _build_column_profile_sql(table: str, column: str, dtype: str) -> str:
    string_expr = column if dtype == "string" else "NULL::VARCHAR"
    double_expr = column if dtype == "double" else "NULL::DOUBLE"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER (isnan({double_expr})) AS nan_count,
               count(*) FILTER (trim({string_expr}, ' ') = '') AS blank_count,
               count(DISTINCT {column}) AS distinct_count, max(length({string_expr}))::INT AS max_length
        FROM {table}"""


COLUMN_PROFILES = " UNION ALL ".join(
    _build_column_profile_sql(table, column, dtype)
    for table in ("txn_feed_a", "txn_feed_b")
    for column, dtype in schemas.TRANSACTION.items()
)

CATEGORY_COUNTS = f"""
SELECT {category("category")} AS category, count(*) AS row_count
FROM {DISTINCT_FEEDS} WHERE quantity > 0 GROUP BY 1 ORDER BY 1"""

HOT_KEYS = f"""
SELECT dimension, label, count(*) AS approx_rows
FROM (
    SELECT 'product' AS dimension, product_id::VARCHAR AS label FROM {FEEDS}
    UNION ALL SELECT 'city', {clean_label_sql("city")} FROM {FEEDS}
    UNION ALL SELECT 'customer', nullif({mask_contact_sql("email")}, 'MASKED_NONE') FROM {FEEDS}
)
WHERE label IS NOT NULL
GROUP BY dimension, label HAVING count(*) * 100 >= (SELECT count(*) FROM {FEEDS})"""

PRICE_OUTLIERS = f"""
WITH prices AS (
    SELECT transaction_id, product_id, price FROM {DISTINCT_FEEDS}
    WHERE isfinite(price) AND price > 0
), usual AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM prices GROUP BY product_id HAVING count(*) >= 5
)
SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM prices JOIN usual USING (product_id)
WHERE price > 4 * median_price OR price < median_price / 4"""

DATE_RULE_USAGE = f"""
SELECT table_name, {DATE_RULE} AS date_rule, count(*) AS row_count,
       min({RESOLVED_DATE}) AS first_date, max({RESOLVED_DATE}) AS last_date
FROM {TAGGED_FEEDS} GROUP BY ALL"""

DAY_FIRST_REVENUE_COMPARISON = f"""
WITH sales AS MATERIALIZED (
    SELECT transaction_date AS day, revenue,
           date_rule LIKE 'MM%' AND day(day) <= 12 AND day(day) <> month(day) AS ambiguous
    FROM {build_silver_sql(f"(SELECT *, {DATE_RULE} AS date_rule FROM {FEEDS})", "date_rule")}
    WHERE transaction_date IS NOT NULL
)
SELECT month_start, {sum_amounts_sql("as_read")} AS revenue_month_first,
       {sum_amounts_sql("swapped")} AS revenue_day_first, count(*) FILTER (ambiguous) AS ambiguous_rows
FROM (
    SELECT make_date(year(day), month(day), 1) AS month_start, revenue AS as_read, 0 AS swapped,
           ambiguous
    FROM sales
    UNION ALL
    SELECT make_date(year(day), if(ambiguous, day(day), month(day)), 1), 0, revenue, false
    FROM sales
)
GROUP BY month_start"""

DUPLICATE_SILVER_ROWS = f"""{WITH_SILVER}
SELECT transaction_id, product_id, transaction_date, email_masked, revenue, copies,
       ((copies - 1) * revenue)::DECIMAL(28, 2) AS excess_revenue
FROM (SELECT *, count(*) AS copies FROM silver GROUP BY ALL) WHERE copies > 1"""

RECONCILED_IDS = f"""
SELECT *, CASE WHEN rows_b = 0 THEN 'only_a' WHEN rows_a = 0 THEN 'only_b'
               WHEN versions = 1 THEN 'agree' ELSE 'conflict' END AS status
FROM (
    SELECT transaction_id,
           count(*) FILTER (table_name = 'txn_feed_a') AS rows_a,
           count(*) FILTER (table_name = 'txn_feed_b') AS rows_b,
           count(DISTINCT (product_id, {nan_to_null_sql("price")}, quantity, {nan_to_null_sql("discount")},
                           {RESOLVED_DATE})) AS versions
    FROM {TAGGED_FEEDS} WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)"""

PRODUCT_KEY_STATUSES = f"""
SELECT *, CASE WHEN catalog_rows = 0 THEN 'unlisted' WHEN catalog_rows > 1 THEN 'repeated'
               WHEN feed_rows = 0 THEN 'unsold' WHEN catalog_prices = 0 THEN 'unpriced'
               ELSE 'ok' END AS status
FROM (
    SELECT product_id, count(*) FILTER (sold) AS feed_rows,
           count(*) FILTER (sold AND price IS NULL) AS missing_price_rows,
           count(*) FILTER (NOT sold) AS catalog_rows,
           count(DISTINCT price) FILTER (NOT sold) AS catalog_prices
    FROM (
        SELECT true AS sold, product_id, {nan_to_null_sql("price")} AS price FROM {FEEDS}
        UNION ALL SELECT false, * FROM {STANDARD_PRICES}
    )
    WHERE product_id IS NOT NULL GROUP BY product_id
)"""

# Transitive closure of ``links (a, b)``. Edges must be symmetric, with a self-loop for each node.
_CONNECTED_COMPONENTS_CTE = """
reached (node, other) AS (
    SELECT a, b FROM links UNION SELECT node, b FROM reached JOIN links ON other = a
)"""

EMAIL_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT DISTINCT {mask_contact_sql("email")} AS who, {mask_contact_sql("phone")} AS line FROM {FEEDS}
    WHERE who <> 'MASKED_NONE'
), links AS MATERIALIZED (
    SELECT DISTINCT x.who AS a, y.who AS b
    FROM contacts AS x JOIN contacts AS y USING (line) WHERE line <> 'MASKED_NONE'
    UNION ALL SELECT who, who FROM contacts
), {_CONNECTED_COMPONENTS_CTE}
SELECT node AS email_masked, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached GROUP BY node"""

CITY_SPELLING_GROUPS = f"""
WITH RECURSIVE cities AS MATERIALIZED (
    SELECT name, count(*) AS row_count FROM (SELECT {clean_label_sql("city")} AS name FROM {FEEDS})
    WHERE name NOT IN ('Unknown', '') GROUP BY name
), shortened AS (
    SELECT name, place, substr(name, 1, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM cities)
), links AS MATERIALIZED (
    SELECT x.name AS a, y.name AS b FROM shortened AS x JOIN shortened AS y USING (place, rest)
    UNION ALL SELECT name, rest FROM shortened WHERE rest IN (SELECT name FROM cities)
    UNION ALL SELECT rest, name FROM shortened WHERE rest IN (SELECT name FROM cities)
), {_CONNECTED_COMPONENTS_CTE}
SELECT node AS city, own.row_count,
       first(other ORDER BY theirs.row_count DESC, other) AS canonical_city,
       count(DISTINCT other) AS group_size
FROM reached JOIN cities AS own ON node = own.name JOIN cities AS theirs ON other = theirs.name
GROUP BY ALL"""

DATE_PREVIEW = f"""{WITH_SILVER}
SELECT (row_number() OVER (ORDER BY transaction_id, transaction_date))::INT AS position,
       transaction_id, transaction_date, year, month_name, quarter, day_of_week
FROM silver ORDER BY position LIMIT 20"""

DAILY_VOLUME_SPIKES = f"""{WITH_SILVER},
days AS MATERIALIZED (
    SELECT transaction_date AS sale_date, {sum_amounts_sql()} AS total_revenue, count(*) AS transaction_count
    FROM silver WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (nearby_rows), nearby_rows / 28 AS usual_count
FROM (
    SELECT *, (SELECT coalesce(sum(transaction_count), 0) FROM days AS other
               WHERE abs(other.sale_date - days.sale_date) BETWEEN 1 AND 14) AS nearby_rows
    FROM days
)
WHERE transaction_count >= 5 AND transaction_count * 28 > nearby_rows * 5"""

DELIVERY_GAPS = """
SELECT *, date_diff('microsecond', silent_from,
                    coalesce(silent_until, (SELECT max(arrived_at) FROM txn_arrivals)))
          // 1000000 AS silent_seconds
FROM (
    SELECT source_system, arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY source_system ORDER BY arrived_at) AS silent_until
    FROM (
        SELECT source_system, arrived_at FROM txn_arrivals
        UNION SELECT unnest(['feed_a', 'feed_b'] || list(source_system)), min(arrived_at)
        FROM txn_arrivals
    )
)
WHERE silent_seconds >= 12 * 3600"""

REIDENTIFIABLE_CUSTOMERS = f"""{WITH_SILVER}
SELECT city, count(DISTINCT email_masked) AS customers,
       count(DISTINCT email_masked)
           FILTER (bearers = 1 AND customer_name NOT IN ('Not Provided', '')) AS singled_out,
       100 * singled_out / customers AS singled_out_pct
FROM (
    SELECT *, count(DISTINCT email_masked) OVER (PARTITION BY city, customer_name) AS bearers
    FROM silver WHERE email_masked <> 'MASKED_NONE'
)
GROUP BY city"""
