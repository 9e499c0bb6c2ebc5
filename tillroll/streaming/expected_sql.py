"""Expected output of the streaming jobs, as DuckDB batch queries over the full landing log."""

from tillroll.functions.expected_sql import (
    RESOLVED_DATE,
    mask_contact_sql,
    sum_amounts_sql,
)
from tillroll.plans.expected_sql import RAW_COLUMNS, build_silver_sql

_FIRST_DELIVERIES = f"""(
    SELECT {RAW_COLUMNS}, min(arrived_at) AS arrived_at FROM txn_arrivals GROUP BY ALL
)"""
_SILVER_WITH_ARRIVAL_TIME = build_silver_sql(_FIRST_DELIVERIES, "arrived_at")


def _seconds(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000000)::BIGINT"


ARRIVED_SILVER_ROWS = f"SELECT * EXCLUDE (arrived_at) FROM {_SILVER_WITH_ARRIVAL_TIME}"

ARRIVED_REVENUE_BY_CITY = f"""
SELECT city, {sum_amounts_sql()} AS total_revenue, count(*) AS transaction_count,
       count(DISTINCT email_masked) AS unique_customers
FROM {_SILVER_WITH_ARRIVAL_TIME} GROUP BY city"""

SLIDING_CHANNEL_REVENUE = f"""
SELECT sales_channel, window_start, {sum_amounts_sql()} AS total_revenue, count(*) AS transaction_count
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM {_SILVER_WITH_ARRIVAL_TIME}
)
GROUP BY ALL"""

HOURLY_QUALITY = f"""
SELECT source_system, date_trunc('hour', arrived_at) AS hour_start, count(*) AS arrivals,
       count(*) FILTER (quantity IS NULL OR quantity <= 0) AS bad_quantity,
       count(*) FILTER (price IS NULL OR isnan(price)) AS missing_price,
       count(*) FILTER (discount IS NULL OR isnan(discount) OR discount < 0 OR discount > 1)
           AS bad_discount,
       count(*) FILTER ({RESOLVED_DATE} IS NULL) AS undated
FROM txn_arrivals GROUP BY ALL"""

LATE_ROWS = f"""
SELECT arrival_id, source_system, transaction_id, day AS transaction_date,
       (arrived_at::DATE - day)::INT AS days_late,
       {_seconds("sent_at", "arrived_at")} AS delay_seconds,
       day < date_trunc('month', arrived_at) AS earlier_month
FROM (SELECT *, {RESOLVED_DATE} AS day FROM txn_arrivals) WHERE days_late > 1"""

CROSS_FEED_PAIRS = f"""
WITH reports AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {RAW_COLUMNS}) AS version FROM txn_arrivals
)
SELECT a.arrival_id AS arrival_id_a, b.arrival_id AS arrival_id_b, transaction_id,
       {_seconds("a.sent_at", "b.sent_at")} AS gap_seconds, a.version = b.version AS identical
FROM reports AS a JOIN reports AS b USING (transaction_id)
WHERE a.source_system = 'feed_a' AND b.source_system = 'feed_b'
  AND b.sent_at BETWEEN a.sent_at - INTERVAL 24 HOUR AND a.sent_at + INTERVAL 24 HOUR"""

CUSTOMER_VISITS = f"""
WITH sales AS (
    SELECT {mask_contact_sql("email")} AS email_masked, sent_at, transaction_id FROM txn_arrivals
    WHERE quantity > 0 AND sent_at IS NOT NULL AND email_masked <> 'MASKED_NONE'
), paused AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY email_masked ORDER BY sent_at)
                        + INTERVAL 30 MINUTE AS after_pause
    FROM sales
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY email_masked ORDER BY sent_at) AS n
    FROM paused
)
SELECT email_masked, min(sent_at) AS session_start, max(sent_at) AS session_end,
       count(*) AS arrivals, count(DISTINCT transaction_id) AS transactions
FROM numbered GROUP BY email_masked, n"""
