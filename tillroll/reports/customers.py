"""Customer analytics keyed by masked email. Rows without an email or a date are excluded."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    first,
    lit,
    trunc,
    unix_date,
    when,
)

from tillroll.functions import measures
from tillroll.functions.dates import month_index
from tillroll.functions.money import TOTAL_TYPE
from tillroll.operators.ordering import compute_exact_quantiles
from tillroll.operators.selections import filter_dated_customer_rows
from tillroll.plans.silver import read_silver
from tillroll.session import materialize


def build_customer_profiles(silver: DataFrame) -> DataFrame:
    """Compute each customer's recency, purchase days, transaction count and total revenue.

    ``recency_days`` is relative to the latest date across all customers. The result is materialized.
    """
    customers = materialize(
        filter_dated_customer_rows(silver)
        .groupBy("email_masked")
        .agg(
            F.max("transaction_date").alias("last_day"),
            count_distinct("transaction_date").alias("purchase_days"),
            measures.transaction_count(),
            measures.total_revenue(),
        )
    )
    latest_epoch_day = customers.agg(F.max(unix_date("last_day"))).first()[0]
    recency = lit(latest_epoch_day).cast("int") - unix_date("last_day")
    return customers.withColumn("recency_days", recency).drop("last_day")


def compute_rfm_scores(silver: DataFrame, levels: int = 5) -> DataFrame:
    """Score recency, frequency and spend from 1 to ``levels`` by quantile.

    At least k/levels of all customers rank strictly below a customer if and only if that customer's
    value exceeds the exact k/levels quantile. A few cutoffs therefore replace a global ranking.
    """
    customers = build_customer_profiles(silver)
    metrics = {
        "recency_score": (-col("recency_days")).cast(TOTAL_TYPE),
        "frequency_score": col("purchase_days").cast(TOTAL_TYPE),
        "spend_score": col("total_revenue"),
    }
    probabilities = {
        f"step_{level}": Fraction(level, levels) for level in range(1, levels)
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quantiles = compute_exact_quantiles(
        metric_values, "merit", ["score"], probabilities
    )
    cutoffs = {
        row.score: [row[name] for name in probabilities] for row in quantiles.collect()
    }

    def compute_score(name: str) -> Column:
        above_cutoff = (
            (metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, ())
        )
        return sum(above_cutoff, lit(1)).alias(name)

    return customers.select(
        "email_masked",
        "recency_days",
        "purchase_days",
        "total_revenue",
        *map(compute_score, metrics),
    )


def compute_cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since first purchase."""
    active_months = (
        filter_dated_customer_rows(silver)
        .groupBy("email_masked", trunc("transaction_date", "month").alias("month"))
        .agg(measures.total_revenue("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("email_masked"))
        )
    )
    cohort_age = month_index(col("month")) - month_index(col("cohort_month"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        active_months.groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(count("*").alias("active_customers"), measures.total_revenue())
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "total_revenue",
        )
    )


def compute_channel_mix(silver: DataFrame) -> DataFrame:
    """Aggregate customers by year and channel mix: ``online``, ``offline``, ``both`` or ``other``."""
    online, offline = (
        bool_or(col("sales_channel") == name) for name in ("Online", "Offline")
    )
    segment = (
        when(online & offline, "both").when(online, "online").when(offline, "offline")
    )
    return (
        filter_dated_customer_rows(silver)
        .groupBy("year", "email_masked")
        .agg(
            segment.otherwise("other").alias("channel_mix"),
            measures.transaction_count("rows"),
            measures.total_revenue("revenue"),
        )
        .groupBy("year", "channel_mix")
        .agg(
            count("*").alias("customers"),
            F.sum("rows").alias("transaction_count"),
            measures.total_revenue(),
        )
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores from 1 to 5."""
    return compute_rfm_scores(read_silver(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention for each monthly acquisition cohort."""
    return compute_cohort_retention(read_silver(spark, data_dir))


def customer_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly customer counts and revenue by channel mix."""
    return compute_channel_mix(read_silver(spark, data_dir))
