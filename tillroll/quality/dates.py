"""Audit the date formats in the feeds and the revenue affected by potentially incorrect dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dayofmonth,
    lit,
    make_date,
    posexplode,
    unix_date,
    when,
)

from tillroll.functions import measures
from tillroll.functions.dates import parse_date_candidates
from tillroll.functions.money import or_zero, sum_amounts
from tillroll.operators.feeds import Feeds, union_feeds
from tillroll.operators.selections import filter_dated_rows
from tillroll.plans.silver import clean_and_price, read_silver
from tillroll.rules import DEFAULT_RULES, CleaningRules
from tillroll.sources.tables import read_catalog, read_feeds, read_transactions


def summarize_date_rule_usage(
    feeds: Feeds, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw row count and date range for each feed and date parsing rule.

    Nulls are reported as ``missing``, and strings that match no rule as ``unparsed``.
    """
    raw_date = col("transaction_date")
    candidates = parse_date_candidates(raw_date, rules.date_formats)
    matched_rule = when(raw_date.isNull(), "missing")
    for rule_name, parsed_date in candidates.items():
        matched_rule = matched_rule.when(parsed_date.isNotNull(), rule_name)
    return (
        union_feeds(feeds, "table_name")
        .groupBy("table_name", "transaction_date")
        .count()
        .withColumn("day", coalesce(*candidates.values()))
        .groupBy("table_name", matched_rule.otherwise("unparsed").alias("date_rule"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def compare_day_first_revenue(
    transactions: DataFrame, catalog: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compare silver's monthly revenue with the result of parsing ambiguous dates as day-first."""
    candidates = parse_date_candidates(col("transaction_date"), rules.date_formats)
    is_month_first = when(col("transaction_date").isNull(), False)
    for fmt in rules.date_formats:
        is_month_first = is_month_first.when(
            candidates[fmt].isNotNull(), fmt.startswith("MM")
        )
    tagged = transactions.distinct().withColumn("month_first", is_month_first)
    daily_totals = (
        clean_and_price(tagged, catalog, rules, key_source=transactions)
        .groupBy(col("transaction_date").alias("day"), "month_first")
        .agg(
            sum_amounts("revenue").alias("revenue"),
            count("transaction_date").alias("rows"),
        )
        .filter(col("rows") > 0)
    )

    year = F.year("day")
    month = F.month("day")
    day_of_month = dayofmonth("day")
    is_ambiguous = col("month_first") & (day_of_month <= 12) & (day_of_month != month)
    swapped_month = when(is_ambiguous, day_of_month).otherwise(month)
    month_starts = array(*(make_date(year, m, lit(1)) for m in (month, swapped_month)))
    is_baseline = col("reading") == 0
    revenue = col("revenue")
    ambiguous_count = when(is_baseline & is_ambiguous, col("rows")).otherwise(0)
    return (
        daily_totals.select(
            "*", posexplode(month_starts).alias("reading", "month_start")
        )
        .groupBy("month_start")
        .agg(
            or_zero(F.sum(when(is_baseline, revenue))).alias("revenue_month_first"),
            or_zero(F.sum(when(~is_baseline, revenue))).alias("revenue_day_first"),
            F.sum(ambiguous_count).alias("ambiguous_rows"),
        )
    )


def detect_daily_volume_spikes(
    silver: DataFrame, factor: int = 5, min_rows: int = 5, radius_days: int = 14
) -> DataFrame:
    """Return days with at least ``min_rows`` rows and over ``factor`` times the rolling average.

    The average covers ``radius_days`` on each side, excluding the day itself. Days without sales
    count as 0. The window is unpartitioned, but its input has at most one row per calendar day.
    """
    window = Window.orderBy(unix_date("sale_date")).rangeBetween(
        -radius_days, radius_days
    )
    row_count = col("transaction_count")
    neighbor_count = col("nearby_rows")
    return (
        filter_dated_rows(silver)
        .groupBy(col("transaction_date").alias("sale_date"))
        .agg(measures.total_revenue(), measures.transaction_count())
        .withColumn("nearby_rows", F.sum(row_count).over(window) - row_count)
        .filter(
            (row_count >= min_rows)
            & (row_count * 2 * radius_days > neighbor_count * factor)
        )
        .withColumn("usual_count", neighbor_count / (2 * radius_days))
        .drop("nearby_rows")
    )


def suspect_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid dates with implausibly high volume, such as a POS terminal's default date."""
    return detect_daily_volume_spikes(read_silver(spark, data_dir))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats and the number of unparseable dates for each source system."""
    return summarize_date_rule_usage(read_feeds(spark, data_dir))


def ambiguous_date_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly revenue impact of parsing dates like 04/02/2024 as day-first."""
    return compare_day_first_revenue(
        read_transactions(spark, data_dir), read_catalog(spark, data_dir)
    )
