"""Revenue trends. Windows run over daily or monthly aggregates, which bounds partition size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    when,
    year,
    zeroifnull,
)

from tillroll.functions import measures
from tillroll.functions.money import (
    TOTAL_TYPE,
    or_zero,
    percent_change,
    rounded_ratio,
    sum_amounts,
)
from tillroll.operators.selections import filter_dated_rows
from tillroll.plans.silver import read_silver


def _compare_to_prior_period(
    silver: DataFrame,
    keys: Sequence[str],
    lag_months: int,
    prior_col: str,
    pct_change_col: str,
) -> DataFrame:
    """Compare monthly revenue per key with that exactly ``lag_months`` calendar months earlier."""
    prior_period_window = (
        Window.partitionBy(*keys)
        .orderBy(col("year") * 12 + col("month_num"))
        .rangeBetween(-lag_months, -lag_months)
    )
    return (
        filter_dated_rows(silver)
        .groupBy(*keys, "year", "month_num")
        .agg(measures.total_revenue("monthly_revenue"))
        .withColumn(prior_col, F.max("monthly_revenue").over(prior_period_window))
        .withColumn(
            pct_change_col, percent_change(col("monthly_revenue"), col(prior_col))
        )
    )


def month_over_month(silver: DataFrame) -> DataFrame:
    """Compute month-over-month revenue change; null if the previous month has no rows."""
    return _compare_to_prior_period(silver, [], 1, "previous_revenue", "mom_pct")


def year_over_year(silver: DataFrame, key: str = "category") -> DataFrame:
    """Compare each key's monthly revenue with the same month of the prior year."""
    return _compare_to_prior_period(silver, [key], 12, "prior_year_revenue", "yoy_pct")


def build_daily_series(silver: DataFrame, key: str = "sales_channel") -> DataFrame:
    """Build gap-filled daily revenue per key, from first to last sale, with 7-day and YTD totals."""
    daily_sales = (
        filter_dated_rows(silver)
        .groupBy(key, "transaction_date")
        .agg(measures.total_revenue(), measures.transaction_count())
    )
    next_sale_date = lead("transaction_date").over(
        Window.partitionBy(key).orderBy("transaction_date")
    )
    has_sales = col("sale_date") == col("transaction_date")
    gap_filled_df = (
        daily_sales.withColumn(
            "idle_days", zeroifnull(datediff(next_sale_date, "transaction_date") - 1)
        )
        .withColumn("ahead", explode(sequence(lit(0), "idle_days")))
        .withColumn("sale_date", date_add("transaction_date", "ahead"))
        .select(
            key,
            "sale_date",
            or_zero(when(has_sales, col("total_revenue"))).alias("daily_revenue"),
            when(has_sales, col("transaction_count"))
            .otherwise(0)
            .alias("transaction_count"),
        )
    )
    trailing_7d_window = (
        Window.partitionBy(key).orderBy("sale_date").rowsBetween(-6, Window.currentRow)
    )
    ytd_window = Window.partitionBy(key, year("sale_date")).orderBy("sale_date")
    return gap_filled_df.withColumns(
        {
            "revenue_7d": F.sum("daily_revenue")
            .over(trailing_7d_window)
            .cast(TOTAL_TYPE),
            "revenue_ytd": F.sum("daily_revenue").over(ytd_window).cast(TOTAL_TYPE),
        }
    )


def build_revenue_bridge(silver: DataFrame, key: str = "category") -> DataFrame:
    """Decompose each key's year-over-year revenue change into four additive effects.

    Consecutive years are compared only if both have sales for at least one key. A key with sales in
    only one of them has 0 revenue in the other. For a product sold in both years, ``volume_effect``
    is the change in units at the prior year's average price, and ``price_effect`` is the remainder,
    including discounts. New and dropped products make up the other two effects.
    """
    products = (
        filter_dated_rows(silver)
        .groupBy(key, "product_name", "year")
        .agg(measures.units_sold(), measures.total_revenue("revenue"))
        .withColumn("years_ago", explode(lit([0, 1])))
    )

    def get_year_value(col_name: str, years_ago: int) -> Column:
        return F.max(when(col("years_ago") == years_ago, col(col_name)))

    yoy_df = products.groupBy(
        key, "product_name", expr("year + years_ago").alias("year")
    ).agg(
        get_year_value("revenue", 0).alias("now"),
        get_year_value("revenue", 1).alias("before"),
        (get_year_value("units_sold", 0) - get_year_value("units_sold", 1)).alias(
            "more_units"
        ),
        get_year_value("units_sold", 1).alias("units_before"),
    )
    revenue = col("now")
    prior_revenue = col("before")
    volume_effect = rounded_ratio(
        prior_revenue * col("more_units"), col("units_before")
    ).cast(TOTAL_TYPE)
    revenue_cols = ("prior_revenue", "total_revenue")
    year_window = Window.partitionBy("year")
    return (
        yoy_df.groupBy(key, "year")
        .agg(
            sum_amounts(prior_revenue).alias("prior_revenue"),
            or_zero(F.sum(volume_effect)).alias("volume_effect"),
            or_zero(F.sum(revenue - prior_revenue - volume_effect)).alias(
                "price_effect"
            ),
            or_zero(F.sum(when(prior_revenue.isNull(), revenue))).alias(
                "new_products_effect"
            ),
            or_zero(F.sum(when(revenue.isNull(), -prior_revenue))).alias(
                "dropped_products_effect"
            ),
            sum_amounts(revenue).alias("total_revenue"),
        )
        .withColumn(
            "compared",
            least(*(count(name).over(year_window) for name in revenue_cols)) > 0,
        )
        .filter("compared")
        .withColumns({name: or_zero(name) for name in revenue_cols})
        .drop("compared")
    )


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's year-over-year revenue change by volume, price and assortment."""
    return build_revenue_bridge(read_silver(spark, data_dir))


def revenue_mom_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month-over-month percentage change in revenue."""
    return month_over_month(read_silver(spark, data_dir))


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly year-over-year growth per category, which controls for seasonality."""
    return year_over_year(read_silver(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue per channel, with trailing 7-day and year-to-date totals."""
    return build_daily_series(read_silver(spark, data_dir))
