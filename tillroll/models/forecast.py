"""Forecast daily revenue from sales trend and seasonality.

A Poisson regression fits trend, weekday and month effects on daily transaction counts, which are
unaffected by mistyped prices. It trains on the full history, including zero-sales days, with
time-decayed weights. The fitted curve is then scaled to each category's recent revenue.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from tillroll.functions import measures
from tillroll.functions.money import or_zero
from tillroll.plans.silver import read_silver
from tillroll.session import materialize

HALF_LIFE_DAYS = 365

# Longer gaps are treated as missing data, not closures, e.g. the gap after a till's default date.
_LONGEST_CLOSURE_DAYS = 183
# The trend feature is clamped at this age, so all older dates get the same value.
_TREND_YEARS = 10
_BASELINE_LOOKBACK = timedelta(days=365)
# A small ridge penalty keeps weekdays and months missing from the history at the average.
_RIDGE_REG_PARAM = 0.001


def _build_calendar_features(sale_date: Column, cutoff: date) -> Column:
    weekday_flags = (F.weekday(sale_date) == weekday for weekday in range(7))
    month_flags = (F.month(sale_date) == month for month in range(1, 13))
    years_from_cutoff = greatest(
        datediff(sale_date, lit(cutoff)) / 365, lit(-_TREND_YEARS)
    )
    return array_to_vector(
        array(
            *(
                x.cast("double")
                for x in (years_from_cutoff, *weekday_flags, *month_flags)
            )
        )
    )


def _explode_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    offsets = explode(sequence(lit(0), lit((end_date - start_date).days)))
    exploded = df.withColumn("offset", offsets)
    return exploded.withColumn("sale_date", date_add(lit(start_date), "offset")).drop(
        "offset"
    )


def forecast_revenue(
    silver: DataFrame,
    cutoff: date,
    last_day: date,
    half_life_days: int = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return actual and forecast revenue per category and day from ``cutoff`` to ``last_day``.

    Only rows dated before the cutoff are used for training. A day's weight halves with every
    ``half_life_days`` of age.
    """
    if last_day < cutoff:
        raise ValueError("the forecast must not end before its cutoff")
    sale_date = col("sale_date")
    daily_totals = materialize(
        silver.groupBy("category", col("transaction_date").alias("sale_date")).agg(
            measures.total_revenue("revenue"), measures.transaction_count("sales")
        )
    )
    history = daily_totals.filter(sale_date < cutoff)
    recent_revenue = F.sum(
        when(sale_date >= cutoff - _BASELINE_LOOKBACK, col("revenue"))
    )
    baselines = history.groupBy("category").agg(
        or_zero(recent_revenue).cast("double").alias("level")
    )
    training_data = _build_daily_training_data(history, cutoff, half_life_days)
    forecast = _with_baseline_sales_share(
        _explode_date_range(baselines, cutoff, last_day), training_data, cutoff
    )
    return forecast.join(daily_totals, ["category", "sale_date"], "left").select(
        "category",
        "sale_date",
        or_zero("revenue").alias("actual_revenue"),
        F.round(col("level") * col("share"), 2).alias("forecast_revenue"),
    )


def _build_daily_training_data(
    history: DataFrame, cutoff: date, half_life_days: int
) -> DataFrame:
    """Return daily sales as ``label``, with a ``weight``. The global window has one row per day."""
    sale_date = col("sale_date")
    gap_days = (
        datediff(
            coalesce(lead(sale_date).over(Window.orderBy(sale_date)), lit(cutoff)),
            sale_date,
        )
        - 1
    )
    age_days = datediff(lit(cutoff), sale_date)
    return (
        history.groupBy(sale_date)
        .agg(F.sum("sales").alias("sales"))
        .withColumn(
            "closed", when(gap_days <= _LONGEST_CLOSURE_DAYS, gap_days).otherwise(0)
        )
        .withColumn("offset", explode(sequence(lit(0), "closed")))
        .select(
            date_add(sale_date, "offset").alias("sale_date"),
            when(col("offset") == 0, col("sales")).otherwise(0).alias("label"),
        )
        .withColumn(
            "weight", greatest(F.pow(0.5, age_days / half_life_days), lit(1e-9))
        )
    )


def _with_baseline_sales_share(
    forecast_days: DataFrame, training_data: DataFrame, cutoff: date
) -> DataFrame:
    """Add each day's predicted sales as a ``share`` of fitted sales in the year before the cutoff."""
    features = _build_calendar_features(col("sale_date"), cutoff)
    training_data = materialize(training_data.withColumn("features", features))
    baseline_days = training_data.filter(
        col("sale_date") >= cutoff - _BASELINE_LOOKBACK
    )
    if baseline_days.isEmpty():
        return forecast_days.withColumn("share", lit(0.0))

    regression = GeneralizedLinearRegression(
        family="poisson", regParam=_RIDGE_REG_PARAM, weightCol="weight"
    )
    model = regression.fit(training_data)
    baseline_sales = model.transform(baseline_days).agg(F.sum("prediction")).first()[0]
    predictions = model.transform(forecast_days.withColumn("features", features))
    return predictions.withColumn("share", col("prediction") / baseline_sales)


def daily_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Backtest a quarter, returning forecast and actual daily revenue for each category."""
    return forecast_revenue(read_silver(spark, data_dir), cutoff, last_day)
