"""Predict each customer's probability of a repeat purchase.

Training snapshots are taken one and two horizons before the cutoff, so both their features and
labels come from rows before the cutoff. A logistic regression is fitted on those snapshots and
then applied to the features as of the cutoff itself.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tillroll.operators.selections import filter_dated_customer_rows
from tillroll.plans.silver import read_silver
from tillroll.session import materialize

_NUM_TRAINING_CUTOFFS = 2
# A small ridge penalty keeps the weights finite when a small sample is perfectly separable.
_RIDGE_REG_PARAM = 0.001


def _build_features_and_labels(
    silver: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build purchase history features and a repeat-purchase label per customer and snapshot date."""
    age_days = datediff("moment", "transaction_date")
    days_since_purchase = when(age_days > 0, age_days)
    snapshots = (
        filter_dated_customer_rows(silver)
        .select("email_masked", "transaction_date")
        .distinct()
        .withColumn("moment", explode(lit(snapshot_dates)))
        .groupBy("email_masked", "moment")
        .agg(
            count(days_since_purchase).alias("purchase_days"),
            F.min(days_since_purchase).alias("recency_days"),
            F.max(days_since_purchase).alias("tenure_days"),
            count_if(days_since_purchase <= 90).alias("days_in_quarter"),
            count_if(days_since_purchase <= 365).alias("days_in_year"),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(col("purchase_days") > 0)
    )
    recency_ratio = col("recency_days") * col("purchase_days") / col("tenure_days")
    feature_columns = (
        "purchase_days",
        "recency_days",
        "tenure_days",
        "days_in_quarter",
        "days_in_year",
    )
    features = array(*map(log1p, (*feature_columns, recency_ratio)))
    return snapshots.withColumn("features", array_to_vector(features))


def predict_repeat_purchases(
    silver: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the ``probability`` that each customer seen before ``cutoff`` buys within the horizon."""
    horizon = timedelta(days=horizon_days)
    snapshot_dates = [
        cutoff - lag * horizon for lag in range(_NUM_TRAINING_CUTOFFS + 1)
    ]
    snapshots = materialize(
        _build_features_and_labels(silver, snapshot_dates, horizon_days)
    )
    scoring_data = snapshots.filter(col("moment") == cutoff)
    label = col("bought_again").cast("double")
    training_data = snapshots.filter(col("moment") < cutoff).withColumn("label", label)

    num_examples, num_positives = training_data.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_REG_PARAM
        )
        scored = regression.fit(training_data).transform(scoring_data)
    else:
        # Without both classes in the training data, fall back to the Laplace-smoothed base rate.
        scored = scoring_data.withColumn(
            "prediction", lit((num_positives + 1) / (num_examples + 2))
        )
    # Round for reproducibility: the last digits depend on the summation order across tasks.
    probability = F.round("prediction", 6).alias("probability")
    output_columns = ("email_masked", "purchase_days", "recency_days", "bought_again")
    return scored.select(*output_columns, probability)


def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return each masked customer's 90-day purchase probability at the cutoff, with the outcome."""
    return predict_repeat_purchases(read_silver(spark, data_dir), cutoff)
