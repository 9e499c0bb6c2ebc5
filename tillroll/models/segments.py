"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, log1p

from tillroll.plans.silver import read_silver
from tillroll.reports.customers import build_customer_profiles

_FEATURE_COLUMNS = ("recency_days", "transaction_count", "total_revenue")


def segment_customers(
    silver: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each customer's RFM features and ``segment`` from the lowest-cost k-means run.

    Features are log-transformed and standardized so that outliers such as house accounts do not
    form their own segment and revenue does not dominate recency.
    """
    customers = build_customer_profiles(silver).select(
        "email_masked", *_FEATURE_COLUMNS
    )
    if customers.isEmpty():
        return customers.withColumn("segment", lit(None).cast("int"))

    log_features = array(
        *(log1p(col(name).cast("double")) for name in _FEATURE_COLUMNS)
    )
    features_df = customers.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        features_df
    )
    scaled_df = scaler.transform(features_df)
    kmeans = KMeans(k=num_segments, maxIter=60, tol=0.01, predictionCol="segment")
    models = [kmeans.setSeed(seed).fit(scaled_df) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*customers.columns, "segment")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the masked customers in the silver table into five segments for targeting."""
    return segment_customers(read_silver(spark, data_dir))
