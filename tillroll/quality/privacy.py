"""Measure re-identification risk in silver, which masks contacts but keeps names in plaintext."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillroll.functions.money import percent_share
from tillroll.operators.selections import filter_known_customers
from tillroll.plans.silver import read_silver
from tillroll.rules import NOT_PROVIDED
from tillroll.session import materialize


def count_reidentifiable_customers(silver: DataFrame) -> DataFrame:
    """Count masked ``customers`` per city and those with a name unique to them (``singled_out``).

    Names are compared within each city. Anyone who knows such a customer's name and city can
    look up their email hash and use it to find their purchases in all cities.
    """
    identities = materialize(
        filter_known_customers(silver)
        .select("city", "customer_name", "email_masked")
        .distinct()
    )
    unique_names = (
        identities.filter(~col("customer_name").isin(NOT_PROVIDED, ""))
        .groupBy("city", "customer_name")
        .agg(count("*").alias("bearers"), F.min("email_masked").alias("email_masked"))
        .filter(col("bearers") == 1)
    )
    return (
        identities.unionByName(unique_names, allowMissingColumns=True)
        .groupBy("city", "email_masked")
        .agg(count("bearers").alias("own_names"))
        .groupBy("city")
        .agg(
            count("*").alias("customers"),
            count_if(col("own_names") > 0).alias("singled_out"),
        )
        .withColumn(
            "singled_out_pct", percent_share(col("singled_out"), col("customers"))
        )
    )


def masking_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count masked customers re-identifiable by name and city. Review before sharing silver."""
    return count_reidentifiable_customers(read_silver(spark, data_dir))
