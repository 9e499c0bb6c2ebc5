"""Audit duplicate, conflicting and unmatched keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tillroll.functions.dates import resolve_date
from tillroll.functions.money import TOTAL_TYPE, nan_to_null
from tillroll.operators.distinct import split_duplicate_candidates
from tillroll.operators.feeds import count_duplicates, union_feeds
from tillroll.operators.selections import is_stored
from tillroll.plans.silver import read_silver
from tillroll.schemas import require_columns
from tillroll.scratch import ScratchSpace, materialize_to_storage
from tillroll.sources import tables


def find_duplicate_silver_rows(silver: DataFrame) -> DataFrame:
    """Return the duplicated silver rows with the excess revenue from their duplicates.

    ``silver`` is scanned twice, so it should be materialized first.
    """
    candidates, _ = split_duplicate_candidates(silver)
    excess_revenue = (col("copies") - 1).cast("decimal(19,0)") * col("revenue")
    return (
        count_duplicates(candidates)
        .filter(col("copies") > 1)
        .select(
            "transaction_id",
            "product_id",
            "transaction_date",
            "email_masked",
            "revenue",
            "copies",
            excess_revenue.cast(TOTAL_TYPE).alias("excess_revenue"),
        )
    )


def reconcile_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Return per-feed row counts, distinct ``versions`` and a ``status`` for each transaction id.

    A version is a combination of product, price, quantity, discount and resolved date. The
    ``transaction_id`` column is required; ``discount`` is optional.
    """
    transactions = union_feeds({"a": feed_a, "b": feed_b}, "feed")
    require_columns(transactions.columns, ["transaction_id"], "each feed")
    discount = col("discount") if "discount" in transactions.columns else lit(0.0)
    version = struct(
        "product_id",
        nan_to_null(col("price")),
        "quantity",
        nan_to_null(discount),
        resolve_date(col("transaction_date")),
    )
    status = (
        when(col("rows_b") == 0, "only_a")
        .when(col("rows_a") == 0, "only_b")
        .when(col("versions") == 1, "agree")
        .otherwise("conflict")
    )
    is_feed_a = col("feed") == "a"
    return (
        transactions.filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id", version.alias("version"))
        .agg(count_if(is_feed_a).alias("rows_a"), count_if(~is_feed_a).alias("rows_b"))
        .groupBy("transaction_id")
        .agg(
            F.sum("rows_a").alias("rows_a"),
            F.sum("rows_b").alias("rows_b"),
            count("*").alias("versions"),
        )
        .withColumn("status", status)
    )


def audit_product_keys(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return row counts and a ``status`` for each product id on either side of the price join."""
    price = nan_to_null(col("price"))
    has_id = col("product_id").isNotNull()
    feed_counts = (
        transactions.filter(has_id)
        .groupBy("product_id")
        .agg(
            count("*").alias("feed_rows"),
            count_if(price.isNull()).alias("missing_price_rows"),
        )
    )
    catalog_counts = (
        catalog.filter(has_id)
        .groupBy("product_id")
        .agg(
            count("*").alias("catalog_rows"),
            count_distinct(price).alias("catalog_prices"),
        )
    )
    status = (
        when(col("catalog_rows") == 0, "unlisted")
        .when(col("catalog_rows") > 1, "repeated")
        .when(col("feed_rows") == 0, "unsold")
        .when(col("catalog_prices") == 0, "unpriced")
        .otherwise("ok")
    )
    return (
        feed_counts.join(catalog_counts, "product_id", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def duplicates_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales duplicated by spelling variants or catalog fan-out, and their excess revenue."""
    silver = read_silver(spark, data_dir)
    if is_stored(silver, "email_masked"):
        return find_duplicate_silver_rows(silver)
    with ScratchSpace(spark) as scratch:
        return materialize_to_storage(find_duplicate_silver_rows(scratch.keep(silver)))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which transactions exist in only one feed and whether those in both feeds match."""
    feeds = tables.read_feeds(spark, data_dir)
    return reconcile_feeds(feeds[tables.FEED_A_TABLE], feeds[tables.FEED_B_TABLE])


def product_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag product ids that are missing, duplicated or unpriced in the catalog, or never sold."""
    transactions = tables.read_transactions(spark, data_dir)
    return audit_product_keys(transactions, tables.read_catalog(spark, data_dir))
