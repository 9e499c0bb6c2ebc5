"""Run each silver stage in isolation on the raw feeds to inspect its row-level output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.money import line_amount
from tillroll.operators import cleaning, pricing
from tillroll.operators.feeds import count_duplicates_by_feed
from tillroll.rules import CONTACT_COLUMNS
from tillroll.sources.tables import (
    FEED_A_TABLE,
    FEED_B_TABLE,
    read_catalog,
    read_feeds,
    read_transactions,
)

_LABEL_COLUMNS = (
    "customer_name",
    "city",
    "product_name",
    "category",
    "payment_method",
    "sales_channel",
    "remarks",
)


def _read_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the transaction id and the given columns from both feeds, skipping missing columns."""
    df = read_transactions(spark, data_dir)
    return df.select(
        *(name for name in ("transaction_id", *columns) if name in df.columns)
    )


def merge_feeds_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw rows of both feeds with their occurrence counts per feed."""
    count_columns = {FEED_A_TABLE: "copies_a", FEED_B_TABLE: "copies_b"}
    return count_duplicates_by_feed(read_feeds(spark, data_dir), count_columns)


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw labels: fill missing values, trim, title-case and expand abbreviations."""
    return cleaning.with_clean_text(_read_columns(spark, data_dir, *_LABEL_COLUMNS))


def resolve_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw date string alongside its parsed date and calendar columns."""
    df = read_transactions(spark, data_dir).select(
        "transaction_id", col("transaction_date").alias("raw_date"), "transaction_date"
    )
    return cleaning.with_calendar(cleaning.with_dates(df))


def mask_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed email and phone number of each raw row."""
    return cleaning.with_masked_contacts(
        _read_columns(spark, data_dir, *CONTACT_COLUMNS)
    )


def backfill_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing prices from the catalog and return each raw row's price and its source."""
    df = _read_columns(spark, data_dir, "product_id", "price")
    priced = pricing.with_backfilled_price(df, read_catalog(spark, data_dir))
    return priced.select(*df.columns, "price_source")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's revenue from its raw price, with and without the discount."""
    gross_revenue = line_amount(col("price"), col("quantity")).alias("plain_revenue")
    df = pricing.with_revenue(read_transactions(spark, data_dir))
    return df.select("transaction_id", "quantity", "revenue", gross_revenue)


def join_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each raw row's product name and category with the catalog values."""
    df = _read_columns(spark, data_dir, "product_id", "product_name", "category")
    enriched = pricing.with_product_attributes(df, read_catalog(spark, data_dir))
    return cleaning.with_clean_text(enriched).select(*df.columns, "in_catalog")
