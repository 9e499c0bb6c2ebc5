"""Common silver filters shared by reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tillroll.rules import NO_CONTACT

_STORED_METADATA = {"stored": True}


def mark_as_stored(silver: DataFrame) -> DataFrame:
    """Mark dates and email hashes as read from storage, so ``block_filter_pushdown`` skips them."""
    for column in {"transaction_date", "email_masked"} & set(silver.columns):
        silver = silver.withMetadata(column, _STORED_METADATA)
    return silver


def is_stored(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` was tagged by ``mark_as_stored``."""
    return df.schema[column].metadata == _STORED_METADATA


def block_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Add an optimizer barrier that blocks filter pushdown on ``column`` without changing the rows.

    Spark pushes down a filter on a derived column by inlining the column's whole expression. For
    a filter that drops few rows, this just parses each date or hashes each email a second time.
    """
    if is_stored(df, column):
        return df
    return df.withColumn(column, explode(array(column)))


def filter_dated_rows(silver: DataFrame) -> DataFrame:
    """Return rows with a successfully parsed transaction date."""
    return block_filter_pushdown(silver, "transaction_date").filter(
        col("transaction_date").isNotNull()
    )


def filter_known_customers(silver: DataFrame) -> DataFrame:
    """Return rows whose customer is identified by a masked email."""
    return block_filter_pushdown(silver, "email_masked").filter(
        col("email_masked") != NO_CONTACT
    )


def filter_dated_customer_rows(silver: DataFrame) -> DataFrame:
    """Return rows with a known date and customer."""
    return filter_known_customers(filter_dated_rows(silver))


def filter_complete_purchases(silver: DataFrame) -> DataFrame:
    """Return rows with a known date, customer and product."""
    return filter_dated_customer_rows(silver).filter(col("product_id").isNotNull())
