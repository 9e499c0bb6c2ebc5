"""Data profiling for raw feeds: missing values, cardinality, hot keys and price outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from tillroll.functions.digests import mask_contact, normalize_contact
from tillroll.functions.money import is_valid_price
from tillroll.functions.text import clean_label
from tillroll.operators.cleaning import filter_sales
from tillroll.operators.feeds import Feeds, union_all
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import compute_medians
from tillroll.schemas import quoted
from tillroll.session import materialize
from tillroll.sources.tables import read_feeds, read_transactions


def profile_columns(named_tables: Feeds) -> DataFrame:
    """Return null, NaN, blank and distinct counts and max string length per table and column.

    All columns are profiled in one pass, aggregating by value and then by column, so the exact
    distinct counts never require a single group to hold an entire column.
    """
    unpivoted = union_all(
        _unpivot_as_strings(name, df) for name, df in named_tables.items()
    )
    value_counts = unpivoted.groupBy("table_name", "column_name", "kind", "value").agg(
        F.sum("rows").alias("rows")
    )
    value = col("value")
    is_string = col("kind") == "string"

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(~is_string & (value == "NaN")).alias("nan_count"),
        count_rows_where(is_string & (trim(value) == "")).alias("blank_count"),
        count(value).alias("distinct_count"),
        F.max(when(is_string, length(value))).alias("max_length"),
    )


def _unpivot_as_strings(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot all columns to strings, adding a zero-weight null row so empty tables still appear."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("_rows")
    )
    weighted = df.withColumn("_rows", lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )

    def build_value_struct(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = col(quoted(name)) + 0.0 if dtype == "double" else col(quoted(name))
        metadata_cols = lit(name).alias("column_name"), lit(dtype).alias("kind")
        return struct(*metadata_cols, value.cast("string").alias("value"))

    return weighted.select(
        lit(table_name).alias("table_name"),
        inline(array(*(build_value_struct(name, dtype) for name, dtype in df.dtypes))),
        col("_rows").alias("rows"),
    )


def count_labels(transactions: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` per cleaned label, cleaning only the distinct raw values."""
    raw_counts = transactions.groupBy(column).count()
    label = clean_label(col(column), column).alias(column)
    return raw_counts.groupBy(label).agg(F.sum("count").alias("row_count"))


def find_hot_keys(transactions: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find products, cities and masked customers that appear in at least ``min_percent`` of raw rows.

    Partial aggregation means a hot key shuffles only one row per task. Counts are exact, and only
    the emails in the result are hashed.
    """
    keys = transactions.select(
        col("product_id").cast("string").alias("product"),
        clean_label(col("city"), "city").alias("city"),
        normalize_contact(col("email")).alias("customer"),
    )
    total_row_count = transactions.agg(count("*")).scalar()
    label = col("label")
    return (
        keys.unpivot([], keys.columns, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(count(label).alias("approx_rows"))
        .filter(col("approx_rows") * 100 >= total_row_count * min_percent)
        .withColumn(
            "label",
            when(col("dimension") == "customer", mask_contact(label)).otherwise(label),
        )
    )


def find_price_outliers(
    transactions: DataFrame, factor: float = 4, min_rows: int = 5
) -> DataFrame:
    """Find distinct raw rows priced more than ``factor`` times above or below the product median.

    Products with fewer than ``min_rows`` valid prices are skipped.
    """
    valid_df = transactions.filter(
        col("product_id").isNotNull() & is_valid_price(col("price"))
    )
    prices = materialize(
        valid_df.distinct().select("transaction_id", "product_id", "price")
    )
    medians = compute_medians(prices, "price", ["product_id"], "median_price")
    eligible_medians = materialize(
        medians.filter(col("row_count") >= min_rows).drop("row_count")
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(prices, eligible_medians, ["product_id"], "inner")
        .select(*prices.columns, median, direction.alias("direction"))
        .dropna(subset=["direction"])
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct values in every raw column to check source completeness."""
    return profile_columns(read_feeds(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sales per cleaned category to help spot unmapped abbreviations."""
    sales = filter_sales(read_transactions(spark, data_dir)).distinct()
    return count_labels(sales, "category").orderBy("category")


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, cities and customers that account for at least 1% of raw rows."""
    return find_hot_keys(read_transactions(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers, such as misplaced decimal points, that pass cleaning as valid numbers."""
    return find_price_outliers(read_transactions(spark, data_dir))
