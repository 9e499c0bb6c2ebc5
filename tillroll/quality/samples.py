"""Deterministic samples of silver for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tillroll.operators.copies import repeat_rows
from tillroll.operators.feeds import count_duplicates
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import get_top_n
from tillroll.plans.silver import read_silver
from tillroll.schemas import quoted
from tillroll.session import materialize

# Number of leading bits of the 64-bit row hash used to assign each row to a band (hash range).
_BAND_BITS = 14


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) rows per stratum, adding its size n as ``stratum_rows``.

    Each row is hashed from its values and copy number, so duplicates are sampled independently and
    the result does not depend on row order or partitioning. Counting rows per narrow hash band
    selects the lowest hashes without sorting the whole stratum or shuffling the discarded rows.
    """
    duplicate_counts = materialize(count_duplicates(df))
    row_json = to_json(struct(*map(quoted, df.columns)))
    hashed_df = (
        repeat_rows(duplicate_counts, col("copies"))
        .withColumn("_stratum", struct(stratum_col))
        .withColumn("_ticket", xxhash64(lit(seed), row_json, "copy_number"))
        .withColumn("_band", shiftright("_ticket", 64 - _BAND_BITS))
    )

    stratum_window = Window.partitionBy("_stratum")
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - col(
        "count"
    )
    selected_bands = (
        hashed_df.groupBy("_stratum", "_band")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "_places_left", ceil(col("stratum_rows") / one_in) - preceding_count
        )
        .filter(col("_places_left") > 0)
        .drop("count")
    )
    rank = row_number().over(
        Window.partitionBy("_stratum", "_band").orderBy("_ticket", row_json)
    )
    return (
        lookup_join(
            hashed_df, materialize(selected_bands), ["_stratum", "_band"], "inner"
        )
        .withColumn("_place", rank)
        .filter(col("_place") <= col("_places_left"))
        .select(*map(quoted, df.columns), "stratum_rows")
    )


def preview_dates(silver: DataFrame, limit: int = 20) -> DataFrame:
    """Return the date columns of the ``limit`` rows with the lowest transaction IDs."""
    dates_df = silver.select(
        "transaction_id",
        "transaction_date",
        "year",
        "month_name",
        "quarter",
        "day_of_week",
    )
    sort_order = [asc_nulls_last("transaction_id"), asc_nulls_last("transaction_date")]
    return get_top_n(dates_df, sort_order, limit)


def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20-row preview of silver for checking date parsing."""
    return preview_dates(read_silver(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of silver, stratified by category."""
    audit_cols = ("transaction_id", "product_id", "transaction_date", "revenue")
    silver = read_silver(spark, data_dir).select("category", *audit_cols)
    sample = stratified_sample(silver, "category", one_in=100)
    return sample.select(
        "category", col("stratum_rows").alias("category_rows"), *audit_cols
    )
