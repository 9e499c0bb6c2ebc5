"""Detect gaps in data delivery from the source systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lead,
    lit,
)

from tillroll.functions.dates import tumbling_window_index, seconds_between
from tillroll.schemas import FEED_A, FEED_B
from tillroll.sources.tables import read_arrivals


def find_delivery_gaps(
    arrivals: DataFrame, hours: int, expected_systems: Sequence[str] = (FEED_A, FEED_B)
) -> DataFrame:
    """Return gaps of at least ``hours`` in the arrival log for each source system.

    The ``expected_systems`` and any others in the log are monitored from the log's first arrival.
    A gap still open at the end of the log has a null ``silent_until``. No qualifying gap fits
    inside a tumbling window of ``hours``, so arrivals are pre-aggregated to one row per system
    and tumbling window.
    """
    min_gap_seconds = hours * 3600
    arrived_at = col("arrived_at")
    systems = array_union(lit(list(expected_systems)), collect_set("source_system"))
    log_start = arrivals.agg(
        systems.alias("systems"), F.min(arrived_at).alias("arrived_at")
    ).dropna()
    time_buckets = (
        arrivals.select("source_system", arrived_at)
        .union(log_start.select(explode("systems"), arrived_at))
        .groupBy("source_system", tumbling_window_index(arrived_at, min_gap_seconds))
        .agg(
            F.min(arrived_at).alias("first_arrival"),
            F.max(arrived_at).alias("silent_from"),
        )
    )
    window = Window.partitionBy("source_system").orderBy("first_arrival")
    gap_end = coalesce("silent_until", arrivals.agg(F.max(arrived_at)).scalar())
    return (
        time_buckets.withColumn("silent_until", lead("first_arrival").over(window))
        .withColumn("silent_seconds", seconds_between(col("silent_from"), gap_end))
        .filter(col("silent_seconds") >= min_gap_seconds)
        .select("source_system", "silent_from", "silent_until", "silent_seconds")
    )


def source_silences(spark: SparkSession, data_dir: str, hours: int = 12) -> DataFrame:
    """Report source system outages so that missing data is not mistaken for a drop in sales."""
    return find_delivery_gaps(read_arrivals(spark, data_dir), hours)
