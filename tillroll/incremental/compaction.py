"""Compact the small files of an incrementally loaded silver table into a few files per month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tillroll.functions import measures
from tillroll.incremental.loads import load_silver, get_settled_batch_count
from tillroll.operators.feeds import union_all
from tillroll.plans.silver import SILVER_TABLE
from tillroll.session import get_job_folder, materialize, small_scan_tasks, join_path
from tillroll.sinks.batches import COMPACTED_BATCH_ID, list_batch_ids
from tillroll.sinks.folders import COMPRESSION, check_safe_to_overwrite
from tillroll.sinks.rewrite import StagedRewrite

TARGET_FILE_BYTES = 128 * 2**20

_MONTH_COLUMNS = ["year", "month_num"]
_MAX_SCANS = 120


def compact_silver(
    spark: SparkSession, table_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the table into files of about ``target_bytes`` that each hold one month.

    Returns each month's row count, revenue, file counts before and after, and final size in bytes.
    The original files are deleted only once a staged copy matches every month's row count and
    revenue, and an interrupted compaction resumes from that copy. An already compacted table is
    not rewritten. Must not run concurrently with a load.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be at least one byte")
    rewrite = StagedRewrite(
        spark, table_dir, partial(_write_compacted_months, table_dir, target_bytes)
    )
    rewrite.resume()
    batch_ids = list_batch_ids(spark, table_dir)
    if not batch_ids:
        raise LookupError(f"{table_dir} is no table that is loaded by batches")
    if batch_ids[-1] >= get_settled_batch_count(spark, table_dir):
        raise LookupError(
            f"a load of {table_dir} has not finished; run it to its end first"
        )
    check_safe_to_overwrite(spark, table_dir, "parquet")

    silver_df = spark.read.parquet(table_dir)
    stats_before = stats_after = _get_monthly_stats(silver_df)
    ideal_files = col("bytes") / target_bytes
    missized_df = stats_before.filter(
        ~col("files").between(ideal_files / 2, 1 + 2 * ideal_files)
    )
    if not (
        missized_df if batch_ids == [COMPACTED_BATCH_ID] else stats_before
    ).isEmpty():
        month_key = zeroifnull(col("year") * 100 + col("month_num"))
        keyed_df = silver_df.drop("batch_id").withColumn("_month", month_key)
        with small_scan_tasks(spark):
            rewrite.run(
                keyed_df, partial(_validate_compacted_totals, stats_before), ["_month"]
            )
        stats_after = _get_monthly_stats(spark.read.parquet(table_dir))

    def with_month_key(stats_df: DataFrame) -> DataFrame:
        return stats_df.withColumn("month", struct(*_MONTH_COLUMNS))

    old_counts = with_month_key(stats_before).select(
        "month", col("files").alias("files_before")
    )
    return (
        with_month_key(stats_after)
        .join(old_counts, "month")
        .select(
            *_MONTH_COLUMNS,
            "row_count",
            "total_revenue",
            "files_before",
            col("files").alias("files_after"),
            col("bytes").alias("bytes_after"),
        )
    )


def _get_monthly_stats(
    table_df: DataFrame, keys: list[str] = _MONTH_COLUMNS
) -> DataFrame:
    """Return each month's row count, revenue, file count, and total and largest file size."""
    return materialize(
        table_df.groupBy(*keys, "_metadata.file_path", "_metadata.file_size")
        .agg(measures.transaction_count("rows"), measures.total_revenue("revenue"))
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            measures.total_revenue(),
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.max("file_size").alias("largest"),
        )
    )


def _validate_compacted_totals(before: DataFrame, copy: DataFrame) -> None:
    cols = [*_MONTH_COLUMNS, "row_count", "total_revenue"]
    expected, actual = (
        set(df.select(cols).collect()) for df in (before, _get_monthly_stats(copy))
    )
    if expected != actual:
        raise RuntimeError(
            f"the compacted copy differs from the table: {expected ^ actual}"
        )


def _write_compacted_months(table_dir: str, target_bytes: int, copy: DataFrame) -> None:
    """Write each month with a partition (and file) count based on its size in the staged copy.

    Small files are coalesced on read. Rows are shuffled only when files must be split, or for the
    smallest months once ``_MAX_SCANS`` months already have their own scan.
    """
    month_key = col("_month")
    output_dfs = []
    shuffle_plan = []
    num_partitions = 0
    # Safe to collect: one row per calendar month.
    for stats in _get_monthly_stats(copy, ["_month"]).orderBy(desc("bytes")).collect():
        month_df = copy.filter(month_key == stats["_month"])
        num_files = max(int(stats.bytes / target_bytes + 0.5), 1)
        if len(output_dfs) < _MAX_SCANS and (
            num_files == 1
            or (
                stats.largest <= target_bytes
                and month_df.rdd.getNumPartitions() >= num_files
            )
        ):
            output_dfs.append(month_df.coalesce(num_files))
        else:
            shuffle_plan.append((stats["_month"], num_files, num_partitions))
            num_partitions += num_files
    if shuffle_plan:
        shuffle_plan = copy.sparkSession.createDataFrame(
            shuffle_plan, "_month int, _files int, _first int"
        )
        partition_id = (col("_first") + pmod(xxhash64("fingerprint"), "_files")).cast(
            "int"
        )
        shuffled_df = copy.join(broadcast(shuffle_plan), "_month").repartitionById(
            num_partitions, partition_id
        )
        output_dfs.append(shuffled_df.drop("_files", "_first"))
    # Spark runs a union of only single-partition inputs as one task. This empty scan prevents that.
    output_dfs.append(copy.filter(month_key.isNull()))
    (
        union_all(output_dfs)
        .drop("_month")
        .withColumn("batch_id", lit(COMPACTED_BATCH_ID))
        .write.option("partitionOverwriteMode", "static")
        .parquet(table_dir, "overwrite", "batch_id", COMPRESSION)
    )


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Update the incremental silver table, compact it, and return file statistics by month."""
    job_dir = get_job_folder(spark, output_dir, "incremental_silver")
    load_silver(spark, data_dir, job_dir)
    return compact_silver(spark, join_path(job_dir, SILVER_TABLE), target_bytes)
