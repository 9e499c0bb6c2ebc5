"""Spark session setup and configuration helpers."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def session_builder(app_name: str = "tillroll") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Jobs also run in any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing the Python call site of every expression doubles the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Reuse compiled code across jobs and batches, which share the same cleaning stages.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, accessible to all executors.

    It must be configured on a cluster. Only local sessions fall back to a temporary folder, which
    is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillroll-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def join_path(folder: str, name: str) -> str:
    """Append ``name`` to a local path or storage URI."""
    return f"{str(folder).rstrip('/')}/{name}"


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for a job with no output location."""
    return join_path(get_shared_folder(spark), f"tillroll_{uuid.uuid4().hex}")


def get_job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's subfolder under ``output_dir``, or under a new run folder if unset."""
    return join_path(output_dir or new_run_folder(spark), job_name)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work that Spark cannot size from its input bytes."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the input partition size so each task can sort its rows in memory."""
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "16m")
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    size, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(size) * _BYTE_UNITS[unit]
