"""Overwrite a table with rows derived from that same table."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.sinks.folders import (
    COMPRESSION,
    sibling_path,
    get_fs_and_path,
    read_marker,
    check_safe_to_overwrite,
    write_marker,
)

log = logging.getLogger(__name__)


class StagedRewrite:
    """Stages new rows in a sibling folder, then calls ``replace`` to overwrite the table with them.

    A marker is set during the overwrite, when the table may be incomplete. If the rewrite is
    interrupted at any point, either the table or the staged copy is complete.
    """

    def __init__(
        self, spark: SparkSession, folder: str, replace: Callable[[DataFrame], object]
    ) -> None:
        self.copy_folder = sibling_path(folder, "copy")
        self._spark = spark
        self._folder = folder
        self._replace = replace

    def resume(self) -> None:
        """Finish an interrupted rewrite, if any. Its staged copy is kept until the next rewrite."""
        if read_marker(self._spark, _marker_path(self._folder)):
            self._finish(self._spark.read.parquet(self.copy_folder))
            log.info(
                "finished a stopped rewrite; %s is no longer needed", self.copy_folder
            )

    def run(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``, unless ``validate`` raises on the staged copy."""
        check_safe_to_overwrite(self._spark, self.copy_folder, "parquet")
        df.write.parquet(self.copy_folder, "overwrite", list(partition_by), COMPRESSION)
        staged_df = self._spark.read.schema(df.schema).parquet(self.copy_folder)
        if validate:
            validate(staged_df)
        write_marker(
            self._spark,
            _marker_path(self._folder),
            "The copy is whole; the table may not be.",
        )
        self._finish(staged_df)
        file_system, path = get_fs_and_path(self._spark, self.copy_folder)
        file_system.delete(path, True)

    def _finish(self, staged_df: DataFrame) -> None:
        self._replace(staged_df)
        write_marker(self._spark, _marker_path(self._folder), "")


def check_no_unfinished_rewrite(spark: SparkSession, folder: str) -> None:
    """Raise ``LookupError`` if the table has an unfinished rewrite."""
    if read_marker(spark, _marker_path(folder)):
        raise LookupError(f"a rewrite of {folder} has stopped; run it again first")


def cancel_unfinished_rewrite(spark: SparkSession, folder: str) -> None:
    """Clear the marker so that an interrupted rewrite is not resumed over newer data."""
    if read_marker(spark, _marker_path(folder)):
        write_marker(spark, _marker_path(folder), "")


def _marker_path(folder: str) -> str:
    return sibling_path(folder, "rewriting")
