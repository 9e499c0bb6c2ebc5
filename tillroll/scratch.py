"""Intermediate tables, written to the shared folder so they survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import new_run_folder, join_path
from tillroll.sinks.folders import COMPRESSION, get_fs_and_path


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder and read it back, removing any dependency on scratch tables."""
    return _write_and_read_back(df, new_run_folder(df.sparkSession))


class ScratchSpace:
    """A temporary folder for one run's intermediate tables, deleted when the ``with`` block exits.

    Unlike checkpoints, the tables are compressed, support column pruning, give Spark size
    statistics, and are cleaned up deterministically.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_run_folder(spark)
        self._numbers = count()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a scratch table that is readable until the ``with`` block exits."""
        return _write_and_read_back(
            df, join_path(self._folder, f"table_{next(self._numbers)}")
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = get_fs_and_path(self._spark, self._folder)
        file_system.delete(path, True)


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
