"""A namespace of published tables that SQL users and dashboards query by name."""

import hashlib
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import quoted
from tillroll.session import new_run_folder, join_path
from tillroll.sinks.folders import (
    COMPRESSION,
    FILE_FORMATS,
    folder_exists,
    qualify_path,
    is_fully_written,
    check_safe_to_overwrite,
    detect_file_format,
)
from tillroll.sinks.rewrite import cancel_unfinished_rewrite

_RUN_PROPERTY = "tillroll.run"


class Warehouse:
    """Catalog tables in one namespace, each stored in its own folder under ``location``.

    ``location`` defaults to a new folder under the session's shared folder. ``namespace`` defaults
    to a name derived from the location, so runs that write to different folders stay isolated.
    ``partitioning`` maps the name of each partitioned table to its partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        namespace: str | None = None,
        table_format: str = "parquet",
        partitioning: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        # The catalog would resolve a relative path against Spark's own warehouse directory.
        self.location = qualify_path(spark, str(location or new_run_folder(spark)))
        self.namespace = namespace or f"retail_{_digest(self.location)}"
        self.table_format = table_format
        self._partitioning = partitioning or {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.namespace)} LOCATION :location",
            {"location": self.location},
        )

    def path(self, name: str) -> str:
        """Return the folder of the named table or export."""
        return join_path(self.location, name)

    def table(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.spark.table(self._qualified(name))

    def table_names(self) -> list[str]:
        """List the published tables in alphabetical order."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.namespace)}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, then read it back.

        The path is set explicitly, so the write is not blocked by orphaned files from an
        interrupted run or by files in another table format. A folder that contains unrelated files
        is rejected.
        """
        writer = df.write.format(self.table_format).mode("overwrite")
        if self.table_format in FILE_FORMATS:
            check_safe_to_overwrite(self.spark, self.path(name), *FILE_FORMATS)
            writer = writer.option("compression", COMPRESSION)
        if self._partitioning.get(name):
            writer = writer.partitionBy(*self._partitioning[name])
        writer.saveAsTable(
            self._qualified(name), path=self.path(name), overwriteSchema=True
        )
        cancel_unfinished_rewrite(self.spark, self.path(name))
        # A streaming micro-batch writes through its own session, leaving this one's cache stale.
        self.spark.catalog.refreshTable(self._qualified(name))
        return self.table(name)

    def attach(self, name: str) -> bool:
        """Register a table written by another session, and return whether the table exists.

        Only needed without a metastore, where each session starts with an empty catalog.
        For Parquet and ORC tables, the format is detected from the stored files.
        """
        catalog = self.spark.catalog
        table = self._qualified(name)
        if catalog.tableExists(table):
            return True
        folder = self.path(name)
        is_file_format = self.table_format in FILE_FORMATS
        if not (is_fully_written if is_file_format else folder_exists)(
            self.spark, folder
        ):
            return False
        detected_format = (
            detect_file_format(self.spark, folder) if is_file_format else None
        )
        catalog.createTable(table, folder, detected_format or self.table_format)
        if self.partition_columns(name):
            catalog.recoverPartitions(table)
        return True

    def partition_columns(self, name: str) -> list[str]:
        """Return the partition columns of a published table."""
        columns = self.spark.catalog.listColumns(self._qualified(name))
        return [column.name for column in columns if column.isPartition]

    def withdraw(self, name: str) -> None:
        """Drop a table from the catalog if it exists, keeping its data files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def stamp(self, name: str, lineage: str) -> None:
        """Store a hash of a finished table's lineage as a table property. Overwriting clears it."""
        table_property = f"'{_RUN_PROPERTY}' = '{_digest(lineage)}'"
        self.spark.sql(
            f"ALTER TABLE {self._qualified(name)} SET TBLPROPERTIES ({table_property})"
        )

    def is_stamped(self, name: str, lineage: str) -> bool:
        """Return whether the table's current contents were fully written with the given lineage."""
        if not self.spark.catalog.tableExists(self._qualified(name)):
            return False
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._qualified(name)}"
        ).collect()
        return dict(properties).get(_RUN_PROPERTY) == _digest(lineage)

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL, resolving unqualified table names in this namespace."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.namespace)
        try:
            return self.spark.sql(statement, dict(parameters or {}))
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
