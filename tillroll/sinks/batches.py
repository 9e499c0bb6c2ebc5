"""Incrementally updated Parquet tables with idempotent batch writes.

Batch N writes to partition ``batch_id=N``, and its output depends only on its input and on earlier
partitions. A retry overwrites the previous attempt.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from statistics import median_low

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod, shiftright, struct

from tillroll.operators.ordering import get_latest_per_key
from tillroll.schemas import TableSchema, to_ddl, quoted
from tillroll.scratch import ScratchSpace
from tillroll.session import join_path
from tillroll.sinks.folders import (
    COMPRESSION,
    folder_exists,
    is_fully_written,
    list_folder_names,
)
from tillroll.sinks.warehouse import Warehouse

DELETED_COLUMN = "is_deleted"
# Partition reserved for compacted rows. Loads never write to it.
COMPACTED_BATCH_ID = -1
ID_RANGE_BITS = 20

_MIN_ID_RANGE_BITS = 10
_MIN_RANGES = 16
_NUM_ID_BUCKETS = 2**16
_ROWS_PER_BUCKET = 2**20


def _read(spark: SparkSession, folder: str, schema: TableSchema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if folder_exists(spark, folder):
        return spark.read.schema(to_ddl(schema)).parquet(folder)
    null_cols = (lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
    return spark.range(1).select(*null_cols).limit(0)


def list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Return the sorted IDs of all batch partitions in a table."""
    partition_specs = (name.partition("=") for name in list_folder_names(spark, folder))
    return sorted(
        int(value) for column, _, value in partition_specs if column == "batch_id"
    )


def list_committed_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Return the IDs of committed batches. Only the latest batch can be partially written."""
    batch_ids = list_batch_ids(spark, folder)
    if batch_ids and batch_ids[-1] != COMPACTED_BATCH_ID:
        if not is_fully_written(spark, join_path(folder, f"batch_id={batch_ids[-1]}")):
            batch_ids.pop()
    return batch_ids


class BatchTable:
    """An append-only table with one partition per batch.

    Files are sorted by the ``sort_by`` columns so filters on them can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: TableSchema,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._layout = schema
        self._sort_by = sort_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch using the table's schema, overwriting any previous attempt."""
        df = df.select(
            *(col(quoted(name)).cast(dtype) for name, dtype in self._layout.items())
        )
        if self._sort_by:
            df = df.sortWithinPartitions(*self._sort_by)
        df.write.parquet(
            self._batch_folder(batch_id), "overwrite", compression=COMPRESSION
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return is_fully_written(self._spark, self._batch_folder(batch_id))

    def committed_count(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return max(list_committed_batch_ids(self._spark, self._folder), default=-1) + 1

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return _read(self._spark, self._batch_folder(batch_id), self._layout)

    def rows(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        df = _read(self._spark, self._folder, {**self._layout, "batch_id": "bigint"})
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return df.drop("batch_id")

    def _batch_folder(self, batch_id: int) -> str:
        return join_path(self._folder, f"batch_id={batch_id}")


class RunningTotals:
    """A published aggregate table of running totals by key.

    Three snapshots are retained: one after the first batch, and two that later batches overwrite
    alternately, so a retried batch can still read the previous batch's totals.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, keys: TableSchema, sums: TableSchema
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._keys = list(keys)
        self._sums = list(sums)
        self._layout = {**keys, **sums}
        folder = warehouse.path(f"{name}_versions")
        self._versions = BatchTable(warehouse.spark, folder, self._layout)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add a batch's deltas to the previous snapshot, dropping keys whose totals are all zero."""
        combined_df = self._after(batch_id - 1).unionByName(
            deltas.select(*self._layout)
        )
        totals = combined_df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in self._sums)
        )
        has_nonzero_total = reduce(or_, (col(name) != 0 for name in self._sums))
        self._versions.write(
            totals.filter(has_nonzero_total), _get_version_slot(batch_id)
        )
        self._warehouse.replace(self._name, self._after(batch_id))

    def opening(self) -> DataFrame:
        """Read the snapshot of the totals after the first batch."""
        return self._after(0)

    def rows(self) -> DataFrame:
        """Read the published totals."""
        return _read(
            self._warehouse.spark, self._warehouse.path(self._name), self._layout
        )

    def _after(self, batch_id: int) -> DataFrame:
        return self._versions.batch(_get_version_slot(batch_id))


def _get_version_slot(batch_id: int) -> int:
    return 2 - batch_id % 2 if batch_id > 0 else batch_id


def id_bucket(id_col: str, range_bits: int = ID_RANGE_BITS) -> Column:
    """Bucket sequential IDs by range, so recent IDs fall into only a few partitions."""
    return pmod(shiftright(id_col, range_bits), _NUM_ID_BUCKETS)


def compute_id_range_bits(df: DataFrame, id_col: str) -> int:
    """Compute the bit width of an ID range covering about 1M rows, or 1/16 of ``df`` if fewer."""
    ids = df.select(id_col).dropna()
    if not (count := ids.count()):
        return ID_RANGE_BITS
    probabilities = [step / _MIN_RANGES for step in range(_MIN_RANGES + 1)]
    boundaries = ids.agg(percentile_approx(id_col, probabilities)).first()[0]
    median_width = median_low(high - low for low, high in pairwise(boundaries))
    num_ranges = min(max(count // _ROWS_PER_BUCKET, _MIN_RANGES), _NUM_ID_BUCKETS)
    return min(
        max(
            (median_width * _MIN_RANGES // num_ranges).bit_length(), _MIN_ID_RANGE_BITS
        ),
        63,
    )


class UpsertTable:
    """A table with one row per key, into which each batch merges inserts, updates and deletes.

    The change with the highest ``version`` is kept, regardless of arrival order. Deletes leave a
    tombstone so an older change cannot restore the key. A merge rewrites only partitions with newer
    changes; ``bucket`` is the partitioning expression, derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: TableSchema,
        keys: Sequence[str],
        version: Sequence[str],
        bucket: Column,
    ) -> None:
        self._spark = spark
        self._layout = {**schema, DELETED_COLUMN: "boolean", "bucket": "bigint"}
        self._current_folder = join_path(folder, "current")
        self._changes = BatchTable(
            spark, join_path(folder, "changes"), self._layout, ["bucket"]
        )
        self._keys = ["bucket", *keys]
        self._version = version
        self._bucket = bucket.cast("bigint")

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, treating rows where ``is_deleted`` is true as deletes.

        Partition overwrites are not atomic, so accepted changes go to a write-ahead log first.
        A retried batch rolls back any logged previous attempt before applying its changes.
        """
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        changes = self._winners(changes.withColumn("bucket", self._bucket))
        with ScratchSpace(self._spark) as scratch:
            if folder_exists(self._spark, self._current_folder):
                changes = scratch.keep(changes)
                self._undo(batch_id)
                changes = self._newer_than_stored(changes)
            self._changes.write(changes, batch_id)
        logged_changes = self._changes.batch(batch_id)
        self._store(
            _filter_to_affected_buckets(logged_changes, self._current()).unionByName(
                logged_changes
            )
        )

    def rows(
        self, before: int | None = None, from_bucket: int | None = None
    ) -> DataFrame:
        """Read non-deleted rows, optionally prior to batch ``before``, which must be the latest."""
        if before is not None and self._changes.has(before):
            snapshot = self._winners(self._changes.rows(before))
        else:
            snapshot = self._current()
        if from_bucket is not None:
            snapshot = snapshot.filter(col("bucket") >= from_bucket)
        return (
            snapshot.filter(~col(DELETED_COLUMN))
            .select(*self._layout)
            .drop(DELETED_COLUMN, "bucket")
        )

    def _current(self) -> DataFrame:
        return _read(self._spark, self._current_folder, self._layout)

    def _winners(self, changes: DataFrame) -> DataFrame:
        return get_latest_per_key(
            changes.select(*self._layout), self._keys, self._version
        )

    def _newer_than_stored(self, changes: DataFrame) -> DataFrame:
        version = struct(*self._version)
        stored_versions = _filter_to_affected_buckets(changes, self._current()).select(
            *self._keys, version.alias("_held")
        )
        joined_df = changes.join(stored_versions, self._keys, "left")
        return joined_df.filter(col("_held").isNull() | (version > col("_held")))

    def _undo(self, batch_id: int) -> None:
        """Roll back a previous attempt by rebuilding its affected partitions from the change log."""
        if not self._changes.has(batch_id):
            return
        attempted_changes = self._changes.batch(batch_id)
        prior_changes = _filter_to_affected_buckets(
            attempted_changes, self._changes.rows(batch_id)
        )
        # A null-key tombstone forces a partition overwrite even if it had no rows before this batch.
        tombstones = attempted_changes.select("bucket", lit(True).alias(DELETED_COLUMN))
        self._store(prior_changes.unionByName(tombstones, allowMissingColumns=True))

    def _store(self, changes: DataFrame) -> None:
        latest_df = self._winners(changes).hint("rebalance", "bucket")
        writer = latest_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._current_folder, "overwrite", "bucket")


def _filter_to_affected_buckets(changes: DataFrame, df: DataFrame) -> DataFrame:
    affected_buckets = [
        row.bucket for row in changes.select("bucket").distinct().collect()
    ]
    return df.filter(col("bucket").isin(affected_buckets))
