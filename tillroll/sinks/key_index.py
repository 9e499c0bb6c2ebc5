"""A narrow index table of all keys seen so far, which a batch can join without shuffling it."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tillroll.schemas import TableSchema, to_ddl, quoted
from tillroll.sinks.folders import get_or_create_layout_param
from tillroll.sinks.warehouse import Warehouse

BUCKETS_SETTING = "spark.tillroll.index.buckets"

_BINS = 1024
_MAX_RANGES = 16


class KeyIndex:
    """A table bucketed by ``keys``, so that a join on them shuffles only the incoming batch.

    Files are sorted by the integer column ``sort_by``, which should be derived from the keys and
    increase over time. Lookups can then skip ranges of history that the batch does not touch.

    Batches are compacted like carries in a binary counter: each digit is a partition, overwritten
    with the new batch and all lower digits. As a result, n batches are read from about log n
    partitions, and retrying a batch leaves earlier ones intact. Every batch must be added, in
    order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: TableSchema,
        keys: Sequence[str],
        sort_by: str | None = None,
    ) -> None:
        self._warehouse = warehouse = Warehouse(spark, folder)
        self._layout = schema
        self._keys = list(keys)
        self._sort_by = sort_by
        default_buckets = str(spark.sparkContext.defaultParallelism)
        self._buckets = get_or_create_layout_param(
            spark,
            warehouse.path("buckets"),
            lambda: int(spark.conf.get(BUCKETS_SETTING, default_buckets)),
        )
        self._name = f"{quoted(warehouse.namespace)}.keys"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({to_ddl(schema)}, digit int) USING parquet
            PARTITIONED BY (digit) CLUSTERED BY ({", ".join(keys)})
            SORTED BY ({sort_by or keys[0]}) INTO {self._buckets} BUCKETS LOCATION :location""",
            {"location": warehouse.path("keys")},
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a batch's rows. The first batch, often by far the largest, is never compacted."""
        spark = df.sparkSession
        digit = (batch_id & -batch_id).bit_length()
        df = df.select(*(col(name).cast(dtype) for name, dtype in self._layout.items()))
        if paths_to_compact := [
            self._warehouse.path(f"keys/digit={i}") for i in range(1, digit)
        ]:
            df = df.union(
                spark.read.schema(to_ddl(self._layout)).parquet(*paths_to_compact)
            )
        spark.sql(
            f"INSERT OVERWRITE {self._name} PARTITION (digit = {digit}) SELECT * FROM {{rows}}",
            rows=df.repartition(self._buckets, *self._keys),
        )

    def rows(self, before: int) -> DataFrame:
        """Return all rows added before batch ``before``, which must be the latest or next batch."""
        spark = self._warehouse.spark
        digits = _active_partitions(before)
        if digits:
            # Without a metastore, a new session is unaware of partitions from earlier sessions.
            partition_specs = " ".join(
                f"PARTITION (digit = {digit})" for digit in digits
            )
            spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}")
            spark.catalog.refreshTable(self._name)
        return spark.table(self._name).filter(col("digit").isin(digits)).drop("digit")

    def matching(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Return the rows of earlier batches whose keys occur in the given materialized batch."""
        history_df = self.rows(before)
        if self._sort_by and before:
            history_df = history_df.filter(build_range_filter(batch_df, self._sort_by))
        return history_df.join(
            batch_df.select(*self._keys).hint("shuffle_hash"), self._keys, "left_semi"
        )


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter of a few ranges covering an integer column's values, for Parquet pushdown."""
    value = col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return lit(False)
    bins = df.dropna(subset=column).groupBy(
        floor(value / float((high - low) // _BINS + 1))
    )
    bin_ranges = sorted(
        bin_range for _, *bin_range in bins.agg(F.min(value), F.max(value)).collect()
    )
    gaps = [(left[1], right[0]) for left, right in pairwise(bin_ranges)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [low, *(bound for gap in widest_gaps for bound in gap), high]
    return reduce(or_, map(value.between, bounds[::2], bounds[1::2]))


def _active_partitions(num_batches: int) -> list[int]:
    """Return the active partitions: 0 for the first batch, plus one per set bit of the rest's count."""
    remaining = max(num_batches - 1, 0)
    return [0] * (num_batches > 0) + [
        bit + 1 for bit in range(remaining.bit_length()) if remaining >> bit & 1
    ]
