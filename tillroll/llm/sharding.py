"""Shuffle a corpus uniformly into shards of exactly equal row counts.

Implements Gustedt, "Efficient Sampling of Random Permutations" (2008). A communication matrix
specifies how many rows each source block sends to each target block. Sampling it from the
appropriate hypergeometric distribution, and permuting the rows within each block before and after
the exchange, makes every permutation equally likely while keeping block sizes exact.

For n rows there are about sqrt(n) source and sqrt(n) target blocks, so each shard is spread over
many tasks. The matrix is never materialized: each task derives the rows it needs from the seed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.schemas import quoted


def shuffle_table_into_shards(
    spark: SparkSession, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Assign each row of a Parquet table a ``shard`` and a contiguous, zero-based ``slot`` in it.

    Shard sizes differ by at most one; the first shards take the remainder. Rows are identified by
    file path and row index, so they are shuffled only once and their values cannot cause skew. The
    result depends on the files and the seed, not on how Spark partitions them, so task retries are
    deterministic. One row count per file is collected to the driver.

    Rows with nulls and duplicate rows each get a slot. Existing ``shard`` and ``slot`` columns are
    overwritten, all other columns pass through, and empty input produces empty output.
    """
    docs = spark.read.parquet(path)
    metadata = docs.metadataColumn("_metadata")
    file_path = metadata["file_path"].alias("origin")
    row_index = metadata["row_index"].alias("index")
    return _shuffle_rows(
        docs.select(_pack_row(docs), file_path, row_index), shards, seed
    )


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shard a DataFrame like ``shuffle_table_into_shards``, at the cost of one extra shuffle.

    The extra shuffle numbers the rows by id, so the result depends on the ids and the seed, not on
    partitioning. Rows with the same or a null ``doc_id`` are numbered by a single task, ordered by
    text hash. If there are many such rows, write the table to storage and shard that instead.
    """
    bucket = pmod(xxhash64("doc_id"), lit(max(1, isqrt(docs.count())))).alias("origin")
    window = Window.partitionBy("origin").orderBy("row.doc_id", xxhash64("row.text"))
    row_index = row_number().over(window).cast("long") - 1
    return _shuffle_rows(
        docs.select(_pack_row(docs), bucket).withColumn("index", row_index),
        shards,
        seed,
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with given row sums and column sums. Target blocks are ordered by shard."""

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    @classmethod
    def for_shards(
        cls, source_sizes: np.ndarray, shards: int, seed: int
    ) -> "CommunicationMatrix":
        """Build the matrix for equal shards, with about as many target blocks as source blocks."""
        blocks_per_shard = max(1, len(source_sizes) // shards)
        shard_sizes = _even_split_sizes(source_sizes.sum(), shards)
        return cls(
            source_sizes,
            _even_split_sizes(shard_sizes[:, None], blocks_per_shard),
            seed,
        )

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that ``source`` sends to each target.

        The sources are bisected repeatedly, sampling the first half's share from the remaining
        target capacity. Each sample is seeded by its source range, so all tasks agree on it.
        """
        capacity = self.target_sizes.ravel()
        low = 0
        high = len(self.source_sizes)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            first_half = sample_multivariate_hypergeometric(
                rng, capacity, self.source_sizes[low:middle].sum()
            )
            if source < middle:
                capacity, high = first_half, middle
            else:
                capacity, low = capacity - first_half, middle
        return capacity

    def targets(self, source: int) -> np.ndarray:
        """Randomly assign each row of ``source`` a target, using the counts in its matrix row."""
        assignments = np.repeat(np.arange(self.target_sizes.size), self.row(source))
        return np.random.default_rng([self.seed % 2**64, source, source]).permutation(
            assignments
        )


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample, without numpy's limit of a billion items.

    Items are independently added to or removed from the sample until it has the requested size.
    Each step treats all items equally, so all subsets of that size are equally likely.
    """
    sample = np.zeros_like(population)
    while deficit := sample_size - sample.sum():
        pool = population - sample if deficit > 0 else sample
        sample += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sample


def _even_split_sizes(total: np.ndarray, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _pack_row(docs: DataFrame) -> Column:
    data_columns = [
        quoted(name) for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return struct(*data_columns).alias("row")


def _shuffle_rows(df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each ``row`` a shard and slot. ``index`` must be contiguous within each ``origin``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    origin_counts = df.groupBy("origin").count().withColumn("key", xxhash64("origin"))
    destination = _compute_shuffle_target(
        origin_counts.toArrow().sort_by("origin"), shards, seed
    )
    window = Window.partitionBy("target").orderBy(
        xxhash64(lit(str(seed)), "number"), "number"
    )
    return (
        df.select("row", destination.alias("to"))
        .select("row", "to.*")
        .withColumn("slot", col("first_slot") + row_number().over(window) - 1)
        .select("row.*", "shard", "slot")
    )


def _compute_shuffle_target(origin_counts: pa.Table, shards: int, seed: int) -> Column:
    """Return each row's global ``number``, its target block, and that block's shard and first slot.

    Source blocks are equal-sized ranges of global row numbers, regardless of origin sizes.
    """
    origin_bounds = lengths_to_offsets(origin_counts["count"].to_numpy())
    keys, origin_idx = np.unique(origin_counts["key"].to_numpy(), return_index=True)
    if len(keys) < len(origin_counts):
        raise RuntimeError(
            "the paths of two files have the same hash; rename one of them"
        )
    source_sizes = _even_split_sizes(
        origin_bounds[-1], max(1, isqrt(origin_bounds[-1]))
    )
    matrix = CommunicationMatrix.for_shards(source_sizes, shards, seed)

    def assign_targets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        target_sizes = matrix.target_sizes
        source_bounds = lengths_to_offsets(matrix.source_sizes)
        first_slots = (np.cumsum(target_sizes, axis=1) - target_sizes).ravel()
        get_targets = lru_cache(maxsize=2)(matrix.targets)
        for batch in batches:
            origin_key, row_index = (column.to_numpy() for column in batch)
            row_numbers = (
                origin_bounds[origin_idx[np.searchsorted(keys, origin_key)]] + row_index
            )
            sources = np.searchsorted(source_bounds, row_numbers, "right") - 1
            targets = np.empty_like(row_numbers)
            for source in np.unique(sources):
                in_source = sources == source
                targets[in_source] = get_targets(source)[
                    row_numbers[in_source] - source_bounds[source]
                ]
            columns = {
                "number": row_numbers,
                "target": targets,
                "shard": (targets // target_sizes.shape[1]).astype(np.int32),
                "first_slot": first_slots[targets],
            }
            yield pa.record_batch(columns).to_struct_array()

    schema = "number long, target long, shard int, first_slot long"
    return arrow_udf(assign_targets, schema)(xxhash64("origin"), "index")
