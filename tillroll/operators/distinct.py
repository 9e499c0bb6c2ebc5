"""Find and remove exact duplicates with as little shuffling as each use case allows."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from tillroll.functions.digests import row_hash
from tillroll.operators.joins import split_candidates
from tillroll.operators.packing import apply_with_packed_strings
from tillroll.schemas import quoted
from tillroll.session import materialize

ROWS_PER_TASK = 200_000

# Above this many partitions Spark buffers, and may spill, shuffle output, so grow the tasks first.
_BYPASS_MERGE_THRESHOLD = 200
_MAX_TASK_GROWTH = 5
# The fraction of a task's rows that makes a key hot, and the rows to sample from a key that size.
_HOT_KEY_SHARE = 0.25
_HOT_KEY_SAMPLE_ROWS = 50


def deduplicate_clustered(
    rows: DataFrame, key: Column, key_source: DataFrame | None = None
) -> DataFrame:
    """Remove exact duplicates and cluster the result by ``key``.

    Clustering improves compression in files and later shuffles. The key must be a deterministic
    function of the row's values. Tables that fit in one task and rows with hot keys use a plain
    ``distinct``, which spreads them over all tasks and deduplicates map-side. If given,
    ``key_source``, a cheaper table with a similar key distribution, is used to estimate the row
    count and hot keys.
    """
    key_source = rows if key_source is None else key_source
    row_count = key_source.count()
    if row_count <= ROWS_PER_TASK:
        return rows.distinct()
    target_tasks = ceil(row_count / ROWS_PER_TASK)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(target_tasks, _BYPASS_MERGE_THRESHOLD),
        ceil(target_tasks / _MAX_TASK_GROWTH),
        cores,
    )
    # Hash collisions only interleave keys, so a 32-bit hash per shuffled row is sufficient.
    key_hash = F.hash(key)
    is_hot = key_hash.isin(
        _estimate_frequent_values(
            key_source, key_hash, _HOT_KEY_SHARE * row_count / num_tasks
        )
    )

    def deduplicate_packed(packed: DataFrame) -> DataFrame:
        window = Window.partitionBy(
            "_cluster", *map(quoted, packed.drop("_cluster").columns)
        )
        return (
            packed.repartition(num_tasks, "_cluster")
            .withColumn("_copy", row_number().over(window.orderBy("_cluster")))
            .filter(col("_copy") == 1)
        )

    non_hot = rows.filter(~is_hot).withColumns(
        {**_normalize_negative_zeros(rows), "_cluster": key_hash}
    )
    clustered = apply_with_packed_strings(non_hot, deduplicate_packed).drop(
        "_cluster", "_copy"
    )
    return clustered.union(
        apply_with_packed_strings(rows.filter(is_hot), lambda df: df.distinct())
    )


def _estimate_frequent_values(rows: DataFrame, value: Column, min_count: float) -> list:
    """Return the values estimated by sampling to occur at least ``min_count`` times."""
    fraction = min(_HOT_KEY_SAMPLE_ROWS / min_count, 1.0)
    counts = (
        rows.select(value.alias("value"))
        .sample(fraction, seed=0)
        .groupBy("value")
        .count()
    )
    return [
        row.value
        for row in counts.filter(col("count") >= fraction * min_count).collect()
    ]


def split_duplicate_candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates, including some false positives, and unique rows.

    Only hashes are shuffled. The input is scanned more than once, so it should be stored.
    """
    digest = row_hash(rows.columns)
    counts = rows.groupBy(digest.alias("hash")).count()
    duplicate_hashes = materialize(counts.filter(col("count") > 1).select("hash"))
    return split_candidates(rows, digest, duplicate_hashes)


def deduplicate_with_minimal_shuffle(rows: DataFrame) -> DataFrame:
    """Deduplicate a stored table. Large tables shuffle only hashes and duplicate candidates."""
    if rows.count() <= ROWS_PER_TASK:
        return rows.distinct()
    candidates, unique_rows = split_duplicate_candidates(rows)
    return unique_rows.withColumns(_normalize_negative_zeros(rows)).union(
        candidates.distinct()
    )


def _normalize_negative_zeros(rows: DataFrame) -> dict[str, Column]:
    """Return column expressions that add zero to normalize -0.0 to 0.0, as ``distinct`` does."""
    return {
        name: col(quoted(name)) + lit(0).cast(dtype)
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
