"""Skew-safe joins that keep partitions balanced when the data has hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillroll.schemas import quoted
from tillroll.session import get_broadcast_threshold, materialize, get_parallelism

_WORD_BYTES = 8
# Size salt buckets so that this many fit in an average task, which keeps partitions balanced.
_SALT_BUCKETS_PER_TASK = 8
# Two hashes per bitmap word give a 3% false positive rate, until the bitmap hits its 16 MB cap.
_HASHES_PER_WORD = 2
_MAX_BITMAP_WORDS = 2**21


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured size of ``rows`` is within the session's broadcast threshold.

    Spark's own estimate relies on compressed file size, or on heuristics after an aggregation.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    if threshold < 0:
        return False
    sizes = [
        _estimate_size_bytes(col(quoted(field.name)), field.dataType)
        for field in rows.schema
    ]
    return (
        rows.agg(F.sum(reduce(add, sizes) + _WORD_BYTES)).first()[0] or 0
    ) <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits. The shuffle fallback assumes no hot keys."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    word_size = lit(_WORD_BYTES)
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(octet_length(value) + word_size, word_size)
    if isinstance(kind, StructType):
        return reduce(
            add,
            (_estimate_size_bytes(value[f.name], f.dataType) for f in kind),
            word_size,
        )
    if isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_size_bytes(element, kind.elementType)
        )
        return coalesce(
            aggregate(sizes, word_size, lambda acc, size: acc + size), word_size
        )
    if isinstance(kind, (NumericType, BooleanType, DateType, TimestampNTZType)):
        return word_size
    return _estimate_size_bytes(value.cast("string"), StringType())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed fact table to a lookup table of any size (left, inner, semi or anti).

    The lookup is scanned to measure its size, so it should be stored or materialized. A small
    lookup is broadcast to avoid shuffling the facts. Otherwise hot keys are salted. They are
    detected in ``key_source``, a cheaper table with a similar key distribution, or in ``facts`` by
    default.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, key_source)


def sparse_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a left ``lookup_join`` optimized for a low match rate.

    Only fact rows that may match are shuffled, regardless of the lookup's size. This scans
    ``facts`` more than once, so it should be stored or come directly from a shuffle.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), "left")
    # Skip the prefilter if key types differ, since equal values would hash differently.
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        return salted_join(facts, lookup, keys, key_source=key_source)
    key_hash = xxhash64(*keys)
    candidates, unmatched = split_candidates(
        facts, key_hash, lookup.select(key_hash.alias("hash"))
    )
    joined = salted_join(candidates, lookup, keys, key_source=key_source)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates their lookup rows to each bucket.

    A fact row's salt is derived from its input partition ID and ``spread_by`` columns, so even
    exact duplicates are distributed and a retried task assigns every row to the same bucket.
    """
    key_hash = xxhash64(*keys)
    hot_keys = broadcast(
        _find_hot_keys(facts if key_source is None else key_source, key_hash)
    )
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        tagged = rows.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return tagged.withColumn("_salt", salt).drop("_key_hash", "_pieces")

    hashed_facts = facts.withColumn(
        "_origin", xxhash64(spark_partition_id(), *spread_by)
    )
    return (
        add_salt(hashed_facts, pmod("_origin", num_buckets))
        .drop("_origin")
        .join(
            add_salt(lookup, explode(sequence(lit(0), num_buckets - 1))),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Find keys that need multiple salt buckets. The total bucket count bounds the result size."""
    total_buckets = get_parallelism(rows.sparkSession) * _SALT_BUCKETS_PER_TASK
    counts = rows.groupBy(key_hash.alias("_key_hash")).count()
    fraction = col("count") / counts.agg(F.sum("count")).scalar()
    bucket_counts = counts.select(
        "_key_hash", ceil(fraction * total_buckets).alias("_pieces")
    )
    return materialize(bucket_counts.filter(col("_pieces") > 1))


def matching(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``history`` to the keys of a stored or materialized ``batch``.

    If the batch's keys can be broadcast, ``history`` is scanned but not shuffled.
    """
    return history.join(
        broadcast_if_small(batch.select(*keys)), list(keys), "left_semi"
    )


def candidate_rows(rows: DataFrame, row_hash: Column, hashes: DataFrame) -> DataFrame:
    """Return all rows whose hash is in the ``hash`` column of ``hashes``, plus false positives.

    Rows are filtered against a size-limited broadcast bitmap without being shuffled. Rows with
    equal hashes are kept or dropped together, and the false positive rate rises as the bitmap
    fills. ``hashes`` should be stored or materialized.
    """
    return split_candidates(rows, row_hash, hashes)[0]


def split_candidates(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see ``candidate_rows``) and definite non-matches."""
    num_words = min(hashes.count() // _HASHES_PER_WORD + 1, _MAX_BITMAP_WORDS)
    word_index = shiftrightunsigned("_hash", 6) % num_words
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    target_hashes = hashes.select(col("hash").alias("_hash"))
    bitmap = target_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    hashed = rows.withColumn("_hash", row_hash)
    return (
        hashed.join(broadcast(bitmap), is_set, "left_semi").drop("_hash"),
        hashed.join(broadcast(bitmap), is_set, "left_anti").drop("_hash"),
    )


def as_of_join(
    events: DataFrame, states: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Left-join each event to the latest state for its key on or before its ``day``.

    ``states`` must have at most one row per key and day. Null keys and days never match. The state
    is resolved once per distinct key and day, so each window partition has at most two rows per
    calendar day, regardless of how many events the key has.
    """
    join_keys = [*keys, day]
    value_columns = [name for name in states.columns if name not in join_keys]
    events = materialize(events)
    event_keys = (
        events.select(*join_keys).dropna().distinct().withColumn("_asked", lit(True))
    )
    changes = states.dropna(subset=join_keys).select(
        *join_keys, lit(False).alias("_asked"), struct(*value_columns).alias("_state")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(day, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved_states = (
        changes.unionByName(event_keys, allowMissingColumns=True)
        .withColumn("_state", last("_state", ignorenulls=True).over(running_window))
        .filter(col("_asked") & col("_state").isNotNull())
        .select(*join_keys, "_state.*")
    )
    return lookup_join(events, materialize(resolved_states), join_keys)
