"""Read the corpus tables and filter documents by id while shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    max_by,
    struct,
)

from tillroll.schemas import quoted, require_columns
from tillroll.scratch import materialize_to_storage
from tillroll.sources.tables import table_path

# Broadcast up to this many ids (32 MB) to avoid shuffling the document text.
MAX_BROADCAST_IDS = 4_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any metadata columns."""
    return _read(spark, data_dir, "documents", "doc_id", "text")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, which cover a subset of the documents."""
    return _read(spark, data_dir, "labels", "doc_id", "quality", "toxic")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data."""
    return _read(spark, data_dir, "benchmark", "item_id", "text")


def _read(spark: SparkSession, data_dir: str, table: str, *required: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, table))
    require_columns(df.columns, required, table)
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that downstream operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for documents assigned to ``fold`` by the CRC32 of their ``doc_id``."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold, lit(False))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``. Triggers a count of ``ids``."""
    return docs.join(_broadcast_if_small(ids), "doc_id", "left_semi").select(
        *map(quoted, docs.columns)
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is null or not in ``ids``. Triggers a count of ``ids``."""
    return docs.join(_broadcast_if_small(ids), "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    ids = ids.select("doc_id")
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the maximum ``text``. Rows with a null id are all kept.

    Duplicate detection shuffles only the ids, since there are usually no duplicates.
    """
    counts = (
        docs.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(count("*").alias("n"))
    )
    duplicate_ids = counts.filter(col("n") > 1)
    if duplicate_ids.count() == 0:
        return docs
    duplicate_ids = materialize_to_storage(duplicate_ids)
    max_text_row = max_by(struct(*map(quoted, docs.columns)), struct("text")).alias(
        "best"
    )
    deduplicated = (
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("best.*")
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated)


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name
