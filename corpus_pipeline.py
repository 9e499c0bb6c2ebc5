"""Corpus pipeline: filter toxic content, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. Its result is materialized as Parquet and read back for the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillroll.llm import bpe, decontamination, jaccard_join, sentence_dedup, toxicity
from tillroll.llm.corpus import (
    read_benchmark,
    read_documents,
    read_labels,
    unique_column_name,
)
from tillroll.scratch import ScratchSpace, materialize_to_storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on all labelled documents in ``sf_dir``.

    Each row is scored on its text only; null and empty texts are scored from the model's bias term.
    """
    training_data = read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    return toxicity.drop_toxic(docs, toxicity.fit_factorization_machine(*training_data))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and one row per ID.

    Texts with no words and rows with a null ID are never treated as duplicates.
    """
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents left with no words.

    Texts that were already null or empty, and rows with a null ID, pass through unchanged.
    """
    spans_column = unique_column_name(docs, "removed_spans")
    deduped_df = sentence_dedup.remove_repeated_sentences(
        docs, spans_column=spans_column
    )
    is_modified = size(spans_column) > 0
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_modified, text_length).otherwise(col("n_chars"))
        )
    return deduped_df.filter(~is_modified | col("text").rlike(r"\S")).drop(spans_column)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts never match. Rows sharing an ID are dropped together; null IDs are kept.
    """
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null texts have no tokens."""
    return bpe.encode_documents(docs).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's files are retained."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize_to_storage(final_stage(spark, docs, sf_dir))
