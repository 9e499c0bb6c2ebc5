"""Job entry points for the LLM operators. Each takes a session and the corpus data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
)

from tillroll.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    pseudo_likelihood,
    quality,
    sentence_dedup,
    sharding,
    token_files,
    toxicity,
)
from tillroll.llm.corpus import (
    select_id_and_text,
    in_fold,
    read_benchmark,
    read_documents,
    read_labels,
    filter_by_ids,
)
from tillroll.session import get_job_folder
from tillroll.sources.tables import table_path

NUM_SHARDS = 8
END_OF_DOCUMENT_ID = 1


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into eight shards of equal row counts and return each row's assignment.

    ``law`` records that shards are balanced by row count. ``grown_shard`` is null because adding
    a shard requires a full reshuffle.
    """
    sharded = sharding.shuffle_table_into_shards(
        spark, table_path(data_dir, "documents"), NUM_SHARDS
    )
    return sharded.select(
        col("doc_id").cast("long"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    folder = get_job_folder(spark, output_dir, "token_files")
    token_files.write_token_files(
        read_documents(spark, data_dir), folder, END_OF_DOCUMENT_ID
    )
    return token_files.read_token_files(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def masked_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the masked word model on the whole corpus, and score every document with it."""
    docs = read_documents(spark, data_dir)
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.fit_masked_model(docs)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_join.find_similarity_components(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training without the ``held_out`` quarter's labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = toxicity.fit_factorization_machine(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by nearest centroid and flag low-confidence predictions.

    A third of the documents are ``held_out``: their texts and labels are excluded from training.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = language_id.fit_centroids(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document's quality, using those labelled high quality as the trusted set."""
    docs = read_documents(spark, data_dir)
    trusted_docs = filter_by_ids(
        docs, read_labels(spark, data_dir).filter(col("quality") == 1)
    )
    return quality.evaluate_quality(
        docs, quality.fit_likelihood_ratio(trusted_docs, docs)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and return digests of its token ids and decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the best match."""
    docs = read_documents(spark, data_dir)
    return decontamination.flag_contaminated(docs, read_benchmark(spark, data_dir))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate passages removed, along with the removed spans."""
    deduplicated = sentence_dedup.remove_repeated_sentences(
        select_id_and_text(read_documents(spark, data_dir))
    )
    n_removed_chars = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id", "text", n_removed_chars.alias("n_removed_chars"), "removed_spans"
    )
