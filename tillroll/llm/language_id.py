"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character n-grams. Each language's
vectors are clustered with spherical k-means, so a language can span multiple scripts or registers.
A text is rejected if it is much further from the nearest centroid than that centroid's training
texts are.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from tillroll.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    flatten_list_array,
    row_sums,
)
from tillroll.llm.corpus import filter_by_ids
from tillroll.llm.tasks import sum_over_partitions, apply_text_udf, iter_text_slices
from tillroll.operators.ordering import get_top_n_per_group
from tillroll.scratch import ScratchSpace

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_HASH_BITS = 13
_MAX_NGRAM_ORDER = 3
_SLICE_ROWS = 64
_ITERATIONS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Clusters below this fraction of a language's texts are treated as outliers or label noise.
_MIN_CLUSTER_SHARE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized ``centroids`` and their languages.

    ``typical`` holds the median cosine similarity between each centroid and its training texts.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    typical: np.ndarray


def fit_centroids(
    docs: DataFrame, n_centroids: int = 4, max_examples: int = 1000, seed: int = 0
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang``.

    Document frequencies are computed over all labelled rows. Each language's centroids are fitted
    on at most ``max_examples`` of its documents, sampled by id hash.
    """
    labelled = docs.select(
        "doc_id", *(col(name).cast("string") for name in ("lang", "text"))
    )
    labelled = labelled.dropna(subset="lang")
    idf = _compute_idf(labelled.select("text"))

    def fit_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, vectors = [], []
        for rows in iter_text_slices(batches, max_rows=_SLICE_ROWS):
            ranks.append(rows["position"].to_numpy())
            vectors.append(_compute_tfidf_vectors(rows["text"], idf))
        vectors = np.vstack(vectors)[np.argsort(np.concatenate(ranks))]
        centroids, median_similarities = _spherical_k_means(
            vectors[vectors.any(axis=1)], n_centroids
        )
        centroid_lists = as_lists(
            centroids.ravel(), np.arange(len(centroids) + 1) * len(idf)
        )
        languages = pa.repeat(rows["lang"][0], len(centroids))
        yield pa.record_batch(
            {
                "lang": languages,
                "centroid": centroid_lists,
                "typical": median_similarities,
            }
        )

    sample_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    with ScratchSpace(docs.sparkSession) as scratch:
        valid_docs = labelled.filter(
            col("doc_id").isNotNull() & col("text").rlike(r"\p{L}")
        )
        candidate_ids = _presample_ids(
            scratch.keep(valid_docs.drop("text")),
            sample_order[0],
            max_examples,
            scratch,
        )
        sampled_ids = scratch.keep(
            get_top_n_per_group(candidate_ids, ["lang"], sample_order, max_examples)
        )
        # Ids may be duplicated, so apply the limit again to the matching rows.
        examples = get_top_n_per_group(
            filter_by_ids(labelled, sampled_ids),
            ["lang"],
            [*sample_order, "text"],
            max_examples,
        )
        schema = "lang string, centroid array<float>, typical float"
        fitted = examples.groupBy("lang").applyInArrow(fit_language, schema).toArrow()
    fitted = fitted.sort_by([("lang", "ascending"), ("typical", "descending")])
    values, _ = flatten_list_array(fitted["centroid"].combine_chunks())
    median_similarities = fitted["typical"].to_numpy()
    return LanguageModel(
        idf,
        fitted["lang"].to_pylist(),
        values.reshape(-1, len(idf)),
        median_similarities,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``nearest_lang``, ``score``, ``rejected`` and ``lang`` for each row.

    ``score`` is the cosine similarity to the nearest centroid. A text is rejected if its score is
    below ``min_similarity_ratio`` times that centroid's median similarity, as happens with unknown
    languages and very short texts. ``lang`` is then ``und``. Ties are broken alphabetically.

    A text that is null or has no letters gets ``und`` in both columns and a score of 0, as does
    every text if the model is empty. Rows with null or duplicate ids are classified normally.
    Other columns are ignored, and empty input produces empty output.
    """
    languages = pa.array([*model.languages, UNDETERMINED])
    thresholds = np.append(min_similarity_ratio * model.typical, np.inf)

    def classify(texts: pa.Array) -> dict[str, object]:
        vectors = _compute_tfidf_vectors(texts, model.idf)
        similarities = np.column_stack(
            (vectors @ model.centroids.T, np.zeros(len(texts)))
        )
        nearest = np.where(
            vectors.any(axis=1), similarities.argmax(axis=1), len(model.languages)
        )
        scores = np.clip(similarities.max(axis=1), 0, 1)
        return {
            "lang": languages.take(nearest),
            "score": scores,
            "rejected": scores < thresholds[nearest],
        }

    schema = "lang string, score double, rejected boolean"
    prediction = apply_text_udf(classify, schema, max_rows=_SLICE_ROWS).alias("found")
    return docs.select("doc_id", prediction).select(
        "doc_id",
        col("found.lang").alias("nearest_lang"),
        "found.score",
        "found.rejected",
        when(col("found.rejected"), UNDETERMINED)
        .otherwise(col("found.lang"))
        .alias("lang"),
    )


def _presample_ids(
    ids: DataFrame, id_hash: Column, sample_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample well over ``sample_size`` ids per language, so no task has to rank all of them."""
    language_counts = scratch.keep(ids.groupBy("lang").count())
    if language_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    approx_rank = (id_hash / 2.0**64 + 0.5) * col("count")
    return (
        ids.join(broadcast(language_counts), "lang")
        .filter(approx_rank <= 2 * sample_size + 50)
        .drop("count")
    )


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count hashed character n-grams per text, treating each run of non-letters as one space."""
    lowered = [f" {text.lower()} " for text in texts.fill_null("").to_pylist()]
    codepoints = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    letter_lookup = np.zeros(unique_codepoints[-1] + 1, np.uint32)
    letter_lookup[unique_codepoints] = [
        cp if chr(cp).isalpha() else 0 for cp in unique_codepoints
    ]
    codepoints = letter_lookup.take(codepoints)
    offsets = lengths_to_offsets(list(map(len, lowered)))
    keep_mask = (codepoints > 0) | np.roll(codepoints > 0, 1)
    keep_mask[offsets[:-1]] = True
    codepoints = codepoints[keep_mask]
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _HASH_BITS,
        row_sums(keep_mask, offsets),
    )

    flat_indices = []
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_ORDER):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + codepoints[shift:] + 1
        ) * _HASH_MULTIPLIER
        is_valid = (
            row_bits[shift:] == row_bits[: len(hashes)] if shift else codepoints > 0
        )
        flat_indices.append((row_bits[shift:] | hashes >> (32 - _HASH_BITS))[is_valid])
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) << _HASH_BITS
    )
    return counts.reshape(len(texts), -1)


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.log1p(_count_ngrams(texts).astype(np.float32)) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            np.append(np.count_nonzero(_count_ngrams(rows["text"]), axis=0), len(rows))
            for rows in iter_text_slices(batches, max_rows=_SLICE_ROWS)
        )

    counts = sum_over_partitions(
        texts, count_doc_frequencies, 2**_HASH_BITS + 1, np.int64
    )
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _spherical_k_means(
    vectors: np.ndarray, n_centroids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_centroids`` centroids and each cluster's median cosine similarity.

    ``vectors`` must be in random order, since the first rows are the initial centroids.
    """
    centroids = vectors[:n_centroids]
    if not len(centroids):
        return centroids, np.empty(0, np.float32)
    for _ in range(_ITERATIONS):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        sizes = membership.sum(axis=1)
        membership = membership[
            sizes >= min(_MIN_CLUSTER_SHARE * len(vectors), sizes.max())
        ]
        centroids = _l2_normalize(membership.astype(np.float32) @ vectors)
    clusters = zip(centroids @ vectors.T, membership, strict=True)
    return centroids, np.array(
        [np.median(similarities[mask]) for similarities, mask in clusters], np.float32
    )
