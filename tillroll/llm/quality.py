"""Filter documents by quality, using text statistics and similarity to trusted documents.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one
fitted on the trusted documents and one on the whole raw corpus (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). It is normalized by document length and compared
with a fixed threshold, so the result for a document is deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.arrays import hash_to_buckets, occurrence_numbers, row_sums
from tillroll.llm.tasks import sum_over_partitions, apply_text_udf, iter_text_slices
from tillroll.llm.words import Hashes, TextBytes, HashedWords

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Documents whose mean n-gram log ratio is below this threshold are rejected. It is negative
# because the raw corpus also contains the good documents, which therefore score near 0.
MIN_LOG_RATIO = -0.35

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of trusted to raw probability for each of ``2 ** bits`` n-gram buckets."""

    log_ratios: np.ndarray
    bits: int

    def per_ngram(self, tokens: Hashes) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams, or 0 for a text without words."""
        sums = counts = 0
        for ratios, ngrams in zip(
            self.log_ratios, _extract_ngrams(tokens), strict=True
        ):
            sums += row_sums(
                ratios[hash_to_buckets(ngrams.values, self.bits)], ngrams.bounds
            )
            counts += ngrams.counts
        return sums / np.maximum(counts, 1)


def fit_likelihood_ratio(
    trusted_docs: DataFrame, raw_docs: DataFrame, bits: int = 18, prior: float = 10.0
) -> LikelihoodRatio:
    """Fit the model from the n-gram counts of the trusted and raw documents.

    Each bucket compares its observed trusted count with the count expected from the raw corpus,
    with ``prior`` added to both for smoothing. An empty bucket is therefore neutral, as is the
    whole model if either input is empty.
    """
    trusted_counts, raw_counts = (
        _count_ngrams(docs, bits) for docs in (trusted_docs, raw_docs)
    )
    raw_totals = raw_counts.sum(axis=1, keepdims=True)
    raw_probs = raw_counts / np.maximum(raw_totals, 1)
    expected = np.where(
        raw_totals > 0,
        raw_probs * trusted_counts.sum(axis=1, keepdims=True),
        trusted_counts,
    )
    return LikelihoodRatio(np.log((trusted_counts + prior) / (expected + prior)), bits)


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return ``doc_id``, statistics, ``base_failed``, ``kept`` and mean ``log_ratio`` per row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in 5-grams that occur more than once. A text fails the base rules
    if it has fewer than 10 words or more than 20 percent repeated words. It is kept if it passes
    those rules and its log ratio is at least ``min_log_ratio``.

    Null and empty texts get all-zero statistics and fail. Rows with null or duplicate ids are
    evaluated normally, other columns are ignored, and empty input produces empty output.
    """

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        buffer = TextBytes(texts)
        words = buffer.words()
        whitespace_counts = (
            np.diff(buffer.bounds)
            - 1
            - row_sums(words.ends - words.starts, words.bounds)
        )
        symbol_positions = np.flatnonzero(buffer.among(_SYMBOLS))
        return {
            "n_words": words.counts,
            "word_chars": pc.utf8_length(texts).fill_null(0).to_numpy()
            - whitespace_counts,
            "n_symbols": np.diff(np.searchsorted(symbol_positions, buffer.bounds)),
            "n_dup_lines": _count_duplicate_lines(buffer, words),
            "n_repeat_words": _count_repeated_words(words),
            "log_ratio": model.per_ngram(buffer.tokens()),
        }

    metrics = apply_text_udf(
        compute_metrics, f"{_STATISTICS_SCHEMA}, log_ratio double"
    ).alias("measures")
    metrics_df = docs.select("doc_id", metrics).select("doc_id", "measures.*")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return metrics_df.select(
        *metrics_df.columns[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & (col("log_ratio") >= min_log_ratio)).alias("kept"),
        "log_ratio",
    )


def _extract_ngrams(tokens: Hashes) -> tuple[Hashes, Hashes]:
    return tokens, tokens.windows(2)


def _count_ngrams(docs: DataFrame, bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((2, 2**bits), np.int64)
        for batch in iter_text_slices(batches):
            for bucket_counts, ngrams in zip(
                counts, _extract_ngrams(TextBytes(batch["text"]).tokens()), strict=True
            ):
                np.add.at(bucket_counts, hash_to_buckets(ngrams.values, bits), 1)
        return counts

    texts = docs.select(col("text").cast("string"))
    return sum_over_partitions(texts, count_partition, (2, 2**bits), np.int64)


def _count_duplicate_lines(buffer: TextBytes, words: HashedWords) -> np.ndarray:
    lines = buffer.runs(buffer.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    return row_sums(
        has_words & (occurrence_numbers(lines.per_text()) > 0), lines.bounds
    )


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    window_hashes = words.windows(_REPEAT_WINDOW).per_text()
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    starts = words.window_starts(_REPEAT_WINDOW)[
        order[np.append(duplicates, duplicates + 1)]
    ]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return row_sums(is_repeated, words.bounds)
