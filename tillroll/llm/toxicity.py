"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a small latent factor vector. Each pair of terms in a text adds
the dot product of their vectors to the score, so the model can learn that an insult combined with
the mention of a group is toxic even when each term is harmless alone.

Terms are the words of a text plus their byte prefixes, which approximate stems. Spark computes
document frequencies over all labelled documents to measure how predictive each term is alone. The
model is fitted on a bounded sample and has a weight and factors for every term in that sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tillroll.llm.arrays import (
    as_packed,
    lengths_to_offsets,
    hash_to_buckets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tillroll.llm.corpus import select_id_and_text, filter_by_ids
from tillroll.llm.tasks import sum_over_partitions, apply_text_udf, iter_text_slices
from tillroll.llm.words import TextBytes
from tillroll.scratch import ScratchSpace

THRESHOLD = 0.3

_TERM_BITS = 20
_STEM_BYTES = (4, 5, 6, 7)
_SLICE_ROWS = 512
_EXAMPLES_PER_FETCH = 1000
# Added to the word count during length normalization, so that a single word in a very short text
# does not outweigh many occurrences in a long one.
_LENGTH_PRIOR = 50


@dataclass(frozen=True)
class ToxicityModelConfig:
    """Model size and training hyperparameters.

    ``max_examples`` caps the number of labelled documents collected to the driver for training.
    They are sampled by a hash of their ids.
    """

    max_examples: int = 20_000
    factors: int = 8
    steps: int = 1200
    batch: int = 256
    rate: float = 0.1
    weight_penalty: float = 0.002
    factor_penalty: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class _Examples:
    """Labelled rows in CSR format: flat ``terms`` and ``values``, with row offsets in ``bounds``."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class FactorizationMachine:
    """A ``bias``, plus ``weights`` and ``factors`` for each of the sorted hashed ``terms``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty text uses only the bias."""

        def predict(texts: pa.Array) -> dict[str, np.ndarray]:
            buckets, values, offsets = _extract_features(texts)
            columns = _build_term_index(self.terms)[buckets]
            in_vocab = columns >= 0
            sparse_rows = (
                columns[in_vocab],
                values[in_vocab],
                lengths_to_offsets(row_sums(in_vocab, offsets)),
            )
            return {"score": self.forward(*sparse_rows)[0]}

        return apply_text_udf(predict, "score double", text, _SLICE_ROWS)["score"]

    def forward(
        self, columns: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sparse row's probability and factor sums. Interactions take linear time."""
        factors = self.factors.take(columns, 0)
        factor_sums = np.array(
            [values[start:end] @ factors[start:end] for start, end in pairwise(offsets)]
        )
        squared_norms = np.einsum("ij,ij->i", factors, factors)
        unary_scores = row_sums(
            values * (self.weights.take(columns) - values * squared_norms / 2), offsets
        )
        return (
            0.5
            + 0.5
            * np.tanh((self.bias + unary_scores + (factor_sums**2).sum(1) / 2) / 2),
            factor_sums,
        )


def fit_factorization_machine(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityModelConfig = ToxicityModelConfig(),
) -> FactorizationMachine:
    """Fit the model on the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Null labels and ids are skipped, and an id with conflicting labels is treated as toxic.
    Duplicate document rows each count. With no labelled documents, every text scores close to 0.
    """
    docs = select_id_and_text(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_labels = scratch.keep(
            labels.select(col("doc_id").cast("long"), col("toxic").cast("boolean"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        clean_counts, toxic_counts = (
            _compute_document_frequencies(
                filter_by_ids(docs, doc_labels.filter(col("toxic") == label))
            )
            for label in (False, True)
        )
        sample_order = [xxhash64("doc_id", lit(config.seed)), "doc_id"]
        sample = scratch.keep(
            doc_labels.orderBy(*sample_order).limit(config.max_examples)
        )
        labelled_vectors = _vectorize_documents(filter_by_ids(docs, sample)).join(
            broadcast(sample), "doc_id"
        )
        examples = _collect_examples(
            labelled_vectors, [*sample_order, "columns"], config.max_examples
        )
    return _train(_compute_prior_scales(clean_counts, toxic_counts), examples, config)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above the threshold) for each row.

    Null and empty texts, and rows with null or duplicate ids, are scored like any other. Extra
    columns are ignored, and empty input gives empty output. Requires no shuffle.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score() < threshold)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each term occurrence, and each row's word count."""
    buffer = TextBytes(pc.utf8_lower(texts))
    words = buffer.terms()
    row_indices = [offsets_to_row_indices(words.bounds)]
    hashes = [words.values]
    for prefix_len in _STEM_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > prefix_len)
        row_indices.append(row_indices[0][longer_words])
        hashes.append(
            buffer.hash(
                words.starts[longer_words], words.starts[longer_words] + prefix_len
            )
        )
    return (
        np.concatenate(row_indices),
        hash_to_buckets(np.concatenate(hashes), _TERM_BITS),
        words.counts,
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return CSR buckets, values and offsets. Values are tanh(count / sqrt(smoothed length))."""
    row_indices, buckets, lengths = _extract_terms(texts)
    row_term_keys, counts = np.unique(
        row_indices << _TERM_BITS | buckets, return_counts=True
    )
    row_indices, buckets = np.divmod(row_term_keys, 2**_TERM_BITS)
    values = np.tanh(counts / np.sqrt(lengths[row_indices] + _LENGTH_PRIOR))
    return buckets, values, np.searchsorted(row_indices, np.arange(len(texts) + 1))


def _distinct(terms: np.ndarray) -> np.ndarray:
    seen = np.zeros(2**_TERM_BITS, bool)
    seen[terms] = True
    return np.flatnonzero(seen)


def _build_term_index(terms: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its index in ``terms``, or -1 if absent."""
    term_index = np.full(2**_TERM_BITS, -1, np.int32)
    term_index[terms] = np.arange(len(terms))
    return term_index


def _count_documents_per_term(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(2**_TERM_BITS, np.int64)
    for batch in iter_text_slices(batches):
        row_indices, buckets, _ = _extract_terms(batch["text"])
        row_term_keys, _ = np.unique(
            row_indices << _TERM_BITS | buckets, return_counts=True
        )
        np.add.at(counts, row_term_keys % 2**_TERM_BITS, 1)
    return counts


def _compute_document_frequencies(docs: DataFrame) -> np.ndarray:
    return sum_over_partitions(
        docs.select("text"), _count_documents_per_term, 2**_TERM_BITS, np.int64
    )


def _compute_prior_scales(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Compute the prior scale of each bucket's weight, weighted by G-test significance.

    The scale follows the term's log-count ratio (Wang and Manning, 2012). This keeps the model
    from overfitting to incidental terms in a small sample.
    """
    observed = np.flatnonzero(clean_counts + toxic_counts > 1)
    prior_scales = np.full(len(clean_counts), 0.02, np.float32)
    toxic_share = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    clean_counts, toxic_counts = clean_counts[observed], toxic_counts[observed]
    total_counts = clean_counts + toxic_counts
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (total_counts * expected_share))
        for count, expected_share in (
            (toxic_counts, toxic_share),
            (clean_counts, 1 - toxic_share),
        )
    )
    log_count_ratio = np.log(
        (toxic_counts / toxic_share + 4) / (clean_counts / (1 - toxic_share) + 4)
    )
    confidence = log_likelihood_ratio**2 / (
        log_likelihood_ratio**2 + np.log(len(observed) + 2) ** 2
    )
    prior_scales[observed] += np.abs(log_count_ratio) * confidence
    return prior_scales


def _vectorize_documents(docs: DataFrame) -> DataFrame:
    """Pack each text's terms and values as binary. Terms are big-endian to sort numerically."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            columns, values, offsets = _extract_features(batch["text"])
            columns = as_packed(columns.astype(np.uint32).byteswap(), offsets)
            values = as_packed(values.astype(np.float32).view(np.uint32), offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "columns": columns, "values": values}
            )

    return docs.mapInArrow(vectorize, "doc_id long, columns binary, values binary")


def _collect_examples(
    df: DataFrame, order_by: list[Column | str], limit: int
) -> _Examples:
    """Collect the first ``limit`` rows by partition; a single collect would hold several copies."""
    partitioned = df.repartitionByRange(limit // _EXAMPLES_PER_FETCH + 1, *order_by)
    terms = bytearray()
    values = bytearray()
    offsets = [0]
    labels = []
    for row in islice(
        partitioned.sortWithinPartitions(*order_by).toLocalIterator(), limit
    ):
        buckets = np.frombuffer(row["columns"], ">i4").astype(np.int32)
        terms += buckets.tobytes()
        values += row["values"]
        offsets.append(offsets[-1] + len(buckets))
        labels.append(row["toxic"])
    feature_arrays = np.frombuffer(terms, np.int32), np.frombuffer(values, "<f4")
    return _Examples(*feature_arrays, np.array(offsets), np.array(labels, bool))


def _train(
    prior_scales: np.ndarray, examples: _Examples, config: ToxicityModelConfig
) -> FactorizationMachine:
    """Minimize the L2-regularized logistic loss with Adam.

    Each step updates only the terms in its batch, so a term's penalty is split across its examples.
    """
    if not len(examples.labels):
        return FactorizationMachine(
            np.arange(0), np.array([-9.0]), np.zeros(0), np.zeros((0, 1))
        )
    buckets = examples.terms
    values = examples.values
    offsets = examples.bounds
    labels = examples.labels
    lengths = np.diff(offsets)
    doc_freqs = np.zeros(2**_TERM_BITS, np.int64)
    for start, end in pairwise(offsets):
        doc_freqs[buckets[start:end]] += 1
    terms = np.flatnonzero(doc_freqs)
    term_index = _build_term_index(terms)
    prior_scales = prior_scales[terms]
    doc_freqs = doc_freqs[terms]
    rng = np.random.default_rng(config.seed)
    model = FactorizationMachine(
        terms,
        np.log([(labels.sum() + 0.5) / ((~labels).sum() + 0.5)], dtype=np.float32),
        np.zeros(len(terms), np.float32),
        rng.normal(0, 0.01, (len(terms), config.factors)).astype(np.float32),
    )
    params = (model.bias, model.weights, model.factors)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, config.steps + 1):
        batch_rows = rng.integers(len(labels), size=config.batch)
        row_lengths = lengths[batch_rows]
        entry_indices = concat_ranges(offsets[batch_rows], row_lengths)
        columns = term_index.take(buckets.take(entry_indices))
        inputs = values.take(entry_indices)
        probabilities, factor_sums = model.forward(
            columns, inputs, lengths_to_offsets(row_lengths)
        )
        errors = (probabilities - labels[batch_rows]) / len(batch_rows)
        active_terms = _distinct(columns)
        local_indices = _build_term_index(active_terms).take(columns).astype(np.intp)
        entry_grads = errors.repeat(row_lengths) * inputs
        penalty_share = (
            np.bincount(local_indices) / doc_freqs[active_terms] / len(batch_rows)
        ).astype(np.float32)
        factor_grads = np.empty((len(active_terms), config.factors), np.float32)
        for grad, factor_sum in zip(factor_grads.T, factor_sums.T, strict=True):
            grad[:] = np.bincount(
                local_indices, entry_grads * factor_sum.repeat(row_lengths)
            )
        decay = config.factor_penalty * penalty_share - np.bincount(
            local_indices, entry_grads * inputs
        )
        factor_grads += decay.astype(np.float32)[:, None] * model.factors.take(
            active_terms, 0
        )
        l2_grads = (
            config.weight_penalty
            * penalty_share
            * model.weights[active_terms]
            / prior_scales[active_terms] ** 2
        )
        updates = (
            ([0], errors.sum(), 1),
            (
                active_terms,
                np.bincount(local_indices, entry_grads) + l2_grads,
                prior_scales[active_terms],
            ),
            (active_terms, factor_grads, 0.2),
        )
        learning_rate = config.rate * (1 - (step - 1) / config.steps)
        for param, (first_moments, second_moments), (indices, grad, lr_scale) in zip(
            params, moments, updates
        ):
            first_moment = first_moments.take(indices, 0)
            second_moment = second_moments.take(indices, 0)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            first_moments[indices], second_moments[indices] = (
                first_moment,
                second_moment,
            )
            denom = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param[indices] = (
                param.take(indices, 0)
                - learning_rate * lr_scale / (1 - 0.9**step) * first_moment / denom
            )
    return model
