"""Score documents with a small masked language model that predicts each word from its context.

The sum of the conditional log-probabilities is the pseudo-log-likelihood of Salazar et al.,
"Masked Language Model Scoring" (2020). The network embeds a window around the masked word, passes
it through one hidden layer, and applies a hierarchical softmax: first over classes, then over the
output units within a class. Frequent words have their own units. Rare words share units, whose
probability is split in proportion to corpus counts.

Counting and training cover every word in the corpus. In each round, every task trains a copy of the
network on a subset of its documents, and Spark averages the copies, weighted by token count. Word
counts are stored in a table with one row per distinct word. Tasks hold the count of the most
frequent word in each of a fixed number of hash buckets. All other counts are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    hash_to_buckets,
    offsets_to_row_indices,
    row_sums,
)
from tillroll.llm.tasks import sum_over_partitions, apply_text_udf, iter_text_slices
from tillroll.llm.words import Hashes, TextBytes
from tillroll.scratch import ScratchSpace, materialize_to_storage

_WORD_BITS = 20
# Pseudocount for out-of-vocabulary words. It is added to every bucket's total.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class MaskedModelConfig:
    """Network architecture and training hyperparameters.

    The context window spans ``reach`` words on each side. One eighth of the
    ``classes * class_size`` output units are reserved for rare words. Each epoch is split into
    ``turns`` rounds, each ending with parameter averaging.
    """

    reach: int = 2
    embedding: int = 12
    hidden: int = 32
    classes: int = 32
    class_size: int = 64
    epochs: int = 1
    turns: int = 3
    batch: int = 4096
    rate: float = 0.1
    seed: int = 0

    @property
    def units(self) -> int:
        return self.classes * self.class_size


@dataclass(frozen=True)
class Vocabulary:
    """Maps each word hash bucket to its output ``unit`` and most frequent word (``leader``)."""

    unit: np.ndarray
    leader: np.ndarray
    log_leader_count: np.ndarray
    unit_totals: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, n_units: int) -> "Vocabulary":
        """Build a vocabulary from word counts, collecting at most one row per bucket."""
        bucket = shiftrightunsigned("word", 64 - _WORD_BITS).cast("int").alias("bucket")
        bucket_stats = (
            word_counts.groupBy(bucket)
            .agg(
                F.sum("count").alias("total"),
                F.max(struct("count", "word")).alias("leader"),
            )
            .select("bucket", "total", "leader.*")
            .toArrow()
        )
        by_bucket = np.zeros((3, 2**_WORD_BITS), np.int64)
        for row, name in zip(by_bucket, ("total", "count", "word"), strict=True):
            row[bucket_stats["bucket"].to_numpy()] = bucket_stats[name].to_numpy()
        totals, top_counts, top_words = by_bucket
        unit_ids = _assign_word_units(totals + _SMOOTHING, n_units)
        unit_totals = np.maximum(
            np.bincount(unit_ids, totals + _SMOOTHING, n_units), _SMOOTHING
        )
        log_counts = np.log(np.maximum(top_counts, _SMOOTHING)).astype(np.float32)
        return cls(unit_ids, top_words.view(np.uint64), log_counts, unit_totals)

    def examples(
        self, words: Hashes, config: MaskedModelConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's context and target unit ids. An extra id pads the text boundaries."""
        targets = self.unit[hash_to_buckets(words.values, _WORD_BITS)]
        radius = config.reach
        positions = np.arange(len(targets)) + radius * (
            offsets_to_row_indices(words.bounds) + 1
        )
        padded = np.full(
            len(targets) + radius * len(words.bounds), config.units, np.int32
        )
        padded[positions] = targets
        return padded[positions[:, None] + np.r_[-radius:0, 1 : radius + 1]], targets


class Network:
    """Network layers stored as views of a flat ``weights`` array, with biases in the last row."""

    def __init__(
        self, config: MaskedModelConfig, weights: np.ndarray | None = None
    ) -> None:
        shapes = [
            (config.units + 1, config.embedding),
            (2 * config.reach * config.embedding + 1, config.hidden),
            (config.hidden + 1, config.classes),
            (config.classes, config.hidden + 1, config.class_size),
        ]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        self.training = config
        self.weights = (
            np.zeros(ends[-1], np.float32) if weights is None else weights.copy()
        )
        layers = zip(np.split(self.weights, ends[:-1]), shapes, strict=True)
        self.embeddings, self.to_hidden, self.to_class, self.to_unit = (
            layer.reshape(shape) for layer, shape in layers
        )

    def log_probabilities(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: "Network | None" = None,
    ) -> np.ndarray:
        """Return the log-probability of each target.

        If ``gradient`` is given, the gradient of the summed loss is written to it. Examples are
        stored as columns and sorted by class, so each class takes one matrix multiplication.
        """
        order = np.argsort(targets)
        contexts = contexts.take(order, 0)
        class_targets, unit_targets = np.divmod(
            targets[order], self.training.class_size
        )
        class_offsets = np.searchsorted(
            class_targets, np.arange(self.training.classes + 1)
        )
        spans = [slice(start, end) for start, end in pairwise(class_offsets)]

        inputs = self.embeddings.take(contexts, 0).reshape(len(order), -1)
        hidden = np.ones((self.training.hidden + 1, len(order)), np.float32)
        np.tanh(
            self.to_hidden[:-1].T @ inputs.T + self.to_hidden[-1][:, None],
            out=hidden[:-1],
        )
        class_logits = self.to_class.T @ hidden
        unit_logits = np.empty((self.training.class_size, len(order)), np.float32)
        for layer, span in zip(self.to_unit, spans, strict=True):
            np.matmul(layer.T, hidden[:, span], out=unit_logits[:, span])
        log_probs = np.empty(len(order))
        compute_grad = gradient is not None
        log_probs[order] = _target_log_softmax(
            class_logits, class_targets, compute_grad
        ) + _target_log_softmax(unit_logits, unit_targets, compute_grad)
        if not compute_grad:
            return log_probs

        np.matmul(hidden, class_logits.T, out=gradient.to_class)
        hidden_grad = self.to_class[:-1] @ class_logits
        for layer, grad, span in zip(
            self.to_unit, gradient.to_unit, spans, strict=True
        ):
            np.matmul(hidden[:, span], unit_logits[:, span].T, out=grad)
            hidden_grad[:, span] += layer[:-1] @ unit_logits[:, span]
        hidden_grad *= 1 - hidden[:-1] ** 2
        gradient.to_hidden[:-1], gradient.to_hidden[-1] = (
            hidden_grad @ inputs
        ).T, hidden_grad.sum(axis=1)
        input_grad = (self.to_hidden[:-1] @ hidden_grad).reshape(
            contexts.shape[1], -1, len(order)
        )
        unit_ids = contexts.T.astype(np.intp).ravel()
        for dim, grad in enumerate(gradient.embeddings.T):
            grad[:] = np.bincount(unit_ids, input_grad[:, dim].ravel(), len(grad))
        return log_probs


@dataclass(frozen=True)
class MaskedModel:
    """The ``count`` of every hashed ``word``, and the trained ``weights`` of the network."""

    training: MaskedModelConfig
    word_counts: DataFrame
    vocabulary: Vocabulary
    weights: np.ndarray

    def after_turn(self, texts: DataFrame, round_index: int) -> "MaskedModel":
        """Run AdaGrad on every partition from the same initial weights and average the results."""
        config = self.training
        vocabulary = self.vocabulary
        weights = self.weights
        learning_rate = np.float32(config.rate / np.sqrt(1 + round_index))

        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            network = Network(config, weights)
            gradient = Network(config)
            squared_grad_sum = np.ones_like(network.weights)
            n_tokens = 0
            rng = np.random.default_rng([config.seed, round_index])
            for rows in iter_text_slices(batches):
                contexts, targets = vocabulary.examples(_words(rows["text"]), config)
                order = rng.permutation(len(targets))
                for start in range(0, len(order), config.batch):
                    batch_indices = order[start : start + config.batch]
                    network.log_probabilities(
                        contexts.take(batch_indices, 0),
                        targets[batch_indices],
                        gradient,
                    )
                    squared_grad_sum += gradient.weights**2
                    network.weights -= (
                        learning_rate * gradient.weights / np.sqrt(squared_grad_sum)
                    )
                n_tokens += len(order)
            return np.append(network.weights, 1) * float(n_tokens)

        weighted_sums = sum_over_partitions(texts, train_partition, len(weights) + 1)
        if not weighted_sums[-1]:
            return self
        return replace(
            self, weights=(weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
        )


def fit_masked_model(
    docs: DataFrame, config: MaskedModelConfig = MaskedModelConfig()
) -> MaskedModel:
    """Count words and train on the full corpus. An empty corpus gives a near-uniform model."""
    texts = docs.select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    word_counts = materialize_to_storage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary = Vocabulary.of(word_counts, config.units)
    weights = _initialize_weights(vocabulary.unit_totals, config)
    model = MaskedModel(config, word_counts, vocabulary, weights)
    shard = pmod(xxhash64("text"), lit(config.turns))
    for round_index in range(config.epochs * config.turns):
        model = model.after_turn(
            texts.filter(shard == round_index % config.turns), round_index
        )
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    Tokens are lowercased, whitespace-delimited words, including punctuation. Perplexity is the
    exponential of the mean loss per token, so lower means more natural text. A null or empty text
    has a log-likelihood of 0 and a null perplexity. Rows with null or duplicate ids are scored
    normally. Other columns are ignored, and empty input produces empty output.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        scored = docs.select("doc_id", _partial_score(model).alias("found"))
        row_id = monotonically_increasing_id().alias("row")
        scored = scratch.keep(scored.select("doc_id", "found.*", row_id))
        log_count = log(coalesce("count", lit(_SMOOTHING)))
        remaining_log_counts = (
            scored.select("row", explode("uncounted").alias("word"))
            .join(model.word_counts.hint("merge"), "word", "left")
            .groupBy("row")
            .agg(F.sum(log_count).alias("rest"))
        )
        log_likelihood = col("total") + zeroifnull("rest")
        return materialize_to_storage(
            scored.join(
                scratch.keep(remaining_log_counts).hint("merge"), "row", "left"
            ).select(
                "doc_id",
                col("tokens").alias("n_tokens"),
                log_likelihood.alias("pseudo_log_likelihood"),
                exp(-try_divide(log_likelihood, "tokens")).alias("pseudo_perplexity"),
            )
        )


def _partial_score(model: MaskedModel) -> Column:
    """Return a struct column with each text's token count and partial log-likelihood.

    ``total`` excludes the log counts of the ``uncounted`` words, which the caller must join in.
    """
    config = model.training
    vocabulary = model.vocabulary
    weights = model.weights

    def score_texts(texts: pa.Array) -> dict[str, object]:
        network = Network(config, weights)
        words = _words(texts)
        contexts, targets = vocabulary.examples(words, config)
        bucket = hash_to_buckets(words.values, _WORD_BITS)
        is_top_word = vocabulary.leader[bucket] == words.values
        token_scores = is_top_word * vocabulary.log_leader_count[bucket].astype(
            np.float64
        )
        token_scores -= np.log(vocabulary.unit_totals)[targets]
        for start in range(0, len(targets), config.batch):
            batch = slice(start, start + config.batch)
            token_scores[batch] += network.log_probabilities(
                contexts[batch], targets[batch]
            )
        uncounted_words = words.values[~is_top_word].view(np.int64)
        return {
            "tokens": words.counts,
            "total": row_sums(token_scores, words.bounds),
            "uncounted": as_lists(
                uncounted_words,
                lengths_to_offsets(row_sums(~is_top_word, words.bounds)),
            ),
        }

    return apply_text_udf(
        score_texts, "tokens long, total double, uncounted array<long>"
    )


def _words(texts: pa.Array) -> Hashes:
    return TextBytes(pc.utf8_lower(texts)).words()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in iter_text_slices(batches):
        words, counts = np.unique(_words(rows["text"]).values, return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _assign_word_units(counts: np.ndarray, n_units: int) -> np.ndarray:
    """Assign unit ids to frequent words by rank and put the rest in bins of equal total count."""
    order = np.argsort(-counts, kind="stable")
    n_bins = max(n_units // 8, 1)
    rare_counts = counts[order[n_units - n_bins :]]
    unit_ids = np.empty(len(counts), np.int32)
    unit_ids[order[: n_units - n_bins]] = np.arange(n_units - n_bins)
    unit_ids[order[n_units - n_bins :]] = (
        n_units
        - n_bins
        + (np.cumsum(rare_counts) - rare_counts) * n_bins // rare_counts.sum()
    )
    return unit_ids


def _initialize_weights(
    unit_totals: np.ndarray, config: MaskedModelConfig
) -> np.ndarray:
    """Randomize the input layers and set output biases so the network starts as a unigram model."""
    network = Network(config)
    rng = np.random.default_rng(config.seed)
    network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
    fan_in = len(network.to_hidden) - 1
    network.to_hidden[:-1] = rng.normal(0, fan_in**-0.5, (fan_in, config.hidden))
    by_class = unit_totals.reshape(config.classes, config.class_size)
    network.to_class[-1] = np.log(by_class.sum(axis=1) / unit_totals.sum())
    network.to_unit[:, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
    return network.weights


def _target_log_softmax(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log-probability of the target row in each column.

    Overwrites ``logits`` in place. With ``compute_grad``, it ends up holding the loss gradient.
    """
    columns = np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[targets, columns]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits /= exp_sums
        logits[targets, columns] -= 1
    return target_logits - np.log(exp_sums)
