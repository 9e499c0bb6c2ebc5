"""Tests for the document scoring models on held-out data. All texts and labels are synthetic."""

import re
from collections import Counter
from math import isfinite, log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows, rows_per_task
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    VOCABULARY,
    documents,
    make_edge_case_rows,
    generate_sentences,
    words,
)
from tillroll.llm import language_id, pseudo_likelihood, quality, toxicity
from tillroll.llm.arrays import hash_to_buckets
from tillroll.llm.pseudo_likelihood import Network, MaskedModelConfig
from tillroll.llm.words import TextBytes

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
SMALL_NETWORK = MaskedModelConfig(
    classes=8, class_size=8, epochs=2, turns=2, batch=128, rate=0.3
)


def statistics(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        duplicate_lines,
        len(repeated),
        failed,
    )


def test_text_statistics_are_exact_and_empty_model_scores_zero(spark):
    rng = Random(7)
    rows = make_edge_case_rows() + [
        (doc_id, "".join(rng.choices(["a ", "b ", "A#\t", "\n", " \n"], k=doc_id)))
        for doc_id in range(20, 140)
    ]
    empty_df = documents(spark, [])
    model = quality.fit_likelihood_ratio(empty_df, documents(spark, rows))
    expected = [
        (doc_id, *statistics(text), not statistics(text)[-1], 0.0)
        for doc_id, text in rows
    ]
    assert_same_rows(quality.evaluate_quality(documents(spark, rows), model), expected)
    assert quality.evaluate_quality(empty_df, model).isEmpty()


def test_single_word_likelihood_ratio_matches_manual_calculation(spark):
    trusted_df = documents(spark, [(1, "a a a b")])
    raw_df = documents(spark, [(1, "a b b b")] * 2)
    model = quality.fit_likelihood_ratio(trusted_df, raw_df, prior=1.0)
    scored_df = quality.evaluate_quality(documents(spark, enumerate("abc")), model)
    assert_same_rows(
        scored_df.select("doc_id", "log_ratio"), enumerate([log(2), log(0.5), 0.0])
    )


def test_quality_filter_rejects_junk_and_keeps_unlabelled_prose(spark):
    rng = Random(8)
    texts = [generate_sentences(rng, 12) for _ in range(300)]
    texts += [" | ".join(words(rng, 80)) for _ in range(30)]
    docs = documents(spark, enumerate(texts))
    model = quality.fit_likelihood_ratio(docs.filter("doc_id < 99"), docs)
    scored_df = quality.evaluate_quality(docs, model)
    assert_same_rows(
        scored_df.select("doc_id", "kept"), [(n, n < 300) for n in range(330)]
    )


def test_identifies_multi_script_languages_and_rejects_unknown_languages(spark):
    rng = Random(9)
    scripts = [("aa", "kato"), ("aa", "домки"), ("bb", "katuil"), ("cc", "中文字符")]

    def generate_text(alphabet: str) -> str:
        word_chars = (rng.choices(alphabet, k=rng.randrange(2, 7)) for _ in range(60))
        return " ".join(map("".join, word_chars))

    examples = [
        (n, generate_text(alphabet), lang)
        for n, (lang, alphabet) in enumerate(scripts * 40)
    ]
    examples += [
        (900, None, "dd"),
        (901, "12", "ee"),
        (902, "kato", None),
        (None, "kato", "aa"),
    ]
    model = language_id.fit_centroids(
        documents(spark, examples, DOCUMENT_SCHEMA | {"lang": "string"}),
        max_examples=30,
    )
    assert set(model.languages) == {"aa", "bb", "cc"}

    texts = [generate_text(alphabet).upper() for _, alphabet in scripts]
    texts += [generate_text("αβγδε"), None, "", "12 ... ² 😀"]
    results = language_id.identify_languages(
        documents(spark, enumerate(texts)), model
    ).collect()
    assert [row.lang for row in results] == ["aa", "aa", "bb", "cc"] + ["und"] * 4
    assert [row.nearest_lang == "und" for row in results] == [False] * 5 + [True] * 3
    edge_results = language_id.identify_languages(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(edge_results) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in edge_results
    )


def test_language_is_undetermined_without_training_examples(spark):
    empty_df = documents(spark, [], DOCUMENT_SCHEMA | {"lang": "string"})
    model = language_id.fit_centroids(empty_df)
    result_df = language_id.identify_languages(documents(spark, [(1, "words")]), model)
    assert_same_rows(result_df, [(1, "und", 0.0, True, "und")])
    assert language_id.identify_languages(empty_df, model).isEmpty()


def test_factorization_machine_learns_pairwise_interactions(spark):
    # Each of the four words has a 50% toxic rate, so linear weights alone cannot predict the label.
    rng = Random(10)
    pairs = [("pests", "elves", 1), ("pests", "crops", 0)]
    pairs += [("tasty", "elves", 0), ("tasty", "crops", 1)]
    cases = [rng.choice(pairs) for _ in range(1400)]
    texts = [
        " ".join(rng.sample([*case[:2] * 3, *words(rng, 20)], 26)) for case in cases
    ]
    labels = [(doc_id, case[2]) for doc_id, case in enumerate(cases[:1200])]
    docs = documents(spark, enumerate(texts))
    model = toxicity.fit_factorization_machine(
        docs,
        create_df(
            spark,
            [*labels, *labels[:9], (None, 1), (1300, None), (-1, 1)],
            LABEL_SCHEMA,
        ),
        toxicity.ToxicityModelConfig(max_examples=1000),
    )
    holdout_rows = (
        toxicity.score_toxicity(docs, model).filter("doc_id >= 1200").collect()
    )
    assert (
        np.mean([row.predicted == cases[row.doc_id][2] for row in holdout_rows]) >= 0.97
    )
    edge_results = toxicity.score_toxicity(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(edge_results) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in edge_results
    )


def test_factorization_machine_learns_interactions_of_rare_neutral_terms(spark):
    # Each of the four words appears in 5% of the texts, so 300 other words are more frequent.
    # Each has a 50% toxic rate, the same as the corpus base rate.
    rng = Random(13)
    pairs = [(["pest", "elfs"], 1), (["pest", "crop"], 0)]
    pairs += [(["stew", "elfs"], 0), (["stew", "crop"], 1)]
    cases = [*pairs, *[(["snag", "grub"], 1), (["calm", "glad"], 0)] * 18] * 200
    fillers = ([*rng.sample(VOCABULARY[:300], 25), *words(rng, 5)] for _ in cases)
    texts = [
        " ".join(pair * 3 + filler)
        for (pair, _), filler in zip(cases, fillers, strict=True)
    ]
    docs = documents(spark, enumerate(texts))
    labels = [(doc_id, case[1]) for doc_id, case in enumerate(cases[:6000])]
    model = toxicity.fit_factorization_machine(
        docs, create_df(spark, labels, LABEL_SCHEMA)
    )
    holdout_df = toxicity.score_toxicity(docs, model).filter(
        "doc_id >= 6000 AND doc_id % 40 < 4"
    )
    assert (
        np.mean([row.predicted == cases[row.doc_id][1] for row in holdout_df.collect()])
        >= 0.97
    )
    term_buckets = hash_to_buckets(TextBytes(pa.array(texts[:6000])).terms().values, 20)
    assert np.array_equal(model.terms, np.unique(term_buckets))


def test_examples_are_fetched_in_small_partitions_and_deterministic_order(
    spark, monkeypatch
):
    rng = Random(14)
    rows = [(i % 2500, " ".join(words(rng, 9))) for i in range(4200)]
    docs = documents(spark, rows)
    labels = create_df(spark, [(n, n % 2) for n in range(2500)], LABEL_SCHEMA)
    to_local_iterator = type(docs).toLocalIterator
    partition_sizes = []

    def to_local_iterator_spy(df):
        partition_sizes.extend(rows_per_task(df))
        return to_local_iterator(df)

    monkeypatch.setattr(type(docs), "toLocalIterator", to_local_iterator_spy)
    config = toxicity.ToxicityModelConfig(max_examples=4000, steps=5)
    model = toxicity.fit_factorization_machine(docs, labels, config)
    assert sum(partition_sizes) == 4200 and max(partition_sizes) < 1500
    refit_model = toxicity.fit_factorization_machine(
        documents(spark, rows[::-1]), labels, config
    )
    assert np.array_equal(model.factors, refit_model.factors)


def test_no_documents_are_flagged_toxic_without_labels(spark):
    docs = documents(spark, [(1, "words"), (2, None)])
    model = toxicity.fit_factorization_machine(docs, create_df(spark, [], LABEL_SCHEMA))
    assert toxicity.drop_toxic(docs, model).count() == 2
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


@pytest.fixture
def network() -> Network:
    network = Network(SMALL_NETWORK)
    network.weights[:] = np.random.default_rng(1).normal(0, 0.3, len(network.weights))
    return network


def test_network_probabilities_sum_to_one(network):
    contexts = np.tile([3, 64, 9, 9], (64, 1))
    probabilities = np.exp(network.log_probabilities(contexts, np.arange(64)))
    assert probabilities.sum() == pytest.approx(1, 1e-5)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    gradient = Network(SMALL_NETWORK)
    examples = rng.integers(0, 65, (50, 4)), rng.integers(0, 64, 50)
    network.log_probabilities(*examples, gradient)
    for layer in ("embeddings", "to_hidden", "to_class", "to_unit"):
        step = Network(SMALL_NETWORK)
        getattr(step, layer)[:] = 1e-3 * np.sign(getattr(gradient, layer))
        loss_minus, loss_plus = (
            -Network(SMALL_NETWORK, weights).log_probabilities(*examples).sum()
            for weights in (
                network.weights - step.weights,
                network.weights + step.weights,
            )
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient.weights @ step.weights, rel=0.01
        )


def test_natural_word_order_has_lower_perplexity_than_shuffled(spark):
    rng = Random(11)

    def random_walk() -> list[str]:
        return [VOCABULARY[i % 40] for i in np.cumsum(rng.choices([1, 1, 7], k=120))]

    corpus = documents(
        spark, [(doc_id, " ".join(random_walk())) for doc_id in range(300)]
    )
    model = pseudo_likelihood.fit_masked_model(corpus, SMALL_NETWORK)
    holdout = random_walk()
    texts = [holdout, holdout[::-1], rng.sample(holdout, 120), VOCABULARY[-120:]]
    rows = [
        *((100 + n, " ".join(text)) for n, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    scores = pseudo_likelihood.score_documents(documents(spark, rows), model).collect()
    ids = [doc_id for doc_id, _ in rows]
    scores.sort(key=lambda row: ids.index(row.doc_id))
    natural, backwards, shuffled, unknown = (
        row.pseudo_perplexity for row in scores[:4]
    )
    assert natural < 3 and 40 < min(backwards, shuffled) and shuffled < unknown
    assert [row[1:] for row in scores[4:7]] == [(0, 0.0, None)] * 3
    assert all(isfinite(row[2]) and row[2] < 0 for row in scores[7:]) and len(
        scores
    ) == len(rows)


def test_words_with_hash_collisions_are_scored_by_individual_counts(
    spark, as_on_a_cluster
):
    candidates = np.array([f"w{i}" for i in range(200_000)])
    buckets = hash_to_buckets(TextBytes(pa.array(candidates)).words().values, 20)
    colliding_words = candidates[buckets == np.bincount(buckets).argmax()][:4].tolist()
    corpus = documents(
        spark, enumerate(np.repeat(colliding_words, [50, 5, 1, 0]).tolist())
    )
    model = pseudo_likelihood.fit_masked_model(corpus, SMALL_NETWORK)
    assert_same_rows(model.word_counts.select("count"), [(50,), (5,), (1,)])

    scores = pseudo_likelihood.score_documents(
        documents(spark, enumerate(colliding_words)), model
    )
    probabilities = np.exp(
        [row.pseudo_log_likelihood for row in sorted(scores.collect())]
    )
    assert probabilities / probabilities[2] == pytest.approx([50, 5, 1, 0.01], rel=1e-4)


def test_model_fitted_on_empty_corpus_can_score_documents(spark):
    empty_df = documents(spark, [])
    model = pseudo_likelihood.fit_masked_model(empty_df)
    scored_df = pseudo_likelihood.score_documents(
        documents(spark, [(1, "two words")]), model
    )
    assert scored_df.first().pseudo_perplexity == pytest.approx(2**20, rel=0.01)
    assert pseudo_likelihood.score_documents(empty_df, model).isEmpty()
