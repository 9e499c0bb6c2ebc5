"""Test Jaccard similarity components against a brute-force pairwise comparison."""

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import VOCABULARY, documents, make_edge_case_rows, words
from tillroll.llm import jaccard_join
from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.partenum import BANDS, PartEnum, min_shared_signatures
from tillroll.llm.words import Hashes


def build_shingle_sets(texts_by_id: dict[int, str | None]) -> dict[int, set]:
    shingle_sets = {}
    for doc_id, text in texts_by_id.items():
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    return shingle_sets


def find_similar_pairs(
    shingle_sets: dict[int, set], threshold_pct: int = 80
) -> Iterator[tuple[int, int]]:
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id


def brute_force_components(
    texts_by_id: dict[int, str | None], threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts_by_id)
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in find_similar_pairs(shingle_sets, threshold_pct):
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


def apply_random_edits(rng: Random, tokens: list[str], num_edits: int) -> list[str]:
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.choice([0, len(tokens), rng.randrange(len(tokens))])
        tokens[position : position + rng.randrange(2)] = [rng.choice(VOCABULARY)]
    return tokens


def assign_random_ids(rng: Random, texts: list[list[str]]) -> dict[int, str]:
    return dict(
        zip(rng.sample(range(100, 9999), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_sets_at_threshold_share_minimum_signature_count(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 340), 511, 513, 640, 641, 1280, 5000]:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        overlap = -(-union_size * percent // 100)
        for num_left_only in {0, (union_size - overlap) // 2}:
            pair = np.sort(hashes[: num_left_only + overlap]), np.sort(
                hashes[num_left_only:]
            )
            hash_sets = Hashes(
                np.concatenate(pair), lengths_to_offsets(list(map(len, pair)))
            )
            row_indices, signatures = PartEnum(percent).signatures(hash_sets)
            shared_signatures = np.intersect1d(
                signatures[row_indices == 0], signatures[row_indices == 1]
            )
            band = int(hash_sets.counts.max() - 1).bit_length()
            assert (shared_signatures % BANDS == band).sum() >= min_shared_signatures(
                band
            )


def test_components_match_brute_force_for_clusters_chains_and_edge_cases(spark):
    rng, texts = Random(1), []
    for length in [2, 4, 5, 8, 9, 12, 20, 24, 36, 60, 70, 130, 260, 270, 520, 900]:
        texts.append(original := words(rng, length))
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 25 + 2))
            for _ in range(5)
        ]
    chain_words = words(rng, 220)
    texts += [chain_words[start : start + 100] for start in range(0, 120, 8)]
    rows = make_edge_case_rows() + list(assign_random_ids(rng, texts).items())

    texts_by_id = dict(
        sorted(
            (row for row in rows if row[0] is not None), key=lambda row: row[1] or ""
        )
    )
    expected_null_id_rows = [
        (None, brute_force_components({0: text})[0][1], None)
        for doc_id, text in rows
        if doc_id is None
    ]
    components_df = jaccard_join.find_similarity_components(documents(spark, rows))
    assert_same_rows(
        components_df, brute_force_components(texts_by_id) + expected_null_id_rows
    )


def test_handles_large_cluster_and_shared_boilerplate_with_small_tiles(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 3000)
    monkeypatch.setattr(jaccard_join, "MAX_OUTSIDERS", 10)
    rng = Random(2)
    original = words(rng, 90)
    boilerplate = words(rng, 60)
    texts = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 3]))
        for _ in range(200)
    ]
    texts += [boilerplate + words(rng, rng.randrange(3, 16)) for _ in range(60)]
    texts_by_id = assign_random_ids(rng, texts)
    components_df = jaccard_join.find_similarity_components(
        documents(spark, texts_by_id.items())
    )
    assert_same_rows(components_df, brute_force_components(texts_by_id))


def test_counts_similarity_links_across_tiles_and_duplicates(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 3000)
    rng = Random(3)
    original = words(rng, 90)
    chain_words = words(rng, 400)
    texts = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 3]))
        for _ in range(120)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 5)]
    texts += rng.choices(texts, k=40) + [["short", "twin"], [], words(rng, 30)] * 2
    texts_by_id = assign_random_ids(rng, [*texts, words(rng, 30)]) | {1: None, 2: None}

    link_counts = Counter(
        doc_id
        for pair in find_similar_pairs(build_shingle_sets(texts_by_id))
        for doc_id in pair
    )
    expected = [
        (*row, link_counts[row[0]]) for row in brute_force_components(texts_by_id)
    ] + [(None, 1, None, 0)]
    rows = [*texts_by_id.items(), *list(texts_by_id.items())[:5], (None, "short twin")]
    assert len(set(link_counts.values())) > 20
    assert_same_rows(
        jaccard_join.count_similarity_links(documents(spark, rows)), expected
    )


def test_empty_input_returns_no_components_or_links(spark):
    assert jaccard_join.find_similarity_components(documents(spark, [])).isEmpty()
    assert jaccard_join.count_similarity_links(documents(spark, [])).isEmpty()
