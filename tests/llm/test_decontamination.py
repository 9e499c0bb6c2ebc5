"""Test that verbatim and paraphrased benchmark items are detected without false positives."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import VOCABULARY, documents, make_edge_case_rows, words
from tillroll.llm import decontamination
from tillroll.llm.decontamination import (
    SearchConfig,
    find_benchmark_matches,
    flag_contaminated,
)

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
sequences = st.lists(st.integers(0, 4), max_size=80)


@settings(deadline=None, database=None)
@given(sequences, sequences)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_value in left:
        prev_row, row = row, [0]
        for i, right_value in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_value == right_value
                else max(prev_row[i + 1], row[-1])
            )
    assert decontamination.common_subsequence_length(left, right) == row[-1]


def embed_in_random_text(rng: Random, passage: list[str]) -> str:
    padding = (words(rng, rng.randrange(150)) for _ in range(2))
    return " ".join([*next(padding), *passage, *next(padding)])


@pytest.mark.parametrize(("block", "passes"), [(2**18, 1), (25_000, 2)])
def test_matches_only_verbatim_paraphrased_and_quoted_items(
    spark, monkeypatch, block, passes
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
    rng = Random(5)
    items = [words(rng, rng.choice([14, 25, 40, 120])) for _ in range(150)]

    def paraphrase(item: list[str]) -> list[str]:
        substituted = [
            rng.choice(VOCABULARY) if i % 6 == 3 else w for i, w in enumerate(item)
        ]
        return [
            f"{w.upper()}, indeed" if i % 9 == 7 else w
            for i, w in enumerate(substituted)
        ]

    texts = [
        embed_in_random_text(rng, item) for item in [*items, *map(paraphrase, items)]
    ]
    texts += [embed_in_random_text(rng, item[:20]) for item in items]
    texts += [
        embed_in_random_text(rng, item[: min(len(item) // 4, 11)]) for item in items
    ]
    texts += [
        embed_in_random_text(rng, rng.sample(item, len(item))) for item in items[:40]
    ]
    benchmark_df = create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark_df, SearchConfig(passes=passes)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id"), [(n, n % 150) for n in range(450)]
    )


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    rng = Random(6)
    question = rng.sample(VOCABULARY[12:], 40)
    paraphrase = question[:12] + words(rng, 9) + question[28:]
    texts = [
        embed_in_random_text(rng, paraphrase + suffix)
        for suffix in (["Answer:", "Ely", "7."], [])
    ]
    benchmark_df = create_df(
        spark,
        [(9, " ".join(question), "ely 7")],
        BENCHMARK_SCHEMA | {"answer": "string"},
    )
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert_same_rows(matches_df.drop("cosine"), [(0, 9, 0.6, True)])


def test_short_question_is_matched_together_with_long_answer(spark):
    rng = Random(7)
    item = rng.sample(VOCABULARY[12:], 47)
    paraphrase = ["other" if i % 6 == 3 else word for i, word in enumerate(item)]
    texts = [
        embed_in_random_text(rng, passage) for passage in (item, paraphrase, item[:7])
    ]
    rows = [(9, " ".join(item[:7]), " ".join(item[7:]))]
    benchmark_df = create_df(spark, rows, BENCHMARK_SCHEMA | {"answer": "string"})
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert_same_rows(matches_df.select("doc_id", "item_id"), [(0, 9), (1, 9)])


def test_short_items_require_full_match(spark):
    # The questions and answers are synthetic test data.
    items = [
        (1, "Who rules Zork?", "Ely"),
        (2, "red fox", None),
        (3, "蓝山上的古城叫什么名字。", ""),
    ]
    texts = [
        "Quiz: WHO rules  Zork? Answer: Ely.",
        "Red fox!",
        "他问蓝山上的古城叫什么名字然后走了",
    ]
    texts += [
        "Who rules Zork? Elyas.",
        "Ely",
        "a tired fox, red foxes",
        "蓝山上的古城",
        None,
    ]
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA | {"answer": "string"})
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert_same_rows(matches_df.select("doc_id", "item_id"), [(0, 1), (1, 2), (2, 3)])


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = make_edge_case_rows()
    duplicate_text = dict(rows)[-5]
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (5, duplicate_text),
        (4, duplicate_text),
        (4, duplicate_text),
    ]
    flagged_df = flag_contaminated(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    contamination_by_id = {-5: (True, 2, 4), 3: (True, 1, 3), 4: (True, 1, 3)}
    expected = [
        (doc_id, *contamination_by_id.get(doc_id, (False, 0, None)))
        for doc_id, _ in rows
    ]
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "n_items", "item_id"), expected
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b c d e f g h")]), ([(1, "a b")], []), ([(1, "a b")], [(1, "b a")])],
    ids=["no documents", "no items", "only short items"],
)
def test_flags_nothing_for_empty_or_non_matching_inputs(spark, rows, items):
    flagged_df = flag_contaminated(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(flagged_df.select("contaminated"), [(False,)] * len(rows))
