"""Test the ragged-array and word helpers against pure-Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS
from tillroll.llm import tasks
from tillroll.llm.arrays import (
    lengths_to_offsets,
    gather_sums,
    occurrence_numbers,
    row_sums,
)
from tillroll.llm.words import TextBytes

ragged_lists = st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=12)


@settings(deadline=None, database=None)
@given(ragged_lists)
def test_ragged_array_helpers_match_reference(rows):
    values = np.array(sum(rows, []), int)
    offsets = lengths_to_offsets([len(row) for row in rows])
    lookup_table = np.arange(20.0).reshape(10, 2)
    assert row_sums(values, offsets).tolist() == list(map(sum, rows))
    assert gather_sums(lookup_table, values, offsets).tolist() == [
        lookup_table[r].sum(0).tolist() for r in rows
    ]
    prior_counts = [list(values[:i]).count(value) for i, value in enumerate(values)]
    assert occurrence_numbers(values).tolist() == prior_counts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab\0é \n", max_size=40), max_size=8
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    word_hashes = TextBytes(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert word_hashes.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), word_hashes.values.tolist(), strict=True))
    assert (
        len(pairs) == len(set(word_hashes.values)) == len({word for word, _ in pairs})
    )


def test_terms_and_tokens_split_on_punctuation():
    buffer = TextBytes(pa.array(["“Été”—no gap", "wow!! a-b"]))

    def decode_spans(spans) -> list[list[str]]:
        decoded = [
            buffer.raw[a:b].decode()
            for a, b in zip(spans.starts, spans.ends, strict=True)
        ]
        return [decoded[start:end] for start, end in pairwise(spans.bounds)]

    assert decode_spans(buffer.terms()) == [["Été", "no", "gap"], ["wow", "a", "b"]]
    assert decode_spans(buffer.tokens())[1] == ["wow", "!!", "a", "-", "b"]


def test_slices_respect_limits_without_splitting_rows():
    slices = tasks.iter_bounded_slices(
        np.array([4, 4, 4, 30, 0, 0, 0, 0]), max_size=8, max_rows=3
    )
    assert [(s.start, s.stop) for s in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


def test_sums_arrays_across_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_TASKS_PER_LANE", 2)

    def compute_histogram(batches):
        return sum(np.bincount(batch["id"], minlength=40_000) for batch in batches)

    df = spark.range(40_000, numPartitions=3).union(spark.range(2, numPartitions=3))
    total = tasks.sum_over_partitions(df, compute_histogram, (2, 20_000), np.int64)
    assert total.ravel().tolist() == [2, 2] + [1] * 39_998
