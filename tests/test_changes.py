"""Tests for diffing two versions of a table without shuffling unchanged rows."""

from tests.builders import NAN, create_df
from tests.comparison import assert_same_rows
from tillroll.operators import joins
from tillroll.plans import changes


def test_prefilter_prunes_most_unchanged_rows(spark, monkeypatch):
    candidate_counts = []

    def candidate_rows_spy(*args):
        candidates_df = joins.candidate_rows(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(changes, "candidate_rows", candidate_rows_spy)
    diff_df = changes.diff_rows(spark.range(5000), spark.range(50, 5050))
    expected = [(n, 1, 0) for n in range(50)] + [(n, 0, 1) for n in range(5000, 5050)]
    assert_same_rows(diff_df, expected)
    assert 100 <= sum(candidate_counts) < 600


def test_diff_is_exact_when_bitmap_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_BITMAP_WORDS", 1)
    diff_df = changes.diff_rows(spark.range(900), spark.range(400))
    assert_same_rows(diff_df, [(n, 1, 0) for n in range(400, 900)])


def test_diff_detects_swapped_column_values_and_ignores_sign_of_zero(spark):
    schema = {"hash": "double", "unit.price": "double"}
    before_df = create_df(spark, [(1.0, None), (0.0, NAN), (0.0, 2.0)], schema)
    after_df = create_df(
        spark, [(None, 1.0), (-0.0, NAN), (-0.0, 2.0), (0.0, 2.0)], schema
    )
    expected = [(1.0, None, 1, 0), (None, 1.0, 0, 1), (0.0, 2.0, 1, 2)]
    assert_same_rows(changes.diff_rows(before_df, after_df), expected)
