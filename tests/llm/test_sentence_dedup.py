"""Tests for sentence deduplication against a brute-force scan of all spans in corpus order."""

from random import Random

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_sentences, words
from tillroll.llm.sentence_dedup import SpanRule, remove_repeated_sentences


def brute_force_deduplicate(corpus: list[list[str]], rule: SpanRule) -> list[str]:
    seen, texts = set(), []
    for sentences in corpus:
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                word_count = len(" ".join(span).split())
                is_long = len(span) >= rule.sentences and word_count >= rule.min_words
                if span in seen and (is_long or word_count >= rule.ample_words):
                    removed.update(range(start, end))
                seen.add(span)
        texts.append(
            "".join(f"{s} " for i, s in enumerate(sentences) if i not in removed)
        )
    return texts


def test_removes_only_sentences_in_duplicate_spans(spark, as_on_a_cluster):
    rng = Random(3)
    pool = [
        " ".join(words(rng, rng.choice([1, 2, 5, 9, 14, 33]))) + "." for _ in range(40)
    ]

    def sample_span() -> list[str]:
        start = rng.randrange(len(pool))
        return pool[start : start + rng.randrange(1, 6)] * rng.choice([1, 1, 1, 4])

    corpus = [
        [*sample_span(), generate_sentences(rng, 1), *sample_span()] for _ in range(60)
    ]
    rows = [
        (doc_id, "".join(f"{s} " for s in doc)) for doc_id, doc in enumerate(corpus)
    ]
    expected = brute_force_deduplicate(corpus, SpanRule())
    assert (
        10 < sum(row[1] != text for row, text in zip(rows, expected, strict=True)) < 55
    )
    deduped_df = remove_repeated_sentences(documents(spark, reversed(rows)))
    assert_same_rows(deduped_df.select("doc_id", "text"), enumerate(expected))


def test_removes_long_duplicate_passages_regardless_of_sentence_boundaries(
    spark, as_on_a_cluster
):
    rng, rows, expected = Random(4), [], []
    for doc_id in range(300):
        source = generate_sentences(rng, 40).split() if doc_id % 5 else words(rng, 200)
        length = 51 + doc_id % 30
        start = rng.randrange(len(source) - length)
        prefix = "".join(f"a{doc_id}x{i} " for i in range(rng.randrange(1, 40)))
        suffix = "".join(f"z{doc_id}x{i} " for i in range(rng.randrange(1, 40)))
        text_with_duplicate = (
            f"{prefix}{' '.join(source[start : start + length])} {suffix}"
        )
        rows += [(doc_id, " ".join(source)), (1000 + doc_id, text_with_duplicate)]
        expected += [rows[-2], (1000 + doc_id, prefix + suffix)]
    deduped_df = remove_repeated_sentences(documents(spark, rows))
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_removes_only_duplicate_passages_from_unpunctuated_text(spark, as_on_a_cluster):
    rng = Random(5)
    pool = [f"{word}é" for word in words(rng, 1500)]

    def sample_span() -> list[str]:
        start = rng.randrange(len(pool))
        length = rng.choice([1, 7, 30, 50, 51, 52, 120])
        return pool[start : start + length] * rng.choice([1, 1, 2, 1 + 70 // length])

    corpus = [
        [*sample_span(), *sample_span(), f"own{i}", *sample_span()] for i in range(150)
    ]
    seen, expected = set(), []
    for doc in corpus:
        removed = set()
        for offset in range(len(doc) - 50):
            if (passage := tuple(doc[offset : offset + 51])) in seen:
                removed.update(range(offset, offset + 51))
            seen.add(passage)
        expected.append(
            "".join(f"{word} " for i, word in enumerate(doc) if i not in removed)
        )
    rows = [
        (doc_id, "".join(f"{word} " for word in doc))
        for doc_id, doc in enumerate(corpus)
    ]
    deduped_df = remove_repeated_sentences(documents(spark, reversed(rows)))
    assert_same_rows(deduped_df.select("doc_id", "text"), enumerate(expected))


def test_spans_use_code_point_offsets_and_other_rows_and_columns_are_preserved(spark):
    passage = "Où est-il? Dit “moi” (vite!) Fin"
    duplicates = [
        (50, passage),
        (51, f"Été.\n{passage.replace(' ', '  ')}\n\nSuite."),
        (None, passage),
    ]
    docs = documents(spark, make_edge_case_rows() + duplicates)
    deduped_df = remove_repeated_sentences(docs, SpanRule(sentences=3, min_words=6))
    assert deduped_df.columns == [*docs.columns, "removed_spans"]

    rows = deduped_df.collect()
    changed = [
        (row.doc_id, row.text, row.removed_spans) for row in rows if row.removed_spans
    ]
    assert changed == [(51, "Été.\nSuite.", [(5, 44)])]
    dropped_row = min(row for row in make_edge_case_rows() if row[0] == 2**62)
    unchanged = set(make_edge_case_rows() + duplicates) - {dropped_row, duplicates[1]}
    assert_same_rows((row[:2] for row in rows if not row.removed_spans), unchanged)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_sentences(documents(spark, [])).isEmpty()
