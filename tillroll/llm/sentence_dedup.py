"""Deduplicate passages across the corpus at the sentence level.

A sliding span of sentences is hashed in every document. The hashes are joined across the corpus,
and all but the first occurrence of each span are removed. Finding duplicates shuffles only hashes
and offsets. Skewed keys, such as a span in a third of all documents, are counted by partial
aggregation, and adaptive query execution splits their join with the materialized first occurrences.

A long passage may start and end mid-sentence, so a sliding window of words is hashed too. Its seed
(minimizer) is the minimum hash of its subwindows, and adjacent windows with the same seed form a
block. Equal windows have equal seeds, so whole blocks are compared first, and individual windows
only where blocks share a seed but differ. This finds every duplicate window without shuffling one
row per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    struct,
    when,
)

from tillroll.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    flatten_list_array,
    mix64,
    occurrence_numbers,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from tillroll.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    unique_column_name,
    filter_by_ids,
)
from tillroll.llm.tasks import iter_text_slices
from tillroll.llm.words import Hashes, TextBytes, HashedWords
from tillroll.schemas import quoted
from tillroll.scratch import ScratchSpace, materialize_to_storage

_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_CLOSING_PUNCTUATION = np.frombuffer(b"\"')]", np.uint8)
_SPAN_SCHEMA = "doc_id long, span long, check int, start int, end int, echo boolean"
_WINDOW_SCHEMA = "doc_id long, span long, seed long, start int, end int, echo boolean"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a run of sentences or words is too long to repeat by chance.

    A run qualifies with at least ``sentences`` sentences and ``min_words`` words. Long sentences
    are sufficient evidence, so a run of ``ample_words`` words qualifies with fewer sentences. A
    passage of ``passage_words`` words qualifies regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30
    passage_words: int = 51

    def shortest_runs(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the exclusive end of the shortest qualifying run starting at each sentence.

        The end exceeds the number of sentences if no run qualifies.
        """
        offsets = lengths_to_offsets(word_counts)
        min_ends = np.searchsorted(offsets, offsets[:-1] + self.min_words)
        ample_ends = np.searchsorted(offsets, offsets[:-1] + self.ample_words)
        return np.minimum(
            np.maximum(min_ends, np.arange(len(word_counts)) + self.sentences),
            ample_ends,
        )


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return the duplicate ``spans`` of each affected ``doc_id`` as UTF-8 byte ranges.

    Ranges may overlap. The first occurrence is the one with the lowest ``doc_id``, then the lowest
    offset. Ids must be unique; rows with a null id are dropped.
    """
    docs = select_id_and_text(docs).dropna(subset="doc_id")
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicate_runs = _find_duplicate_occurrences(
            scratch.keep(_hash_spans(docs, rule)), ["span", "check"], scratch
        )
        duplicates = duplicate_runs.union(
            _find_repeated_passages(docs, rule.passage_words, scratch)
        )
        sorted_spans = array_sort(collect_list(struct("start", "end")))
        return materialize_to_storage(
            duplicates.groupBy("doc_id").agg(sorted_spans.alias("spans"))
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule(), spans_column: str = "removed_spans"
) -> DataFrame:
    """Remove duplicate passages from ``text`` and list the removed spans in ``spans_column``.

    A sentence is removed if it is part of a run that satisfies ``rule`` and has an earlier
    occurrence, in the same document or one with a lower id. Sentences end at a newline, or at a
    word ending in a full stop, question mark or exclamation mark; other whitespace between words
    is ignored. A word is also removed if it is part of a passage of ``rule.passage_words`` words
    with an earlier occurrence, in which case the rest of its sentence is kept. Each removed span
    has a zero-based ``start`` and ``end`` in code points of the original text, and includes
    trailing whitespace.

    Null texts, empty texts and rows with a null id are unchanged. Rows that share an id are
    deduplicated, keeping the maximum text. An existing ``spans_column`` is overwritten, all other
    columns pass through, and empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    temp_column = unique_column_name(docs, f"{spans_column}_found")
    spans = find_repeated_spans(docs, rule).withColumnRenamed("spans", temp_column)
    has_duplicates = col(temp_column).isNotNull()
    cleaned = when(
        has_duplicates,
        _cut(when(has_duplicates, col("text").cast("string")), col(temp_column)),
    )
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return (
        docs.join(spans, "doc_id", "left")
        .select(*map(quoted, docs.columns), cleaned.alias(temp_column))
        .withColumn("text", coalesce(col(temp_column)["text"], "text"))
        .withColumn(spans_column, coalesce(col(temp_column)["removed"], empty_spans))
        .drop(temp_column)
    )


def _find_duplicate_occurrences(
    spans: DataFrame, keys: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Locate spans that also occur earlier in the same document or in one with a lower id."""
    distinct_per_doc = spans.filter(~col("echo"))
    first_occurrences = scratch.keep(
        distinct_per_doc.groupBy(*keys)
        .agg(F.min("doc_id").alias("first_doc"), count("*").alias("documents"))
        .filter(col("documents") > 1)
    )
    duplicates = distinct_per_doc.join(first_occurrences, keys).filter(
        col("doc_id") > col("first_doc")
    )
    return (
        duplicates.select(*spans.columns)
        .union(spans.filter("echo"))
        .select("doc_id", "start", "end")
    )


def _find_repeated_passages(
    docs: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return byte ranges covering exactly the ``width``-word windows that occurred earlier."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            windows = _WordWindows(batch, width)
            yield from (windows.blocks(), windows.echoes())

    def expand_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _WordWindows(batch, width).of_blocks(batch["starts"])
            for batch in iter_text_slices(batches)
        )

    keys = ["span", "seed"]
    spans = scratch.keep(docs.mapInArrow(extract_blocks, _WINDOW_SCHEMA))
    blocks = spans.filter(~col("echo"))
    intra_doc_duplicates = spans.filter("echo")
    has_multiple_docs, has_multiple_hashes = (
        F.min(name) != F.max(name) for name in ("doc_id", "span")
    )
    seed_stats = blocks.groupBy("seed").agg(
        has_multiple_docs.alias("shared"), has_multiple_hashes.alias("varied")
    )
    blocks = scratch.keep(
        blocks.join(scratch.keep(seed_stats.filter("shared")), "seed")
    )
    candidate_blocks = scratch.keep(
        blocks.filter("varied")
        .groupBy(*keys)
        .agg(F.min(struct("doc_id", "start")).alias("first"))
        .select("first.*")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"))
    )
    candidate_docs = filter_by_ids(docs, candidate_blocks).join(
        candidate_blocks, "doc_id"
    )
    windows = scratch.keep(candidate_docs.mapInArrow(expand_blocks, _WINDOW_SCHEMA))
    duplicates = _find_duplicate_occurrences(blocks, keys, scratch).union(
        _find_duplicate_occurrences(windows, keys, scratch)
    )
    return duplicates.union(intra_doc_duplicates.select(*duplicates.columns))


class _WordWindows:
    """Sliding windows of ``width`` words over a batch of documents, grouped into blocks by seed."""

    def __init__(self, rows: pa.RecordBatch, width: int) -> None:
        buffer = TextBytes(rows["text"])
        words = buffer.words()
        windows = words.windows(width)
        first_words = words.window_starts(width)
        self.ids = rows["doc_id"]
        self.hashes = windows.values
        self.text = offsets_to_row_indices(windows.bounds)
        word_offsets = np.append(words.starts, len(buffer.data))
        doc_offsets = buffer.bounds[self.text]
        self.starts = word_offsets[first_words] - doc_offsets
        self.ends = (
            np.minimum(
                word_offsets[first_words + width], buffer.bounds[self.text + 1] - 1
            )
            - doc_offsets
        )
        self.echo = occurrence_numbers(windows.per_text()) > 0

        # Shorter seeds give fewer blocks but more chance matches. The result is the same.
        seed_words = 1 + 2 * width // 5
        subwindows = words.windows(seed_words)
        n_subwindows = width - seed_words + 1
        min_hashes = subwindows.values.copy()
        for shift in range(1, n_subwindows):
            np.minimum(
                min_hashes[:-shift], subwindows.values[shift:], out=min_hashes[:-shift]
            )
        self.seeds = min_hashes[subwindows.window_starts(n_subwindows)]
        self.bounds = self._runs_of(self.seeds)

    def blocks(self) -> pa.RecordBatch:
        """Return one row per block, with a hash of all its words."""
        hashes = Hashes(self.hashes, self.bounds).folded()
        return self._rows(self.bounds[:-1], self.bounds[1:] - 1, hashes)

    def echoes(self) -> pa.RecordBatch:
        """Return the runs of windows that also occur earlier in the same document."""
        bounds = self._runs_of(self.echo)
        duplicate_runs = np.flatnonzero(self.echo[bounds[:-1]])
        first_idx = bounds[duplicate_runs]
        last_idx = bounds[duplicate_runs + 1] - 1
        return self._rows(first_idx, last_idx, self.hashes[first_idx], echo=True)

    def of_blocks(self, starts: pa.ListArray) -> pa.RecordBatch:
        """Return the windows of the blocks starting at the given byte offsets in each text.

        Intra-document duplicates are excluded.
        """
        byte_offsets, bounds = flatten_list_array(starts)
        block_keys = (self.text << 32 | self.starts)[self.bounds[:-1]]
        is_requested = np.zeros(len(block_keys), bool)
        is_requested[
            np.searchsorted(
                block_keys, offsets_to_row_indices(bounds) << 32 | byte_offsets
            )
        ] = True
        window_idx = np.flatnonzero(
            is_requested[offsets_to_row_indices(self.bounds)] & ~self.echo
        )
        return self._rows(window_idx, window_idx, self.hashes[window_idx])

    def _runs_of(self, values: np.ndarray) -> np.ndarray:
        return np.append(
            np.flatnonzero(run_start_mask(values) | run_start_mask(self.text)),
            len(values),
        )

    def _rows(
        self,
        first_idx: np.ndarray,
        last_idx: np.ndarray,
        hashes: np.ndarray,
        echo: bool = False,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": self.ids.take(self.text[first_idx]),
                "span": hashes.view(np.int64),
                "seed": self.seeds[first_idx].view(np.int64),
                "start": self.starts[first_idx].astype(np.int32),
                "end": self.ends[last_idx].astype(np.int32),
                "echo": np.full(len(first_idx), echo),
            }
        )


def _split_sentences(texts: pa.Array) -> tuple[HashedWords, np.ndarray]:
    """Return hashed sentences and their word counts. Byte ranges include trailing whitespace."""
    buffer = TextBytes(texts)
    words = buffer.words()
    last_bytes = buffer.data[words.ends - 1]
    last_bytes = np.where(
        np.isin(last_bytes, _CLOSING_PUNCTUATION),
        buffer.data[words.ends - 2],
        last_bytes,
    )
    is_sentence_start = np.append(True, np.isin(last_bytes, _SENTENCE_TERMINATORS))
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(buffer.data == ord("\n")))
    ] = True
    sentence_bounds = np.flatnonzero(is_sentence_start)
    doc_bounds = np.searchsorted(sentence_bounds, words.bounds)
    doc_idx = offsets_to_row_indices(doc_bounds)
    byte_offsets = np.append(words.starts, len(buffer.data))[sentence_bounds]
    starts = byte_offsets[:-1]
    ends = np.minimum(byte_offsets[1:], buffer.bounds[doc_idx + 1] - 1)
    hashes = Hashes(words.values, sentence_bounds).folded()
    doc_offsets = buffer.bounds[doc_idx]
    return HashedWords(
        hashes, doc_bounds, starts - doc_offsets, ends - doc_offsets
    ), np.diff(sentence_bounds)


def _find_minimal_runs(
    word_counts: np.ndarray, doc_idx: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest qualifying run starting at, and the shortest ending at, each sentence.

    Returns the first and last sentence index of each run. Together, these runs cover every
    sentence of any longer run that satisfies the rule.
    """
    n_sentences = len(word_counts)
    sentence_idx = np.arange(n_sentences)
    first_idx = np.concatenate(
        (sentence_idx, n_sentences - rule.shortest_runs(word_counts[::-1])[::-1])
    )
    last_idx = np.concatenate((rule.shortest_runs(word_counts) - 1, sentence_idx))
    keys = np.sort(
        (first_idx * n_sentences + last_idx)[
            (first_idx >= 0) & (last_idx < n_sentences)
        ]
    )
    first_idx, last_idx = np.divmod(keys[run_start_mask(keys)], max(n_sentences, 1))
    in_same_doc = doc_idx[first_idx] == doc_idx[last_idx]
    return first_idx[in_same_doc], last_idx[in_same_doc]


def _hash_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return every span with its 96-bit hash. ``echo`` flags intra-document duplicates."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            sentences, word_counts = _split_sentences(batch["text"])
            doc_idx = offsets_to_row_indices(sentences.bounds)
            first_idx, last_idx = _find_minimal_runs(word_counts, doc_idx, rule)
            run_lengths = last_idx - first_idx + 1
            runs = Hashes(
                sentences.values[concat_ranges(first_idx, run_lengths)],
                lengths_to_offsets(run_lengths),
            )
            hashes = runs.folded()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx[first_idx]),
                    "span": hashes.view(np.int64),
                    "check": Hashes(runs.values * HASH_MULTIPLIER, runs.bounds)
                    .folded()
                    .astype(np.int32),
                    "start": sentences.starts[first_idx].astype(np.int32),
                    "end": sentences.ends[last_idx].astype(np.int32),
                    "echo": occurrence_numbers(hashes + mix64(doc_idx[first_idx])) > 0,
                }
            )

    return docs.mapInArrow(hash_partition, _SPAN_SCHEMA)


def _cut(text: Column, spans: Column) -> Column:
    """Remove sorted byte spans, returning the new ``text`` and ``removed`` code point ranges."""
    span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    result_type = pa.struct([("text", pa.string()), ("removed", pa.list_(span_type))])

    def remove_spans(raw: bytes, spans: pa.StructArray) -> dict:
        starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
        ends = np.maximum.accumulate(ends)
        is_range_start = np.append(True, starts[1:] > ends[:-1])
        byte_offsets = (
            np.column_stack((starts[is_range_start], ends[np.roll(is_range_start, -1)]))
            .ravel()
            .tolist()
        )
        segments = [
            raw[a:b].decode()
            for a, b in zip([0, *byte_offsets], [*byte_offsets, None], strict=True)
        ]
        removed_ranges = np.cumsum([len(segment) for segment in segments[:-1]]).reshape(
            -1, 2
        )
        return {
            "text": "".join(segments[::2]),
            "removed": list(map(tuple, removed_ranges.tolist())),
        }

    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), span_lists, strict=True)
        results = [
            remove_spans(raw.as_py(), doc_spans.values) if doc_spans.is_valid else None
            for raw, doc_spans in rows
        ]
        return pa.array(results, result_type)

    return arrow_udf(
        remove_spans_batch, "text string, removed array<struct<start: int, end: int>>"
    )(text, spans)
