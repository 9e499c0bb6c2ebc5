"""Detect documents that contain verbatim or paraphrased benchmark items.

Documents and items are split into passages, represented as L2-normalized TF-IDF vectors of word
unigrams and bigrams. A randomized SVD of all passages defines a latent space (Halko, Martinsson and
Tropp, 2011; the final step uses the Nystrom method to avoid another pass). Passages with high
cosine similarity to an item in that space are candidates. A candidate is verified by the longest
common subsequence (LCS) of words, by the item's answer if the text is paraphrased, or by a long
shared n-gram. Short questions are searched together with their answers, and also by exact match.

The benchmark is the query set and is sent to the tasks in blocks of bounded size. For each block
the corpus is scanned but never shuffled, so a hot source or passage cannot cause data skew.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import (
    lengths_to_offsets,
    hash_to_buckets,
    gather_sums,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tillroll.llm.corpus import select_id_and_text, exclude_ids
from tillroll.llm.tasks import sum_over_partitions, iter_text_slices
from tillroll.llm.words import Hashes, TextBytes, extract_normalized_terms
from tillroll.scratch import materialize_to_storage

PASSAGE_WORDS = 16
# Items are searched in blocks of about this many characters, each with its own latent space.
BLOCK_CHARACTERS = 2**18

_TERM_BITS = 19
_OVERSAMPLING = 8
_TRAILING_WORDS = 3
# Maximum bytes between a short question and its answer, allowing for a label or other choices.
_MAX_ANSWER_GAP = 256
_SLICE_BYTES = 2**18
# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = tuple(
    "CJK HIRAGANA KATAKANA FULLWIDTH HALFWIDTH THAI LAO KHMER MYANMAR TIBET".split()
)
_MATCH_ARROW_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("cosine", pa.float64()),
        ("lcs_share", pa.float64()),
        ("answer_found", pa.bool_()),
    ]
)
_MATCH_SCHEMA = (
    "doc_id long, item_id long, cosine double, lcs_share double, answer_found boolean"
)


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the contamination search.

    ``rank`` and ``passes`` control the SVD; each pass after the first is a power iteration. A
    candidate scoring at least ``min_cosine`` is a match if its context contains ``copied_share`` of
    the item's words in order, ``reworded_share`` of them plus the answer, or ``quoted_words``
    consecutive words. Items with fewer than ``min_item_words`` words have their answer appended. If
    still too short, they require an exact match, because partial matches occur by chance.
    """

    rank: int = 128
    passes: int = 1
    min_cosine: float = 0.2
    copied_share: float = 0.7
    reworded_share: float = 0.5
    quoted_words: int = 13
    min_item_words: int = 8
    seed: int = 0


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return verified matches between documents and benchmark items.

    Output columns are ``doc_id``, ``item_id``, ``cosine``, ``lcs_share`` and ``answer_found``.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. A missing or
    empty answer falls back to the item's last three words. Case and punctuation are ignored.
    An exact match of a short item has a cosine of 1.

    Null and empty texts never match. Rows with null or duplicate ids, in either table, are
    searched normally. Extra columns are ignored, and the result is empty if either table is empty.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        col("text").cast("string"),
        answer.cast("string").alias("answer"),
    )
    total_chars = (
        items.agg(F.sum(F.length(concat_ws(" ", "text", "answer")))).first()[0] or 0
    )
    num_blocks = -(-total_chars // BLOCK_CHARACTERS)
    match_dfs = [spark.createDataFrame([], _MATCH_SCHEMA)]
    if num_blocks:
        idf, num_passages = _compute_idf(
            docs.select("text").union(items.select("text"))
        )
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        index = _BenchmarkIndex(
            block_items.dropna(subset="text").distinct().toArrow(), idf, config
        )
        if len(index.window_items):
            index.fit(docs.select("text"), num_passages)
        if index.item_ids:
            match_dfs.append(_search_index(docs, index))
    return reduce(DataFrame.union, match_dfs[1:] or match_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and best match.

    Rows with the same id get the same result. Rows with a null id cannot be joined to their
    matches and are never flagged.
    """
    match_columns = ["item_id", "cosine", "lcs_share", "answer_found"]
    best_match = min_by(
        struct(*match_columns), struct(-col("lcs_share"), "item_id")
    ).alias("best")
    matches = find_benchmark_matches(docs, benchmark, config)
    match_summary = matches.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"), best_match
    )
    return (
        select_id_and_text(docs)
        .join(match_summary, "doc_id", "left")
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    return exclude_ids(docs, find_benchmark_matches(docs, benchmark, config))


def common_subsequence_length(first: list[int], second: list[int]) -> int:
    """Return the longest common subsequence length, using Hyyro's bit-parallel method (2004)."""
    position_masks: dict[int, int] = {}
    for pos, value in enumerate(first):
        position_masks[value] = position_masks.get(value, 0) | 1 << pos
    unmatched = full_mask = (1 << len(first)) - 1
    for value in second:
        if matched := unmatched & position_masks.get(value, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


@dataclass(frozen=True)
class _Passages:
    """Passages, each with its source ``text`` index, start word offset and distinct hashed terms."""

    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(cls, words: Hashes, length: int) -> "_Passages":
        """Split texts into passages of up to ``length`` words, with stride ``PASSAGE_WORDS``."""
        extra_passages = -(np.minimum(length - words.counts, 0) // PASSAGE_WORDS)
        counts = np.where(words.counts > 0, extra_passages + 1, 0)
        text_indices = offsets_to_row_indices(lengths_to_offsets(counts))
        starts = concat_ranges(0, counts) * PASSAGE_WORDS
        sizes = np.minimum(words.counts[text_indices] - starts, length)[:, None]
        padded = np.append(words.values, np.zeros(length + 1, np.uint64))
        term_matrix = np.empty((len(text_indices), 2 * length), np.int32)
        for ngram_index, hashes in enumerate(
            (padded, padded[:-1] * np.uint64(3) + padded[1:])
        ):
            terms = hash_to_buckets(hashes, _TERM_BITS).astype(np.int32)
            rows = sliding_window_view(terms, length)[
                words.bounds[text_indices] + starts
            ]
            rows[np.arange(length) + ngram_index >= sizes] = -1
            term_matrix[:, ngram_index * length : (ngram_index + 1) * length] = rows
        term_matrix.sort(axis=1)
        distinct = term_matrix >= 0
        distinct[:, 1:] &= term_matrix[:, 1:] != term_matrix[:, :-1]
        return cls(
            text_indices,
            starts,
            term_matrix[distinct],
            lengths_to_offsets(np.count_nonzero(distinct, axis=1)),
        )


class _TfidfVectors:
    """Sparse matrix of L2-normalized TF-IDF passage vectors, restricted to the items' terms.

    Other terms do not affect the dot product with an item, but still count towards a row's norm.
    """

    def __init__(
        self, passages: _Passages, idf: np.ndarray, columns: np.ndarray
    ) -> None:
        column_indices = columns.take(passages.terms)
        in_vocab = column_indices >= 0
        self.picks = column_indices[in_vocab]
        self.bounds = lengths_to_offsets(row_sums(in_vocab, passages.bounds))
        self.scale = (
            row_sums(idf.take(passages.terms) ** 2, passages.bounds)[:, None] ** -0.5
        )

    def times(self, weighted: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix whose rows are already IDF-weighted."""
        return gather_sums(weighted, self.picks, self.bounds) * self.scale

    def add_gram_product(self, weighted: np.ndarray, total: np.ndarray) -> None:
        """Add the product of this matrix's transpose and ``self.times(weighted)`` to ``total``.

        The caller must still apply the IDF weights to ``total``.
        """
        keys = np.sort(
            self.picks.astype(np.int64) << 32 | offsets_to_row_indices(self.bounds)
        )
        columns, counts = np.unique(keys >> 32, return_counts=True)
        rows = keys & (2**32 - 1)
        total[columns] += gather_sums(
            self.times(weighted) * self.scale, rows, lengths_to_offsets(counts)
        )


class _ShortItemMatcher:
    """Exact matcher for short items. If an item has an answer, it must appear nearby."""

    def __init__(self, items: pa.Table, item_indices: np.ndarray) -> None:
        texts, answers = (
            [
                _exact_match_pattern(text)
                for text in _normalize_texts(
                    items[name].combine_chunks().take(item_indices)
                )
            ]
            for name in ("text", "answer")
        )
        self.wanted: dict[bytes, list[tuple[int, bytes]]] = {}
        for item, text, answer in zip(
            item_indices.tolist(), texts, answers, strict=True
        ):
            self.wanted.setdefault(text, []).append((item, answer))
        buffer = TextBytes(pa.array(self.wanted, pa.binary()))
        starts = buffer.bounds[:-1]
        self.lengths = np.diff(buffer.bounds) - 1
        self.head = min(8, self.lengths.min())
        self.heads = buffer.hash(starts, starts + self.head)
        self.hashes = buffer.hash(starts, starts + self.lengths)

    def copies(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield ``(row, item)`` for each exact match, prefiltering positions by prefix hash."""
        buffer = TextBytes(_normalize_texts(texts))
        positions = np.arange(len(buffer.data))
        prefix_hashes = buffer.hash(positions, positions + self.head)
        is_candidate = np.isin(
            hash_to_buckets(prefix_hashes, _TERM_BITS),
            hash_to_buckets(self.heads, _TERM_BITS),
            kind="table",
        )
        positions = positions[is_candidate]
        prefix_hashes = prefix_hashes[is_candidate]
        for length in np.unique(self.lengths):
            length_mask = self.lengths == length
            starts = positions[
                np.isin(prefix_hashes, self.heads[length_mask])
                & (positions + length < len(buffer.data))
            ]
            starts = starts[
                np.isin(buffer.hash(starts, starts + length), self.hashes[length_mask])
            ]
            rows = np.searchsorted(buffer.bounds, starts, "right") - 1
            for start, row in zip(starts.tolist(), rows.tolist(), strict=True):
                for item, answer in self.wanted.get(
                    buffer.raw[start : start + length], ()
                ):
                    margin, (row_start, row_end) = (
                        _MAX_ANSWER_GAP + len(answer),
                        buffer.bounds[row : row + 2],
                    )
                    context = slice(
                        max(start - margin, row_start),
                        min(start + length + margin, row_end),
                    )
                    if answer in buffer.raw[context]:
                        yield row, item


class _BenchmarkIndex:
    """Search index that embeds the overlapping windows of a block of items in a latent space."""

    def __init__(self, items: pa.Table, idf: np.ndarray, config: SearchConfig) -> None:
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        lengths = extract_normalized_terms(items["text"].combine_chunks()).counts
        items, lengths = items.filter(lengths > 0), lengths[lengths > 0]
        self.item_ids = items["item_id"].to_pylist()
        self.idf = idf
        self.search = config
        texts, answers = (items[name].combine_chunks() for name in ("text", "answer"))
        self.answers = extract_normalized_terms(answers)
        self.is_short = lengths < config.min_item_words
        with_answers = pc.binary_join_element_wise(
            texts, answers, pa.scalar(" ", texts.type)
        )
        with_answers = pc.if_else(
            lengths + self.answers.counts >= config.min_item_words, with_answers, None
        )
        self.words = extract_normalized_terms(
            pc.if_else(self.is_short, with_answers, texts)
        )
        short_indices = np.flatnonzero(self.is_short)
        self.short_items = (
            _ShortItemMatcher(items, short_indices) if len(short_indices) else None
        )
        self.windows = _Passages.cut(self.words, 2 * PASSAGE_WORDS)
        self.window_items = self.windows.text
        self.terms = np.unique(self.windows.terms)
        self.columns = np.full(len(idf), -1, np.int32)
        self.columns[self.terms] = np.arange(len(self.terms))
        self.basis = self.queries = np.empty((0, 0), np.float32)

    def fit(self, texts: DataFrame, num_passages: int) -> None:
        """Compute the top right singular vectors of the combined corpus passages and item windows.

        The few item windows get the same total weight as the corpus, which would otherwise dominate.
        """
        config = self.search
        weights = self.idf[self.terms, None]
        windows = _TfidfVectors(self.windows, self.idf, self.columns)
        shape = len(self.terms), config.rank + _OVERSAMPLING
        product = np.random.default_rng(config.seed).standard_normal(shape)
        for _ in range(config.passes):
            probes = np.linalg.qr(product).Q
            weighted = (probes * weights).astype(np.float32)
            item_product = np.zeros(probes.shape)
            windows.add_gram_product(weighted, item_product)
            corpus_product = _gram_product(texts, self.idf, self.columns, weighted)
            product = weights * (
                corpus_product / num_passages + item_product / len(self.window_items)
            )
        shift = 1e-4 * np.linalg.norm(product, 2)
        product += shift * probes
        factor = np.linalg.cholesky((probes.T @ product + product.T @ probes) / 2)
        vectors = np.linalg.svd(
            np.linalg.solve(factor, product.T).T, full_matrices=False
        ).U
        self.basis = (vectors[:, : config.rank] * weights).astype(np.float32)
        # Passages are not renormalized after projection, so one with a small latent component does
        # not score highly. With this scaling, a dot product estimates the original vectors' cosine.
        latent = windows.times(self.basis)
        self.queries = (
            latent / np.maximum((latent**2).sum(1, keepdims=True), 1e-9)
        ).T.copy()

    def matches(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match for each (row, item) pair."""
        best_matches = self._confirmed(rows["text"]) if len(self.window_items) else {}
        if self.short_items:
            best_matches |= dict.fromkeys(
                self.short_items.copies(rows["text"]), (1.0, True, 1.0)
            )
        records = [
            (
                rows["doc_id"][row].as_py(),
                self.item_ids[item],
                cosine,
                lcs_share,
                answer_found,
            )
            for (row, item), (lcs_share, answer_found, cosine) in best_matches.items()
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_MATCH_ARROW_SCHEMA))
        )

    def _confirmed(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[float, bool, float]]:
        """Return the best verified candidate for each (row, item) pair."""
        words = extract_normalized_terms(texts)
        passages = _Passages.cut(words, PASSAGE_WORDS)
        cosines = (
            _TfidfVectors(passages, self.idf, self.columns).times(self.basis)
            @ self.queries
        )
        best_matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for flat_index in np.flatnonzero(cosines >= self.search.min_cosine):
            passage, window = divmod(flat_index, cosines.shape[1])
            row = passages.text[passage]
            item = self.window_items[window]
            text = words.values[words.bounds[row] : words.bounds[row + 1]]
            item_start = passages.start[passage] - self.windows.start[window]
            if result := self._confirm(text, item_start, item):
                scores = (*result, min(float(cosines[passage, window]), 1.0))
                best_matches[row, item] = max(
                    scores, best_matches.get((row, item), scores)
                )
        return best_matches

    def _confirm(
        self, text: np.ndarray, item_start: int, item: int
    ) -> tuple[float, bool] | None:
        """Verify a candidate around the item's estimated start, with a margin for insertions."""
        item_words, answer = (
            hashes.values[hashes.bounds[item] : hashes.bounds[item + 1]]
            for hashes in (self.words, self.answers)
        )
        margin = len(item_words) // 2 + PASSAGE_WORDS + len(answer)
        context = text[
            max(item_start - margin - PASSAGE_WORDS, 0) : item_start
            + len(item_words)
            + margin
        ]
        lcs_share = common_subsequence_length(
            item_words.tolist(), context.tolist()
        ) / len(item_words)
        answer = answer if len(answer) else item_words[-_TRAILING_WORDS:]
        answer_found = _has_common_ngram(answer, context, len(answer))
        # A short item's answer is already included in its LCS share and must not count twice.
        has_answer_evidence = answer_found and not self.is_short[item]
        threshold = (
            self.search.reworded_share
            if has_answer_evidence
            else self.search.copied_share
        )
        if lcs_share >= threshold or _has_common_ngram(
            item_words, context, self.search.quoted_words
        ):
            return lcs_share, answer_found
        return None


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Return each text's lowercased terms as bytes, separated and surrounded by single spaces."""
    buffer = TextBytes(pc.utf8_lower(texts))
    terms = buffer.terms()
    sizes = terms.ends - terms.starts + 1
    data = buffer.data[concat_ranges(terms.starts, sizes)]
    offsets = lengths_to_offsets(sizes)
    data[offsets[1:] - 1] = ord(" ")
    return pa.array(
        [b" " + row.tobytes() for row in np.split(data, offsets[terms.bounds[1:-1]])]
    )


def _exact_match_pattern(normalized: pa.BinaryScalar) -> bytes:
    """Build the exact-match byte pattern. In unspaced scripts, a match may start or end mid-term."""
    terms = normalized.as_py().decode().split(" ")[1:-1]
    if not terms:
        return b""
    prefix, suffix = (
        (
            ""
            if any(
                unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)
                for char in term
            )
            else " "
        )
        for term in (terms[0], terms[-1])
    )
    return f"{prefix}{' '.join(terms)}{suffix}".encode()


def _has_common_ngram(first: np.ndarray, second: np.ndarray, length: int) -> bool:
    """Return whether the two sequences share an n-gram of ``length`` words."""
    ngrams = Hashes(
        np.append(first, second), lengths_to_offsets([len(first), len(second)])
    ).windows(length)
    first_ngrams, second_ngrams = np.split(ngrams.values, ngrams.bounds[1:2])
    return not set(first_ngrams.tolist()).isdisjoint(second_ngrams.tolist())


def _compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of each hashed term over all passages, and the passage count."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2**_TERM_BITS + 1, np.int64)
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            passages = _Passages.cut(
                extract_normalized_terms(batch["text"]), PASSAGE_WORDS
            )
            np.add.at(counts, passages.terms, 1)
            counts[-1] += len(passages.text)
        return counts

    counts = sum_over_partitions(texts, count_terms, 2**_TERM_BITS + 1, np.int64)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32), int(
        counts[-1]
    )


def _gram_product(
    texts: DataFrame, idf: np.ndarray, columns: np.ndarray, weighted: np.ndarray
) -> np.ndarray:
    """Run one SVD pass: compute the Gram product per partition and sum the results."""
    broadcast = texts.sparkSession.sparkContext.broadcast((idf, columns, weighted))

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        *tfidf_args, probes = broadcast.value
        total = np.zeros_like(probes)
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            passages = _Passages.cut(
                extract_normalized_terms(batch["text"]), PASSAGE_WORDS
            )
            _TfidfVectors(passages, *tfidf_args).add_gram_product(probes, total)
        return total

    product = sum_over_partitions(texts, multiply_partition, weighted.shape, np.float32)
    broadcast.unpersist()
    return product


def _search_index(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(index.matches, iter_text_slices(batches, _SLICE_BYTES))

    return materialize_to_storage(docs.mapInArrow(search_partition, _MATCH_SCHEMA))
