"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Each word is stored as two contiguous arrays: its subword ids and the merge rank of each adjacent
pair. A merge step scans for the lowest rank, merges that pair, and recomputes the ranks of the two
neighbouring pairs. The step is vectorized over all words with the same number of subwords, as rows
of one matrix. Texts are split into words by the tokenizer file's normalizer and pre-tokenizer.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    as_lists,
    as_packed,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.tasks import SLICE_ROWS, iter_bounded_slices, iter_text_slices
from tillroll.llm.word_cache import (
    ENCODE_SLICE_BYTES,
    WordCache,
    get_or_build_on_worker,
    broadcast_tokenizer,
)

# Scanning is quadratic in word length, so words with more symbols than this use a heap instead.
SHORT_WORD_PARTS = 96

_NO_MERGE = np.iinfo(np.int32).max
_DECODE_SLICE_IDS = 2**19
_DECODED_SCHEMA = "doc_id long, text string, packed_ids binary"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id`` and ``token_ids``.

    Token ids match the tokenizers library, with no post-processing, truncation or padding. Special
    tokens in the text map to their ids. Null or empty text produces an empty list. Rows with a null
    or duplicate ``doc_id`` are encoded normally, extra columns are ignored, and empty input
    produces empty output.
    """
    encode = partial(
        _encode, _load_supported_tokenizer(docs.sparkSession, tokenizer_path)
    )
    return select_id_and_text(docs).mapInArrow(
        encode, "doc_id long, token_ids array<int>"
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id``, ``text`` and ``packed_ids``.

    The text matches the tokenizers library, including special tokens. ``packed_ids`` holds the ids
    as little-endian 32-bit integers, for storing or hashing alongside the text. Null and
    out-of-vocabulary ids are dropped from both outputs; a null list is treated as empty.
    """
    decode = partial(
        _decode, _load_supported_tokenizer(encoded.sparkSession, tokenizer_path)
    )
    tokens_df = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return tokens_df.mapInArrow(decode, _DECODED_SCHEMA)


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and then decode in one Python worker, to show what tokenization preserves."""
    tokenizer = _load_supported_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode(tokenizer, _encode(tokenizer, batches))

    return select_id_and_text(docs).mapInArrow(encode_and_decode, _DECODED_SCHEMA)


def _encode(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, ENCODE_SLICE_BYTES, ENCODE_SLICE_BYTES):
        ids = get_or_build_on_worker(tokenizer, _cached_encoder).encode(batch["text"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})


def _decode(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoder = get_or_build_on_worker(tokenizer, Decoder)
        lengths = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
        for rows in iter_bounded_slices(lengths, _DECODE_SLICE_IDS, SLICE_ROWS):
            ids = batch["token_ids"][rows].flatten().fill_null(-1).to_numpy()
            in_vocab = decoder.knows(ids)
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(
                row_sums(in_vocab, lengths_to_offsets(lengths[rows]))
            )
            columns = [
                batch["doc_id"][rows],
                decoder.decode(ids, offsets),
                as_packed(ids, offsets),
            ]
            yield pa.record_batch(columns, names=["doc_id", "text", "packed_ids"])


class MergeTable:
    """Lookup table of BPE merge rules, keyed by the pair of token ids to merge."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = np.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64
        )
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self._rank_by_key = dict(zip(keys.tolist(), range(len(keys)), strict=True))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word, returning the token ids and per-word offsets."""
        tokens, counts = symbols.copy(), np.diff(offsets)
        for word in np.flatnonzero(counts > SHORT_WORD_PARTS):
            merged = self._merge_long(
                symbols[offsets[word] : offsets[word + 1]].tolist()
            )
            tokens[offsets[word] : offsets[word] + len(merged)] = merged
            counts[word] = len(merged)
        for word_indices, parts in self._merge_short(symbols, offsets):
            tokens[offsets[word_indices, None] + np.arange(parts.shape[1])] = parts
            counts[word_indices] = parts.shape[1]
        return tokens[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        )

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and tokens of fully merged words. Each step drops one matrix column."""
        lengths = np.diff(offsets)
        max_width = lengths[lengths <= SHORT_WORD_PARTS].max(initial=1)
        word_indices = np.empty(0, np.int64)
        parts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_parts = symbols[offsets[new_indices, None] + np.arange(width)]
            word_indices = np.append(word_indices, new_indices)
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack([ranks, self._rank(new_parts[:, :-1], new_parts[:, 1:])])
            done = ranks.min(axis=1) == _NO_MERGE
            yield word_indices[done], parts[done]
            word_indices = word_indices[~done]
            parts, ranks = self._delete_lowest_boundary(parts[~done], ranks[~done])
        yield word_indices, parts

    def _delete_lowest_boundary(
        self, parts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(parts))
        merge_pos = ranks.argmin(axis=1)
        merged = self._merged[ranks[rows, merge_pos]]
        before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
        parts = np.where(before_merge, parts[:, :-1], parts[:, 1:])
        parts[rows, merge_pos] = merged
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for neighbour in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((neighbour >= 0) & (neighbour < ranks.shape[1]))
            left = neighbour[row]
            ranks[row, left] = self._rank(parts[row, left], parts[row, left + 1])
        return parts, ranks

    def _merge_long(self, parts: list[int | None]) -> list[int]:
        """Merge one word using a heap and a linked list, in the same order as ``_merge_short``."""
        end = len(parts)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def rank_at(pos: int) -> int:
            if pos < 0 or parts[pos] is None or next_pos[pos] == end:
                return _NO_MERGE
            return self._rank_by_key.get(
                parts[pos] << 32 | parts[next_pos[pos]], _NO_MERGE
            )

        heap = sorted((rank_at(pos), pos) for pos in range(end))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                removed_pos = next_pos[pos]
                parts[pos], parts[removed_pos] = int(self._merged[rank]), None
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for neighbour in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(neighbour), neighbour))
        return [part for part in parts if part is not None]


class Encoder:
    """BPE encoder that splits texts into words and merges each word's symbols into tokens."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self._merges = MergeTable(vocabulary, spec["model"]["merges"])
        self._inner = _build_symbol_table(vocabulary, "")
        self._final = _build_symbol_table(
            vocabulary, spec["model"].get("end_of_word_suffix") or ""
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(definition)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        words, special_ids, text_offsets = [], {}, [0]
        for text in texts:
            for segment in self._around_special.split(text):
                if segment in self._special:
                    special_ids[len(words)] = self._special[segment]
                    words.append(" ")
                else:
                    words += [word for word, _ in self._split(self._normalize(segment))]
            text_offsets.append(len(words))
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        in_vocab = symbols >= 0
        tokens, offsets = self._merges.apply(
            symbols[in_vocab], lengths_to_offsets(row_sums(in_vocab, offsets))
        )
        return as_lists(tokens, offsets[text_offsets])


class Decoder:
    """Joins tokens with spaces, or as bytes if the tokenizer file has a byte-level decoder."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        char_to_byte = _byte_alphabet() if spec["decoder"] else {}

        def token_to_bytes(token: str) -> bytes:
            byte_values = [char_to_byte.get(char) for char in token]
            return token.encode() if None in byte_values else bytes(byte_values)

        token_ids = range(max(id_to_token) + 2)
        self._separator = b"" if spec["decoder"] else b" "
        self._known = np.array([token_id in id_to_token for token_id in token_ids])
        self._spellings = pa.array(
            [token_to_bytes(id_to_token.get(token_id, "")) for token_id in token_ids]
        )

    def knows(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ids that are in the vocabulary."""
        return (ids >= 0) & self._known.take(ids, mode="clip")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to text. All ids must be in the vocabulary."""
        joined = pc.binary_join(
            as_lists(self._spellings.take(ids), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _cached_encoder(definition: str) -> WordCache:
    return WordCache(Encoder(definition).encode, definition)


def _build_symbol_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of that character plus ``suffix``, or -1 if missing.

    The last entry is a -1 sentinel for clipped out-of-range lookups.
    """
    id_by_code_point = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(id_by_code_point, default=0) + 2, -1, np.int32)
    table[list(id_by_code_point)] = list(id_by_code_point.values())
    return table


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Printable bytes other than space keep their code point; the rest are numbered from 256.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _load_supported_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    tokenizer = broadcast_tokenizer(spark, path)
    spec = json.loads(tokenizer.value["definition"])
    model = spec["model"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if not spec["pre_tokenizer"]:
        unsupported.append("texts that are not split into words")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {spec['decoder']['type']} decoder")
    context_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if any(token[flag] for token in spec["added_tokens"] for flag in context_flags):
        unsupported.append("added tokens that depend on their surroundings")
    if unsupported:
        raise ValueError(f"this encoder does not support {', '.join(unsupported)}")
    return tokenizer
