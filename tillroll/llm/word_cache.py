"""Tokenize each distinct word once and assemble each text's token ids from the cache."""

import json
import os
import re
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillroll.llm.arrays import as_lists, lengths_to_offsets, flatten_list_array
from tillroll.llm.tasks import release_freed_memory
from tillroll.llm.words import WHITESPACE, TextBytes

Encoder = Callable[[list[str]], pa.ListArray]

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ENCODE_SLICE_BYTES = 2**22

_MAX_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 2**14
_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = b".,"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Synthetic text covering known cases where tokenization depends on context across whitespace.
_PROBE_TEXT = "It's  1 234, of the\tend.\nNew York\r\n\n\n - a . b,   e.g. x.com... été 中 文 ! \n"


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer definition file. Defaults to the word BPE in ``TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text(encoding="utf-8")}
    )


def get_or_build_on_worker[T](tokenizer: Broadcast, factory: Callable[[str], T]) -> T:
    """Build an object from a broadcast tokenizer and cache it in the worker's copy of the value.

    Workers retain broadcast values across tasks, so later tasks find a warm cache.
    """
    worker_cache = tokenizer.value
    if factory.__name__ not in worker_cache:
        worker_cache[factory.__name__] = factory(worker_cache["definition"])
    return worker_cache[factory.__name__]


def to_arrow_token_ids(id_lists: list[list[int]]) -> pa.ListArray:
    """Convert Python lists of token ids to an Arrow list array."""
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return as_lists(
        np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets
    )


class WordCache:
    """A cache that matches ``encode`` on whole texts while calling it only for uncached words.

    A word starts at the last whitespace character before it, or at a full stop or comma after a
    letter. Neither word-level nor byte-level BPE merges across these boundaries; a tokenizer that
    fails a probe for this falls back to whole-text encoding. The cache is cleared when full, which
    affects performance but never the result.
    """

    def __init__(self, encode: Encoder, definition: str) -> None:
        added_tokens = json.loads(definition)["added_tokens"]
        self._encode = encode
        self._no_cut_before = WHITESPACE + _UNICODE_SPACE_LEAD_BYTES
        self._no_cut_before += bytes(
            token["content"].encode()[0] for token in added_tokens
        )
        self._forget()
        token_spans_boundary = any(
            t["rstrip"] or re.search(r"[\s.,]", t["content"]) for t in added_tokens
        )
        self._cuts = not token_spans_boundary and self._by_word(
            pa.array([_PROBE_TEXT])
        ).equals(encode([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        return (
            self._by_word(texts)
            if self._cuts
            else self._encode(texts.fill_null("").to_pylist())
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = to_arrow_token_ids([])
        self._sorted_hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        token_ids, token_offsets = flatten_list_array(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return as_lists(token_ids, token_offsets[word_offsets])

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words and return it with each text's offsets."""
        text_buffer = TextBytes(texts)
        is_word_start = text_buffer.among(WHITESPACE) & ~np.roll(
            text_buffer.among(self._no_cut_before), -1
        )
        is_word_start[1:] |= (
            text_buffer.among(_LETTERS)[:-1] & text_buffer.among(_PUNCTUATION)[1:]
        )
        is_word_start[text_buffer.bounds[:-1]] = True
        separators = text_buffer.bounds[1:] - 1
        data = np.delete(text_buffer.data, separators)
        offsets = np.append(
            np.flatnonzero(np.delete(is_word_start, separators)), len(data)
        )
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
        return words, np.searchsorted(
            offsets, text_buffer.bounds - np.arange(len(text_buffer.bounds))
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. Hash matches are verified by comparing the words."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        text_buffer = TextBytes(words)
        hashes = text_buffer.hash(text_buffer.bounds[:-1], text_buffer.bounds[1:] - 1)
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        words = words.take(sort_order)
        positions = np.searchsorted(self._sorted_hashes, hashes)
        entries = np.zeros(len(words), np.int32)
        is_miss = np.ones(len(words), bool)
        if len(self._words):
            entries = self._entries.take(positions, mode="clip")
            is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )
        entries[is_miss] = len(self._words) + np.arange(is_miss.sum())
        self._sorted_hashes = np.insert(
            self._sorted_hashes, positions[is_miss], hashes[is_miss]
        )
        self._entries = np.insert(self._entries, positions[is_miss], entries[is_miss])
        new_words = words.filter(is_miss)
        batch_starts = range(0, is_miss.sum(), _WORDS_PER_CALL)
        new_ids = [
            self._encode(new_words.slice(start, _WORDS_PER_CALL).to_pylist())
            for start in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        release_freed_memory()
        return self._ids.take(entries[np.argsort(sort_order)])
