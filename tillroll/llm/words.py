"""Split a batch of texts into words and hash them, working directly on the UTF-8 bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_TERM_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
# UTF-8 prefix and character byte width for Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION_BLOCKS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class Hashes:
    """A sequence of 64-bit hashes for each text in a batch."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` values within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def windows(self, width: int) -> "Hashes":
        """Return a rolling hash of every ``width`` consecutive values within a text."""
        rolling_hashes = self.values.copy()
        for step in range(1, width):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes[:-step] += self.values[step:]
        offsets = lengths_to_offsets(np.maximum(self.counts - width + 1, 0))
        return Hashes(mix64(rolling_hashes[self.window_starts(width)]), offsets)

    def folded(self) -> np.ndarray:
        """Reduce each text's sequence to a single order-sensitive hash."""
        return row_sums(
            mix64(self.values + mix64(concat_ranges(1, self.counts))), self.bounds
        )

    def per_text(self) -> np.ndarray:
        """Salt the hashes by text index so that they only match within the same text."""
        return self.values + np.repeat(mix64(np.arange(len(self.counts))), self.counts)


@dataclass(frozen=True)
class HashedWords(Hashes):
    """The hashed words of a batch, with their start and end byte offsets."""

    starts: np.ndarray
    ends: np.ndarray


class TextBytes:
    """A batch of newline-terminated texts in one contiguous buffer. Null is treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        encoded = texts.cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(encoded, empty, newline)
        self.bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        # Pad the buffer so that an 8-byte read is safe at any position.
        self.raw = b"".join(
            [memoryview(terminated.buffers()[2])[: self.bounds[-1]], b"\n" * 8]
        )
        self.data = np.frombuffer(self.raw, np.uint8, self.bounds[-1])
        self._eights = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        lookup_table = np.zeros(256, bool)
        lookup_table[np.frombuffer(byte_set, np.uint8)] = True
        return np.frombuffer(
            self.raw.translate(lookup_table.tobytes()), bool, len(self.data)
        )

    def runs(self, mask: np.ndarray) -> HashedWords:
        """Hash each maximal run of bytes where ``mask`` is true. Text separators must be false."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return HashedWords(
            self.hash(starts, ends), np.searchsorted(starts, self.bounds), starts, ends
        )

    def words(self) -> HashedWords:
        """Split on ASCII whitespace."""
        return self.runs(~self.among(WHITESPACE))

    def terms(self) -> HashedWords:
        """Split on whitespace and punctuation."""
        term_mask = self.among(_TERM_BYTES).copy()
        for prefix, width in _PUNCTUATION_BLOCKS:
            if prefix in self.raw:
                positions = np.flatnonzero(self.data == prefix[0])
                positions = positions[
                    self.data[positions + len(prefix) - 1] == prefix[-1]
                ]
                term_mask[positions[:, None] + np.arange(width)] = False
        return self.runs(term_mask)

    def tokens(self) -> HashedWords:
        """Split on ASCII whitespace, treating runs of ASCII punctuation as separate tokens."""
        byte_class = 2 * self.among(WHITESPACE).view(np.uint8) + self.among(_TERM_BYTES)
        boundaries = np.flatnonzero(run_start_mask(byte_class))
        token_runs = np.flatnonzero(byte_class[boundaries] < 2)
        starts = boundaries[token_runs]
        ends = boundaries[token_runs + 1]
        return HashedWords(
            self.hash(starts, ends), np.searchsorted(starts, self.bounds), starts, ends
        )

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each byte span."""
        lengths = ends - starts
        hashes = mix64(
            self._read(starts, lengths) + lengths.view(np.uint64) * HASH_MULTIPLIER
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        chunk_offsets = lengths_to_offsets(extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        span_indices = long_spans[offsets_to_row_indices(chunk_offsets)]
        chunk_hashes = mix64(
            self._read(
                starts[span_indices] + byte_offsets,
                lengths[span_indices] - byte_offsets,
            )
        )
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + row_sums(
                mix64(chunk_hashes + byte_offsets.view(np.uint64)), chunk_offsets
            )
        )
        return hashes

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def extract_normalized_terms(texts: pa.Array) -> HashedWords:
    """Return the hashed words of each text, lowercased and without punctuation."""
    return TextBytes(pc.utf8_lower(texts)).terms()
