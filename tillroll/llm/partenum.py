"""Shingle sets and their PartEnum signatures.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Within a band of
set sizes, a Jaccard threshold bounds the Hamming distance between two similar sets. Shingles are
hash-partitioned into groups, and each group into parts. A signature hashes a set's shingles in all
but one part of a group. There are enough groups that the differing shingles cannot change every
signature, so similar sets are guaranteed to share some.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from tillroll.llm.words import Hashes, TextBytes

# A signature's low bits encode its band. Band b covers pairs whose larger set has size <= 2 ** b.
BANDS = 32

# Small sets have few signatures, so they can afford to use two of three parts, which produces
# fewer false positives than one of two.
_LAST_BAND_WITH_THREE_PARTS = 8
_MIN_GROUPS = 16
_SHINGLES_PER_SPARE_SIGNATURE = 20


def shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return each text's distinct ``width``-word shingles as sorted hashes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = TextBytes(pc.ascii_lower(texts)).words()
    shingles = words.windows(width)
    values = shingles.values
    is_short = (words.counts > 0) & (words.counts < width)
    if is_short.any():
        counts = words.counts[is_short]
        short_texts = Hashes(
            words.values[concat_ranges(words.bounds[:-1][is_short], counts)],
            lengths_to_offsets(counts),
        )
        values = np.insert(values, shingles.bounds[:-1][is_short], short_texts.folded())
    offsets = lengths_to_offsets(shingles.counts + is_short)
    for start, end in pairwise(offsets):
        values[start:end].sort()
    distinct_mask = run_start_mask(values)
    distinct_mask[offsets[offsets < len(values)]] = True
    return Hashes(
        values[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))
    )


def min_shared_signatures(band: int) -> int:
    """Return the minimum number of signatures shared by two similar sets in a band."""
    return 2 + 2**band // _SHINGLES_PER_SPARE_SIGNATURE


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for a Jaccard similarity of at least ``percent``."""

    percent: int

    def signatures(self, sets: Hashes) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and signatures of sorted sets, for every band where they may match."""
        sizes = sets.counts
        max_match_sizes = sizes * 100 // self.percent
        chunks = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for band in range(BANDS):
            rows = np.flatnonzero((sizes <= 2**band) & (2 * max_match_sizes > 2**band))
            if len(rows):
                values = sets.values[concat_ranges(sets.bounds[rows], sizes[rows])]
                band_signatures = self._in_band(
                    Hashes(values, lengths_to_offsets(sizes[rows])), band
                )
                chunks.append(
                    (np.repeat(rows, band_signatures.counts), band_signatures.values)
                )
        rows, signatures = map(np.concatenate, zip(*chunks, strict=True))
        return rows, signatures.view(np.int64)

    def _most_differences(self, size: np.ndarray | int, band: int) -> np.ndarray:
        max_match_size = np.minimum(size * 100 // self.percent, 2**band)
        return (size + max_match_size) * (100 - self.percent) // (100 + self.percent)

    def _in_band(self, sets: Hashes, band: int) -> Hashes:
        """Return each set's top signatures in a band, ranked by the number of shingles covered.

        Keeps as many as can differ from a similar set, plus the guaranteed matches. All sets use
        the same ranking rule, so they agree on the top signatures that they share.
        """
        n_parts = 3 if band <= _LAST_BAND_WITH_THREE_PARTS else 2
        min_shared = min_shared_signatures(band)
        n_groups = max(
            _MIN_GROUPS,
            int(self._most_differences(2**band, band) + min_shared + 1) // 2,
        )
        n_slots = n_groups * n_parts
        n_rows = len(sets.counts)

        part_indices = ((sets.values >> 32) * np.uint64(n_slots) >> 32).view(np.int64)
        counts = np.bincount(
            offsets_to_row_indices(sets.bounds) * n_slots + part_indices,
            minlength=n_rows * n_slots,
        )
        part_hashes = row_sums(sets.values, lengths_to_offsets(counts))

        def sum_other_parts(values: np.ndarray) -> np.ndarray:
            by_group = values.reshape(-1, n_parts)
            return (sum(by_group.T)[:, None] - by_group).reshape(n_rows, n_slots)

        max_distances = self._most_differences(sets.counts, band)
        max_mismatches = max_distances + (n_parts - 2) * np.minimum(
            max_distances, n_groups
        )
        n_signatures = np.minimum(max_mismatches + min_shared, n_slots)
        order = np.argsort(-sum_other_parts(counts), axis=1, kind="stable")
        row = np.repeat(np.arange(n_rows), n_signatures)
        slot = order[np.arange(n_slots) < n_signatures[:, None]]
        hashes = mix64(
            sum_other_parts(part_hashes)[row, slot] + mix64(slot * BANDS + band + 1)
        )
        return Hashes(
            hashes * np.uint64(BANDS) + np.uint64(band),
            lengths_to_offsets(n_signatures),
        )
