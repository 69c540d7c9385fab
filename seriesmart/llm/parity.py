"""Shingle sets and their parity sketches, computed for a batch of texts within one task.

Each shingle flips the sketch bit indexed by its hash. Shingles common to two sets cancel out, so the Hamming distance
between their sketches is at most the size of their symmetric difference. The full sketch has one bit per possible
hash and is never materialised. It is either split into blocks, each stored as the XOR of its hashes, or XOR-folded
into a few machine words. Both operations are linear, so neither can increase the distance.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriesmart.llm.arrays import (
    combine_hashes,
    expand_counts,
    lists,
    counts_to_offsets,
    run_start_mask,
    to_struct_array,
)
from seriesmart.llm.text import Words, rolling_hashes

BANDS_SCHEMA = "array<struct<band int, allowed int, blocks array<long>>>"

MIN_BAND_RATIO = Fraction(3, 2)
# Use more blocks than can differ between matching sets, so that each set's most frequent blocks can be skipped.
BLOCKS_PER_DIFFERENCE = 1.25
SPARE_BLOCKS = 8
FOLDED_BITS_PER_DIFFERENCE = 32


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
    words = Words.of(pc.ascii_lower(texts))
    pad_lengths = np.maximum(width - words.counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.first[1:], pad_lengths), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_ids, positions = expand_counts(counts)
    shingles = rolling_hashes(padded, width)[
        counts_to_offsets(words.counts + pad_lengths)[text_ids] + positions
    ]
    for text_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    is_distinct = run_start_mask(text_ids, shingles)
    return shingles[is_distinct], np.bincount(
        text_ids[is_distinct], minlength=len(texts)
    )


@dataclass(frozen=True)
class Sketcher:
    """Builds parity sketches with no false negatives at the given Jaccard `threshold`."""

    threshold: Fraction

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size in each band. A pair is compared in the band of its smaller set."""
        max_sizes = [1]
        ratio = max(MIN_BAND_RATIO, 1 / self.threshold)
        while max_sizes[-1] < 2**31:
            max_sizes.append(int(max_sizes[-1] * ratio) + 1)
        return np.array(max_sizes)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (set index, band, max differing blocks in a match) for the one or two bands of each non-empty set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_band, max_band = (
            np.searchsorted(self.band_tops, size)
            for size in (-(-sizes * numerator // denominator), sizes)
        )
        set_ids, band_offsets = expand_counts((max_band - min_band + 1) * (sizes > 0))
        bands, sizes = min_band[set_ids] + band_offsets, sizes[set_ids]
        max_match_size = np.where(
            bands == max_band[set_ids],
            sizes * denominator // numerator,
            self.band_tops[bands],
        )
        return set_ids, bands, self.max_difference(sizes, max_match_size)

    def blocks(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Return each set's non-empty sketch blocks for each of its bands, as `BANDS_SCHEMA`.

        A set with no more blocks than are allowed to differ may share none with a match. That match is then also
        sparse, so all such sets get an extra sentinel block that is shared across the band.
        """
        set_ids, bands, max_diffs = self.bands(sizes)
        max_sizes = self.band_tops[bands]
        n_blocks = (
            BLOCKS_PER_DIFFERENCE * float(1 / self.threshold - 1) * max_sizes
        ).astype(np.uint64) + SPARE_BLOCKS
        sketch_ids, positions = expand_counts(sizes[set_ids])
        hashes = shingles[counts_to_offsets(sizes)[set_ids][sketch_ids] + positions]
        starts = np.flatnonzero(
            run_start_mask(sketch_ids, (hashes >> 32) * n_blocks[sketch_ids] >> 32)
        )
        digests = np.bitwise_xor.reduceat(hashes, starts)
        sketch_ids = sketch_ids[starts]
        sparse_ids = np.flatnonzero(
            np.bincount(sketch_ids, minlength=len(set_ids)) <= max_diffs
        )
        insert_indices = np.searchsorted(sketch_ids, sparse_ids)
        digests = np.insert(digests, insert_indices, 0)
        sketch_ids = np.insert(sketch_ids, insert_indices, sparse_ids)
        block_keys = lists(
            combine_hashes(digests, bands[sketch_ids]).view(np.int64),
            sketch_ids,
            len(set_ids),
        )
        return lists(
            to_struct_array(band=bands, allowed=max_diffs, blocks=block_keys),
            set_ids,
            len(sizes),
        )

    def folded(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """XOR-fold each set's sketch into a row of 64-bit words, sized so similar sets' differences rarely cancel."""
        n_words = (
            int(self.max_difference(sizes.max(), sizes.max()))
            * FOLDED_BITS_PER_DIFFERENCE
            // 64
            + 1
        )
        word_ids = np.repeat(np.arange(len(sizes)) * n_words, sizes) + (
            (shingles >> 32) * n_words >> 32
        ).view(np.int64)
        sketches = np.zeros(len(sizes) * n_words, np.uint64)
        np.bitwise_xor.at(sketches, word_ids, np.uint64(1) << (shingles & 63))
        return sketches.reshape(len(sizes), n_words)
