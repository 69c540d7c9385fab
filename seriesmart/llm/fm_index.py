"""An FM-index (Ferragina and Manzini, 2000) for batched phrase search over one shard's words."""

import numpy as np

from seriesmart.llm.arrays import expand_counts, counts_to_offsets, run_start_mask

# The suffix array is sampled at text positions that are multiples of this value.
SAMPLE_RATE = 16


class BitVector:
    """A packed bit vector with a cumulative popcount before each 64-bit word, for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = counts_to_offsets(np.bitwise_count(self.words))
        self.n_zeros = len(bits) - self.ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree with each level's nodes stored contiguously, least significant bit first.

    Each level is one pass of a radix sort, so a descent ends at the symbol's rank plus the number of smaller
    symbols. This is the LF-mapping used in each step of backward search.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self.levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position down the tree using `symbols`, defaulting to the symbol stored at that position."""
        for bit, level in enumerate(self.levels):
            go_right = level.at(positions) if symbols is None else symbols >> bit & 1
            n_ones = level.rank(positions)
            positions = np.where(go_right, level.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of a sequence of positive symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self.length = len(symbols)
        self.preceding = WaveletTree(symbols[suffixes - 1])
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def occurrences(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's phrase index and start. Phrase i, `phrases[i, :lengths[i]]`, must use indexed symbols."""
        bounds = np.repeat([[0], [self.length]], len(phrases), axis=1)
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((bounds[0] < bounds[1]) & (column < lengths))
            bounds[:, active] = self.preceding.descend(
                bounds[:, active], phrases[active, column]
            )
        phrase_ids, match_indices = expand_counts(bounds[1] - bounds[0])
        return phrase_ids, self._locate(bounds[0, phrase_ids] + match_indices)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by stepping back to the nearest sampled suffix."""
        starts = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.at(rows)
            starts[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.preceding.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. The sequence must end in a unique 0 sentinel."""
    n = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(n, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + n]
    order = np.empty(n, np.int64)
    rank = np.empty(n, np.int64)
    slots = suffixes = np.arange(n)
    while len(slots):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        order[slots], rank[suffixes] = suffixes, np.maximum.accumulate(
            slots * is_run_start
        )
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order
