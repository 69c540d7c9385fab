"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002).

Two words are similar if they share three-character subsequences. Each skipped character multiplies the weight by
`DECAY`, so a word with an inserted, duplicated or deleted letter stays close to the original. Words have a boundary
marker at each end, and the kernel is normalized to 1 for identical words.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriesmart.llm.arrays import expand_counts, counts_to_offsets
from seriesmart.llm.text import concat_texts

DECAY = 0.6
# Longer words are split into overlapping chunks of this length, so that nothing is truncated.
MAX_LETTERS = 16
ROWS_PER_BLOCK = 512

# The alphabet has 128 symbols: the boundary marker, 26 letters, and buckets for other characters (code point modulo).
SYMBOL_BITS = 7
END_MARK, FIRST_LETTER, FIRST_OTHER = 0, 1, 27
N_SUBSEQUENCES = 1 << 3 * SYMBOL_BITS


class Spellings(NamedTuple):
    """Words encoded as rows of symbols, including boundary markers, and the length of each row."""

    symbols: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> "Spellings":
        return Spellings(self.symbols[rows], self.lengths[rows])

    def with_gaps(self, n_rows: int, rng: np.random.Generator) -> "Spellings":
        """Return a copy with a random character inserted into each of the first `n_rows` rows that has room for one."""
        insert_mask = (
            (np.arange(len(self.lengths)) < n_rows)
            & (self.lengths > 3)
            & (self.lengths < MAX_LETTERS + 2)
        )
        rows = np.flatnonzero(insert_mask)
        columns = np.arange(self.symbols.shape[1])
        positions = rng.integers(2, self.lengths[rows] - 1)
        symbols = self.symbols.copy()
        symbols[rows] = self.symbols[
            rows[:, None], columns - (columns > positions[:, None])
        ]
        symbols[rows, positions] = rng.integers(
            FIRST_LETTER, 1 << SYMBOL_BITS, len(rows)
        )
        return Spellings(symbols, self.lengths + insert_mask)

    def stretches(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and integer code of each n-gram of `width` <= 9 symbols. A shorter row is one n-gram."""
        rows, starts = expand_counts(np.maximum(self.lengths - width + 1, 1))
        return rows, sum(
            self.symbols[rows, starts + n].astype(np.int64) << n * SYMBOL_BITS
            for n in range(width)
        )

    def features(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, subsequences, subsequence weights, row norms) for each block of equal-length rows."""
        for length in np.flatnonzero(np.bincount(self.lengths)):
            first, middle, last = np.array(list(combinations(range(length), 3))).T
            weights = (DECAY ** (last - first - 2)).astype(np.float32)
            one_hot = np.eye(length, dtype=np.float32)
            encoding_matrix = (
                one_hot[:, first] * (1 << 2 * SYMBOL_BITS)
                + one_hot[:, middle] * (1 << SYMBOL_BITS)
                + one_hot[:, last]
            )
            matching_rows = np.flatnonzero(self.lengths == length)
            for rows in np.split(
                matching_rows, range(ROWS_PER_BLOCK, len(matching_rows), ROWS_PER_BLOCK)
            ):
                symbols = self.symbols[rows, :length]
                yield rows, (symbols.astype(np.float32) @ encoding_matrix).astype(
                    np.intp
                ), weights, _kernel_norms(symbols)

    def weighted_sum(self, coefficients: np.ndarray) -> np.ndarray:
        """Return per-subsequence weights with which `products` computes the weighted sum of kernels with these rows."""
        feature_weights = np.zeros(N_SUBSEQUENCES, np.float32)
        for rows, subsequences, weights, norms in self.features():
            np.add.at(
                feature_weights,
                subsequences.ravel(),
                np.outer(coefficients[rows] / norms, weights).astype("f4").ravel(),
            )
        return feature_weights

    def products(self, feature_weights: np.ndarray) -> np.ndarray:
        dot_products = np.zeros(len(self.lengths))
        for rows, subsequences, weights, norms in self.features():
            dot_products[rows] = (
                np.einsum("ij,j->i", feature_weights.take(subsequences), weights)
                / norms
            )
        return dot_products

    def kernel(self, landmarks: "Spellings") -> np.ndarray:
        """Compute the kernel matrix between these rows and the landmarks."""
        feature_index = np.zeros(N_SUBSEQUENCES, np.int32)
        active_features = np.flatnonzero(
            landmarks.weighted_sum(np.ones(len(landmarks.lengths)))
        )
        feature_index[active_features] = np.arange(1, len(active_features) + 1)
        landmark_features = np.zeros(
            (len(active_features) + 1, len(landmarks.lengths)), np.float32
        )
        for rows, subsequences, weights, norms in landmarks.features():
            np.add.at(
                landmark_features,
                (feature_index[subsequences], rows[:, None]),
                np.outer(1 / norms, weights),
            )
        kernel = np.zeros((len(self.lengths), len(landmarks.lengths)), np.float32)
        for rows, subsequences, weights, norms in self.features():
            for row, indices, norm in zip(
                rows, feature_index[subsequences], norms, strict=True
            ):
                kernel[row] = (
                    weights[indices > 0]
                    @ landmark_features[indices[indices > 0]]
                    / norm
                )
        return kernel


def encode_spellings(words: pa.Array) -> tuple[Spellings, np.ndarray]:
    """Return the encoded word chunks and each chunk's word index. Empty words have no chunks; most words have one."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    code_points = np.frombuffer(
        concat_texts(words)[0].decode().encode("utf-32-le"), "<u4"
    )
    is_letter = (code_points >= ord("a")) & (code_points <= ord("z"))
    fallback_symbols = FIRST_OTHER + code_points % ((1 << SYMBOL_BITS) - FIRST_OTHER)
    encoded = np.where(
        is_letter, code_points - ord("a") + FIRST_LETTER, fallback_symbols
    ).astype(np.uint8)

    stride = MAX_LETTERS // 2
    word_indices, chunk_indices = expand_counts(
        np.maximum(-(-lengths // stride) - 1, lengths > 0)
    )
    sizes = np.minimum(lengths[word_indices] - chunk_indices * stride, MAX_LETTERS)
    starts = counts_to_offsets(lengths + 1)[word_indices] + 1 + chunk_indices * stride
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(encoded, (0, MAX_LETTERS)), MAX_LETTERS
    )
    symbols = np.where(
        np.arange(MAX_LETTERS) < sizes[:, None], windows[starts], END_MARK
    )
    return (
        Spellings(
            np.pad(symbols, ((0, 0), (1, 1)), constant_values=END_MARK), sizes + 2
        ),
        word_indices,
    )


def _kernel_norms(symbols: np.ndarray) -> np.ndarray:
    """Return the square root of each row's self-kernel.

    The self-kernel sums, over all pairs of matching middle symbols, the weighted matches before times those after.
    """
    length = symbols.shape[1]
    decay_matrix = np.tril(
        DECAY ** (np.subtract.outer(np.arange(length), np.arange(length)) - 1.0), -1
    )
    columns = np.ascontiguousarray(symbols.T)
    matches = (columns[:, None] == columns).astype(np.float64)
    prefix_scores, suffix_scores = (
        decay @ (decay @ matches.reshape(length, -1)).reshape(matches.shape)
        for decay in (decay_matrix, decay_matrix.T)
    )
    return np.sqrt(np.einsum("ijk,ijk,ijk->k", matches, prefix_scores, suffix_scores))
