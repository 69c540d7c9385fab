"""Vectorized tokenization and word hashing for batches of texts, without creating Python strings."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmart.llm.arrays import (
    combine_hashes,
    expand_counts,
    mix64,
    counts_to_offsets,
    run_start_mask,
)

# Lookup tables that map word bytes to 1. All bytes of non-ASCII characters count as word bytes.
NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = 1 << 19
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is text, reading null as empty and invalid UTF-8 as U+FFFD.

    `func` is called on chunks of whole rows, each with about `chunk_bytes` of text. This bounds its memory usage
    regardless of the session's batch size.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunk_ids = (
            np.cumsum(pc.binary_length(columns[0]).to_numpy() + 1) // chunk_bytes
        )
        bounds = [0, *np.flatnonzero(run_start_mask(chunk_ids))[1:], len(chunk_ids)]
        return pa.concat_arrays(
            [
                func(*(column[start:end] for column in columns))
                for start, end in pairwise(bounds)
            ]
        )

    return lambda text, *other_cols: apply_in_chunks(
        F.make_valid_utf8(F.coalesce(text, F.lit(""))), *other_cols
    )


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, with a space before each text and eight spaces of trailing padding.

    Return the buffer and the offset of each text's leading space.
    """
    prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
    offsets = counts_to_offsets(pc.binary_length(prefixed).to_numpy())
    return (
        prefixed.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ) + b" " * 8, offsets


class Words(NamedTuple):
    """Tokenized texts, stored as byte ranges of `data`. Text i has the word indices `first[i]:first[i + 1]`."""

    data: bytes
    origins: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        data, text_offsets = concat_texts(texts)
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts, ends = bounds[::2] + 1, bounds[1::2] + 1
        return cls(
            data,
            text_offsets,
            is_word_byte,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def strings(self, start_mask: np.ndarray | None = None) -> pa.Array:
        """Return the words as strings, appending each word to the previous one where `start_mask` is false."""
        offsets = counts_to_offsets(self.ends - self.starts)
        offsets = (
            offsets if start_mask is None else offsets[np.append(start_mask, True)]
        )
        word_data = np.frombuffer(self.data, np.uint8)[self.inside]
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(word_data)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return combine_hashes(
                mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
                remaining,
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        parent_indices, block_indices = expand_counts((lengths[long_words] - 1) >> 3)
        word_indices = long_words[parent_indices]
        offsets = 8 * block_indices + 8
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes

    def spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort word ranges and merge overlapping or adjacent ranges within each text."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_span_start = run_start_mask(self.text_of(starts))
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Remove the merged `spans` from each text, preserving all other bytes. Return null for texts with no spans."""
        clean_texts = [None] * len(self.counts)
        span_offsets = np.searchsorted(starts, self.first)
        for text_id in np.flatnonzero(np.diff(span_offsets)):
            text_spans = slice(span_offsets[text_id], span_offsets[text_id + 1])
            keep_starts = [self.origins[text_id] + 1, *self.ends[ends[text_spans] - 1]]
            keep_ends = [*self.starts[starts[text_spans]], self.origins[text_id + 1]]
            clean_texts[text_id] = b"".join(
                self.data[a:b] for a, b in zip(keep_starts, keep_ends, strict=True)
            )
        return pa.array(clean_texts, pa.binary()).view(pa.string())


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of `width` consecutive hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes
