"""Exact substring deduplication: remove long repeated passages from a corpus.

1. Recompression assigns each window an anchor, a high-level symbol shared by all of its occurrences (see
   `recompression`). About eight neighbouring windows share an anchor. A window whose anchor occurs only once in the
   corpus cannot be a duplicate.
2. The remaining candidate windows are verified with a 128-bit fingerprint of their words.
3. Windows that neither step found to be unique are removed.

Steps 1 and 2 are aggregations that return singleton keys, so even a passage that appears in a third of all
documents does not create a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.arrays import (
    combine_hashes,
    expand_counts,
    lists,
    run_start_mask,
    to_struct_array,
    explode_lists,
)
from seriesmart.llm.recompression import find_anchors
from seriesmart.llm.tables import (
    ROW_KEY,
    expand_struct,
    filter_singleton_keys,
    pack_docs,
    row_key,
    saved,
    unpack_docs,
)
from seriesmart.llm.text import Words, text_udf, rolling_hashes

WINDOW_WORDS = 35

# An anchor represents the windows starting at word `last - i` of the text, for each set bit i of `mask`.
ANCHORS_SCHEMA = "array<struct<symbol long, last int, mask long>>"
FINGERPRINTS_SCHEMA = "array<struct<head long, tail long, start int>>"
REMOVALS_SCHEMA = "n_words long, n_removed long, spans array<struct<start int, end int>>, clean_text string"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate passages, adding `n_words`, `n_removed`, `spans` and `clean_text` to each document.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it belongs to a
    sequence of `window` words that also occurs at another position, in the same text or a different one. All
    occurrences are removed, including the first. `spans` holds the removed ranges as (`start`, `end`) word indices,
    end exclusive, and `clean_text` is the text without them.

    A null text has no words and stays null. A text shorter than `window` words is unchanged. Duplicate rows count
    as duplicates of each other's windows. Ids may be null, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    df = pack_docs(docs, *row_key(docs))
    anchors = df.select(
        *ROW_KEY,
        F.inline(
            text_udf(partial(_compute_anchors, window), ANCHORS_SCHEMA, 1 << 18)(
                "doc.text"
            )
        )
    )
    singletons = filter_singleton_keys(anchors, ["symbol"]).groupBy(*ROW_KEY)
    df = df.join(
        saved(
            singletons.agg(F.collect_list(F.struct("last", "mask")).alias("cleared"))
        ),
        ROW_KEY,
        "left",
    )

    fingerprint_udf = text_udf(
        partial(_compute_fingerprints, window), FINGERPRINTS_SCHEMA
    )
    candidates = df.select(*ROW_KEY, F.inline(fingerprint_udf("doc.text", "cleared")))
    singletons = filter_singleton_keys(candidates, ["head", "tail"]).groupBy(*ROW_KEY)
    df = df.join(
        saved(singletons.agg(F.collect_list("start").alias("refuted"))), ROW_KEY, "left"
    )

    remove_spans_udf = text_udf(
        partial(_remove_duplicate_spans, window), REMOVALS_SCHEMA
    )
    df = df.select(
        "doc", expand_struct(remove_spans_udf("doc.text", "cleared", "refuted"))
    )
    df = df.withColumn("clean_text", F.coalesce("clean_text", "doc.text"))
    return unpack_docs(df, "n_words", "n_removed", "spans", "clean_text")


def _window_starts(words: Words, width: int) -> np.ndarray:
    text_ids, offsets = expand_counts(np.maximum(words.counts - width + 1, 0))
    return words.first[text_ids] + offsets


def _compute_anchors(width: int, texts: pa.Array) -> pa.ListArray:
    words = Words.of(texts)
    window_starts = _window_starts(words, width)
    anchor_hashes, anchor_starts = find_anchors(words.hashes(), window_starts, width)
    # Identical windows have the same anchor offset, so each block of 64 offsets can be treated as a separate symbol.
    offsets = anchor_starts - window_starts
    symbols = combine_hashes(anchor_hashes, offsets >> 6)
    last_starts = window_starts + (offsets & 63)
    symbols, last_starts, masks = _merge_masks(
        symbols, last_starts, np.uint64(1) << (offsets & 63).view(np.uint64)
    )
    order = np.lexsort((symbols, last_starts))
    symbols, last_starts, masks = _merge_masks(
        symbols[order], last_starts[order], masks[order]
    )
    text_ids = words.text_of(last_starts)
    anchors = to_struct_array(
        symbol=symbols.view(np.int64),
        last=last_starts - words.first[text_ids],
        mask=masks.view(np.int64),
    )
    return lists(anchors, text_ids, len(texts))


def _merge_masks(
    symbols: np.ndarray, last_starts: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, ...]:
    run_starts = np.flatnonzero(run_start_mask(symbols, last_starts))
    return (
        symbols[run_starts],
        last_starts[run_starts],
        np.bitwise_or.reduceat(masks, run_starts),
    )


def _candidate_mask(words: Words, width: int, cleared: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that start a window whose anchor is not among the unique anchors in `cleared`."""
    is_candidate = np.zeros(len(words.starts), bool)
    is_candidate[_window_starts(words, width)] = True
    anchors, text_ids = explode_lists(cleared)
    bits = np.flatnonzero(
        np.unpackbits(
            anchors.field("mask").to_numpy().view(np.uint8), bitorder="little"
        ).view(bool)
    )
    is_candidate[
        (words.first[text_ids] + anchors.field("last").to_numpy())[bits >> 6]
        - (bits & 63)
    ] = False
    return is_candidate


def _compute_fingerprints(
    width: int, texts: pa.Array, cleared: pa.ListArray
) -> pa.ListArray:
    words = Words.of(texts)
    candidates = np.flatnonzero(_candidate_mask(words, width, cleared))
    hash_width = max(width - 1, 1)
    hashes = rolling_hashes(words.hashes(), hash_width).view(np.int64)
    text_ids = words.text_of(candidates)
    starts = (candidates - words.first[text_ids]).astype(np.int32)
    return lists(
        to_struct_array(
            head=hashes[candidates],
            tail=hashes[candidates + width - hash_width],
            start=starts,
        ),
        text_ids,
        len(texts),
    )


def _remove_duplicate_spans(
    width: int, texts: pa.Array, cleared: pa.ListArray, refuted: pa.ListArray
) -> pa.StructArray:
    words = Words.of(texts)
    is_duplicate = _candidate_mask(words, width, cleared)
    unique_starts, text_ids = explode_lists(refuted)
    is_duplicate[words.first[text_ids] + unique_starts.to_numpy()] = False
    window_starts = np.flatnonzero(is_duplicate)
    starts, ends = words.spans(window_starts, window_starts + width)
    text_ids = words.text_of(starts)
    return to_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(text_ids, ends - starts, len(texts)).astype(np.int64),
        spans=lists(
            to_struct_array(
                start=starts - words.first[text_ids], end=ends - words.first[text_ids]
            ),
            text_ids,
            len(texts),
        ),
        clean_text=words.without(starts, ends),
    )
