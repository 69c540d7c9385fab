"""Recompression (Jeż, 2015): a parse in which identical passages get the same symbols, except near their boundaries.

Each round shortens a symbol sequence in two steps. Block compression replaces each run of equal symbols with one
symbol. Pair compression then partitions the alphabet into left and right symbols and merges each adjacent
left-right pair. A new symbol's id is a hash of what it replaces, and its side is one bit of that id, so all tasks
assign the same ids and pairs without coordination.

A window's surrounding context can change the symbols at its boundaries, but only by one symbol or run per step. The
symbols in between form its core, which is identical for every occurrence of the window.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from seriesmart.llm.arrays import combine_hashes, run_start_mask

NODE_BITS = 32


class RecompressionStep(NamedTuple):
    """One step's mapping from old to new symbol indices, and the symbols it created.

    A core that started at old symbol i now starts at `next_first[i]`; `next_last` does the same for its end. `ranks`
    orders the new symbols by length. Its low bits are the index among all symbols created so far, including words.
    """

    next_first: np.ndarray
    next_last: np.ndarray
    ranks: np.ndarray
    made_names: np.ndarray
    made_starts: np.ndarray


def find_anchors(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol id and first word index of each window's anchor, the longest symbol in its core at any step.

    Identical windows have anchors with the same id and the same offset within the window.
    """
    symbol_ids = [word_hashes]
    starts = [np.arange(len(word_hashes))]
    anchor_ranks = np.empty_like(window_starts)
    pending = np.arange(len(window_starts))
    first = window_starts
    last = window_starts + width - 1
    best_ranks = 1 << NODE_BITS | window_starts
    steps = _recompression_steps(word_hashes)
    while len(pending):
        step = next(steps)
        symbol_ids.append(step.made_names)
        starts.append(step.made_starts)
        first = step.next_first[first]
        last = step.next_last[last]
        if (exhausted := first > last).any():
            anchor_ranks[pending[exhausted]], active = best_ranks[exhausted], ~exhausted
            first = first[active]
            last = last[active]
            best_ranks = best_ranks[active]
            pending = pending[active]
        best_ranks = np.maximum(
            best_ranks, np.maximum(step.ranks[first], step.ranks[last])
        )
    nodes = anchor_ranks & (1 << NODE_BITS) - 1
    return np.concatenate(symbol_ids)[nodes], np.concatenate(starts)[nodes]


def _recompression_steps(word_hashes: np.ndarray) -> Iterator[RecompressionStep]:
    symbol_ids = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    n_nodes = len(word_hashes)
    ranks = 1 << NODE_BITS | offsets[:-1]
    for step_index in count():
        if is_pair_step := step_index % 2:
            can_merge_next = (symbol_ids >> (step_index // 2 % 64) & 1).astype(bool)
            can_merge_previous = ~can_merge_next
            is_group_start = np.append(
                True, ~(can_merge_next[:-1] & can_merge_previous[1:])
            )
        else:
            # A run can extend beyond the core only if the adjacent word matches. After the first step that word is
            # inside the window, so the result is the same for every occurrence of the window.
            first_words = word_hashes[offsets[:-1]]
            last_words = word_hashes[offsets[1:] - 1]
            can_merge_previous = (last_words == np.roll(last_words, 1)) | (
                step_index == 0
            )
            can_merge_next = (first_words == np.roll(first_words, -1)) | (
                step_index == 0
            )
            is_group_start = run_start_mask(symbol_ids)
        group_starts = np.flatnonzero(np.append(is_group_start, True))
        sizes = np.diff(group_starts)
        merged = np.flatnonzero(sizes > 1)
        merged_ids = combine_hashes(
            symbol_ids[group_starts[merged]],
            symbol_ids[group_starts[merged] + 1] if is_pair_step else sizes[merged],
        )
        symbol_ids = symbol_ids[group_starts[:-1]]
        ranks = ranks[group_starts[:-1]]
        offsets = offsets[group_starts]
        symbol_ids[merged] = merged_ids
        ranks[merged] = (
            offsets[merged + 1] - offsets[merged]
        ) << NODE_BITS | np.arange(n_nodes, n_nodes + len(merged))
        n_nodes += len(merged)
        parents = np.cumsum(is_group_start) - 1
        yield RecompressionStep(
            parents + can_merge_previous,
            parents - can_merge_next,
            ranks,
            merged_ids,
            offsets[merged],
        )
