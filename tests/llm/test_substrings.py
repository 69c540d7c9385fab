import random
from collections import Counter

import numpy as np
import pytest

from seriesmart.llm.arrays import mix64
from seriesmart.llm.recompression import find_anchors
from seriesmart.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check,
    documents,
    generate_words,
    split_words,
)


def _reference_deduplicate(texts, width):
    tokenized = [split_words(text) for text in texts]
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows, strict=True):
        removed = {
            start + i
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for i in range(width)
        }
        yield len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


@pytest.mark.parametrize(
    ("width", "alphabet"), [(1, 5), (2, 3), (7, 2), (35, 2), (35, 1000), (90, 3)]
)
def test_identical_windows_share_anchors_regardless_of_context(width, alphabet):
    rng = np.random.default_rng(width)
    periodic = [
        np.tile(rng.integers(alphabet, size=period), 150 // period)
        for period in (1, 2, 3, 7)
    ]
    passages = [*periodic, *rng.integers(alphabet, size=(6, 150))]
    slice_bounds = np.sort(rng.integers(150, size=(500, 2)))
    text = np.concatenate(
        [passages[rng.integers(10)][start:end] for start, end in slice_bounds]
    )
    windows = np.arange(len(text) - width + 1)
    anchor_ids, starts = find_anchors(mix64(text.astype(np.uint64) + 1), windows, width)
    seen = {}
    for window, anchor_id, offset in zip(
        windows, anchor_ids, starts - windows, strict=True
    ):
        assert 0 <= offset < width
        assert seen.setdefault(
            text[window : window + width].tobytes(), (anchor_id, offset)
        ) == (anchor_id, offset)
    assert len(seen) < len(windows)


def test_anchors_are_sparse_and_rarely_collide():
    text = mix64(np.random.default_rng(1).zipf(1.3, 50_000).astype(np.uint64))
    anchor_ids, starts = find_anchors(text, np.arange(len(text) - 34), 35)
    n_anchors = len(set(zip(anchor_ids, starts, strict=True)))
    assert n_anchors < len(text) / 7 and len(set(anchor_ids)) > 0.97 * n_anchors


@pytest.mark.parametrize("width", [3, 35, 70])
def test_deduplication_matches_brute_force_reference(spread_spark, width):
    rng = random.Random(width)
    passage = generate_words(rng, 200, 30)
    frequent_passage = generate_words(rng, width)
    excerpts = [
        passage[start : start + width + rng.randint(-2, 9)]
        for start in rng.choices(range(130), k=25)
    ]
    excerpts += [frequent_passage] * 30
    texts = [
        generate_words(rng, rng.randint(0, 50))
        + excerpt
        + generate_words(rng, rng.randint(0, 50))
        for excerpt in excerpts
    ]
    texts += [
        ["la"] * width,
        ["na"] * (width + 1),
        ["a", "b"] * width,
        generate_words(rng, width + 5) * 2,
    ]
    texts += [
        [word.upper() for word in frequent_passage],
        generate_words(rng, 20_000),
        *[generate_words(rng, 90)] * 2,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
    ]
    ids = [*range(len(texts) - 2), None, None]
    rows = collect_and_check(
        remove_duplicate_substrings(documents(spread_spark, texts, ids), width)
    )
    actual = [
        (row["n_words"], row["n_removed"], split_words(row["clean_text"]))
        for row in rows
    ]
    assert actual == list(_reference_deduplicate(texts, width))
    assert all(row["clean_text"] == row["text"] for row in rows if not row["spans"])


def test_distinguishes_rows_with_duplicate_ids(spark):
    rows = collect_and_check(
        remove_duplicate_substrings(
            documents(spark, ["a b c d\ne", "x b c d y z", "p q r"], [1, 1, 1]), 3
        )
    )
    assert sorted(row["clean_text"] for row in rows) == ["a \ne", "p q r", "x  y z"]
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
