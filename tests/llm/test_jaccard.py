import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from seriesmart.llm import jaccard
from seriesmart.llm.parity import Sketcher, shingle_sets
from seriesmart.sources.files import materialize
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_and_check,
    documents,
    find_connected_components,
    generate_words,
    split_words,
)
from tests.support import collect_row_counts, measure_shuffle


def _shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def _find_similar_pairs(sets, threshold):
    pairs = combinations(range(len(sets)), 2)
    return [
        (i, j)
        for i, j in pairs
        if sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])
    ]


def _apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.choice([0, len(words), rng.randrange(len(words))])
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(1, 2)
        )
    return words


def _make_corpus():
    """Build a corpus with clusters of documents near the similarity threshold, at various lengths.

    Also includes a transitive chain, a large cluster of near misses, shared boilerplate and exact duplicates.
    """
    rng, texts = random.Random(1), []
    for size in (4, 9, 14, 20, 33, 50, 77, 120, 400):
        base = generate_words(rng, size)
        texts += [
            _apply_random_edits(rng, base, rng.randint(0, 1 + size // 40))
            for _ in range(12)
        ]
    chain = generate_words(rng, 250)
    cluster_base = generate_words(rng, 130)
    boilerplate = generate_words(rng, 60)
    texts += [chain[start : start + 100] for start in range(0, 150, 4)]
    texts += [
        _apply_random_edits(rng, cluster_base, rng.randint(1, 4)) for _ in range(200)
    ]
    texts += [
        boilerplate + generate_words(rng, rng.randint(2, 20)) for _ in range(60)
    ] + [cluster_base[:70]] * 50
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", *map(" ".join, texts)]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_similar_sets_share_a_band_within_allowed_block_mismatches(threshold):
    texts = _make_corpus()
    sketcher = Sketcher(threshold)
    sets, (shingles, sizes) = [_shingles(text, 3) for text in texts], shingle_sets(
        pa.array(texts).fill_null(""), 3
    )
    assert list(sizes) == list(map(len, sets))
    bands = sketcher.blocks(shingles, sizes).to_pylist()
    sketches = sketcher.folded(shingles, sizes)

    def bands_match(left, right):
        shared = set(left["blocks"]) & set(right["blocks"])
        return shared and all(
            len(band["blocks"]) - len(shared) <= band["allowed"]
            for band in (left, right)
        )

    for i, j in _find_similar_pairs(sets, threshold):
        assert any(bands_match(left, right) for left in bands[i] for right in bands[j])
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
            sets[i] ^ sets[j]
        )


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"),
    [(3, 90, 4000), (5, 80, jaccard.TILE_SHINGLES)],
)
def test_groups_match_brute_force(spread_spark, width, percent, tile_shingles):
    texts = _make_corpus()
    sets = [_shingles(text, width) for text in texts]
    groups = jaccard.near_duplicate_groups(
        documents(spread_spark, texts), width, percent / 100, tile_shingles
    )
    expected = zip(
        map(len, sets),
        find_connected_components(
            len(sets), _find_similar_pairs(sets, Fraction(percent, 100))
        ),
        strict=True,
    )
    assert [
        (row["n_shingles"], row["component_id"]) for row in collect_and_check(groups)
    ] == list(expected)


def test_similarity_join_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = _make_corpus()
    sets = [_shingles(text, 3) for text in texts]
    edges = _find_similar_pairs(sets, Fraction(4, 5))
    members, pairs = jaccard.similar_pairs(
        documents(spark, texts), 3, 0.8, tile_shingles=9000
    )

    degrees = Counter(node for edge in edges for node in edge)
    class_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    assert [
        (row["class_id"], row["n_links"]) for row in collect_and_check(members)
    ] == [(class_id, degrees[n]) for n, class_id in enumerate(class_ids)]
    class_edges = [(i, j) for i, j in edges if (class_ids[i], class_ids[j]) == (i, j)]
    assert sorted(pairs.collect()) == [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j])) for i, j in class_edges
    ]


def test_deduplication_keeps_lowest_id_and_all_columns(spark):
    words = generate_words(random.Random(2), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-2])
    docs = documents(
        spark, [text, text, near_duplicate, text, None, None], [3, 3, 8, None, 9, 10]
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row["doc_id"] for row in collect_and_check(deduplicated)] == [3, 9, 10]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spread_spark):
    groups = [generate_words(random.Random(seed), 100) for seed in range(3)]
    texts = [" ".join(words[:length]) for words in groups for length in (100, 100, 98)]
    ids = [None, None, None, 4, 4, 4, None, -1, 0]
    docs = documents(spread_spark, [*texts, "by itself", "", ""], [*ids, 4, None, None])
    row_counts = collect_row_counts(
        jaccard.drop_near_duplicates(docs).selectExpr("doc_id", "left(text, 9)")
    )
    expected_rows = [
        (None, texts[0][:9]),
        (4, texts[3][:9]),
        (-1, texts[6][:9]),
        (4, "by itself"),
    ]
    assert row_counts == {**dict.fromkeys(expected_rows, 1), (None, ""): 2}


def test_handles_empty_input(spark):
    assert jaccard.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_no_text_is_shuffled(spread_spark):
    rng = random.Random(5)
    texts = [" ".join(rng.randbytes(50).hex() for _ in range(100)) for _ in range(200)]
    docs = materialize(documents(spread_spark, [*texts, texts[0] + " more"]))
    measurement = measure_shuffle(
        spread_spark,
        lambda: collect_row_counts(
            jaccard.near_duplicate_groups(docs, 3, 0.9), "component_id"
        ),
    )
    assert sorted(measurement.result.values()) == [1] * 199 + [2]
    assert measurement.n_bytes < sum(map(len, texts)) / 4
