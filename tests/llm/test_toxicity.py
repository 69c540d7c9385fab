"""Tests for toxicity scoring. All sentences and obfuscated insults are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from seriesmart.llm import toxicity
from seriesmart.llm.string_kernel import DECAY, encode_spellings
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_and_check, documents
from tests.support import frame

INSULTS = ["nitwit", "dunderhead", "blockhead", "numbskull"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def _reference_similarity(word_a, word_b):
    def extract_features(word):
        padded, weights = f"#{word}#", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i)
        return weights

    def dot_product(left, right):
        return sum(
            weight * extract_features(right)[subsequence]
            for subsequence, weight in extract_features(left).items()
        )

    return dot_product(word_a, word_b) / np.sqrt(
        dot_product(word_a, word_a) * dot_product(word_b, word_b)
    )


def _make_sentence(rng, insult=None):
    words = [
        "".join(rng.choices("abdehiklmnorstu", k=rng.randint(2, 7))) for _ in range(8)
    ]
    if insult:
        words[rng.randrange(8)] = insult
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        _make_sentence(rng, rng.choice(INSULTS) if n % 5 == 0 else None)
        for n in range(600)
    ] + [None, "x"]
    labels = [(n, int(n % 5 == 0)) for n in range(601)] + [
        (0, 1),
        (601, None),
        (None, 1),
        (999, 1),
    ]
    return toxicity.fit_toxicity(
        documents(spark, texts), frame(spark, LABELS_SCHEMA, labels), n_landmarks=128
    )


def test_kernel_matches_subsequence_enumeration():
    words = ["a", "banana", "bandana", "nitwit", "nixtwit", "größe"]
    spellings, _ = encode_spellings(pa.array(words))
    expected = np.array(
        [
            [_reference_similarity(word_a, word_b) for word_b in words]
            for word_a in words
        ]
    )
    np.testing.assert_allclose(spellings.kernel(spellings), expected, atol=1e-5)
    weights = np.linspace(-1, 2, len(words))
    np.testing.assert_allclose(
        spellings.products(spellings.weighted_sum(weights)),
        expected @ weights,
        atol=1e-5,
    )


def test_classifies_unseen_sentences(spark, model):
    rng = random.Random(2)
    texts = [
        _make_sentence(rng, rng.choice(INSULTS) if n % 2 else None) for n in range(400)
    ]
    rows = collect_and_check(toxicity.score_toxicity(documents(spark, texts), model))
    assert np.mean([row["predicted"] == row["doc_id"] % 2 for row in rows]) > 0.98
    assert {row["worst_word"] for row in rows[1::2]} == set(INSULTS)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "n.i.t.w.i.t",
        "n i t w i t",
        "nitxwit",
        "dunderrhead",
        "blckhead",
        "NUMB_SKULL",
        "bl0ckhead",
    ]
    texts = [
        _make_sentence(random.Random(n), word) for n, word in enumerate(obfuscated)
    ]
    assert all(
        row["predicted"]
        for row in collect_and_check(
            toxicity.score_toxicity(documents(spark, texts), model)
        )
    )


def test_handles_edge_cases_and_toxicity_at_end_of_long_text(spark, model):
    long_text = "The end is still far. " * 5000 + "You nitwit. " * 300
    docs = documents(spark, [*EDGE_CASE_TEXTS, long_text] * 2)
    rows = collect_and_check(toxicity.score_toxicity(docs, model))
    assert [row["predicted"] for row in rows] == ([0] * len(EDGE_CASE_TEXTS) + [1]) * 2
    assert all(0 <= row["score"] <= 1 for row in rows) and rows[0]["worst_word"] is None
    assert toxicity.score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, 0)]])
def test_returns_scores_with_insufficient_labels(spark, labels):
    docs = documents(spark, ["the same", "the same", None])
    rows = collect_and_check(
        toxicity.score_toxicity(
            docs, toxicity.fit_toxicity(docs, frame(spark, LABELS_SCHEMA, labels))
        )
    )
    assert all(0 <= row["score"] <= 0.51 for row in rows)
