"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel (see `string_kernel`).

A sentence's toxicity is that of its highest-scoring word, called its witness. Training uses multiple-instance
learning (Andrews et al., 2002), alternating between fitting the SVM to separate the witnesses of toxic sentences
from the words of clean ones, and reselecting the witnesses. When a label covers a longer text, all sentences of a
clean text are treated as clean, and the highest-scoring sentences of a toxic text as toxic.

The kernel is approximated on a small set of landmark words with the Nystroem method (Williams and Seeger, 2001), so
scoring cost is independent of the training set size. Logistic calibration converts a text's margins into its score.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.arrays import (
    expand_counts,
    counts_to_offsets,
    run_start_mask,
    to_struct_array,
)
from seriesmart.llm.sampling import balanced_sample, collect_texts
from seriesmart.llm.string_kernel import Spellings, encode_spellings
from seriesmart.llm.tables import expand_struct, pack_docs, unpack_docs
from seriesmart.llm.text import Words, text_udf

SAMPLE_ROWS = 3000
SAMPLE_BYTES = 8 << 20
N_LANDMARKS = 384

PASSES = 3
NEGATIVES_PER_PASS = 1500
# Data augmentation: the maximum number of witnesses copied with a character inserted, and their sample weight.
OBFUSCATED_PER_PASS = 1000
OBFUSCATED_WEIGHT = 0.5
SVM_COST = 4.0
STEM_WIDTHS = (4, 6, 8)
# A word's suspicion score is its log ratio from `_initial_word_scores` plus its margin. In addition to a toxic
# text's top sentence, others count as toxic if they score within this tolerance of it and reach the minimum score.
WORST_SENTENCE_TOLERANCE = 1.0
MIN_SUSPICION = 1.5

# Minimum number of consecutive single-character tokens to merge into one word, as in "w o r d".
MIN_SPACED_OUT = 4
ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


class Sentences(NamedTuple):
    """Tokenized sentences for a batch of texts.

    Sentence i belongs to text `texts[i]`, and `tokens[first[i]:first[i + 1]]` holds its indices into `spellings`.
    """

    words: pa.Array
    spellings: Spellings
    tokens: np.ndarray
    first: np.ndarray
    texts: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split on whitespace, lowercase, and remove non-alphanumeric characters, including those inside words."""
        tokenized = Words.of(texts)
        data = np.frombuffer(tokenized.data, np.uint8)
        text_ids = np.repeat(np.arange(len(texts)), tokenized.counts)
        is_single_char = tokenized.ends - tokenized.starts == 1
        is_word_start = run_start_mask(text_ids, is_single_char)
        run_lengths = np.diff(np.flatnonzero(np.append(is_word_start, True)))
        is_word_start |= ~is_single_char | np.repeat(
            run_lengths < MIN_SPACED_OUT, run_lengths
        )
        is_sentence_start = run_start_mask(text_ids) | np.roll(
            ENDS_SENTENCE[data[tokenized.ends - 1]] | (data[tokenized.ends] == 10), 1
        )
        is_sentence_start = is_sentence_start[is_word_start]
        text_ids = text_ids[is_word_start]

        raw = tokenized.strings(is_word_start).dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw.dictionary), r"[^\pL\pN]+", ""
        ).dictionary_encode()
        spellings, spelling_word_ids = encode_spellings(normalized.dictionary)
        spelling_counts = np.bincount(
            spelling_word_ids, minlength=len(normalized.dictionary)
        )
        word_ids = normalized.indices.to_numpy()[raw.indices.to_numpy()]
        positions, offsets = expand_counts(spelling_counts[word_ids])
        starts = np.flatnonzero(run_start_mask(np.cumsum(is_sentence_start)[positions]))
        tokens = counts_to_offsets(spelling_counts)[word_ids[positions]] + offsets
        words = normalized.dictionary.take(spelling_word_ids)
        return cls(
            words,
            spellings,
            tokens,
            np.append(starts, len(tokens)),
            text_ids[positions[starts]],
            len(texts),
        )

    def witnesses(self, margins: np.ndarray) -> np.ndarray:
        """Return the index of the spelling with the highest margin in each sentence."""
        order = np.argsort(margins, kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return order[np.maximum.reduceat(ranks[self.tokens], self.first[:-1])]

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return calibration features per text: intercept, maximum sentence toxicity and length-normalized toxicity."""
        toxicity = (
            np.clip(
                (np.maximum.reduceat(margins[self.tokens], self.first[:-1]) + 1) / 2,
                0,
                1,
            )
            ** 2
        )
        max_toxicity = np.zeros(self.n_texts)
        np.maximum.at(max_toxicity, self.texts, toxicity)
        n_words = np.bincount(self.texts, np.diff(self.first), self.n_texts)
        density = (
            np.bincount(self.texts, toxicity**2, self.n_texts) * 100 / (n_words + 100)
        )
        return np.column_stack(
            [np.ones(self.n_texts), max_toxicity, np.sqrt(np.minimum(density, 1))]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM and its calibration curve.

    A word's margin is `bias` plus the sum of its kernel values against `landmarks`, weighted by `coefficients`.
    """

    landmarks: Spellings
    coefficients: np.ndarray
    bias: float
    curve: np.ndarray

    @cached_property
    def table(self) -> np.ndarray:
        return self.landmarks.weighted_sum(self.coefficients)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
    n_landmarks: int = N_LANDMARKS,
) -> ToxicityModel:
    """Train on the sentences or longer texts in `docs`, joined on `doc_id` to the `toxic` flag (1 or 0) in `labels`.

    Training uses a roughly class-balanced sample of whole texts, limited to `max_rows` rows and `max_bytes` in total.
    Null ids, texts and labels are skipped. If either class is missing, the model gives all texts the same score.
    """
    sampled_labels = balanced_sample(
        labels.selectExpr("doc_id", "int(toxic) > 0 AS label"), "doc_id", max_rows
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts, is_toxic = collect_texts(
        sample.groupBy("text", "label").agg(F.min("priority").alias("priority")),
        max_bytes,
    )
    return _fit(
        Sentences.of(texts), is_toxic.to_numpy(zero_copy_only=False), n_landmarks
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and `worst_word`, using only each row's full text.

    Null texts and texts without words get the score of a non-toxic text and a null `worst_word`. Duplicate rows get
    identical results, and empty input returns no rows.
    """
    score_udf = text_udf(
        partial(_score_texts, model), "score double, worst_word string", 4 << 20
    )
    scored = pack_docs(docs, expand_struct(score_udf("text"))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
    return unpack_docs(scored, "score", "predicted", "worst_word")


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    sentences = Sentences.of(texts)
    margins = sentences.spellings.products(model.table) + model.bias
    witnesses = sentences.witnesses(margins)
    order = np.argsort(margins[witnesses], kind="stable")
    max_ranks = np.full(len(texts), -1)
    np.maximum.at(max_ranks, sentences.texts[order], np.arange(len(order)))
    worst_words = sentences.words.take(witnesses[order]).take(
        pa.array(max_ranks, mask=max_ranks < 0)
    )
    score = _sigmoid(sentences.evidence(margins) @ model.curve)
    return to_struct_array(
        score=np.round(score, 6), worst_word=worst_words.cast(pa.string())
    )


def _fit(sentences: Sentences, is_toxic: np.ndarray, n_landmarks: int) -> ToxicityModel:
    spellings = sentences.spellings
    n_spellings = len(sentences.spellings.lengths)
    token_text_ids = np.repeat(sentences.texts, np.diff(sentences.first))
    pairs = np.sort(token_text_ids * n_spellings + sentences.tokens)
    text_ids, word_ids = np.divmod(pairs[run_start_mask(pairs)], max(n_spellings, 1))
    toxic_counts, clean_counts = (
        np.bincount(word_ids[is_toxic[text_ids] == label], minlength=n_spellings)
        for label in (True, False)
    )
    if not (toxic_counts.any() and clean_counts.any()):
        prior = np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 2))
        return ToxicityModel(
            spellings.take(word_ids[:0]), np.zeros(0), -1.0, np.array([prior, 0, 0])
        )

    rng = np.random.default_rng(0)
    clean_words = np.flatnonzero(clean_counts)
    negatives = rng.permutation(clean_words)[:NEGATIVES_PER_PASS]
    margins = word_scores = initial_scores = _initial_word_scores(
        spellings, toxic_counts, clean_counts
    )
    for _ in range(PASSES):
        positives, votes = np.unique(
            _toxic_witnesses(sentences, is_toxic, word_scores), return_counts=True
        )
        hard_negatives = clean_words[
            np.argsort(-margins[clean_words], kind="stable")[:NEGATIVES_PER_PASS]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        top_positives = positives[np.lexsort((-margins[positives], -votes))][
            : n_landmarks // 2
        ]
        negative_candidates = np.append(
            hard_negatives[: n_landmarks // 4], rng.permutation(negatives)
        )
        landmarks = spellings.take(
            np.unique(np.append(top_positives, negative_candidates)[:n_landmarks])
        )
        obfuscated = rng.choice(
            positives, min(votes.sum(), OBFUSCATED_PER_PASS), p=votes / votes.sum()
        )
        examples = spellings.take(
            np.concatenate([obfuscated, positives, negatives])
        ).with_gaps(len(obfuscated), rng)
        labels = np.repeat(
            [1.0, -1.0], [len(obfuscated) + len(positives), len(negatives)]
        )
        sample_weights = np.concatenate(
            [
                np.full(len(obfuscated), OBFUSCATED_WEIGHT),
                votes,
                clean_counts[negatives],
            ]
        )
        coefficients, bias = _fit_svm(examples, labels, sample_weights, landmarks)
        margins = spellings.products(landmarks.weighted_sum(coefficients)) + bias
        word_scores = initial_scores + np.minimum(margins, 1)
    return ToxicityModel(
        landmarks,
        coefficients,
        bias,
        _fit_calibration(sentences.evidence(margins), is_toxic),
    )


def _initial_word_scores(
    spellings: Spellings, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word by the highest smoothed log ratio of toxic to clean frequency among its character n-grams."""
    odds = toxic_counts.sum() / clean_counts.sum()
    scores = np.full(len(toxic_counts), -np.inf)
    for width in STEM_WIDTHS:
        word_ids, ngrams = spellings.stretches(width)
        ngrams = np.unique(ngrams, return_inverse=True)[1]
        toxic_freq, clean_freq = (
            np.bincount(ngrams, counts[word_ids])
            for counts in (toxic_counts, clean_counts)
        )
        np.maximum.at(
            scores, word_ids, np.log((toxic_freq + 2) / (clean_freq * odds + 2))[ngrams]
        )
    return scores


def _toxic_witnesses(
    sentences: Sentences, is_toxic: np.ndarray, word_scores: np.ndarray
) -> np.ndarray:
    """Return the witnesses of each toxic text's highest-scoring sentence and of those that score close to it."""
    witnesses = sentences.witnesses(word_scores)
    text_ids, rank = expand_counts(
        np.bincount(sentences.texts, minlength=sentences.n_texts)
    )
    ranked_witnesses = witnesses[np.lexsort((-word_scores[witnesses], sentences.texts))]
    max_scores = word_scores[ranked_witnesses[np.arange(len(rank)) - rank]]
    meets_threshold = word_scores[ranked_witnesses] >= np.maximum(
        max_scores - WORST_SENTENCE_TOLERANCE, MIN_SUSPICION
    )
    return ranked_witnesses[is_toxic[text_ids] & ((rank == 0) | meets_threshold)]


def _fit_svm(
    examples: Spellings,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: Spellings,
) -> tuple[np.ndarray, float]:
    """Minimize squared hinge loss on Nystroem features with Newton's method. Return the landmark weights and bias."""
    eigvals, eigvecs = np.linalg.eigh(landmarks.kernel(landmarks).astype(np.float64))
    whitening = (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )
    features = np.pad(
        examples.kernel(landmarks) @ whitening, ((0, 0), (0, 1)), constant_values=1
    )
    ridge = np.diag(np.append(np.full(whitening.shape[1], 1 / (2 * SVM_COST)), 1e-6))
    is_active = np.ones(len(labels), bool)
    for _ in range(20):
        weighted = features[is_active].T * sample_weights[is_active].astype(np.float32)
        weights = np.linalg.solve(
            weighted @ features[is_active] + ridge, weighted @ labels[is_active]
        )
        was_active = is_active
        is_active = labels * (features @ weights.astype(np.float32)) < 1
        if np.array_equal(is_active, was_active):
            break
    return whitening @ weights[:-1], float(weights[-1])


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with balanced class weights."""
    weights = np.where(is_toxic, 1 / is_toxic.sum(), 1 / (~is_toxic).sum())
    coefficients = np.zeros(features.shape[1])
    ridge = np.diag([1e-6, 2e-3, 2e-3])
    for _ in range(25):
        scores = _sigmoid(features @ coefficients)
        hessian = (features.T * weights * scores * (1 - scores)) @ features + ridge
        coefficients -= np.linalg.solve(
            hessian, features.T @ (weights * (scores - is_toxic)) + ridge @ coefficients
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
