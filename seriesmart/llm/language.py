"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. One linear support vector machine (SVM) per bit predicts that bit from a text's hashed
n-grams. The predicted language is the one whose codeword minimises the loss against the SVM margins, with each bit
weighted by its classifier's accuracy on that language (loss-weighted decoding; Escalera et al., 2008).
"""

import re
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.arrays import run_start_mask, to_struct_array
from seriesmart.llm.sampling import balanced_sample, collect_texts
from seriesmart.llm.tables import expand_struct, pack_docs, unpack_docs
from seriesmart.llm.text import concat_texts, text_udf

UNDETERMINED = "und"
MIN_SCORE = 0.05
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 32 << 20

NGRAM_BYTES = (2, 4)
FEATURE_BITS = 17
TEXTS_PER_SORT = 256
EXCERPT_CHARACTERS = 30
EPOCHS = 5
SVM_COST = 2.0

# Up to this many languages, use an exhaustive code with one bit per binary split of the languages.
MAX_EXHAUSTIVE = 6
LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class NgramVectors(NamedTuple):
    """Sparse unit vectors in CSR format: text i has the `features` and `values` in `first[i]:first[i + 1]`."""

    first: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Per-language `codewords` (-1 or 1) and bit `reliability`, and the classifier `weights` for each bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text's margins against each codeword."""
        pos_weights = self.reliability * (self.codewords > 0)
        neg_weights = self.reliability * (self.codewords < 0)
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T


def fit_language_model(
    labelled: DataFrame, max_rows: int = SAMPLE_ROWS, max_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, ignoring null labels.

    Training uses at most `max_rows` distinct full texts, roughly balanced by language, and `max_bytes` in total. A
    short excerpt of each is added to improve accuracy on short texts. Texts without letters are ignored.
    """
    training_data = labelled.select("text", F.col("lang").alias("label"))
    texts, labels = collect_texts(
        balanced_sample(training_data, "text", max_rows), max_bytes
    )
    texts, labels = (column.filter(_has_letter(texts)) for column in (texts, labels))
    languages, class_ids = np.unique(
        np.array(labels.to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(0)
    codewords = _generate_codewords(len(languages), rng)

    excerpts = pa.array(
        [_sample_excerpt(text.as_py(), rng) for text in texts], texts.type
    )
    examples = [*_vectorize_texts(texts), *_vectorize_texts(excerpts)]
    class_ids = np.tile(class_ids, 2)
    weights, is_correct = _fit_bit_classifiers(examples, codewords[class_ids], rng)
    n_correct = np.ones(codewords.shape)
    np.add.at(n_correct, class_ids, is_correct)
    return LanguageModel(
        tuple(languages),
        codewords,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `lang_pred`, `score`, `runner_up` and `ambiguous`, using only each row's full text.

    `score` is the relative loss reduction of the best codeword over the runner-up: 0 for a tie, which is broken
    alphabetically, and near 1 for a confident prediction. A text is `ambiguous` if its score is below `min_score`.

    Null texts, texts without letters, and all texts under a model with no languages get `und` with score 0 and
    are ambiguous. A single-language model predicts that language with score 1. Duplicate rows get identical
    results, and empty input returns no rows.
    """
    decode_udf = text_udf(
        partial(_decode, model), "lang_pred string, score double, runner_up string"
    )
    predictions = pack_docs(docs, expand_struct(decode_udf("text")))
    is_ambiguous = (F.col("score") < min_score) | (F.col("lang_pred") == UNDETERMINED)
    return unpack_docs(
        predictions.withColumn("ambiguous", is_ambiguous),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def _decode(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    n_languages = len(model.languages)
    margins = np.zeros((len(texts), len(model.weights)))
    for start in range(0, len(texts), TEXTS_PER_SORT):
        offsets, features, values = _extract_ngram_features(
            texts[start : start + TEXTS_PER_SORT]
        )
        for bit, weights in enumerate(model.weights):
            margins[start : start + TEXTS_PER_SORT, bit] = np.add.reduceat(
                weights[features] * values, offsets[:-1]
            )
    # Pad with two effectively infinite losses in case the model has fewer than two languages.
    losses = np.pad(
        model.losses(margins), ((0, 0), (0, 2)), constant_values=np.finfo(float).max
    )
    ranking = np.argsort(losses, axis=1, kind="stable")[:, :2]
    best_loss, runner_up_loss = np.take_along_axis(losses, ranking, axis=1).T
    has_letter = _has_letter(texts)
    ranking[~has_letter] = n_languages
    return to_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED], pa.string()).take(
            ranking[:, 0]
        ),
        score=np.round(has_letter * (1 - best_loss / runner_up_loss), 9),
        runner_up=pa.array([*model.languages, None, None], pa.string()).take(
            ranking[:, 1]
        ),
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _extract_ngram_features(texts: pa.Array) -> NgramVectors:
    """Return square roots of each text's relative byte n-gram frequencies, ignoring case, digits and punctuation."""
    data, text_offsets = concat_texts(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.binary()), b"   ", b"")
    )
    data = data.translate(LETTERS_ONLY)
    windows = np.ndarray(text_offsets[-1], "<u4", data, strides=(1,)).copy()
    text_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(text_offsets)
    )
    # Skip n-grams that start with two spaces: they are outside any word, and at a text's end would overlap the next.
    is_valid = windows & 0xFFFF != 0x2020
    is_valid[text_offsets[:-1]] = True
    windows, text_keys = windows[is_valid], text_keys[is_valid]
    hashed = [
        (windows & (1 << 8 * n) - 1) * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
        | text_keys
        for n in NGRAM_BYTES
    ]
    keys = np.sort(np.concatenate(hashed))
    starts = np.flatnonzero(run_start_mask(keys))
    keys, counts = keys[starts].astype(np.int64), np.diff(starts, append=len(keys))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    totals = np.repeat(np.add.reduceat(counts, offsets[:-1]), np.diff(offsets))
    return NgramVectors(
        offsets, keys & (1 << FEATURE_BITS) - 1, np.sqrt(counts / totals)
    )


def _vectorize_texts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    vectors = []
    for start in range(0, len(texts), TEXTS_PER_SORT):
        offsets, features, values = _extract_ngram_features(
            texts[start : start + TEXTS_PER_SORT]
        )
        columns = features.astype(np.int32), values.astype(np.float32)
        vectors += zip(
            *(np.split(column, offsets[1:-1]) for column in columns), strict=True
        )
    return vectors


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    """Return a short random excerpt, trimmed to whole words unless that would leave it empty."""
    start = rng.integers(max(len(text) - EXCERPT_CHARACTERS, 1))
    excerpt = text[start : start + EXCERPT_CHARACTERS]
    return re.sub(r"^\S*|\S*$", "", excerpt).strip() or excerpt


def _generate_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Return the exhaustive code or, for many languages, the random code with the largest minimum Hamming distance."""
    if n_languages <= MAX_EXHAUSTIVE:
        splits = np.arange(1, 1 << max(n_languages - 1, 1))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    shape = (n_languages, int(np.ceil(10 * np.log2(n_languages))))
    return min(
        (rng.choice([-1.0, 1.0], shape) for _ in range(100)),
        key=lambda c: np.triu(c @ c.T, 1).max(),
    )


def _fit_bit_classifiers(
    examples: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the SVMs for all bits at once by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).

    Returns the weights, and which bits of each example were predicted correctly just before its first update.
    """
    weights = np.zeros((1 << FEATURE_BITS, targets.shape[1]), np.float32)
    duals = np.zeros(targets.shape)
    is_correct = np.zeros(targets.shape)
    ridge = 1 / (2 * SVM_COST)
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            active_weights = weights.take(features, axis=0)
            margins = targets[i] * (values @ active_weights)
            if epoch == 0:
                is_correct[i] = margins > 0
            step = np.maximum((1 - margins - ridge * duals[i]) / (1 + ridge), -duals[i])
            if step.any():
                duals[i] += step
                weights[features] = active_weights + np.outer(
                    values, (step * targets[i]).astype(np.float32)
                )
    return np.ascontiguousarray(weights.T), is_correct
