import random

import numpy as np
import pytest

from seriesmart.llm import language
from seriesmart.llm.sampling import balanced_sample, collect_texts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_and_check,
    documents,
)
from tests.support import frame


def _generate_text(rng, language_id, n_words):
    """Generate text in a synthetic language whose syllables are determined by `language_id`."""
    lang_rng = random.Random(language_id)
    syllables = [
        lang_rng.choice("bdfgklmnprstжш") + lang_rng.choice("aeiouäé")
        for _ in range(15)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def _fit_model(spark, n_languages):
    rng = random.Random(1)
    rows = [
        {
            "text": _generate_text(rng, n % n_languages, 40),
            "lang": f"l{n % n_languages}",
        }
        for n in range(300)
    ]
    rows += [{"text": text, "lang": "no letters"} for text in (None, "", "12 34")] + [
        {"text": "unlabelled"}
    ]
    return language.fit_language_model(frame(spark, DOCUMENTS_SCHEMA, rows))


@pytest.mark.parametrize("n_languages", [1, 2, 4, 9])
def test_identifies_language_of_unseen_texts(spark, n_languages):
    model = _fit_model(spark, n_languages)
    rng = random.Random(2)
    assert model.languages == tuple(f"l{n}" for n in range(n_languages))
    texts = [_generate_text(rng, n % n_languages, 10).upper() for n in range(200)]
    rows = collect_and_check(
        language.identify_languages(documents(spark, texts), model)
    )
    assert (
        np.mean([row["lang_pred"] == f"l{row['doc_id'] % n_languages}" for row in rows])
        > 0.98
    )
    assert np.mean([row["ambiguous"] for row in rows]) < 0.02


def test_corrects_single_bit_errors_and_flags_mixed_language_text(spark):
    model = _fit_model(spark, 4)
    for bit in range(7):
        corrupted = model.codewords * np.where(np.arange(7) == bit, -1, 1)
        assert list(model.losses(corrupted).argmin(axis=1)) == [0, 1, 2, 3]
    rng = random.Random(3)
    texts = [
        _generate_text(rng, 0, 2000),
        f"{_generate_text(rng, 0, 1000)} {_generate_text(rng, 1, 1000)}",
    ]
    monolingual, mixed = collect_and_check(
        language.identify_languages(documents(spark, texts), model, min_score=0.3)
    )
    assert (
        not monolingual["ambiguous"]
        and mixed["ambiguous"]
        and {mixed["lang_pred"], mixed["runner_up"]} == {"l0", "l1"}
    )


def test_handles_edge_cases_and_does_not_truncate_long_text(spark):
    texts = [*EDGE_CASE_TEXTS, "1 " * 100_000 + _generate_text(random.Random(4), 1, 20)]
    docs = documents(spark, texts * 2)
    model = _fit_model(spark, 2)
    results = [
        (row["lang_pred"], row["score"])
        for row in collect_and_check(language.identify_languages(docs, model))
    ]
    assert results[: len(texts)] == results[len(texts) :]
    assert results[:4] == [("und", 0)] * 4 and results[-1][0] == "l1"
    assert all(
        lang in model.languages and 0 <= score <= 1
        for lang, score in results[4 : len(texts)]
    )

    untrained_predictions = language.identify_languages(
        docs, language.fit_language_model(docs.limit(0))
    )
    assert {
        (row["lang_pred"], row["score"])
        for row in collect_and_check(untrained_predictions)
    } == {("und", 0)}
    assert language.identify_languages(docs.limit(0), model).isEmpty()


def test_samples_are_balanced_and_bounded(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'a copy', lpad(id, 6)) AS text", "id < 600 AS label"
    )
    sample = balanced_sample(df, "text", 200)
    counts = dict(sample.groupBy("label").count().collect())
    assert sum(counts.values()) <= 200 and min(counts.values()) > 45
    assert len(collect_texts(sample, max_bytes=6 * 50)[0]) == 50
