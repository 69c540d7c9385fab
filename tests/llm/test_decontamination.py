import random
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from seriesmart.llm.decontamination import decontaminate
from seriesmart.llm.fm_index import FMIndex, suffix_array
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_and_check,
    documents,
    generate_words,
)
from tests.support import frame

BENCHMARK_SCHEMA = "item_id bigint, text string"


def _tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def _reference_decontaminate(text, items, window):
    words = _tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = _tokenize(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for start in range(len(words)) if width else ():
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        [word for i, word in enumerate(words) if i not in hit_positions],
    )


@pytest.mark.parametrize(("length", "alphabet"), [(1, 1), (63, 1), (500, 2), (700, 40)])
def test_fm_index_finds_all_occurrences(length, alphabet):
    rng = np.random.default_rng(length)
    text = rng.integers(1, alphabet + 1, length)
    terminated = [*text, 0]
    assert list(suffix_array(np.array(terminated))) == sorted(
        range(length + 1), key=lambda start: terminated[start:]
    )
    patterns = rng.choice(text, (60, 5))
    lengths = rng.integers(1, 6, 60)
    expected = {
        (pattern_index, start)
        for pattern_index, (pattern, size) in enumerate(
            zip(patterns, lengths, strict=True)
        )
        for start in range(length)
        if terminated[start : start + size] == list(pattern[:size])
    }
    assert sorted(
        zip(*FMIndex(text).occurrences(patterns, lengths), strict=True)
    ) == sorted(expected)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "block_bytes": 150}])
def test_matches_brute_force_scan_regardless_of_shard_and_block_size(
    spread_spark, sizes
):
    rng = random.Random(1)
    items = [
        (n, " ".join(generate_words(rng, rng.randint(3, 12), 7))) for n in range(12)
    ]
    items += [
        items[0],
        (None, "ZwöLF-boxkämpfer jagen"),
        (20, None),
        (21, "..."),
        (22, "not in the corpus"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            ", ".join(generate_words(rng, rng.randint(1, 60), 7)).upper()
            for _ in range(150)
        ),
    ]
    texts += [" ".join(generate_words(rng, 20_000, 7)), items[3][1], items[3][1]]
    docs = documents(spread_spark, texts)
    benchmark = frame(spread_spark, BENCHMARK_SCHEMA, items)
    rows = collect_and_check(decontaminate(docs, benchmark, window=4, **sizes))
    actual = [
        (row["n_words"], row["n_hit"], row["items"], _tokenize(row["clean_text"]))
        for row in rows
    ]
    assert actual == [_reference_decontaminate(text, items, 4) for text in texts]
    assert (
        0.2 < np.mean([row["contaminated"] for row in rows]) < 0.9
        and rows[0]["clean_text"] is None
    )


def test_spans_merge_and_never_cross_documents(spark):
    docs = (
        documents(spark, ["Keep: a B c; d! Keep a b", "c d"])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    first, second = collect_and_check(
        decontaminate(docs, frame(spark, BENCHMARK_SCHEMA, [(7, "a b c d")]), window=3)
    )
    assert (first["spans"], first["clean_text"]) == (
        [{"start": 1, "end": 5}],
        "Keep: ! Keep a b",
    )
    assert not second["contaminated"]


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark = frame(spark, BENCHMARK_SCHEMA, [(1, "one")])
    assert [
        row["n_hit"]
        for row in collect_and_check(
            decontaminate(documents(spark, ["one"]), benchmark.limit(0))
        )
    ] == [0]
    assert [
        row["n_words"]
        for row in collect_and_check(decontaminate(documents(spark, [None]), benchmark))
    ] == [0]
    assert decontaminate(documents(spark, []), benchmark).isEmpty()


def test_each_pass_checkpoints_only_matched_rows(spark):
    items = [(n, f"w{n} w{n + 1} w{n + 2}") for n in range(3)]
    texts = ["w0 w1 w2 w3 w4 stays"] * 2 + [
        "w2 w3 w4",
        None,
        *(f"clean {n}" for n in range(50)),
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result = decontaminate(
        documents(spark, texts, [None] * len(texts)),
        frame(spark, BENCHMARK_SCHEMA, items),
        block_bytes=9,
    )
    hits = sorted((row["n_hit"], row["items"]) for row in collect_and_check(result))
    assert hits == [(0, [])] * 51 + [(3, ["2"])] + [(5, ["0", "1", "2"])] * 2
    assert (
        sum(
            pq.read_table(path).num_rows
            for path in set(checkpoint_dir.iterdir()) - existing_paths
        )
        <= len(items) + 2
    )
