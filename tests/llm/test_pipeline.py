import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.support import make_arrow_table, frame

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ra"],
    "bb": ["zug", "ach", "öst", "ing", "ver", "sch"],
}


def _text(rng, lang, n_words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def test_each_stage_produces_expected_output(spread_spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, _text(rng, lang, 60), lang, f"source {n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 45)
    ]
    question = _text(rng, "aa", 12)
    bad_rows = [
        (100, None, None, None),
        (101, "1 2 3", "aa", "source 0"),
        (102, clean_rows[7][1] + " zug", "bb", "source 0"),
    ]
    bad_rows += [(103, f"{_text(rng, 'aa', 40)} {question}", "aa", None)]
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, question)]),
        tmp_path / "benchmark.parquet",
    )
    docs = with_conflicting_columns(
        frame(spread_spark, DOCUMENTS_SCHEMA, clean_rows + bad_rows)
    )
    docs = docs.withColumns(
        {name: F.lit("own") for name in ("score", "size", "items", "position")}
    )
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spread_spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs, stage_outputs[name] = spread_spark.read.parquet(
            str(tmp_path / name)
        ), pq.read_table(tmp_path / name)
    ids = {name: table["doc_id"].to_pylist() for name, table in stage_outputs.items()}

    assert sorted(ids["language_id"]) == [*range(90), 102, 103]
    assert sorted(ids["near_duplicates"]) == [*range(90), 103]
    assert sorted(ids["decontamination"]) == list(range(90))
    assert Counter(doc_id % 3 for doc_id in ids["mixing"]) == {0: 56, 1: 22, 2: 11}
    shards = stage_outputs["sharding"].sort_by(
        [("shard", "ascending"), ("slot", "ascending")]
    )
    assert shards["doc_id"].to_pylist() == ids["mixing"]
    assert {
        value
        for name in ("score", "size", "items", "position")
        for value in shards[name].to_pylist()
    } == {"own"}


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", []),
        tmp_path / "benchmark.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
