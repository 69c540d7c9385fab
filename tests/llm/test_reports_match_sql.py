"""Validate the built-in reports on the test corpus against reference SQL or held-out labels."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seriesmart.llm import queries, sql
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_overlap",
        "embedding_duplicates",
        "similar_documents",
        "repeated_passages",
    ],
)
def test_report_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{medium_dir}/{table}.parquet'"
            )
        expected = pa.table(conn.sql(getattr(sql, name.upper())))
    assert_same_table(getattr(queries, name)(spark, medium_dir).toArrow(), expected)


def _join_source_table(result, data_dir, table):
    return (
        result.toArrow()
        .to_pandas()
        .merge(pq.read_table(f"{data_dir}/{table}.parquet").to_pandas())
    )


def test_language_predictions_are_accurate_on_held_out_set(spark, medium_dir):
    result = _join_source_table(
        queries.predicted_languages(spark, medium_dir), medium_dir, "documents"
    )
    assert list(result["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result["doc_id"]
    ]
    assert (result["lang_pred"] == result["lang"])[result["held_out"]].mean() > 0.97
    assert result["score"].between(0, 1).all() and result["ambiguous"].mean() < 0.01


def test_detects_toxic_documents_in_held_out_set(spark, medium_dir):
    result = _join_source_table(
        queries.toxicity_scores(spark, medium_dir), medium_dir, "labels"
    ).query("held_out")
    assert result.query("toxic == 1")["predicted"].mean() > 0.75
    assert result.query("toxic == 0")["predicted"].mean() < 0.06


def test_manifest_balances_shards_and_colocates_duplicate_texts(spark, medium_dir):
    result = _join_source_table(
        queries.shard_manifest(spark, medium_dir), medium_dir, "documents"
    )
    assert list(result["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in result["text"]
    ]
    assert list(result["size"]) == [len(text.encode()) + 1 for text in result["text"]]
    assert result.groupby("text")["shard"].nunique().max() == 1
    sizes = result.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16)) and sizes.max() < 1.05 * sizes.mean()


def test_source_mix_matches_target_weights(spark, medium_dir):
    result = _join_source_table(
        queries.source_mix(spark, medium_dir), medium_dir, "documents"
    )
    sources = result.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    weights = np.resize([5, 2, 1], len(sources))
    np.testing.assert_allclose(
        sources["target"], result["size"].sum() * weights / weights.sum()
    )
    assert ((sources["taken"] - sources["target"]).abs() <= sources["size"] / 2).all()
    assert result["doc_id"].is_unique and (result["taken"] <= 3 * result["size"]).all()
