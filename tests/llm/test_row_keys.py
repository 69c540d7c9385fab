"""Test that rows with duplicate or null IDs are distinguished by their text."""

import pytest
from pyspark.sql import functions as F

from seriesmart.llm.jaccard import near_duplicate_groups
from seriesmart.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import collect_and_check, documents


@pytest.fixture(scope="module")
def colliding_texts(spark):
    """Return two unrelated eight-word texts whose 32-bit hashes collide, as expected in a few hundred thousand rows."""
    texts = spark.range(400_000).selectExpr(
        "regexp_replace(md5(string(id)), '(....)', '$1 ') AS text"
    )
    bounds_by_hash = texts.groupBy(F.hash("text")).agg(
        F.min("text").alias("first"), F.max("text").alias("last")
    )
    return min(bounds_by_hash.filter("first < last").select("first", "last").collect())


@pytest.mark.parametrize("shared_id", [None, 7])
def test_removes_duplicate_substrings_despite_hash_collision(
    spark, colliding_texts, shared_id
):
    unique, repeated = colliding_texts
    rows = collect_and_check(
        remove_duplicate_substrings(
            documents(spark, [unique, repeated, repeated], [shared_id, shared_id, 1]), 4
        )
    )
    assert sorted((row["text"], row["n_removed"]) for row in rows) == [
        (unique, 0),
        (repeated, 8),
        (repeated, 8),
    ]


def test_groups_near_duplicates_despite_hash_collision(spark, colliding_texts):
    unique, repeated = colliding_texts
    rows = collect_and_check(
        near_duplicate_groups(documents(spark, [unique, repeated, repeated], [7, 7, 1]))
    )
    assert sorted(row["component_id"] for row in rows) == [1, 1, 7]
