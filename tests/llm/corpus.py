"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "Zwölf\x0bBoxkämpfer jagen 😀 \x00 Eva",
    "x" * 70_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "count",
    "group",
    "place",
    "piece",
    "start",
    "node",
    "digest",
    "row_id",
    "label",
    "a.b `c`",
]

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = [
        {"doc_id": ids[n] if ids else n, "text": text} for n, text in enumerate(texts)
    ]
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def collect_and_check(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect rows sorted by ID, nulls last, and assert that any conflicting columns present are unchanged."""
    rows = df.toArrow().sort_by(id_column).to_pylist()
    assert all(
        row.get(name, "own") == "own" for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
