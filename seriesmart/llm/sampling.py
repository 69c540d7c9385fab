"""Bounded, deterministic sampling of labelled rows for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.sources.files import materialized

MAX_LABELS = 1000
MAX_SHARE = 0.1


def balanced_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct (`key`, `label`) pairs by a hash of `key`, roughly balanced across labels.

    When sorted by `priority`, every prefix is also a balanced sample. Rows with a null label are dropped.
    """
    counts = (
        df.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can tell at most {MAX_LABELS} labels apart")
    label_count = (
        F.create_map(*(F.lit(value) for row in counts for value in row))[F.col("label")]
        if counts
        else F.lit(0)
    )
    priority = F.shiftrightunsigned(F.xxhash64(key), 11) / 2**53 * label_count
    candidates = df.select(key, "label", priority.alias("priority")).dropna()
    candidates = candidates.filter(
        F.col("priority") * len(counts) < max_rows
    ).distinct()
    return candidates.orderBy("priority", "label").limit(max_rows)


def collect_texts(sample: DataFrame, max_bytes: int) -> tuple[pa.Array, pa.Array]:
    """Collect a sample's untruncated texts and labels in priority order, up to `max_bytes` of text.

    Texts larger than `MAX_SHARE` of that budget are skipped so that they don't dominate the sample.
    """
    with_sizes = sample.select(
        "text", "label", "priority", F.octet_length("text").alias("bytes")
    )
    with materialized(
        with_sizes.filter(F.col("bytes").between(1, MAX_SHARE * max_bytes))
    ) as candidates:
        sizes = candidates.select("priority", "bytes").toArrow().sort_by("priority")
        over_budget_priorities = sizes["priority"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
        ]
        table = candidates.filter(
            F.col("priority") < float(over_budget_priorities.min(initial=np.inf))
        ).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("priority", "label", "text")]
    )
    return table["text"].combine_chunks(), table["label"].combine_chunks()
