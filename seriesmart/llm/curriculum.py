"""Mix data sources using weights that vary over the course of training.

A source's schedule is piecewise linear, with weights at evenly spaced knots from the start of training to the end.
Its integral is the source's cumulative token demand. The source's documents are shuffled, concatenated and repeated
for each epoch, and a document is scheduled when the demand reaches its midpoint. Its training position is the
cumulative demand of all sources at that point.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.tables import (
    with_range_buckets,
    pack_docs,
    bucket_totals,
    saved,
    unpack_docs,
    with_start_offsets,
)
from seriesmart.operators.numbering import assign_surrogate_keys

MAX_EPOCHS = 3


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text has a count of 0."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources in `docs`, sorted by code point with nulls last."""
    ranked = assign_surrogate_keys(
        docs.select("source").distinct(), "rank", [F.asc_nulls_last("source")]
    ).rows
    choices = F.lit([[float(weight) for weight in schedule] for schedule in schedules])
    return ranked.select(
        "source",
        choices[((F.col("rank") - 1) % len(schedules)).cast("int")].alias("weights"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its training `positions`.

    `schedules` has one row per `source`, with `weights` arrays of equal length (at least two). The token `budget`,
    which defaults to the total size of `docs`, is allocated in proportion to each schedule's integral. Targets are
    capped at `max_epochs` times the source size, and the excess is redistributed by weight. Documents are never
    split, so a source deviates from its target by at most half a document. `size` defaults to `word_count`.

    `positions` holds one token offset into the overall mix for each time the document is sampled. It is empty for
    unsampled documents, documents of null or zero size, and sources without a schedule. Null is treated as a
    regular source, duplicate rows count as separate documents, and empty input returns no rows. The result is
    deterministic for the given rows and `seed`.
    """
    size = F.greatest(
        word_count() if size is None else size.cast("long"), F.lit(0)
    ).alias("size")
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2).alias(
        "place"
    )
    bucketed = with_range_buckets(
        pack_docs(docs, F.col("source").alias("stream"), size, sort_key), 1 << 62
    )
    buckets = saved(
        bucket_totals(bucketed).withColumn(
            "key", F.struct(F.col("piece.stream").alias("source"))
        )
    )

    n_knots = _count_knots(schedules)
    trapezoids = (
        F.expr(f"(weights[{k}] + weights[{k + 1}]) / 2") for k in range(n_knots - 1)
    )
    areas = accumulate(trapezoids, initial=F.lit(0.0))
    integrals = schedules.select(
        F.struct("source").alias("key"), "weights", F.array(*areas).alias("areas")
    )
    sources = (
        buckets.select("key", "stream_size").distinct().join(integrals, "key", "left")
    )
    sources = saved(
        sources.withColumn("area", F.coalesce(F.element_at("areas", -1), F.lit(0.0)))
    )
    sources = _with_targets(sources, budget, max_epochs)
    rates = sources.agg(
        *(
            F.expr(f"sum(try_divide(target * weights[{k}], area))")
            for k in range(n_knots)
        )
    ).first()

    with_offsets = with_start_offsets(
        bucketed, saved(buckets.join(sources.drop("stream_size"), "key"))
    )
    midpoints = F.expr(
        f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * stream_size + start + size / 2)"
    )
    scheduled = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        scheduled,
        lambda midpoint: _training_position(midpoint, [rate or 0.0 for rate in rates]),
    )
    planned = with_offsets.withColumns(
        {"source_size": F.col("stream_size"), "positions": positions}
    )
    return unpack_docs(planned, "size", "source_size", "target", "positions")


def training_order(plan: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Explode the plan to one row per sample, with its zero-based `epoch` and `position`, range-sorted by position.

    If `keep_unused` is set, unsampled documents are included at the end with both columns null.
    """
    explode_fn = F.posexplode_outer if keep_unused else F.posexplode
    samples = pack_docs(plan, explode_fn("positions").alias("epoch", "position"))
    return unpack_docs(samples, "epoch", "position").orderBy(
        F.asc_nulls_last("position"), "source", "doc_id"
    )


def _count_knots(schedules: DataFrame) -> int:
    min_knots, max_knots, is_valid = schedules.selectExpr(
        "min(coalesce(size(weights), 0))",
        "max(size(weights))",
        "every(forall(weights, w -> coalesce(w >= 0 AND w < double('inf'), false)))"
        " AND count(DISTINCT struct(source)) = count(*)",
    ).first()
    if min_knots is not None and not (is_valid and 2 <= min_knots == max_knots):
        raise ValueError(
            "each source needs one schedule, all of the same two or more finite, non-negative weights"
        )
    return max_knots or 2


def _with_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add `target` by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    cap = F.col("stream_size").cast("double") * max_epochs
    level = 0.0
    while True:
        is_capped = F.col("area") * level > cap
        total, capped_tokens, uncapped_area = sources.agg(
            F.sum("stream_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("area"))),
        ).first()
        next_level = (
            ((total if budget is None else budget) - capped_tokens) / uncapped_area
            if uncapped_area
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("area") * level))
        level = next_level


def _training_position(demand: Column, rates: list[float]) -> Column:
    """Map a source's cumulative token `demand` to an offset in the mix. `rates` is the total rate at each knot."""
    weights, areas = F.col("weights"), F.col("areas")
    area = demand / F.col("target") * F.col("area")
    segment = F.least(
        F.size(F.filter(areas, lambda knot_area: knot_area <= area)) - 1,
        F.lit(len(rates) - 2),
    )
    remainder = area - areas[segment]
    weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve weight * x + slope * x^2 / 2 = remainder, using the form that stays exact when the slope is zero.
    sqrt_discriminant = F.sqrt(
        F.greatest(weight * weight + 2 * slope * remainder, F.lit(0.0))
    )
    x = F.coalesce(F.try_divide(2 * remainder, weight + sqrt_discriminant), F.lit(0.0))
    rate = F.lit(rates)
    offsets = F.lit(
        list(accumulate(((a + b) / 2 for a, b in pairwise(rates)), initial=0.0))
    )
    return offsets[segment] + x * (
        rate[segment] + (rate[segment + 1] - rate[segment]) * x / 2
    )
