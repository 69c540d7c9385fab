"""Unit tests for operators on small DataFrames, including data split across multiple partitions."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from math import nan

import pytest

from seriesmart import schemas
from seriesmart.operators import (
    catalogue,
    dimensions,
    facts,
    keys,
    numbering,
    observations,
)
from seriesmart.operators.joins import salted_join
from seriesmart.runs import YearRange
from tests.support import frame, month, make_observations, collect_row_counts

ABSENT = object()


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_in_code_point_order(spread_spark, partitions):
    codes = [f"{number:03d}" for number in range(200)] + [
        "",
        " ",
        "a",
        "Z",
        "é",
        "～",
        "😀",
    ]
    df = frame(
        spread_spark, "code string", [(code,) for code in reversed(codes)]
    ).repartition(partitions)
    result = numbering.assign_surrogate_keys(df, "id", ["code"], last_id=2**40)
    assert collect_row_counts(result.rows) == Counter(
        enumerate(sorted(codes), start=2**40 + 1)
    )
    assert result.last_id == 2**40 + len(codes)


def test_surrogate_keys_are_stable_after_shuffle_output_loss(spread_spark):
    df = spread_spark.range(5000).selectExpr("id * 7919 % 5000 AS code").distinct()
    keyed_df = numbering.assign_surrogate_keys(df, "id", ["code"]).rows
    # Simulate executor loss by unregistering its shuffle output, as Spark does.
    spark_env = spread_spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_row_counts(keyed_df) == Counter(
        (code + 1, code) for code in range(5000)
    )


def test_rank_and_median_handle_groups_spanning_partitions(spread_spark):
    rng = random.Random(1)
    group_sizes = {"huge": 400, None: 61, "pair": 2, "single": 1}
    rows = [
        (group, position, float(rng.randrange(30)), rng.randrange(1, 4))
        for group, size in group_sizes.items()
        for position in range(size)
    ] + [("even", 0, 1.0, 2), ("even", 1, 4.0, 2)]
    df = frame(
        spread_spark, "kind string, place int, value double, weight bigint", rows
    )

    ranked_df = numbering.rank_within(df, ["kind"], ["place"], "rank_no")
    assert collect_row_counts(ranked_df, "kind", "place", "rank_no") == Counter(
        (row[0], row[1], row[1] + 1) for row in rows
    )

    values_by_group = defaultdict(list)
    for group, _, value, weight in rows:
        values_by_group[group] += [value] * weight
    medians_df = numbering.exact_median(df, ["kind"], "value", "weight")
    assert collect_row_counts(medians_df) == Counter(
        (group, statistics.median(values)) for group, values in values_by_group.items()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spread_spark, how):
    skewed_df = spread_spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1500 THEN 1 WHEN id < 2000 THEN id END AS k"
    )
    lookup_df = frame(
        spread_spark,
        "k bigint, label string",
        [(1, "hot"), (1, "twice"), (1600, "cold"), (None, "null")],
    )
    assert collect_row_counts(
        salted_join(skewed_df, lookup_df, ["k"], "id", how)
    ) == collect_row_counts(skewed_df.join(lookup_df, "k", how))


def test_salted_join_splits_hot_key_across_partitions(spread_spark):
    skewed_df = spread_spark.range(4000).selectExpr("id", "if(id < 3600, 1, id) AS k")
    joined_df = salted_join(skewed_df, spread_spark.range(5000).toDF("k"), ["k"], "id")
    assert (
        max(collect_row_counts(joined_df.selectExpr("spark_partition_id()")).values())
        < 2000
    )


def test_every_code_is_in_exactly_one_batch(spread_spark):
    series_counts = {"A": 49, "B": 50, "C": 51, "D": 101}
    rows = [
        (f"{prefix}{n:03d}", prefix, "U", "01", "", f"{n:03d}")
        for prefix, count in series_counts.items()
        for n in range(count)
    ]
    ddl = ", ".join(
        f"{column} string" for column in ["series_code", *catalogue.SERIES_ORDER]
    )
    requests = sorted(
        catalogue.plan_requests(
            frame(spread_spark, ddl, rows), YearRange(2020, 2021)
        ).collect()
    )
    assert [len(request.series) for request in requests] == [49, 50, 50, 1, 50, 50, 1]
    assert [code for request in requests for code in request.series] == [
        row[0] for row in rows
    ]


def test_load_dimension_inserts_only_new_and_relabelled_members(spark):
    existing_df = frame(
        spark,
        schemas.DIM_MEASURE,
        [(4, "01", "Posts", "AA"), (9, "02", None, "AA"), (2, None, None, None)],
    )
    existing_rows = [("01", "Posts", "AA"), ("02", None, "AA")]
    new_rows = [("01", "posts", "AA"), ("01", None, "AA"), ("01", "Posts", "BB")]
    incoming_df = frame(
        spark,
        "measure_code string, measure_text string, prefix string",
        existing_rows + new_rows[::-1] * 2,
    )
    inserted = dimensions.load_dimension(
        incoming_df,
        existing_df,
        ["prefix", "measure_code", "measure_text"],
        "measure_id",
        9,
    )
    assert collect_row_counts(inserted.rows) == Counter(
        (member_id, *row) for member_id, row in enumerate(new_rows, start=10)
    )


def test_existing_null_date_does_not_block_date_inserts(spark):
    existing_df = frame(
        spark, schemas.DIM_DATE, [{"date_id": 7}, {"date_id": 3, "date_full": month(0)}]
    )
    staged_df = frame(
        spark,
        "date date",
        [(month(0),), (None,), (month(1),), (date(2015, 9, 15),), (month(1),)],
    )
    assert collect_row_counts(
        dimensions.load_date_dimension(staged_df, existing_df)
    ) == Counter(
        [
            (8, date(2015, 9, 15), 2015, 9, "September"),
            (9, month(1), 2020, 2, "February"),
        ]
    )


def test_resolve_keys_uses_lowest_id_within_prefix_and_keeps_unmatched_rows(spark):
    series_rows = [
        {
            "series_id": series_id,
            "series_code": code,
            "prefix": code[:2],
            "measure_code": "03",
        }
        for series_id, code in ((5, "AA03"), (8, "AA03"), (6, "BB03"))
    ]
    measure_rows = [
        (3, "03", "Rate", "AA"),
        (1, "03", "Old rate", "AA"),
        (2, "03", "Pay", "BB"),
    ]
    dimension_tables = keys.Dimensions(
        *(frame(spark, table) for table in schemas.DIMENSIONS)
    )._replace(
        series=frame(spark, schemas.DIM_SERIES, series_rows),
        measure=frame(spark, schemas.DIM_MEASURE, measure_rows),
    )
    staged_df = make_observations(
        spark, *((1, code, month(0), 1.0) for code in ("AA03", "BB03", "aa03", None))
    )
    resolved_df = keys.resolve_keys(staged_df, dimension_tables, "obs_id")
    assert collect_row_counts(
        resolved_df, "series", "series_id", "measure_id"
    ) == Counter(
        [("AA03", 5, 1), ("BB03", 6, 2), ("aa03", None, None), (None, None, None)]
    )


def test_fact_comparison_classifies_all_outcomes_and_detects_revisions(spark):
    # Case name: (existing value, staged values, expected value, expected outcome)
    cases = {
        "new": (ABSENT, [1.0], 1.0, "new"),
        "same": (2.0, [2.0], 2.0, "unchanged"),
        "revised": (3.0, [3.5], 3.5, "revised"),
        "not fetched": (4.0, [], 4.0, "not_fetched"),
        "withdrawn": (5.0, [None], None, "withdrawn"),
        "filled": (None, [6.0], 6.0, "filled"),
        "still missing": (nan, [None], None, "still_missing"),
        "nan": (7.0, [nan], None, "withdrawn"),
        "twice": (8.0, [8.1, 8.2], 8.2, "revised"),
        "beyond single precision": (16777216.0, [16777217.0], 16777217.0, "revised"),
    }
    existing_rows = [
        {
            "fact_id": fact_id,
            "prefix": "AA",
            "series": name,
            "date": month(0),
            "data": case[0],
        }
        for fact_id, (name, case) in enumerate(cases.items())
        if case[0] is not ABSENT
    ]
    staged_df = make_observations(
        spark,
        *(
            (1, name, month(0), value)
            for name, case in cases.items()
            for value in case[1]
        ),
    )
    current_df = facts.current_facts(frame(spark, schemas.FACT, existing_rows))
    comparison_df = facts.compare_with_staged(
        current_df, observations.newest_values(staged_df)
    )

    assert collect_row_counts(comparison_df, "series", "data", "outcome") == Counter(
        (name, *case[2:]) for name, case in cases.items()
    )
    expected_revisions = Counter([(3.0,), (8.0,), (16777216.0,)])
    assert (
        collect_row_counts(facts.detect_revisions(comparison_df), "old_data")
        == expected_revisions
    )
    expected_null_safe = expected_revisions + Counter([(5.0,), (None,), (7.0,)])
    assert (
        collect_row_counts(
            facts.detect_revisions(comparison_df, null_safe=True), "old_data"
        )
        == expected_null_safe
    )


def test_last_write_wins_ignores_late_row_from_older_run(spark):
    staged_df = make_observations(
        spark,
        (2, "AA", month(0), 1.0),
        (2, "AA", month(0), None),
        (1, "AA", month(0), 3.0),
    )
    assert collect_row_counts(
        observations.last_write_wins(staged_df), "obs_id", "data"
    ) == Counter([(2, None)])


def test_union_batches_aligns_columns_by_name(spark):
    first_df = frame(spark, "a int, b string", [(1, "x")])
    second_df = frame(spark, "b string, a int", [("x", 1)])
    third_df = frame(spark, "a int", [(2,)])
    assert collect_row_counts(
        observations.union_batches(first_df, second_df, third_df)
    ) == Counter([(1, "x"), (1, "x"), (2, None)])
