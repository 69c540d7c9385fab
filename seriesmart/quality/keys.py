"""Referential integrity checks for the fact table's foreign keys, which no database enforces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    salted_join,
    with_runtime_stats,
)
from seriesmart.operators.keys import CODE_DIMENSIONS, Dimensions
from seriesmart.operators.observations import union_batches

NATURAL_KEYS = {
    "series": ["series_code"],
    **{name: ["prefix", f"{name}_code"] for name in CODE_DIMENSIONS},
    "date": ["date_full"],
}
# Columns each natural key should match after a fact is joined to its series dimension row.
EXPECTED_KEY_COLUMNS = {
    "series": ["series"],
    **{
        name: ["series_member.prefix", f"series_member.{name}_code"]
        for name in CODE_DIMENSIONS
    },
    "date": ["date"],
}


def audit_fact_keys(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per fact and invalid foreign key: `missing`, `dangling`, `wrong_member` or `later_copy`."""
    lookups = {
        name: with_runtime_stats(_build_audit_lookup(dimensions, name))
        for name in NATURAL_KEYS
    }
    hot_keys, n_facts = {}, None
    if large_dims := [
        name for name, lookup in lookups.items() if not fits_broadcast(lookup)
    ]:
        stack_args = ", ".join(f"'{name}', {name}_id" for name in large_dims)
        counts = find_hot_keys(
            facts.selectExpr(f"stack({len(large_dims)}, {stack_args}) AS (name, id)"),
            ["name", "id"],
            len(large_dims),
        )
        hot_keys = {
            name: counts.filter(f"name = '{name}'").withColumnRenamed(
                "id", f"{name}_id"
            )
            for name in large_dims
        }
        n_facts = (counts.agg(F.max("n_rows")).first()[0] or 0) // len(large_dims)
    joined = facts
    # Join the series dimension last: its rows are the widest, so keep them out of the other joins' shuffles.
    for name in reversed(NATURAL_KEYS):
        joined = salted_join(
            joined,
            lookups[name],
            [f"{name}_id"],
            "fact_id",
            hot=hot_keys.get(name),
            n_rows=n_facts,
        )
    checks = ", ".join(
        f"'{name}_id', {name}_id, {_build_key_problem_expr(name)}"
        for name in NATURAL_KEYS
    )
    stack_expr = (
        f"stack({len(NATURAL_KEYS)}, {checks}) AS (key_name, key_value, problem)"
    )
    return joined.selectExpr("fact_id", stack_expr).filter("problem IS NOT NULL")


def _build_audit_lookup(dimensions: Dimensions, name: str) -> DataFrame:
    """Map each dimension ID to its audited codes and a flag for whether a lower ID has the same natural key."""
    id_column = f"{name}_id"
    dimension = getattr(dimensions, name).withColumn(
        "natural_key", F.struct(*NATURAL_KEYS[name])
    )
    first_ids = dimension.groupBy("natural_key").agg(F.min(id_column).alias("first_id"))
    code_columns = NATURAL_KEYS[name]
    if name == "series":
        code_columns = [
            *code_columns,
            "prefix",
            *(f"{code_dim}_code" for code_dim in CODE_DIMENSIONS),
        ]
    member_expr = f"struct({', '.join(code_columns)}, {id_column} > first_id AS is_later) AS {name}_member"
    return salted_join(
        dimension, first_ids, ["natural_key"], spread_by=id_column
    ).selectExpr(id_column, member_expr)


def _build_key_problem_expr(name: str) -> str:
    column_pairs = zip(NATURAL_KEYS[name], EXPECTED_KEY_COLUMNS[name], strict=True)
    match_condition = " AND ".join(
        f"{name}_member.{actual} <=> {expected}" for actual, expected in column_pairs
    )
    if name in CODE_DIMENSIONS:
        match_condition = f"series_member IS NULL OR {match_condition}"
    return f"""
        CASE WHEN {name}_id IS NULL THEN 'missing'
             WHEN {name}_member IS NULL THEN 'dangling'
             WHEN NOT ({match_condition}) THEN 'wrong_member'
             WHEN {name}_member.is_later THEN 'later_copy' END
    """


def find_relabelled_codes(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return area, sector and measure codes with multiple labels, and how their facts are split across IDs."""
    members = union_batches(
        *(
            getattr(dimensions, name).selectExpr(
                f"'{name}' AS dimension",
                f"{name}_id AS id",
                "prefix",
                f"{name}_code AS code",
                f"{name}_text AS label",
            )
            for name in CODE_DIMENSIONS
        )
    )
    stack_args = ", ".join(f"'{name}', {name}_id" for name in CODE_DIMENSIONS)
    fact_refs = facts.selectExpr(
        f"stack({len(CODE_DIMENSIONS)}, {stack_args}) AS (dimension, id)"
    )
    fact_refs = fact_refs.groupBy("dimension", "id").agg(F.count("*").alias("n"))
    return (
        members.filter("prefix IS NOT NULL AND code IS NOT NULL")
        .join(fact_refs, ["dimension", "id"], "left")
        .fillna(0, "n")
        .groupBy("dimension", "prefix", "code")
        .agg(
            F.count_distinct(F.struct("label")).alias("n_labels"),
            F.min("id").alias("first_id"),
            F.min_by("label", "id").alias("first_label"),
            F.max("id").alias("newest_id"),
            F.max_by("label", "id").alias("newest_label"),
            F.sum("n").alias("n_facts"),
            F.expr("sum(n) - min_by(n, id) AS n_facts_elsewhere"),
        )
        .filter("n_labels > 1")
    )
