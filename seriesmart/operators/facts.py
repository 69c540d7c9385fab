"""Compare staged rows with stored facts to derive archive rows and the updated fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.values import nan_to_null
from seriesmart.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    salted_join,
    with_may_match,
)
from seriesmart.operators.observations import (
    HAS_KEY,
    LACKS_KEY,
    last_write_wins,
    stamp_audit_time,
    union_batches,
)
from seriesmart.operators.series_years import (
    SERIES_YEAR_COLUMNS,
    SeriesYears,
    join_by_year,
    with_year,
)
from seriesmart.runs import Run
from seriesmart.schemas import ARCHIVE, DIMENSION_KEYS, FACT_COLUMNS, SERIES_DATE_KEY
from seriesmart.sources.files import materialize

OUTCOMES = (
    "new",
    "not_fetched",
    "unchanged",
    "revised",
    "withdrawn",
    "filled",
    "still_missing",
)
CHANGED_OUTCOMES = ("revised", "withdrawn", "filled")

ALL_KEYS = f"struct({', '.join(DIMENSION_KEYS)})"
HAS_NULL_KEY = f"({' OR '.join(f'{key} IS NULL' for key in DIMENSION_KEYS)})"
NEEDS_REWRITE = "(outcome = 'new' OR data IS DISTINCT FROM old_data OR prefix <> old_prefix OR n_copies > 1)"

# Placeholder prefix for a migrated fact whose dataset is unknown, used until a load restates the fact.
UNKNOWN_PREFIX = "(unknown)"

_OUTCOME_SQL = """
    CASE WHEN fact_id IS NULL THEN 'new'
         WHEN is_staged IS NULL THEN 'not_fetched'
         WHEN data IS NULL AND staged_data IS NULL THEN 'still_missing'
         WHEN staged_data IS NULL THEN 'withdrawn'
         WHEN data IS NULL THEN 'filled'
         WHEN data = staged_data OR {is_rounded} AND data = double(float(staged_data)) THEN 'unchanged'
         ELSE 'revised' END
"""


def current_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate to the last inserted fact per (series, date), adding `n_copies` and `first_inserted`."""
    # As a struct, these columns need one aggregate instead of six, and are pruned together if unused.
    details = F.struct(*DIMENSION_KEYS, "retrieval_date").alias("details")
    packed = facts.select("fact_id", "prefix", *SERIES_DATE_KEY, "data", details)
    extra_aggs = (
        F.count("*").alias("n_copies"),
        F.min("details.retrieval_date").alias("first_inserted"),
    )
    return (
        last_write_wins(packed, ["fact_id"], *extra_aggs)
        .select("*", "details.*")
        .drop("details")
    )


def split_duplicates(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts with a non-null (series, date) into unique rows, with `n_copies`, and possible duplicates.

    The possible duplicates still need `current_facts`. A series-year with as many distinct months as rows
    has no duplicate keys. Only those counts are shuffled, not the facts.
    """
    facts_with_year = with_year(facts.filter(HAS_KEY))
    n_months_sql = (
        "bit_count(bit_or(if(fact_id IS NULL, 0, shiftleft(1, month(date)))))"
    )
    year_flags = facts_with_year.groupBy(*SERIES_YEAR_COLUMNS).agg(
        F.expr(f"count(*) > {n_months_sql} AS may_repeat")
    )
    flagged = with_may_match(
        facts_with_year,
        materialize(year_flags.filter("may_repeat")),
        SERIES_YEAR_COLUMNS,
    )
    unique = flagged.filter("NOT may_match").withColumn("data", nan_to_null("data"))
    return unique.selectExpr(*FACT_COLUMNS, "1L AS n_copies"), flagged.filter(
        "may_match"
    ).select(*FACT_COLUMNS)


def current_facts_in_scope(facts: DataFrame, scope: SeriesYears) -> DataFrame:
    """Return the current facts a load may change: those in `scope`, duplicated or missing a dimension key."""
    unique, possible_duplicates = split_duplicates(facts)
    flagged = with_may_match(with_year(unique), scope.counts, SERIES_YEAR_COLUMNS)
    return union_batches(
        flagged.filter(f"may_match OR {HAS_NULL_KEY}"),
        current_facts(possible_duplicates),
    )


def is_rounded(max_rounded_id: int | None) -> str:
    """Return a SQL predicate for facts migrated in single precision: those with ids up to `max_rounded_id`."""
    return (
        "false"
        if max_rounded_id is None
        else f"coalesce(fact_id <= {max_rounded_id}L, false)"
    )


def compare_with_staged(
    current: DataFrame,
    staged: DataFrame,
    passthrough_columns: Sequence[str] = (),
    max_rounded_id: int | None = None,
    by_year: bool = False,
) -> DataFrame:
    """Full outer join current and staged rows, returning the post-load fact and `outcome` per (series, date).

    Both inputs must have one row per key, as from `current_facts` and `newest_values`, whose shuffles the
    join reuses. `passthrough_columns` are copied from `staged`. A staged value replaces the stored one even
    if it is null. The `old_` columns hold the stored values; new facts have no ids yet. A fact matching
    `is_rounded` counts as unchanged if the staged value rounds to it. Set `by_year` if `staged` comes from
    `SeriesYears.collapse`.
    """
    columns = [
        *SERIES_DATE_KEY,
        "prefix AS staged_prefix",
        "data AS staged_data",
        "true AS is_staged",
        *passthrough_columns,
    ]
    if by_year:
        joined = join_by_year(
            with_year(current), staged.selectExpr("year", *columns), "full"
        )
    else:
        joined = current.join(staged.selectExpr(*columns), SERIES_DATE_KEY, "full")
    return joined.selectExpr(
        "fact_id",
        f"coalesce(nullif(prefix, '{UNKNOWN_PREFIX}'), staged_prefix, prefix) AS prefix",
        *SERIES_DATE_KEY,
        "if(is_staged, staged_data, data) AS data",
        *DIMENSION_KEYS,
        "retrieval_date",
        f"{_OUTCOME_SQL.format(is_rounded=is_rounded(max_rounded_id))} AS outcome",
        "coalesce(prefix, staged_prefix) AS old_prefix",
        "data AS old_data",
        f"{ALL_KEYS} AS old_keys",
        "coalesce(n_copies, 0) AS n_copies",
        *passthrough_columns,
    )


def count_outcomes(compared: DataFrame) -> DataFrame:
    """Count the keys with each outcome per dataset and year."""
    counts = [
        F.expr(f"count_if(outcome = '{outcome}') AS n_{outcome}")
        for outcome in OUTCOMES
    ]
    return compared.groupBy("prefix", F.year("date").alias("year")).agg(*counts)


def archived_outcomes(null_safe: bool) -> tuple[str, ...]:
    """Return the outcomes to archive: changes between non-null values, plus those to or from null if `null_safe`."""
    return CHANGED_OUTCOMES if null_safe else ("revised",)


def detect_revisions(compared: DataFrame, null_safe: bool = False) -> DataFrame:
    """Return the compared facts whose stored value is superseded."""
    return compared.filter(F.col("outcome").isin(*archived_outcomes(null_safe)))


def archive_revisions(revisions: DataFrame, run: Run) -> DataFrame:
    """Build archive rows with the full previous fact and its end time. `revisions` must have an `archive_id`."""
    old_keys = {key: F.col(f"old_keys.{key}") for key in DIMENSION_KEYS}
    archive_rows = revisions.withColumns(
        {
            **old_keys,
            "data": F.col("old_data"),
            "change_type": F.col("outcome"),
            "run_id": F.lit(run.run_id),
        }
    )
    return stamp_audit_time(archive_rows, "archivedate", run.time).select(
        *ARCHIVE.columns
    )


def keyless_facts(facts: DataFrame) -> DataFrame:
    """Return the facts with a null series or date, tagged with a quarantine `reason`."""
    return facts.filter(LACKS_KEY).selectExpr(
        *FACT_COLUMNS, "'no_series_or_date' AS reason"
    )


def upsert_fact(
    facts: DataFrame, changes: DataFrame, inherited: bool = False
) -> DataFrame:
    """Upsert `changes` into the facts, replacing all rows with the same (series, date).

    Set `inherited` for legacy facts, which may have duplicate or null keys. Rows with a null key are dropped.
    """
    if inherited:
        facts = facts.filter(HAS_KEY).withColumn("data", nan_to_null("data"))
    unchanged = exclude_keys(
        facts, changes.filter("outcome <> 'new'"), may_repeat=inherited
    )
    return unchanged.unionByName(changes.select(*FACT_COLUMNS))


def exclude_keys(
    facts: DataFrame, keys: DataFrame, may_repeat: bool = False
) -> DataFrame:
    """Anti-join the facts with `keys` on (series, date). Facts in unaffected series-years skip the shuffle."""
    keys = keys.select(*SERIES_DATE_KEY)
    if fits_broadcast(keys):
        return facts.join(keys, SERIES_DATE_KEY, "left_anti").select(*FACT_COLUMNS)
    dates = materialize(
        with_year(keys)
        .groupBy(*SERIES_YEAR_COLUMNS)
        .agg(F.collect_set("date").alias("dates"))
    )
    flagged = with_may_match(with_year(facts), dates, SERIES_YEAR_COLUMNS)
    candidates = flagged.filter("may_match")
    if may_repeat:
        candidates = salted_join(
            candidates,
            dates,
            SERIES_YEAR_COLUMNS,
            spread_by="fact_id",
            hot=find_hot_keys(candidates, SERIES_YEAR_COLUMNS),
        )
    else:
        candidates = candidates.join(dates.hint("merge"), SERIES_YEAR_COLUMNS, "left")
    unmatched = candidates.filter("dates IS NULL OR NOT array_contains(dates, date)")
    return (
        flagged.filter("NOT may_match")
        .select(*FACT_COLUMNS)
        .union(unmatched.select(*FACT_COLUMNS))
    )
