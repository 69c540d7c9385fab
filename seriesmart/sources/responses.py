"""Parse and validate JSON responses from statistics services, and quarantine invalid records.

The default body layout is `{"series": [{"code": "...", "points": [{"date": "2024-04-01", "value": "12.5"}]}]}`;
use a `BodyShape` to describe any other. A response is valid if it has no error and its body is a well-formed
JSON object containing the entries array.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.dates import ISO_DATE_FORMAT
from seriesmart.functions.evaluation import evaluate_once
from seriesmart.functions.values import is_withheld, mask_credentials
from seriesmart.operators.observations import conform_types
from seriesmart.schemas import DEAD_LETTERS, REJECTED_POINTS, RESPONSE_STAGING

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_SENTINEL_FIELD = "_seal"


@dataclass(frozen=True)
class BodyShape:
    """Dotted field paths and the Spark date pattern for a service's JSON responses.

    `entries` is the path from the body root to an array. `code` and `points` are relative to an element of that
    array; `date` and `value` are relative to an element of `points`.
    """

    entries: str = "series"
    code: str = "code"
    points: str = "points"
    date: str = "date"
    value: str = "value"
    date_format: str = ISO_DATE_FORMAT


def parse_bodies(responses_df: DataFrame, layout: BodyShape = BodyShape()) -> DataFrame:
    """Replace `body` with an `entries` array of `code` and (`date`, `value`) `points`; null for failed responses.

    An entry or point that does not match the schema keeps its position with null fields and does not affect others.
    """
    point_type = _build_struct_type({layout.date: "string", layout.value: "string"})
    entry_type = _build_struct_type(
        {layout.code: "string", layout.points: f"array<{point_type}>"}
    )
    envelope_type = f"array<{_build_struct_type({layout.entries: f'array<{entry_type}>', _SENTINEL_FIELD: 'long'})}>"
    # Spark's parsers ignore anything after the first JSON value. Wrap the body between two checksum sentinels
    # so that trailing content either causes a syntax error or displaces a sentinel.
    checksum = F.xxhash64("body")
    sentinel = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":'), checksum.cast("string"), F.lit("}")
    )
    parts = (
        F.lit('{"sealed":['),
        sentinel,
        F.lit(","),
        "body",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    wrapped_json = F.when(F.isnull("error"), F.concat(*parts))
    strict_result = F.from_json(
        wrapped_json, f"sealed {envelope_type}, misfit string", _STRICT_JSON_OPTIONS
    )
    # from_json discards the whole array if one element does not match the schema. The slower variant parser
    # nulls only that element, so use it as a fallback for the few bodies that fail strict parsing.
    fallback_result = F.try_variant_get(
        F.try_parse_json(wrapped_json), "$.sealed", envelope_type
    )
    parsed_df = responses_df.withColumn("strict", evaluate_once(strict_result))
    envelope = F.when(F.isnull("strict.misfit"), F.col("strict.sealed")).otherwise(
        fallback_result
    )
    first, body, last = (F.get("sealed", index) for index in range(3))
    is_well_formed = (
        (F.size("sealed") == 3)
        & (first[_SENTINEL_FIELD] == checksum)
        & (last[_SENTINEL_FIELD] == checksum)
    )

    def normalize_point(point: Column) -> Column:
        return F.struct(
            _get_nested_field(point, layout.date).alias("date"),
            _get_nested_field(point, layout.value).alias("value"),
        )

    def normalize_entry(entry: Column) -> Column:
        points = F.transform(_get_nested_field(entry, layout.points), normalize_point)
        return F.struct(
            _get_nested_field(entry, layout.code).alias("code"), points.alias("points")
        )

    entries = F.when(is_well_formed, _get_nested_field(body, layout.entries))
    if layout != BodyShape():
        entries = F.transform(entries, normalize_entry)
    parsed_df = parsed_df.withColumn("sealed", evaluate_once(envelope)).withColumn(
        "entries", evaluate_once(entries)
    )
    return parsed_df.drop("body", "strict", "sealed")


def _build_struct_type(types_by_path: Mapping[str, str]) -> str:
    """Build the DDL for a nested struct from a mapping of dotted field paths to data types."""
    children: dict[str, dict[str, str]] = {}
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        children.setdefault(name.replace("`", "``"), {})[subpath] = data_type
    fields = (
        f"`{name}`: {child_types.get('') or _build_struct_type(child_types)}"
        for name, child_types in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def _get_nested_field(struct: Column, path: str) -> Column:
    return reduce(lambda parent, name: parent[name], path.split("."), struct)


def parse_log(log_df: DataFrame, layout: BodyShape = BodyShape()) -> DataFrame:
    """Deduplicate redelivered responses by `response_id`, then apply `parse_bodies`."""
    return parse_bodies(log_df.dropDuplicates(["response_id"]), layout)


def typed_points(
    parsed_df: DataFrame, *passthrough_cols: str, date_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Explode valid responses into one row per point, with `passthrough_cols` and the raw and typed values.

    `point_no` is the point's zero-based position in the response body, across all entries.
    """
    points_expr = """
        flatten(transform(filter(entries, entry -> entry.points IS NOT NULL),
            entry -> transform(entry.points, point -> struct(entry.code AS code, point AS raw))))
    """
    raw_df = parsed_df.selectExpr(
        *passthrough_cols, f"posexplode({points_expr}) AS (point_no, point)"
    ).selectExpr(
        *passthrough_cols,
        "point_no",
        "point.code AS series",
        "point.raw.date AS raw_date",
        "point.raw.value AS raw_value",
    )
    return conform_types(raw_df, "raw_date", "raw_value", date_format)


def with_validation_errors(
    points_df: DataFrame, in_range_expr: str = "true"
) -> DataFrame:
    """Add a `fault` column with each point's first validation error, or null if the point is valid."""
    validation_error = (
        F.when(F.isnull("series"), "no_series")
        .when(F.isnull("date"), "bad_date")
        .when(~F.expr(in_range_expr), "out_of_range")
        .when(F.isnull("data") & ~is_withheld("raw_value"), "bad_value")
    )
    return points_df.withColumn("fault", validation_error)


def decode_responses(
    parsed_df: DataFrame, date_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Return the `typed_points` of parsed responses, with request metadata and validation errors."""
    passthrough_cols = [
        "response_id",
        "run_id",
        "prefix",
        "batch_id",
        "start_year",
        "end_year",
        "retrieval_date",
    ]
    points_df = typed_points(
        parsed_df.withColumnRenamed("fetched_at", "retrieval_date"),
        *passthrough_cols,
        date_format=date_format,
    )
    return with_validation_errors(
        points_df, "year(date) BETWEEN start_year AND end_year"
    )


def usable_points(decoded_df: DataFrame) -> DataFrame:
    """Return points with a series and a date in the requested range. Unparseable values are treated as withheld."""
    return decoded_df.filter(
        "series IS NOT NULL AND year(date) BETWEEN start_year AND end_year"
    )


def to_staging_rows(decoded_df: DataFrame) -> DataFrame:
    return usable_points(decoded_df).select(*RESPONSE_STAGING.columns)


def rejected_points(decoded_df: DataFrame) -> DataFrame:
    """Return invalid points with their raw values and the first validation error as `reason`."""
    invalid_df = decoded_df.filter("fault IS NOT NULL").withColumnRenamed(
        "fault", "reason"
    )
    return invalid_df.select(*REJECTED_POINTS.columns)


def with_failure_reason(failed_df: DataFrame) -> DataFrame:
    """Add a failure `reason` to each response and mask credentials in `error`."""
    reason = F.expr("if(error IS NULL, 'bad_body', 'error')")
    return failed_df.withColumns({"reason": reason, "error": mask_credentials("error")})


def quarantine_failures(failed_df: DataFrame) -> DataFrame:
    """Return one dead-letter record per failed request and distinct series code, with credentials masked."""
    exploded_df = failed_df.withColumn(
        "series", F.explode(F.array_distinct("series"))
    ).filter("series IS NOT NULL")
    return with_failure_reason(exploded_df).select(*DEAD_LETTERS.columns)


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return dead-letter records for responses with an error or an invalid body."""
    return quarantine_failures(parsed_df.filter("entries IS NULL"))
