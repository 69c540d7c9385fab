"""Reshape wide-format responses: frames with one row per date and one column per series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.values import nan_to_null
from seriesmart.operators.observations import conform_types


def unpivot_series(frames_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot nested frames, each with its own series columns, into one row per frame, line and named column.

    Missing values are kept as rows with null `data`; cells beyond the last column name are ignored. The caller
    must filter out rows with a null series or date. `passthrough_cols` are copied to the output.
    """
    lines_df = frames_df.selectExpr(
        *passthrough_cols,
        "frame_id",
        "prefix",
        "series AS names",
        "posexplode(frame) AS (line_no, line)",
    )
    cells_df = lines_df.selectExpr(
        "* EXCEPT (names)", "posexplode(names) AS (column_no, series)"
    )
    data = nan_to_null("get(line.cells, column_no)").alias("data")
    return cells_df.select(
        *passthrough_cols,
        "frame_id",
        "line_no",
        "column_no",
        "prefix",
        "series",
        "line.date",
        data,
    )


def unpivot_columns(wide_df: DataFrame) -> DataFrame:
    """Unpivot a DataFrame with `date` and one column per series into (date, series, data) rows, keeping nulls."""
    series_names = [name for name in wide_df.columns if name != "date"]
    value_cols = [F.col(f"`{name.replace('`', '``')}`") for name in series_names]
    return conform_types(wide_df.unpivot("date", value_cols, "series", "data"))


def as_frames(wide_df: DataFrame, prefix: str) -> DataFrame:
    """Convert a DataFrame with `date` and one column per series into nested frames, one per input row."""
    series_names = [name for name in wide_df.columns if name != "date"]
    cells = F.array(
        *(
            F.col(f"`{name.replace('`', '``')}`").try_cast("double")
            for name in series_names
        )
    )
    line = F.struct(
        F.col("date").try_cast("date").alias("date"),
        cells.cast("array<double>").alias("cells"),
    )
    return wide_df.select(
        F.monotonically_increasing_id().alias("frame_id"),
        F.lit(0).cast("long").alias("run_id"),
        F.lit(prefix).alias("prefix"),
        F.lit(series_names).cast("array<string>").alias("series"),
        F.array(line).alias("frame"),
    )
