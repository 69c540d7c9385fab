"""Column expressions for series codes and their components."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default dimension values for datasets that have no sector.
NO_SECTOR_CODE = "none"
NO_SECTOR_TEXT = "default no sector"


def compose_series_code() -> Column:
    """Concatenate the five components of a series code. Return null if any component is null."""
    return F.concat(
        "prefix", "seasonal_code", "area_code", "sector_code", "measure_code"
    )


def default_sector(
    code_column: str = "sector_code", text_column: str = "sector_text"
) -> dict[str, Column]:
    """Return expressions that set the sector code and text to their defaults when the code is an empty string."""
    is_empty = F.col(code_column) == ""
    return {
        code_column: F.when(is_empty, NO_SECTOR_CODE).otherwise(F.col(code_column)),
        text_column: F.when(is_empty, NO_SECTOR_TEXT).otherwise(F.col(text_column)),
    }


def normalize_code(column: str) -> Column:
    """Trim spaces and uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)
