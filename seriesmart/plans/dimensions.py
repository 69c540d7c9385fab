"""Incrementally load dimensions with new members from the code lists and staged dates."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from seriesmart.functions.codes import default_sector
from seriesmart.operators.catalogue import (
    SERIES_ORDER,
    CodeLists,
    normalize_code_lists,
    build_series_dimension,
)
from seriesmart.operators.dimensions import (
    load_date_dimension,
    load_dimension,
    filter_new_by_key,
)
from seriesmart.operators.keys import Dimensions
from seriesmart.operators.numbering import NumberedRows, assign_surrogate_keys
from seriesmart.schemas import (
    DIM_AREA,
    DIM_DATE,
    DIM_MEASURE,
    DIM_SECTOR,
    DIM_SERIES,
    DIMENSIONS,
    Table,
)
from seriesmart.session import run_concurrently
from seriesmart.sources.code_lists import read_code_lists
from seriesmart.sources.files import scratch_scope
from seriesmart.sources.warehouse import Update, Warehouse, empty_table

CODE_TABLES = {"area": DIM_AREA, "sector": DIM_SECTOR, "measure": DIM_MEASURE}


class AddedMembers(NamedTuple):
    series: DataFrame
    area: DataFrame
    sector: DataFrame
    measure: DataFrame


def read_dimensions(warehouse: Warehouse) -> Dimensions:
    return Dimensions(*(warehouse.read(table) for table in DIMENSIONS))


@scratch_scope()
def build_dimensions(
    warehouse: Warehouse, lists_folder: str, strict: bool = True
) -> AddedMembers:
    """Load the CSV code lists of every registered dataset into the four code dimensions.

    The load is append-only and idempotent: existing rows and IDs never change, so a relabelled code gets a new row.
    """
    return load_code_lists(
        warehouse, read_code_lists(warehouse.spark, lists_folder, strict=strict)
    )


def load_code_lists(warehouse: Warehouse, lists: CodeLists) -> AddedMembers:
    """Load dimensions as in `build_dimensions`, from valid code lists that have already been read."""
    warehouse.ensure_tables(DIM_SERIES, *CODE_TABLES.values())
    with warehouse.update() as update:
        return append_new_members(update, lists)


def append_new_members(update: Update, lists: CodeLists) -> AddedMembers:
    """Append and return the new series, areas, sectors and measures from the valid code lists."""
    jobs = [partial(_append_new_codes, update, lists, name) for name in CODE_TABLES]
    return AddedMembers(
        *run_concurrently(
            update.warehouse.spark, partial(_append_new_series, update, lists), *jobs
        )
    )


def add_dates(update: Update, staged: DataFrame) -> DataFrame:
    """Append and return the staged dates that are missing from the date dimension."""
    return update.append(
        DIM_DATE, load_date_dimension(staged, update.warehouse.read(DIM_DATE))
    )


def get_listed_members(lists: CodeLists, name: str) -> DataFrame:
    """Return the area, sector or measure code list records, mapped to their dimension's columns."""
    records = normalize_code_lists(lists.codes).filter(f"list_name = '{name}'")
    renamed = records.withColumnsRenamed(
        {"code": f"{name}_code", "label": f"{name}_text"}
    )
    return renamed.select(*CODE_TABLES[name].columns[1:])


def _append_new_series(update: Update, lists: CodeLists) -> DataFrame:
    warehouse = update.warehouse
    last_id = warehouse.last_id(DIM_SERIES)
    new_series = filter_new_by_key(
        build_series_dimension(lists), warehouse.read(DIM_SERIES), "series_code"
    )
    new_members = assign_surrogate_keys(new_series, "series_id", SERIES_ORDER, last_id)
    return _append_dimension_rows(
        update,
        DIM_SERIES,
        new_members._replace(rows=new_members.rows.withColumns(default_sector())),
        last_id,
    )


def _append_new_codes(update: Update, lists: CodeLists, name: str) -> DataFrame:
    warehouse = update.warehouse
    table = CODE_TABLES[name]
    last_id = warehouse.last_id(table)
    natural_key = ["prefix", f"{name}_code", f"{name}_text"]
    new_members = load_dimension(
        get_listed_members(lists, name),
        warehouse.read(table),
        natural_key,
        table.id_column,
        last_id,
    )
    return _append_dimension_rows(update, table, new_members, last_id)


def _append_dimension_rows(
    update: Update, table: Table, new_members: NumberedRows, previous_last_id: int
) -> DataFrame:
    update.set_last_id(table, new_members.last_id)
    if new_members.last_id == previous_last_id:
        return empty_table(update.warehouse.spark, table)
    return update.append(table, new_members.rows)
