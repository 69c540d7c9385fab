"""A warehouse of Parquet tables with immutable files and atomic commits.

Spark cannot safely overwrite a Parquet directory that it is reading, and a job that fails during an overwrite
loses data. Each write therefore goes to a new directory, and the job commits by writing a small JSON manifest
with every table's current directories and the job's progress markers. Readers see all of a commit or none of it.
"""

import copy
import json
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.schemas import Table
from seriesmart.sources import files

# Every append adds a directory. A table or partition is compacted into one directory once it has this many.
MAX_APPENDED_FOLDERS = 100

_COMMIT_LOCK = threading.RLock()


class ConflictError(RuntimeError):
    """Raised when concurrent jobs modify the same table or marker."""


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema; the optimizer eliminates joins and unions with it."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in table.types.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


class Warehouse:
    """Versioned Parquet tables under `root`. Jobs may run concurrently as long as they modify different tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._version = 0
        self._state: dict[str, dict] = {"folders": {}, "adopted": {}, "marks": {}}

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version, isolated from later updates. A missing table reads as empty."""
        state = self._current()
        dfs = [self._read_folders(table, state["folders"].get(table.name, []))]
        if table.name in state["adopted"]:
            external_df = self.spark.read.schema(table.ddl).parquet(
                state["adopted"][table.name]
            )
            dfs.append(_cast_to_schema(external_df, table))
        return reduce(DataFrame.unionByName, dfs)

    def has_table(self, table: Table) -> bool:
        return table.name in self._current()["folders"]

    def has_rows(self, table: Table) -> bool:
        """Return whether the table has any data files, without running a Spark job."""
        return self.is_adopted(table) or bool(self._state["folders"].get(table.name))

    def is_adopted(self, table: Table) -> bool:
        """Return whether the table still references external files written by another system."""
        return table.name in self._current()["adopted"]

    def folders(self, table: Table) -> list[str]:
        """List the table's current leaf directories. They are immutable, so the same list implies the same rows."""
        state = self._current()
        external_paths = (
            [state["adopted"][table.name]] if table.name in state["adopted"] else []
        )
        return sorted(
            [
                *external_paths,
                *self._leaves(table, state["folders"].get(table.name, [])),
            ]
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed value of the marker `name`, or `default` if it is unset."""
        return self._current()["marks"].get(name, default)

    def last_id(self, table: Table) -> int:
        """Return the highest ID ever assigned in the table, or 0. Scan the table only if no ID is recorded."""
        recorded_id = self.mark(f"last_id/{table.name}")
        if recorded_id is not None:
            return recorded_id
        if not self.has_rows(table):
            return 0
        return self.read(table).agg(F.max(table.id_column)).first()[0] or 0

    def ensure_tables(self, *tables: Table) -> None:
        """Create each table if it does not already exist."""
        existing_tables = self._current()["folders"]
        missing_tables = [
            table for table in tables if table.name not in existing_tables
        ]
        if missing_tables:
            with self.update() as update:
                for table in missing_tables:
                    update.create(table)

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Stage writes and commit them atomically when the block exits without an error.

        Raises `ConflictError` and commits nothing if another job concurrently modified the same table or marker.
        Temporary tables created in the block are deleted on exit.
        """
        base_state = self._current()
        update = Update(self, copy.deepcopy(base_state), self._version + 1)
        with files.scratch_scope():
            yield update
        with _COMMIT_LOCK:
            state = _merge_state(base_state, update.state, self._current())
            files.write_new_text(
                self.spark,
                self._state_path(self._version + 1),
                json.dumps(state, indent=1),
            )
            self._version, self._state = self._version + 1, state

    def superseded_folders(self, table: Table) -> list[str]:
        """List the table's unreferenced directories, for a retention job that runs between loads."""
        active_leaves = set(
            self._leaves(table, self._current()["folders"].get(table.name, []))
        )
        all_leaves = self._leaves(
            table, files.list_names(self.spark, f"{self.root}/{table.name}")
        )
        return [
            f"{self.root}/{table.name}/{leaf}"
            for leaf in all_leaves
            if leaf not in active_leaves
        ]

    def _state_path(self, version: int) -> str:
        return f"{self.root}/_state/{version:09d}.json"

    def _current(self) -> dict[str, dict]:
        with _COMMIT_LOCK:
            if not self._version or files.exists(
                self.spark, self._state_path(self._version + 1)
            ):
                file_names = files.list_names(self.spark, f"{self.root}/_state")
                versions = [
                    int(name.removesuffix(".json"))
                    for name in file_names
                    if name.endswith(".json")
                ]
                if versions:
                    self._state = json.loads(
                        files.read_text(self.spark, self._state_path(max(versions)))
                    )
                    self._version = max(versions)
            return self._state

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(table.ddl).option("basePath", base_path)
        # Partition paths cannot distinguish an empty string from null, and string partition columns are never null.
        string_partition_cols = {
            column for column in table.partition_by if table.types[column] == "string"
        }
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(
            *(
                (
                    f"coalesce({name}, '') AS {name}"
                    if name in string_partition_cols
                    else name
                )
                for name in table.columns
            )
        )

    def _leaves(self, table: Table, folders: Iterable[str]) -> Iterator[str]:
        """Recursively expand `folders` into their leaf partition directories."""
        for folder in folders:
            if folder.count("/") == len(table.partition_by):
                yield folder
            else:
                child_names = files.list_names(
                    self.spark, f"{self.root}/{table.name}/{folder}"
                )
                yield from self._leaves(
                    table, (f"{folder}/{name}" for name in child_names if "=" in name)
                )


class Update:
    """The staged writes of one transaction. Each write returns its rows, read back from the new files."""

    def __init__(
        self, warehouse: Warehouse, state: dict[str, dict], version: int
    ) -> None:
        self.warehouse = warehouse
        self.state = state
        self.version = version

    def create(self, table: Table) -> None:
        files.make_folder(self.warehouse.spark, f"{self.warehouse.root}/{table.name}")
        self.state["folders"].setdefault(table.name, [])

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet files as a table's initial data, without copying or ever modifying them."""
        if self.state["folders"].get(table.name) or table.name in self.state["adopted"]:
            raise ValueError(f"table {table.name} already has rows")
        self.state["folders"][table.name] = []
        self.state["adopted"][table.name] = files.qualify_path(
            self.warehouse.spark, path
        )
        self.set_last_id(table, None)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table."""
        new_folders = self._write(table, df)
        self.state["folders"][table.name] = self._gathered(table) + new_folders
        return self.warehouse._read_folders(table, new_folders)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        self.clear(table)
        return self.append(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable[tuple]
    ) -> DataFrame:
        """Replace the given partitions with `df`. Rows that belong to other partitions are appended."""
        if table.name in self.state["adopted"]:
            raise ValueError(
                f"adopted table {table.name} has no folders yet and must be replaced whole"
            )
        target_partitions = {
            tuple("" if value is None else str(value) for value in values)
            for values in partitions
        }
        leaves = self.warehouse._leaves(
            table, self.state["folders"].get(table.name, [])
        )
        self.state["folders"][table.name] = [
            leaf for leaf in leaves if partition_of(leaf) not in target_partitions
        ]
        return self.append(table, df)

    def clear(self, table: Table) -> None:
        self.state["adopted"].pop(table.name, None)
        self.state["folders"][table.name] = []

    def mark(self, name: str, value: Any) -> None:
        """Set a marker: a small JSON value committed atomically with the writes."""
        self.state["marks"][name] = value

    def set_last_id(self, table: Table, last_id: int | None) -> None:
        """Record the highest assigned ID so that later jobs can avoid a table scan."""
        self.mark(f"last_id/{table.name}", last_id)

    def _gathered(self, table: Table) -> list[str]:
        """Compact partitions that have reached `MAX_APPENDED_FOLDERS` and return the table's directories."""
        folders = self.state["folders"].get(table.name, [])
        if len(folders) < MAX_APPENDED_FOLDERS:
            return folders
        leaves = list(self.warehouse._leaves(table, folders))
        leaf_counts = Counter(map(partition_of, leaves))
        leaves_to_compact = {
            leaf
            for leaf in leaves
            if leaf_counts[partition_of(leaf)] >= MAX_APPENDED_FOLDERS
        }
        if not leaves_to_compact:
            return leaves
        df = self.warehouse._read_folders(table, sorted(leaves_to_compact)).hint(
            "rebalance", *table.partition_by
        )
        return [leaf for leaf in leaves if leaf not in leaves_to_compact] + self._write(
            table, df
        )

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = f"version=v{self.version:09d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.warehouse.root}/{table.name}/{folder}"
        df = _cast_to_schema(df, table)
        if table.sort_by:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            df = df.hint("rebalance", *table.partition_by)
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in table.bloom_filters
        }
        options["compression"] = df.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", table.compression
        )
        df.write.options(**options).parquet(
            path, partitionBy=list(table.partition_by) or None
        )
        has_files = any(
            not name.startswith("_")
            for name in files.list_names(self.warehouse.spark, path)
        )
        return [folder] if has_files else []


def _merge_state(
    base: dict[str, dict], pending: dict[str, dict], latest: dict[str, dict]
) -> dict[str, dict]:
    """Three-way merge: apply the changes between `base` and `pending` to a copy of `latest`."""
    merged = copy.deepcopy(latest)
    for section, entries in pending.items():
        for name in {*entries, *base[section]}:
            if entries.get(name) == base[section].get(name):
                continue
            if latest[section].get(name) not in (
                base[section].get(name),
                entries.get(name),
            ):
                raise ConflictError(f"another job changed {name}; run this one again")
            if name in entries:
                merged[section][name] = entries[name]
            else:
                merged[section].pop(name, None)
    return merged


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({table.derived.get(name, name)} AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
    )


def partition_of(leaf: str) -> tuple[str, ...]:
    return tuple(
        files.unescape_partition_value(segment.partition("=")[2])
        for segment in leaf.split("/")[1:]
    )
