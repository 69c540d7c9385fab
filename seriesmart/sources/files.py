"""Helpers for Hadoop FileSystem operations and for scratch tables on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# The folder name that Spark uses for a null or empty partition value.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Scratch tables created by `materialize` within the innermost `scratch_scope`.
_SCRATCH_TABLES: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("own_tables")


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def unescape_partition_value(name: str) -> str:
    """Decode a partition value that Spark escaped for use in a folder name."""
    return "" if name == DEFAULT_PARTITION_NAME else unquote(name)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(target)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically so that readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the Spark SQL warehouse, which executors also share."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/seriesmart-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back so that it is computed only once.

    The table survives executor loss and gives the planner an accurate size for choosing join strategies.
    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    spark = rows.sparkSession
    table_path = create_scratch_folder(spark, "table")
    _SCRATCH_TABLES.get([]).append((spark, table_path))
    rows.write.mode("append").parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """Delete the scratch tables created in a block or decorated function on exit. Results must not depend on them.

    With `keep_last`, the last table created is kept as the result and transferred to the enclosing scope.
    """
    scope_tables: list[tuple[SparkSession, str]] = []
    outer_tables = _SCRATCH_TABLES.get([])
    token = _SCRATCH_TABLES.set(scope_tables)
    try:
        yield
        if keep_last:
            outer_tables.append(scope_tables.pop())
    finally:
        _SCRATCH_TABLES.reset(token)
        for spark, table_path in scope_tables:
            fs, hadoop_path = _locate(spark, table_path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in a dedicated `scratch_scope` and yield the result."""
    with scratch_scope():
        yield materialize(rows)
