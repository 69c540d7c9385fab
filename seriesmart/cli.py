"""Build and maintain a warehouse of statistical time series."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from importlib import import_module
from inspect import getmembers, isfunction

from seriesmart import schemas
from seriesmart.operators.catalogue import BATCH_SIZE
from seriesmart.plans import (
    adoption,
    backfill,
    dimensions,
    load,
    maintenance,
    refresh,
    replay,
    retraction,
    retry,
    sync,
)
from seriesmart.plans.isolation import BisectingSource
from seriesmart.runs import Run
from seriesmart.session import build_session
from seriesmart.sources.code_lists import read_code_lists
from seriesmart.sources.database import Database, write_jdbc
from seriesmart.sources.fetching import ServiceSource, Source, TableSource
from seriesmart.sources.files import exists, read_text
from seriesmart.sources.responses import BodyShape
from seriesmart.sources.service import PAUSE_SECONDS, http_fetch
from seriesmart.sources.warehouse import Warehouse
from seriesmart.streaming import runner, sinks

Options = argparse.Namespace

QUERY_PACKAGES = (
    "plans",
    "streaming",
    "sources",
    "operators",
    "quality",
    "revisions",
    "timeseries",
    "regional",
    "models",
)
IMPORTABLE_TABLES = {
    table.name: table for table in (*schemas.DIMENSIONS, schemas.FACT, schemas.ARCHIVE)
}
STREAMS = {
    "facts": (schemas.OBSERVATIONS, sinks.upsert_facts),
    "revisions": (schemas.OBSERVATIONS, sinks.log_revisions),
    "monitor": (schemas.OBSERVATIONS, sinks.count_by_hour),
    "responses": (schemas.RESPONSES, sinks.ingest_responses),
}


def _dimensions(warehouse: Warehouse, options: Options) -> None:
    """Add the code lists' new series, areas, sectors and measures to the dimensions."""
    dimensions.build_dimensions(warehouse, options.lists, options.strict)


def _load(warehouse: Warehouse, options: Options) -> None:
    """Fetch datasets for a range of years and merge them into the facts."""
    load.load_dataset(
        warehouse,
        options.lists,
        _build_source(warehouse, options),
        _build_run(options),
        options.prefixes,
        options.start_year,
        options.end_year,
        options.archive_nulls,
        options.strict,
    )


def _bootstrap(warehouse: Warehouse, options: Options) -> None:
    """Build the dimensions and load last year and this year of every dataset."""
    load.bootstrap_warehouse(
        warehouse,
        options.lists,
        _build_source(warehouse, options),
        _build_run(options),
        options.strict,
    )


def _backfill(warehouse: Warehouse, options: Options) -> None:
    """Add newly listed series to the dimensions and load their whole past."""
    lists = read_code_lists(warehouse.spark, options.lists, strict=options.strict)
    backfill.backfill_history(
        warehouse, lists, _build_source(warehouse, options), _build_run(options)
    )


def _retry(warehouse: Warehouse, options: Options) -> None:
    """Request the series of failed batches again and merge them into the facts."""
    load.merge_staging(warehouse)
    retry.retry_failed_series(
        warehouse,
        _build_source(warehouse, options),
        _build_run(options),
        options.batch_size,
    )
    load.merge_staging(warehouse)


def _refresh(warehouse: Warehouse, options: Options) -> None:
    """Merge a Parquet table of observations into the facts as one load."""
    staged = _build_table_source(warehouse, options).observations
    refresh.refresh_warehouse(
        warehouse, staged, _build_run(options), null_safe=options.archive_nulls
    )


def _replay(warehouse: Warehouse, options: Options) -> None:
    """Merge a Parquet table of observations run by run, skipping the runs that are loaded."""
    replay.replay_runs(warehouse, _build_table_source(warehouse, options).observations)


def _frames(warehouse: Warehouse, options: Options) -> None:
    """Merge a Parquet table of frames with one column per series into the facts as one load."""
    frames = warehouse.spark.read.schema(schemas.WIDE_RESPONSES.ddl).parquet(
        options.frames
    )
    load.load_wide_frames(
        warehouse,
        frames,
        replace(_build_run(options), scope=options.frames),
        options.archive_nulls,
    )


def _journal(warehouse: Warehouse, options: Options) -> None:
    """Have all later loads record what they stage, so that they can be retracted."""
    retraction.enable_journal(warehouse)


def _retract(warehouse: Warehouse, options: Options) -> None:
    """Take a run out of the facts and the archive."""
    retraction.retract_run(warehouse, options.run_id)


def _migrate(warehouse: Warehouse, options: Options) -> None:
    """Fill an empty warehouse from a SQL warehouse's dump: a folder with one `<table>.parquet` for each table."""
    spark = warehouse.spark
    paths = {name: f"{options.dump}/{name}.parquet" for name in IMPORTABLE_TABLES}
    old = {
        name: spark.read.parquet(path)
        for name, path in paths.items()
        if exists(spark, path)
    }
    adoption.migrate_sql_warehouse(warehouse, old)


def _adopt(warehouse: Warehouse, options: Options) -> None:
    """Start a table from another system's Parquet files, without copying or changing them."""
    table = IMPORTABLE_TABLES[options.table]
    found = dict(warehouse.spark.read.parquet(options.path).dtypes)
    needed = {
        name: kind for name, kind in table.types.items() if name not in table.derived
    }
    if lacking := [
        f"{name} {kind}" for name, kind in needed.items() if found.get(name) != kind
    ]:
        raise ValueError(f"{options.path} lacks the columns {', '.join(lacking)}")
    with warehouse.update() as update:
        update.adopt(table, options.path)


def _repair(warehouse: Warehouse, options: Options) -> None:
    """Collapse repeated facts and look all their keys up afresh."""
    maintenance.repair_facts(warehouse)


def _export(warehouse: Warehouse, options: Options) -> None:
    """Replace the facts, the archive and the dimensions in a SQL database."""
    database = _build_database(warehouse, options)
    maintenance.export_to_database(warehouse.read(schemas.FACT), database)
    for table in (*schemas.DIMENSIONS, schemas.ARCHIVE):
        write_jdbc(warehouse.read(table), database, table.name, "overwrite")


def _sync(warehouse: Warehouse, options: Options) -> None:
    """Send a SQL database the rows that are new or changed since the last sync."""
    sync.sync_sql_copy(warehouse, _build_database(warehouse, options), options.name)


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    table, sink = STREAMS[options.name]
    stream = runner.read_inbox(warehouse.spark, options.inbox, table)
    runner.start_stream(
        warehouse, options.name, stream, sink, options.interval
    ).awaitTermination()


def _report(warehouse: Warehouse, options: Options) -> None:
    """Run a ready-made query on the warehouse, or on a snapshot in its place, and write the result as Parquet."""
    discover_queries()[options.name](warehouse.spark, warehouse.root).write.parquet(
        options.output
    )


def discover_queries() -> dict[str, Callable]:
    """The public functions of every package's `queries` module, by name."""
    modules = (
        import_module(f"seriesmart.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_run(options: Options) -> Run:
    time = options.at or datetime.now(UTC)
    return Run.at(time if time.tzinfo else time.replace(tzinfo=UTC))


def _build_database(warehouse: Warehouse, options: Options) -> Database:
    return Database(
        read_text(warehouse.spark, options.address_file).strip(),
        connections=options.connections,
    )


def _build_table_source(warehouse: Warehouse, options: Options) -> TableSource:
    return TableSource(
        warehouse.spark.read.schema(schemas.OBSERVATIONS.ddl).parquet(
            options.observations
        )
    )


def _build_source(warehouse: Warehouse, options: Options) -> Source:
    if options.observations:
        source = _build_table_source(warehouse, options)
    else:
        url, key_file = options.service
        fetch = http_fetch(
            url, read_text(warehouse.spark, key_file).strip(), options.pause
        )
        source = ServiceSource(
            fetch, options.connections, shape=BodyShape(**options.shape)
        )
    return BisectingSource(source) if options.isolate else source


def build_parser() -> argparse.ArgumentParser:
    lists, source, run, nulls, database = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lists.add_argument("--lists", required=True, help="folder of the CSV code lists")
    lists.add_argument(
        "--skip-incomplete",
        dest="strict",
        action="store_false",
        help="only warn about missing lists",
    )
    either = source.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--observations", help="Parquet table that answers the requests"
    )
    either.add_argument(
        "--service",
        nargs=2,
        metavar=("URL", "KEY_FILE"),
        help="service that answers them",
    )
    source.add_argument(
        "--connections", type=int, default=1, help="requests to the service at a time"
    )
    source.add_argument(
        "--pause",
        type=float,
        default=PAUSE_SECONDS,
        help="seconds between two requests",
    )
    source.add_argument(
        "--shape",
        type=json.loads,
        default={},
        help="the fields of a BodyShape, as a JSON object",
    )
    source.add_argument(
        "--isolate",
        action="store_true",
        help="halve failed requests to find the broken codes",
    )
    database.add_argument(
        "address_file", help="file with the database's JDBC address, login included"
    )
    database.add_argument("--connections", type=int, default=8)
    run.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the run's time and identity; default: now",
    )
    nulls.add_argument(
        "--archive-nulls",
        action="store_true",
        help="archive withdrawn and filled values too",
    )

    parser = argparse.ArgumentParser(prog="seriesmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        command = commands.add_parser(
            name, parents=shared, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--warehouse", required=True, help="folder of the warehouse"
        )
        command.set_defaults(job=job)
        return command

    add(_dimensions, lists)
    command = add(_load, lists, source, run, nulls)
    command.add_argument("prefixes", nargs="+", metavar="PREFIX")
    command.add_argument("--start-year", type=int, help="default: last year")
    command.add_argument(
        "--end-year", type=int, help="default: this year; at most ten after the start"
    )
    add(_bootstrap, lists, source, run)
    add(_backfill, lists, source, run)
    command = add(_retry, source, run)
    command.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="1 isolates the codes that fail",
    )
    add(_refresh, run, nulls).add_argument("observations")
    add(_replay).add_argument("observations")
    add(_frames, run, nulls).add_argument("frames")
    add(_journal)
    add(_retract).add_argument("run_id", type=int)
    add(_migrate).add_argument("dump")
    command = add(_adopt)
    command.add_argument("table", choices=IMPORTABLE_TABLES)
    command.add_argument("path")
    add(_repair)
    add(_export, database)
    add(_sync, database).add_argument(
        "--name", default="copy", help="tells several databases apart"
    )
    command = add(_stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("inbox")
    command.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop when the inbox is read",
    )
    command = add(_report)
    command.add_argument(
        "name", choices=discover_queries(), metavar="QUERY", help="one of: %(choices)s"
    )
    command.add_argument("output", help="a folder that doesn't exist yet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seriesmart").setLevel(logging.INFO)
    options.job(Warehouse(build_session(), options.warehouse), options)
