"""Run procurement jobs on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ledgervane.errors import JobError
from ledgervane.plans.batch import BatchInputs, BatchRun, WeatherProvider, row_counts
from ledgervane.plans.catalog import Job, all_jobs, get_job_description
from ledgervane.plans.loads.folder import load_folder
from ledgervane.plans.loads.staging import LANDING_TABLES
from ledgervane.plans.loads.suppliers import store_supplier_extract
from ledgervane.plans.payables.reconciliation import read_reconciled_ledger
from ledgervane.plans.publishing import publish_all_views, publish_catalog
from ledgervane.plans.weather.invoices import read_supplier_stations
from ledgervane.plans.weather.readings import STATION_ID
from ledgervane.session import build_session
from ledgervane.sinks.warehouse import Warehouse
from ledgervane.sources.database import Database
from ledgervane.streaming import files, payables, weather
from ledgervane.streaming.runner import read_input_stream

# Maps each streaming job name to its entry point and input tables.
STREAMING_JOBS = {
    "invoice_files": (files.follow_invoice_files, ["invoice_files"]),
    "order_files": (files.follow_order_files, ["po_files"]),
    "weekly_receipts": (payables.follow_weekly_receipts, ["po_lines"]),
    "open_balances": (payables.follow_open_balances, ["invoice_ledger"]),
    "reconciliation": (payables.follow_reconciliation, ["invoice_ledger", "po_lines"]),
    "invoice_weather": (weather.follow_invoice_weather, ["weather_daily"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgervane").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (JobError, AnalysisException) as error:
        print(f"ledgervane: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgervane", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action, *folder_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=f"the folder of the {option} tables"
            )
        return subparser

    add_command("jobs", _list_jobs)

    batch = add_command("batch", _run_batch, "input", "output")
    batch.add_argument(
        "--landing",
        help="a folder of landed files to read in place of the *_files tables",
    )
    batch.add_argument(
        "--database",
        type=Path,
        help="a JSON file that says where to extract the suppliers from",
    )
    batch.add_argument(
        "--schema",
        help="a catalog schema in which to publish the stored tables and their views",
    )
    batch.add_argument(
        "--stations", help="a catalog table to read in place of weather_stations"
    )
    batch.add_argument(
        "--readings", help="a catalog table to read in place of weather_daily"
    )
    batch.add_argument(
        "--station-column",
        default=STATION_ID,
        help="the column by which both name a station",
    )
    batch.add_argument("--run-id", help="the id of a stopped run to resume")

    load = add_command("load", _run_load, "output")
    load.add_argument("--landing", required=True, help="the folder of landed files")

    job = add_command("job", _run_job, "input", "output")
    job.add_argument("name", choices=all_jobs(), metavar="NAME")
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="change a default",
    )
    job.add_argument(
        "--save-as", metavar="TABLE", help="store the result under this name"
    )

    stream = add_command("stream", _run_stream, "input", "output")
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    stream.add_argument(
        "--landing",
        help="a folder of landed files for invoice_files or order_files to follow",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="take a backlog in batches of this many files",
    )

    sql = add_command("sql", _run_sql, "output")
    sql.add_argument("query")

    add_command("compact", _compact, "output")
    add_command("superseded", _list_superseded, "output")
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs with their descriptions and parameters."""
    lines = []
    for name, job in all_jobs().items():
        defaults = [
            f"[{param}={'' if value is None else value}]"
            for param, value in _get_default_parameters(job).items()
        ]
        lines += [" ".join([name, *defaults]), f"    {get_job_description(job)}"]
    sys.stdout.write("\n".join(lines) + "\n")


def _run_batch(arguments: argparse.Namespace) -> None:
    """Run the full batch pipeline, from landed files to the final table."""
    spark, suppliers = _get_spark_session(), None
    if arguments.database:
        db_config = json.loads(arguments.database.read_text())
        table = db_config.pop("table")
        id_column = db_config.pop("id_column", "supplierid")
        suppliers = store_supplier_extract(
            Database(**db_config), table, Warehouse(spark, arguments.output), id_column
        )
    provider = WeatherProvider(
        arguments.stations, arguments.readings, arguments.station_column
    )
    inputs = BatchInputs.read(
        spark, arguments.input, arguments.landing, suppliers, provider
    )
    run = BatchRun(inputs, arguments.output, _now(), arguments.run_id)
    run.complete()
    if arguments.schema:
        publish_catalog(run.warehouse, arguments.schema)
    row_counts(run.warehouse).show(truncate=False)


def _run_load(arguments: argparse.Namespace) -> None:
    """Load invoices, order lines and ZIP areas from a folder, and count its files and records by outcome."""
    outcomes = load_folder(
        arguments.landing, Warehouse(_get_spark_session(), arguments.output), _now()
    )
    outcomes.groupBy("outcome").count().show()


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job, and show the first rows of its result."""
    job = all_jobs()[arguments.name]
    parameters = dict(_parse_parameter(job, assignment) for assignment in arguments.set)
    if "output_dir" in inspect.signature(job).parameters:
        parameters["output_dir"] = arguments.output
    result = job(_get_spark_session(), arguments.input, **parameters)
    if arguments.save_as:
        result = (
            Warehouse(_get_spark_session(), arguments.output)
            .table(arguments.save_as)
            .replace(result)
        )
    result.show(truncate=40)


def _get_default_parameters(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    optional = [
        param
        for param in parameters
        if param.default is not param.empty and param.name != "output_dir"
    ]
    return {param.name: param.default for param in optional}


def _parse_parameter(job: Job, assignment: str) -> tuple[str, object]:
    """Parse `name=value`, converting the value to the type of its default, or `str` if the default is None."""
    (name, _, raw_value), defaults = assignment.partition("="), _get_default_parameters(
        job
    )
    if name not in defaults:
        raise JobError(
            f"{job.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}."
        )
    param_type = str if defaults[name] is None else type(defaults[name])
    try:
        return name, (
            param_type.fromisoformat(raw_value)
            if issubclass(param_type, date)
            else param_type(raw_value)
        )
    except ValueError:
        raise JobError(
            f"{name} takes a value like {defaults[name]}, not {raw_value!r}."
        ) from None


def _run_stream(arguments: argparse.Namespace) -> None:
    """Incrementally update tables as Parquet files arrive in the input table folders."""
    spark, (start_query, tables) = _get_spark_session(), STREAMING_JOBS[arguments.name]
    warehouse = Warehouse(spark, arguments.output)
    data_dir = arguments.input
    if arguments.landing:
        if not set(tables) <= set(LANDING_TABLES):
            raise JobError(f"The stream {arguments.name} does not follow landed files.")
        files.watch_folder(start_query, arguments.landing, warehouse, arguments.every)
        return
    if start_query is weather.follow_invoice_weather:
        reconciled = read_reconciled_ledger(spark, data_dir)
        supplier_stations = read_supplier_stations(spark, data_dir)
        weather.store_pending_invoices(reconciled, supplier_stations, warehouse)
    streams = [
        read_input_stream(spark, data_dir, name, arguments.files_per_batch)
        for name in tables
    ]
    start_query(*streams, warehouse, arguments.every).awaitTermination()


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run Spark SQL over the stored tables and their views."""
    publish_all_views(Warehouse(_get_spark_session(), arguments.output))
    _get_spark_session().sql(arguments.query).show(truncate=False)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact tables fragmented by many small writes. Must not run while any job is writing."""
    warehouse = Warehouse(_get_spark_session(), arguments.output)
    for name in warehouse.table_names():
        warehouse.table(name).compact()


def _list_superseded(arguments: argparse.Namespace) -> None:
    """List the folders of superseded table versions, which are eligible for expiration."""
    warehouse = Warehouse(_get_spark_session(), arguments.output)
    for name in warehouse.table_names():
        for folder in warehouse.table(name).superseded_folders():
            print(folder)
