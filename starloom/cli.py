"""Command-line interface: build a warehouse, run a named query, or run SQL on a star schema."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import stored_reports, weather_and_sales
from starloom.plans.commerce import jobs as commerce_jobs
from starloom.plans.commerce import queries as commerce_queries
from starloom.plans.commerce import star as commerce_star
from starloom.plans.commerce import tables as commerce_tables
from starloom.plans.commerce.incremental import CurrentStar, load_batch
from starloom.plans.commerce.rules import DEFAULT_POLICY, Policy
from starloom.plans.publishing import run_sql
from starloom.plans.stages import Job
from starloom.plans.weather import jobs as weather_jobs
from starloom.plans.weather import queries as weather_queries
from starloom.plans.weather import star as weather_star
from starloom.plans.weather import tables as weather_tables
from starloom.plans.weather.response_files import ResponseFiles
from starloom.session import build_session
from starloom.sources.database import Database
from starloom.sources.tables import InputFolder
from starloom.sources.text_files import CsvFolder, JsonLinesFolder
from starloom.sources.warehouse import Warehouse
from starloom.streaming import queries as stream_queries

INPUT_FORMATS = {
    "parquet": InputFolder,
    "csv": CsvFolder,
    "jsonl": JsonLinesFolder,
    "responses": ResponseFiles,
}
QUERY_MODULES = (
    weather_queries,
    commerce_queries,
    stream_queries,
    stored_reports,
    weather_and_sales,
)
STARS = {"weather": weather_tables.STAR_TABLES, "commerce": commerce_tables.STAR_TABLES}
VIEWS = {"weather": weather_star.VIEWS, "commerce": commerce_star.VIEWS}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``QUERY_MODULES`` that take ``data_dir``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _run_stages(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    inputs = INPUT_FORMATS[args.input_format](spark, args.input) if args.input else None
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    completed = job.run(
        inputs, warehouse, args.only or args.start_at, args.only or args.stop_after
    )
    print(f"Finished {', '.join(completed) or 'no stage'} in {args.warehouse}")


def _build_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    _run_stages(spark, weather_jobs.JOB, args)


def _build_commerce(spark: SparkSession, args: argparse.Namespace) -> None:
    policy = Policy(args.first_day, args.last_day, args.as_of)
    _run_stages(spark, commerce_jobs.build_job(policy, args.live_rates), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    if args.warehouse and "warehouse" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} reads only the inputs; leave out --warehouse.")
    if not (args.input or args.warehouse):
        raise SystemExit("Give --input or, for a report on a stored star, --warehouse.")
    kwargs = (
        {"warehouse": Warehouse(spark, args.warehouse, args.prefix)}
        if args.warehouse
        else {}
    )
    _write_or_show(query(spark, args.input, **kwargs), args)


def _run_statement(spark: SparkSession, args: argparse.Namespace) -> None:
    source = CurrentStar(Warehouse(spark, args.warehouse))
    tables = {table: source.read(table) for table in STARS[args.star]}
    _write_or_show(
        run_sql(spark, tables, args.statement, dict(args.param), VIEWS[args.star]), args
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    params = dict(args.param)
    _write_or_show(
        stored_reports.stored_star_report(spark, None, warehouse, args.name, params),
        args,
    )


def _load_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = {
        commerce_tables.ORDERS: args.orders,
        commerce_tables.ORDER_ITEMS: args.items,
    }
    dfs = (
        table.reader(spark).parquet(path) if path else None
        for table, path in paths.items()
    )
    policy = Policy(args.first_day, args.last_day, args.as_of)
    load_batch(Warehouse(spark, args.warehouse, args.prefix), args.name, *dfs, policy)


def _build_from_database(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    kwargs = {
        "database": Database(args.url) if args.url else None,
        "namespace": args.namespace,
    }
    commerce_queries.warehouse_from_database(spark, None, warehouse, **kwargs).show()


def _parameter(assignment: str) -> tuple[str, object]:
    """Split ``name=value``, parsing the value as JSON and falling back to a plain string."""
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the layers"
    )
    parser.add_argument(
        "--prefix", default="", help="start of the names of its namespaces"
    )


def _add_policy_options(parser: argparse.ArgumentParser) -> None:
    for option, default, help_text in (
        ("--first-day", DEFAULT_POLICY.first_day, "first day of the calendar"),
        ("--last-day", DEFAULT_POLICY.last_day, "last day of the calendar"),
        ("--as-of", DEFAULT_POLICY.as_of, "day on which ages are taken"),
    ):
        parser.add_argument(
            option, type=date.fromisoformat, default=default, help=help_text
        )


def _add_stage_options(parser: argparse.ArgumentParser, job: Job) -> None:
    stages = job.stage_names
    _add_warehouse_options(parser)
    parser.add_argument("--input", help="folder of raw inputs; only ingestion needs it")
    parser.add_argument("--input-format", choices=INPUT_FORMATS, default="parquet")
    parser.add_argument(
        "--from", dest="start_at", choices=stages, help="first stage to run"
    )
    parser.add_argument(
        "--to", dest="stop_after", choices=stages, help="last stage to run"
    )
    parser.add_argument("--only", choices=stages, help="run this stage alone")


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument("--master", help="Spark master; by default the configured one")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    weather = subparsers.add_parser("weather", help="build the weather warehouse")
    _add_stage_options(weather, weather_jobs.JOB)
    weather.set_defaults(run=_build_weather)

    commerce = subparsers.add_parser("commerce", help="build the retail warehouse")
    _add_stage_options(commerce, commerce_jobs.build_job())
    _add_policy_options(commerce)
    commerce.add_argument(
        "--live-rates", action="store_true", help="also load rate responses"
    )
    commerce.set_defaults(run=_build_commerce)

    query = subparsers.add_parser(
        "query", help="run a named query on the inputs or a stored star"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--input", help="folder of Parquet inputs; a stored star needs none"
    )
    query.add_argument(
        "--warehouse", help="folder that the query stores in or reports on"
    )
    query.add_argument(
        "--prefix", default="", help="start of the names of its namespaces"
    )
    _add_result_options(query)
    query.set_defaults(run=_run_query)

    sql = subparsers.add_parser("sql", help="run SQL over the tables of a stored star")
    sql.add_argument("star", choices=STARS)
    sql.add_argument("statement", help="SQL text, with :name for each parameter")
    sql.add_argument("--warehouse", required=True, help="folder that holds the layers")
    sql.add_argument(
        "--param", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    _add_result_options(sql)
    sql.set_defaults(run=_run_statement)

    report = subparsers.add_parser(
        "report", help="answer one report from a stored star"
    )
    report.add_argument("name", choices=stored_reports.REPORT_NAMES, metavar="name")
    report.add_argument(
        "--warehouse", required=True, help="folder that holds the layers"
    )
    report.add_argument(
        "--param", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    _add_result_options(report)
    report.set_defaults(run=_run_report)

    batch = subparsers.add_parser(
        "batch", help="add orders and lines to a stored retail star"
    )
    batch.add_argument(
        "name", help="name of the batch; loading it again changes nothing"
    )
    _add_warehouse_options(batch)
    batch.add_argument("--orders", help="Parquet file or folder of order headers")
    batch.add_argument("--items", help="Parquet file or folder of order lines")
    _add_policy_options(batch)
    batch.set_defaults(run=_load_batch)

    database = subparsers.add_parser(
        "from-database", help="build the retail star over JDBC"
    )
    _add_warehouse_options(database)
    database.add_argument(
        "--url", help="JDBC address; by default spark.starloom.database.url"
    )
    database.add_argument(
        "--namespace", default=commerce_tables.STAGING, help="where staging is"
    )
    database.set_defaults(run=_build_from_database)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
