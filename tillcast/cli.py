"""Command-line interface: ``tillcast JOB [options]`` runs a job, and ``tillcast --help`` lists all jobs.

Options are generated from each job's function signature, so a scheduler can run anything the Python API can.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import (
    accuracy,
    evaluation,
    features,
    forecasts,
    models,
    orders,
    prediction,
    promotion,
    replay,
    sales,
    training,
)
from tillcast.session import build_session
from tillcast.sources.database import Database
from tillcast.sources.inputs import Inputs, with_path_overrides
from tillcast.sources.warehouse import DEFAULT_PERIOD, PERIODS, Warehouse
from tillcast.streaming import forecasts as forecast_streams
from tillcast.streaming import orders as order_streams
from tillcast.streaming import sales as sales_streams

TABLE_JOBS = (sales, orders, features, forecasts, accuracy)
MODEL_JOBS = (training, prediction, replay, evaluation, promotion, models)
STREAM_JOBS = (sales_streams, order_streams, forecast_streams)

# Read database credentials from environment variables, which other users on the host cannot see.
CREDENTIAL_ENV_VARS = {"user": "TILLCAST_DB_USER", "password": "TILLCAST_DB_PASSWORD"}

WAREHOUSE_PREFIX = "warehouse:"

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in the job modules that return a DataFrame but do not take one."""
    return {
        name: function
        for module in (*TABLE_JOBS, *MODEL_JOBS, *STREAM_JOBS)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if get_type_hints(function)["return"] is DataFrame
        and DataFrame not in _get_parameter_types(function).values()
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Demand forecasting jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        for param_name, param_type in _get_parameter_types(job).items():
            _add_options(
                subparser, param_name, param_type, parameters[param_name].default
            )
        if "inputs" in parameters and "warehouse" not in parameters:
            _add_options(subparser, "warehouse", Warehouse, None)
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit has set it"
        )
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job and either write the result to Parquet or show its first rows."""
    kwargs = {
        name: _resolve_argument(spark, options, name, param_type)
        for name, param_type in _get_parameter_types(options.job).items()
    }
    result = options.job(**kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    run_job(build_session(options.master), options)


def _get_parameter_types(function: Callable) -> dict[str, type]:
    """Return the type of each function parameter or dataclass field, unwrapping optional types."""
    hints = {
        name: hint
        for name, hint in get_type_hints(function).items()
        if name != "return"
    }
    return {
        name: get_args(hint)[0] if NoneType in get_args(hint) else hint
        for name, hint in hints.items()
    }


def _add_options(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    required = default is inspect.Parameter.empty
    # A scheduled job that omits its date must fail instead of silently defaulting to the sample data's date.
    required |= isinstance(default, date)
    if param_type is SparkSession:
        return
    if param_type == Inputs:
        parser.add_argument(
            flag,
            required=True,
            metavar="FOLDER",
            help="the folder of the <name>.parquet tables",
        )
        table_help = f"a table kept elsewhere; {WAREHOUSE_PREFIX}TABLE is one that a job stored in the warehouse"
        parser.add_argument(
            "--table", action="append", default=[], metavar="NAME=PATH", help=table_help
        )
    elif param_type is Warehouse:
        parser.add_argument(
            flag,
            required=required,
            metavar="FOLDER",
            help="where the job keeps its tables",
        )
        parser.add_argument(
            "--catalog-database",
            metavar="NAME",
            help="the warehouse's name in Spark SQL",
        )
        parser.add_argument(
            "--period",
            choices=PERIODS,
            default=DEFAULT_PERIOD,
            help="how it divides upserted tables",
        )
    elif param_type is Database:
        env_vars = " and ".join(CREDENTIAL_ENV_VARS.values())
        parser.add_argument(
            flag,
            required=required,
            metavar="JDBC_URL",
            help=f"the login is read from {env_vars}",
        )
    elif is_dataclass(param_type):
        for field, field_type in _get_parameter_types(param_type).items():
            _add_options(parser, field, field_type, getattr(default, field))
    else:
        param_type, nargs = (
            (get_args(param_type)[0], "+")
            if get_origin(param_type) is Sequence
            else (param_type, None)
        )
        parse = (
            param_type.fromisoformat if param_type in (date, datetime) else param_type
        )
        help_text = None if required else "default: %(default)s"
        parser.add_argument(
            flag,
            nargs=nargs,
            type=parse,
            required=required,
            default=default,
            help=help_text,
        )


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, name: str, param_type: type
) -> object:
    if param_type is SparkSession:
        return spark
    if is_dataclass(param_type):
        return param_type(
            **{field.name: getattr(options, field.name) for field in fields(param_type)}
        )
    value = getattr(options, name)
    if param_type == Inputs:
        overrides = (table.split("=", 1) for table in options.table)
        return with_path_overrides(
            value,
            **{
                table: _resolve_source(spark, options, path)
                for table, path in overrides
            },
        )
    if param_type is Warehouse:
        return Warehouse(spark, value, options.catalog_database, options.period)
    if param_type is Database and value:
        credentials = {
            key: os.environ[env_var]
            for key, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return Database(spark, value, credentials)
    return value


def _resolve_source(
    spark: SparkSession, options: argparse.Namespace, path: str
) -> str | DataFrame:
    if not path.startswith(WAREHOUSE_PREFIX):
        return path
    if not options.warehouse:
        raise ValueError(f"{path} needs --warehouse")
    return Warehouse(spark, options.warehouse).read(path.removeprefix(WAREHOUSE_PREFIX))
