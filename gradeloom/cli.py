"""Command-line interface: one subcommand per job, with options generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from gradeloom import streaming
from gradeloom.jobs import (
    audits,
    changes,
    documents,
    estimates,
    models,
    networks,
    reports,
    wide,
)
from gradeloom.session import build_session
from gradeloom.sources.jdbc import SqlDatabase
from gradeloom.sources.warehouse import Warehouse

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        wide,
        documents,
        changes,
        audits,
        reports,
        estimates,
        networks,
        models,
        streaming,
    )
    for name in package.__all__
}
MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradeloom", description="Run one job on a grades warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        source_group = subparser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--source", help="folder that holds <table>.parquet for each table"
        )
        source_group.add_argument(
            "--database", type=Path, help="JSON file that describes a SQL database"
        )
        subparser.add_argument(
            "--result", help="new Parquet folder for the result, which is else shown"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        type_hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source", "database"):
                flag = f"--{parameter.name.replace('_', '-')}"
                kwargs = _get_argparse_kwargs(type_hints[parameter.name])
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {name: value for name, value in vars(args).items() if name != "conf"}
    job = JOBS[options.pop("job")]
    output_path = options.pop("result")
    source_dir = options.pop("source")
    db_config_path = options.pop("database")
    if db_config_path:
        db_config = json.loads(db_config_path.read_text())
        database = SqlDatabase(db_config["url"], db_config.get("options", {}))
        read_options = {
            name: db_config[name]
            for name in ("connections", "snapshot")
            if name in db_config
        }
        warehouse = Warehouse.from_database(
            spark, database, db_config.get("tables"), **read_options
        )
        if "database" in inspect.signature(job).parameters:
            options["database"] = database
    elif source_dir:
        warehouse = Warehouse.from_folder(spark, source_dir)
    else:
        warehouse = Warehouse(spark, _raise_missing_source)

    result_df = job(spark, warehouse, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gradeloom").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(f"gradeloom {args.job}", spark_conf) as spark:
        run(spark, args)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    return {"type": type_args[0] if type_args else annotation}


def _raise_missing_source(table: str) -> DataFrame:
    raise ValueError(f"this run needs the table {table}: give --source or --database")
