"""Command-line interface: `python -m tillhouse <job> [options]`.

Each job is a subcommand, and its keyword-only parameters become options. Failures exit with a
non-zero code so that schedulers can detect them.
"""

import argparse
import collections.abc
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans
from tillhouse.session import build_session
from tillhouse.sources.iceberg import catalog_settings
from tillhouse.sources.lakehouse import SESSION_CATALOG, TABLE_FORMATS, Lakehouse
from tillhouse.sources.topics import FolderTopic, KafkaTopic, Topic
from tillhouse.streaming.runner import DEFAULT_INTERVAL
from tillhouse.workspace import (
    DEFAULT_EXTRACT_DATE,
    ExtractWorkspace,
    LiveWorkspace,
    Workspace,
)

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = all_jobs()[args.job]
    spark = build_session(f"tillhouse {args.job}", session_settings(args))
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result_df = job(spark, build_workspace(spark, args), **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def all_jobs() -> dict[str, Job]:
    """Return the public functions in `tillhouse.plans`, keyed by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one lakehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    common_parser = _build_common_parser()
    for name, job in all_jobs().items():
        docstring = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for option in _get_job_options(job):
            _add_job_option(job_parser, option)
    return parser


def session_settings(args: argparse.Namespace) -> dict[str, str]:
    if args.extract:
        # A trial run on an extract must not register anything in the cluster's metastore.
        return {"spark.sql.catalogImplementation": "in-memory"} | args.conf
    settings = {}
    if args.format == "iceberg":
        settings |= catalog_settings(
            _resolve_catalog(args), args.warehouse, args.catalog_option
        )
    if args.metastore:
        settings["spark.sql.catalogImplementation"] = "hive"
        settings["spark.hadoop.hive.metastore.uris"] = args.metastore
    return settings | args.conf


def build_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    if args.extract:
        return ExtractWorkspace(spark, args.extract, args.as_of)
    lake = Lakehouse(
        spark, args.warehouse, _resolve_catalog(args), args.format, args.prefix
    )

    def open_topic(name: str) -> Topic:
        if args.kafka:
            return KafkaTopic(
                args.kafka, args.topic.get(name, name), args.source_option
            )
        return FolderTopic(
            args.topic.get(name, lake.topic_path(name)), args.source_option
        )

    interval = None if args.once else args.interval
    return LiveWorkspace(lake, open_topic, args.as_of, interval, args.skip_backlog)


class _Pairs(argparse.Action):
    """Collects repeated KEY=VALUE options into a dictionary."""

    def __init__(self, **kwargs) -> None:
        super().__init__(**{**kwargs, "default": {}, "metavar": "KEY=VALUE"})

    def __call__(self, parser, namespace, text, option_string=None) -> None:
        key, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes KEY=VALUE")
        setattr(namespace, self.dest, {**getattr(namespace, self.dest), key: value})


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    data = parser.add_argument_group("data")
    source = data.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse", help="path or URI of the lakehouse")
    source.add_argument(
        "--extract", help="folder of <name>.parquet files to try the job on"
    )
    data.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help=f"reporting date (default: today, or {DEFAULT_EXTRACT_DATE} for an extract)",
    )
    data.add_argument(
        "--output", help="new folder for the result (default: print its first rows)"
    )
    data.add_argument("--conf", action=_Pairs, help="Spark setting")

    tables = parser.add_argument_group("tables")
    tables.add_argument("--format", choices=TABLE_FORMATS, default="parquet")
    tables.add_argument(
        "--catalog", help="catalog name (default: Spark's own, or 'lakehouse')"
    )
    tables.add_argument(
        "--catalog-option", action=_Pairs, help="Iceberg catalog option"
    )
    tables.add_argument(
        "--metastore", help="URI of a Hive metastore for Parquet tables"
    )
    tables.add_argument(
        "--prefix", default="", help="text before every namespace, such as dev_"
    )

    topics = parser.add_argument_group("topics")
    topics.add_argument(
        "--kafka", help="bootstrap servers (default: folders in the warehouse)"
    )
    topics.add_argument("--topic", action=_Pairs, help="a topic's Kafka name or folder")
    topics.add_argument(
        "--source-option", action=_Pairs, help="Kafka or file source option"
    )
    topics.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between micro-batches"
    )
    topics.add_argument("--once", action="store_true", help="catch up and end")
    topics.add_argument(
        "--skip-backlog",
        action="store_true",
        help="on a first start, begin at the topic's end",
    )
    return parser


def _resolve_catalog(args: argparse.Namespace) -> str:
    return args.catalog or (
        "lakehouse" if args.format == "iceberg" else SESSION_CATALOG
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_job_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    option_type = option.annotation
    if isinstance(option_type, UnionType):
        (option_type,) = set(typing.get_args(option_type)) - {NoneType}
    if typing.get_origin(option_type) is collections.abc.Mapping:
        kwargs = {"action": _Pairs}
    elif typing.get_origin(option_type) is collections.abc.Sequence:
        kwargs = {"nargs": "*", "type": typing.get_args(option_type)[0]}
    elif option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": date.fromisoformat if option_type is date else option_type}
    if option.default is option.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": option.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{option.name.replace('_', '-')}", **kwargs)
