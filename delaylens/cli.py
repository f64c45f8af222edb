"""Command-line interface: ``python -m delaylens COMMAND``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from delaylens import jobs
from delaylens.jobs.imported import analyze_imported_dataset
from delaylens.jobs.live import (
    LIVE_TABLES,
    start_landing_stream,
    merge_incremental_batch,
)
from delaylens.jobs.warehouse import open_warehouse
from delaylens.schemas import InputError
from delaylens.session import build_session
from delaylens.sources.tables import (
    FILE_TABLES,
    REFERENCE_TABLES,
    read_file_tree,
    read_reference_table,
    table_path,
)
from delaylens.storage.csv_files import write_readable_csv
from delaylens.storage.results import ResultStore


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`delaylens.jobs` that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(f"{jobs.__name__}.{entry.name}")
        for entry in pkgutil.iter_modules(jobs.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        options.action(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except InputError as error:
        raise SystemExit(f"delaylens: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="delaylens", description="Public transport delay and weather analytics."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--csv",
        metavar="FOLDER",
        help="write the whole result as CSV instead of showing its start",
    )

    run_parser = subparsers.add_parser("run", parents=[output_parser], help="run a job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--out", help="folder of the published results")
    run_parser.set_defaults(action=_run)

    analyze_parser = subparsers.add_parser(
        "analyze",
        parents=[output_parser],
        help="analyse a dataset CSV without the raw inputs",
    )
    analyze_parser.add_argument("source", help="the CSV file, or a folder of them")
    analyze_parser.add_argument(
        "--out", required=True, help="folder of the published results"
    )
    analyze_parser.set_defaults(action=_analyze)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the published warehouse"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--out", required=True, help="folder of the published results"
    )
    sql_parser.set_defaults(action=_sql)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a live table up to date with arriving files"
    )
    follow_parser.add_argument("table", choices=LIVE_TABLES)
    follow_parser.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of Parquet files per input table",
    )
    follow_parser.add_argument("--out", required=True, help="folder of the live tables")
    follow_parser.add_argument(
        "--interval", help="for example '1 minute'; by default stop once caught up"
    )
    follow_parser.add_argument(
        "--files",
        type=int,
        help="most files per increment; by default all that have arrived",
    )
    follow_parser.set_defaults(action=_follow)

    merge_parser = subparsers.add_parser(
        "merge", parents=[output_parser], help="merge a delivery into the live dataset"
    )
    merge_parser.add_argument("number", type=int, help="number of the delivery")
    merge_parser.add_argument(
        "--data", required=True, help="folder of the delivered tables"
    )
    merge_parser.add_argument("--out", required=True, help="folder of the live tables")
    merge_parser.set_defaults(action=_merge)

    export_parser = subparsers.add_parser(
        "export", help="write the current tables of one result folder as CSV"
    )
    export_parser.add_argument("result", help="for example 'statistics'")
    export_parser.add_argument(
        "--out", required=True, help="folder of the published results"
    )
    export_parser.add_argument(
        "--csv", required=True, metavar="FOLDER", help="gets a subfolder per table"
    )
    export_parser.add_argument(
        "--decimals",
        type=int,
        help="round numbers, halves to even; by default nothing is rounded",
    )
    export_parser.set_defaults(action=_export)

    gather_parser = subparsers.add_parser(
        "gather",
        help="make an input table from collected files or a hand-kept CSV list",
    )
    gather_parser.add_argument("table", choices=[*FILE_TABLES, *REFERENCE_TABLES])
    gather_parser.add_argument(
        "source", help="the folder of collected files, or the CSV file of a register"
    )
    gather_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    gather_parser.set_defaults(action=_gather)
    return parser


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    out_param = inspect.signature(job).parameters.get("out_dir")
    if out_param and out_param.default is out_param.empty and not options.out:
        raise InputError(f"{options.job} needs --out")
    _output_result(
        (
            job(spark, options.data, out_dir=options.out)
            if out_param
            else job(spark, options.data)
        ),
        options,
    )


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        analyze_imported_dataset(spark, options.source, options.out), options
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    open_warehouse(ResultStore(spark, options.out))
    _output_result(spark.sql(options.statement), options)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    query = start_landing_stream(
        spark,
        options.table,
        options.landing,
        options.out,
        options.interval,
        options.files,
    )
    query.awaitTermination()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        merge_incremental_batch(spark, options.number, options.data, options.out),
        options,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    release = ResultStore(spark, options.out).current(options.result)
    if release is None:
        raise InputError(
            f"Nothing has been published as {options.result} in {options.out}"
        )
    for name in release.tables:
        write_readable_csv(
            release.read(name), f"{options.csv}/{name}", options.decimals
        )


def _gather(spark: SparkSession, options: argparse.Namespace) -> None:
    name, source = options.table, options.source
    df = (
        read_reference_table(spark, source, name)
        if name in REFERENCE_TABLES
        else read_file_tree(spark, source)
    )
    df.write.parquet(table_path(options.data, name))


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        write_readable_csv(result, options.csv)
    else:
        result.show(truncate=40)
