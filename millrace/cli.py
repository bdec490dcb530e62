"""Command-line interface: ``python -m millrace list | job | workload``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from millrace import plans
from millrace.options import require_choice
from millrace.session import build_session
from millrace.storage.warehouse import Warehouse
from millrace.workloads.runner import WORKLOADS, run_workload

Job = Callable[..., DataFrame]


def _is_job(name: str, function: Callable) -> bool:
    match list(inspect.signature(function).parameters):
        case ["spark", dir_param, *_]:
            return dir_param.endswith("_dir") and not name.startswith("_")
    return False


def find_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Return the public functions in the job modules that take a Spark session and a directory."""
    modules = modules or [
        import_module(f"{plans.__name__}.{name}") for name in plans.JOB_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(name, function)
    }


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the input directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name.replace("-", "_"), value


def _parse_job_argument(parameter: inspect.Parameter, text: str) -> object:
    """Parse numbers, booleans and lists as JSON; treat anything else as a string."""
    if not text.startswith("[") and "str" in str(parameter.annotation):
        return [text] if isinstance(parameter.default, tuple) else text
    return json.loads(text)


def _list(arguments: argparse.Namespace) -> None:
    print("Jobs:")
    for name, job in arguments.jobs.items():
        print(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")
        if options := _get_job_options(job):
            print(f"      options: {', '.join(options)}")
    print("\nWorkloads:")
    for name, workload in WORKLOADS.items():
        defaults = (
            f"{field.name.replace('_', '-')}={field.default}"
            for field in fields(workload)
        )
        print(f"  {name}: {' '.join(defaults)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.name]
    parameters = _get_job_options(job)
    settings = {}
    for name, text in arguments.settings:
        require_choice("option", name, parameters)
        settings[name] = _parse_job_argument(parameters[name], text)
    if "output_dir" in parameters:
        settings.setdefault("output_dir", arguments.output)

    spark = build_session(arguments.master)
    result_df = job(spark, arguments.input_dir, **settings)
    if arguments.output:
        result_df = Warehouse(spark, arguments.output).replace(
            f"{arguments.name}_result", result_df
        )
    result_df.show(arguments.show, truncate=60)


def _run_workload(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    print(f"results: {run_workload(spark, arguments.name, dict(arguments.settings))}")


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Analytics jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies one"
    )
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all jobs and workloads").set_defaults(
        run=_list
    )

    job_parser = subparsers.add_parser(
        "job", help="run a job on a folder of tables or files"
    )
    job_parser.add_argument("name", choices=jobs, metavar="name")
    job_parser.add_argument("input_dir")
    job_parser.add_argument("settings", nargs="*", type=_setting, metavar="NAME=VALUE")
    job_parser.add_argument(
        "--output", help="folder that keeps the result and the job's other tables"
    )
    job_parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    job_parser.set_defaults(run=_run_job)

    workload_parser = subparsers.add_parser(
        "workload", help="time a workload on generated input"
    )
    workload_parser.add_argument("name", choices=WORKLOADS, metavar="name")
    workload_parser.add_argument(
        "settings", nargs="*", type=_setting, metavar="NAME=VALUE"
    )
    workload_parser.set_defaults(run=_run_workload)
    return parser


def main(
    argv: Sequence[str] | None = None, job_modules: Sequence[ModuleType] = ()
) -> None:
    """Run the CLI with the jobs in ``job_modules``, defaulting to the built-in jobs."""
    parser = _build_parser(find_jobs(job_modules))
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except ValueError as error:
        parser.error(str(error))
