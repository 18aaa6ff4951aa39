"""Command-line interface for running file jobs, or predefined plans over a directory of tables."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame

from fourmill.jobs.catalog import JOBS, Job
from fourmill.jobs.runner import MalformedInput, run_jobs
from fourmill.operators.text.keywords import resolve_stop_words
from fourmill.plans import files, flowers, links, matrices, titles
from fourmill.session import get_session

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (files, titles, links, flowers, matrices)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fourmill").setLevel(logging.INFO)
    try:
        args.command(args)
    except MalformedInput as error:
        print(f"malformed input in {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fourmill", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", help="run file jobs in order, resuming an earlier run"
    )
    run.add_argument(
        "jobs",
        nargs="+",
        type=_job_input,
        metavar="JOB=PATH",
        help=f"repeat a job to give it several paths; jobs: {', '.join(JOBS)}",
    )
    run.add_argument(
        "--output", required=True, help="folder that gets one subfolder per job"
    )
    run.add_argument("--strict", action="store_true", help="stop at a malformed line")
    run.add_argument(
        "--stop-words", metavar="PATH", help="text file with one stop word per line"
    )
    run.add_argument(
        "-k", type=int, help="keywords per genre, or neighbours per flower"
    )
    run.set_defaults(command=_run_jobs)

    plan = commands.add_parser("plan", help="run a ready-made plan over Parquet tables")
    plan.add_argument(
        "name", choices=PLANS, metavar="NAME", help="see the list command"
    )
    plan.add_argument(
        "--tables", required=True, help="folder that holds <table>.parquet"
    )
    plan.add_argument(
        "--store", help="folder for the tables, models or state that the plan keeps"
    )
    plan.add_argument(
        "--output", help="new folder for the result; without it, some rows are shown"
    )
    plan.set_defaults(command=_run_plan)

    commands.add_parser("list", help="describe the plans").set_defaults(
        command=_list_plans
    )
    return parser


def _job_input(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in JOBS or not path:
        raise argparse.ArgumentTypeError(
            f"expected JOB=PATH with a job among {', '.join(JOBS)}"
        )
    return name, path


def _run_jobs(args: argparse.Namespace) -> None:
    spark = get_session()
    options = {"k": args.k}
    if args.stop_words:
        stop_words_df = spark.read.text(args.stop_words).toDF("word")
        options["stop_words"] = resolve_stop_words(spark, stop_words_df)

    def build_job(job_cls: type[Job]) -> Job:
        names = (field.name for field in fields(job_cls))
        return job_cls(
            **{name: options[name] for name in names if options.get(name) is not None}
        )

    paths_by_job: dict[str, list[str]] = {}
    for name, path in args.jobs:
        paths_by_job.setdefault(name, []).append(path)
    jobs = [(build_job(JOBS[name]), paths) for name, paths in paths_by_job.items()]
    for report in run_jobs(spark, jobs, args.output, args.strict):
        print(json.dumps(asdict(report)))


def _run_plan(args: argparse.Namespace) -> None:
    plan = PLANS[args.name]
    if args.store and "output_dir" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{args.name} stores nothing, so it takes no --store")
    result = plan(get_session(), args.tables, *([args.store] if args.store else []))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in PLANS.items():
        print(f"{name:28} {inspect.getdoc(plan).splitlines()[0]}")
